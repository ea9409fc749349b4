from collections import Counter
from itertools import cycle

import numpy as np
import pytest

from tests.llm.brute_force import split_words
from tests.llm.corpora import make_corpus_df, edge_case_rows, generate_text
from tests.support import get_query_plan, collect_sorted_rows, sql_rows
from weekpulse.llm import queries
from weekpulse.llm.mixing import cyclic_weights, mix_sources

SOURCES = ["a", "a", "a", "B", "b", "é", None]
ROWS = [(i, generate_text(5 + i % 90, i), SOURCES[i % 7]) for i in range(700)]
ROWS += [
    *((*row, "odd") for row in edge_case_rows()),
    (800, "", "blank"),
    (801, "two words", "A tiny"),
]


def reference_targets(rows: list[tuple]) -> dict:
    """Allocate the word budget by weight, redistributing excess until no source exceeds its cap."""
    word_counts = Counter()
    for _, text, source in rows:
        word_counts[source] += len(split_words(text))
    weights = dict(
        zip(
            sorted(word_counts, key=lambda name: (name is None, name)), cycle([5, 2, 1])
        )
    )
    targets = {}
    caps = {name: 3 * n_words for name, n_words in word_counts.items()}
    while True:
        words_per_weight = (word_counts.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped = {
            name: caps[name]
            for name in weights
            if words_per_weight * weights[name] > caps[name]
        }
        if not capped:
            return targets | {
                name: words_per_weight * weight for name, weight in weights.items()
            }
        targets |= capped
        weights = {
            name: weight for name, weight in weights.items() if name not in capped
        }


def assert_meets_targets(usage: list[tuple], rows: list[tuple]) -> None:
    targets = reference_targets(rows)
    sampled_counts = Counter()
    assert Counter(row[:2] for row in usage) == Counter(
        (i, len(split_words(t))) for i, t, _ in rows
    )
    for _, n_words, _, target, n_sampled, source in usage:
        assert (
            target == pytest.approx(targets[source]) and 0 <= n_sampled <= 3 * n_words
        )
        sampled_counts[source] += n_sampled
    assert dict(sampled_counts) == pytest.approx(targets, abs=0.5)


@pytest.fixture(scope="module")
def mix(spark):
    docs = make_corpus_df(spark, ROWS)
    return mix_sources(docs, cyclic_weights(docs, (5, 2, 1)), block_words=16)


def test_every_source_meets_capped_target_without_python_udfs(mix):
    assert_meets_targets(collect_sorted_rows(mix.usage()), ROWS)
    assert "Python" not in get_query_plan(mix.usage())


def test_sources_are_evenly_interleaved(mix):
    slots = collect_sorted_rows(
        mix.pieces.groupBy("slot", "source_index").sum("n_words")
    )
    slot_ids, sources, n_words = np.array(slots).T
    assert len(set(slot_ids)) == len(slot_ids) and (n_words != 16).sum() <= len(
        set(sources)
    )
    for source in set(sources):
        source_mask = sources == source
        assert np.abs(np.cumsum(source_mask - source_mask.mean())).max() < 8


def test_mixed_document_word_counts_match_usage(mix):
    mixed_docs = mix.documents()
    word_counts = Counter()
    sampled_counts = Counter()
    assert mixed_docs.dtypes == mix.docs.dtypes
    for doc_id, text, n_chars in collect_sorted_rows(
        mixed_docs, "doc_id", "text", "n_chars"
    ):
        assert n_chars == len(text)
        assert any(
            i == doc_id and (full_text or "").startswith(text)
            for i, full_text, _ in ROWS
        )
        word_counts[doc_id] += len(split_words(text))
    for doc_id, n_sampled in collect_sorted_rows(mix.usage(), "doc_id", "taken"):
        sampled_counts[doc_id] += n_sampled
    assert word_counts == sampled_counts


def test_mix_is_independent_of_row_order(spark, mix):
    docs = make_corpus_df(spark, reversed(ROWS)).repartition(5)
    reordered_mix = mix_sources(docs, cyclic_weights(docs, (5, 2, 1)), block_words=16)
    assert collect_sorted_rows(reordered_mix.pieces) == collect_sorted_rows(mix.pieces)


def test_source_without_positive_weight_is_not_sampled(spark):
    docs = make_corpus_df(
        spark, [(i, generate_text(10, i), source) for i, source in enumerate("abcd")]
    )
    weights = spark.createDataFrame(
        [("a", 1), ("b", 0), ("c", None)], "source string, weight int"
    )
    usage = mix_sources(docs, weights).usage()
    assert collect_sorted_rows(usage, "source", "taken") == [
        ("a", 30),
        ("b", 0),
        ("c", 0),
        ("d", 0),
    ]


def test_empty_corpus_produces_empty_mix(spark):
    docs = make_corpus_df(spark, [])
    assert mix_sources(docs, cyclic_weights(docs, (1,))).documents().count() == 0


def test_source_mix_query_meets_targets(spark, folders):
    rows = sql_rows(folders["sf0.01"], "SELECT doc_id, text, source FROM documents")
    assert_meets_targets(
        collect_sorted_rows(queries.source_mix(spark, folders["sf0.01"])), rows
    )
