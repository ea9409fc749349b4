import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.corpora import (
    make_corpus_df,
    apply_random_edits,
    edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, collect_sorted_rows
from weekpulse.llm.spot_signatures import (
    SpotSettings,
    fingerprint,
    jaccard_similarity,
    find_matching_groups,
)


def reference_signatures(
    text: str | None, settings: SpotSettings = SpotSettings()
) -> set[tuple]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
    stopwords = {*settings.anchors, *settings.fillers}
    has_anchor = not set(settings.anchors).isdisjoint(words)
    signatures, next_words = set(), []
    for position, word in reversed(list(enumerate(words))):
        if word in settings.anchors or position == 0 or not has_anchor:
            signatures.add((word, *next_words[settings.stride - 1 :: settings.stride]))
        if word not in stopwords:
            next_words = [word, *next_words][: settings.chain_words * settings.stride]
    return signatures


@pytest.mark.parametrize(
    ("settings", "threshold"),
    [(SpotSettings(), 0), (SpotSettings(chain_words=2, stride=2), 0.6)],
)
def test_similarity_matches_jaccard_index_of_reference_signatures(
    spark, settings, threshold
):
    original = generate_text(300, 1)
    texts = [
        None,
        "",
        "?!",
        "the",
        "home | shop | cart",
        "home | shop | help",
        generate_text(300, 2),
    ]
    texts += [
        original,
        original.title() + ".",
        original[:900],
        original + generate_text(20_000, 3),
    ]
    texts += [apply_random_edits(original, n_edits, 0) for n_edits in (1, 10, 60)]
    pairs = list(combinations(texts, 2))
    pairs_df = spark.createDataFrame(pairs, "one string, other string")
    fingerprints = (fingerprint(column, settings) for column in pairs_df.columns)
    actual = (
        pairs_df.select(jaccard_similarity(*fingerprints, threshold))
        .toArrow()[0]
        .to_pylist()
    )

    signatures = {text: reference_signatures(text, settings) for text in texts}
    similarities = [
        (
            1
            if signatures[a] == signatures[b]
            else brute_force.jaccard(signatures[a], signatures[b])
        )
        for a, b in pairs
    ]
    assert actual == pytest.approx(
        [similarity * (similarity >= threshold) for similarity in similarities]
    )


def test_fingerprint_depends_only_on_text(spark):
    docs_df = make_corpus_df(
        spark, [(i, generate_text(50, i % 4)) for i in range(20)] + edge_case_rows()
    )
    fingerprint_rows = collect_sorted_rows(
        docs_df.select("text", fingerprint(F.col("text")).alias("spots")).distinct()
    )
    assert len(fingerprint_rows) == len(dict(fingerprint_rows))
    assert all(
        len(signatures) == 16 * len(reference_signatures(text))
        for text, signatures in fingerprint_rows
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_candidate_pruning_preserves_all_matches(spark, threshold):
    original = generate_text(300, 1)
    rows = [(i, apply_random_edits(original, 2 * i, i)) for i in range(40)]
    rows += [(100 + i, generate_text(round(20 * 1.22**i), 2)) for i in range(20)]
    rows += [(200, original), (None, original), *edge_case_rows()]
    signature_sets = [(doc_id, reference_signatures(text)) for doc_id, text in rows]
    roots = brute_force.components(
        signature_sets, lambda a, b: brute_force.jaccard(a, b) >= threshold
    )
    actual = collect_sorted_rows(
        find_matching_groups(make_corpus_df(spark, rows), threshold)
    )
    assert_same_rows(actual, [(doc_id, roots[doc_id]) for doc_id, _ in rows])


def test_empty_corpus_returns_no_rows(spark):
    assert find_matching_groups(make_corpus_df(spark, [])).count() == 0
