import hashlib
import os
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpora import (
    make_corpus_df,
    read_document_texts,
    edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, collect_sorted_rows
from weekpulse.llm import queries
from weekpulse.llm.anchors import iter_fragments
from weekpulse.llm.batches import flatten_bytes, expand_ranges, runs
from weekpulse.llm.repeats import _find_repeats_in_shards, find_repeats, remove_repeats
from weekpulse.llm.suffix_array import permuted_common_prefixes, suffix_array

small_alphabet_bytes = st.lists(st.sampled_from([0, 1, 2, 255]), max_size=60).map(bytes)


@settings(deadline=None, database=None, max_examples=300)
@given(small_alphabet_bytes | st.binary(max_size=60), st.integers(1, 4))
def test_suffix_and_lcp_arrays_match_naive_sort(pattern, n_repeats):
    text = pattern * n_repeats
    data = np.frombuffer(text, np.uint8)
    expected_order = sorted(range(len(text)), key=lambda start: text[start:])
    adjacent_pairs = zip([len(text), *expected_order], expected_order)
    expected_lcp = [
        len(os.path.commonprefix([text[a:], text[b:]])) for a, b in adjacent_pairs
    ]
    suffixes = suffix_array(data)
    assert suffixes.tolist() == expected_order
    assert permuted_common_prefixes(data, suffixes)[suffixes].tolist() == expected_lcp


def test_suffix_array_is_sorted_with_alternating_long_and_short_blocks():
    text = f"{generate_text(4000, 1)}{'a' * 700}{generate_text(4000, 1)}{'ab' * 400}{generate_text(900, 2)}".encode()
    order = suffix_array(np.frombuffer(text, np.uint8)).tolist()
    assert sorted(order) == list(range(len(text)))
    assert all(text[a:] < text[b:] for a, b in zip(order, order[1:]))


def test_single_symbol_run_does_not_require_one_block_per_suffix():
    with patch("weekpulse.llm.suffix_array.runs", wraps=runs) as runs_spy:
        suffixes = suffix_array(np.full(5000, ord("a"), np.uint8))
    assert suffixes.tolist() == list(reversed(range(5000)))
    assert runs_spy.call_count < 50


def test_shard_sorts_identical_passages_once_and_reports_all_duplicates():
    passage = generate_text(60, 1).encode()
    locations = {"id": [1, 1, 2, 3], "variant": [0] * 4, "start": [900, 5, 0, 7]}
    shard = pa.record_batch(
        {"shard": [0] * 4, **locations, "bytes": [passage] * 3 + [passage[3:]]}
    )
    with patch(
        "weekpulse.llm.repeats.suffix_array", wraps=suffix_array
    ) as suffix_array_spy:
        actual = pa.concat_batches(list(_find_repeats_in_shards(100, iter([shard]))))
    n_windows = len(passage) - 99
    assert sorted(zip(*actual.to_pydict().values())) == [
        (1, 0, 900, n_windows),
        (2, 0, 0, n_windows),
        (3, 0, 7, n_windows - 3),
    ]
    assert sum(len(call.args[0]) for call in suffix_array_spy.call_args_list) < 2 * len(
        passage
    )


@pytest.mark.parametrize("anchor_bytes", [32, 100])
def test_fragment_batches_cover_all_windows_within_size_bounds(anchor_bytes):
    data, offsets = flatten_bytes(
        pa.array([generate_text(60_000, seed) for seed in range(3)])
    )
    batches = list(iter_fragments(data, offsets, 100, anchor_bytes))
    window_starts = np.concatenate(
        [expand_ranges(batch.begins, batch.n_windows) for batch in batches]
    )
    assert np.array_equal(
        window_starts, expand_ranges(offsets[:-1], np.diff(offsets) - 99)
    )
    batch_sizes = [(batch.n_windows + 99).sum() for batch in batches]
    assert 2**20 < min(batch_sizes[:-1]) and max(batch_sizes) < 2**23


def repetitive_rows() -> list[tuple]:
    passage = generate_text(60, 1)
    line = generate_text(11, 2)
    ascii_bytes = generate_text(40, 3).encode("ascii", "ignore")
    return [
        *(
            (i, f"{generate_text(30, 10 + i)} {passage} {generate_text(i, 50 + i)}")
            for i in range(8)
        ),
        *(
            (
                10 + i,
                f"{generate_text(20, 100 + i)}\n{line}\n{generate_text(20, 200 + i % 30)}",
            )
            for i in range(40)
        ),
        *((60 + i, generate_text(50, 4)) for i in range(40)),
        (110, "a" * 70_000),
        (111, "ab" * 300 + "é" * 200),
        (112, f"<{ascii_bytes[:100].decode()}>"),
        (113, f"[{ascii_bytes[:99].decode()}]"),
        (114, ascii_bytes[:100].decode()),
        (115, generate_text(10, 5)),
        (116, generate_text(10, 6)),
        (117, generate_text(10, 5) + generate_text(10, 6)),
        (950, generate_text(60_000, 903)[200_000:300_000]),
        (None, passage),
        *edge_case_rows(),
    ]


@pytest.mark.parametrize(
    "window, hot_count, shard_bytes",
    [(100, 32, 2**20), (100, 2, 20_000), (13, 500, 50_000)],
)
def test_spans_match_brute_force_regardless_of_partitioning(
    spark, window, hot_count, shard_bytes
):
    rows = repetitive_rows()
    repeats_df = find_repeats(
        make_corpus_df(spark, rows), window, hot_count, shard_bytes
    )
    repeats_df = repeats_df.select("row.doc_id", "kept", "spans.start", "spans.stop")
    expected = [
        (
            doc_id,
            retained_bytes,
            [start for start, _ in spans],
            [stop for _, stop in spans],
        )
        for doc_id, spans, retained_bytes in brute_force.remove_repeated_spans(
            rows, window
        )
    ]
    assert_same_rows(collect_sorted_rows(repeats_df), expected)


def test_remove_repeats_preserves_schema_and_utf8_boundaries(spark):
    passage = generate_text(40, 1)
    docs_df = make_corpus_df(
        spark, [(1, f"{passage}é"), (2, f"x{passage}è!"), (3, None), (4, passage)]
    )
    cleaned_df = remove_repeats(docs_df)
    assert cleaned_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(cleaned_df, "doc_id", "text", "n_chars", "spans") == [
        (1, f"{passage}é", len(passage) + 1, "extra"),
        (2, "xè!", 3, "extra"),
        (3, None, None, "extra"),
        (4, "", 0, "extra"),
    ]


def test_empty_corpus_returns_no_rows(spark):
    assert remove_repeats(make_corpus_df(spark, [])).count() == 0


def test_query_matches_brute_force(spark, folders):
    rows = read_document_texts(folders["sf0.01"])
    sizes = {doc_id: len(text.encode()) for doc_id, text in rows}
    expected = [
        (
            i,
            sizes[i],
            sizes[i] - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for i, spans, retained_bytes in brute_force.remove_repeated_spans(rows, 100)
    ]
    assert (
        collect_sorted_rows(queries.repeated_passages(spark, folders["sf0.01"]))
        == expected
    )
