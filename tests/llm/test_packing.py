import os
import zlib
from collections import Counter
from functools import cache
from itertools import accumulate, groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpora import (
    make_corpus_df,
    read_document_texts,
    edge_case_rows,
    generate_text,
)
from tests.support import collect_sorted_rows
from weekpulse.llm import queries
from weekpulse.llm.pack_plan import (
    pack_best_fit,
    enumerate_exact_patterns,
    solve_pattern_counts,
    plan_packs,
)
from weekpulse.llm.packing import assemble_sequences, pack_pieces
from weekpulse.llm.tokens import Encoder, tokenize_into_pieces


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def loaded(file: str) -> tuple[Tokenizer, Encoder]:
    return Tokenizer.from_file(file), Encoder(Path(file).read_text("utf-8"))


def reference_token_ids(text: str | None, file: str | None = None) -> list[int]:
    return (
        loaded(file or tokenizer_file())[0]
        .encode(text or "", add_special_tokens=False)
        .ids
    )


def assert_contiguous(packed_table: pa.Table, window: int) -> int:
    rows = collect_sorted_rows(packed_table, "sequence_id", "offset", "length")
    sequences = [list(pieces) for _, pieces in groupby(rows, key=lambda row: row[0])]
    for sequence_id, pieces in enumerate(sequences):
        ends = list(accumulate(length for _, _, length in pieces))
        assert [row[:2] for row in pieces] == [
            (sequence_id, start) for start in [0, *ends[:-1]]
        ]
        assert ends[-1] <= window
    return len(sequences)


whitespace_chars = [
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "\x00",
    "\x1c",
    "\x7f",
    "\x85",
    "\xa0",
    " ",
    "　",
]
edge_case_strings = [
    *whitespace_chars,
    "a",
    "the",
    "'s",
    "'",
    "1",
    "é",
    "!",
    "<",
    "<|endoftext|>",
    "😀",
    "語",
    "—",
]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(edge_case_strings), max_size=25).map("".join),
        min_size=1,
    )
)
def test_encoder_matches_reference_tokenizer(name, texts):
    file = tokenizer_file(name)
    token_ids, counts = loaded(file)[1].encode(pa.array(texts))
    actual = [part.tolist() for part in np.split(token_ids, np.cumsum(counts)[:-1])]
    assert actual == [reference_token_ids(text, file) for text in texts]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 30) | st.integers(0, 10**12), min_size=1, max_size=24))
def test_pack_plan_preserves_length_histogram(counts):
    packed_counts = Counter()
    for pattern, pattern_count in plan_packs(np.array([0, *counts]), 3).items():
        assert 0 < sum(pattern) <= len(counts) and pattern_count > 0
        for length in pattern:
            packed_counts[length] += pattern_count
    assert [packed_counts[length + 1] for length in range(len(counts))] == counts


def test_least_squares_solution_is_optimal():
    histogram = np.append(0, np.random.default_rng(0).integers(0, 1000, 40)).astype(
        float
    )
    patterns = np.array(
        [(*pattern, 0, 0)[:3] for pattern in enumerate_exact_patterns(40, 3, 40)]
    )
    selected, pattern_counts = solve_pattern_counts(patterns, histogram)
    residual = histogram - np.bincount(
        patterns[selected].ravel(), pattern_counts.repeat(3), len(histogram)
    )
    neg_gradient = np.append(0, residual[1:])[patterns].sum(axis=1)
    assert (
        pattern_counts.min() >= 0
        and neg_gradient.max() < 1e-5
        and neg_gradient[selected].min() > -1e-5
    )


def test_least_squares_finds_perfect_packing_missed_by_best_fit():
    histogram = np.bincount([51, 26, 23] * 600 + [40, 30, 30] * 300, minlength=101)
    assert (
        plan_packs(histogram, 3).total()
        == 900
        < pack_best_fit(histogram.tolist()).total()
    )


@pytest.mark.parametrize("window", [64, 1001])
def test_sequences_contain_every_token_exactly_once(spark, window):
    rows = [(i, generate_text(3 * i, i)) for i in range(120)] + edge_case_rows()
    pieces_df = tokenize_into_pieces(
        make_corpus_df(spark, rows), tokenizer_file(), window, end_id=1
    )
    conflicting_columns = dict.fromkeys(
        ["class", "rank", "offset", "piece"], F.lit("extra")
    )
    packed_df = pack_pieces(pieces_df.withColumns(conflicting_columns), window)
    assert_contiguous(packed_df.toArrow(), window)

    actual, expected = Counter(), Counter()
    for token_ids, lengths in collect_sorted_rows(
        assemble_sequences(packed_df, window, pad_id=7), "ids", "lengths"
    ):
        *parts, padding = np.split(np.frombuffer(token_ids, "<u4"), np.cumsum(lengths))
        assert len(token_ids) == 4 * window and set(padding) <= {7}
        actual.update(tuple(part.tolist()) for part in parts)
    for token_ids in ((*reference_token_ids(text), 1) for _, text in rows):
        expected.update(
            token_ids[start : start + window]
            for start in range(0, len(token_ids), window)
        )
    assert actual == expected


def test_empty_corpus_returns_no_pieces(spark):
    assert queries.packing_manifest(make_corpus_df(spark, [])).count() == 0


def test_rejects_oversized_and_null_length_pieces(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(spark.createDataFrame([(9,), (None,), (8,)], "length long"), 8)


def test_query_packs_all_tokens_with_low_padding(spark, folders):
    packed_table = queries.packed_pieces(spark, folders["sf0.01"]).toArrow()
    expected = []
    for doc_id, text in read_document_texts(folders["sf0.01"]):
        token_ids = np.array([*reference_token_ids(text), 1], "<u4")
        for start in range(0, len(token_ids), 2048):
            piece = token_ids[start : start + 2048]
            expected.append(
                (doc_id, start, len(piece), zlib.crc32(piece), len(token_ids))
            )
    assert (
        collect_sorted_rows(
            packed_table, "doc_id", "start", "length", "ids_crc32", "doc_tokens"
        )
        == expected
    )
    assert sum(row[2] for row in expected) > 0.99 * 2048 * assert_contiguous(
        packed_table, 2048
    )
