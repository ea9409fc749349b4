import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    make_corpus_df,
    apply_random_edits,
    read_document_texts,
    edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, collect_sorted_rows
from weekpulse.llm import hyperminhash, near_duplicates, queries
from weekpulse.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups


def expected_groups(rows: list[tuple], threshold: float) -> list[tuple]:
    shingle_sets = [(doc_id, brute_force.shingle_set(text)) for doc_id, text in rows]

    def is_near_duplicate(left: set, right: set) -> bool:
        min_size, max_size = sorted((len(left), len(right)))
        return (
            2 * min_size >= max_size and brute_force.jaccard(left, right) >= threshold
        )

    roots = brute_force.components(shingle_sets, is_near_duplicate)
    return [(i, len(shingles), roots[i], roots[i] == i) for i, shingles in shingle_sets]


def near_duplicate_rows() -> list[tuple]:
    original = generate_text(200, 1)
    edit_chain = [generate_text(150, 2)]
    for step in range(30):
        edit_chain.append(apply_random_edits(edit_chain[-1], 2, step))
    words = [f"w{i}" for i in range(24)]
    return [
        *((i, apply_random_edits(original, i % 5, i)) for i in range(150)),
        *((300 - i, text) for i, text in enumerate(edit_chain)),
        *(
            (400 + i, f"{generate_text(150, 3)} {generate_text(10 + i, 50 + i)}")
            for i in range(30)
        ),
        (500, " ".join(words)),
        (501, " ".join(words[:21])),
        (502, " ".join(words[4:])),
        (510, "Two Words"),
        (511, "two\twords\n"),
        (512, "words two"),
        (513, "É"),
        (514, "é"),
        (None, original),
        (950, apply_random_edits(generate_text(60_000, 903), 100, 0)),
        *edge_case_rows(),
    ]


@pytest.mark.parametrize("block", [8, 1024])
def test_groups_match_brute_force_across_block_sizes(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "_SKETCHES_PER_BLOCK", block)
    monkeypatch.setattr(near_duplicates, "_TEXTS_PER_BLOCK", block)
    rows = near_duplicate_rows()
    actual = collect_sorted_rows(
        near_duplicate_groups(make_corpus_df(spark, rows), 0.85)
    )
    assert_same_rows(actual, expected_groups(rows, 0.85))
    assert {(501, 17, 500, False), (502, 16, 502, True)} <= set(actual)


def test_dedup_keeps_one_document_per_group(spark):
    text = generate_text(200, 1)
    docs_df = make_corpus_df(
        spark,
        [
            (1, text),
            (1, text),
            (2, apply_random_edits(text, 3, 0)),
            (3, None),
            (4, None),
        ],
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == [
        (1, text),
        (3, None),
        (4, None),
    ]


def test_empty_corpus_returns_no_rows(spark):
    assert near_duplicate_groups(make_corpus_df(spark, [])).count() == 0


def test_query_matches_brute_force(spark, folders):
    actual = collect_sorted_rows(
        queries.near_duplicate_groups(spark, folders["sf0.01"])
    )
    assert actual == expected_groups(read_document_texts(folders["sf0.01"]), 0.85)


def make_sketches(hash_sets: np.ndarray) -> np.ndarray:
    return hyperminhash.sketch_sets(
        np.sort(hash_sets).ravel(), np.full(len(hash_sets), hash_sets.shape[1])
    )


@pytest.mark.parametrize("size", [20, 300, 5000])
def test_estimates_and_band_match_rate_track_jaccard_index(size):
    hashes = np.random.default_rng(0).integers(
        0, 2**64, (400, size + size // 4), np.uint64
    )
    left = make_sketches(hashes[:, :size])
    right = make_sketches(hashes[:, -size:])
    estimates = [
        hyperminhash.estimate_jaccard(
            left_sketch, size, right_sketch[None], np.array([size])
        )
        for left_sketch, right_sketch in zip(left, right)
    ]
    band_matches = hyperminhash.band_keys(left, 2) == hyperminhash.band_keys(right, 2)
    assert np.mean(estimates) == pytest.approx(0.6, abs=0.01)
    assert band_matches.mean() == pytest.approx(0.6**2, abs=0.02)


@pytest.mark.parametrize("size", [200, 5000])
def test_random_collisions_match_expected_rate(size):
    sketches = make_sketches(
        np.random.default_rng(0).integers(0, 2**64, (600, size), np.uint64)
    )
    left = sketches[:300, None]
    right = sketches[None, 300:]
    observed = ((left == right) & (left > 0)).sum(axis=2).mean()
    expected = hyperminhash.expected_collisions(size, np.array([size]))[0]
    assert observed == pytest.approx(expected, rel=0.1)
