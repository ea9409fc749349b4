import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, collect_sorted_rows, sql_rows
from weekpulse.llm import queries, vector_search
from weekpulse.llm.pruned_graph import GraphSettings, robust_prune
from weekpulse.llm.vector_search import build_index, nearest_neighbours

SCHEMA = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})


def make_vectors_df(spark, rows: list[tuple]):
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    conflicting_columns = dict.fromkeys(
        ["vector", "shard", "node", "rank", "score"], F.lit("extra")
    )
    return spark.createDataFrame(table).withColumns(conflicting_columns)


def recall(neighbours: list[tuple], rows: list[tuple], query_stride: int) -> float:
    """Assert that scores are exact and sorted, then return recall@5 against brute-force search."""
    vectors = np.array([vector for _, vector in rows])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    query_ids = range(0, len(rows), query_stride)
    assert [row[:2] for row in neighbours] == [
        (i, rank) for i in query_ids for rank in range(1, 6)
    ]
    assert neighbours == sorted(neighbours, key=lambda row: (row[0], -row[3], row[2]))
    hits = []
    for query_id, _, vec_id, score in neighbours:
        similarities = vectors @ vectors[query_id]
        assert vec_id != query_id and score == pytest.approx(
            similarities[vec_id], abs=1e-12
        )
        hits.append(similarities[vec_id] >= np.sort(similarities)[-6] - 1e-12)
    return np.mean(hits)


def test_query_has_high_recall(spark, folders):
    rows = sql_rows(folders["sf0.1"], "SELECT vec_id, embedding FROM embeddings")
    assert (
        recall(
            collect_sorted_rows(queries.nearest_vectors(spark, folders["sf0.1"])),
            rows,
            50,
        )
        >= 0.97
    )


def test_recall_holds_across_shards_and_blocks_with_clusters_and_duplicates(
    spark, monkeypatch
):
    monkeypatch.setattr(vector_search, "_QUERIES_PER_BLOCK", 100)
    rng = np.random.default_rng(0)
    random_vectors = rng.normal(size=(2000, 32))
    clustered_vectors = random_vectors[np.arange(1000) % 4] + rng.normal(
        0, 0.05, (1000, 32)
    )
    rows = list(
        enumerate(
            np.vstack(
                [random_vectors, clustered_vectors, [random_vectors[9]] * 1500]
            ).tolist()
        )
    )
    vectors_df = make_vectors_df(spark, rows)
    index_df = build_index(vectors_df, shard_rows=1500)
    assert (
        index_df.count() == len(rows)
        and index_df.select("shard").distinct().count() == 3
    )
    neighbours = collect_sorted_rows(
        nearest_neighbours(index_df, vectors_df.filter("vec_id % 20 = 0"), 5)
    )
    assert recall(neighbours, rows, 20) >= 0.97
    assert [row[2] for row in neighbours if row[0] == 3000] == [
        9,
        3001,
        3002,
        3003,
        3004,
    ]


def test_skips_invalid_vectors_and_matches_only_equal_dimensions(spark):
    valid_rows = [
        (0, [1, 0]),
        (1, [3e200, 4e200]),
        *[(2, [2.0**-700, 0])] * 2,
        (3, [1, 2, 3]),
    ]
    invalid_vectors = [None, [], [0, 0], [1, None], [1, math.nan], [-math.inf, 1]]
    vectors_df = make_vectors_df(
        spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1, 0])]
    )
    assert_same_rows(
        collect_sorted_rows(nearest_neighbours(build_index(vectors_df), vectors_df, 5)),
        [(0, 1, 2, 1.0), (0, 2, 1, 0.6), (1, 1, 0, 0.6), (1, 2, 2, 0.6), (2, 1, 0, 1.0)]
        + [(2, 2, 1, 0.6)],
    )


def test_empty_index_returns_no_rows(spark):
    index_df = build_index(make_vectors_df(spark, []))
    assert (
        nearest_neighbours(index_df, make_vectors_df(spark, [(0, [1.0])]), 5).count()
        == 0
    )


@pytest.mark.parametrize(("alpha", "expected"), [(1.0, [1, 3, -1]), (1.2, [1, 3, 4])])
def test_pruning_keeps_diverse_edges_and_higher_alpha_keeps_long_edges(alpha, expected):
    angles = np.radians([0, 10, 12, -20, 90])
    unit_vectors = np.column_stack([np.cos(angles), np.sin(angles)]).astype(np.float32)
    settings = GraphSettings(degree=3, alpha=alpha)
    neighbours = robust_prune(
        unit_vectors, np.array([0]), np.array([[4, -1, 2, 1, 3]]), settings
    )
    assert neighbours.tolist() == [expected]
