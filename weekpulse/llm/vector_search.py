"""Approximate nearest neighbour search by cosine similarity, with one pruned graph per shard.

Vectors are hash-partitioned into shards of a fixed target size, so clusters and duplicates do not
cause skew. Every query block searches every shard, the candidates are scored exactly, and the top
results across all shards are kept.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekpulse.llm.batches import lengths_to_offsets, expand_ranges, runs
from weekpulse.llm.pruned_graph import NO_NODE, GraphSettings, build_graph, search_graph
from weekpulse.llm.scratch import materialize

_SHARD_KEY = ["dimensions", "shard"]
_INDEX_SCHEMA = "vec_id long, vector array<double>, dimensions int, shard long, node int, edges array<int>"
_RESULT_SCHEMA = "query_id long, vec_id long, score double"
_QUERIES_PER_BLOCK, _QUERIES_AT_ONCE = 8192, 256


def build_index(
    vectors: DataFrame,
    shard_rows: int = 4096,
    settings: GraphSettings = GraphSettings(),
    path: str | None = None,
) -> DataFrame:
    """Write an index table with the shard, node and edges of every ``vec_id`` and ``embedding``.

    Rows with a null id are dropped, as are vectors that are null, all zero, or contain a null or
    non-finite value. Rows are deduplicated. Identical vectors in a shard share one node, whose
    first row stores the edges. If ``path`` is omitted, the table is written to the shared folder.
    """
    sharded = _assign_partitions(_filter_valid_vectors(vectors), "shard", shard_rows)
    index = sharded.groupBy(_SHARD_KEY).applyInArrow(
        lambda rows: _build_shard_index(settings, rows), _INDEX_SCHEMA
    )
    return materialize(index, "vector-index", path)


def nearest_neighbours(
    index: DataFrame, queries: DataFrame, k: int, beam: int = 96
) -> DataFrame:
    """Return the ``rank``, ``vec_id`` and exact cosine ``score`` of the top ``k`` per ``query_id``.

    Queries use the same input schema and filtering as :func:`build_index`. A query is compared to
    vectors of the same dimension, excluding those with its own id. Ties go to the smaller id. If an
    id has several vectors, the best pair is used. No queries or an empty index give an empty result.
    """
    query_blocks = materialize(
        _assign_partitions(_filter_valid_vectors(queries), "block", _QUERIES_PER_BLOCK),
        "queries",
    )
    group_keys = [*_SHARD_KEY, "block"]
    search = partial(_search_shard, k, max(beam, 2 * k))
    candidates = (
        _replicate_per_partition(index, "block", query_blocks)
        .groupBy(group_keys)
        .cogroup(
            _replicate_per_partition(query_blocks, "shard", index).groupBy(group_keys)
        )
        .applyInArrow(lambda shard, block: search(shard, block), _RESULT_SCHEMA)
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        candidates.groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<double>").alias("vector")
    # Spark orders NaN above infinity, so this comparison also rejects NaN.
    is_finite = F.forall("vector", lambda x: F.abs(x) < float("inf"))
    return (
        vectors.select(F.col("vec_id").cast("long"), vector)
        .filter(
            F.col("vec_id").isNotNull()
            & is_finite
            & F.exists("vector", lambda x: x != 0)
        )
        .distinct()
        .withColumn("dimensions", F.size("vector"))
    )


def _join_dimension_stats(rows: DataFrame, stats: DataFrame) -> DataFrame:
    """Broadcast join ``stats``, which has one row per vector length.

    It stays small because n distinct lengths require about n * n / 2 values in the input.
    """
    return rows.join(F.broadcast(stats), "dimensions")


def _assign_partitions(
    vectors: DataFrame, part: str, rows_per_partition: int
) -> DataFrame:
    partition_counts = vectors.groupBy("dimensions").agg(
        F.ceil(F.count("*") / rows_per_partition).alias(part)
    )
    partition_id = F.pmod(F.xxhash64("vec_id", "vector"), F.col(part))
    columns = "vec_id", "vector", "dimensions", partition_id.alias(part)
    return _join_dimension_stats(vectors, partition_counts).select(*columns)


def _replicate_per_partition(
    rows: DataFrame, part: str, partitioned: DataFrame
) -> DataFrame:
    """Replicate each row once per partition of ``partitioned`` with the same vector dimension."""
    max_partition_ids = partitioned.groupBy("dimensions").agg(F.max(part).alias(part))
    return _join_dimension_stats(rows, max_partition_ids).withColumn(
        part, F.explode(F.sequence(F.lit(0), part))
    )


def _to_scaled_matrix(rows: pa.Table) -> np.ndarray:
    """Scale vectors by powers of two, which preserves cosines and avoids overflow when squaring."""
    vectors = (
        rows["vector"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def _build_shard_index(settings: GraphSettings, rows: pa.Table) -> pa.Table:
    unique_vectors, first_rows, nodes = np.unique(
        _to_scaled_matrix(rows), axis=0, return_index=True, return_inverse=True
    )
    order = np.random.default_rng(0).permutation(len(unique_vectors))
    edges = np.full((len(rows), settings.degree), NO_NODE, np.int32)
    edges[first_rows[order]] = build_graph(
        _normalize_vectors(unique_vectors[order]), settings
    )
    is_edge = edges != NO_NODE
    adjacency_lists = pa.ListArray.from_arrays(
        lengths_to_offsets(is_edge.sum(axis=1)), edges[is_edge]
    )
    with_node_ids = rows.append_column(
        "node", pa.array(order.argsort()[nodes], pa.int32())
    )
    return with_node_ids.append_column("edges", adjacency_lists)


def _search_shard(k: int, beam: int, shard: pa.Table, block: pa.Table) -> pa.Table:
    shard = shard.sort_by([("node", "ascending"), ("vec_id", "ascending")])
    ids = shard["vec_id"].to_numpy()
    nodes = shard["node"].to_numpy()
    first_rows, rows_per_node = runs(nodes)
    vectors = _to_scaled_matrix(shard.take(first_rows))
    edges = shard["edges"].combine_chunks()
    degrees = edges.value_lengths().to_numpy()
    graph = np.full((len(vectors), degrees.max()), NO_NODE, np.int32)
    graph[nodes.repeat(degrees), expand_ranges(np.zeros(len(ids), int), degrees)] = (
        edges.flatten()
    )

    unit_vectors = _normalize_vectors(vectors)
    norms = np.linalg.norm(vectors, axis=1)
    results = []
    for start in range(0, len(block), _QUERIES_AT_ONCE):
        query_batch = block.slice(start, _QUERIES_AT_ONCE)
        queries = _to_scaled_matrix(query_batch)
        beams = search_graph(unit_vectors, graph, _normalize_vectors(queries), beam)
        query_indices = (beams != NO_NODE).nonzero()[0]
        candidates = beams[beams != NO_NODE]
        dot_products = (queries[query_indices] * vectors[candidates]).sum(axis=1)
        scores = dot_products / (
            np.linalg.norm(queries, axis=1)[query_indices] * norms[candidates]
        )

        # Among duplicate vectors, only the k smallest ids other than the query's can make the top k.
        counts = np.minimum(rows_per_node[candidates], k + 1)
        query_ids = query_batch["vec_id"].to_numpy()[query_indices].repeat(counts)
        vec_ids = ids[expand_ranges(first_rows[candidates], counts)]
        results.append(_select_top_k(query_ids, vec_ids, scores.repeat(counts), k))
    return pa.concat_tables(results)


def _select_top_k(
    query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray, k: int
) -> pa.Table:
    order = np.lexsort((vec_ids, -scores, query_ids))
    order = order[vec_ids[order] != query_ids[order]]
    run_starts, counts = runs(query_ids[order])
    top_k = order[expand_ranges(run_starts, np.minimum(counts, k))]
    return pa.table(
        {"query_id": query_ids[top_k], "vec_id": vec_ids[top_k], "score": scores[top_k]}
    )
