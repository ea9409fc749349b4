"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each iteration ranks nodes by a new hash and merges every node into the lowest-ranked node known
to be reachable from it. This shrinks any graph by a constant fraction, so even a long path needs
only a logarithmic number of iterations, each on less data than the last. This implementation also
follows edges transitively within each task, which eliminates most of those iterations.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekpulse.workspace import revolving_table, save_table, register_pickle_by_value

register_pickle_by_value(__name__)

# At the default Arrow batch size, a task holds two million edges in memory at a time.
_BATCHES_PER_CHUNK = 200
_REACHABLE_SCHEMA = "node long, other long, other_rank long"


def with_component_roots(
    nodes: DataFrame, node_col: str, edges: DataFrame
) -> DataFrame:
    """Add a ``root`` column identifying each node's component. ``edges`` has two long columns."""
    save_edges = revolving_table(nodes.sparkSession, "edges")
    save_reachable = revolving_table(nodes.sparkSession, "reach")
    mappings = [nodes.withColumn("root", F.col(node_col))]
    while not (edges := save_edges(_deduplicate_edges(edges))).isEmpty():
        ranks = [
            F.xxhash64(F.lit(len(mappings)), col).alias(f"{col}_rank")
            for col in edges.columns
        ]
        reachable = save_reachable(
            edges.select("*", *ranks).mapInArrow(_find_local_roots, _REACHABLE_SCHEMA)
        )
        root = F.min_by("other", "other_rank").alias("root")
        mapping = save_table(reachable.groupBy("node").agg(root), "merges")
        mappings.append(mapping)
        edges = (
            reachable.join(mapping, "node")
            .select("root", "other")
            .distinct()
            .join(mapping.toDF("other", "other_root"), "other")
            .select("root", "other_root")
        )

    # Compose the mappings in reverse order so that the large tables are joined last.
    roots = mappings.pop()
    while mappings:
        roots = _compose_root_mappings(mappings.pop(), roots)
    return roots


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    endpoint_cols = edges.columns
    return (
        edges.select(
            F.least(*endpoint_cols).alias("node"),
            F.greatest(*endpoint_cols).alias("other"),
        )
        .filter(F.col("node") != F.col("other"))
        .distinct()
    )


def _find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest-ranked node reachable within each chunk of edges."""
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        columns = np.array(
            [column.to_numpy() for column in pa.Table.from_batches(chunk).columns]
        )
        # The hash is one-to-one on longs, so a rank uniquely identifies a node.
        ranks, first_indices, endpoints = np.unique(
            columns[2:], return_index=True, return_inverse=True
        )
        nodes = columns[:2].ravel()[first_indices]
        endpoints = endpoints.reshape(2, -1)
        parents = np.arange(len(nodes))
        while (endpoints[0] != endpoints[1]).any():
            np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
            while (parents != parents[parents]).any():
                parents = parents[parents]
            endpoints = parents[endpoints]
        yield pa.record_batch(
            {"node": nodes, "other": nodes[parents], "other_rank": ranks[parents]}
        )


def _compose_root_mappings(mapping: DataFrame, next_mapping: DataFrame) -> DataFrame:
    return (
        mapping.join(
            next_mapping.select("node", "root").toDF("root", "next_root"),
            "root",
            "left",
        )
        .withColumn("root", F.coalesce("next_root", "root"))
        .drop("next_root")
    )
