"""Find the connected components of a similarity graph without enumerating all similar pairs.

Candidates arrive as groups of nodes. Each task compares bounded blocks of a group, skips pairs that
are already connected, and returns one edge per node. A large group of near duplicates therefore
takes linear work: a few hub nodes are replicated to all its blocks to connect them, and only the
members left unconnected are compared with the other blocks. Connectivity is fully preserved.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekpulse.graph.contraction import with_component_roots
from weekpulse.graph.network import repartition_without_coalescing
from weekpulse.llm.batches import (
    Batches,
    coalesce_batches,
    lengths_to_offsets,
    expand_ranges,
    rebatch_by_key,
)
from weekpulse.llm.scratch import Save
from weekpulse.llm.words import sorted_sets

# Takes a task's rows and returns a predicate that tests which candidate rows match a given row.
Matcher = Callable[[pa.RecordBatch], Callable[[int, np.ndarray], np.ndarray]]

# Approximate fraction of a block filled by sampled hubs. A group's first node is always a hub.
_HUB_SHARE = 1 / 8


def deduplicate_nodes(docs: DataFrame, save: Save) -> tuple[DataFrame, DataFrame]:
    """Return one ``node`` (the minimum ``doc_id``) per ``digest``, and edges to its duplicates.

    The other columns are carried over to the nodes and must be determined by the digest.
    """
    other_cols = [
        F.first(name).alias(name) for name in docs.drop("doc_id", "digest").columns
    ]
    nodes = save(docs.groupBy("digest").agg(F.min("doc_id").alias("node"), *other_cols))
    duplicates = docs.join(nodes, "digest").filter(F.col("doc_id") != F.col("node"))
    return nodes.drop("digest"), save(duplicates.select("doc_id", "node"))


def candidate_groups(keys: DataFrame, save: Save) -> DataFrame:
    """Build a ``group`` for each ``key`` with multiple nodes, deduplicating identical groups."""
    shared_keys = (
        keys.groupBy("key")
        .agg(
            F.count("*").alias("n_nodes"), F.bit_xor(F.xxhash64("node")).alias("group")
        )
        .filter(F.col("n_nodes") > 1)
    )
    return keys.join(save(shared_keys), "key").select("group", "node").distinct()


def link_groups(
    groups: DataFrame, nodes: DataFrame, weight: Column, matcher: Matcher, save: Save
) -> DataFrame:
    """Return edges with the same connectivity as all matching pairs within ``groups``.

    ``nodes`` holds the columns the matcher reads for each ``node``. ``weight`` is an expression
    over those columns giving the fraction of a block that the node occupies.
    """
    node_weights = nodes.select("node", F.least(weight, F.lit(1.0)).alias("weight"))
    members = save(
        _assign_blocks(
            save(groups.join(node_weights, "node")), "block", "n_blocks", save
        )
    )
    nodes_per_hub = F.ceil(F.col("n_blocks") / _HUB_SHARE)
    is_hub = F.col("is_first") | (
        F.pmod(F.xxhash64("node", "group"), nodes_per_hub) == 0
    )
    target_blocks = F.when(is_hub, _index_sequence("n_blocks")).otherwise(
        F.array("block")
    )
    assignments = members.withColumn("leads", is_hub).withColumn(
        "block", F.explode(target_blocks)
    )
    edges = save(
        _compare(
            assignments, ["block"], nodes, partial(_spanning_edges, matcher, False)
        )
    )

    multi_block = members.filter(F.col("n_blocks") > 1)
    if not multi_block.isEmpty():
        block_pairs = _build_block_pairs(
            multi_block, _outside_largest_component(multi_block, edges, save), save
        )
        link_across = partial(_spanning_edges, matcher, True)
        edges = edges.union(
            save(_compare(block_pairs, ["block", "turn"], nodes, link_across))
        )
    return edges.filter(F.col("node") != F.col("root")).select("node", "root")


def make_jaccard_predicate(
    elements: pa.Array, row_indices: np.ndarray, n_rows: int, threshold: float
) -> Callable:
    """Build an exact Jaccard predicate over ``elements`` grouped by ascending ``row_indices``.

    Pairs whose set sizes cannot reach the threshold are pruned before comparing elements.
    """
    encoded = elements.dictionary_encode()
    members, sizes = sorted_sets(encoded.indices.to_numpy(), row_indices, n_rows)
    offsets = lengths_to_offsets(sizes)

    def is_linked(row: int, candidates: np.ndarray) -> np.ndarray:
        min_sizes = np.minimum(sizes[candidates], sizes[row])
        max_sizes = np.maximum(sizes[candidates], sizes[row])
        n_compared = np.where(
            min_sizes / np.maximum(max_sizes, 1) >= threshold, sizes[candidates], 0
        )
        is_member = np.zeros(len(encoded.dictionary), bool)
        is_member[members[offsets[row] : offsets[row + 1]]] = True
        cumulative_hits = lengths_to_offsets(
            is_member[members[expand_ranges(offsets[candidates], n_compared)]]
        )
        n_shared = np.diff(cumulative_hits[lengths_to_offsets(n_compared)])
        return n_shared / np.maximum(min_sizes + max_sizes - n_shared, 1) >= threshold

    return is_linked


def components(edges: DataFrame, save: Save) -> DataFrame:
    """Label each ``node`` in ``edges`` with its smallest reachable node as ``component``."""
    nodes = edges.select(F.explode(F.array(*edges.columns)).alias("node")).distinct()
    node_roots = save(with_component_roots(nodes, "node", edges))
    component_ids = node_roots.groupBy("root").agg(F.min("node").alias("component"))
    return node_roots.join(_materialize_totals(component_ids, save), "root").drop(
        "root"
    )


def with_component_id(docs: DataFrame, edges: DataFrame, save: Save) -> DataFrame:
    """Add ``component_id``: the smallest id reachable from each ``doc_id``, including itself."""
    doc_components = components(edges, save).toDF("doc_id", "component_id")
    component_id = F.coalesce("component_id", "doc_id")
    return docs.join(doc_components, "doc_id", "left").withColumn(
        "component_id", component_id
    )


def _materialize_totals(totals: DataFrame, save: Save) -> DataFrame:
    """Save group totals, one file per core. Joining an aggregate directly blocks skew splitting."""
    return save(totals.coalesce(totals.sparkSession.sparkContext.defaultParallelism))


def _index_sequence(count_col: str) -> Column:
    return F.sequence(F.lit(0), F.col(count_col) - 1)


def _assign_blocks(
    members: DataFrame, block_col: str, n_blocks_col: str, save: Save
) -> DataFrame:
    totals = members.groupBy("group").agg(
        F.ceil(F.sum("weight")).alias(n_blocks_col), F.min("node").alias("first")
    )
    return (
        members.join(_materialize_totals(totals, save), "group")
        .withColumn(block_col, F.pmod(F.xxhash64("group", "node"), F.col(n_blocks_col)))
        .withColumn("is_first", F.col("node") == F.col("first"))
        .drop("first")
    )


def _outside_largest_component(
    members: DataFrame, edges: DataFrame, save: Save
) -> DataFrame:
    """Return the members not known to belong to their group's largest component."""
    sizes = edges.groupBy("group", "root").count()
    largest_roots = sizes.groupBy("group").agg(
        F.max(F.struct("count", "root"))["root"].alias("root")
    )
    connected = edges.join(_materialize_totals(largest_roots, save), ["group", "root"])
    return save(members.join(connected, ["group", "node"], "left_anti"))


def _build_block_pairs(
    members: DataFrame, unconnected: DataFrame, save: Save
) -> DataFrame:
    """Split unconnected nodes into blocks (``turn``) and pair each with all its group's blocks."""
    probes = _assign_blocks(unconnected, "turn", "n_turns", save)
    targets = members.join(
        _materialize_totals(probes.select("group", "n_turns").distinct(), save), "group"
    )
    replicated_probes = probes.withColumn(
        "block", F.explode(_index_sequence("n_blocks"))
    )
    replicated_targets = targets.withColumn(
        "turn", F.explode(_index_sequence("n_turns"))
    )
    return replicated_probes.withColumn("leads", F.lit(True)).unionByName(
        replicated_targets.withColumn("leads", F.lit(False))
    )


def _compare(
    assignments: DataFrame, task_cols: list[str], nodes: DataFrame, link_fn: Callable
) -> DataFrame:
    tasks = assignments.select(
        F.xxhash64("group", *task_cols).alias("task"), "group", "node", "leads"
    )
    return (
        repartition_without_coalescing(tasks.join(nodes, "node"), "task")
        .sortWithinPartitions("task", F.desc("leads"), "node")
        .mapInArrow(
            lambda batches: coalesce_batches(link_fn(batches)),
            "group long, node long, root long",
        )
    )


def _spanning_edges(matcher: Matcher, only_across: bool, batches: Batches) -> Batches:
    """Yield an edge from each row to the first row of its component within the task.

    With ``only_across``, only pairs with exactly one ``leads`` row are compared.
    """
    for rows in rebatch_by_key(batches, "task"):
        is_linked = matcher(rows)
        roots = np.arange(len(rows))
        n_probes = rows["leads"].true_count
        for row in range(n_probes if only_across else len(rows) - 1):
            start = n_probes if only_across else row + 1
            candidates = start + (roots[start:] != roots[row]).nonzero()[0]
            if len(candidates) and len(
                linked := candidates[is_linked(row, candidates)]
            ):
                merge_mask = np.zeros(len(rows), bool)
                merge_mask[roots[linked]] = merge_mask[roots[row]] = True
                roots[merge_mask[roots]] = merge_mask.argmax()
        yield rows.select(["group", "node"]).append_column(
            "root", rows["node"].take(roots)
        )
