"""Candidate neighbours based on shared hubs, generated without enumerating each hub's pairs.

Each pair is assigned to its lowest-degree shared hub. For that hub, a repository is represented by
the prefix of its hub list ending at the hub (the ``circle`` column). The highest-degree hubs thus
have few distinct prefixes, regardless of their repository count. Tasks compare a hub's prefixes in
blocks, and emit a candidate only if fewer than ``k`` smaller repositories share as many hubs.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekpulse.graph.network import ACTOR, REPO
from weekpulse.operators.ranking import top_k
from weekpulse.workspace import checkpoint, save_table, register_pickle_by_value

register_pickle_by_value(__name__)

BLOCK_ROWS = 1024
_HUBS_PER_CHUNK = 4096
_CANDIDATE_SCHEMA = (
    "circle array<long>, other_repo long, other_size long, n_shared long"
)


def hub_candidate_pairs(hub_lists: DataFrame, k: int, min_shared: int) -> DataFrame:
    """Return candidate repository pairs, with ``n_shared`` a lower bound on their shared ``hubs``.

    The count is exact for pairs that share only hubs and are in a repository's top ``k``.
    """
    prefixes = (
        hub_lists.select("*", F.posexplode("hubs").alias("place", ACTOR))
        .filter(F.col("place") + 1 >= min_shared)
        .select(
            REPO, "size", ACTOR, F.slice("hubs", 1, F.col("place") + 1).alias("circle")
        )
    )
    # Keep k + 1 candidates throughout, since one may be a self-match.
    smallest_repos = save_table(
        top_k(prefixes, ["circle"], ["size", REPO], k + 1), "circles"
    )
    block_counts = smallest_repos.groupBy(ACTOR).agg(
        F.ceil(F.count("*") / BLOCK_ROWS).alias("n_blocks")
    )
    hub_repos = smallest_repos.join(checkpoint(block_counts), ACTOR)

    def assign_blocks(df: DataFrame, block_col: str, other_block_col: str) -> DataFrame:
        return (
            df.withColumn(block_col, F.pmod(F.xxhash64(REPO), "n_blocks"))
            .withColumn(
                other_block_col, F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
            )
            .withColumn("is_asking", F.lit(block_col == "asking"))
        )

    candidates = (
        assign_blocks(hub_repos.filter(F.col("rank") == 1), "asking", "offering")
        .unionByName(assign_blocks(hub_repos, "offering", "asking"))
        .groupBy(ACTOR, "asking", "offering")
        .applyInArrow(
            lambda block: _select_top_candidates(block, k + 1, min_shared),
            _CANDIDATE_SCHEMA,
        )
    )
    pairs = prefixes.join(candidates, "circle").filter(
        F.col(REPO) != F.col("other_repo")
    )
    return pairs.drop(ACTOR, "circle")


def _select_top_candidates(
    block: pa.Table, n_candidates: int, min_shared: int
) -> pa.Table:
    """For each query prefix and overlap, select the smallest repos with at least that overlap."""
    queries = block.filter(block["is_asking"])
    candidates = block.filter(pc.invert(block["is_asking"]))
    candidates = candidates.sort_by([("size", "ascending"), (REPO, "ascending")])
    overlaps = _count_shared_hubs(queries["circle"], candidates["circle"])
    is_selected = np.zeros(overlaps.shape, bool)
    for overlap in range(min_shared, overlaps.max(initial=0) + 1):
        is_selected |= (overlaps == overlap) & (
            (overlaps >= overlap).cumsum(axis=1, dtype=np.int32) <= n_candidates
        )
    query_indices, candidate_indices = is_selected.nonzero()
    return pa.table(
        {
            "circle": queries["circle"].take(query_indices),
            "other_repo": candidates[REPO].take(candidate_indices),
            "other_size": candidates["size"].take(candidate_indices),
            "n_shared": overlaps[is_selected],
        }
    )


def _count_shared_hubs(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    """Return a matrix of intersection sizes between the left and right hub lists."""

    def build_incidence_matrix(
        hub_lists: pa.ChunkedArray, target_hubs: np.ndarray
    ) -> np.ndarray:
        hubs = pc.list_flatten(hub_lists).to_numpy()
        row_indices = pc.list_parent_indices(hub_lists).to_numpy()
        is_target = np.isin(hubs, target_hubs)
        matrix = np.zeros((len(hub_lists), len(target_hubs)), np.float32)
        matrix[row_indices[is_target], target_hubs.searchsorted(hubs[is_target])] = 1
        return matrix

    common_hubs = np.intersect1d(
        pc.list_flatten(left).to_numpy(), pc.list_flatten(right).to_numpy()
    )
    overlaps = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(common_hubs), _HUBS_PER_CHUNK):
        hubs = common_hubs[start : start + _HUBS_PER_CHUNK]
        overlaps += (
            build_incidence_matrix(left, hubs) @ build_incidence_matrix(right, hubs).T
        ).astype(np.int64)
    return overlaps
