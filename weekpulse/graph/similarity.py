"""Set similarity join to find repository pairs with similar actor sets.

Candidates come from prefix filtering (Xiao et al., 2008; Wang, Li and Feng, 2012): with actors
sorted by ascending degree, two similar sets must share several actors in their prefixes. The join
key is a signature of two prefix actors, so a single shared actor, hub or otherwise, cannot
generate a candidate. There are no false negatives.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekpulse.graph.neighbours import OTHER_COLUMNS, PAIR_COLUMNS, jaccard, memberships
from weekpulse.graph.network import ACTOR, REPO, Network, join_in_blocks
from weekpulse.workspace import checkpoint, save_table

# Prevents floating-point rounding errors from shortening a prefix.
_EPSILON = 1e-9


def similar_repos(
    network: Network, min_jaccard: float = 0.5, min_actors: int = 5
) -> DataFrame:
    """Return pairs with a Jaccard index of at least ``min_jaccard``, with ``repo_a < repo_b``."""
    if math.ceil(_min_overlap_fraction(min_jaccard) * min_actors - _EPSILON) < 2:
        raise ValueError(
            "min_jaccard and min_actors must call for at least two shared actors"
        )
    members = memberships(network, min_actors).filter(F.col("degree") > 1)
    links = members.select(ACTOR, REPO)
    similar_pairs = (
        candidate_pairs(members, min_jaccard)
        .distinct()
        .join(links, REPO)
        .join(
            links.withColumnsRenamed(OTHER_COLUMNS), ["other_repo", ACTOR], "left_semi"
        )
        .groupBy(PAIR_COLUMNS)
        .agg(F.count("*").alias("n_shared"))
        .select(
            F.least(REPO, "other_repo").alias("first"),
            F.greatest(REPO, "other_repo").alias("second"),
            "n_shared",
            jaccard().alias("jaccard"),
        )
        .filter(F.col("jaccard") >= min_jaccard)
    )
    named_pairs = network.name_of(
        network.name_of(similar_pairs, "first", "repo_a"), "second", "repo_b"
    )
    return named_pairs.select("repo_a", "repo_b", "n_shared", "jaccard")


def candidate_pairs(members: DataFrame, threshold: float) -> DataFrame:
    """Return one row per candidate pair and shared signature, with the smaller set as ``repo``."""
    size = F.col("size")
    other_size = F.col("other_size")
    signatures = save_table(_signatures(members, threshold), "signatures")
    shared_signatures = (
        signatures.groupBy("signature").count().filter(F.col("count") > 1)
    )
    signatures = signatures.join(checkpoint(shared_signatures), "signature")
    other_signatures = signatures.drop("as_smaller").withColumnsRenamed(OTHER_COLUMNS)
    return (
        join_in_blocks(
            signatures.filter("as_smaller"), other_signatures, "signature", "count"
        )
        .filter(F.array(size, REPO) < F.array(other_size, "other_repo"))
        .filter(size / other_size >= threshold)
        .select(PAIR_COLUMNS)
    )


def _min_overlap_fraction(threshold: float) -> float:
    return 2 * threshold / (1 + threshold)


def _signatures(members: DataFrame, threshold: float) -> DataFrame:
    """Generate a signature for each pair of a repository's prefix actors in the same hash bin.

    By the pigeonhole principle, sets sharing ``n_bins + 1`` prefix actors share two in some bin.
    The bin count scales with the smaller set's size, keeping signature counts linear in set size.
    """
    size, n_bins = F.col("size"), F.col("n_bins")

    def get_bin_exponent(smaller_size: Column) -> Column:
        return F.floor(F.log2(F.greatest(smaller_size * threshold / 2, F.lit(1))))

    def is_in_prefix(overlap_fraction: float) -> Column:
        return F.col("from_end") >= F.ceil(size * overlap_fraction - _EPSILON) - n_bins

    # Derive positions from per-degree counts to avoid sorting all actors of a large repository.
    degree_desc_window = Window.partitionBy(REPO).orderBy(F.desc("degree"))
    positions = (
        members.groupBy(REPO, "degree")
        .count()
        .select(
            REPO, "degree", F.sum("count").over(degree_desc_window).alias("from_end")
        )
    )
    bin_exponents = F.sequence(
        get_bin_exponent(F.ceil(size * threshold - _EPSILON)), get_bin_exponent(size)
    )
    entry = F.struct(
        ACTOR,
        (is_in_prefix(_min_overlap_fraction(threshold)) & F.col("is_own")).alias("own"),
    )
    return (
        members.join(positions, [REPO, "degree"])
        .withColumn("doublings", F.explode(bin_exponents))
        .withColumn("n_bins", F.pow(2, "doublings").cast("long"))
        .withColumn("is_own", F.col("doublings") == get_bin_exponent(size))
        .filter(is_in_prefix(threshold))
        .groupBy(REPO, "size", n_bins, F.pmod(F.xxhash64(ACTOR), n_bins))
        .agg(F.collect_list(entry).alias("bin"))
        .withColumn("one", F.explode("bin"))
        .withColumn("two", F.explode("bin"))
        .filter(F.col("one")[ACTOR] < F.col("two")[ACTOR])
        .select(
            REPO,
            "size",
            F.xxhash64(n_bins, F.col("one")[ACTOR], F.col("two")[ACTOR]).alias(
                "signature"
            ),
            (F.col("one.own") & F.col("two.own")).alias("as_smaller"),
        )
    )
