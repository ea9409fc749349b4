"""Exact k-nearest neighbours of each repository by actor overlap.

Pairing all of an actor's repositories is quadratic: cheap for most actors, but infeasible for hubs
with millions of repositories. Pairs are therefore generated from low-degree actors, once each, and
their shared hubs are counted by intersecting two short lists. Neighbours that share only hubs come
from ``hub_candidate_pairs``, which emits only candidates that could rank in the top k.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekpulse.graph.hub_offers import hub_candidate_pairs
from weekpulse.graph.network import ACTOR, REPO, Network, join_in_blocks
from weekpulse.operators.ranking import top_k
from weekpulse.workspace import checkpoint, save_table

MAX_DIRECT_DEGREE = 128

OTHER_COLUMNS = {REPO: "other_repo", "size": "other_size"}
PAIR_COLUMNS = [*OTHER_COLUMNS, *OTHER_COLUMNS.values()]

_COLUMN_SWAPS = list(zip(PAIR_COLUMNS, [*OTHER_COLUMNS.values(), *OTHER_COLUMNS]))


def memberships(network: Network, min_size: int) -> DataFrame:
    """Return links with the repository's ``size`` (actor count) and the actor's ``degree``.

    Only repositories with at least ``min_size`` actors are included or counted in the degree.
    """
    sizes = network.repos.select(REPO, F.col("n_actors").alias("size"))
    links = network.links.join(sizes.filter(F.col("size") >= min_size), REPO)
    degrees = checkpoint(links.groupBy(ACTOR).agg(F.count("*").alias("degree")))
    return save_table(links.join(degrees, ACTOR), "memberships")


def jaccard() -> Column:
    """Compute a pair's Jaccard index from ``n_shared``, ``size`` and ``other_size``."""
    return F.col("n_shared") / (F.col("size") + F.col("other_size") - F.col("n_shared"))


def nearest_repos(
    network: Network,
    k: int,
    min_shared: int,
    max_direct_degree: int = MAX_DIRECT_DEGREE,
) -> DataFrame:
    """Return the top ``k`` ``other_repo`` IDs for each ``repo``, ranked by Jaccard index."""
    pairs = candidate_pairs(network, k, min_shared, max_direct_degree).withColumn(
        "jaccard", jaccard()
    )
    return top_k(pairs, [REPO], [F.desc("jaccard"), "other_repo"], k)


def related_repos(
    network: Network,
    k: int = 5,
    min_shared: int = 3,
    max_direct_degree: int = MAX_DIRECT_DEGREE,
) -> DataFrame:
    """Return :func:`nearest_repos` with IDs resolved to names, breaking ties by ascending name."""
    nearest = nearest_repos(network, k, min_shared, max_direct_degree)
    nearest = network.name_of(
        nearest.withColumnRenamed("other_repo", "other"), REPO, "repo_name"
    )
    return network.name_of(nearest, "other", "other_repo").select(
        "repo_name", "rank", "other_repo", "n_shared", "jaccard"
    )


def candidate_pairs(
    network: Network, k: int, min_shared: int, max_direct_degree: int
) -> DataFrame:
    """Return a superset of each repository's top ``k`` pairs, with exact counts for the top ``k``."""
    members = memberships(network, min_shared).filter(F.col("degree") > 1)
    has_min_overlap = F.col("n_shared") >= min_shared
    hub_links = members.filter(F.col("degree") > max_direct_degree)
    if hub_links.isEmpty():
        direct_pairs = _count_shared_actors(
            members.withColumn("is_listed", F.lit(False))
        )
        return _symmetrize_pairs(direct_pairs.filter(has_min_overlap))

    hub_lists = save_table(_hub_lists(hub_links, max_direct_degree), "hub-lists")
    hubs = hub_lists.drop("size")
    is_listed = (F.col("degree") > max_direct_degree) & F.col("hubs").isNotNull()
    n_shared_hubs = F.zeroifnull(F.array_size(F.array_intersect("hubs", "other_hubs")))
    direct_pairs = (
        _count_shared_actors(
            members.join(hubs, REPO, "left").withColumn("is_listed", is_listed)
        )
        .join(hubs, REPO, "left")
        .join(hubs.toDF("other_repo", "other_hubs"), "other_repo", "left")
        .withColumn("n_shared", F.col("n_shared") + n_shared_hubs)
    )
    return (
        _symmetrize_pairs(direct_pairs.filter(has_min_overlap))
        .unionByName(hub_candidate_pairs(hub_lists, k, min_shared))
        .groupBy(PAIR_COLUMNS)
        .agg(F.max("n_shared").alias("n_shared"))
    )


def _hub_lists(hub_links: DataFrame, max_length: int) -> DataFrame:
    """Collect each repository's ``hubs``, sorted by descending degree.

    The rare repositories with more than ``max_length`` hubs are omitted and paired directly.
    """
    eligible_repos = (
        hub_links.groupBy(REPO).count().filter(F.col("count") <= max_length)
    )
    sorted_hubs = F.sort_array(F.collect_list(F.struct("degree", ACTOR)), asc=False)[
        ACTOR
    ]
    return (
        hub_links.join(eligible_repos, REPO, "left_semi")
        .groupBy(REPO, "size")
        .agg(sorted_hubs.alias("hubs"))
    )


def _count_shared_actors(members: DataFrame) -> DataFrame:
    """Count shared actors per unordered pair, excluding actors that are in both hub lists."""
    unlisted_members = members.filter(~F.col("is_listed")).select(
        ACTOR, "degree", *OTHER_COLUMNS
    )
    is_ordered = F.col(REPO) < F.col("other_repo")
    canonical_pair = [
        F.when(is_ordered, F.col(a)).otherwise(F.col(b)).alias(a)
        for a, b in _COLUMN_SWAPS
    ]
    return (
        join_in_blocks(
            members, unlisted_members.withColumnsRenamed(OTHER_COLUMNS), ACTOR, "degree"
        )
        .filter(F.col("is_listed") | is_ordered)
        .groupBy(canonical_pair)
        .agg(F.count("*").alias("n_shared"))
    )


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    swapped = [F.col(b).alias(a) for a, b in _COLUMN_SWAPS]
    return pairs.select(
        F.inline(F.array(F.struct(PAIR_COLUMNS), F.struct(swapped))), "n_shared"
    )
