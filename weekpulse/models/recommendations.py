"""Recommend repositories to users with item-based collaborative filtering."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekpulse.graph.neighbours import nearest_repos
from weekpulse.graph.network import ACTOR, REPO, Network
from weekpulse.operators.events import filter_human_events
from weekpulse.operators.ranking import top_k, with_position
from weekpulse.operators.series import explode_range
from weekpulse.operators.stacking import union_with_labels
from weekpulse.workspace import save_table

log = logging.getLogger(__name__)

_TOP_REPOS_LIMIT = 100_000


@dataclass(frozen=True)
class BacktestResult:
    """Recommendations and their hit counts on the holdout period.

    ``n_hit`` counts the users who interacted with at least one of their ``recommendations``.
    ``n_baseline_hit`` is the same metric for the popularity baseline.
    """

    recommendations: DataFrame
    n_hit: int
    n_baseline_hit: int


def recommend_popular(network: Network, k: int) -> DataFrame:
    """Return the ``k`` most popular repositories that each actor has no link to.

    For an actor with ``n`` links, only the top ``n + k`` repositories need to be checked.
    ``weight`` is the share of all actors who use the repository.
    """
    degrees = save_table(network.links.groupBy(ACTOR).count(), "degrees")
    share = (F.col("n_actors") / max(1, degrees.count())).alias("weight")
    ranked_repos = with_position(network.repos, [F.desc("n_actors"), REPO]).select(
        REPO, "position", share
    )
    # Every actor joins on the first positions, so broadcast the top repositories to avoid skew.
    max_position = F.col("count") + k
    head = explode_range(
        degrees, "position", F.lit(1), F.least(max_position, F.lit(_TOP_REPOS_LIMIT))
    )
    tail = explode_range(degrees, "position", F.lit(_TOP_REPOS_LIMIT + 1), max_position)
    candidates = (
        head.join(
            F.broadcast(ranked_repos.filter(F.col("position") <= _TOP_REPOS_LIMIT)),
            "position",
        )
        .union(tail.join(ranked_repos, "position"))
        .join(network.links, [ACTOR, REPO], "left_anti")
    )
    return top_k(candidates, [ACTOR], ["position"], k).select(ACTOR, REPO, "weight")


def recommend(
    network: Network, popular: DataFrame, k: int, n_neighbours: int = 20
) -> DataFrame:
    """Return each actor's top ``k`` unseen repositories using item-based nearest neighbours.

    Each of the actor's repositories adds its Jaccard similarity to the scores of its exact nearest
    neighbours. The ``popular`` repositories add their own weight, so they fill any remaining
    slots, and a very popular one can be recommended even if unrelated to the actor's history.
    """
    neighbours = nearest_repos(network, n_neighbours, min_shared=1)
    scores = (
        network.links.join(save_table(neighbours, "neighbours"), REPO)
        .select(
            ACTOR, F.col("other_repo").alias(REPO), F.col("jaccard").alias("weight")
        )
        .unionByName(popular)
        .groupBy(ACTOR, REPO)
        # Integer sums are order-independent, which keeps ties deterministic across runs.
        .agg(F.sum(F.floor(F.col("weight") * 1e9)).alias("score"))
        .join(network.links, [ACTOR, REPO], "left_anti")
    )
    return top_k(scores, [ACTOR], [F.desc("score"), REPO], k).select(
        ACTOR, "rank", REPO
    )


def backtest(silver: DataFrame, k: int = 10, holdout_days: int = 14) -> BacktestResult:
    """Train on events more than ``holdout_days`` before the latest date; evaluate on the rest."""
    events = filter_human_events(silver, "repo_name")
    cutoff = events.agg(F.date_sub(F.max("date"), holdout_days)).first()[0]
    is_training = F.col("date") < F.lit(cutoff).cast("date")

    network = Network.of(events.filter(is_training))
    popular = save_table(recommend_popular(network, k), "popular")
    recommended = save_table(recommend(network, popular, k), "recommendations")

    holdout_interactions = (
        events.filter(~is_training)
        .select(F.col("actor_id").alias(ACTOR), "repo_name")
        .distinct()
        .join(network.repos, "repo_name")
    )
    predictions = union_with_labels({"model": recommended, "chart": popular}, "by")
    hits = (
        predictions.join(holdout_interactions, [ACTOR, REPO])
        .groupBy("by")
        .agg(F.count_distinct(ACTOR))
    )
    hit_counts = {"model": 0, "chart": 0} | dict(hits.collect())
    log.info(
        "recommendations: %(model)d people hit, against %(chart)d by popularity",
        hit_counts,
    )

    with_names = network.name_of(recommended, REPO, "repo_name")
    with_names = with_names.select(F.col(ACTOR).alias("actor_id"), "rank", "repo_name")
    return BacktestResult(with_names, hit_counts["model"], hit_counts["chart"])
