"""PageRank and label propagation with a fixed number of iterations."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekpulse.functions.aggregates import top_by_count
from weekpulse.graph.network import ACTOR, MIN_LINKS_PER_SHARD, REPO, Network, fanouts
from weekpulse.workspace import checkpoint, save_table

_HOPS_PER_CHECKPOINT = 5


def influence_rank(
    network: Network,
    n_iterations: int = 20,
    damping: float = 0.85,
    links_per_shard: int = MIN_LINKS_PER_SHARD,
) -> DataFrame:
    """Run PageRank on the actor-repository graph and return the repository scores.

    Repository scores depend only on the previous iteration's actor scores, and vice versa, so
    each iteration needs to compute only one side of the bipartite graph.
    """
    actors = network.links.select(ACTOR).distinct()
    n_nodes = max(1, actors.count() + network.repos.count())

    def update_scores(messages: DataFrame, node_col: str) -> DataFrame:
        incoming_score = F.sum(F.col("score") / F.col("degree"))
        return messages.groupBy(node_col).agg(
            ((1 - damping) / n_nodes + damping * incoming_score).alias("score")
        )

    initial_nodes = actors if n_iterations % 2 else network.repos.select(REPO)
    initial_scores = initial_nodes.withColumn("score", F.lit(1 / n_nodes))
    scores = _propagate_to_repos(
        network, initial_scores, update_scores, n_iterations, links_per_shard
    )
    return network.repos.join(scores, REPO).select("repo_name", "n_actors", "score")


def communities(
    network: Network, n_iterations: int = 10, links_per_shard: int = MIN_LINKS_PER_SHARD
) -> DataFrame:
    """Detect communities by label propagation, starting with a unique label per repository.

    In each iteration the actors, then the repositories, adopt the most frequent label among their
    neighbours. Ties are broken by the lowest label.
    """

    def update_labels(messages: DataFrame, node_col: str) -> DataFrame:
        label_counts = messages.groupBy(node_col, "label").count()
        return label_counts.groupBy(node_col).agg(
            top_by_count("label", "count").alias("label")
        )

    initial_labels = network.repos.select(REPO, F.col(REPO).alias("label"))
    labels = _propagate_to_repos(
        network, initial_labels, update_labels, 2 * n_iterations, links_per_shard
    )
    sizes = labels.groupBy("label").agg(F.count("*").alias("n_repos"))
    # Spark can split a large community's skewed partition only if the other join side is reshuffled.
    named_communities = save_table(
        network.name_of(sizes, "label", "community"), "communities"
    )
    return (
        network.repos.join(labels, REPO)
        .join(named_communities, "label")
        .select("repo_name", "community", "n_repos")
    )


def _propagate_to_repos(
    network: Network,
    values: DataFrame,
    aggregate_messages: Callable[[DataFrame, str], DataFrame],
    n_hops: int,
    links_per_shard: int,
) -> DataFrame:
    """Pass messages between the two sides, aggregating per node and ending at the repositories."""
    with fanouts(network, links_per_shard) as (from_repos, from_actors):
        for remaining_hops in reversed(range(n_hops)):
            if remaining_hops % 2:
                values = aggregate_messages(from_repos.send(values), ACTOR)
            else:
                values = aggregate_messages(from_actors.send(values), REPO)
            if remaining_hops % _HOPS_PER_CHECKPOINT == 0:
                values = checkpoint(values)
    return values
