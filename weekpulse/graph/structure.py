"""Graph structure analysis: connected components and the k-core."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekpulse.graph.contraction import with_component_roots
from weekpulse.graph.network import ACTOR, REPO, Network
from weekpulse.graph.peeling import core_links
from weekpulse.workspace import checkpoint, save_table


def components(network: Network) -> DataFrame:
    """Group repositories into connected components, each labelled by its lowest repository name."""
    anchors = save_table(
        network.links.groupBy(ACTOR).agg(F.min(REPO).alias("anchor")), "anchors"
    )
    # Linking an actor's repositories to one anchor gives the same connectivity as all pairs.
    edges = network.links.join(anchors, ACTOR).select(REPO, "anchor")
    anchor_counts = anchors.groupBy(F.col("anchor").alias(REPO)).agg(
        F.count("*").alias("n_anchored")
    )
    repos = save_table(
        with_component_roots(network.repos, REPO, edges).join(
            anchor_counts, REPO, "left"
        ),
        "component-members",
    )
    component_stats = repos.groupBy("root").agg(
        F.min("repo_name").alias("component"),
        F.count("*").alias("n_repos"),
        F.sum("n_anchored").alias("n_actors"),
    )
    return (
        repos.select("repo_name", "root")
        .join(checkpoint(component_stats), "root")
        .drop("root")
    )


def core(network: Network, min_links: int = 3) -> DataFrame:
    """Return the k-core repositories by iteratively removing nodes of degree below ``min_links``."""
    links = core_links(network.links, min_links)
    core_actor_counts = links.groupBy(REPO).agg(F.count("*").alias("n_core_actors"))
    return network.repos.join(core_actor_counts, REPO).select(
        "repo_name", "n_actors", "n_core_actors"
    )
