"""Graph queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekpulse.graph import neighbours, propagation, similarity, structure
from weekpulse.graph.network import Network
from weekpulse.sources.tables import silver


def repo_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score repositories by PageRank centrality rather than by event counts."""
    return propagation.influence_rank(Network.of(silver(spark, data_dir)))


def repo_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of repositories that share actors."""
    return propagation.communities(Network.of(silver(spark, data_dir)))


def collaboration_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the k-core repositories, excluding peripheral actors and single-actor projects."""
    return structure.core(Network.of(silver(spark, data_dir)))


def related_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repository's five nearest neighbours by actor overlap."""
    return neighbours.related_repos(Network.of(silver(spark, data_dir)))


def approx_similar_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find repository pairs with similar actor sets, such as mirrors and split projects."""
    return similarity.similar_repos(Network.of(silver(spark, data_dir)))
