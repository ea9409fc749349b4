"""Cluster accounts by activity pattern, such as office hours, evenings, weekends or 24/7."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekpulse.functions import utc
from weekpulse.functions.aggregates import sum_if
from weekpulse.operators.events import filter_timestamped
from weekpulse.workspace import checkpoint, save_table

N_SLOTS = 48


def build_activity_profiles(silver: DataFrame, min_events: int) -> DataFrame:
    """Compute each account's event distribution over 24 weekday hours, then 24 weekend hours.

    Accounts with fewer than ``min_events`` events are excluded.
    """
    slot = utc.hour_of_day("created_at") + 24 * utc.is_weekend("date").cast("int")
    shares = F.transform(
        F.sequence(F.lit(0), F.lit(N_SLOTS - 1)),
        lambda i: F.zeroifnull(F.col("by_slot")[i]) / F.col("n_events"),
    )
    return (
        filter_timestamped(silver, "actor_id")
        .groupBy("actor_id", slot.alias("slot"))
        .count()
        .groupBy("actor_id")
        .agg(
            F.sum("count").alias("n_events"),
            (sum_if(F.col("slot") >= 24, "count") / F.sum("count")).alias(
                "weekend_share"
            ),
            F.map_from_entries(F.collect_list(F.struct("slot", "count"))).alias(
                "by_slot"
            ),
        )
        .filter(F.col("n_events") >= min_events)
        .select("actor_id", "n_events", "weekend_share", shares.alias("profile"))
    )


def cluster_rhythms(
    silver: DataFrame,
    table: str | None = None,
    n_clusters: int = 6,
    min_events: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Assign each account to a k-means cluster and compute its distance from the centroid.

    The clusters' mean profiles and sizes are written to the new directory ``table``.
    """
    profiles = checkpoint(build_activity_profiles(silver, min_events))
    if profiles.isEmpty():
        assignments = profiles.withColumn("cluster", F.lit(0))
    else:
        features_df = profiles.withColumn("features", array_to_vector("profile"))
        k_means = KMeans(k=n_clusters, seed=seed, tol=1e-3, predictionCol="cluster")
        assignments = k_means.fit(features_df).transform(features_df)

    mean_profile = F.array(*(F.avg(F.col("profile")[slot]) for slot in range(N_SLOTS)))
    clusters = assignments.groupBy("cluster").agg(
        F.count("*").alias("n_actors"), mean_profile.alias("mean_profile")
    )
    squared_diffs = F.zip_with(
        "profile", "mean_profile", lambda x, mean: (x - mean) ** 2
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    # Safe to broadcast: at most n_clusters rows.
    centroids = F.broadcast(save_table(clusters, "rhythm-clusters", table))
    return assignments.join(centroids, "cluster").select(
        "actor_id", "n_events", "weekend_share", "cluster", distance.alias("distance")
    )
