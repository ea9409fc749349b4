"""Detect anomalies in hourly event volume and attribute spikes to their sources.

Events are pre-aggregated, so window functions process only one row per category and hour.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekpulse.functions import utc
from weekpulse.functions.aggregates import top_by_count
from weekpulse.operators.events import filter_not_null, with_category, with_hour
from weekpulse.operators.series import explode_range
from weekpulse.workspace import checkpoint, save_table

_GROUP_KEYS = ["category", "hour_ts"]


def hourly_anomalies(
    silver: DataFrame, event_types: DataFrame, threshold: float = 5
) -> DataFrame:
    """Detect spikes and outages in hourly event counts, including hours with no events.

    The baseline is the median for the same category, hour of day and weekend flag. Scores are in
    units of median absolute deviation (MAD), which is robust to the anomalies themselves.
    """
    counts_df = checkpoint(
        with_category(with_hour(silver), event_types)
        .groupBy(_GROUP_KEYS)
        .agg(F.count("*").alias("n_events"))
    )
    hour = utc.hour_number("hour_ts")
    first_hour, last_hour = (
        F.lit(bound).cast("long")
        for bound in counts_df.agg(F.min(hour), F.max(hour)).first()
    )
    zero_filled_df = (
        explode_range(
            counts_df.select("category").distinct(), "hour", first_hour, last_hour
        )
        .select("category", utc.hour_from_number(F.col("hour")).alias("hour_ts"))
        .join(counts_df, _GROUP_KEYS, "left")
        .fillna(0)
    )
    baseline_window = Window.partitionBy(
        "category", utc.hour_of_day("hour_ts"), utc.is_weekend(utc.utc_date("hour_ts"))
    )
    deviation = F.col("n_events") - F.col("baseline")
    return (
        zero_filled_df.withColumn(
            "baseline", F.median("n_events").over(baseline_window)
        )
        .withColumn("spread", F.median(F.abs(deviation)).over(baseline_window))
        .withColumn("score", deviation / F.greatest("spread", F.lit(1.0)))
        .filter(F.abs("score") > threshold)
    )


def flood_sources(
    silver: DataFrame, event_types: DataFrame, threshold: float = 5
) -> DataFrame:
    """Return the top actor and top repository for each hourly volume spike.

    ``source`` is ``account`` if the top actor's events make up at least half of the excess over the
    baseline, else ``repository`` if the top repository's do (e.g. a star burst), else ``crowd``.
    """
    anomalies_df = hourly_anomalies(silver, event_types, threshold)
    spikes_df = save_table(
        anomalies_df.filter(F.col("score") > 0).drop("spread", "score"), "floods"
    )
    spike_events_df = with_category(with_hour(silver), event_types).join(
        spikes_df, _GROUP_KEYS, "left_semi"
    )

    def get_top_contributor(column: str, alias: str) -> DataFrame:
        counts_df = (
            filter_not_null(spike_events_df, column)
            .groupBy(*_GROUP_KEYS, column)
            .count()
        )
        return counts_df.groupBy(_GROUP_KEYS).agg(
            top_by_count(column, "count").alias(alias),
            F.max("count").alias(f"{alias}_events"),
        )

    half_excess = (F.col("n_events") - F.col("baseline")) / 2
    source = (
        F.when(F.col("top_actor_events") >= half_excess, "account")
        .when(F.col("top_repo_events") >= half_excess, "repository")
        .otherwise("crowd")
    )
    return (
        spikes_df.join(
            get_top_contributor("actor_id", "top_actor"), _GROUP_KEYS, "left"
        )
        .join(get_top_contributor("repo_name", "top_repo"), _GROUP_KEYS, "left")
        .withColumn("source", source)
    )
