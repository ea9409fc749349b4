"""Approximate quantiles and frequent items, computed from bounded-size sketches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekpulse.analytics.timelines import pauses
from weekpulse.functions import utc
from weekpulse.operators.events import filter_not_null

PERCENTILES = (50, 90, 99)

# A quantile's rank error is at most the number of values divided by this accuracy.
QUANTILE_ACCURACY = 2000


def gap_quantiles(silver: DataFrame) -> DataFrame:
    """Estimate percentiles of per-account event gaps, by bot flag and part of the week."""
    part_of_week = utc.part_of_week(utc.utc_date("created_at")).alias("part_of_week")
    quantiles = F.percentile_approx(
        "pause_s", [p / 100 for p in PERCENTILES], QUANTILE_ACCURACY
    )
    return (
        pauses(silver)
        .groupBy("is_bot", part_of_week)
        .agg(
            F.count("*").alias("n_gaps"),
            *(quantiles[index].alias(f"p{p}_s") for index, p in enumerate(PERCENTILES)),
        )
    )


def heavy_hitters(df: DataFrame, column: str, inverse_support: int = 1000) -> DataFrame:
    """Return the values found in at least ``1 / inverse_support`` of a column's non-null rows.

    A frequent-items sketch with ``2 * inverse_support`` counters finds candidates with no false
    negatives. A second pass counts only the candidates, so the long tail is never shuffled.
    """
    values = filter_not_null(df, column).select(F.col(column).alias("value"))
    frequent_items = values.stat.freqItems(["value"], support=0.5 / inverse_support)
    candidates = frequent_items.select(F.explode("value_freqItems").alias("candidate"))
    # Non-candidate values are grouped under null, so the aggregate has at most one row per
    # sketch counter, plus one.
    return (
        values.join(
            F.broadcast(candidates), F.col("value") == F.col("candidate"), "left"
        )
        .groupBy(F.col("candidate").alias("value"))
        .agg(F.count("*").alias("est_events"))
        .withColumn("n_rows", F.sum("est_events").over(Window.partitionBy()))
        .filter(
            F.col("value").isNotNull()
            & (F.col("est_events") * inverse_support >= F.col("n_rows"))
        )
        .select(F.lit(column).alias("column_name"), "value", "est_events")
    )
