"""Estimate final daily event counts, accounting for late-arriving events."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekpulse.functions.aggregates import sum_if
from weekpulse.operators.events import filter_timestamped

_WEEKS_COMPARED = 4


def late_event_nowcast(silver: DataFrame) -> DataFrame:
    """Return the observed and expected final event counts for each day.

    The latest ingest date may be partially loaded, so only earlier arrivals are extrapolated.
    ``share_arrived`` is the fraction of a day's events that has typically arrived by that point.
    A day with no complete ingest date is flagged ``is_partial`` and has a null share; it is
    estimated from the same weekday in the previous four weeks. Estimates are never below the
    observed count.
    """
    # One row per (date, ingest_date) pair, so the unpartitioned windows stay small.
    latest_ingest_date = F.max("ingest_date").over(Window.partitionBy())
    arrivals = (
        filter_timestamped(silver)
        .groupBy("date", "ingest_date")
        .count()
        .withColumn("age_days", F.datediff(latest_ingest_date, "date"))
        .withColumn("lag", F.greatest(F.datediff("ingest_date", "date"), F.lit(0)))
        .withColumn("is_settled", F.col("lag") < F.col("age_days"))
    )
    extrapolated = F.try_divide("n_settled", "share_arrived")
    weekday_window = Window.partitionBy(F.weekday("date")).orderBy("date")
    weekday_avg = F.avg(extrapolated).over(
        weekday_window.rowsBetween(-_WEEKS_COMPARED, -1)
    )
    is_partial = F.col("share_arrived").isNull()
    expected = F.greatest(
        "n_events", F.when(is_partial, weekday_avg).otherwise(extrapolated)
    )
    return (
        arrivals.groupBy("date", "age_days")
        .agg(
            F.sum("count").alias("n_events"),
            sum_if(F.col("is_settled"), "count").alias("n_settled"),
        )
        .join(_estimate_arrival_curve(arrivals), "age_days", "left")
        .withColumns({"is_partial": is_partial, "expected_events": expected})
        .select(
            "date",
            "age_days",
            "n_events",
            "share_arrived",
            "expected_events",
            "is_partial",
        )
    )


def _estimate_arrival_curve(arrivals: DataFrame) -> DataFrame:
    """Estimate the cumulative share of events received by age, using the chain-ladder method.

    Growth at each lag is measured over the days old enough to have reached it, with no maximum
    lag. An event counts towards the base of every lag after its own, up to the age of its day.
    """
    n_events = F.when(F.col("is_settled"), F.col("count")).otherwise(0)
    zero = F.lit(0)
    deltas = [
        F.struct(
            age.alias("age_days"), n_new.alias("n_new"), base_delta.alias("n_based")
        )
        for age, n_new, base_delta in (
            (F.col("lag"), n_events, zero),
            (F.col("lag") + 1, zero, n_events),
            (F.col("age_days"), zero, -n_events),
        )
    ]
    base = F.sum("n_based").over(Window.orderBy("age_days"))
    return (
        arrivals.select(F.inline(F.array(deltas)))
        .filter(F.col("age_days") > 0)
        .groupBy("age_days")
        .agg(F.sum("n_new").alias("n_new"), F.sum("n_based").alias("n_based"))
        .withColumn(
            "ratio", F.coalesce(F.try_divide(base, base + F.col("n_new")), F.lit(1.0))
        )
        .withColumn(
            "share_arrived", F.product("ratio").over(Window.orderBy(F.desc("age_days")))
        )
    )
