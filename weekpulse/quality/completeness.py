"""Completeness checks for load mismatches, unknown event types and hours without events."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekpulse.functions import utc
from weekpulse.functions.aggregates import sum_if
from weekpulse.functions.file_keys import file_key
from weekpulse.operators.events import COUNT_KEY, filter_not_null
from weekpulse.operators.series import build_date_spine, explode_range
from weekpulse.operators.stacking import union_by_name


def gold_fact_reconcile(gold: DataFrame, fact: DataFrame) -> DataFrame:
    """Reconcile the fact table with gold on ``COUNT_KEY`` for each day in gold's date range."""
    in_gold = F.col("in_gold")
    counts_by_key = (
        gold.withColumn("in_gold", F.lit(True))
        .unionByName(fact.withColumn("in_gold", F.lit(False)))
        .groupBy("date", *COUNT_KEY)
        .agg(
            F.count_if(in_gold).alias("gold_rows"),
            F.count_if(~in_gold).alias("fact_rows"),
            sum_if(in_gold, "event_count").alias("gold_events"),
            sum_if(~in_gold, "event_count").alias("fact_events"),
        )
    )
    is_missing = F.col("fact_rows") == 0
    is_extra = F.col("gold_rows") == 0
    is_mismatch = (
        ~is_missing & ~is_extra & (F.col("gold_events") != F.col("fact_events"))
    )
    count_columns = ("gold_rows", "fact_rows", "gold_events", "fact_events")
    daily_totals = counts_by_key.groupBy("date").agg(
        *(F.sum(name).alias(name) for name in count_columns),
        F.count_if(is_missing).alias("n_missing"),
        F.count_if(is_extra).alias("n_extra"),
        F.count_if(is_mismatch).alias("n_different"),
    )
    n_discrepancies = F.col("n_missing") + F.col("n_extra") + F.col("n_different")
    return (
        build_date_spine(gold)
        .join(daily_totals, "date", "left")
        .fillna(0)
        .withColumn(
            "in_sync",
            (n_discrepancies == 0) & (F.col("gold_rows") == F.col("fact_rows")),
        )
    )


def layer_totals(silver: DataFrame, gold: DataFrame, fact: DataFrame) -> DataFrame:
    """Return daily totals per layer. After a full load, ``fact_events`` equals ``silver_rows``."""
    one = F.lit(1)
    combined = union_by_name(
        silver.select("date", one.alias("silver_rows")),
        gold.select("date", one.alias("gold_rows")),
        fact.select(
            "date", one.alias("fact_rows"), F.col("event_count").alias("fact_events")
        ),
    ).fillna(0)
    return combined.groupBy("date").agg(
        *(F.sum(name).alias(name) for name in combined.columns[1:])
    )


def unknown_event_types(silver: DataFrame, event_types: DataFrame) -> DataFrame:
    """Summarize activity excluded from reports because its event type is not in the dimension."""
    return (
        silver.join(event_types, "event_type", "left_anti")
        .groupBy("event_type")
        .agg(
            F.count("*").alias("n_events"),
            F.count_if(~F.col("is_bot")).alias("n_non_bot"),
            F.count_distinct("repo_name").alias("n_repos"),
            F.min("created_at").alias("first_seen"),
            F.max("created_at").alias("last_seen"),
        )
        .withColumn("share", F.col("n_events") / silver.agg(F.count("*")).scalar())
    )


def missing_hour_gaps(silver: DataFrame, bronze_objects: DataFrame) -> DataFrame:
    """Find gaps of consecutive hours without events and count the files that landed for each gap."""
    # One row per calendar hour, so the unpartitioned window stays small.
    active_hours = filter_not_null(silver, "created_at").select(
        utc.hour_number("created_at").alias("busy")
    )
    gaps = active_hours.distinct().select(
        (F.col("busy") + 1).alias("first"),
        (F.lead("busy").over(Window.orderBy("busy")) - 1).alias("last"),
    )
    hour = utc.hour_from_number(F.col("empty"))
    return (
        explode_range(gaps, "empty", F.col("first"), F.col("last"))
        .withColumn("file_key", file_key(utc.utc_date(hour), utc.hour_of_day(hour)))
        .join(bronze_objects, "file_key", "left")
        .groupBy(
            utc.hour_from_number(F.col("first")).alias("first_hour"),
            utc.hour_from_number(F.col("last")).alias("last_hour"),
        )
        .agg(F.count("*").alias("n_hours"), F.count("landed_at").alias("n_landed"))
    )
