"""Filter, enrich and aggregate flattened events."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekpulse.functions import utc

COUNT_KEY = ("hour_ts", "event_type", "is_bot")


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any given column. Unlike ``dropna``, supports predicate pushdown."""
    for name in columns:
        df = df.filter(F.col(name).isNotNull())
    return df


def filter_timestamped(events: DataFrame, *required: str) -> DataFrame:
    """Keep events with non-null ``created_at`` and required columns; derive the UTC ``date``."""
    return filter_not_null(events, "created_at", *required).withColumn(
        "date", utc.utc_date("created_at")
    )


def without_bots(df: DataFrame) -> DataFrame:
    """Exclude events or counts from declared bots."""
    return df.filter(~F.col("is_bot"))


def filter_human_events(events: DataFrame, *required: str) -> DataFrame:
    """Apply :func:`filter_timestamped`, require an ``actor_id`` and exclude declared bots."""
    return without_bots(filter_timestamped(events, "actor_id", *required))


def automated_actors(reviews: DataFrame) -> DataFrame:
    """Return the distinct accounts labelled automated by any review, with ``automated`` true."""
    return reviews.filter("automated").select("actor_id", "automated").distinct()


def flag_automated(events: DataFrame, reviews: DataFrame) -> DataFrame:
    """Set ``is_bot`` to true for events from :func:`automated_actors`."""
    is_bot = F.col("is_bot") | F.col("automated").isNotNull()
    joined = events.join(automated_actors(reviews), "actor_id", "left")
    return joined.withColumn("is_bot", is_bot).select(events.columns)


def with_category(df: DataFrame, event_types: DataFrame) -> DataFrame:
    """Add ``category`` and ``label``, dropping rows whose event type is not in the dimension."""
    return df.join(event_types, "event_type")


def happened_on(silver: DataFrame, days: Sequence[date]) -> DataFrame:
    """Return events that occurred on the given days, including any stored with a null ``date``."""
    candidates = silver.filter(utc.is_in_days("date", days) | F.col("date").isNull())
    return filter_timestamped(candidates).filter(utc.is_in_days("date", days))


def with_hour(events: DataFrame) -> DataFrame:
    """Add ``created_at`` truncated to the hour as ``hour_ts``, dropping null timestamps."""
    return filter_not_null(events, "created_at").withColumn(
        "hour_ts", utc.hour_start("created_at")
    )


def hourly_counts(events: DataFrame) -> DataFrame:
    """Count events per hour, type and bot flag. Hours without events are omitted."""
    return (
        with_hour(events)
        .groupBy(*COUNT_KEY)
        .agg(F.count("*").alias("event_count"), utc.utc_date("hour_ts").alias("date"))
    )
