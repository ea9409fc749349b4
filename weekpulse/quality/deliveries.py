"""Validity and timeliness metrics for the data in the hourly files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekpulse.functions import utc
from weekpulse.functions.aggregates import sum_if
from weekpulse.functions.file_keys import file_day, file_hour_number
from weekpulse.operators import raw


def stage_row_counts(lines: DataFrame, event_types: DataFrame) -> DataFrame:
    """Count each file day's raw lines by processing outcome.

    Each line is blank, rejected or written to silver. Silver events are further split into bot
    events, events whose type is not in the dimension, and reported events.
    """
    reason = F.col("reason")
    is_human_event = reason.isNull() & ~F.col("is_bot")
    return (
        raw.parse_lines(lines)
        .groupBy("file_key", "reason", "is_bot", "event_type")
        .count()
        .join(event_types, "event_type", "left")
        .groupBy(file_day("file_key").alias("ingest_date"))
        .agg(
            F.count_distinct("file_key").alias("n_files"),
            F.sum("count").alias("n_lines"),
            sum_if(reason == raw.REASON_BLANK, "count").alias("n_blank"),
            sum_if(reason != raw.REASON_BLANK, "count").alias("n_rejected"),
            sum_if(reason.isNull(), "count").alias("n_silver"),
            sum_if(reason.isNull() & F.col("is_bot"), "count").alias("n_bot"),
            sum_if(is_human_event & F.col("category").isNull(), "count").alias(
                "n_unknown"
            ),
            sum_if(is_human_event & F.col("category").isNotNull(), "count").alias(
                "n_reported"
            ),
        )
    )


def event_lateness(lines: DataFrame) -> DataFrame:
    """Count each file day's events by the lag, in hours, between event hour and file hour.

    A negative lag means the event is timestamped after its file's hour. The largest lags indicate
    how many past days a refresh may need to reprocess.
    """
    lag_hours = file_hour_number("file_key") - utc.hour_number("created_at")
    return (
        raw.flatten_events(lines, "file_key")
        .groupBy("ingest_date", lag_hours.alias("lag_hours"))
        .agg(
            F.count("*").alias("n_events"),
            F.count_if(F.col("date") != F.col("ingest_date")).alias("n_other_day"),
        )
    )
