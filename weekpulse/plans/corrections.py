"""Correct published hourly counts for late-arriving events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekpulse.days import Days, as_days
from weekpulse.functions import utc
from weekpulse.operators.events import COUNT_KEY, filter_timestamped
from weekpulse.plans.aggregate import recount_days
from weekpulse.sources.lake import counts_table
from weekpulse.workspace import checkpoint


def is_late() -> Column:
    """Return a predicate for events whose ingest date is after their UTC event date."""
    return F.col("ingest_date") > utc.utc_date("created_at")


def apply_late_events(
    silver: DataFrame, gold: str, file_days: Days | None = None
) -> DataFrame:
    """Update gold with the late events in silver and return the counts that changed.

    Days with late events are recomputed rather than incremented, so the update is idempotent.
    No other partitions are rewritten. ``file_days`` restricts the search to late events with
    those ingest dates.
    """
    table = counts_table(silver.sparkSession, gold)
    table.recover()
    late_events = filter_timestamped(silver).filter(is_late())
    if file_days is not None:
        late_events = late_events.filter(
            utc.is_in_days("ingest_date", as_days(file_days))
        )
    days = sorted(table.partitions_of(late_events))

    before = checkpoint(
        table.read(days).withColumnRenamed("event_count", "count_before")
    )
    recount_days(silver, days, gold)
    after = table.read(days).withColumnRenamed("event_count", "count_after")
    return (
        before.unionByName(after, allowMissingColumns=True)
        .fillna(0)
        .groupBy(*COUNT_KEY, "date")
        .agg(
            F.sum("count_before").alias("count_before"),
            F.sum("count_after").alias("count_after"),
        )
        .filter(F.col("count_before") != F.col("count_after"))
    )
