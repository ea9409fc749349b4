"""Sessionize each account's events, splitting on inactivity gaps longer than 30 minutes.

Sessions are built from spans, which may be single events, slots or stored sessions. A slot is a
30-minute tumbling window, so no gap within it can exceed the timeout. Pre-aggregating by slot
limits skew: even an account with a third of all events has at most 48 spans per day.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekpulse.functions import utc

SESSION_GAP_S = 30 * 60
SLOT_KEY = ["actor_id", "slot"]


def as_spans(events: DataFrame) -> DataFrame:
    """Convert each event to a single-event span and add its 30-minute window as ``slot``."""
    return events.withColumns(
        {
            "slot": utc.period_number("created_at", SESSION_GAP_S),
            "started_at": F.col("created_at"),
            "ended_at": F.col("created_at"),
            "n_events": F.lit(1),
        }
    )


def span_merge_aggregates() -> list[Column]:
    """Return the aggregate expressions that merge a group of spans into one."""
    return [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("n_events").alias("n_events"),
    ]


def merge_spans_per_slot(spans: DataFrame) -> DataFrame:
    """Merge spans into one per account and slot."""
    return spans.groupBy(SLOT_KEY).agg(*span_merge_aggregates())


def number_sessions(spans: DataFrame) -> DataFrame:
    """Assign each span a ``session_no``, starting at 1 per account. Spans may overlap."""
    actor_window = Window.partitionBy("actor_id").orderBy("started_at", "ended_at")
    max_prior_end = F.max("ended_at").over(
        actor_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = (
        utc.seconds_between(max_prior_end, "started_at") <= SESSION_GAP_S
    ).eqNullSafe(True)
    cumulative_window = actor_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        spans.withColumn("opens", ~is_same_session)
        .withColumn("session_no", F.count_if("opens").over(cumulative_window))
        .drop("opens")
    )
