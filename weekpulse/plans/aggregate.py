"""Aggregate: roll up silver events into hourly counts in gold."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from weekpulse.days import Days, as_days
from weekpulse.operators.events import happened_on, hourly_counts
from weekpulse.sources.lake import counts_table, read_silver_days
from weekpulse.workspace import checkpoint

log = logging.getLogger(__name__)


def aggregate_days(spark: SparkSession, days: Days, silver: str, gold: str) -> int:
    """Aggregate the silver partitions for ``days`` and return the number of gold rows written.

    Only days that have events are overwritten, so empty input is a no-op.
    """
    days = as_days(days)
    return recount_days(
        read_silver_days(spark, silver, days), days, gold, keep_empty_days=True
    )


def recount_days(
    events: DataFrame, days: Sequence[date], gold: str, keep_empty_days: bool = False
) -> int:
    """Recompute the gold partitions for ``days`` and return the number of rows written.

    Existing counts for days without events are deleted unless ``keep_empty_days`` is set.
    """
    counts = checkpoint(hourly_counts(happened_on(events, days)))
    counts_table(events.sparkSession, gold).replace(
        counts, () if keep_empty_days else days
    )
    n_written = counts.count()
    log.info("aggregate: %d rows written", n_written)
    return n_written
