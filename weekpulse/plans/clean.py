"""Clean: parse bronze files into flattened silver events."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekpulse.days import Days
from weekpulse.functions import utc
from weekpulse.operators import raw
from weekpulse.operators.events import flag_automated
from weekpulse.operators.series import explode_range
from weekpulse.operators.stacking import union_by_name
from weekpulse.plans.quarantine import write_quarantine
from weekpulse.sources.bronze import read_lines
from weekpulse.sources.lake import silver_table
from weekpulse.sources.partitioned import PartitionedTable
from weekpulse.workspace import cached, save_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CleanReport:
    """Clean run summary. ``n_written`` counts all the file days' events, new or already stored."""

    n_written: int
    n_set_aside: int
    touched_days: list[date]


def clean_days(
    spark: SparkSession,
    days: Days,
    bronze: str,
    silver: str,
    quarantine: str,
    strict: bool = False,
    rescan: bool = False,
    reviews: DataFrame | None = None,
    announce: Callable[[list[date]], None] | None = None,
) -> CleanReport:
    """Replace the silver rows for the given file days with the events currently in bronze.

    Files can contain late-arriving events for earlier dates. These are added to their event date's
    partition; only rows from the same file day are replaced. File days with no lines in bronze
    are left unchanged. ``announce`` is called with the affected dates before any are modified.

    With ``strict``, any invalid line fails the run and nothing is written. Existing rows are looked
    up in the silver index, or by a full table scan with ``rescan``, which is required after an
    external writer has added rows. Accounts marked as automated in ``reviews`` are flagged as bots.
    """
    table = silver_table(spark, silver)
    table.recover()
    with cached(raw.parse_lines(read_lines(spark, bronze, days))) as parsed:
        line_counts = parsed.groupBy("ingest_date", "date", "reason").count().collect()
        file_days = sorted({row.ingest_date for row in line_counts})
        incoming_days = {row.date for row in line_counts if row.reason is None}
        write_quarantine(raw.rejected(parsed), file_days, quarantine, strict)

        existing_dates = (
            table.read(table.dates_from(file_days, rescan))
            .filter(utc.is_in_days("ingest_date", file_days))
            .select(
                "ingest_date", "date", utc.utc_date("created_at").alias("happened_on")
            )
            .distinct()
            .collect()
        )
        affected_days = sorted(
            incoming_days
            | {row.happened_on for row in existing_dates if row.happened_on}
        )
        if announce:
            announce(affected_days)

        events, existing_file_days = raw.select_valid_events(parsed), {
            row.ingest_date for row in existing_dates
        }
        if reviews is not None:
            events = flag_automated(events, reviews)
        if existing_file_days:
            _sync_file_days(
                table, events, existing_file_days, {row.date for row in existing_dates}
            )
        if existing_file_days != set(file_days):
            table.append(
                events.filter(~utc.is_in_days("ingest_date", existing_file_days))
            )

    report = CleanReport(
        n_written=sum(row["count"] for row in line_counts if row.reason is None),
        n_set_aside=sum(
            row["count"]
            for row in line_counts
            if row.reason not in (None, raw.REASON_BLANK)
        ),
        touched_days=affected_days,
    )
    log.info(
        "clean: %d rows written, %d lines set aside",
        report.n_written,
        report.n_set_aside,
    )
    return report


def _sync_file_days(
    table: PartitionedTable, events: DataFrame, file_days: set[date], partitions: set
) -> None:
    """Sync previously cleaned file days with ``events``, applying only the differences.

    Usually there are no differences, or only events from a newly landed hour to append. A partition
    is rewritten only if rows must be deleted, because a file day's late events span many partitions.
    """
    in_file_days = utc.is_in_days("ingest_date", file_days)
    count_delta = F.col("n_missing")
    incoming = events.filter(in_file_days).withColumn("n_missing", F.lit(1))
    existing = (
        table.read(partitions).filter(in_file_days).withColumn("n_missing", F.lit(-1))
    )
    net_counts = (
        union_by_name(incoming, existing)
        .groupBy(events.columns)
        .agg(F.sum(count_delta).alias("n_missing"))
    )
    differences = save_table(net_counts.filter(count_delta != 0), "silver-differences")

    min_delta_by_day = dict(
        differences.groupBy("date").agg(F.min(count_delta)).collect()
    )
    days_to_rewrite = {
        day for day, min_delta in min_delta_by_day.items() if min_delta < 0
    }
    if days_to_rewrite:
        unaffected = table.read(days_to_rewrite).filter(~in_file_days)
        replacements = incoming.filter(utc.is_in_days("date", days_to_rewrite - {None}))
        table.rewrite(union_by_name(unaffected, replacements), days_to_rewrite)
    if days_to_append := min_delta_by_day.keys() - days_to_rewrite:
        additions = differences.filter(utc.is_in_days("date", days_to_append))
        table.append(explode_range(additions, "copy", F.lit(1), count_delta))
