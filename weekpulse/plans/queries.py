"""Queries over the lake's inputs and stages, using the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from weekpulse.days import Day, day_range
from weekpulse.operators import dedup, events, raw
from weekpulse.operators.manifest import hourly_manifest, mark_pending
from weekpulse.plans.commits import store_commits
from weekpulse.plans.quarantine import quarantine_lines
from weekpulse.sources import tables
from weekpulse.workspace import make_unique_path


def pending_files(
    spark: SparkSession,
    data_dir: str,
    first: Day = "2024-11-18",
    last: Day = "2025-01-28",
    url_template: str = "https://archive.invalid/{file_key}",
) -> DataFrame:
    """List the hourly files in a date range and flag those still missing from bronze."""
    manifest = hourly_manifest(spark, day_range(first, last), url_template)
    return mark_pending(manifest, tables.bronze_objects(spark, data_dir))


def flatten_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten raw lines into silver rows without writing them."""
    return raw.flatten_events(tables.archive_lines(spark, data_dir))


def hourly_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate silver events into hourly gold rows without writing them."""
    return events.hourly_counts(tables.silver(spark, data_dir))


def rejected_lines(
    spark: SparkSession,
    data_dir: str,
    quarantine: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Quarantine invalid raw lines by file day and return them with their rejection reasons."""
    quarantine = quarantine or make_unique_path(spark, "quarantine")
    return quarantine_lines(tables.archive_lines(spark, data_dir), quarantine, strict)


def dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate silver by event id, reporting each event's delivery count and how its copies vary."""
    return dedup.dedup_events(tables.silver(spark, data_dir))


def push_commits(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Write deduplicated push commits to ``table``, partitioned by first-seen date, and return them."""
    lines = tables.archive_lines(spark, data_dir)
    return store_commits(lines, table or make_unique_path(spark, "commits"))
