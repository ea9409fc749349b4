"""Entry points that run the data quality checks on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from weekpulse.operators.stacking import union_with_labels
from weekpulse.quality import (
    completeness,
    deliveries,
    landed_files,
    schema_profile,
    sensitivity,
    spellings,
)
from weekpulse.schemas import HOURLY_COUNTS_SCHEMA
from weekpulse.sources import tables
from weekpulse.sources.database import Database


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw lines that are dropped, excluded or reported for each file date."""
    lines_df = tables.archive_lines(spark, data_dir)
    event_types_df = tables.event_types(spark, data_dir)
    return deliveries.stage_row_counts(lines_df, event_types_df)


def event_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many hours late or early events arrive in the archive."""
    return deliveries.event_lateness(tables.archive_lines(spark, data_dir))


def raw_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each field in the raw lines with its JSON type and observed date range."""
    return schema_profile.raw_schema_profile(tables.archive_lines(spark, data_dir))


def gold_fact_reconcile(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Find days whose fact table load is missing, partial, duplicated or stale."""
    gold_df = tables.gold(spark, data_dir)
    fact_df = tables.read_hourly_counts(spark, data_dir, database)
    return completeness.gold_fact_reconcile(gold_df, fact_df)


def unknown_event_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find event types missing from the dimension table, with the activity they account for."""
    silver_df = tables.silver(spark, data_dir)
    event_types_df = tables.event_types(spark, data_dir)
    return completeness.unknown_event_types(silver_df, event_types_df)


def missing_hour_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive hours with no events and report whether their files landed."""
    silver_df = tables.silver(spark, data_dir)
    objects_df = tables.bronze_objects(spark, data_dir)
    return completeness.missing_hour_gaps(silver_df, objects_df)


def bronze_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find misnamed or empty bronze objects and report silver coverage for their hours."""
    objects_df = tables.bronze_objects(spark, data_dir)
    silver_df = tables.silver(spark, data_dir)
    return landed_files.bronze_audit(objects_df, silver_df)


def repo_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map variants of the same repository name to the most common spelling."""
    return spellings.repo_name_variants(tables.silver(spark, data_dir))


def headline_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how duplicates, undeclared bots and atypical days affect the weekend change."""
    return sensitivity.headline_sensitivity(
        tables.silver(spark, data_dir),
        tables.event_types(spark, data_dir),
        tables.actor_reviews(spark, data_dir),
    )
