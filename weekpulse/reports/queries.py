"""Entry points that build the reports from the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from weekpulse.functions.utc import calendar_attributes
from weekpulse.operators.events import filter_timestamped, with_category, without_bots
from weekpulse.sources import tables
from weekpulse.sources.database import Database


def enriched_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event-level report data with category, label and calendar attributes."""
    human_events_df = without_bots(filter_timestamped(tables.silver(spark, data_dir)))
    calendar_cols = calendar_attributes("date")
    event_cols = (
        "id",
        "created_at",
        "event_type",
        "actor_id",
        "repo_name",
        "category",
        "label",
    )
    return (
        with_category(human_events_df, tables.event_types(spark, data_dir))
        .withColumns(calendar_cols)
        .select(*event_cols, *calendar_cols)
    )


def _read_serving_tables(
    spark: SparkSession, data_dir: str, database: Database | None
) -> tuple[DataFrame, DataFrame]:
    return tables.read_hourly_counts(spark, data_dir, database), tables.event_types(
        spark, data_dir, database
    )
