"""CLI command handlers. Their docstrings are also used as help text."""

import inspect
import os
from argparse import Namespace
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from weekpulse.catalog import named_queries
from weekpulse.operators.constraints import DataQualityError
from weekpulse.operators.event_types import seed_event_types
from weekpulse.plans import serving_schema
from weekpulse.plans.aggregate import aggregate_days
from weekpulse.plans.clean import clean_days
from weekpulse.plans.compaction import compact_silver
from weekpulse.plans.corrections import apply_late_events
from weekpulse.plans.dimension import add_event_types, merge_offers
from weekpulse.plans.ingest import failed_files, ingest_days
from weekpulse.plans.load import load_days, refused_days
from weekpulse.plans.merge import merge_new_events
from weekpulse.plans.reflag import reflag_bots
from weekpulse.plans.refresh import LakeUpdater
from weekpulse.reports.overview import all_figures, overview
from weekpulse.session import ObjectStore, build_session
from weekpulse.sources import tables
from weekpulse.sources.bronze import read_lines
from weekpulse.sources.database import Database
from weekpulse.sources.fetch import RetryPolicy
from weekpulse.sources.files import Files
from weekpulse.sources.lake import Lake
from weekpulse.sources.serving import (
    DIMENSION_TABLE,
    FACT_TABLE,
    DatabaseFacts,
    FactTable,
    ParquetFacts,
)
from weekpulse.streaming.live_lake import LiveLake
from weekpulse.workspace import checkpoint

CREDENTIAL_ENV_VARS = {"user": "WEEKPULSE_DB_USER", "password": "WEEKPULSE_DB_PASSWORD"}

STREAMS = {
    "silver": LiveLake.silver,
    "hourly-counts": LiveLake.hourly_counts,
    "final-counts": LiveLake.final_counts,
    "first-deliveries": LiveLake.first_deliveries,
    "weekpart-average": LiveLake.weekpart_average,
    "repo-totals": LiveLake.repo_totals,
    "sessions": LiveLake.sessions,
    "star-bursts": LiveLake.star_bursts,
}

_PREVIEW_ROWS = 50


def init(options: Namespace) -> None:
    """Create any missing serving tables and seed the event types."""
    spark = _get_session(options)
    add_event_types(
        seed_event_types(spark), tables.table_path(options.lake, DIMENSION_TABLE)
    )
    if options.database:
        serving_schema.init_serving_tables(_database(options))


def refresh(options: Namespace) -> None:
    """Ingest, clean, aggregate and load the given days, and correct days affected by late events."""
    result = _build_updater(options).refresh(options.days)
    _check_complete(options, result.missing_files, result.refused_days)


def backfill(options: Namespace) -> None:
    """Like refresh, but resume from the previous run and skip completed work."""
    result = _build_updater(options).backfill(options.days)
    _check_complete(options, result.missing_files, result.refused_days)


def ingest(options: Namespace) -> None:
    """Fetch the hourly files missing from bronze."""
    lake = Lake.under(options.lake)
    paths = (lake.bronze, lake.fetch_log)
    fetch_results = ingest_days(
        _get_session(options),
        options.days,
        options.source,
        *paths,
        _build_retry_policy(options),
    )
    _check_complete(options, missing_files=failed_files(fetch_results))


def clean(options: Namespace) -> None:
    """Flatten the given days' files into silver and quarantine invalid records."""
    spark = _get_session(options)
    lake = Lake.under(options.lake)
    paths = (lake.bronze, lake.silver, lake.quarantine)
    reviews = lake.stored_reviews(spark)
    clean_days(spark, options.days, *paths, options.strict, options.rescan, reviews)


def merge(options: Namespace) -> None:
    """Insert only the events whose id is not already in silver (an alternative to clean)."""
    lake = Lake.under(options.lake)
    merge_new_events(
        read_lines(_get_session(options), lake.bronze, options.days), lake.silver
    )


def aggregate(options: Namespace) -> None:
    """Write the given days' event counts per hour, type and bot flag to gold."""
    lake = Lake.under(options.lake)
    aggregate_days(_get_session(options), options.days, lake.silver, lake.gold)


def load(options: Namespace) -> None:
    """Overwrite the given days in the fact table with their gold rows."""
    gold = Lake.under(options.lake).gold
    load_results = load_days(
        _get_session(options), options.days, gold, _get_fact_table(options)
    )
    _check_complete(options, refused=refused_days(load_results))


def correct(options: Namespace) -> None:
    """Apply late-arriving events from the given days' files to gold and report changed counts."""
    write_report = _build_report_writer(options)
    silver = tables.silver(_get_session(options), options.lake)
    write_report(apply_late_events(silver, Lake.under(options.lake).gold, options.days))


def compact(options: Namespace) -> None:
    """Compact small files in silver."""
    write_report = _build_report_writer(options)
    write_report(
        compact_silver(
            _get_session(options), Lake.under(options.lake).silver, options.days
        )
    )


def reflag(options: Namespace) -> None:
    """Set the bot flag in silver and gold for accounts marked as automated in actor_reviews."""
    lake = Lake.under(options.lake)
    reflag_bots(
        tables.actor_reviews(_get_session(options), options.lake),
        lake.silver,
        lake.gold,
    )


def add_types(options: Namespace) -> None:
    """Add new event types from the event_type_offers table to the dimension table."""
    candidates = tables.event_type_offers(_get_session(options), options.lake)
    merged = merge_offers(candidates, tables.table_path(options.lake, DIMENSION_TABLE))
    if options.database:
        serving_schema.insert_event_types(_database(options), merged.dimension)


def report(options: Namespace) -> None:
    """Report weekday and weekend metrics from the serving tables."""
    serving_tables = _get_fact_table(options).read(), _load_event_types(options)
    if options.output:
        all_figures(*serving_tables).write.parquet(options.output)
        return
    for title, metrics in overview(*serving_tables).items():
        print(title)
        _show_all(metrics)


def list_queries(_options: Namespace) -> None:
    """List the named queries."""
    for name, query_fn in named_queries().items():
        print(f"{name:26}{inspect.getdoc(query_fn).splitlines()[0]}")


def query(options: Namespace) -> None:
    """Run a named query on the lake, and show its first rows or write the full result."""
    query_fn = named_queries()[options.name]
    if options.database and "database" in inspect.signature(query_fn).parameters:
        query_fn = partial(query_fn, database=_database(options))
    result = query_fn(_get_session(options), options.lake)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(_PREVIEW_ROWS, truncate=False)


def stream(options: Namespace) -> None:
    """Update a table incrementally as files land in bronze, resuming from the last checkpoint."""
    live_lake = LiveLake(
        _get_session(options), options.lake, options.interval, options.files_per_batch
    )
    STREAMS[options.name](live_lake).awaitTermination()


def _get_session(options: Namespace) -> SparkSession:
    return build_session(
        store=ObjectStore(options.s3_endpoint) if options.s3_endpoint else None
    )


def _database(options: Namespace) -> Database:
    credentials = {
        key: os.environ[name]
        for key, name in CREDENTIAL_ENV_VARS.items()
        if name in os.environ
    }
    return Database(_get_session(options), options.database, credentials)


def _get_fact_table(options: Namespace) -> FactTable:
    if options.database:
        return DatabaseFacts(_database(options))
    return ParquetFacts(
        _get_session(options), tables.table_path(options.lake, FACT_TABLE)
    )


def _load_event_types(options: Namespace) -> DataFrame:
    database = _database(options) if options.database else None
    return tables.event_types(_get_session(options), options.lake, database)


def _build_retry_policy(options: Namespace) -> RetryPolicy:
    return RetryPolicy(
        options.attempts, options.timeout, options.min_wait, options.max_wait
    )


def _build_updater(options: Namespace) -> LakeUpdater:
    return LakeUpdater(
        _get_session(options),
        options.source,
        Lake.under(options.lake),
        _get_fact_table(options),
        _build_retry_policy(options),
        rescan=options.rescan,
    )


def _check_complete(
    options: Namespace, missing_files: Sequence = (), refused: Sequence = ()
) -> None:
    if options.strict and (missing_files or refused):
        raise DataQualityError(
            f"{len(missing_files)} files missing, {len(refused)} days refused"
        )


def _build_report_writer(options: Namespace) -> Callable[[DataFrame], None]:
    """Return a writer for the full change report. Fail before any change if the output exists."""
    if not options.output:
        return _show_all
    if Files(_get_session(options), options.output).exists(options.output):
        raise FileExistsError(options.output)
    return lambda rows: rows.write.parquet(options.output)


def _show_all(rows: DataFrame) -> None:
    """Print every row. Use only for results whose size is bounded by the date range."""
    rows = checkpoint(rows)
    rows.show(rows.count(), truncate=False)
