"""Running aggregates over a stream of silver events. Late events are never dropped.

Each job is a streaming aggregation, so hot keys are partially aggregated before the shuffle.
Each writes absolute values rather than increments, so replaying a batch is idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weekpulse.functions import utc
from weekpulse.operators.event_types import STAR
from weekpulse.operators.events import filter_not_null, without_bots
from weekpulse.reports import daily, weekly
from weekpulse.schemas import DATE, LONG, STRING, TIMESTAMP, build_schema
from weekpulse.sources.keyed import KeyedTable
from weekpulse.sources.partitioned import PartitionedTable
from weekpulse.streaming.runner import (
    ROCKSDB_STATE_STORE_CONF,
    StreamRunConfig,
    default_settings,
)

WEEKPART_REPORT_SCHEMA = build_schema(
    category=STRING, part_of_week=STRING, n_days=LONG, avg_events_per_day=LONG
)
REPO_TOTALS_SCHEMA = build_schema(
    repo_name=STRING,
    n_events=LONG,
    bot_events=LONG,
    n_stars=LONG,
    first_seen=TIMESTAMP,
    last_seen=TIMESTAMP,
    last_type=STRING,
)
STAR_BURSTS_SCHEMA = build_schema(
    repo_name=STRING,
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    n_stars=LONG,
    date=DATE,
)


def weekpart_report_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table of live weekday and weekend averages."""
    return PartitionedTable(spark, path, WEEKPART_REPORT_SCHEMA, "part_of_week")


def repo_totals_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of running totals, keyed by repository."""
    return KeyedTable(spark, path, REPO_TOTALS_SCHEMA, "repo_name")


def star_bursts_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the alerts table: one row per repository and window, partitioned by start date."""
    return PartitionedTable(spark, path, STAR_BURSTS_SCHEMA, "date")


def start_weekpart_average_stream(
    events: DataFrame, event_types: DataFrame, path: str, run: StreamRunConfig
) -> StreamingQuery:
    """Refresh the main report after each batch. The state is one count per category and day."""
    table = weekpart_report_table(events.sparkSession, path)

    def refresh_report(daily_totals: DataFrame, _batch_id: int) -> None:
        table.replace(weekly.weekpart_average(daily_totals))

    writer = daily.from_events(events, event_types).writeStream.outputMode("complete")
    return run.start(writer.foreachBatch(refresh_report))


def keep_repo_totals(
    events: DataFrame, path: str, run: StreamRunConfig
) -> StreamingQuery:
    """Upsert the running totals and the latest activity of the repositories in each batch.

    ``last_type`` is the event type at ``last_seen``, with ties broken in ascending order.
    """
    table = repo_totals_table(events.sparkSession, path)
    event_type = F.col("event_type")
    latest_first = F.struct(
        -F.unix_micros("created_at"), event_type.isNull(), event_type
    )
    totals = (
        filter_not_null(events, "created_at", "repo_name")
        .groupBy("repo_name")
        .agg(
            F.count("*").alias("n_events"),
            F.count_if("is_bot").alias("bot_events"),
            F.count_if(event_type == STAR).alias("n_stars"),
            F.min("created_at").alias("first_seen"),
            F.max("created_at").alias("last_seen"),
            F.min(latest_first)["event_type"].alias("last_type"),
        )
    )
    writer = totals.writeStream.outputMode("update")
    with default_settings(events.sparkSession, ROCKSDB_STATE_STORE_CONF):
        return run.start(writer.foreachBatch(table.upsert))


def alert_on_star_bursts(
    events: DataFrame, path: str, run: StreamRunConfig, min_stars: int = 5
) -> StreamingQuery:
    """Upsert an alert per repository and one-hour window with at least ``min_stars`` non-bot stars.

    Windows slide every 15 minutes. An alert's count is updated as more stars arrive.
    """
    table = star_bursts_table(events.sparkSession, path)
    upsert_key = ["repo_name", "window_start"]
    bursts = (
        without_bots(filter_not_null(events, "created_at", "repo_name"))
        .filter(F.col("event_type") == STAR)
        .groupBy("repo_name", F.window("created_at", "60 minutes", "15 minutes"))
        .agg(F.count("*").alias("n_stars"))
        .filter(F.col("n_stars") >= min_stars)
        .withColumns(
            {"window_start": F.col("window.start"), "window_end": F.col("window.end")}
        )
        .withColumn("date", utc.utc_date("window_start"))
        .select(STAR_BURSTS_SCHEMA.names)
    )
    writer = bursts.writeStream.outputMode("update")
    with default_settings(events.sparkSession, ROCKSDB_STATE_STORE_CONF):
        return run.start(
            writer.foreachBatch(lambda alerts, _: table.upsert(alerts, upsert_key))
        )
