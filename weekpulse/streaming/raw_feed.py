"""Streaming jobs that consume raw lines with the columns ``file_key`` and ``line``."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weekpulse.functions.file_keys import line_id
from weekpulse.operators import raw
from weekpulse.operators.dedup import deduplicate_stream
from weekpulse.operators.events import COUNT_KEY, filter_not_null, hourly_counts
from weekpulse.schemas import DATE, STRING, TIMESTAMP, build_schema
from weekpulse.sources.bronze import stream_lines
from weekpulse.sources.lake import counts_table, quarantine_table, silver_table
from weekpulse.sources.partitioned import PartitionedTable
from weekpulse.streaming.runner import (
    ROCKSDB_STATE_STORE_CONF,
    StreamRunConfig,
    default_settings,
)
from weekpulse.workspace import cached

FIRST_DELIVERIES_SCHEMA = build_schema(
    id=STRING,
    created_at=TIMESTAMP,
    event_type=STRING,
    actor_login=STRING,
    repo_name=STRING,
    ingest_date=DATE,
)


def start_bronze_to_silver_stream(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    quarantine_path: str,
    run: StreamRunConfig,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Stream new bronze files, appending valid events to silver and quarantining invalid lines.

    Both tables track the batches already applied, so replaying a batch is idempotent. They remain
    plain Parquet directories, compatible with compaction and the other batch jobs.
    """
    silver = silver_table(spark, silver_path)
    quarantine = quarantine_table(spark, quarantine_path)
    stream_id = run.identity(spark)

    def write_batch(lines: DataFrame, batch_id: int) -> None:
        lines_with_ids = lines.withColumn("line_id", F.monotonically_increasing_id())
        with cached(raw.parse_lines(lines_with_ids)) as parsed:
            silver.append(raw.select_valid_events(parsed), f"{stream_id}-{batch_id}")
            line_number = F.row_number().over(
                Window.partitionBy("file_key").orderBy("line_id")
            )
            rejected = raw.rejected(parsed).withColumn(
                "line_id", line_id("file_key", line_number)
            )
            quarantine.append(rejected, f"{stream_id}-{batch_id}")

    return run.start(
        stream_lines(spark, bronze_path, files_per_batch).writeStream.foreachBatch(
            write_batch
        )
    )


def start_hourly_counts_stream(
    lines: DataFrame, gold_path: str, run: StreamRunConfig
) -> StreamingQuery:
    """Upsert the hourly counts changed by each batch, including arbitrarily late events.

    Writes absolute counts rather than increments, so a replayed batch is not double-counted.
    The state is one count per hour, event type and bot flag.
    """
    table = counts_table(lines.sparkSession, gold_path)
    writer = hourly_counts(raw.flatten_events(lines)).writeStream.outputMode("update")
    return run.start(
        writer.foreachBatch(lambda updates, _: table.upsert(updates, COUNT_KEY))
    )


def first_deliveries_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the deduplicated events table: one row per event id, partitioned by ingest date."""
    return PartitionedTable(spark, path, FIRST_DELIVERIES_SCHEMA, "ingest_date")


def start_deduplication_stream(
    lines: DataFrame, path: str, run: StreamRunConfig
) -> StreamingQuery:
    """Deduplicate events by id, appending each first occurrence to the table at ``path``.

    Duplicates can arrive arbitrarily late, so there is no watermark and every id stays in state.
    """
    spark = lines.sparkSession
    table = first_deliveries_table(spark, path)
    stream_id = run.identity(spark)

    def write_batch(events: DataFrame, batch_id: int) -> None:
        if not table.append(events, f"{stream_id}-{batch_id}"):
            # A replayed batch must be fully consumed, or Spark will not commit its ids to state.
            events.write.format("noop").mode("append").save()

    events = filter_not_null(raw.flatten_events(lines), "id").select(
        FIRST_DELIVERIES_SCHEMA.names
    )
    with default_settings(spark, ROCKSDB_STATE_STORE_CONF):
        return run.start(
            deduplicate_stream(events, "id").writeStream.foreachBatch(write_batch)
        )
