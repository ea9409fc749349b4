"""Incremental sessionization of human activity from a stream of silver events.

Spark's session windows either drop late events or emit every session in every batch, so this job
uses the output table as its state. The table is partitioned by session end date, which lets a
batch prune sessions that ended too early to merge with its events. Each batch merges only the
sessions of its own actors and rewrites only the partitions in which a session changes.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weekpulse.functions import utc
from weekpulse.operators import sessions
from weekpulse.operators.events import filter_human_events
from weekpulse.schemas import DATE, LONG, TIMESTAMP, build_schema
from weekpulse.sources.partitioned import PartitionedTable
from weekpulse.streaming.runner import StreamRunConfig
from weekpulse.workspace import cached

SESSIONS_SCHEMA = build_schema(
    actor_id=LONG,
    started_at=TIMESTAMP,
    ended_at=TIMESTAMP,
    n_events=LONG,
    end_date=DATE,
)


def sessions_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the sessions table: one row per session, partitioned by the date of its last event."""
    return PartitionedTable(spark, path, SESSIONS_SCHEMA, "end_date")


def keep_sessions(events: DataFrame, path: str, run: StreamRunConfig) -> StreamingQuery:
    """Merge each batch into the sessions table. A late event may extend a session or merge two."""
    spark = events.sparkSession
    write_batch = partial(merge_batch, sessions_table(spark, path), run.identity(spark))
    return run.start(filter_human_events(events).writeStream.foreachBatch(write_batch))


def merge_batch(
    table: PartitionedTable, identity: str, events: DataFrame, batch_id: int
) -> None:
    """Rewrite the sessions affected by a batch of events, skipping batches already applied."""
    change_id = f"{identity}-{batch_id}"
    table.recover()
    if table.has_applied(change_id):
        return
    with cached(
        sessions.merge_spans_per_slot(sessions.as_spans(events)).drop("slot")
    ) as new_spans:
        lookback_start = F.min("started_at") - timedelta(seconds=sessions.SESSION_GAP_S)
        min_end_date = new_spans.agg(utc.utc_date(lookback_start)).first()[0]
        if min_end_date is None:
            return
        recent = table.read().filter(F.col("end_date") >= min_end_date)
        actors = new_spans.select("actor_id").distinct()
        with cached(
            _merge_sessions(recent.join(actors, "actor_id", "left_semi"), new_spans)
        ) as merged:
            changed_dates = merged.filter("is_changed").select(
                F.explode("days").alias("end_date")
            )
            days = sorted(table.partitions_of(changed_dates))
            unaffected = table.read(days).join(actors, "actor_id", "left_anti")
            updated = merged.filter(utc.is_in_days("end_date", days)).select(
                SESSIONS_SCHEMA.names
            )
            table.rewrite(unaffected.unionByName(updated), days, change_id)


def _merge_sessions(existing: DataFrame, new_spans: DataFrame) -> DataFrame:
    """Merge new spans into existing sessions. ``days`` lists a session's old and new partitions."""
    end_date = utc.utc_date(F.max("ended_at"))
    spans = existing.withColumnRenamed("end_date", "stored_under").unionByName(
        new_spans, allowMissingColumns=True
    )
    return (
        sessions.number_sessions(spans)
        .groupBy("actor_id", "session_no")
        .agg(
            *sessions.span_merge_aggregates(),
            end_date.alias("end_date"),
            F.bool_or(F.col("stored_under").isNull()).alias("is_changed"),
            F.array_append(F.collect_set("stored_under"), end_date).alias("days"),
        )
    )
