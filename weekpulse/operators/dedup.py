"""Deduplicate rows by key, tolerating heavy skew such as one key with a third of all rows."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekpulse.operators.skew import HOT_KEY_MIN_ROWS, split_hot_keys
from weekpulse.operators.stacking import union_by_name
from weekpulse.schemas import SILVER_SCHEMA
from weekpulse.workspace import register_pickle_by_value

register_pickle_by_value(__name__)

_CONTENT_COLUMNS = (
    "created_at",
    "event_type",
    "actor_login",
    "actor_id",
    "repo_name",
    "is_bot",
    "date",
)
_PRECEDENCE_COLUMNS = ("ingest_date", *_CONTENT_COLUMNS)


def first_per_key(df: DataFrame, key: str, order_by: str) -> DataFrame:
    """Return the row with the lowest ``order_by`` value for each key.

    The ``order_by`` column must not contain nulls. ``n_copies`` is the key's input row count.
    """
    other_columns = [name for name in df.columns if name not in (key, order_by)]
    return (
        df.groupBy(key)
        .agg(
            F.min(F.struct(order_by, *other_columns)).alias("first"),
            F.count("*").alias("n_copies"),
        )
        .select(key, "first.*", "n_copies")
        .select(*df.columns, "n_copies")
    )


def deduplicate_stream(df: DataFrame, key: str) -> DataFrame:
    """Emit one row per key, in the micro-batch where the key first appears.

    Spark's streaming deduplication would shuffle every duplicate, so each Arrow batch is
    deduplicated locally first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), batch[key]))

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates([key])


def dedup_events(silver: DataFrame, hot_rows: int = HOT_KEY_MIN_ROWS) -> DataFrame:
    """Keep the earliest ingested row per event id, breaking ties by content with nulls last.

    ``n_copies`` counts the rows per id and ``n_versions`` counts their distinct contents. Rows
    with a null id cannot be matched, so they are all kept.
    """
    regular_events, hot_key_events = split_hot_keys(
        silver.filter(F.col("id").isNotNull()), "id", hot_rows
    )
    one = F.lit(1).cast("long")
    null_id_events = silver.filter(F.col("id").isNull()).withColumns(
        {"n_copies": one, "n_versions": one}
    )
    return union_by_name(
        _deduplicate_by_sorting(regular_events),
        _deduplicate_by_aggregation(hot_key_events),
        null_id_events,
    )


def _deduplicate_by_sorting(events: DataFrame) -> DataFrame:
    """Deduplicate with a window, using one shuffle that sends all rows for an id to one task."""
    id_window = Window.partitionBy("id").orderBy(
        *map(F.asc_nulls_last, _PRECEDENCE_COLUMNS)
    )
    unbounded_window = id_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    n_versions = F.array_size(
        F.collect_set(F.struct(*_CONTENT_COLUMNS)).over(unbounded_window)
    )
    return (
        events.select(
            *SILVER_SCHEMA.names,
            F.count("*").over(unbounded_window).alias("n_copies"),
            n_versions.cast("long").alias("n_versions"),
            F.row_number().over(id_window).alias("position"),
        )
        .filter(F.col("position") == 1)
        .drop("position")
    )


def _deduplicate_by_aggregation(events: DataFrame) -> DataFrame:
    """Deduplicate using two shuffles, with map-side aggregation before each to limit skew."""
    return (
        events.groupBy("id", *_CONTENT_COLUMNS)
        .agg(F.min("ingest_date").alias("ingest_date"), F.count("*").alias("n_copies"))
        .groupBy("id")
        .agg(
            F.min(_nulls_last_sort_key(*_PRECEDENCE_COLUMNS)).alias("first"),
            F.sum("n_copies").alias("n_copies"),
            F.count("*").alias("n_versions"),
        )
        .select("id", "first.*", "n_copies", "n_versions")
        .select(*SILVER_SCHEMA.names, "n_copies", "n_versions")
    )


def _nulls_last_sort_key(*columns: str) -> Column:
    """Build a struct that sorts by the given columns in ascending order, with nulls last."""
    fields = []
    for name in columns:
        fields += [F.col(name).isNull().alias(f"{name}_is_null"), F.col(name)]
    return F.struct(fields)
