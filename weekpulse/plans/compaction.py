"""Compaction: merge the small files that daily runs and late events leave in silver."""

import logging
import math
from datetime import date
from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekpulse.days import Days, as_days, batch_days
from weekpulse.schemas import DATE, LONG, build_schema
from weekpulse.sources.lake import silver_table
from weekpulse.sources.literals import literal_table
from weekpulse.sources.partitioned import PartitionedTable

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 * 2**20


def compact_silver(
    spark: SparkSession,
    silver: str,
    days: Days | None = None,
    target_bytes: int = TARGET_FILE_BYTES,
    files_per_step: int = 8192,
) -> DataFrame:
    """Compact each date partition into as few files as the target size allows, keeping every row.

    Partitions whose file count would not decrease are skipped. The rest are rewritten in batches of
    at most ``files_per_step`` output files (but at least one partition), which limits temporary
    storage and the work lost on interruption. Returns one row per date with its file counts and,
    for validation, its counts of rows, distinct ids and file days after compaction.
    """
    table = silver_table(spark, silver)
    table.recover()
    days = None if days is None else as_days(days)

    before = after = _file_sizes(table, days)
    # Small files inflate a partition's size, so another pass may reduce the file count further.
    while target_counts := _target_file_counts(after, target_bytes):
        for batch in batch_days(
            list(target_counts), max(1, files_per_step // max(target_counts.values()))
        ):
            layout = partial(
                _repartition_into_files,
                n_files={day: target_counts[day] for day in batch},
            )
            table.rewrite(table.read(batch), layout=layout)
        after = after | _file_sizes(table, list(target_counts))
    n_rewritten = sum(after[day] != before[day] for day in before)
    log.info("compaction: %d of %d dates rewritten", n_rewritten, len(before))

    file_counts = literal_table(
        spark,
        [(day, before[day][0], after[day][0]) for day in before],
        build_schema(day=DATE, files_before=LONG, files_after=LONG),
    )
    compacted = table.read(days)
    partition_stats = compacted.groupBy("date").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("id").alias("n_ids"),
        F.count_distinct("ingest_date").alias("n_ingest_dates"),
    )
    return partition_stats.join(
        file_counts, F.col("date").eqNullSafe(F.col("day"))
    ).drop("day")


def _file_sizes(
    table: PartitionedTable, days: list | None
) -> dict[date | None, tuple[int, int]]:
    """Return the file count and total bytes per partition without reading file contents."""
    partition_paths = table.folders(days)
    if not partition_paths:
        return {}
    listing = table.spark.read.load(
        partition_paths, format="binaryFile", basePath=table.path
    )
    sizes = listing.groupBy(F.col("date").cast("date")).agg(
        F.count("*"), F.sum("length")
    )
    return {day: (n_files, n_bytes) for day, n_files, n_bytes in sizes.collect()}


def _target_file_counts(sizes: dict, target_bytes: int) -> dict[date | None, int]:
    """Return the target file count for each partition with more files than its size requires."""
    target_counts = {
        day: math.ceil(n_bytes / target_bytes) for day, (_, n_bytes) in sizes.items()
    }
    return {
        day: n_files
        for day, n_files in target_counts.items()
        if n_files < sizes[day][0]
    }


def _repartition_into_files(
    rows: DataFrame, column: str, n_files: dict[date | None, int]
) -> DataFrame:
    """Distribute each date's rows round-robin across dedicated tasks, one per output file.

    Sorting by ``ingest_date`` lets later clean runs skip the row groups of other file days.
    """
    task_offsets = list(accumulate(n_files.values(), initial=0))
    task_ranges = literal_table(
        rows.sparkSession,
        zip(n_files, n_files.values(), task_offsets),
        build_schema(day=DATE, n_files=LONG, first_task=LONG),
    )
    partition_id = F.col("first_task") + F.monotonically_increasing_id() % F.col(
        "n_files"
    )
    # The lookup table is small enough to broadcast: one row per date in the batch.
    return (
        rows.join(F.broadcast(task_ranges), F.col(column).eqNullSafe(F.col("day")))
        .select(*rows.columns, partition_id.cast("int").alias("task"))
        .repartitionById(task_offsets[-1], "task")
        .drop("task")
        .sortWithinPartitions(column, "ingest_date", "created_at")
    )
