"""Ingest: fetch the hourly archive files into bronze."""

import logging
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, IntegerType

from weekpulse.days import Days, as_days
from weekpulse.operators.manifest import hourly_manifest, mark_pending
from weekpulse.schemas import DATE, LONG, STRING, build_schema
from weekpulse.sources.bronze import list_objects, open_store
from weekpulse.sources.fetch import (
    FAILED,
    SKIPPED,
    Opener,
    RetryPolicy,
    land_file,
    open_source,
)
from weekpulse.sources.fetch_log import ATTEMPT_SCHEMA, FetchLog
from weekpulse.workspace import checkpoint

log = logging.getLogger(__name__)

REPORT_SCHEMA = build_schema(
    date=DATE,
    hour=IntegerType(),
    file_key=STRING,
    status=STRING,
    attempts=IntegerType(),
    n_lines=LONG,
    n_bytes=LONG,
    history=ArrayType(ATTEMPT_SCHEMA),
)


def ingest_days(
    spark: SparkSession,
    days: Days,
    url_template: str,
    bronze: str,
    fetch_log: str,
    retry: RetryPolicy = RetryPolicy(),
    max_connections: int = 256,
    opener: Opener = open_source,
) -> DataFrame:
    """Fetch the missing bronze files for ``days`` in parallel and return one report row per hour.

    ``status`` is ``skipped`` if the file already exists, ``stored`` on success, or ``failed`` once
    retries are exhausted. A failed fetch does not abort the run, but a storage error does. Every
    attempt is recorded in the hour's ``history`` and appended to the ``fetch_log`` table, and failed
    attempts are logged as warnings. ``max_connections`` limits concurrent requests to the source.
    """
    days = as_days(days)
    store, bronze_dir = open_store(spark, bronze)
    store.create_dir(bronze_dir)
    report_schema = to_arrow_schema(REPORT_SCHEMA)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch_results = [
                (
                    file
                    | land_file(
                        file["url"],
                        store,
                        f"{bronze_dir}/{file['file_key']}",
                        retry,
                        opener,
                    )
                    if file["pending"]
                    else file | {"status": SKIPPED, "attempts": 0, "history": []}
                )
                for file in batch.to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(batch_results, report_schema)

    manifest = hourly_manifest(spark, days, url_template)
    files = mark_pending(manifest, list_objects(spark, bronze, days)).drop("n_bytes")
    n_tasks = max(
        1, min(24 * len(days), spark.sparkContext.defaultParallelism, max_connections)
    )
    report = checkpoint(
        files.repartitionByRange(n_tasks, "hour", "date").mapInArrow(
            fetch_partition, REPORT_SCHEMA
        )
    )
    results = sorted(report.collect())
    FetchLog(spark, fetch_log).add_run(
        {result.file_key: result.history for result in results}
    )
    _log_fetch_results(results)
    return report


def failed_files(report: DataFrame) -> list[str]:
    """Return the keys of the files that could not be fetched, in chronological order."""
    return [
        result.file_key
        for result in sorted(report.where(F.col("status") == FAILED).collect())
    ]


def _log_fetch_results(results: list[Row]) -> None:
    """Log fetch results on the driver, since task logs stay on the executors."""
    for result in results:
        for attempt, outcome, wait_s, detail in result.history:
            if detail:
                retry_status = (
                    "still missing" if wait_s is None else f"retried after {wait_s:g} s"
                )
                log_args = result.file_key, attempt, outcome, detail, retry_status
                log.warning("ingest: %s, attempt %d: %s (%s), %s", *log_args)
    log.info("ingest: %s", dict(Counter(result.status for result in results)))
