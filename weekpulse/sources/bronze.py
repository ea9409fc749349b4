"""The bronze layer: one gzipped JSON Lines file per hour, stored exactly as fetched."""

import logging
import math
import os
import posixpath
from urllib.parse import urlsplit

from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekpulse import schemas
from weekpulse.days import Days, as_days
from weekpulse.functions.file_keys import SUFFIX, line_id
from weekpulse.sources.files import Files
from weekpulse.sources.literals import literal_table

log = logging.getLogger(__name__)

GZIP_BYTES_PER_TASK = 16 * 2**20
LARGE_FILE_BYTES = 256 * 2**20

_DAY_GLOB = "[0-9][0-9][0-9][0-9]-[0-1][0-9]-[0-3][0-9]"
_HOUR_GLOB = "{[0-9],1[0-9],2[0-3]}"


def read_lines(
    spark: SparkSession,
    bronze_dir: str,
    days: Days | None = None,
    bytes_per_task: int = GZIP_BYTES_PER_TASK,
) -> DataFrame:
    """Read the hourly files for the given days, or all days, ignoring non-matching objects.

    ``line_id`` is unique and follows delivery order. Gzip is not splittable, so a single task
    decompresses each file. If that task would be a straggler, as with one oversized file or one
    day's files on a large cluster, the lines are repartitioned to parse them on all cores.
    """
    day_pattern = (
        _DAY_GLOB if days is None else "{" + ",".join(map(str, as_days(days))) + "}"
    )
    pattern = f"{day_pattern}-{_HOUR_GLOB}{SUFFIX}"
    lines_df = _with_file_key(spark.read.text(bronze_dir, pathGlobFilter=pattern))
    lines_df = lines_df.select(
        line_id("file_key", F.monotonically_increasing_id()).alias("line_id"), "*"
    )

    file_sizes = Files(spark, bronze_dir).sizes(bronze_dir, pattern)
    bytes_per_core = sum(file_sizes) / spark.sparkContext.defaultParallelism
    if max(file_sizes, default=0) > 2 * max(bytes_per_task, bytes_per_core):
        return lines_df.repartition(
            math.ceil(sum(file_sizes) / bytes_per_task), "line_id"
        )
    return lines_df


def stream_lines(
    spark: SparkSession,
    bronze_dir: str,
    files_per_batch: int | None = None,
    outsized_bytes: int = LARGE_FILE_BYTES,
) -> DataFrame:
    """Stream the hourly files as they land, returning ``file_key`` and ``line`` columns.

    Lines from files over ``outsized_bytes`` are repartitioned across all cores before parsing.
    """
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    text_df = reader.text(
        bronze_dir, pathGlobFilter=f"{_DAY_GLOB}-{_HOUR_GLOB}{SUFFIX}"
    )
    is_large = F.col("_metadata.file_size") > outsized_bytes
    regular_df, large_df = (
        _with_file_key(text_df.filter(condition)) for condition in (~is_large, is_large)
    )
    return regular_df.union(large_df.repartition(spark.sparkContext.defaultParallelism))


def list_objects(
    spark: SparkSession, bronze_dir: str, days: Days | None = None
) -> DataFrame:
    """List all objects recursively, including empty ones, or only the given days' files."""
    store, path = open_store(spark, bronze_dir)
    entries = store.get_file_info(
        arrow_fs.FileSelector(path, allow_not_found=True, recursive=True)
        if days is None
        else [
            f"{path}/{day}-{hour}{SUFFIX}"
            for day in as_days(days)
            for hour in range(24)
        ]
    )
    rows = [
        (posixpath.relpath(entry.path, path), entry.size, entry.mtime)
        for entry in entries
        if entry.is_file
    ]
    return literal_table(spark, rows, schemas.BRONZE_OBJECTS_SCHEMA)


def open_store(spark: SparkSession, directory: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a directory to an Arrow file system and path that Python tasks can write bytes to.

    Locations resolve as they do in Spark: ``s3a://`` uses the session's S3A settings, and a
    path without a scheme uses the default file system.
    """
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    if not urlsplit(directory).scheme:
        default_fs = urlsplit(hadoop_conf.get("fs.defaultFS"))
        directory = (
            f"{default_fs.scheme}://{default_fs.netloc}{os.path.abspath(directory)}"
        )
    location = urlsplit(directory)
    if location.scheme == "file":
        if not spark.sparkContext.master.startswith("local"):
            log.warning(
                "%s must be mounted on every executor, or each keeps its own files",
                directory,
            )
        return arrow_fs.LocalFileSystem(), location.path
    if location.scheme == "s3a":
        store = arrow_fs.S3FileSystem(
            endpoint_override=hadoop_conf.get("fs.s3a.endpoint"),
            region=hadoop_conf.get("fs.s3a.endpoint.region"),
            access_key=hadoop_conf.get("fs.s3a.access.key"),
            secret_key=hadoop_conf.get("fs.s3a.secret.key"),
            scheme=(
                "https"
                if hadoop_conf.getBoolean("fs.s3a.connection.ssl.enabled", True)
                else "http"
            ),
        )
        return store, (location.netloc + location.path).rstrip("/")
    return arrow_fs.FileSystem.from_uri(directory)


def _with_file_key(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        F.col("_metadata.file_name").alias("file_key"), F.col("value").alias("line")
    )
