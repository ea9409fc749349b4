"""Readers for the named tables in a data directory.

Each table is stored as ``<name>.parquet``: a single file or an optionally partitioned directory.
Schemas are explicit, so opening a table does not trigger a Spark job. In a live lake, the raw
lines and the file listing are read from the ``bronze`` directory instead of separate tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from weekpulse import schemas
from weekpulse.sources import bronze
from weekpulse.sources.database import Database
from weekpulse.sources.files import Files
from weekpulse.sources.serving import (
    DIMENSION_TABLE,
    FACT_TABLE,
    DatabaseFacts,
    read_event_types,
)

MAX_BROADCAST_FILE_BYTES = 4 * 2**20

# Below this many bytes per core, a table may have fewer row groups than there are cores.
_SMALL_TABLE_BYTES_PER_CORE = 8 * 2**20


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def bronze_path(data_dir: str) -> str:
    """Return the path of the bronze directory, which holds the hourly files."""
    return f"{data_dir}/bronze"


def archive_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lines of the hourly files, with enough partitions to parse on every core."""
    files = Files(spark, data_dir)
    path = table_path(data_dir, "archive_lines")
    if not files.exists(path):
        return bronze.read_lines(spark, bronze_path(data_dir))
    lines = _read_table(spark, data_dir, "archive_lines", schemas.ARCHIVE_LINES_SCHEMA)
    n_cores = spark.sparkContext.defaultParallelism
    is_small = files.size(path) < n_cores * _SMALL_TABLE_BYTES_PER_CORE
    return lines.repartition(n_cores, "line_id") if is_small else lines


def bronze_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the file listing of the bronze directory."""
    if not Files(spark, data_dir).exists(table_path(data_dir, "bronze_objects")):
        return bronze.list_objects(spark, bronze_path(data_dir))
    return _read_table(spark, data_dir, "bronze_objects", schemas.BRONZE_OBJECTS_SCHEMA)


def silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the flattened silver events, without deduplication."""
    return _read_table(spark, data_dir, "silver_events", schemas.SILVER_SCHEMA)


def gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the gold-layer hourly counts."""
    return _read_table(spark, data_dir, "gold_counts", schemas.HOURLY_COUNTS_SCHEMA)


def read_hourly_counts(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Read the serving-layer hourly counts, from the database if one is given."""
    if database:
        return DatabaseFacts(database).read()
    return _read_table(spark, data_dir, FACT_TABLE, schemas.HOURLY_COUNTS_SCHEMA)


def event_types(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Read the event-type dimension, adding a broadcast hint only if its files are small."""
    if database:
        return read_event_types(database)
    dimension = _read_table(
        spark, data_dir, DIMENSION_TABLE, schemas.EVENT_TYPES_SCHEMA
    )
    size_bytes = Files(spark, data_dir).size(table_path(data_dir, DIMENSION_TABLE))
    return (
        F.broadcast(dimension) if size_bytes <= MAX_BROADCAST_FILE_BYTES else dimension
    )


def event_type_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the candidate rows for insertion into the event-type dimension."""
    return _read_table(
        spark, data_dir, "event_type_offers", schemas.EVENT_TYPE_OFFERS_SCHEMA
    )


def actor_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the manual labels indicating whether accounts are automated."""
    return _read_table(spark, data_dir, "actor_reviews", schemas.ACTOR_REVIEWS_SCHEMA)


def _read_table(
    spark: SparkSession, data_dir: str, name: str, schema: StructType
) -> DataFrame:
    return (
        spark.read.schema(schema)
        .parquet(table_path(data_dir, name))
        .select(schema.names)
    )
