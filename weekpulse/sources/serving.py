"""The serving-layer fact table for reports, stored in a database or as Parquet."""

from collections.abc import Sequence
from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from weekpulse.functions.utc import is_in_days
from weekpulse.schemas import DATE, EVENT_TYPES_SCHEMA, HOURLY_COUNTS_SCHEMA
from weekpulse.sources.database import Database, column_list
from weekpulse.sources.partitioned import PartitionedTable, one_file_each

FACT_TABLE = "fact_event_counts"
DIMENSION_TABLE = "dim_event_type"


def read_event_types(database: Database) -> DataFrame:
    """Read the event-type dimension table from the database."""
    return database.read_table(DIMENSION_TABLE).select(EVENT_TYPES_SCHEMA.names)


class FactTable(Protocol):
    """A table of hourly counts that is overwritten one full day at a time."""

    def read(self) -> DataFrame:
        """Read all rows."""

    def replace_days(self, df: DataFrame, days: Sequence[date]) -> dict[date, int]:
        """Overwrite ``days`` with ``df`` and return each day's previous row count."""


class DatabaseFacts:
    """The fact table in a serving database. Each day is replaced in its own transaction."""

    def __init__(self, database: Database, table: str = FACT_TABLE):
        self._database = database
        self._table = table

    def read(self) -> DataFrame:
        return self._database.read_table(self._table, split_by="date")

    def replace_days(self, df: DataFrame, days: Sequence[date]) -> dict[date, int]:
        columns = column_list(HOURLY_COUNTS_SCHEMA.names)
        where_sql = 'WHERE "date" = CAST(? AS DATE)'
        deleted_counts = {}
        with (
            self._database.staged(df, indexed_by="date") as staging_table,
            self._database.connected() as transaction,
        ):
            insert_sql = f"INSERT INTO {self._table} ({columns}) SELECT {columns} FROM {staging_table}"
            for day in days:
                with transaction() as execute:
                    deleted_counts[day] = execute(
                        f"DELETE FROM {self._table} {where_sql}", day
                    )
                    execute(f"{insert_sql} {where_sql}", day)
        return deleted_counts


class ParquetFacts:
    """A Parquet fact table in the lake, for serving reports with Spark instead of a database.

    Stores one file per month, since reports scan the full table and a day has a few hundred rows.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = StructType([*HOURLY_COUNTS_SCHEMA, StructField("month", DATE)])
        self._table = PartitionedTable(spark, path, schema, "month", one_file_each)

    def read(self) -> DataFrame:
        return self._table.read().drop("month")

    def append(self, df: DataFrame) -> None:
        """Append rows as is, for example when migrating an existing table."""
        self._table.append(_with_month(df))

    def replace_days(self, df: DataFrame, days: Sequence[date]) -> dict[date, int]:
        self._table.recover()
        existing = self._table.read({day.replace(day=1) for day in days})
        is_replaced = is_in_days("date", days)
        deleted_counts = dict(
            existing.filter(is_replaced).groupBy("date").count().collect()
        )
        stale_months = {day.replace(day=1) for day in deleted_counts}
        self._table.rewrite(
            existing.filter(~is_replaced).unionByName(_with_month(df)), stale_months
        )
        return {day: deleted_counts.get(day, 0) for day in days}


def _with_month(counts: DataFrame) -> DataFrame:
    return counts.withColumn("month", F.trunc("date", "month"))
