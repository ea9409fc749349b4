"""Data lake layers and their partitioning."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from weekpulse import schemas
from weekpulse.days import Days, as_days
from weekpulse.sources.files import Files
from weekpulse.sources.partitioned import PartitionedTable, one_file_each
from weekpulse.sources.silver import SilverTable
from weekpulse.sources.tables import bronze_path, table_path


@dataclass(frozen=True)
class Lake:
    """Storage paths for each layer. The layers may be in different buckets."""

    bronze: str
    silver: str
    quarantine: str
    gold: str
    progress: str
    fetch_log: str
    reviews: str

    @classmethod
    def under(cls, root: str) -> "Lake":
        """Return a lake with all layers under ``root``, which is also the query data directory."""
        return cls(
            bronze=bronze_path(root),
            silver=table_path(root, "silver_events"),
            quarantine=table_path(root, "quarantine"),
            gold=table_path(root, "gold_counts"),
            progress=f"{root}/progress",
            fetch_log=table_path(root, "fetch_attempts"),
            reviews=table_path(root, "actor_reviews"),
        )

    def stored_reviews(self, spark: SparkSession) -> DataFrame | None:
        """Read the manual actor reviews, or return None if the table does not exist."""
        if not Files(spark, self.reviews).exists(self.reviews):
            return None
        return spark.read.schema(schemas.ACTOR_REVIEWS_SCHEMA).parquet(self.reviews)


def silver_table(spark: SparkSession, path: str) -> SilverTable:
    """Return the table of flattened events, partitioned by event date."""
    return SilverTable(spark, path)


def quarantine_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table of invalid lines, partitioned by source file date."""
    return PartitionedTable(spark, path, schemas.QUARANTINE_SCHEMA, "ingest_date")


def counts_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the hourly counts table, partitioned by date.

    A day has at most 48 rows per event type, so one file per partition is enough.
    """
    return PartitionedTable(
        spark, path, schemas.HOURLY_COUNTS_SCHEMA, "date", one_file_each
    )


def read_silver_days(spark: SparkSession, path: str, days: Days) -> DataFrame:
    """Read the given days' silver partitions without listing or reading other days' files."""
    return silver_table(spark, path).read(as_days(days))
