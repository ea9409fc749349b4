"""Upserts for tables whose updates are spread across all keys, such as per-repository totals.

No partitioning scheme colocates these updates, so rewriting the affected partitions would rewrite
the whole table for every batch.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from weekpulse.operators.ranking import top_k
from weekpulse.schemas import LONG, build_schema
from weekpulse.sources.partitioned import PartitionedTable


class KeyedTable:
    """A merge-on-read table with one row per key, where upserts write only changed rows.

    Upserts are written round-robin to ``n_slots`` partitions, and reads return each key's latest
    version. An upsert to slot 0 compacts the whole table into it, freeing the others for reuse.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: str,
        n_slots: int = 24,
    ):
        storage_schema = StructType([*schema, *build_schema(version=LONG, slot=LONG)])
        self._slots = PartitionedTable(spark, path, storage_schema, "slot")
        self._key = key
        self._n_slots = n_slots

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._latest(self._slots.read()).drop("version", "slot")

    def upsert(self, df: DataFrame, version: int) -> None:
        """Insert or update rows. Versions increment from 0; the latest can safely be rewritten."""
        slot = version % self._n_slots
        updates_df = df.withColumns(
            {"version": F.lit(version).cast("long"), "slot": F.lit(slot).cast("long")}
        )
        self._slots.recover()
        if slot or not self._slots.folders():
            self._slots.replace(updates_df)
        else:
            compacted_df = self._latest(self._slots.read().unionByName(updates_df))
            self._slots.rewrite(compacted_df.withColumn("slot", F.lit(0).cast("long")))

    def _latest(self, df: DataFrame) -> DataFrame:
        return top_k(df, [self._key], [F.desc("version")], 1).drop("rank")
