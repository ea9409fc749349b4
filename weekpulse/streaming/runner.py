"""Checkpoint and trigger configuration for starting streaming jobs."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from weekpulse.sources.files import Files

# Use RocksDB for state that grows with the data and would not fit in executor heap memory.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamRunConfig:
    """Run configuration for one job. Its ``checkpoint`` and output tables must be managed together.

    With a trigger ``interval`` such as ``"5 minutes"``, the job runs until stopped. Without one, it
    processes the available data and stops; the next run resumes from the checkpoint.
    """

    checkpoint: str
    interval: str | None = None

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )

    def identity(self, spark: SparkSession) -> str:
        """Get or create a stream id with the same lifetime as the checkpoint and its batch ids."""
        files = Files(spark, self.checkpoint)
        path = f"{self.checkpoint}/identity.json"
        if not files.exists(path):
            files.write_json(path, uuid4().hex)
        return files.read_json(path)


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings`` for any keys not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
