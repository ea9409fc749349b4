"""Immutable hourly counts, published once after a grace period.

The cutoff advances with the hour in the file names. Spark's watermark would use event time
instead: a single future-dated event would close hours early, and lateness would depend on
micro-batch boundaries.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType

from weekpulse import schemas
from weekpulse.functions import utc
from weekpulse.functions.file_keys import file_hour_number
from weekpulse.operators.events import COUNT_KEY, hourly_counts
from weekpulse.operators.raw import parse_lines
from weekpulse.sources.files import Files
from weekpulse.sources.lake import counts_table
from weekpulse.sources.literals import literal_table
from weekpulse.sources.partitioned import PartitionedTable
from weekpulse.streaming.runner import StreamRunConfig
from weekpulse.workspace import cached

_LATE_EVENTS_SCHEMA = StructType(
    [*schemas.SILVER_SCHEMA, StructField("file_key", schemas.STRING)]
)
_BATCH_COUNTS_SCHEMA = StructType(
    [*schemas.HOURLY_COUNTS_SCHEMA, StructField("batch", schemas.LONG)]
)
_NO_HOUR_CLOSED = -(2**62)
_END_OF_STREAM = "end-of-stream"


class FinalCounts:
    """Manages a directory of ``published`` counts, ``too_late`` events and open-hour state."""

    def __init__(self, spark: SparkSession, base_dir: str, grace_hours: int = 2):
        self.published = counts_table(spark, f"{base_dir}/published")
        self.too_late = PartitionedTable(
            spark, f"{base_dir}/too_late", _LATE_EVENTS_SCHEMA, "ingest_date"
        )
        self._tallies = PartitionedTable(
            spark, f"{base_dir}/tallies", _BATCH_COUNTS_SCHEMA, "batch"
        )
        self._clock = f"{base_dir}/clock"
        self._files = Files(spark, base_dir)
        self._spark = spark
        self._grace_hours = grace_hours

    def start(self, lines: DataFrame, run: StreamRunConfig) -> StreamingQuery:
        """Start the query on a stream of raw lines whose files arrive complete and in time order.

        If a file arrives out of order, its events for published hours also go to ``too_late``.
        """
        self.published.recover()
        if self.published.has_applied(_END_OF_STREAM):
            raise ValueError("this stream has ended and its last hours are published")
        return run.start(lines.writeStream.foreachBatch(self.take_batch))

    def take_batch(self, lines: DataFrame, batch_id: int) -> None:
        """Aggregate one micro-batch and publish the counts for the hours it closes.

        Depends only on the previous batch's saved state, so it is safe to replay.
        """
        open_counts, previous_cutoff = self._state_after(batch_id - 1)
        event_hour = utc.hour_number("created_at")
        file_hour = file_hour_number("file_key")
        is_too_late = (file_hour > event_hour + self._grace_hours) | (
            event_hour <= previous_cutoff
        )
        with cached(parse_lines(lines).select(_LATE_EVENTS_SCHEMA.names)) as parsed:
            cutoff_expr = F.greatest(
                F.max(file_hour) - self._grace_hours, F.lit(previous_cutoff)
            )
            cutoff = parsed.agg(cutoff_expr).first()[0]
            self.too_late.append(parsed.filter(is_too_late), f"batch-{batch_id}")
            self._tallies.replace(
                hourly_counts(parsed.filter(~is_too_late))
                .unionByName(open_counts)
                .groupBy(*COUNT_KEY, "date")
                .agg(
                    F.sum("event_count").alias("event_count"),
                    F.lit(batch_id).alias("batch"),
                )
            )
        final_counts = self._tallies.read([batch_id]).filter(
            utc.hour_number("hour_ts") <= cutoff
        )
        self.published.append(final_counts, f"batch-{batch_id}")
        if not self._files.exists(f"{self._clock}/{batch_id}"):
            self._files.write_json(f"{self._clock}/{batch_id}", cutoff)

    def finish(self) -> None:
        """Publish the remaining open hours and mark the stream as permanently ended."""
        last_batch_id = max(map(int, self._files.names(self._clock)), default=-1)
        self.published.append(self._state_after(last_batch_id)[0], _END_OF_STREAM)

    def summary(self) -> DataFrame:
        """Return the published counts alongside the number of events that missed the cutoff."""
        late_counts = hourly_counts(self.too_late.read())
        return (
            late_counts.withColumnRenamed("event_count", "n_too_late")
            .unionByName(self.published.read(), allowMissingColumns=True)
            .fillna(0)
            .groupBy(*COUNT_KEY)
            .agg(
                F.sum("event_count").alias("event_count"),
                F.sum("n_too_late").alias("n_too_late"),
            )
        )

    def _state_after(self, batch_id: int) -> tuple[DataFrame, int]:
        """Return the open-hour counts and the cutoff (last closed hour) after a batch."""
        if batch_id < 0:
            return (
                literal_table(self._spark, [], schemas.HOURLY_COUNTS_SCHEMA),
                _NO_HOUR_CLOSED,
            )
        cutoff = self._files.read_json(f"{self._clock}/{batch_id}")
        batch_counts = self._tallies.read([batch_id]).drop("batch")
        return batch_counts.filter(utc.hour_number("hour_ts") > cutoff), cutoff
