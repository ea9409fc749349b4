"""Entry points for running the streaming jobs against a lake's bronze directory.

All jobs read from bronze because its files are immutable. Silver is not a safe streaming source:
files rewritten by compaction would be picked up as new events.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from weekpulse.operators.raw import flatten_events
from weekpulse.sources import tables
from weekpulse.sources.bronze import stream_lines
from weekpulse.sources.lake import Lake
from weekpulse.streaming import live_sessions, live_tables, raw_feed
from weekpulse.streaming.cutoff import FinalCounts
from weekpulse.streaming.runner import StreamRunConfig


@dataclass(frozen=True)
class LiveLake:
    """Starts one streaming job per method. All but ``silver`` write to ``<root>/live/<method>``.

    Without an ``interval``, a job processes the available files and stops.
    """

    spark: SparkSession
    root: str
    interval: str | None = None
    files_per_batch: int | None = None

    def silver(self) -> StreamingQuery:
        """Stream directly into the silver table, replacing the batch cleaning job."""
        lake = Lake.under(self.root)
        run = self._run("silver")
        return raw_feed.start_bronze_to_silver_stream(
            self.spark,
            lake.bronze,
            lake.silver,
            lake.quarantine,
            run,
            self.files_per_batch,
        )

    def hourly_counts(self) -> StreamingQuery:
        return raw_feed.start_hourly_counts_stream(
            self._lines(), *self._into("hourly_counts")
        )

    def final_counts(self) -> StreamingQuery:
        """Start the final-counts job, reading all available files in one batch.

        Ignores ``files_per_batch``, which would batch files by arrival time instead of file hour.
        """
        path, run = self._into("final_counts")
        lines = stream_lines(self.spark, tables.bronze_path(self.root))
        return FinalCounts(self.spark, path).start(lines, run)

    def first_deliveries(self) -> StreamingQuery:
        return raw_feed.start_deduplication_stream(
            self._lines(), *self._into("first_deliveries")
        )

    def weekpart_average(self) -> StreamingQuery:
        event_types = tables.event_types(self.spark, self.root)
        path, run = self._into("weekpart_average")
        return live_tables.start_weekpart_average_stream(
            self._events(), event_types, path, run
        )

    def repo_totals(self) -> StreamingQuery:
        return live_tables.keep_repo_totals(self._events(), *self._into("repo_totals"))

    def sessions(self) -> StreamingQuery:
        return live_sessions.keep_sessions(self._events(), *self._into("sessions"))

    def star_bursts(self) -> StreamingQuery:
        return live_tables.alert_on_star_bursts(
            self._events(), *self._into("star_bursts")
        )

    def _lines(self) -> DataFrame:
        return stream_lines(
            self.spark, tables.bronze_path(self.root), self.files_per_batch
        )

    def _events(self) -> DataFrame:
        return flatten_events(self._lines())

    def _run(self, job_name: str) -> StreamRunConfig:
        return StreamRunConfig(f"{self.root}/stream_progress/{job_name}", self.interval)

    def _into(self, job_name: str) -> tuple[str, StreamRunConfig]:
        return f"{self.root}/live/{job_name}", self._run(job_name)
