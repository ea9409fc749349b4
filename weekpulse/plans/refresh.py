"""End-to-end pipeline from the source to the fact table: ingest, clean, aggregate and load."""

import logging
from collections.abc import Iterator
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import SparkSession

from weekpulse.days import DEFAULT_DAY, Days, as_days, batch_days
from weekpulse.plans.aggregate import recount_days
from weekpulse.plans.clean import clean_days
from weekpulse.plans.ingest import failed_files, ingest_days
from weekpulse.plans.load import load_days, refused_days
from weekpulse.plans.progress import AGGREGATE, CLEAN, INGEST, LOAD, ProgressTracker
from weekpulse.sources.fetch import STORED, RetryPolicy
from weekpulse.sources.lake import Lake, silver_table
from weekpulse.sources.serving import FactTable

log = logging.getLogger(__name__)


@dataclass
class RunReport:
    """Summary of one run. ``refused_days`` includes unresolved rejections from earlier runs."""

    files_stored: int = 0
    missing_files: list[str] = field(default_factory=list)
    silver_rows: int = 0
    lines_set_aside: int = 0
    gold_rows: int = 0
    fact_rows: int = 0
    refused_days: list[date] = field(default_factory=list)


@dataclass(frozen=True)
class LakeUpdater:
    """Run file days through the four stages, starting each only after the previous one succeeds.

    Stages process batches of ``days_per_step`` days and record each batch in the lake's progress
    directory, which limits the work lost on interruption. For ``rescan``, see ``clean_days``.
    """

    spark: SparkSession
    url_template: str
    lake: Lake
    facts: FactTable
    retry: RetryPolicy = RetryPolicy()
    days_per_step: int = 31
    rescan: bool = False

    def refresh(self, days: Days = DEFAULT_DAY) -> RunReport:
        """Reprocess the given file days and correct any earlier days affected by late events."""
        days = as_days(days)
        ProgressTracker(self.spark, self.lake.progress).reopen(days)
        return self.backfill(days)

    def backfill(self, days: Days) -> RunReport:
        """Run the pending stages for the given file days, based only on the saved progress.

        Hourly files that could not be fetched are retried and reported on every run.
        """
        days = as_days(days)
        progress = ProgressTracker(self.spark, self.lake.progress)
        report = RunReport()

        def get_pending_batches(
            stage: str, candidate_days: list[date]
        ) -> Iterator[list[date]]:
            return batch_days(
                progress.unfinished(stage, candidate_days), self.days_per_step
            )

        for batch in get_pending_batches(INGEST, days):
            self._ingest(batch, progress, report)
        for batch in get_pending_batches(CLEAN, days):
            self._clean(batch, progress, report)
        for batch in get_pending_batches(AGGREGATE, progress.touched_days):
            self._aggregate(batch, progress, report)
        for batch in get_pending_batches(LOAD, progress.touched_days):
            self._load(batch, progress, report)
        report.refused_days = progress.refused_days
        log.info("%s", report)
        return report

    def _ingest(
        self, days: list[date], progress: ProgressTracker, report: RunReport
    ) -> None:
        paths = (self.lake.bronze, self.lake.fetch_log)
        ingest_report = ingest_days(
            self.spark, days, self.url_template, *paths, self.retry
        )
        missing_files = failed_files(ingest_report)
        report.files_stored += ingest_report.filter(
            ingest_report.status == STORED
        ).count()
        report.missing_files += missing_files
        progress.ingested(days, missing_files)

    def _clean(
        self, days: list[date], progress: ProgressTracker, report: RunReport
    ) -> None:
        paths = (self.lake.bronze, self.lake.silver, self.lake.quarantine)
        reviews = self.lake.stored_reviews(self.spark)
        clean_report = clean_days(
            self.spark,
            days,
            *paths,
            rescan=self.rescan,
            reviews=reviews,
            announce=progress.touch
        )
        report.silver_rows += clean_report.n_written
        report.lines_set_aside += clean_report.n_set_aside
        progress.finish(CLEAN, days)

    def _aggregate(
        self, days: list[date], progress: ProgressTracker, report: RunReport
    ) -> None:
        silver = silver_table(self.spark, self.lake.silver)
        silver.recover()
        report.gold_rows += recount_days(
            silver.read([*days, None]), days, self.lake.gold
        )
        progress.finish(AGGREGATE, days)

    def _load(
        self, days: list[date], progress: ProgressTracker, report: RunReport
    ) -> None:
        load_results = load_days(self.spark, days, self.lake.gold, self.facts)
        report.fact_rows += sum(result.n_inserted for result in load_results)
        progress.finish(LOAD, days, refused=refused_days(load_results))
