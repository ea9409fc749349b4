"""Persist which pipeline stages have completed for each day."""

from collections import defaultdict
from collections.abc import Iterable
from datetime import date

from pyspark.sql import SparkSession

from weekpulse.sources.files import Files

INGEST = "ingest"
CLEAN = "clean"
AGGREGATE = "aggregate"
LOAD = "load"

_TOUCHED = "touched"
_REFUSED = "refused"
_MISSING = "missing"


class ProgressTracker:
    """Track progress by file day for ingest and clean, and by event date for aggregate and load.

    Each change is written atomically as a new versioned snapshot, so the latest snapshot is
    always valid.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._files = Files(spark, folder)
        self._folder = folder
        self._days: dict[str, set[date]] = defaultdict(set)
        self._missing: set[str] = set()
        self._version = 0
        if snapshots := self._files.names(folder):
            self._version = int(snapshots[-1].removesuffix(".json"))
            snapshot = self._files.read_json(f"{folder}/{snapshots[-1]}")
            self._missing = set(snapshot.pop(_MISSING, []))
            for status, days in snapshot.items():
                self._days[status] = set(map(date.fromisoformat, days))

    @property
    def touched_days(self) -> list[date]:
        """Days whose silver rows have been modified by any run."""
        return sorted(self._days[_TOUCHED])

    @property
    def refused_days(self) -> list[date]:
        """Days whose most recent load was rejected by the fact table."""
        return sorted(self._days[_REFUSED])

    def unfinished(self, stage: str, days: Iterable[date]) -> list[date]:
        return sorted(set(days) - self._days[stage])

    def finish(
        self, stage: str, days: Iterable[date], refused: Iterable[date] = ()
    ) -> None:
        self._days[stage].update(days)
        self._days[_REFUSED].update(refused)
        self._save()

    def ingested(self, file_days: list[date], missing_files: list[str]) -> None:
        """Mark days with no missing files as ingested, and reset clean where a missing file arrived."""
        retried_files = {
            key for key in self._missing if _parse_file_day(key) in file_days
        }
        self._days[CLEAN] -= set(
            map(_parse_file_day, retried_files.difference(missing_files))
        )
        self._missing = self._missing - retried_files | set(missing_files)
        self.finish(INGEST, set(file_days) - set(map(_parse_file_day, missing_files)))

    def reopen(self, file_days: Iterable[date]) -> None:
        """Reset ingest and clean progress so that these file days are reprocessed."""
        self._forget(file_days, INGEST, CLEAN)

    def touch(self, days: list[date]) -> None:
        """Record that these days' events are about to change and mark their counts as stale."""
        self._days[_TOUCHED].update(days)
        self._forget(days, AGGREGATE, LOAD, _REFUSED)

    def _forget(self, days: Iterable[date], *statuses: str) -> None:
        days = set(days)
        for status in statuses:
            self._days[status] -= days
        self._save()

    def _save(self) -> None:
        self._version += 1
        snapshot = {
            status: sorted(map(str, days)) for status, days in self._days.items()
        }
        snapshot[_MISSING] = sorted(self._missing)
        self._files.write_json(f"{self._folder}/{self._version:09d}.json", snapshot)


def _parse_file_day(file_key: str) -> date:
    return date.fromisoformat(file_key[:10])
