"""The silver table, with an index from ingest dates to event-date partitions."""

from collections import defaultdict
from collections.abc import Iterable
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from weekpulse import schemas
from weekpulse.sources.partitioned import PartitionedTable


class SilverTable(PartitionedTable):
    """Flattened events, partitioned by event date.

    Late events spread one ingest date across many partitions. The first lookup builds an index
    with a full table scan, and every later write updates the index before adding rows. The index
    may therefore list extra partitions, but never misses one.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, schemas.SILVER_SCHEMA, "date")
        self._index = f"{path}/_file_days"
        self._started = f"{self._index}/started"

    def dates_from(
        self, ingest_dates: Iterable[date], rescan: bool = False
    ) -> set[date | None]:
        """Return the date partitions that may contain rows from ``ingest_dates``.

        Set ``rescan`` to also index rows added by external writers.
        """
        if rescan or not self._files.exists(self._started):
            if self.folders():
                self._note(self.read())
            self._files.make_folder(self._started)
        requested = set(map(str, ingest_dates))
        pairs = (
            pair
            for month in {day[:7] for day in requested}
            for pair in self._noted(month)
        )
        return {
            day and date.fromisoformat(day)
            for ingest_date, day in pairs
            if ingest_date in requested
        }

    def _before_adding(self, df: DataFrame) -> None:
        if self._files.exists(self._started):
            self._note(df)

    def _note(self, df: DataFrame) -> None:
        pairs_by_month = defaultdict(set)
        for ingest_date, day in df.select("ingest_date", "date").distinct().collect():
            if ingest_date:
                pairs_by_month[str(ingest_date)[:7]].add(
                    (str(ingest_date), day and str(day))
                )
        for month, pairs in pairs_by_month.items():
            if new_pairs := pairs - self._noted(month):
                self._files.write_json(
                    f"{self._index}/{month}/{uuid4().hex}.json", list(new_pairs)
                )

    def _noted(self, month: str) -> set[tuple[str, str | None]]:
        folder = f"{self._index}/{month}"
        segments = (
            self._files.read_json(f"{folder}/{name}")
            for name in self._files.names(folder)
        )
        return {tuple(pair) for segment in segments for pair in segment}
