"""A persistent log of file fetch attempts and their failure reasons."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, IntegerType, StructType

from weekpulse.schemas import STRING, build_schema
from weekpulse.sources.literals import literal_table
from weekpulse.sources.partitioned import PartitionedTable

ATTEMPT_SCHEMA = build_schema(
    attempt=IntegerType(), outcome=STRING, wait_s=DoubleType(), detail=STRING
)

_LOG_SCHEMA = StructType(
    [*build_schema(run=IntegerType(), file_key=STRING), *ATTEMPT_SCHEMA]
)


class FetchLog:
    """Log table with one row per attempt. Runs with at least one attempt are numbered from 1."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = PartitionedTable(
            spark, path, _LOG_SCHEMA, "run", lambda df, _: df.coalesce(1)
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def add_run(self, attempts_by_file: Mapping[str, Sequence[tuple]]) -> None:
        """Record a run's attempts for each file key."""
        previous_runs = (int(path.rpartition("=")[2]) for path in self._table.folders())
        run_id = max(previous_runs, default=0) + 1
        rows = [
            (run_id, key, *attempt)
            for key, attempts in attempts_by_file.items()
            for attempt in attempts
        ]
        if rows:
            self._table.replace(literal_table(self._table.spark, rows, _LOG_SCHEMA))
