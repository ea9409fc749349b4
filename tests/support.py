"""Helpers for building small inputs and comparing results."""

import gzip
import json
import os
from collections.abc import Callable, Iterable, Iterator
from contextlib import chdir, contextmanager, redirect_stdout
from datetime import UTC, date, datetime
from io import StringIO
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from weekpulse import schemas
from weekpulse.definitions import sql_definition
from weekpulse.session import SETTINGS
from weekpulse.sources.literals import literal_table


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


def local_session(
    scratch_dir: Path, settings: dict[str, str] | None = None
) -> SparkSession:
    """Create a small local session in a non-UTC time zone to expose time zone dependencies."""
    java_options = (
        f"-XX:TieredStopAtLevel=1 -Dderby.stream.error.file={scratch_dir}/derby.log"
    )
    defaults = SETTINGS | {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"{java_options} -XX:ReservedCodeCacheSize=512m",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
    }
    builder = SparkSession.builder.master("local[4]").config(
        map=defaults | (settings or {})
    )
    # Start outside the repository so that workers cannot import the package, as on a cluster.
    with chdir(scratch_dir):
        session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    return session


@contextmanager
def stopped_at(owner: object, name: str, call: int = 1) -> Iterator[None]:
    """Inject ``SimulatedCrash`` before the nth call to a function and assert the block raises it."""
    original = getattr(owner, name)
    call_counter = count(1)

    def crash_on_nth_call(*args, **kwargs):
        if next(call_counter) == call:
            raise SimulatedCrash
        return original(*args, **kwargs)

    with patch.object(owner, name, crash_on_nth_call), pytest.raises(SimulatedCrash):
        yield


def data_folder(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def day(iso_date: str) -> date:
    return date.fromisoformat(iso_date)


def utc_timestamp(iso_timestamp: str) -> datetime:
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC)


def event(at: str | datetime | None, **columns) -> tuple:
    """Build a silver row, using defaults for unspecified columns."""
    created_at = utc_timestamp(at) if isinstance(at, str) else at
    row = {
        "id": None,
        "created_at": created_at,
        "event_type": "PushEvent",
        "actor_login": "ann",
        "actor_id": 1,
        "repo_name": "ann/tool",
        "is_bot": False,
        "date": created_at and created_at.date(),
        "ingest_date": created_at.date() if created_at else day("2025-01-15"),
    }
    return tuple((row | columns).values())


def silver_rows(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return literal_table(spark, rows, schemas.SILVER_SCHEMA)


def make_hourly_counts_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build an hourly counts DataFrame from ``(hour, type, is_bot, count)`` tuples."""
    dated_rows = [
        (utc_timestamp(hour), *rest, utc_timestamp(hour).date()) for hour, *rest in rows
    ]
    return literal_table(spark, dated_rows, schemas.HOURLY_COUNTS_SCHEMA)


def raw_line(
    id, created_at: str, type: str | None = "PushEvent", login: str = "ann"
) -> str:
    actor = {"id": 1, "login": login}
    repo = {"name": "ann/tool"}
    return json.dumps(
        dict(id=id, type=type, created_at=created_at, actor=actor, repo=repo)
    )


def make_archive_lines_df(
    spark: SparkSession, lines_by_hour: dict[str, list[str]]
) -> DataFrame:
    """Archive lines from the lines of each hour, such as ``2025-01-15-0``."""
    keyed_rows = [
        (f"{hour}.json.gz", line)
        for hour, lines in lines_by_hour.items()
        for line in lines
    ]
    numbered_rows = [(line_id, *row) for line_id, row in enumerate(keyed_rows)]
    return literal_table(spark, numbered_rows, schemas.ARCHIVE_LINES_SCHEMA)


def write_hourly_archives(
    archive_dir: str | Path, lines_by_hour: dict[str, list[str]]
) -> None:
    """Write the lines of each hour, such as ``2025-01-15-0``, as an archive file."""
    Path(archive_dir).mkdir(parents=True, exist_ok=True)
    for hour, lines in lines_by_hour.items():
        text = "".join(f"{line}\n" for line in lines)
        Path(archive_dir, f"{hour}.json.gz").write_bytes(gzip.compress(text.encode()))


def data_files(table_dir: str | Path, partition_glob: str = "*=*") -> set[Path]:
    return set(Path(table_dir).glob(f"{partition_glob}/*.parquet"))


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows in a deterministic order, with timestamps in UTC."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    values = [table[name].to_pylist() for name in columns or table.column_names]
    return sorted(zip(*values), key=_sort_key)


def _sort_key(row: tuple) -> list:
    return [
        (value is None, round(value, 6) if type(value) is float else value)
        for value in row
    ]


def assert_same_rows(actual: list[tuple], expected: Iterable[tuple]) -> None:
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(value, rel=1e-9) if type(value) is float else value
                for value in expected_row
            )


def sql_result(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for file in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(file)).create_view(file.stem)
        return connection.sql(statement).to_arrow_table()


def sql_rows(data_dir: str, statement: str) -> list[tuple]:
    return collect_sorted_rows(sql_result(data_dir, statement))


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def assert_matches_definition(
    spark: SparkSession, query: Callable, data_dir: str
) -> None:
    actual = query(spark, data_dir).toArrow()
    expected = sql_result(data_dir, sql_definition(query))
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(collect_sorted_rows(actual), collect_sorted_rows(expected))
