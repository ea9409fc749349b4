from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import data_files, collect_sorted_rows, stopped_at
from weekpulse.schemas import LONG, STRING, build_schema
from weekpulse.sources.files import Files
from weekpulse.sources.keyed import KeyedTable
from weekpulse.sources.literals import literal_table
from weekpulse.sources.partitioned import PartitionedTable

SCHEMA = build_schema(key=STRING, value=LONG, part=LONG)
STORED = [("a", 1, 1), ("b", 2, 2), (None, 3, None)]


@pytest.fixture
def frame(spark):
    return lambda *rows: literal_table(spark, rows, SCHEMA)


@pytest.fixture
def table(spark, tmp_path, frame) -> PartitionedTable:
    table = PartitionedTable(spark, str(tmp_path / "table"), SCHEMA, "part")
    table.append(frame(*STORED))
    return table


def test_missing_table_reads_as_empty(spark, tmp_path):
    df = PartitionedTable(spark, str(tmp_path / "nothing"), SCHEMA, "part").read()
    assert df.schema == SCHEMA and df.isEmpty()


def test_read_prunes_unrequested_partitions(table):
    # Deliberately corrupt the files so that any attempt to read them fails.
    for file in data_files(table.path, "part=2"):
        file.write_bytes(b"not parquet")
    assert collect_sorted_rows(table.read([1, None, 9])) == [STORED[0], STORED[2]]


def test_replace_overwrites_only_affected_partitions(spark, table, frame):
    unaffected_files = data_files(table.path, "part=2")
    table.replace(frame(("c", 4, 1)), partitions=[None])
    table.replace(frame())
    assert collect_sorted_rows(spark.read.parquet(table.path)) == [
        ("b", 2, 2),
        ("c", 4, 1),
    ]
    assert data_files(table.path, "part=2") == unaffected_files


def test_upsert_replaces_rows_using_null_safe_key_match(table, frame):
    table.upsert(frame(("c", 4, 1), (None, 5, None)), ["key"])
    assert collect_sorted_rows(table.read()) == [
        ("a", 1, 1),
        ("b", 2, 2),
        ("c", 4, 1),
        (None, 5, None),
    ]


@pytest.mark.parametrize("move", [1, 2, 3, 4])
def test_append_retry_is_idempotent_after_failure_at_any_file_move(table, frame, move):
    new_rows = [("c", 4, 1), ("d", 5, 3)]
    with stopped_at(Files, "move", move):
        table.append(frame(*new_rows), "batch-1")
    table.append(frame(*new_rows), "batch-1")
    assert collect_sorted_rows(table.read()) == [*STORED[:2], *new_rows, STORED[2]]


def test_recover_completes_interrupted_rewrite_with_missing_partition(table, tmp_path):
    with stopped_at(PartitionedTable, "_overwrite"):
        table.rewrite(table.read([1, 2]).withColumn("value", -F.col("value")))
    Path(table.path, "part=1").rename(tmp_path / "lost")
    table.recover()
    assert collect_sorted_rows(table.read()) == [("a", -1, 1), ("b", -2, 2), STORED[2]]


def test_completed_rewrite_cleans_up_staging_files(table):
    table.rewrite(table.read([1]))
    assert not list(Path(table.path, "_changes").rglob("*.parquet"))


def test_keyed_table_keeps_latest_row_per_key_across_compactions_and_replays(
    spark, tmp_path, frame
):
    table = KeyedTable(spark, str(tmp_path / "keyed"), SCHEMA, "key", n_slots=3)
    expected = {}
    for version, keys in [
        (0, "ab"),
        (1, "bc"),
        (2, "d"),
        (3, "a"),
        (3, "a"),
        (4, "b"),
        (5, ""),
    ]:
        updates = {key: (key, version, 0) for key in keys}
        table.upsert(frame(*updates.values()), version)
        expected |= updates
        assert collect_sorted_rows(table.read()) == sorted(expected.values())
    assert len(data_files(tmp_path / "keyed")) == 3
