"""Tests for lake maintenance jobs: late-event corrections, merges, bot reflagging and compaction."""

import math
from random import Random

import pytest

from tests.support import (
    data_files,
    day,
    event,
    utc_timestamp,
    make_archive_lines_df,
    raw_line,
    collect_sorted_rows,
    silver_rows,
    stopped_at,
    write_hourly_archives,
)
from weekpulse.operators.events import hourly_counts
from weekpulse.plans.compaction import compact_silver
from weekpulse.plans.corrections import apply_late_events, is_late
from weekpulse.plans.merge import merge_new_events
from weekpulse.plans.reflag import reflag_bots
from weekpulse.schemas import ACTOR_REVIEWS_SCHEMA
from weekpulse.sources.bronze import read_lines
from weekpulse.sources.files import Files
from weekpulse.sources.lake import counts_table, silver_table
from weekpulse.sources.literals import literal_table
from weekpulse.sources.partitioned import PartitionedTable

ARCHIVE_FILES = {
    "2025-01-15-0": [
        raw_line(1, "2025-01-15T00:00:00Z"),
        raw_line(2, "2025-01-15T00:50:00Z", login="first"),
        raw_line("2", "2025-01-15T00:10:00Z", login="again"),
        raw_line(None, "2025-01-15T00:20:00Z"),
        raw_line("3", "2025-01-02T00:30:00Z", login="late"),
    ]
}


@pytest.fixture
def silver(spark, lake) -> PartitionedTable:
    return silver_table(spark, lake.silver)


@pytest.fixture
def gold(spark, lake) -> PartitionedTable:
    return counts_table(spark, lake.gold)


def test_apply_late_events_updates_only_affected_counts_and_is_idempotent(spark, gold):
    late_fields = {"ingest_date": day("2025-01-15")}
    on_time_events = [
        event("2025-01-10T08:00"),
        event("2025-01-10T11:00"),
        event("2025-01-11T08:00"),
    ]
    events_df = silver_rows(
        spark,
        [
            *on_time_events,
            event("2025-01-10T08:30", **late_fields),
            event("2025-01-10T09:30", **late_fields),
        ],
    )
    gold.replace(hourly_counts(events_df.filter(~is_late())))
    unaffected_files = data_files(gold.path, "date=2025-01-11")

    changes_df = apply_late_events(events_df, gold.path)
    assert collect_sorted_rows(
        changes_df, "hour_ts", "count_before", "count_after"
    ) == [
        (utc_timestamp("2025-01-10T08"), 1, 2),
        (utc_timestamp("2025-01-10T09"), 0, 1),
    ]
    assert apply_late_events(events_df, gold.path, "2025-01-15").isEmpty()
    assert collect_sorted_rows(gold.read()) == collect_sorted_rows(
        hourly_counts(events_df)
    )
    assert data_files(gold.path, "date=2025-01-11") == unaffected_files


def test_merge_inserts_each_new_id_once(spark, silver):
    silver.append(silver_rows(spark, [event("2025-01-02T10:00", id="1")] * 2))
    first_report = merge_new_events(
        make_archive_lines_df(spark, ARCHIVE_FILES), silver.path
    )
    assert (first_report.n_inserted, first_report.n_skipped) == (2, 3)
    assert collect_sorted_rows(first_report.inserted, "id", "actor_login") == [
        ("2", "first"),
        ("3", "late"),
    ]
    assert (
        merge_new_events(
            make_archive_lines_df(spark, ARCHIVE_FILES), silver.path
        ).n_inserted
        == 0
    )
    assert collect_sorted_rows(silver.read(), "id") == [("1",), ("1",), ("2",), ("3",)]


def test_merge_keeps_event_from_earliest_file_regardless_of_file_size(spark, lake):
    def make_file_lines(login: str, n_filler_lines: int) -> list[str]:
        filler_lines = [
            raw_line(f"{login}-{n}", "2025-01-15T00:00:00Z")
            for n in range(n_filler_lines)
        ]
        return [*filler_lines, raw_line(1, "2025-01-15T00:00:00Z", login=login)]

    filler_counts = {"2025-01-15-9": 5, "2025-01-15-10": 0, "2025-01-16-5": 500}
    write_hourly_archives(
        lake.bronze,
        {hour: make_file_lines(hour, count) for hour, count in filler_counts.items()},
    )
    inserted_df = merge_new_events(read_lines(spark, lake.bronze), lake.silver).inserted
    assert collect_sorted_rows(inserted_df.filter("id = '1'"), "actor_login") == [
        ("2025-01-15-9",)
    ]


def test_merge_interrupted_between_partitions_inserts_no_duplicates_on_retry(
    spark, silver
):
    with stopped_at(Files, "move", call=3):
        merge_new_events(make_archive_lines_df(spark, ARCHIVE_FILES), silver.path)
    merge_new_events(make_archive_lines_df(spark, ARCHIVE_FILES), silver.path)
    assert collect_sorted_rows(silver.read(), "id") == [("1",), ("2",), ("3",)]


@pytest.mark.parametrize("stop", [None, "rewrite", "_apply"])
def test_reflag_moves_counts_to_bots_with_or_without_interruption(
    spark, silver, gold, stop
):
    events = [
        event("2025-01-10T08:00", actor_id=actor_id) for actor_id in (1, 1, 2, None)
    ]
    events += [
        event("2025-01-10T08:10", is_bot=True),
        event(None),
        event("2025-01-11", actor_id=2),
    ]
    silver.append(silver_rows(spark, events))
    gold.replace(hourly_counts(silver.read()))
    unaffected_files = data_files(silver.path, "date=2025-01-11")
    reviews_df = literal_table(
        spark, [(1, True), (1, True), (1, False), (2, None)], ACTOR_REVIEWS_SCHEMA
    )

    if stop:
        with stopped_at(PartitionedTable, stop):
            reflag_bots(reviews_df, silver.path, gold.path)
    result_df = reflag_bots(reviews_df, silver.path, gold.path)
    assert collect_sorted_rows(result_df, "is_bot", "event_count") == [
        (False, 1),
        (False, 2),
        (True, 3),
    ]
    if not stop:
        assert collect_sorted_rows(result_df, "n_reflagged") == [(0,), (0,), (2,)]
    flags = collect_sorted_rows(silver.read(), "actor_id", "is_bot")
    assert flags == [(1, True)] * 4 + [(2, False)] * 2 + [(None, False)]
    assert collect_sorted_rows(gold.read()) == collect_sorted_rows(
        hourly_counts(silver.read())
    )
    assert data_files(silver.path, "date=2025-01-11") == unaffected_files


@pytest.mark.parametrize("files_per_step", [1, 8192])
def test_compaction_preserves_rows_and_skips_already_compact_partitions(
    spark, silver, files_per_step
):
    repeated_events = [event("2025-01-10T08:00", id="1"), event(None)]
    silver.append(silver_rows(spark, repeated_events))
    silver.append(
        silver_rows(spark, [*repeated_events, event("2025-01-11T08:00", id="2")])
    )
    rows_before = collect_sorted_rows(silver.read())
    unaffected_files = data_files(silver.path, "date=2025-01-11")

    assert collect_sorted_rows(
        compact_silver(spark, silver.path, files_per_step=files_per_step)
    ) == [
        (day("2025-01-10"), 2, 1, 1, 2, 1),
        (day("2025-01-11"), 1, 1, 1, 1, 1),
        (None, 2, 0, 1, 2, 1),
    ]
    assert collect_sorted_rows(silver.read()) == rows_before
    assert data_files(silver.path, "date=2025-01-11") == unaffected_files


def test_compaction_splits_large_partition_by_target_file_size(spark, silver):
    event_ids = [Random(n).randbytes(16).hex() for n in range(900)]
    events_df = silver_rows(
        spark, [event("2025-01-10T08:00", id=event_id) for event_id in event_ids]
    )
    events_df.repartition(40).write.partitionBy("date").parquet(silver.path)
    report_df = compact_silver(spark, silver.path, target_bytes=20_000)
    files = data_files(silver.path)
    n_expected_files = math.ceil(sum(file.stat().st_size for file in files) / 20_000)
    assert n_expected_files > 1
    assert collect_sorted_rows(report_df, "n_ids", "files_before", "files_after") == [
        (900, 40, n_expected_files)
    ]
    compact_silver(spark, silver.path, target_bytes=20_000)
    assert data_files(silver.path) == files


def test_interrupted_compaction_recovers_without_data_loss_or_duplicates(spark, silver):
    for _ in range(2):
        silver.append(silver_rows(spark, [event("2025-01-10T08:00")]))
    with stopped_at(Files, "move", call=2):
        compact_silver(spark, silver.path)
    assert collect_sorted_rows(
        compact_silver(spark, silver.path), "n_rows", "files_after"
    ) == [(2, 1)]
