"""End-to-end tests covering all four pipeline stages. Malformed lines are synthetic."""

import gzip
from dataclasses import replace

import pytest

from tests.support import (
    make_hourly_counts_df,
    data_files,
    day,
    event,
    raw_line,
    collect_sorted_rows,
    silver_rows,
    stopped_at,
    write_hourly_archives,
)
from weekpulse.plans import refresh
from weekpulse.plans.progress import ProgressTracker
from weekpulse.plans.reflag import reflag_bots
from weekpulse.plans.refresh import LakeUpdater, RunReport
from weekpulse.quality.completeness import layer_totals
from weekpulse.quality.schema_profile import raw_schema_profile
from weekpulse.schemas import ACTOR_REVIEWS_SCHEMA
from weekpulse.sources.bronze import read_lines
from weekpulse.sources.fetch import RetryPolicy
from weekpulse.sources.lake import counts_table, silver_table
from weekpulse.sources.literals import literal_table
from weekpulse.sources.serving import ParquetFacts

FILE_DAYS = ["2025-01-15", "2025-01-16"]
FILES = {
    "2025-01-15-0": [
        raw_line("1", "2025-01-15T00:10:00Z"),
        raw_line("2", "2025-01-15T00:20:00Z"),
        raw_line("late", "2025-01-10T08:30:00Z"),
        "{broken",
    ],
    "2025-01-16-7": [raw_line("typeless", "2025-01-16T07:00:00Z", type=None)],
}
BACKFILLED = [
    (day("2025-01-10"), 1, 1, 1, 1),
    (day("2025-01-15"), 2, 1, 1, 2),
    (day("2025-01-16"), 1, 1, 0, 0),
]


@pytest.fixture
def updater(spark, lake, tmp_path) -> LakeUpdater:
    write_hourly_archives(tmp_path / "source", FILES)
    facts = ParquetFacts(spark, str(tmp_path / "fact"))
    return LakeUpdater(
        spark, f"{tmp_path}/source/{{file_key}}", lake, facts, RetryPolicy(1)
    )


def read_layer_totals(updater: LakeUpdater) -> list[tuple]:
    silver = silver_table(updater.spark, updater.lake.silver)
    gold = counts_table(updater.spark, updater.lake.gold)
    return collect_sorted_rows(
        layer_totals(silver.read(), gold.read(), updater.facts.read())
    )


def test_refresh_updates_only_affected_dates(spark, lake, updater):
    interrupted_run_event = event("2025-01-12T03:00", ingest_date=day("2025-01-15"))
    existing_df = silver_rows(spark, [event("2025-01-10T08:00"), interrupted_run_event])
    silver_table(spark, lake.silver).append(existing_df)
    existing_facts = [
        (f"2025-01-{n}T08", "PushEvent", False, 99) for n in (10, 11, 11, 12, 16)
    ]
    updater.facts.append(make_hourly_counts_df(spark, existing_facts))
    expected = [(10, 2), (11, 99), (11, 99), (15, 2), (16, 99)]

    def read_fact_counts() -> list[tuple]:
        return [
            (date.day, n)
            for date, n in collect_sorted_rows(
                updater.facts.read(), "date", "event_count"
            )
        ]

    first_report = updater.refresh(FILE_DAYS)
    assert len(first_report.missing_files) == 46
    assert replace(first_report, missing_files=[]) == RunReport(
        2, [], 4, 1, 3, 2, [day("2025-01-16")]
    )
    assert read_fact_counts() == expected
    assert updater.refresh(FILE_DAYS).files_stored == 0
    assert read_fact_counts() == expected


def test_backfill_resumes_without_reprocessing_completed_days(lake, updater):
    updater = replace(updater, days_per_step=1)
    with stopped_at(refresh, "clean_days", call=2):
        updater.backfill(FILE_DAYS)
    completed_files = data_files(lake.silver)
    assert updater.facts.read().isEmpty()

    resumed_report = updater.backfill(FILE_DAYS)
    assert (resumed_report.files_stored, resumed_report.silver_rows) == (0, 1)
    assert completed_files < data_files(lake.silver)
    assert read_layer_totals(updater) == BACKFILLED
    expected_report = RunReport(
        missing_files=resumed_report.missing_files, refused_days=[day("2025-01-16")]
    )
    assert updater.backfill(FILE_DAYS) == expected_report


def test_backfill_after_source_outage_matches_uninterrupted_run(updater, tmp_path):
    outage_updater = replace(updater, url_template=f"{tmp_path}/down/{{file_key}}")
    assert len(outage_updater.backfill(FILE_DAYS).missing_files) == 48
    with stopped_at(ProgressTracker, "ingested"):
        updater.backfill(FILE_DAYS)
    assert len(updater.backfill(FILE_DAYS).missing_files) == 46
    assert read_layer_totals(updater) == BACKFILLED


def test_daily_refresh_does_not_read_unaffected_partitions(spark, lake, updater):
    updater.refresh(FILE_DAYS[0])
    # Deliberately corrupt the files so that any attempt to read them fails.
    for file in data_files(lake.silver):
        file.write_bytes(b"not parquet")
    for _ in range(2):
        assert updater.refresh(FILE_DAYS[1]).silver_rows == 1


def test_refresh_preserves_reviewed_bot_flags(spark, lake, updater):
    updater.refresh(FILE_DAYS[0])
    literal_table(spark, [(1, True)], ACTOR_REVIEWS_SCHEMA).write.parquet(lake.reviews)
    reflag_bots(lake.stored_reviews(spark), lake.silver, lake.gold)
    files_before = data_files(lake.silver)
    updater.refresh(FILE_DAYS[0])
    assert data_files(lake.silver) == files_before
    assert collect_sorted_rows(updater.facts.read(), "is_bot", "event_count") == [
        (True, 1),
        (True, 2),
    ]


def test_backfill_interrupted_before_checkpoint_creates_no_duplicates(updater):
    # Each run completes one more stage, then fails just before recording its progress.
    for failing_call in (1, 2, 3, 3):
        with stopped_at(ProgressTracker, "finish", failing_call):
            updater.backfill(FILE_DAYS)
    updater.backfill(FILE_DAYS)
    assert read_layer_totals(updater) == BACKFILLED


def test_refresh_handles_extreme_values_and_malformed_lines(
    spark, lake, updater, tmp_path
):
    noon = "2025-01-20T12:00:00Z"
    valid_lines = [
        raw_line("first day", "0001-01-01T00:00:00Z"),
        raw_line("last day", "9999-12-31T23:59:59Z"),
        raw_line(10**400, noon, login="\0\ud800"),
    ]
    invalid_lines = [
        raw_line("before year 1", "0001-01-01T00:00:00+05:00"),
        raw_line("after year 9999", "9999-12-31T23:59:59-08:00"),
        raw_line("no such zone", "2025-01-20T12:00:00+99:99"),
        '{"a":' * 50_000,
    ]
    content = (
        "\n".join(valid_lines + invalid_lines).encode() + b"\n\xff\xfe not UTF-8\n"
    )
    (tmp_path / "source" / "2025-01-20-12.json.gz").write_bytes(gzip.compress(content))

    report = updater.refresh("2025-01-20")
    assert (report.silver_rows, report.lines_set_aside, report.fact_rows) == (3, 5, 3)
    profile_df = raw_schema_profile(read_lines(spark, lake.bronze))
    assert collect_sorted_rows(profile_df.filter("path = 'created_at'"), "n_lines") == [
        (6,)
    ]
