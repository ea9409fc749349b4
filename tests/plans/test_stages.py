"""Tests for the ingest, clean, aggregate and load stages in isolation. Malformed lines are synthetic."""

from pathlib import Path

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
from weekpulse.plans.aggregate import aggregate_days
from weekpulse.plans.clean import CleanReport, clean_days
from weekpulse.plans.ingest import failed_files, ingest_days
from weekpulse.sources.fetch import RetryPolicy
from weekpulse.sources.fetch_log import FetchLog
from weekpulse.sources.lake import (
    counts_table,
    quarantine_table,
    read_silver_days,
    silver_table,
)
from weekpulse.sources.partitioned import PartitionedTable

NO_BACKOFF = RetryPolicy(min_wait_s=0, max_wait_s=0)
TUESDAY = day("2025-01-14")
WEDNESDAY = day("2025-01-15")
FILES = {
    "2025-01-14-9": [raw_line("1", "2025-01-14T09:00:00Z")],
    "2025-01-15-0": [raw_line("2", "2025-01-15T00:10:00Z")] * 2,
    "2025-01-15-23": [raw_line("late", "2025-01-14T23:59:58Z"), "", "{broken"],
}
CLEANED = [
    ("1", TUESDAY, TUESDAY),
    ("2", WEDNESDAY, WEDNESDAY),
    ("2", WEDNESDAY, WEDNESDAY),
    ("late", TUESDAY, WEDNESDAY),
]


@pytest.fixture
def clean(spark, lake):
    write_hourly_archives(lake.bronze, FILES)
    paths = (lake.bronze, lake.silver, lake.quarantine)
    return lambda days, **options: clean_days(spark, days, *paths, **options)


def read_silver_events(spark, lake) -> list[tuple]:
    return collect_sorted_rows(
        silver_table(spark, lake.silver).read(), "id", "date", "ingest_date"
    )


def test_ingest_stores_only_missing_files_and_is_idempotent(
    spark, lake, tmp_path, caplog
):
    source_dir = tmp_path / "source"
    write_hourly_archives(source_dir, FILES)
    write_hourly_archives(lake.bronze, {"2025-01-15-0": ["landed before"]})
    existing_bytes = Path(lake.bronze, "2025-01-15-0.json.gz").read_bytes()
    fetched_bytes = (source_dir / "2025-01-15-23.json.gz").read_bytes()

    def ingest():
        paths = (f"{source_dir}/{{file_key}}", lake.bronze, lake.fetch_log)
        return ingest_days(spark, WEDNESDAY, *paths, NO_BACKOFF)

    assert collect_sorted_rows(
        ingest(), "hour", "status", "attempts", "n_lines", "n_bytes"
    ) == [
        (0, "skipped", 0, None, None),
        *((hour, "failed", 5, None, None) for hour in range(1, 23)),
        (23, "stored", 1, 3, len(fetched_bytes)),
    ]
    rerun_df = ingest()
    assert rerun_df.filter("status = 'skipped'").count() == 2
    assert failed_files(rerun_df) == [
        f"2025-01-15-{hour}.json.gz" for hour in range(1, 23)
    ]
    assert [file.read_bytes() for file in sorted(Path(lake.bronze).iterdir())] == [
        existing_bytes,
        fetched_bytes,
    ]

    attempts_df = (
        FetchLog(spark, lake.fetch_log).read().groupBy("run", "outcome").count()
    )
    assert collect_sorted_rows(attempts_df) == [
        (1, "not_found", 110),
        (1, "stored", 1),
        (2, "not_found", 110),
    ]
    warnings = [
        record.message for record in caplog.records if record.levelname == "WARNING"
    ]
    assert len(warnings) == 220 and "-1.json.gz, attempt 5: not_found" in warnings[4]


def test_clean_partitions_by_event_date_and_quarantines_malformed_lines(
    spark, lake, clean
):
    assert clean([TUESDAY, WEDNESDAY]) == CleanReport(4, 1, [TUESDAY, WEDNESDAY])
    assert read_silver_events(spark, lake) == CLEANED
    quarantine_df = quarantine_table(spark, lake.quarantine).read()
    assert collect_sorted_rows(quarantine_df, "file_key", "line") == [
        ("2025-01-15-23.json.gz", "{broken")
    ]
    assert collect_sorted_rows(read_silver_days(spark, lake.silver, TUESDAY), "id") == [
        ("1",),
        ("late",),
    ]


def test_clean_is_idempotent_and_order_independent(spark, lake, clean):
    for ingest_date in (WEDNESDAY, TUESDAY, WEDNESDAY, TUESDAY):
        clean(ingest_date)
    assert read_silver_events(spark, lake) == CLEANED


def test_clean_removes_stale_rows_after_source_file_is_replaced(spark, lake, clean):
    clean(WEDNESDAY)
    write_hourly_archives(lake.bronze, {"2025-01-15-23": []})
    assert clean(WEDNESDAY) == CleanReport(2, 0, [TUESDAY, WEDNESDAY])
    assert read_silver_events(spark, lake) == CLEANED[1:3]
    assert quarantine_table(spark, lake.quarantine).read().isEmpty()


@pytest.mark.parametrize("rescan", [False, True])
def test_clean_rerun_appends_only_newly_ingested_rows(spark, lake, clean, rescan):
    clean([TUESDAY, WEDNESDAY])
    files_before = data_files(lake.silver)
    clean(WEDNESDAY, rescan=rescan)
    assert data_files(lake.silver) == files_before

    write_hourly_archives(lake.bronze, {"2025-01-15-5": FILES["2025-01-15-23"] * 2})
    clean(WEDNESDAY, rescan=rescan)
    assert data_files(lake.silver) > files_before
    assert read_silver_events(spark, lake) == CLEANED + CLEANED[-1:] * 2


def test_clean_removes_stale_rows_for_ingest_date_regardless_of_writer(
    spark, lake, clean
):
    def make_stale_df(created_at: str):
        return silver_rows(spark, [event(created_at, ingest_date=WEDNESDAY)])

    clean([TUESDAY, WEDNESDAY])
    table = silver_table(spark, lake.silver)
    table.append(make_stale_df("2024-12-01"))
    table.replace(make_stale_df("2024-12-02"))
    table.rewrite(make_stale_df(None))
    clean(WEDNESDAY)
    assert read_silver_events(spark, lake) == CLEANED

    make_stale_df("2024-12-04").write.parquet(lake.silver, "append", partitionBy="date")
    clean(WEDNESDAY, rescan=True)
    assert read_silver_events(spark, lake) == CLEANED


@pytest.mark.parametrize("change", [1, 2], ids=["in the rewrite", "in the append"])
def test_interrupted_clean_recovers_on_next_run(spark, lake, clean, change):
    stale_event = event("2025-01-14T03:00", ingest_date=WEDNESDAY)
    silver_table(spark, lake.silver).append(silver_rows(spark, [stale_event]))
    with stopped_at(PartitionedTable, "_apply", change):
        clean([TUESDAY, WEDNESDAY])
    clean([TUESDAY, WEDNESDAY])
    assert read_silver_events(spark, lake) == CLEANED


def test_clean_preserves_events_when_ingest_date_has_no_files(spark, lake, clean):
    silver_table(spark, lake.silver).append(
        silver_rows(spark, [event("2025-01-02T10:00")])
    )
    assert clean("2025-01-02") == CleanReport(0, 0, [])
    assert len(read_silver_events(spark, lake)) == 1


def test_aggregate_overwrites_only_requested_partitions_with_events(spark, lake):
    timestamps = ["2025-01-13T05:00", "2025-01-15T05:10", "2025-01-15T05:50", None]
    silver_table(spark, lake.silver).append(silver_rows(spark, map(event, timestamps)))
    gold = counts_table(spark, lake.gold)
    gold.replace(
        make_hourly_counts_df(
            spark, [(f"2025-01-{n}T01", "Old", False, n) for n in (13, 14, 15)]
        )
    )

    assert aggregate_days(spark, [TUESDAY, WEDNESDAY], lake.silver, lake.gold) == 1
    assert aggregate_days(spark, TUESDAY, lake.silver, lake.gold) == 0
    counts = collect_sorted_rows(gold.read(), "event_type", "event_count")
    assert counts == [("Old", 13), ("Old", 14), ("PushEvent", 2)]
