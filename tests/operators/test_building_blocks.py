import pytest
from pyspark.sql import functions as F

from tests.support import day, event, utc_timestamp, collect_sorted_rows, silver_rows
from weekpulse.functions import utc
from weekpulse.functions.file_keys import file_hour_number
from weekpulse.operators.dedup import dedup_events
from weekpulse.operators.events import hourly_counts, filter_timestamped
from weekpulse.operators.manifest import hourly_manifest
from weekpulse.operators.ranking import with_position
from weekpulse.operators.series import explode_range


def test_truncates_hours_and_dates_in_utc_including_pre_epoch(spark):
    timestamps = [
        "2025-01-15T23:00",
        "2025-01-15T23:59:59.999999",
        "1969-12-31T23:59:59.5",
        None,
    ]
    counts_df = hourly_counts(silver_rows(spark, map(event, timestamps)))
    assert collect_sorted_rows(counts_df, "hour_ts", "date", "event_count") == [
        (utc_timestamp("1969-12-31T23:00"), day("1969-12-31"), 1),
        (utc_timestamp("2025-01-15T23:00"), day("2025-01-15"), 2),
    ]


def test_week_starts_on_monday_and_friday_is_weekday(spark):
    events_df = filter_timestamped(
        silver_rows(spark, [event(f"2025-01-{n}T23:59") for n in (17, 18, 19, 20)])
    )
    attributes = utc.calendar_attributes("date")
    assert collect_sorted_rows(
        events_df.withColumns(attributes), "dow_order", "dow", "part_of_week"
    ) == [
        (0, "Mon", "weekday"),
        (4, "Fri", "weekday"),
        (5, "Sat", "weekend"),
        (6, "Sun", "weekend"),
    ]


def test_manifest_keys_are_unpadded_and_sort_chronologically(spark):
    manifest_df = hourly_manifest(
        spark, "2025-01-15", "https://source.invalid/{file_key}?v=1"
    )
    urls = [
        row.url for row in manifest_df.orderBy(file_hour_number("file_key")).collect()
    ]
    assert urls == [
        f"https://source.invalid/2025-01-15-{hour}.json.gz?v=1" for hour in range(24)
    ]


def test_url_template_requires_file_key_placeholder(spark):
    with pytest.raises(ValueError, match="file_key"):
        hourly_manifest(spark, "2025-01-15", "https://source.invalid/")


def test_dedup_keeps_first_ingested_row_intact_and_all_null_id_rows(spark):
    noon = "2025-01-15T12:00"
    expected_row = event(noon, id="1", actor_login="zed", repo_name=None)
    rows = [
        event("2025-01-15T01:00", id="1", ingest_date=day("2025-01-17")),
        event(noon, id="1", actor_login=None),
        expected_row,
        expected_row,
        event(noon),
        event(noon),
    ]
    assert collect_sorted_rows(dedup_events(silver_rows(spark, rows))) == [
        (*expected_row, 4, 3),
        (*event(noon), 1, 1),
        (*event(noon), 1, 1),
    ]


def test_positions_are_consecutive_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    ranked_df = with_position(session.range(500), [F.desc("id")])
    assert collect_sorted_rows(ranked_df) == [(i, 500 - i) for i in range(500)]


def test_explode_range_spans_blocks_and_skips_reversed_range(spark):
    ranges_df = spark.sql("VALUES (-3, 25000), (9, 8) AS ranges(first, last)")
    exploded_df = explode_range(ranges_df, "each", F.col("first"), F.col("last"))
    assert collect_sorted_rows(exploded_df, "each") == [(i,) for i in range(-3, 25001)]
