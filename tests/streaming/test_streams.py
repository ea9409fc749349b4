"""Streaming results match batch results regardless of micro-batch boundaries or replays."""

from collections import Counter
from collections.abc import Callable
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from tests import datasets
from tests.support import (
    event,
    utc_timestamp,
    raw_line,
    collect_sorted_rows,
    silver_rows,
    sql_rows,
    write_hourly_archives,
)
from weekpulse.analytics.timelines import actor_sessions
from weekpulse.operators import raw
from weekpulse.operators.events import hourly_counts, without_bots
from weekpulse.schemas import SILVER_SCHEMA
from weekpulse.sources import tables
from weekpulse.sources.bronze import read_lines
from weekpulse.sources.lake import counts_table, quarantine_table, silver_table
from weekpulse.streaming import live_sessions, live_tables, raw_feed
from weekpulse.streaming.cutoff import FinalCounts
from weekpulse.streaming.live_lake import LiveLake
from weekpulse.streaming.runner import (
    ROCKSDB_STATE_STORE_CONF,
    StreamRunConfig,
    default_settings,
)

EDGE_CASE_TABLES = datasets.generate_edge_case_tables()


def run_with_replay(start_query: Callable) -> None:
    """Fail a query between writing its next batch and committing it, then restart the query."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(
        writer: DataStreamWriter, write_batch: Callable
    ) -> DataStreamWriter:
        def write_then_fail(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            raise RuntimeError("killed by the test")

        return original_foreach_batch(writer, write_then_fail)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)
        with pytest.raises(StreamingQueryException, match="killed by the test"):
            start_query().awaitTermination()
    start_query().awaitTermination()


@pytest.fixture
def live(spark, lake) -> LiveLake:
    return LiveLake(spark, str(Path(lake.bronze).parent))


@pytest.fixture
def feed_files(lake):
    """Ingest the edge-case archive lines in two batches, replaying the second."""

    def feed(start_query: Callable) -> None:
        lines = [line for _, _, line in EDGE_CASE_TABLES["archive_lines"]]
        write_hourly_archives(lake.bronze, {"2025-01-15-9": lines[::2]})
        start_query().awaitTermination()
        write_hourly_archives(
            lake.bronze, {"2025-01-14-10": lines[1::2], "2025-01-16-0": lines[:50] * 3}
        )
        run_with_replay(start_query)

    return feed


@pytest.fixture
def feed_events(spark, tmp_path):
    """Stream events in batches, replaying the last, and return the job's output directory."""

    def feed(job: Callable, *batches: list[tuple]) -> str:
        events = EDGE_CASE_TABLES["silver_events"]
        *earlier_batches, last_batch = batches or (events[:700], events[700:])
        source_dir = str(tmp_path / "source")
        output_dir = str(tmp_path / "output")

        def start_query():
            stream_df = spark.readStream.schema(SILVER_SCHEMA).parquet(source_dir)
            return job(
                stream_df, output_dir, StreamRunConfig(str(tmp_path / "progress"))
            )

        for batch in earlier_batches:
            silver_rows(spark, batch).write.parquet(source_dir, mode="append")
            start_query().awaitTermination()
        silver_rows(spark, last_batch).write.parquet(source_dir, mode="append")
        run_with_replay(start_query)
        return output_dir

    return feed


def test_files_are_ingested_into_silver_exactly_once(spark, lake, live, feed_files):
    feed_files(live.silver)
    parsed_df = raw.parse_lines(read_lines(spark, lake.bronze))
    assert collect_sorted_rows(
        silver_table(spark, lake.silver).read()
    ) == collect_sorted_rows(raw.select_valid_events(parsed_df))
    quarantine_df = quarantine_table(spark, lake.quarantine).read()
    assert collect_sorted_rows(quarantine_df.drop("line_id")) == collect_sorted_rows(
        raw.rejected(parsed_df).drop("line_id")
    )


def test_streaming_hourly_counts_match_batch_counts(spark, lake, live, feed_files):
    feed_files(live.hourly_counts)
    actual_df = counts_table(spark, f"{live.root}/live/hourly_counts").read()
    events_df = raw.flatten_events(read_lines(spark, lake.bronze))
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(
        hourly_counts(events_df)
    )


def test_deduplication_keeps_one_input_record_per_id(spark, lake, live, feed_files):
    feed_files(live.first_deliveries)
    table = raw_feed.first_deliveries_table(spark, f"{live.root}/live/first_deliveries")
    deduplicated_rows = collect_sorted_rows(table.read())
    events_df = raw.flatten_events(read_lines(spark, lake.bronze)).filter(
        "id IS NOT NULL"
    )
    input_rows = collect_sorted_rows(events_df, *table.schema.names)
    assert [row[0] for row in deduplicated_rows] == sorted(
        {row[0] for row in input_rows}
    )
    assert set(deduplicated_rows) <= set(input_rows)


def test_hour_is_published_once_and_late_events_are_stored_separately(
    spark, lake, live
):
    counts = FinalCounts(spark, f"{live.root}/live/final_counts")
    hour_8_line = raw_line("1", "2025-01-15T08:59:59Z")
    future_line = raw_line("2", "2025-01-20T00:00:00Z")
    hour_8_ts = utc_timestamp("2025-01-15T08")
    future_ts = utc_timestamp("2025-01-20T00")

    write_hourly_archives(
        lake.bronze,
        {"2025-01-15-8": [hour_8_line], "2025-01-15-9": [hour_8_line, future_line]},
    )
    live.final_counts().awaitTermination()
    assert counts.published.read().isEmpty()

    write_hourly_archives(
        lake.bronze, {"2025-01-15-10": [hour_8_line], "2025-01-15-11": [hour_8_line]}
    )
    run_with_replay(live.final_counts)
    assert collect_sorted_rows(counts.published.read(), "hour_ts", "event_count") == [
        (hour_8_ts, 3)
    ]
    assert collect_sorted_rows(counts.too_late.read(), "file_key") == [
        ("2025-01-15-11.json.gz",)
    ]

    counts.finish()
    counts.finish()
    summary = collect_sorted_rows(
        counts.summary(), "hour_ts", "event_count", "n_too_late"
    )
    assert summary == [(hour_8_ts, 3, 1), (future_ts, 1, 0)]
    with pytest.raises(ValueError, match="has ended"):
        live.final_counts()


def test_repo_totals_are_independent_of_arrival_order(spark, folders, feed_events):
    table = live_tables.repo_totals_table(
        spark, feed_events(live_tables.keep_repo_totals)
    )
    expected_sql = """
        SELECT repo_name, count(*), count(*) FILTER (is_bot),
            count(*) FILTER (event_type = 'WatchEvent'), min(created_at), max(created_at),
            first(event_type ORDER BY created_at DESC, event_type NULLS LAST)
        FROM silver_events WHERE created_at IS NOT NULL AND repo_name IS NOT NULL GROUP BY ALL
    """
    assert collect_sorted_rows(table.read()) == sql_rows(
        folders["awkward"], expected_sql
    )


def test_streaming_sessions_match_batch_sessions(spark, folders, feed_events):
    actual_df = live_sessions.sessions_table(
        spark, feed_events(live_sessions.keep_sessions)
    ).read()
    expected_df = actor_sessions(without_bots(tables.silver(spark, folders["awkward"])))
    columns = ("actor_id", "started_at", "ended_at", "n_events")
    assert collect_sorted_rows(actual_df, *columns) == collect_sorted_rows(
        expected_df, *columns
    )


def test_late_event_merges_sessions_across_week_boundary(spark, feed_events):
    separate_session_events = [event("2025-01-12T23:40"), event("2025-01-13T00:40")]
    bot_events = [event("2025-01-13T00:10", is_bot=True)]
    output_dir = feed_events(
        live_sessions.keep_sessions,
        separate_session_events,
        bot_events,
        [event("2025-01-13T00:10")],
    )
    actual_df = live_sessions.sessions_table(spark, output_dir).read()
    assert collect_sorted_rows(actual_df, "started_at", "ended_at", "n_events") == [
        (utc_timestamp("2025-01-12T23:40"), utc_timestamp("2025-01-13T00:40"), 3)
    ]


def test_late_event_recomputes_sessions_only_for_its_actor(
    spark, tmp_path, monkeypatch
):
    table = live_sessions.sessions_table(spark, str(tmp_path / "sessions"))
    initial_events = [
        event(f"2025-01-{day}T12", actor_id=n) for day in (10, 12) for n in range(50)
    ]
    live_sessions.merge_batch(table, "feed", silver_rows(spark, initial_events), 0)

    number_sessions = live_sessions.sessions.number_sessions
    recomputed_rows = []

    def number_sessions_spy(spans):
        recomputed_rows.extend(collect_sorted_rows(spans, "actor_id"))
        return number_sessions(spans)

    monkeypatch.setattr(live_sessions.sessions, "number_sessions", number_sessions_spy)
    late_df = silver_rows(spark, [event("2025-01-10T12:10", actor_id=7)])
    live_sessions.merge_batch(table, "feed", late_df, 1)
    assert recomputed_rows == [(7,)] * 3
    assert collect_sorted_rows(table.read().groupBy("n_events").count()) == [
        (1, 99),
        (2, 1),
    ]


def test_alerts_on_every_sliding_window_with_at_least_five_stars(spark, feed_events):
    start = utc_timestamp("2025-01-15T23:00")
    minutes = [0, 14, 15, 30, 44, 59, 60, 60, 74]
    star_events = [
        event(start + timedelta(minutes=n), event_type="WatchEvent") for n in minutes
    ]
    ignored_events = [event(start, event_type="WatchEvent", is_bot=True), event(start)]
    output_dir = feed_events(
        live_tables.alert_on_star_bursts,
        star_events[3:],
        star_events[:3] + ignored_events,
    )

    window_counts = Counter(
        n // 15 * 15 - offset for n in minutes for offset in (0, 15, 30, 45)
    )
    expected = [
        (start + timedelta(minutes=n), n_stars)
        for n, n_stars in window_counts.items()
        if n_stars >= 5
    ]
    alerts_df = live_tables.star_bursts_table(spark, output_dir).read()
    assert collect_sorted_rows(alerts_df, "window_start", "n_stars") == sorted(expected)


def test_default_settings_preserve_explicit_config_and_revert_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = next(iter(ROCKSDB_STATE_STORE_CONF))
    original_values = [spark.conf.get(key) for key in (configured_key, unset_key)]
    with default_settings(spark, ROCKSDB_STATE_STORE_CONF | {configured_key: "99"}):
        assert [spark.conf.get(key) for key in (configured_key, unset_key)] == [
            original_values[0],
            ROCKSDB_STATE_STORE_CONF[unset_key],
        ]
    assert [
        spark.conf.get(key) for key in (configured_key, unset_key)
    ] == original_values
