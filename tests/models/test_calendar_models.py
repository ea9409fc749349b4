"""Tests that the temporal models recover known effects injected into the data."""

import math
from collections.abc import Callable
from datetime import date, timedelta

import numpy as np
import pytest

from tests.support import (
    make_hourly_counts_df,
    event,
    utc_timestamp,
    collect_sorted_rows,
    silver_rows,
    sql_rows,
)
from weekpulse.models import nowcast, queries, time_zones
from weekpulse.models.calendar_effects import calendar_effects
from weekpulse.models.level_shifts import detect_level_periods
from weekpulse.sources import tables

MONDAY = utc_timestamp("2024-01-01T00:00")
OFFSETS = [-8, 0, 1, 9]


def make_daily_counts(
    event_type: str, n_days: int, volume: Callable[[int], float]
) -> list[tuple]:
    return [
        (
            (MONDAY + timedelta(days=day)).isoformat(),
            event_type,
            False,
            round(volume(day)),
        )
        for day in range(n_days)
    ]


@pytest.fixture(scope="module")
def office_workers(spark):
    """Return events for one actor per UTC offset, active on local weekdays only, and a 24/7 bot."""
    events = [
        event(MONDAY + timedelta(days=day, hours=hour - offset), actor_id=offset)
        for offset in OFFSETS
        for day in range(28)
        for hour in range(8, 20)
        if day % 7 < 5
    ]
    events += [
        event(MONDAY + timedelta(hours=hour), actor_id=99) for hour in range(28 * 24)
    ]
    return silver_rows(spark, events)


def test_separates_weekend_trend_and_seasonal_effects(spark):
    def volume(day: int) -> float:
        years = day / 365.25
        return (
            1e7 * 0.6 ** (day % 7 >= 5) * 1.3**years * 1.1 ** math.sin(math.tau * years)
        )

    fact_df = make_hourly_counts_df(
        spark,
        make_daily_counts("Long", 400, volume) + make_daily_counts("Short", 59, volume),
    )
    [(event_type, _, n_days, *effects)] = collect_sorted_rows(calendar_effects(fact_df))
    assert (event_type, n_days) == ("Long", 400)
    assert effects == pytest.approx([0.6, 1.3, 1.1, 0], abs=1e-6)


@pytest.mark.parametrize("data", ["sf0.001", "awkward"])
def test_calendar_effects_solve_normal_equations(spark, folders, data):
    daily_features_sql = """
        SELECT event_type, is_bot, list([ln(n), 1, w, t, sin(2 * pi() * t), cos(2 * pi() * t)])
        FROM (
            SELECT event_type, is_bot, sum(event_count) AS n,
                (date - DATE '2025-01-15') / 365.25 AS t, (isodow(date) > 5)::INT AS w
            FROM fact_event_counts GROUP BY event_type, is_bot, date HAVING n > 0
        ) GROUP BY ALL HAVING count(*) >= 60
    """
    actual = collect_sorted_rows(queries.calendar_effects_model(spark, folders[data]))
    for row, (*key, values) in zip(
        actual, sql_rows(folders[data], daily_features_sql), strict=True
    ):
        y = np.array(values)[:, 0]
        x = np.array(values)[:, 1:]
        weights = np.linalg.solve(x.T @ x, x.T @ y)
        factors = np.exp([*weights[1:3], np.hypot(*weights[3:])])
        assert row[:3] == (*key, len(y))
        assert row[3:] == pytest.approx((*factors, np.std(y - x @ weights)), rel=1e-6)


def test_only_persistent_changes_count_as_level_shifts(spark):
    rng = np.random.default_rng(0)
    scenarios = {
        "Doubles": lambda day: 2 if day >= 100 else 1,
        "Ends": lambda day: day < 150,
        "Grows": lambda day: 1.002**day,
        "Holidays": lambda day: 0.3 if 90 <= day < 100 else 9 if day in (40, 41) else 1,
        "Recovers": lambda day: 0.4 if 80 <= day < 120 else 1,
    }
    rows = []
    for name, multiplier in scenarios.items():
        daily_means = [
            1000 * multiplier(day) * 0.5 ** (day % 7 >= 5) for day in range(220)
        ]
        rows += make_daily_counts(name, 220, rng.poisson(daily_means).item)
    outage = ("2024-02-20", "2024-03-15")
    fact_df = make_hourly_counts_df(
        spark, [row for row in rows if row[3] and not outage[0] < row[0] < outage[1]]
    )

    shifts_df = detect_level_periods(silver_rows(spark, []), fact_df).filter("is_shift")
    assert collect_sorted_rows(shifts_df, "event_type", "first_day", "factor") == [
        ("Doubles", MONDAY.date() + timedelta(days=100), pytest.approx(2, rel=0.05)),
        ("Ends", MONDAY.date() + timedelta(days=150), 0),
    ]


def test_detects_only_injected_shifts_in_source_tables(spark, folders):
    silver_df = tables.silver(spark, folders["sf0.1"])
    fact_df = tables.read_hourly_counts(spark, folders["sf0.1"])
    more_stars_df = silver_df.union(
        silver_df.filter("event_type = 'WatchEvent' AND date >= '2024-12-17'")
    )
    fewer_issues_df = fact_df.filter(
        "event_type != 'IssuesEvent' OR date < '2024-06-05' OR unix_seconds(hour_ts) % 7200 = 0"
    )
    shifts_df = detect_level_periods(more_stars_df, fewer_issues_df).filter("is_shift")
    issues_shift, stars_shift = collect_sorted_rows(
        shifts_df, "source", "event_type", "first_day", "factor"
    )
    assert (issues_shift[:2], stars_shift[:2]) == (
        ("fact", "IssuesEvent"),
        ("silver", "WatchEvent"),
    )
    assert abs(issues_shift[2] - date(2024, 6, 5)).days <= 2
    assert abs(stars_shift[2] - date(2024, 12, 17)).days <= 2
    assert (issues_shift[3], stars_shift[3]) == pytest.approx((0.5, 2), rel=0.15)


@pytest.mark.parametrize(("n_days", "step"), [(41, 20), (59, 10), (59, 49), (20, 10)])
def test_detects_step_changes_in_short_series_and_near_boundaries(spark, n_days, step):
    daily_means = [
        (10_000 if day >= step else 1000) * 0.5 ** (day % 7 >= 5)
        for day in range(n_days)
    ]
    fact_df = make_hourly_counts_df(
        spark,
        make_daily_counts(
            "Jumps", n_days, np.random.default_rng(0).poisson(daily_means).item
        ),
    )
    periods_df = detect_level_periods(silver_rows(spark, []), fact_df)
    assert collect_sorted_rows(
        periods_df, "period", "n_days", "factor", "is_settled", "n_unjudged"
    ) == [
        (1, step, None, step >= 21, 7),
        (2, n_days - step, pytest.approx(10, rel=0.15), n_days - step >= 21, 6),
    ]


def test_series_with_insufficient_history_is_reported_as_unevaluated(spark):
    fact_df = make_hourly_counts_df(
        spark, make_daily_counts("Young", 10, lambda day: 10 ** (3 + day // 5))
    )
    periods_df = detect_level_periods(silver_rows(spark, []), fact_df)
    assert collect_sorted_rows(periods_df, "n_days", "n_unjudged", "is_settled") == [
        (10, 10, False)
    ]


def test_nowcast_learns_all_ingestion_lags_and_returns_one_row_per_day(spark):
    def make_delayed_event(day: int, lag: int) -> tuple:
        return event(
            MONDAY + timedelta(days=day),
            ingest_date=MONDAY.date() + timedelta(day + lag),
        )

    lags = [0] * 6 + [1] * 3 + [20]
    events = [
        make_delayed_event(day, lag)
        for day in range(30)
        for lag in lags
        if day + lag < 30
    ]
    nowcast_df = nowcast.late_event_nowcast(
        silver_rows(spark, [*events, make_delayed_event(30, 0)])
    )
    actual = collect_sorted_rows(
        nowcast_df, "age_days", "n_events", "expected_events", "is_partial"
    )
    ingested_counts = [1, 6, *[9] * 19, *[10] * 10]
    assert actual == [
        (age, n, pytest.approx(10), age == 0) for age, n in enumerate(ingested_counts)
    ]


def test_nowcast_backtest_beats_no_late_events_baseline(spark, folders):
    silver_df = tables.silver(spark, folders["sf0.1"])
    final_counts = dict(
        collect_sorted_rows(nowcast.late_event_nowcast(silver_df), "date", "n_events")
    )
    backtest_df = nowcast.late_event_nowcast(
        silver_df.filter("ingest_date <= '2024-12-18'")
    )
    daily_rows = collect_sorted_rows(
        backtest_df.filter("NOT is_partial"), "date", "n_events", "expected_events"
    )
    abs_error = sum(
        abs(predicted - final_counts[day]) for day, _, predicted in daily_rows
    )
    assert abs_error < 0.5 * sum(
        final_counts[day] - n_events for day, n_events, _ in daily_rows
    )


def test_inferred_offsets_match_self_reported_offsets(spark, folders):
    stated_offsets_sql = "SELECT actor_id, min(stated_offset) s FROM actor_profiles GROUP BY 1 HAVING s NOTNULL"
    offsets_df = queries.actor_time_zones(spark, folders["sf0.1"]).dropna()
    inferred = dict(collect_sorted_rows(offsets_df, "actor_id", "utc_offset"))
    profiles = [
        row
        for row in sql_rows(folders["sf0.1"], stated_offsets_sql)
        if row[0] in inferred
    ]
    error_hours = np.array(
        [
            abs((inferred[actor] - stated_offset + 12) % 24 - 12)
            for actor, stated_offset in profiles
        ]
    )
    # About a quarter of these actors work in the evening, which biases their inferred offset westward.
    assert (
        len(error_hours) > 500
        and np.median(error_hours) <= 1
        and (error_hours <= 2).mean() > 2 / 3
    )


def test_sparse_noisy_activity_yields_approximate_or_null_offset(spark):
    rng = np.random.default_rng(0)
    true_offsets = rng.integers(-8, 10, 200)
    n_events = np.tile([2, 10, 30, 90], 50)
    events = [
        event(MONDAY + timedelta(days=day, hours=hour - true_offset), actor_id=actor)
        for actor, (true_offset, n) in enumerate(zip(true_offsets.tolist(), n_events))
        for day, hour in enumerate(rng.normal(rng.normal(13.5, 1), 3.5, n))
    ]
    inferred = collect_sorted_rows(
        time_zones.infer_offsets(silver_rows(spark, events)), "actor_id", "utc_offset"
    )
    errors = {
        actor: offset - true_offsets[actor]
        for actor, offset in inferred
        if offset is not None
    }
    assert all(n_events[actor] > 2 for actor in errors) and len(errors) > 120
    assert (
        np.mean([abs((error + 12) % 24 - 12) <= 2 for error in errors.values()]) > 0.85
    )


def test_recovers_offsets_and_returns_null_for_always_on_bot(office_workers):
    inferred = collect_sorted_rows(
        time_zones.infer_offsets(office_workers), "actor_id", "utc_offset"
    )
    assert inferred == [(offset, offset) for offset in OFFSETS] + [(99, None)]
