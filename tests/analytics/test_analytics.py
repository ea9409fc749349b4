"""Hand-computed boundary cases that time bucketing in the analyses must not affect."""

from datetime import timedelta

from tests.support import day, event, utc_timestamp, collect_sorted_rows, silver_rows
from weekpulse.analytics import actors, days_off, logins, repositories, timelines
from weekpulse.analytics.anomalies import flood_sources


def test_gap_of_exactly_30_minutes_does_not_split_session(spark):
    events = [
        event("2025-01-17T23:15", repo_name="a/x"),
        event("2025-01-17T23:45", repo_name=None),
        event("2025-01-18T00:15", repo_name="a/x", is_bot=True),
        event("2025-01-18T00:45:00.000001", repo_name="a/x"),
    ]
    sessions = timelines.actor_sessions(silver_rows(spark, events))
    assert collect_sorted_rows(
        sessions, "session_no", "n_events", "n_repos", "is_bot", "part_of_week"
    ) == [
        (1, 3, 1, True, "weekday"),
        (2, 1, 1, False, "weekend"),
    ]


def test_reverting_to_previous_login_creates_new_version(spark):
    observations = [
        ("09:10", "ann"),
        ("09:50", "bo"),
        ("10:05", "bo"),
        ("10:05", "cy"),
        ("12:00", "ann"),
    ]
    events = [
        event(f"2025-01-15T{time}", actor_login=login) for time, login in observations
    ]
    first, second, third = (
        utc_timestamp(f"2025-01-15T{time}") for time in ("09:10", "09:50", "12:00")
    )
    assert collect_sorted_rows(logins.login_history(silver_rows(spark, events))) == [
        (1, 1, "ann", first, second),
        (1, 2, "bo", second, third),
        (1, 3, "ann", third, None),
    ]


def test_bot_response_must_be_strictly_later_and_within_one_hour(spark):
    pushes = [
        event(f"2025-01-15T{time}") for time in ("09:29:59", "09:30", "10:20", "10:30")
    ]
    events = silver_rows(spark, [*pushes, event("2025-01-15T10:30", is_bot=True)])
    assert collect_sorted_rows(timelines.bot_response_lag(events)) == [
        ("ann/tool", 4, 2, 2100, 3600)
    ]


def test_funnel_counts_only_steps_completed_in_order(spark):
    journeys = [
        "Watch Fork PullRequest",
        "Fork Watch PullRequest Fork",
        "Fork Watch",
        "Fork",
    ]
    events = [
        event(f"2025-01-15T0{hour}", actor_id=actor, event_type=f"{step}Event")
        for actor, journey in enumerate(journeys)
        for hour, step in enumerate(journey.split())
    ]
    funnel = repositories.star_fork_pull_funnel(silver_rows(spark, events))
    assert collect_sorted_rows(funnel) == [("ann/tool", 3, 2, 1, 1.5)]


def test_actor_expires_at_each_rolling_window_boundary(spark):
    events = silver_rows(spark, [event("2025-01-01"), event("2025-02-09")])
    daily_counts = collect_sorted_rows(actors.active_actors(events))
    assert len(daily_counts) == 40
    assert [sum(column) for column in list(zip(*daily_counts))[1:]] == [2, 8, 29, 1]


def test_calendar_detects_holiday_despite_spike_and_marks_partial_day_incomplete(spark):
    monday = utc_timestamp("2025-01-06")
    holiday_offset = 9
    partial_day_offset = 16
    events = [
        event(monday + timedelta(days=day_offset, hours=actor % 24), actor_id=actor)
        for day_offset in range(21)
        for actor in range(
            24 if day_offset % 7 >= 5 or day_offset == holiday_offset else 48
        )
        if day_offset != partial_day_offset or actor % 24 < 12
    ]
    events += [event(monday + timedelta(days=holiday_offset))] * 500
    calendar = days_off.working_calendar(silver_rows(spark, events))
    unusual_days = calendar.filter(
        ~calendar.day_type.isin(days_off.WORKDAY, days_off.WEEKEND)
    )
    assert collect_sorted_rows(unusual_days, "date", "day_type") == [
        (day("2025-01-15"), days_off.HOLIDAY),
        (day("2025-01-22"), days_off.INCOMPLETE),
    ]
