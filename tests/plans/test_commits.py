"""Tests for commit storage, using synthetic push events with irregular payloads."""

import json

from tests.support import day, make_archive_lines_df, raw_line, collect_sorted_rows
from weekpulse.plans.commits import store_commits


def make_push_event(
    event_id: int, created_at: str, commits: object, type: str = "PushEvent", **payload
) -> str:
    event = json.loads(raw_line(event_id, created_at, type))
    return json.dumps({"payload": payload | {"commits": commits}} | event)


def test_deduplicates_commits_keeping_earliest_occurrence(spark, tmp_path):
    original = {"sha": "a", "message": " First\n"}
    duplicate = {"sha": "a", "message": "again"}
    lines = [
        make_push_event(
            1,
            "2025-01-15T09:00:00Z",
            [duplicate, {"sha": "b"}],
            signed="maybe",
            ref="main",
        ),
        make_push_event(
            2,
            "2025-01-14T09:00:00Z",
            [7, None, {"sha": 5}, {}, original, duplicate],
            signed=True,
        ),
        make_push_event(3, "2025-01-13T09:00:00Z", original),
        make_push_event(4, "2025-01-13T09:00:00Z", [original], type="ForkEvent"),
        make_push_event(5, "never", [original]),
    ]
    columns = (
        "sha",
        "n_mentions",
        "position",
        "message",
        "event_id",
        "ref",
        "signed",
        "date",
    )
    for _ in range(2):
        commits_df = store_commits(
            make_archive_lines_df(spark, {"2025-01-15-9": lines}),
            str(tmp_path / "table"),
        )
        assert collect_sorted_rows(commits_df, *columns) == [
            ("a", 3, 4, " First\n", "2", None, True, day("2025-01-14")),
            ("b", 1, 1, None, "1", "main", None, day("2025-01-15")),
        ]
