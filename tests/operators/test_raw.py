"""Tests for raw line parsing. All input is synthetic, and much of it is deliberately malformed."""

import json

from tests.support import (
    day,
    utc_timestamp,
    make_archive_lines_df,
    raw_line,
    collect_sorted_rows,
)
from weekpulse.operators import raw

NOON = "2025-01-15T12:00:00Z"
VALID_LINE = raw_line("1", NOON)


def parse_column_values(spark, lines, column: str) -> list:
    parsed_df = raw.parse_lines(
        make_archive_lines_df(spark, {"2025-01-16-3": list(lines)})
    )
    return [value for _, value in collect_sorted_rows(parsed_df, "line_id", column)]


def test_flattens_events_into_silver_columns(spark):
    events_df = raw.flatten_events(
        make_archive_lines_df(
            spark, {"2025-01-16-3": [VALID_LINE, "{broken", VALID_LINE]}
        )
    )
    row = ("1", utc_timestamp(NOON), "PushEvent", "ann", 1, "ann/tool", False)
    assert (
        collect_sorted_rows(events_df)
        == [(*row, day("2025-01-15"), day("2025-01-16"))] * 2
    )


def test_assigns_rejection_reason_to_each_invalid_line(spark):
    expected_reasons = {
        VALID_LINE: None,
        f"\t{VALID_LINE}  ": None,
        "": raw.REASON_BLANK,
        " \t": raw.REASON_BLANK,
        VALID_LINE[:-1]: raw.REASON_NOT_OBJECT,
        VALID_LINE + "x": raw.REASON_NOT_OBJECT,
        VALID_LINE + VALID_LINE: raw.REASON_NOT_OBJECT,
        f"{VALID_LINE},{VALID_LINE}": raw.REASON_NOT_OBJECT,
        f"{VALID_LINE},": raw.REASON_NOT_OBJECT,
        VALID_LINE + "]}": raw.REASON_NOT_OBJECT,
        VALID_LINE + '],"x":[1': raw.REASON_NOT_OBJECT,
        VALID_LINE + ',{"x":[1': raw.REASON_NOT_OBJECT,
        f"[{VALID_LINE}]": raw.REASON_NOT_OBJECT,
        json.dumps(VALID_LINE): raw.REASON_NOT_OBJECT,
        VALID_LINE.replace('"', "'"): raw.REASON_NOT_OBJECT,
        VALID_LINE[:-1] + ', "size": NaN}': raw.REASON_NOT_OBJECT,
        VALID_LINE[:-1] + ",}": raw.REASON_NOT_OBJECT,
        "null": raw.REASON_NOT_OBJECT,
        "17": raw.REASON_NOT_OBJECT,
        "{}": raw.REASON_NO_TIME,
        '{"created_at": null}': raw.REASON_NO_TIME,
        json.dumps({"payload": {"created_at": NOON}}): raw.REASON_NO_TIME,
        json.dumps({"Created_At": NOON}): raw.REASON_NO_TIME,
        '{"created_at": ""}': raw.REASON_BAD_TIME,
        '{"created_at": 1736942400}': raw.REASON_BAD_TIME,
    }
    assert (
        dict(
            zip(
                expected_reasons, parse_column_values(spark, expected_reasons, "reason")
            )
        )
        == expected_reasons
    )


def test_parses_only_valid_iso_timestamps_and_defaults_to_utc(spark):
    expected = {
        "2025-01-15T23:30:00Z": utc_timestamp("2025-01-15T23:30"),
        "2025-01-15T23:30:00": utc_timestamp("2025-01-15T23:30"),
        "2025-01-15T23:30:00-08:00": utc_timestamp("2025-01-16T07:30"),
        "2025-01-15T23:30:00.25+05:30": utc_timestamp("2025-01-15T18:00:00.25"),
        "2025-01-15T23:59:59.999999999Z": utc_timestamp("2025-01-15T23:59:59.999999"),
        "2024-02-29T00:00:00Z": utc_timestamp("2024-02-29T00:00"),
        "2025-02-29T00:00:00Z": None,
        "2025-01-15T24:00:00Z": None,
        "2025-01-15T23:59:60Z": None,
        "2025-01-15 23:30:00Z": None,
        "2025-1-15T23:30:00Z": None,
        "2025-01-15T23:30:00Z\n": None,
        "2025-01-15": None,
        "now": None,
    }
    actual = parse_column_values(
        spark, (raw_line("1", text) for text in expected), "created_at"
    )
    assert dict(zip(expected, actual)) == expected


def test_is_bot_requires_exact_login_suffix(spark):
    logins = ["ci[bot]", "[bot]", "ci[BOT]", "[bot]ci", "ci[bot] ", "cibot", "", None]
    flags = parse_column_values(
        spark, (raw_line("1", NOON, login=login) for login in logins), "is_bot"
    )
    assert flags == [True, True] + [False] * 6


def test_type_mismatch_nulls_only_the_affected_field(spark):
    actors = [{"id": value, "login": "bo"} for value in (7, "7", 7.5, 2**70, [7])] + [
        "bo",
        None,
    ]
    lines = [
        json.dumps({"actor": actor, "id": 12, "created_at": NOON}) for actor in actors
    ]
    assert parse_column_values(spark, lines, "actor_id") == [7] + [None] * 6
    assert parse_column_values(spark, lines, "actor_login") == ["bo"] * 5 + [None] * 2
    assert parse_column_values(spark, lines, "id") == ["12"] * 7


def test_long_line_is_fully_parsed_and_unescaped(spark):
    fields = {"payload": "x" * 500_000, "repo": {"name": " Zoë/\U0001f600 "}}
    line = json.dumps(fields | {"created_at": NOON})
    assert parse_column_values(spark, [line], "repo_name") == [" Zoë/\U0001f600 "]
