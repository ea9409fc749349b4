import pytest

from tests.support import (
    make_hourly_counts_df,
    event,
    utc_timestamp,
    make_archive_lines_df,
    get_query_plan,
    collect_sorted_rows,
    silver_rows,
)
from weekpulse import schemas
from weekpulse.quality.completeness import gold_fact_reconcile
from weekpulse.quality.landed_files import bronze_audit
from weekpulse.quality.schema_profile import count_members, raw_schema_profile
from weekpulse.quality.sensitivity import headline_sensitivity
from weekpulse.quality.spellings import repo_name_variants
from weekpulse.sources.literals import literal_table


def test_reconciliation_distinguishes_matching_missing_duplicate_and_stale_loads(spark):
    def make_count_row(day: int) -> tuple:
        return (f"2025-01-{day}T01", "PushEvent", False, 5)

    gold_df = make_hourly_counts_df(spark, map(make_count_row, [10, 11, 12, 15]))
    fact_df = make_hourly_counts_df(
        spark, map(make_count_row, [10, 12, 12, 13, 15, 20])
    )
    daily_results = collect_sorted_rows(gold_fact_reconcile(gold_df, fact_df))
    assert [(row[0].day, *row[5:]) for row in daily_results] == [
        (10, 0, 0, 0, True),
        (11, 1, 0, 0, False),
        (12, 0, 0, 1, False),
        (13, 0, 1, 0, False),
        (14, 0, 0, 0, True),
        (15, 0, 0, 0, True),
    ]


def test_schema_profile_reports_type_drift_and_skips_array_elements(spark):
    # The malformed lines are synthetic.
    files = {
        "2025-01-15-0": [
            '{"a": {"n": 1}}',
            '{ "a" : {"n": 1.5e400}}',
            '{"a": 1} x',
            "[{}]",
        ],
        "2025-01-16-0": [
            '{"a": {"n": "1", "N": null}, "list": [{"x": 1}]}',
            '{"a": {"n": 2}}',
        ],
    }
    profile_rows = collect_sorted_rows(
        raw_schema_profile(make_archive_lines_df(spark, files))
    )
    assert [(*row[:3], row[3].day, row[4].day) for row in profile_rows] == [
        ("a", "object", 4, 15, 16),
        ("a.N", "null", 1, 16, 16),
        ("a.n", "number", 3, 15, 16),
        ("a.n", "string", 1, 16, 16),
        ("list", "array", 1, 16, 16),
    ]


@pytest.mark.parametrize("step", [1, -1])
def test_schema_profile_excludes_malformed_json_objects(spark, step):
    # The malformed lines are synthetic.
    lines = ['{"a":1},{"a":2}', '{"a":1}],"x":[1', *['{"a":1}'] * 100][::step]
    profile_df = raw_schema_profile(
        make_archive_lines_df(spark, {"2025-01-15-0": lines})
    )
    assert collect_sorted_rows(profile_df, "path", "json_type", "n_lines") == [
        ("a", "number", 100)
    ]


def test_schema_profile_handles_deep_nesting_and_counts_paths_once_per_line(spark):
    lines = [
        '{"d":' * 40 + "true" + "}" * 40,
        '{"a.b":1,"a":{"b":2}}',
        '{"r":1,"r":2}',
        "{}",
    ]
    profile_df = raw_schema_profile(
        make_archive_lines_df(spark, {"2025-01-15-0": lines})
    )
    assert collect_sorted_rows(
        profile_df.filter("json_type != 'object'"), "path", "json_type", "n_lines"
    ) == [
        ("a.b", "number", 1),
        (".".join("d" * 40), "boolean", 1),
        ("r", "number", 1),
    ]


def test_schema_profile_plan_has_no_sort_or_python_udf(spark):
    plan = get_query_plan(
        count_members(make_archive_lines_df(spark, {"2025-01-15-0": ["{}"]}))
    )
    assert "Sort" not in plan and "Python" not in plan


def test_bronze_audit_reports_misnamed_and_empty_files_with_hourly_event_counts(spark):
    sizes = {
        "2025-01-15-1.json.gz": 9,
        "2025-01-15-2.json.gz": 0,
        "2025-01-15-03.json.gz": 9,
    }
    listing = [
        (key, n_bytes, None) for key, n_bytes in (sizes | {"notes.txt": 5}).items()
    ]
    objects_df = literal_table(spark, listing, schemas.BRONZE_OBJECTS_SCHEMA)
    silver_df = silver_rows(
        spark, [event("2025-01-15T01:30"), *[event("2025-01-15T03:30")] * 2]
    )
    assert collect_sorted_rows(bronze_audit(objects_df, silver_df)) == [
        ("2025-01-15-03.json.gz", "misnamed", 9, utc_timestamp("2025-01-15T03"), 2),
        ("2025-01-15-2.json.gz", "empty", 0, utc_timestamp("2025-01-15T02"), 0),
        ("notes.txt", "misnamed", 5, None, 0),
    ]


def test_groups_repo_name_variants_without_stripping_accents(spark):
    composed = "a/caf\u00e9"
    decomposed = "a/cafe\u0301"
    counts = {
        composed: 5,
        decomposed: 1,
        composed.upper(): 3,
        f"{composed} ": 1,
        "a/cafe": 7,
    }
    events = [
        event(None, repo_name=name) for name, n in counts.items() for _ in range(n)
    ]
    expected = [
        (name, composed, n, n / 10) for name, n in counts.items() if name != "a/cafe"
    ]
    assert collect_sorted_rows(
        repo_name_variants(silver_rows(spark, events))
    ) == sorted(expected)
