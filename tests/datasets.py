"""Small generated test datasets. All accounts, names and malformed lines are synthetic."""

import json
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tests.support import event, utc_timestamp
from weekpulse import schemas

SCHEMAS = {
    "archive_lines": schemas.ARCHIVE_LINES_SCHEMA,
    "bronze_objects": schemas.BRONZE_OBJECTS_SCHEMA,
    "silver_events": schemas.SILVER_SCHEMA,
    "gold_counts": schemas.HOURLY_COUNTS_SCHEMA,
    "fact_event_counts": schemas.HOURLY_COUNTS_SCHEMA,
    "dim_event_type": schemas.EVENT_TYPES_SCHEMA,
    "event_type_offers": schemas.EVENT_TYPE_OFFERS_SCHEMA,
    "actor_reviews": schemas.ACTOR_REVIEWS_SCHEMA,
}

START = utc_timestamp("2024-12-06T00:00")
KNOWN_TYPES = ["PushEvent", "PullRequestEvent", "WatchEvent", "ForkEvent"]
TYPES = [*KNOWN_TYPES * 4, "PushEvent ", "pushevent", "", None]
LOGINS = ["ann", "ann", "ann", "Ann", "ann ", "ci[bot]", "ci[BOT]", "[bot]x", "", None]
ACTORS = [*range(2, 30), 0, -7, 2**62, None]
REPOS = [
    "a/b",
    "A/b",
    "a/b ",
    "a/b/c",
    "/",
    "/x",
    "bare",
    "",
    "é/x",
    "é/x",
    "e/x",
    None,
]
# The last two names sort differently in code point order and UTF-16 order.
REPOS += [f"team/{number}" for number in range(39)] + ["z/～", "z/\U0001f600"]
# Offsets on, just before and just after half-hour and hour boundaries.
OFFSETS_S = [0, 0, 0, 0.000001, 0.5, 1, 900, 1799.999999]
BROKEN_LINES = [
    "",
    "  ",
    "{broken",
    "[]",
    "null",
    '"text"',
    "{} {}",
    '{"id":1} x',
    "{}",
]
BAD_TIMES = [
    None,
    "",
    "soon",
    "2025-02-30T00:00:00Z",
    "2025-01-15",
    "2025-01-15T24:00:00Z",
    17,
]


def write_folder(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every table to ``folder`` as Parquet. Tables missing from ``tables`` are empty."""
    for name, schema in SCHEMAS.items():
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        table = pa.Table.from_pylist(records, to_arrow_schema(schema))
        pq.write_table(table, folder / f"{name}.parquet", row_group_size=5000)
    return str(folder)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate tables with nulls, duplicates, ties, confusable text, long gaps and boundary times."""
    rng = Random(seed)
    gold = {row[:3]: row for row in _random_hourly_counts(rng, 300, TYPES, n_days=12)}
    fact = _random_hourly_counts(rng, 500, TYPES[:-1], n_days=420)
    return {
        "archive_lines": _lines(rng, 400),
        "silver_events": _events(rng, 1200),
        "gold_counts": list(gold.values()),
        "fact_event_counts": fact
        + fact[:40]
        + [row for row in gold.values() if row[1]],
        "bronze_objects": [
            ("2024-12-06-3.json.gz", 0, START),
            ("2024-12-08-9.json.gz", 50, START),
            ("2024-12-06-04.json.gz", 60, START),
            ("old/2024-12-06-5.json.gz", 70, START),
            ("2024-13-06-5.json.gz", 80, START),
            ("notes.txt", 0, START),
        ],
        "dim_event_type": [
            ("PushEvent", "mechanical", "Push"),
            ("PushEvent ", "other", "Push"),
            ("PullRequestEvent", "human-social", "push"),
            ("WatchEvent", "human-social", None),
            ("ForkEvent", "human-social", None),
            ("NeverSeenEvent", "unused", "Never"),
        ],
        "event_type_offers": [
            (1, None, "mechanical", "Nameless"),
            (2, "NewEvent", None, "No category"),
            (3, "NewEvent", "mechanical", None),
        ],
        "actor_reviews": [
            (2, True),
            (2, False),
            (3, None),
            (4, False),
            (5, True),
            (999, True),
        ],
    }


def _random_timestamp(rng: Random) -> datetime:
    day = rng.choice([0, 0, 1, 3, 4, 7, 8, 9, 10, 15, 16, 17, 55, 58, 70])
    half_hour = rng.choice([0, 1, 2, 46, 47, rng.randrange(48), rng.randrange(48)])
    return START + timedelta(
        days=day, minutes=30 * half_hour, seconds=rng.choice(OFFSETS_S)
    )


def _random_ingest_date(rng: Random, event_time: datetime) -> date:
    return event_time.date() + timedelta(days=rng.choice([0, 0, 0, 0, 1, 9, -1]))


def _events(rng: Random, n_rows: int) -> list[tuple]:
    rows = []
    for _ in range(n_rows):
        event_time = _random_timestamp(rng)
        rows.append(
            event(
                None if rng.random() < 0.04 else event_time,
                id=rng.choice([None, "7", "07", *[str(rng.randrange(n_rows))] * 5]),
                event_type=rng.choice(TYPES),
                actor_login=rng.choice(LOGINS),
                actor_id=1 if rng.random() < 1 / 3 else rng.choice(ACTORS),
                repo_name="a/b" if rng.random() < 1 / 3 else rng.choice(REPOS),
                is_bot=rng.random() < 0.25,
                date=None if rng.random() < 0.04 else event_time.date(),
                ingest_date=_random_ingest_date(rng, event_time),
            )
        )
    return rows + rng.choices(rows, k=n_rows // 10)


def _random_hourly_counts(
    rng: Random, n_rows: int, event_types: list, n_days: int
) -> list[tuple]:
    hours = [START - timedelta(hours=rng.randrange(24 * n_days)) for _ in range(n_rows)]
    return [
        (
            hour,
            rng.choice(event_types),
            rng.random() < 0.3,
            rng.randrange(4) ** 7,
            hour.date(),
        )
        for hour in hours
    ]


def _lines(rng: Random, n_rows: int) -> list[tuple]:
    rows = []
    for line_id in range(n_rows):
        event_time = _random_timestamp(rng)
        timestamp = event_time.replace(tzinfo=None).isoformat() + rng.choice(
            ["Z", "", "-08:00", "+05:45"]
        )
        fields = {
            "id": rng.choice([None, line_id, str(line_id // 2)]),
            "type": rng.choice(TYPES),
            "payload": {
                "id": 1.5,
                "created_at": timestamp,
                "size": rng.choice([1, "1", [{}], {}]),
            },
            "actor": {
                "id": rng.choice([*ACTORS, "5", 1.5]),
                "login": rng.choice(LOGINS),
            },
            "repo": rng.choice([None, "a/b", *[{"name": rng.choice(REPOS)}] * 8]),
            "created_at": rng.choice(BAD_TIMES) if rng.random() < 0.1 else timestamp,
        }
        record = {name: value for name, value in fields.items() if rng.random() < 0.95}
        line = json.dumps(record, ensure_ascii=rng.random() < 0.5)
        line = rng.choice(
            [*[line] * 10, f" {line} ", line[:-1], rng.choice(BROKEN_LINES)]
        )
        rows.append(
            (
                line_id,
                f"{_random_ingest_date(rng, event_time)}-{rng.randrange(24)}.json.gz",
                line,
            )
        )
    return rows
