"""Schema definitions for raw events and all stored tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
DATE = DateType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def build_schema(**fields: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


RAW_EVENT_SCHEMA = build_schema(
    id=STRING,
    type=STRING,
    created_at=STRING,
    actor=build_schema(id=LONG, login=STRING),
    repo=build_schema(name=STRING),
)
ARCHIVE_LINES_SCHEMA = build_schema(line_id=LONG, file_key=STRING, line=STRING)
BRONZE_OBJECTS_SCHEMA = build_schema(file_key=STRING, n_bytes=LONG, landed_at=TIMESTAMP)
QUARANTINE_SCHEMA = build_schema(
    line_id=LONG, file_key=STRING, reason=STRING, line=STRING, ingest_date=DATE
)
SILVER_SCHEMA = build_schema(
    id=STRING,
    created_at=TIMESTAMP,
    event_type=STRING,
    actor_login=STRING,
    actor_id=LONG,
    repo_name=STRING,
    is_bot=BOOLEAN,
    date=DATE,
    ingest_date=DATE,
)
HOURLY_COUNTS_SCHEMA = build_schema(
    hour_ts=TIMESTAMP, event_type=STRING, is_bot=BOOLEAN, event_count=LONG, date=DATE
)
EVENT_TYPES_SCHEMA = build_schema(event_type=STRING, category=STRING, label=STRING)
EVENT_TYPE_OFFERS_SCHEMA = build_schema(
    offer_id=LONG, event_type=STRING, category=STRING, label=STRING
)
ACTOR_REVIEWS_SCHEMA = build_schema(actor_id=LONG, automated=BOOLEAN)
