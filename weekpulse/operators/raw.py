"""Parse raw archive lines into flattened events. Supports batch and streaming DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from weekpulse import schemas
from weekpulse.functions import parsing, utc
from weekpulse.functions.file_keys import file_day

REASON_BLANK = "blank"
REASON_NOT_OBJECT = "not_object"
REASON_NO_TIME = "no_time"
REASON_BAD_TIME = "bad_time"


def parse_lines(
    lines: DataFrame, payload_schema: StructType | None = None
) -> DataFrame:
    """Parse each ``file_key`` and ``line`` into silver columns, setting ``reason`` if invalid.

    Valid events have a null ``reason``, and their ``line`` is set to null to save space. If
    ``payload_schema`` is given, its fields are added as a ``payload`` struct column.
    """
    extra_schema = (
        schemas.build_schema(payload=payload_schema)
        if payload_schema
        else schemas.build_schema()
    )
    schema = StructType([*schemas.RAW_EVENT_SCHEMA, *extra_schema])
    line, event = F.col("line"), F.col("event")
    # Each single-element explode stops the optimizer from inlining the parse into later filters.
    parsed = F.explode(F.array(parsing.parse_wrapped_json(line, schema)))
    timestamp = F.explode(F.array(parsing.parse_iso_timestamp(event["created_at"])))
    reason = (
        F.when(
            event.isNull(),
            F.when(parsing.is_blank(line), REASON_BLANK).otherwise(REASON_NOT_OBJECT),
        )
        .when(event["created_at"].isNull(), REASON_NO_TIME)
        .when(F.col("created_at").isNull(), REASON_BAD_TIME)
    )
    return (
        lines.withColumn("parsed", parsed)
        .withColumn("event", parsing.extract_single_object(line, F.col("parsed")))
        .withColumn("instant", timestamp)
        .withColumn("created_at", utc.null_if_out_of_range("instant"))
        .select(
            *(name for name in lines.columns if name != "line"),
            reason.alias("reason"),
            F.when(F.col("created_at").isNull(), line).alias("line"),
            event["id"].alias("id"),
            "created_at",
            event["type"].alias("event_type"),
            event["actor"]["login"].alias("actor_login"),
            event["actor"]["id"].alias("actor_id"),
            event["repo"]["name"].alias("repo_name"),
            parsing.is_bot_login(event["actor"]["login"]).alias("is_bot"),
            utc.utc_date("created_at").alias("date"),
            file_day("file_key").alias("ingest_date"),
            *(event[name].alias(name) for name in extra_schema.names),
        )
    )


def select_valid_events(parsed: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the valid parsed events, with the silver columns and any ``extra_columns``."""
    return parsed.filter(F.col("created_at").isNotNull()).select(
        *schemas.SILVER_SCHEMA.names, *extra_columns
    )


def rejected(parsed: DataFrame) -> DataFrame:
    """Return the invalid lines to quarantine. Blank lines are neither accepted nor rejected."""
    columns = [
        name for name in schemas.QUARANTINE_SCHEMA.names if name in parsed.columns
    ]
    return parsed.filter(F.col("reason") != REASON_BLANK).select(columns)


def flatten_events(lines: DataFrame, *extra_columns: str) -> DataFrame:
    """Parse raw lines and return one silver row per valid event."""
    return select_valid_events(parse_lines(lines), *extra_columns)
