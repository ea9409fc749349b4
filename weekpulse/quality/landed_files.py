"""Audit bronze for objects that cause no job errors but need manual review."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekpulse.functions import utc
from weekpulse.functions.file_keys import file_key
from weekpulse.operators.events import with_hour

# Matches a date and hour anywhere in a file name, with or without zero-padding of the hour.
_DAY_HOUR_PATTERN = r"(\d{4}-\d\d-\d\d)-([01]?\d|2[0-3])\."


def bronze_audit(objects: DataFrame, silver: DataFrame) -> DataFrame:
    """Return one row per bronze object whose ``finding`` is ``misnamed`` or ``empty``.

    The clean stage skips misnamed objects, and ingest treats empty ones as landed and never
    refetches them. ``hour_ts`` is the hour parsed from the file name, if any, and ``n_events``
    is the number of events that silver nevertheless has for that hour.
    """
    day = F.regexp_extract("file_key", _DAY_HOUR_PATTERN, 1).try_cast("date")
    hour = F.regexp_extract("file_key", _DAY_HOUR_PATTERN, 2).try_cast("int")
    has_valid_name = F.col("file_key").eqNullSafe(file_key(day, hour))
    finding = F.when(~has_valid_name, "misnamed").when(F.col("n_bytes") == 0, "empty")
    counts_by_hour = (
        with_hour(silver).groupBy("hour_ts").agg(F.count("*").alias("n_events"))
    )
    return (
        objects.withColumn("finding", finding)
        .filter(F.col("finding").isNotNull())
        .withColumn("hour_ts", utc.hour_from_number(F.unix_date(day) * 24 + hour))
        .join(counts_by_hour, "hour_ts", "left")
        .select("file_key", "finding", "n_bytes", "hour_ts", "n_events")
        .fillna({"n_events": 0})
    )
