"""Quarantine: store invalid raw lines so that they can be repaired."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame

from weekpulse.functions.file_keys import file_day
from weekpulse.operators import raw
from weekpulse.operators.constraints import DataQualityError
from weekpulse.sources.lake import quarantine_table
from weekpulse.workspace import cached


def write_quarantine(
    rejected: DataFrame,
    file_days: Iterable[date],
    quarantine: str,
    strict: bool = False,
) -> None:
    """Overwrite the quarantine partitions for ``file_days``; with ``strict``, raise on any rejected line."""
    if strict and (first_rejected := rejected.first()):
        raise DataQualityError(
            f"{first_rejected.file_key} has an unusable line ({first_rejected.reason})"
        )
    quarantine_table(rejected.sparkSession, quarantine).replace(rejected, file_days)


def quarantine_lines(
    lines: DataFrame, quarantine: str, strict: bool = False
) -> DataFrame:
    """Quarantine invalid lines with their rejection reasons and return the stored rows."""
    table = quarantine_table(lines.sparkSession, quarantine)
    file_days = table.partitions_of(
        lines.select(file_day("file_key").alias("ingest_date"))
    )
    with cached(raw.rejected(raw.parse_lines(lines))) as rejected:
        write_quarantine(rejected, file_days, quarantine, strict)
    return table.read(file_days).drop("ingest_date")
