"""Column helpers for days, hours and weeks in UTC.

Timestamps are bucketed using arithmetic on epoch seconds, so results are independent of the
session time zone.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_S = 3600
DAY_S = 24 * HOUR_S
HOURS_PER_WEEK = 7 * 24

_DATE_BOUNDS = (date.min.isoformat(), date.max.isoformat())


def period_number(timestamp: Column | str, seconds: int) -> Column:
    """Return the number of whole periods of the given length since the epoch."""
    return F.floor(F.unix_seconds(timestamp) / seconds)


def hour_number(timestamp: Column | str) -> Column:
    """Return the number of whole hours since the epoch."""
    return period_number(timestamp, HOUR_S)


def hour_from_number(epoch_hour: Column) -> Column:
    """Convert hours since the epoch to the timestamp at the start of that hour."""
    return F.timestamp_seconds(epoch_hour.cast("long") * HOUR_S)


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return hour_from_number(hour_number(timestamp))


def hour_of_day(timestamp: Column | str) -> Column:
    """Return the hour of the day, from 0 to 23."""
    return F.pmod(hour_number(timestamp), F.lit(24)).cast("int")


def hour_bit(timestamp: Column | str) -> Column:
    """Encode the hour of the day as one bit of a 24-bit mask, for aggregation with ``bit_or``."""
    return F.pow(2, hour_of_day(timestamp)).cast("int")


def hour_of_week(timestamp: Column | str) -> Column:
    """Return the hour of the week, from 0 (Monday 00:00) to 167."""
    return F.weekday(utc_date(timestamp)) * 24 + hour_of_day(timestamp)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_number(timestamp, DAY_S).cast("int"))


def null_if_out_of_range(timestamp_col: str) -> Column:
    """Replace timestamps outside the supported date range (years 1 to 9999) with null."""
    return F.when(utc_date(timestamp_col).between(*_DATE_BOUNDS), F.col(timestamp_col))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1_000_000


def is_in_days(date_col: str, days: Iterable[date]) -> Column:
    """Return whether a date is in ``days``. Unlike ``isin``, this is built in a single call."""
    literals = ", ".join(f"DATE '{day.isoformat()}'" for day in days)
    return F.expr(f"`{date_col}` IN ({literals})") if literals else F.lit(False)


def is_weekend(day: Column | str) -> Column:
    """Return whether the date is a Saturday or a Sunday."""
    return F.weekday(day) >= 5


def part_of_week(day: Column | str) -> Column:
    """Classify a date as ``weekend`` or ``weekday``, preserving nulls."""
    return F.when(is_weekend(day), "weekend").when(~is_weekend(day), "weekday")


def week_start(day: Column | str) -> Column:
    """Return the Monday of the week containing the date."""
    return F.date_sub(day, F.weekday(day))


def calendar_attributes(day: Column | str) -> dict[str, Column]:
    """Return part of week, short day name and weekday index (Monday is 0), keyed by column name."""
    return {
        "part_of_week": part_of_week(day),
        "dow": F.dayname(day),
        "dow_order": F.weekday(day),
    }
