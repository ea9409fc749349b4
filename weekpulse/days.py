"""Helpers for parsing and batching a job's processing dates."""

from collections.abc import Iterable, Iterator
from datetime import date, timedelta

Day = date | str
Days = Day | Iterable[Day]

DEFAULT_DAY = date(2025, 1, 15)


def as_day(day: Day) -> date:
    """Parse a ``YYYY-MM-DD`` string, or return a date unchanged."""
    return date.fromisoformat(day) if isinstance(day, str) else day


def as_days(days: Days) -> list[date]:
    """Normalize one day or an iterable of days to a sorted, deduplicated list of dates."""
    if isinstance(days, Day):
        return [as_day(days)]
    return sorted({as_day(day) for day in days})


def day_range(start: Day, end: Day) -> list[date]:
    """Return all dates from ``start`` to ``end``, inclusive."""
    start, end = as_day(start), as_day(end)
    if end < start:
        raise ValueError(f"the range ends ({end}) before it starts ({start})")
    return [start + timedelta(days=offset) for offset in range((end - start).days + 1)]


def batch_days(days: list, batch_size: int) -> Iterator[list]:
    """Yield consecutive batches of days, so an interruption loses at most one batch of work."""
    for start in range(0, len(days), batch_size):
        yield days[start : start + batch_size]
