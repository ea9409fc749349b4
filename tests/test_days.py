import pytest

from tests.support import day
from weekpulse.days import as_days, day_range


def test_as_days_normalizes_input_to_sorted_unique_dates():
    first = day("2025-01-15")
    second = day("2025-01-16")
    assert as_days("2025-01-15") == as_days(first) == [first]
    assert as_days([second, "2025-01-15", first]) == [first, second]


def test_day_range_is_inclusive():
    assert [date.day for date in day_range("2024-02-28", "2024-03-01")] == [28, 29, 1]


def test_day_range_rejects_end_before_start():
    with pytest.raises(ValueError, match="before it starts"):
        day_range("2025-01-16", "2025-01-15")
