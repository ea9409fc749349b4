"""Names of the hourly archive files: ``YYYY-MM-DD-H.json.gz``, with the hour unpadded."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SUFFIX = ".json.gz"

# monotonically_increasing_id stores the row number in the lower 33 bits, below the partition ID.
_LINES_PER_FILE = 2**33


def file_key(day: Column, hour: Column) -> Column:
    """Build the archive file name for a given day and hour."""
    return F.concat(day.cast("string"), F.lit("-"), hour.cast("string"), F.lit(SUFFIX))


def file_day(key: Column | str) -> Column:
    """Extract the date from a file name."""
    return F.substring(key, 1, 10).cast("date")


def file_hour_number(key: Column | str) -> Column:
    """Convert a file name to hours since the Unix epoch, so files sort chronologically."""
    hour = F.substring_index(F.substring_index(key, ".", 1), "-", -1).cast("long")
    return F.unix_date(file_day(key)) * 24 + hour


def line_id(key: Column | str, sequence_number: Column) -> Column:
    """Build an ID that orders lines by file hour, then by ``sequence_number`` within the file."""
    return file_hour_number(key) * _LINES_PER_FILE + sequence_number % _LINES_PER_FILE
