"""Aggregate expressions shared across jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_mean(column: Column | str) -> Column:
    """Return the mean rounded to the nearest integer, with ties rounded away from zero."""
    return F.round(F.avg(column)).cast("long")


def sum_if(condition: Column, column: str) -> Column:
    """Sum ``column`` over the rows matching ``condition``, returning 0 if none match."""
    return F.sum(F.when(condition, F.col(column)).otherwise(0))


def top_by_count(name_col: str, count_col: str) -> Column:
    """Return the non-null name with the highest count, breaking ties by ascending name."""
    sort_key = F.struct(
        (-F.col(count_col)).alias("behind"), F.col(name_col).alias("name")
    )
    return F.min(F.when(F.col(name_col).isNotNull(), sort_key))["name"]
