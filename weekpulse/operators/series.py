"""Generate date and integer ranges for gap filling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BLOCK_SIZE = 10_000


def build_date_spine(df: DataFrame) -> DataFrame:
    """Return one row per day from the earliest to the latest ``date`` in ``df``."""
    return df.select(F.explode(F.sequence(F.min("date"), F.max("date"))).alias("date"))


def explode_range(
    df: DataFrame, output_col: str, start: Column, end: Column
) -> DataFrame:
    """Repeat each row for every integer from ``start`` to ``end`` inclusive, as ``output_col``.

    The range is generated in blocks so that a large one never has to fit in a single array.
    """
    block_start = F.col("block_start")
    return (
        df.filter(start <= end)
        .withColumn(
            "block_start", F.explode(F.sequence(start, end, F.lit(_BLOCK_SIZE)))
        )
        .withColumn(
            output_col,
            F.explode(
                F.sequence(block_start, F.least(block_start + _BLOCK_SIZE - 1, end))
            ),
        )
        .drop("block_start")
    )
