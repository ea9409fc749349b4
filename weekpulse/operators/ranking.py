"""Rank rows without sorting an entire group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekpulse.workspace import save_table

Order = Sequence[Column | str]


def top_k(
    df: DataFrame, partition_by: Sequence[str], order_by: Order, k: int
) -> DataFrame:
    """Return the top ``k`` rows per group, with a 1-based ``rank``.

    For ``k`` up to 1,000, Spark also applies the limit before the shuffle, so each task shuffles
    at most ``k`` rows per group regardless of group size.
    """
    rank = F.row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def with_position(df: DataFrame, order_by: Order) -> DataFrame:
    """Add a global 1-based ``position`` using a distributed sort and per-partition offsets."""
    sorted_df = save_table(
        df.orderBy(*order_by).withColumns(
            {"part": F.spark_partition_id(), "serial": F.monotonically_increasing_id()}
        ),
        "sorted",
    )
    offsets = (
        sorted_df.groupBy("part")
        .agg(F.count("*").alias("n_rows"), F.max("serial").alias("last_serial"))
        .withColumn(
            "offset",
            F.sum("n_rows").over(Window.orderBy("part")) - F.col("last_serial"),
        )
    )
    position = (F.col("serial") + F.col("offset")).alias("position")
    # Safe to broadcast: at most one row per shuffle partition.
    return sorted_df.join(F.broadcast(offsets), "part").select(*df.columns, position)
