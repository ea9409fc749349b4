"""Compute row offsets and range indices without sorting an entire group in one task."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_offset(
    df: DataFrame,
    output_col: str,
    amount: Column,
    group_col: str,
    partition_col: str,
    order_cols: Sequence[str],
) -> DataFrame:
    """Add a per-group exclusive prefix sum of ``amount``, by ``partition_col`` then ``order_cols``.

    A task handles one partition's rows or one group's partition totals. Both stay small when a
    group of n rows has about sqrt(n) partitions. The group and partition keys must not be null.
    """
    keys = [group_col, partition_col]
    running_total = F.sum(output_col).over(
        Window.partitionBy(group_col).orderBy(partition_col)
    )
    totals = df.groupBy(keys).agg(F.sum(amount).alias(output_col))
    partition_offsets = totals.withColumn(output_col, running_total - F.col(output_col))
    running_window = (
        Window.partitionBy(keys)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset = F.col(output_col) + F.sum(amount).over(running_window) - amount
    return df.join(partition_offsets, keys).withColumn(output_col, offset)


def constant_array(values: Iterable, element_type: str) -> Column:
    """Build an array literal that is sent to the JVM in one call, regardless of its length."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def find_range_index(key: Column, splitters: Sequence, key_type: str) -> Column:
    """Count the ascending ``splitters`` that are at most ``key``, using binary search."""
    bounds = constant_array(splitters, key_type)
    steps = [2**bit for bit in reversed(range(len(splitters).bit_length()))]

    def advance(idx: Column, step: Column) -> Column:
        return F.when(F.get(bounds, idx + step - 1) <= key, idx + step).otherwise(idx)

    return F.aggregate(constant_array(steps, "int"), F.lit(0), advance)
