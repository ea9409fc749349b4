"""Helpers for unioning multiple DataFrames."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def union_with_labels(dfs_by_label: Mapping[str, DataFrame], column: str) -> DataFrame:
    """Like :func:`union_by_name`, but prepend ``column`` with the label of each row's source."""
    return union_by_name(
        *(
            df.select(F.lit(label).alias(column), "*")
            for label, df in dfs_by_label.items()
        )
    )
