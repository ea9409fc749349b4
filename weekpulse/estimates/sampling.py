"""Deterministic event sampling for quick exploration."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekpulse.functions import chance, utc
from weekpulse.operators.events import (
    filter_not_null,
    filter_timestamped,
    with_category,
    without_bots,
)


def sample_events(silver: DataFrame, one_in: int, seed: int = 0) -> DataFrame:
    """Sample event ids at a rate of ``1 / one_in``, keeping all rows for each sampled id."""
    return filter_not_null(silver, "id").filter(chance.uniform(seed, "id") < 1 / one_in)


def weekpart_totals(
    sample: DataFrame, event_types: DataFrame, one_in: int
) -> DataFrame:
    """Estimate non-bot event totals per category and part of the week from a sample."""
    return (
        with_category(without_bots(filter_timestamped(sample)), event_types)
        .groupBy("category", utc.part_of_week("date").alias("part_of_week"))
        .agg(
            F.count("*").alias("n_sampled"), (F.count("*") * one_in).alias("est_events")
        )
    )
