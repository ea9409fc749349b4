"""Cluster bootstrap confidence interval for the weekend share.

A user's events are not independent, so the resampling unit is the user. Users with equal counts
are interchangeable, so a resample only needs the number of draws from each bin of their histogram.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekpulse.functions import utc
from weekpulse.functions.aggregates import sum_if
from weekpulse.operators.events import filter_human_events, with_category
from weekpulse.workspace import checkpoint, register_pickle_by_value

register_pickle_by_value(__name__)

# Number of hash partitions for each category's histogram. Sampling is exact for any value.
_N_PARTS = 32
_RESAMPLE_SCHEMA = "category string, resample long, n long, w long"


def weekend_share_interval(
    silver: DataFrame, event_types: DataFrame, n_resamples: int = 2000, seed: int = 0
) -> DataFrame:
    """Compute each category's weekend share with a 95% user-level bootstrap confidence interval.

    Each resample draws as many users as were observed, with replacement. If one account dominates,
    the interval reflects the resulting skew in the resampled shares.
    """
    n_actors = F.col("n_actors")
    histogram = checkpoint(
        with_category(filter_human_events(silver), event_types)
        .groupBy("category", "actor_id")
        .agg(F.count("*").alias("n"), F.count_if(utc.is_weekend("date")).alias("w"))
        .groupBy("category", "n", "w")
        .agg(F.count("*").alias("n_actors"))
        .withColumn("part", F.pmod(F.xxhash64("n", "w"), F.lit(_N_PARTS)))
    )
    partition_sizes = [
        sum_if(F.col("part") == partition_id, "n_actors")
        for partition_id in range(_N_PARTS)
    ]
    observed = histogram.groupBy("category").agg(
        F.sum(n_actors).alias("n_actors"),
        (F.sum(n_actors * F.col("w")) / F.sum(n_actors * F.col("n"))).alias("share"),
        F.array(partition_sizes).alias("part_sizes"),
    )
    bounds = (
        histogram.join(observed.select("category", "part_sizes"), "category")
        .groupBy("category", "part")
        .applyInArrow(
            lambda partition: _resample(partition, n_resamples, seed), _RESAMPLE_SCHEMA
        )
        .groupBy("category", "resample")
        .agg((F.sum("w") / F.sum("n")).alias("share"))
        .groupBy("category")
        .agg(
            F.percentile("share", 0.025).alias("share_low"),
            F.percentile("share", 0.975).alias("share_high"),
        )
    )
    return observed.drop("part_sizes").join(bounds, "category")


def _resample(histogram: pa.Table, n_resamples: int, seed: int) -> pa.Table:
    """Return one partition's total (``n``) and weekend (``w``) event counts for each resample.

    All partitions use the same seed to allocate a resample's draws, so their allocations match.
    """
    histogram = histogram.sort_by([("n", "ascending"), ("w", "ascending")])
    [first_row] = histogram.slice(0, 1).to_pylist()
    partition_id = first_row["part"]
    sizes = np.array(first_row["part_sizes"])
    allocations = np.random.default_rng(seed).multinomial(
        sizes.sum(), sizes / sizes.sum(), n_resamples
    )

    rng = np.random.default_rng([seed, partition_id + 1])
    probabilities = histogram["n_actors"].to_numpy() / sizes[partition_id]
    event_counts = np.array([histogram["n"], histogram["w"]])
    n, w = np.transpose(
        [
            event_counts @ rng.multinomial(n_draws, probabilities)
            for n_draws in allocations[:, partition_id]
        ]
    )
    category = pa.repeat(histogram["category"][0], n_resamples)
    return pa.table(
        {"category": category, "resample": np.arange(n_resamples), "n": n, "w": w}
    )
