"""Approximate queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from weekpulse.estimates import distributions, intervals, sampling
from weekpulse.sources.tables import event_types, silver
from weekpulse.workspace import make_unique_path, save_table


def approx_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of the gaps between an account's events."""
    return distributions.gap_quantiles(silver(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the logins and repositories that each account for at least 0.1% of events."""
    events = silver(spark, data_dir)
    frequent_logins = distributions.heavy_hitters(events, "actor_login")
    return frequent_logins.unionByName(distributions.heavy_hitters(events, "repo_name"))


def sampled_weekpart_totals(
    spark: SparkSession,
    data_dir: str,
    table: str | None = None,
    one_in: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Write a deterministic event sample to the new directory ``table`` and extrapolate totals."""
    sample = sampling.sample_events(silver(spark, data_dir), one_in, seed)
    saved_sample = save_table(sample, "event-sample", table)
    return sampling.weekpart_totals(saved_sample, event_types(spark, data_dir), one_in)


def weekend_share_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a 95% confidence interval for each category's weekend share by resampling users."""
    return intervals.weekend_share_interval(
        silver(spark, data_dir), event_types(spark, data_dir)
    )
