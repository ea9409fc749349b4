"""Compare approximate query results with exact results."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import collect_sorted_rows, silver_rows, sql_rows
from weekpulse.estimates import distributions, queries, sampling
from weekpulse.schemas import SILVER_SCHEMA
from weekpulse.sources import tables

TIMED_EVENTS_SQL = """(
    SELECT *, created_at::DATE AS day, isodow(created_at) > 5 AS weekend
    FROM silver_events WHERE created_at IS NOT NULL
)"""
HUMAN_EVENTS_SQL = (
    f"(FROM {TIMED_EVENTS_SQL} WHERE actor_id IS NOT NULL AND NOT is_bot)"
)
CATEGORIZED_EVENTS_SQL = (
    f"(FROM {HUMAN_EVENTS_SQL} JOIN dim_event_type USING (event_type))"
)


@pytest.fixture(params=["sf0.1", "awkward"])
def folder(request, folders) -> str:
    return folders[request.param]


def pair_estimates_with_exact(
    estimated: list[tuple], exact: list[tuple], n_exact_columns: int
):
    """Assert that the leading columns match exactly and pair the remaining columns by row."""
    assert [row[:n_exact_columns] for row in estimated] == [
        row[:n_exact_columns] for row in exact
    ]
    return [
        (a[n_exact_columns:], b[n_exact_columns:]) for a, b in zip(estimated, exact)
    ]


def test_gap_quantile_rank_error_is_within_half_a_percent(spark, folder):
    exact_sql = f"""
        WITH instants AS (
            SELECT DISTINCT actor_id, is_bot, epoch_us(created_at) AS micros, weekend
            FROM {TIMED_EVENTS_SQL} WHERE actor_id IS NOT NULL
        ), gaps AS (
            SELECT *, micros - lag(micros) OVER (PARTITION BY actor_id, is_bot ORDER BY micros) gap
            FROM instants
        )
        SELECT is_bot, if(weekend, 'weekend', 'weekday'), count(*), list(gap / 1e6 ORDER BY gap)
        FROM gaps WHERE gap IS NOT NULL GROUP BY ALL
    """
    actual = collect_sorted_rows(queries.approx_gap_quantiles(spark, folder))
    for estimates, (gaps,) in pair_estimates_with_exact(
        actual, sql_rows(folder, exact_sql), 3
    ):
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = max(math.floor((quantile - 0.005) * len(gaps)), 1)
            max_rank = min(math.ceil((quantile + 0.005) * len(gaps)), len(gaps))
            assert gaps[min_rank - 1] <= estimate <= gaps[max_rank - 1]


def test_heavy_hitter_threshold_is_inclusive(spark):
    name = (
        F.when(F.col("id") % 100 == 0, "on")
        .when(F.col("id") % 101 == 1, "below")
        .otherwise(F.col("id").cast("string"))
    )
    actual = distributions.heavy_hitters(
        spark.range(20_000).select(name.alias("n")), "n", 100
    )
    assert collect_sorted_rows(actual) == [("n", "on", 200)]


def test_sampled_totals_are_within_tolerance_and_sample_is_written(
    spark, folders, tmp_path
):
    exact_sql = f"""
        SELECT category, if(weekend, 'weekend', 'weekday'), count(*)
        FROM {TIMED_EVENTS_SQL} JOIN dim_event_type USING (event_type)
        WHERE id IS NOT NULL AND NOT is_bot GROUP BY ALL
    """
    folder = folders["sf0.1"]
    sample_path = str(tmp_path / "sample")
    actual = collect_sorted_rows(
        queries.sampled_weekpart_totals(spark, folder, sample_path)
    )
    for (n_sampled, estimate), (expected,) in pair_estimates_with_exact(
        actual, sql_rows(folder, exact_sql), 2
    ):
        assert (
            estimate
            == 10 * n_sampled
            == pytest.approx(expected, abs=16 * math.sqrt(expected))
        )
    assert spark.read.parquet(sample_path).schema == SILVER_SCHEMA


def test_sample_keeps_all_rows_per_id_and_is_deterministic_per_seed(spark, folders):
    silver = tables.silver(spark, folders["awkward"])
    sample = sampling.sample_events(silver, 3)
    assert collect_sorted_rows(sample) == collect_sorted_rows(
        silver.join(sample, "id", "left_semi")
    )
    assert collect_sorted_rows(sample) == collect_sorted_rows(
        sampling.sample_events(silver.repartition(5), 3)
    )
    assert collect_sorted_rows(sample) != collect_sorted_rows(
        sampling.sample_events(silver, 3, seed=1)
    )


def assert_interval_matches_reference_bootstrap(
    row: tuple, actor_counts: list[list[int]]
) -> None:
    """Check the interval against a bootstrap of per-actor ``[total, weekend]`` event counts."""
    n_events, n_weekend = np.array(actor_counts).T
    rng = np.random.default_rng(99)
    resamples = (rng.integers(len(n_events), size=len(n_events)) for _ in range(6000))
    bounds = np.percentile(
        [n_weekend[idx].sum() / n_events[idx].sum() for idx in resamples],
        [1, 5, 95, 99],
    )
    _, n_actors, share, lower, upper = row
    assert (n_actors, share) == (len(n_events), n_weekend.sum() / n_events.sum())
    assert bounds[0] <= lower <= bounds[1] and bounds[2] <= upper <= bounds[3]


def test_confidence_interval_matches_actor_level_bootstrap(spark, folder):
    actor_counts_sql = f"""
        SELECT category, list([n, w] ORDER BY n, w) FROM (
            SELECT category, count(*) AS n, count(*) FILTER (weekend) AS w
            FROM {CATEGORIZED_EVENTS_SQL} GROUP BY category, actor_id
        ) GROUP BY ALL
    """
    actual = collect_sorted_rows(queries.weekend_share_interval(spark, folder))
    for row, (category, counts) in zip(
        actual, sql_rows(folder, actor_counts_sql), strict=True
    ):
        assert row[0] == category
        assert_interval_matches_reference_bootstrap(row, counts)
