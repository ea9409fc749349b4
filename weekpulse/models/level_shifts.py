"""Detect persistent level shifts in each event type's daily volume.

The medians of the three weeks before and after each day are compared, which is robust to
holidays, spikes and short outages. Trend and annual seasonality change too little in six weeks
to be detected as a shift. Near the series boundaries, the windows shrink to a minimum of one week.
"""

from itertools import pairwise

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekpulse.operators.events import filter_timestamped
from weekpulse.workspace import checkpoint, register_pickle_by_value

register_pickle_by_value(__name__)

WINDOW_DAYS = 21
MIN_DAYS = 7
MIN_FACTOR = 1.3
MIN_Z = 4.5

_PERIOD_SCHEMA = """
    source string, event_type string, period int, first_day date, last_day date, n_days bigint,
    usual_events double, is_shift boolean, factor double, is_settled boolean, n_unjudged bigint
"""


def detect_level_periods(silver: DataFrame, fact: DataFrame) -> DataFrame:
    """Segment each event type's history into periods of stable volume.

    Every period after the first starts with a shift: ``is_shift`` is true, ``first_day`` is the
    shift date and ``factor`` is the ratio to the previous level, or null if that level was zero.
    A type with no shifts has one row. Silver and the fact table may differ in level, so each is
    analysed as a separate ``source``. Days with no rows in a source are skipped as outages; on all
    other days, a missing type counts as zero.

    ``is_settled`` is true once a period has lasted three weeks; a shorter one may be a holiday.
    ``n_unjudged`` counts the period's days that are too close to a series boundary to be tested.
    """
    fact_counts = fact.select(
        F.lit("fact").alias("source"), "event_type", "date", "event_count"
    )
    silver_counts = filter_timestamped(silver).select(
        F.lit("silver"), "event_type", "date", F.lit(1)
    )
    totals = checkpoint(
        fact_counts.union(silver_counts)
        .groupBy("source", "event_type", "date")
        .agg(F.sum("event_count").alias("total"))
    )
    source_dates = totals.groupBy("source").agg(F.collect_set("date").alias("days"))
    zero_counts = (
        totals.select("source", "event_type")
        .distinct()
        .join(source_dates, "source")
        .select("source", "event_type", F.explode("days"), F.lit(0))
    )
    return (
        totals.union(zero_counts)
        .groupBy("source", "event_type")
        .applyInPandas(_segment_series, _PERIOD_SCHEMA)
    )


def _segment_series(series: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    totals = rows.groupby("date")["total"].sum().clip(lower=0)
    days = totals.index
    volume = _remove_weekly_seasonality(totals, pd.to_datetime(days).dayofweek)
    periods, previous_level = [], 0.0
    is_near_boundary = ~np.isin(np.arange(len(days)), _candidate_positions(len(days)))
    for period_no, (start, end) in enumerate(
        pairwise([0, *_find_persistent_shifts(volume), len(days)]), 1
    ):
        level = float(np.median(volume[start:end]))
        factor = level / previous_level if previous_level else None
        span = (days[start], days[end - 1], end - start)
        confidence_fields = (
            end - start >= WINDOW_DAYS,
            is_near_boundary[start:end].sum(),
        )
        periods.append(
            (
                *series,
                period_no,
                *span,
                level,
                period_no > 1,
                factor,
                *confidence_fields,
            )
        )
        previous_level = level
    return pd.DataFrame(periods)


def _remove_weekly_seasonality(totals: pd.Series, weekdays: pd.Index) -> np.ndarray:
    """Divide each daily total by its day-of-week seasonal factor."""
    week_mean = totals.rolling(7, center=True, min_periods=1).mean()
    ratios = ((totals + 1) / (week_mean + 1)).where(week_mean > 0)
    return (totals / ratios.groupby(weekdays).transform("median").fillna(1)).to_numpy()


def _find_persistent_shifts(volume: np.ndarray) -> list[int]:
    """Return the indices of change points after which volume never reverts to a prior level."""
    starts = [0, *_detect_change_points(np.sqrt(volume + 3 / 8))]
    levels = [np.median(segment) + 3 / 8 for segment in np.split(volume, starts[1:])]
    persistent = [0]
    for period, level in enumerate(levels[1:], 1):
        matches = [
            max(level / levels[p], levels[p] / level) < MIN_FACTOR for p in persistent
        ]
        persistent = (
            persistent[: matches.index(True) + 1]
            if any(matches)
            else [*persistent, period]
        )
    return [starts[period] for period in persistent[1:]]


def _candidate_positions(n_days: int) -> np.ndarray:
    """Return the split indices that leave at least ``MIN_DAYS`` days on each side."""
    return np.arange(MIN_DAYS, n_days - MIN_DAYS + 1)


def _detect_change_points(sqrt_counts: np.ndarray) -> list[int]:
    """Return the indices of large, significant level changes in square-root-transformed counts."""
    candidates = _candidate_positions(len(sqrt_counts))
    windows = sliding_window_view(
        np.pad(sqrt_counts, WINDOW_DAYS, constant_values=np.nan), WINDOW_DAYS
    )
    before, stderr_before = _estimate_levels(windows[candidates])
    after, stderr_after = _estimate_levels(windows[candidates + WINDOW_DAYS])
    is_large = np.maximum(after / before, before / after) ** 2 >= MIN_FACTOR
    z_scores = np.where(
        is_large, abs(after - before) / np.hypot(stderr_before, stderr_after), 0
    )

    change_points = set()
    while z_scores.max(initial=0) >= MIN_Z:
        # The medians only detect a change; locate it at the split that best fits both levels.
        peak = np.argmax(z_scores)
        split_cost = np.cumsum(
            abs(sqrt_counts - before[peak]) - abs(sqrt_counts - after[peak])
        )
        nearby = candidates[abs(candidates - candidates[peak]) < WINDOW_DAYS]
        change_point = int(nearby[np.argmin(split_cost[nearby - 1])])
        if all(
            abs(change_point - other) >= WINDOW_DAYS // 2 for other in change_points
        ):
            change_points.add(change_point)
        z_scores[abs(candidates - candidates[peak]) <= WINDOW_DAYS // 2] = 0
    return sorted(change_points)


def _estimate_levels(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's median and its standard error.

    Sigma is floored at 1/2, the Poisson noise of square-root-transformed counts.
    """
    medians = np.nanmedian(windows, axis=1)
    sigma = np.maximum(
        1.4826 * np.nanmedian(abs(windows - medians[:, None]), axis=1), 0.5
    )
    return medians, sigma * np.sqrt(np.pi / 2 / np.isfinite(windows).sum(axis=1))
