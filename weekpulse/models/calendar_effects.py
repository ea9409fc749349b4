"""Decompose each event type's daily totals into weekend effect, trend and yearly seasonality."""

import math
from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekpulse.functions import utc
from weekpulse.workspace import register_pickle_by_value

register_pickle_by_value(__name__)

MIN_DAYS = 60
YEAR_DAYS = 365.25
# Reference date for the time axis. It does not affect the reported factors.
ORIGIN = date(2025, 1, 15)

_TERMS = ["level", "weekend", "years", "sine", "cosine"]
_EFFECTS_SCHEMA = """
    event_type string, is_bot boolean, n_days bigint,
    weekend_factor double, yearly_growth double, season_factor double, rmse double
"""


def calendar_effects(fact: DataFrame) -> DataFrame:
    """Fit a least-squares regression to the log daily totals of each event type and bot flag.

    A series needs at least ``MIN_DAYS`` days with events, including both weekdays and weekend days.
    The input to each fit has one row per calendar day.
    """
    years = F.datediff("date", F.lit(ORIGIN)) / YEAR_DAYS
    return (
        fact.groupBy("event_type", "is_bot", "date")
        .agg(F.sum("event_count").alias("total"))
        .where(F.col("total") > 0)
        .withColumns(
            {
                "log_total": F.log("total"),
                "level": F.lit(1.0),
                "weekend": utc.is_weekend("date").cast("double"),
                "years": years,
                "sine": F.sin(math.tau * years),
                "cosine": F.cos(math.tau * years),
            }
        )
        .groupBy("event_type", "is_bot")
        .applyInPandas(_fit_series, _EFFECTS_SCHEMA)
    )


def _fit_series(series: tuple, days: pd.DataFrame) -> pd.DataFrame:
    if len(days) < MIN_DAYS or days["weekend"].nunique() < 2:
        return pd.DataFrame()
    design_matrix = days[_TERMS].to_numpy()
    observed = days["log_total"].to_numpy()
    coefficients = np.linalg.lstsq(design_matrix, observed, rcond=None)[0]
    _, weekend, growth, sine, cosine = coefficients
    rmse = np.sqrt(np.mean((observed - design_matrix @ coefficients) ** 2))
    factors = np.exp([weekend, growth, np.hypot(sine, cosine)])
    return pd.DataFrame([(*series, len(days), *factors, rmse)])
