"""Forecast one week of hourly counts per event type and bot flag."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekpulse.functions import utc
from weekpulse.operators.events import hourly_counts, with_category
from weekpulse.operators.series import explode_range
from weekpulse.workspace import checkpoint

SERIES_KEY = ["event_type", "is_bot"]

HALF_LIFE_DAYS = 42
# Relative deviation from the median daily total, beyond Poisson noise, that marks a holiday.
ORDINARY_DAY_TOLERANCE = 0.2
# Hourly counts are capped at this many Poisson standard deviations above their group's median.
FLOOD_DEVIATIONS = 6


def estimate_hourly_baseline(history: DataFrame) -> DataFrame:
    """Estimate each series' expected count by hour of day, for weekdays and weekends.

    The baseline is a recency-weighted mean. Spikes are capped first, then holidays and outages,
    detected from the daily total across all series, are excluded.
    """
    count = F.col("event_count")
    hourly = history.withColumns(
        {"weekend": utc.is_weekend("date"), "hour": utc.hour_of_day("hour_ts")}
    )
    median = F.median(count).over(Window.partitionBy(*SERIES_KEY, "weekend", "hour"))
    hourly = hourly.withColumn(
        "calm", F.least(count, median + FLOOD_DEVIATIONS * F.sqrt(median))
    )

    day_type_window = Window.partitionBy("weekend")
    median_total = F.col("usual")
    age_days = F.datediff(F.max("date").over(day_type_window), "date")
    day_weights = (
        hourly.groupBy("date", "weekend")
        .agg(F.sum("calm").alias("total"))
        .withColumn("usual", F.percentile_approx("total", 0.5).over(day_type_window))
        .filter(
            F.abs(F.col("total") - median_total)
            <= ORDINARY_DAY_TOLERANCE * median_total + 3 * F.sqrt(median_total)
        )
        .withColumn("recency", F.pow(0.5, age_days / HALF_LIFE_DAYS))
        .select(
            "date",
            (F.col("recency") / F.sum("recency").over(day_type_window)).alias("weight"),
        )
    )
    return (
        hourly.join(day_weights, "date")
        .groupBy(*SERIES_KEY, "weekend", "hour")
        .agg(F.sum(F.col("calm") * F.col("weight")).alias("forecast"))
    )


def backtest(silver: DataFrame, event_types: DataFrame) -> DataFrame:
    """Forecast the seven days before the latest date from earlier data and join the actuals."""
    counts = checkpoint(hourly_counts(with_category(silver, event_types)))
    holdout_start = F.lit(counts.agg(F.date_sub(F.max("date"), 7)).first()[0]).cast(
        "date"
    )
    history = counts.filter(F.col("date") < holdout_start)

    first_hour = F.unix_date(holdout_start) * 24
    hour_spine = explode_range(
        history.select(SERIES_KEY).distinct(),
        "each",
        first_hour,
        first_hour + utc.HOURS_PER_WEEK - 1,
    )
    return (
        hour_spine.withColumn("hour_ts", utc.hour_from_number(F.col("each")))
        .withColumn("weekend", utc.is_weekend(utc.utc_date("hour_ts")))
        .withColumn("hour", utc.hour_of_day("hour_ts"))
        .join(
            estimate_hourly_baseline(history), [*SERIES_KEY, "weekend", "hour"], "left"
        )
        .join(counts, [*SERIES_KEY, "hour_ts"], "left")
        .select(
            *SERIES_KEY, "hour_ts", F.col("event_count").alias("actual"), "forecast"
        )
        .fillna(0)
    )
