"""Infer workdays and days off from daily active user counts rather than a holiday calendar."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekpulse.functions import utc
from weekpulse.operators.events import filter_timestamped

WORKDAY = "workday"
WEEKEND = "weekend"
HOLIDAY = "holiday"
INCOMPLETE = "incomplete"

_WINDOW_RADIUS_DAYS = 14
# A day is incomplete if its active hours fall below this fraction of the rolling median.
_MIN_HOUR_SHARE = 0.9
# Holidays are detectable only if the weekend-to-weekday ratio of human actors is at most this.
_MAX_WEEKEND_SHARE = 0.9


def working_calendar(silver: DataFrame) -> DataFrame:
    """Assign a ``day_type`` to each date with events, using medians over two weeks either side.

    A day is incomplete if too many hours have no events. A weekday is a holiday if its human actor
    count is closer to the weekend median than the weekday median. Counting actors instead of events
    prevents a spike from one actor from masking a holiday.
    """
    human_actor_id = F.when(~F.col("is_bot"), F.col("actor_id")).alias("person")
    daily_df = (
        filter_timestamped(silver)
        .groupBy("date", human_actor_id)
        .agg(F.bit_or(utc.hour_bit("created_at")).alias("hours"))
        .groupBy("date")
        .agg(
            F.count("person").alias("n_people"),
            F.bit_count(F.bit_or("hours")).alias("n_hours"),
        )
    )
    is_weekend = utc.is_weekend("date")
    is_complete = F.col("complete")
    n_people = F.col("n_people")
    weekday_median = F.col("usual_weekday")
    weekend_median = F.col("usual_weekend")
    is_weekend_like = (weekend_median <= _MAX_WEEKEND_SHARE * weekday_median) & (
        n_people < (weekday_median + weekend_median) / 2
    )
    day_type = (
        F.when(~is_complete, INCOMPLETE)
        .when(is_weekend, WEEKEND)
        .when(is_weekend_like, HOLIDAY)
        .otherwise(WORKDAY)
    )
    return (
        daily_df.withColumn(
            "complete",
            F.col("n_hours") >= _MIN_HOUR_SHARE * _rolling_median(F.col("n_hours")),
        )
        .withColumn(
            "usual_weekday",
            _rolling_median(F.when(is_complete & ~is_weekend, n_people)),
        )
        .withColumn(
            "usual_weekend", _rolling_median(F.when(is_complete & is_weekend, n_people))
        )
        .withColumn("day_type", day_type)
        .drop("complete")
    )


def _rolling_median(value: Column) -> Column:
    # One row per calendar day, so the unpartitioned window stays small.
    centered_window = Window.orderBy(F.unix_date("date")).rangeBetween(
        -_WINDOW_RADIUS_DAYS, _WINDOW_RADIUS_DAYS
    )
    return F.percentile(value, 0.5).over(centered_window)
