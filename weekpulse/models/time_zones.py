"""Infer users' time zones from daily activity and measure weekend activity in local time.

Friday evening in America and Monday morning in Asia both fall on the UTC weekend, so the UTC
report can understate the drop in weekend activity.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekpulse.functions import utc
from weekpulse.functions.aggregates import sum_if, rounded_mean
from weekpulse.functions.cycles import mean_resultant_length, mean_phase
from weekpulse.operators.events import (
    filter_human_events,
    filter_timestamped,
    with_category,
    without_bots,
)
from weekpulse.workspace import save_table

# Assumed centre of a user's active hours, in local time.
LOCAL_MIDDAY_HOUR = 14
WESTMOST, EASTMOST = -11, 12

# Rayleigh test: a statistic above 3 rejects a uniform distribution of hours at the 5% level.
_MIN_EVIDENCE = 3
_MIN_CONCENTRATION = 0.3


def infer_offsets(
    silver: DataFrame, midday_hour: float = LOCAL_MIDDAY_HOUR
) -> DataFrame:
    """Infer each user's ``utc_offset`` in hours, or null if there is no clear daily pattern.

    The offset aligns the circular mean of their active hours with ``midday_hour``. Each active
    hour counts once regardless of event count, so bursts do not bias the mean. A user who is
    active late in the day is indistinguishable from one in a time zone further west.
    """
    seconds = F.col("hour") * utc.HOUR_S + utc.HOUR_S // 2
    shift = F.round(midday_hour - mean_phase(seconds, utc.DAY_S) / utc.HOUR_S, 6)
    offset = F.pmod(F.floor(shift + 0.5) - WESTMOST, F.lit(24)) + WESTMOST
    concentration = mean_resultant_length(seconds, utc.DAY_S)
    is_significant = (concentration >= _MIN_CONCENTRATION) & (
        F.round(F.count("*") * concentration**2, 6) > _MIN_EVIDENCE
    )
    return (
        filter_human_events(silver)
        .select("actor_id", utc.hour_number("created_at").alias("hour"))
        .distinct()
        .groupBy("actor_id")
        .agg(
            F.count("*").alias("n_hours"),
            concentration.alias("focus"),
            F.when(is_significant, offset).cast("int").alias("utc_offset"),
        )
    )


def local_weekpart_average(silver: DataFrame, event_types: DataFrame) -> DataFrame:
    """Compute the main weekday/weekend report for both ``clock`` values, ``utc`` and ``local``.

    Events from users with no inferred time zone stay in UTC; ``zoned_share`` is the share of events
    that have one. ``avg_events_per_day`` includes every day. Converting to local time adds partial
    days at both ends, so use ``avg_per_whole_day`` to compare UTC with local time: it includes
    only days that are fully covered in every time zone.
    """
    offsets = save_table(
        infer_offsets(silver).select("actor_id", "utc_offset"), "time-zones"
    )
    hour, offset = F.col("hour"), F.col("utc_offset")
    events = with_category(
        without_bots(filter_timestamped(silver)), event_types
    ).withColumn("hour", utc.hour_number("created_at"))
    full_day_bounds = events.agg(
        F.min(hour) + EASTMOST, F.max(hour) + WESTMOST - 23
    ).first()
    is_full_day = (F.unix_date("date") * 24).between(*full_day_bounds)
    adjusted_hour = hour + F.when(
        F.col("clock") == "local", F.zeroifnull(offset)
    ).otherwise(0)
    return (
        events.groupBy("category", "actor_id", hour)
        .agg(F.count("*").alias("n_events"))
        .join(offsets, "actor_id", "left")
        .withColumn("clock", F.explode(F.lit(["utc", "local"])))
        .withColumn("date", utc.utc_date(utc.hour_from_number(adjusted_hour)))
        .groupBy("clock", "category", "date")
        .agg(
            F.sum("n_events").alias("daily_events"),
            sum_if(offset.isNotNull(), "n_events").alias("n_zoned"),
        )
        .groupBy("clock", "category", utc.part_of_week("date").alias("part_of_week"))
        .agg(
            F.count("*").alias("n_days"),
            rounded_mean("daily_events").alias("avg_events_per_day"),
            F.count_if(is_full_day).alias("n_whole_days"),
            rounded_mean(F.when(is_full_day, F.col("daily_events"))).alias(
                "avg_per_whole_day"
            ),
            F.sum("daily_events").alias("n_events"),
            (F.sum("n_zoned") / F.sum("daily_events")).alias("zoned_share"),
        )
    )
