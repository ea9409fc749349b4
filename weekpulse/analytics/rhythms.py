"""Activity distributions by hour, day and week."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekpulse.functions import utc
from weekpulse.functions.aggregates import top_by_count
from weekpulse.operators.events import (
    filter_human_events,
    filter_timestamped,
    with_category,
)
from weekpulse.operators.series import explode_range


def weekend_change_by_type(silver: DataFrame) -> DataFrame:
    """Compare weekend and weekday volume per event type and bot flag, with Welch's t statistic."""
    weekend_count = F.when(utc.is_weekend("date"), F.col("count"))
    weekday_count = F.when(~utc.is_weekend("date"), F.col("count"))
    standard_error = F.sqrt(
        _variance_of_mean(weekend_count) + _variance_of_mean(weekday_count)
    )
    return (
        filter_timestamped(silver)
        .groupBy("event_type", "is_bot", "date")
        .count()
        .groupBy("event_type", "is_bot")
        .agg(
            F.count(weekday_count).alias("n_weekdays"),
            F.count(weekend_count).alias("n_weekend_days"),
            F.avg(weekday_count).alias("weekday_avg"),
            F.avg(weekend_count).alias("weekend_avg"),
            (F.avg(weekend_count) / F.avg(weekday_count)).alias("ratio"),
            F.try_divide(
                F.avg(weekend_count) - F.avg(weekday_count), standard_error
            ).alias("t_stat"),
        )
    )


def weekend_dip_factors(silver: DataFrame, event_types: DataFrame) -> DataFrame:
    """Decompose the weekend drop in activity into active users, active hours and event rate.

    Per category and part of the week, ``events_per_day`` is the product of ``people_per_day``,
    ``hours_per_person`` and ``events_per_hour``, counting only each user's active hours.
    """
    n_days = F.count("*")
    n_actor_days = F.sum("n_visits")
    n_hours = F.sum("n_hours")
    n_events = F.sum("n_events")
    return (
        with_category(filter_human_events(silver), event_types)
        .groupBy("category", "date", "actor_id")
        .agg(
            F.bit_count(F.bit_or(utc.hour_bit("created_at"))).alias("n_hours"),
            F.count("*").alias("n_events"),
        )
        .groupBy("category", "date")
        .agg(
            F.count("*").alias("n_visits"),
            n_hours.alias("n_hours"),
            n_events.alias("n_events"),
        )
        .groupBy("category", utc.part_of_week("date").alias("part_of_week"))
        .agg(
            (n_actor_days / n_days).alias("people_per_day"),
            (n_hours / n_actor_days).alias("hours_per_person"),
            (n_events / n_hours).alias("events_per_hour"),
            (n_events / n_days).alias("events_per_day"),
        )
    )


def hour_of_week_profile(silver: DataFrame, event_types: DataFrame) -> DataFrame:
    """Return events, actors and share for all 168 hours of the week, per category and bot flag."""
    group_keys = ["category", "is_bot"]
    hourly_counts = (
        with_category(filter_timestamped(silver), event_types)
        .groupBy(*group_keys, utc.hour_of_week("created_at").alias("slot"))
        .agg(
            F.count("*").alias("n_events"),
            F.count_distinct("actor_id").alias("n_actors"),
        )
    )
    entry = F.struct("slot", F.struct("n_events", "n_actors"))
    profiles = hourly_counts.groupBy(group_keys).agg(
        F.map_from_entries(F.collect_list(entry)).alias("by_slot"),
        F.sum("n_events").alias("total"),
    )
    slot = F.col("slot")
    n_events, n_actors = (
        F.coalesce(F.col("by_slot")[slot][metric], F.lit(0))
        for metric in ("n_events", "n_actors")
    )
    return explode_range(
        profiles, "slot", F.lit(0), F.lit(utc.HOURS_PER_WEEK - 1)
    ).select(
        *group_keys,
        F.floor(slot / 24).cast("int").alias("dow_order"),
        (slot % 24).alias("hour"),
        n_events.alias("n_events"),
        n_actors.alias("n_actors"),
        (n_events / F.col("total")).alias("share"),
    )


def bot_share_daily(silver: DataFrame) -> DataFrame:
    """Return each day's share of events from flagged bots, along with the most active bot."""
    bot_login = F.when(F.col("is_bot"), F.col("actor_login")).alias("bot")
    return (
        filter_timestamped(silver)
        .groupBy("date", bot_login)
        .agg(F.count("*").alias("n_all"), F.count_if("is_bot").alias("n_bot"))
        .groupBy("date")
        .agg(
            F.sum("n_all").alias("n_events"),
            F.sum("n_bot").alias("bot_events"),
            (F.sum("n_bot") / F.sum("n_all")).alias("bot_share"),
            F.count("bot").alias("n_bots"),
            top_by_count("bot", "n_bot").alias("top_bot"),
            F.max(F.when(F.col("bot").isNotNull(), F.col("n_bot"))).alias(
                "top_bot_events"
            ),
        )
    )


def _variance_of_mean(values: Column) -> Column:
    return F.try_divide(F.var_samp(values), F.count(values))
