"""Actor activity metrics: segmentation, active users, retention and concentration.

Events are pre-aggregated to one row per actor and hour, day or week. The rows per actor in later
steps are therefore bounded by the time range, regardless of the actor's event count.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekpulse.functions import utc
from weekpulse.functions.aggregates import sum_if
from weekpulse.operators.events import filter_human_events, filter_timestamped
from weekpulse.operators.series import build_date_spine
from weekpulse.workspace import checkpoint

TRAILING_DAYS = (1, 7, 28)


def weekend_segments(silver: DataFrame) -> DataFrame:
    """Segment each week's human actors by activity: weekend only, weekday only, or both."""
    segment = (
        F.when(F.col("n_weekend") == F.col("n_events"), "weekend_only")
        .when(F.col("n_weekend") == 0, "weekday_only")
        .otherwise("both")
    )
    week_window = Window.partitionBy("week_start")
    return (
        filter_human_events(silver)
        .groupBy(utc.week_start("date").alias("week_start"), "actor_id")
        .agg(
            F.count("*").alias("n_events"),
            F.count_if(utc.is_weekend("date")).alias("n_weekend"),
        )
        .groupBy("week_start", segment.alias("segment"))
        .agg(F.count("*").alias("n_actors"), F.sum("n_events").alias("n_events"))
        .withColumn(
            "actor_share", F.col("n_actors") / F.sum("n_actors").over(week_window)
        )
    )


def always_on_actors(silver: DataFrame, min_hours: int = 20) -> DataFrame:
    """Return non-bot actors active in at least ``min_hours`` distinct hours of the day."""
    events_df = filter_human_events(silver)
    n_events = F.sum("n_all")
    entropy = F.log2(n_events) - F.sum(F.col("n_all") * F.log2("n_all")) / n_events
    always_on_df = (
        events_df.groupBy("actor_id", utc.hour_of_day("created_at"))
        .agg(
            F.count("*").alias("n_all"),
            F.count_if(utc.is_weekend("date")).alias("n_weekend"),
        )
        .groupBy("actor_id")
        .agg(
            n_events.alias("n_events"),
            F.count("*").alias("n_hours"),
            (F.sum("n_weekend") / n_events).alias("weekend_share"),
            entropy.alias("hour_entropy"),
        )
        .filter(F.col("n_hours") >= min_hours)
    )
    active_days_df = events_df.groupBy("actor_id").agg(
        F.count_distinct("date").alias("n_days")
    )
    return always_on_df.join(active_days_df, "actor_id").select(
        "actor_id", "n_events", "n_days", "n_hours", "weekend_share", "hour_entropy"
    )


def active_actors(silver: DataFrame) -> DataFrame:
    """Return exact daily counts of new and trailing 1-, 7- and 28-day active human actors.

    On any date, an actor is counted only through their latest active day. Active days are therefore
    aggregated by date and gap to the next, and only that small aggregate is exploded across dates.
    """
    actor_window = Window.partitionBy("actor_id").orderBy("date")
    days_to_next = F.datediff(F.lead("date").over(actor_window), "date")
    gap_counts_df = checkpoint(
        filter_human_events(silver)
        .select("actor_id", "date")
        .distinct()
        .select(
            "date",
            F.least(days_to_next, F.lit(max(TRAILING_DAYS))).alias("pause"),
            F.lag("date").over(actor_window).isNull().alias("is_first"),
        )
        .groupBy("date", "pause")
        .agg(F.count("*").alias("n_visits"), F.count_if("is_first").alias("n_new"))
    )
    age = F.col("age")
    trailing_aggs = [
        sum_if(age < days, "n_visits").alias(f"actors_{days}d")
        for days in TRAILING_DAYS
    ]
    daily_counts_df = (
        gap_counts_df.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.col("pause") - 1))
        )
        .groupBy(F.date_add("date", age).alias("date"))
        .agg(*trailing_aggs, sum_if(age == 0, "n_new").alias("new_actors"))
    )
    return (
        build_date_spine(gap_counts_df).join(daily_counts_df, "date", "left").fillna(0)
    )


def weekly_retention(silver: DataFrame) -> DataFrame:
    """Compute weekly cohort retention of human actors, by weekday or weekend first activity."""
    cohort_week = utc.week_start("joined_on")
    cohort_window = Window.partitionBy("cohort_week", "started_on")
    return (
        filter_human_events(silver)
        .groupBy("actor_id", utc.week_start("date").alias("week"))
        .agg(F.min("date").alias("first_day"))
        .withColumn(
            "joined_on", F.min("first_day").over(Window.partitionBy("actor_id"))
        )
        .groupBy(
            cohort_week.alias("cohort_week"),
            utc.part_of_week("joined_on").alias("started_on"),
            (F.datediff("week", cohort_week) / 7).cast("int").alias("week_offset"),
        )
        .agg(F.count("*").alias("n_active"))
        .withColumn("cohort_size", F.max("n_active").over(cohort_window))
        .select("cohort_week", "started_on", "week_offset", "cohort_size", "n_active")
        .withColumn("retention", F.col("n_active") / F.col("cohort_size"))
    )


def activity_concentration(silver: DataFrame) -> DataFrame:
    """Compute the median, top 1% share and Gini coefficient of events per actor.

    All three are derived from a histogram of per-actor event counts, which avoids sorting actors.
    The histogram is small: there are fewer than ``sqrt(2 * n_events)`` distinct counts.
    """
    group_keys = ["is_bot", "part_of_week"]
    events_per_actor, n_tied, n_below, n_actors = map(
        F.col, ("size", "n_tied", "n_below", "n_actors")
    )
    group_window = Window.partitionBy(group_keys)
    histogram_df = (
        filter_timestamped(silver, "actor_id")
        .groupBy("is_bot", utc.part_of_week("date").alias("part_of_week"), "actor_id")
        .agg(F.count("*").alias("size"))
        .groupBy(*group_keys, events_per_actor)
        .agg(F.count("*").alias("n_tied"))
        .withColumn(
            "n_below",
            F.sum(n_tied).over(group_window.orderBy(events_per_actor)) - n_tied,
        )
        .withColumn("n_actors", F.sum(n_tied).over(group_window))
    )
    n_above = n_actors - n_below - n_tied
    n_in_top = F.greatest(F.lit(0), F.least(n_tied, F.ceil(n_actors / 100) - n_above))
    n_events = F.sum(events_per_actor * n_tied)
    gini_numerator = F.sum(
        (events_per_actor * n_tied).cast("decimal(19, 0)") * (n_below - n_above)
    )
    return histogram_df.groupBy(*group_keys, n_actors).agg(
        n_events.alias("n_events"),
        F.max(F.when(n_below < F.ceil(n_actors / 2), events_per_actor)).alias(
            "median_events"
        ),
        (F.sum(events_per_actor * n_in_top) / n_events).alias("top_share"),
        (gini_numerator.cast("double") / n_actors / n_events).alias("gini"),
    )
