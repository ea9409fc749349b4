"""Activity metrics per repository and owner. Names are compared without normalization."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekpulse.functions import utc
from weekpulse.functions.aggregates import top_by_count
from weekpulse.operators.event_types import FORK, PULL_REQUEST, STAR
from weekpulse.operators.events import (
    filter_human_events,
    filter_not_null,
    filter_timestamped,
    with_category,
    without_bots,
)
from weekpulse.operators.ranking import top_k


def weekend_profile(silver: DataFrame) -> DataFrame:
    """Compute each repository's ``lift``: the ratio of weekend to weekday events per day."""
    events = without_bots(filter_timestamped(silver, "repo_name"))
    is_weekend = utc.is_weekend("date")
    days = events.select("date").distinct()
    weekdays_per_weekend_day = days.agg(
        F.try_divide(F.count_if(~is_weekend), F.count_if(is_weekend))
    )
    lift = (
        F.try_divide("weekend_events", "weekday_events")
        * weekdays_per_weekend_day.scalar()
    )
    return (
        events.groupBy("repo_name")
        .agg(
            F.count_if(~is_weekend).alias("weekday_events"),
            F.count_if(is_weekend).alias("weekend_events"),
            F.count_distinct("actor_id").alias("n_actors"),
        )
        .withColumn("lift", lift)
    )


def top_repos_daily(
    silver: DataFrame, event_types: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` repositories by event count per day and category, excluding bots."""
    counts = (
        with_category(
            without_bots(filter_timestamped(silver, "repo_name")), event_types
        )
        .groupBy("date", "category", "repo_name")
        .agg(
            F.count("*").alias("n_events"),
            F.count_distinct("actor_id").alias("n_actors"),
        )
    )
    top_repos = top_k(
        counts, ["date", "category"], [F.desc("n_events"), "repo_name"], k
    )
    return top_repos.select(
        "date", "category", "rank", "repo_name", "n_events", "n_actors"
    )


def trending_repos(silver: DataFrame, k: int = 20) -> DataFrame:
    """Return each week's top ``k`` repositories by week-over-week gain in distinct stargazers."""
    stars = (
        filter_human_events(silver, "repo_name")
        .filter(F.col("event_type") == STAR)
        .withColumn("week_start", utc.week_start("date"))
    )
    repo_window = Window.partitionBy("repo_name").orderBy(F.unix_date("week_start"))
    prev_week_stars = F.max("stars").over(repo_window.rangeBetween(-7, -7))
    weekly_gains = (
        stars.groupBy("week_start", "repo_name")
        .agg(F.count_distinct("actor_id").alias("stars"))
        .withColumn("stars_before", F.coalesce(prev_week_stars, F.lit(0)))
        .withColumn("gain", F.col("stars") - F.col("stars_before"))
        .filter(F.col("gain") > 0)
        .filter(F.col("week_start") > stars.agg(F.min("week_start")).scalar())
    )
    top_repos = top_k(weekly_gains, ["week_start"], [F.desc("gain"), "repo_name"], k)
    return top_repos.select(
        "week_start", "rank", "repo_name", "stars", "stars_before", "gain"
    )


def owner_activity(silver: DataFrame) -> DataFrame:
    """Return activity counts and the top repository per owner. Missing owners group under null."""
    repo_name = F.col("repo_name")
    owner = F.when(
        F.instr(repo_name, "/") > 1, F.substring_index(repo_name, "/", 1)
    ).alias("owner")
    events = filter_not_null(silver, "repo_name")
    event_counts = (
        events.groupBy(repo_name)
        .agg(F.count("*").alias("n_all"), F.count_if("is_bot").alias("n_bot"))
        .groupBy(owner)
        .agg(
            F.sum("n_all").alias("n_events"),
            F.sum("n_bot").alias("bot_events"),
            F.count("*").alias("n_repos"),
            top_by_count("repo_name", "n_all").alias("top_repo"),
        )
    )
    actor_counts = (
        without_bots(events)
        .groupBy(owner)
        .agg(F.count_distinct("actor_id").alias("n_actors"))
        .withColumnRenamed("owner", "people_of")
    )
    return (
        event_counts.join(
            actor_counts, F.col("owner").eqNullSafe(F.col("people_of")), "left"
        )
        .fillna({"n_actors": 0})
        .select("owner", "n_events", "bot_events", "n_repos", "n_actors", "top_repo")
    )


def star_fork_pull_funnel(silver: DataFrame) -> DataFrame:
    """Count the users per repository who starred, then forked, then opened a pull request."""
    repo_actor_keys = ["repo_name", "actor_id"]
    events = filter_human_events(silver, "repo_name")
    funnel_bounds = (
        events.filter(F.col("event_type").isin(STAR, PULL_REQUEST))
        .groupBy(repo_actor_keys)
        .agg(
            F.min(_timestamp_if_type(STAR)).alias("starred"),
            F.max(_timestamp_if_type(PULL_REQUEST)).alias("pulled"),
        )
    )
    forks = (
        events.filter(F.col("event_type") == FORK)
        .select(*repo_actor_keys, "created_at")
        .distinct()
    )
    # Handle the (repository, actor) pairs with a fork separately to keep this an inner join, so
    # Spark can split skewed partitions on either side.
    forks_after_star = (
        forks.join(funnel_bounds, repo_actor_keys)
        .filter(F.col("created_at") > F.col("starred"))
        .select(
            *repo_actor_keys, "starred", "pulled", F.col("created_at").alias("forked")
        )
    )
    return (
        filter_not_null(funnel_bounds, "starred")
        .unionByName(forks_after_star, allowMissingColumns=True)
        .groupBy(*repo_actor_keys, "starred", "pulled")
        .agg(F.min("forked").alias("forked"))
        .groupBy("repo_name")
        .agg(
            F.count("*").alias("n_starred"),
            F.count("forked").alias("n_forked"),
            F.count_if(F.col("pulled") > F.col("forked")).alias("n_pulled"),
            F.avg(utc.seconds_between("starred", "forked") / utc.HOUR_S).alias(
                "avg_hours_to_fork"
            ),
        )
    )


def _timestamp_if_type(event_type: str) -> Column:
    return F.when(F.col("event_type") == event_type, F.col("created_at"))
