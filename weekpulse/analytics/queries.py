"""Named queries that run the exact analytics on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from weekpulse.analytics import (
    actors,
    anomalies,
    days_off,
    logins,
    repositories,
    rhythms,
    rollup,
    timelines,
)
from weekpulse.sources.tables import event_types, silver
from weekpulse.workspace import save_table


def weekend_change_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekend and weekday activity per event type, for humans and bots."""
    return rhythms.weekend_change_by_type(silver(spark, data_dir))


def weekend_dip_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose daily events into actors, active hours and event rate, by weekday or weekend."""
    return rhythms.weekend_dip_factors(
        silver(spark, data_dir), event_types(spark, data_dir)
    )


def hour_of_week_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each category's activity over the 168 hours of the week, for humans and bots."""
    return rhythms.hour_of_week_profile(
        silver(spark, data_dir), event_types(spark, data_dir)
    )


def activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events, actors and repositories by week, category and bot flag, with all subtotals."""
    return rollup.activity_rollup(silver(spark, data_dir), event_types(spark, data_dir))


def bot_share_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's share of events from declared bots and its most active bot."""
    return rhythms.bot_share_daily(silver(spark, data_dir))


def hourly_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hourly spikes and outages relative to the baseline for that time of the week."""
    return anomalies.hourly_anomalies(
        silver(spark, data_dir), event_types(spark, data_dir)
    )


def flood_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each hourly volume spike to an actor, a repository or widespread activity."""
    return anomalies.flood_sources(
        silver(spark, data_dir), event_types(spark, data_dir)
    )


def working_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each date as workday, weekend, holiday or incomplete based on its activity."""
    return days_off.working_calendar(silver(spark, data_dir))


def actor_weekend_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each week's human actors by activity: weekend only, weekday only, or both."""
    return actors.weekend_segments(silver(spark, data_dir))


def always_on_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find actors active at nearly all hours, which may indicate undeclared automation."""
    return actors.always_on_actors(silver(spark, data_dir))


def active_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new and trailing 1-, 7- and 28-day active human actors per date."""
    return actors.active_actors(silver(spark, data_dir))


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly cohort retention of human actors, by weekday or weekend first activity."""
    return actors.weekly_retention(silver(spark, data_dir))


def activity_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated events are among actors, on weekdays and at weekends."""
    return actors.activity_concentration(silver(spark, data_dir))


def actor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each actor's events."""
    return timelines.actor_sessions(silver(spark, data_dir))


def login_history(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Build the SCD2 actor login dimension and write it to the new directory ``table``."""
    return save_table(
        logins.login_history(silver(spark, data_dir)), "login-history", table
    )


def bot_response_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure bot response rate and latency for human pushes and pull requests, per repository."""
    return timelines.bot_response_lag(silver(spark, data_dir))


def repo_weekend_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each repository's activity as weekday-heavy, weekend-heavy or always on."""
    return repositories.weekend_profile(silver(spark, data_dir))


def top_repos_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most active repositories per day and category."""
    return repositories.top_repos_daily(
        silver(spark, data_dir), event_types(spark, data_dir)
    )


def trending_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's top twenty repositories by star growth."""
    return repositories.trending_repos(silver(spark, data_dir))


def owner_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate repository activity by owner."""
    return repositories.owner_activity(silver(spark, data_dir))


def star_fork_pull_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count human actors at each funnel stage, from star to fork to pull request."""
    return repositories.star_fork_pull_funnel(silver(spark, data_dir))
