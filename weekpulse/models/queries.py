"""Run the models on the tables in a data directory. Evaluated models log their metrics."""

from pyspark.sql import DataFrame, SparkSession

from weekpulse.models import forecast, nowcast, recommendations, time_zones
from weekpulse.models.automation import score_automation
from weekpulse.models.calendar_effects import calendar_effects
from weekpulse.models.level_shifts import detect_level_periods
from weekpulse.models.returning import score_returns
from weekpulse.models.rhythm_clusters import cluster_rhythms
from weekpulse.sources.database import Database
from weekpulse.sources.tables import (
    actor_reviews,
    event_types,
    read_hourly_counts,
    silver,
)


def automation_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each account's probability of being an undeclared bot, trained on manual labels."""
    return score_automation(silver(spark, data_dir), actor_reviews(spark, data_dir))[0]


def actor_return_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each user's probability of returning within two weeks, with the actual outcome."""
    return score_returns(silver(spark, data_dir))[0]


def actor_rhythm_clusters(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Cluster accounts by hourly activity and write the cluster profiles to ``table``."""
    return cluster_rhythms(silver(spark, data_dir), table)


def hourly_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual hourly counts per event type and bot flag for a holdout week."""
    return forecast.backtest(silver(spark, data_dir), event_types(spark, data_dir))


def late_event_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's observed event count and its expected total including late arrivals."""
    return nowcast.late_event_nowcast(silver(spark, data_dir))


def calendar_effects_model(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Estimate each event type's weekend factor, annual growth and seasonal amplitude."""
    return calendar_effects(read_hourly_counts(spark, data_dir, database))


def repo_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unseen repositories per user, holding out the last two weeks."""
    return recommendations.backtest(silver(spark, data_dir)).recommendations


def actor_time_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each user's UTC offset, with supporting statistics."""
    return time_zones.infer_offsets(silver(spark, data_dir))


def local_weekend_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekday and weekend averages in both UTC and each user's inferred local time."""
    return time_zones.local_weekpart_average(
        silver(spark, data_dir), event_types(spark, data_dir)
    )


def activity_level_shifts(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Detect each event type's periods of stable volume and the level shifts between them."""
    return detect_level_periods(
        silver(spark, data_dir), read_hourly_counts(spark, data_dir, database)
    )
