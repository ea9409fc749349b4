"""Predict user retention."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekpulse.functions.aggregates import sum_if
from weekpulse.models.scoring import area_under_roc, fit_probability
from weekpulse.operators.events import filter_human_events
from weekpulse.workspace import checkpoint

log = logging.getLogger(__name__)


def score_returns(
    silver: DataFrame, horizon_days: int = 14
) -> tuple[DataFrame, float | None]:
    """Return each user's probability of activity in the outcome period, and the holdout AUC.

    The period covers the ``horizon_days`` before the latest day, since that day may be incomplete.
    It is held out: the model is trained on features and labels from one horizon earlier.
    """
    events = filter_human_events(silver)
    last_day = F.lit(events.agg(F.max("date")).first()[0]).cast("date")
    snapshots = checkpoint(_build_snapshots(events, last_day, horizon_days))

    idle_days = F.col("idle_days")
    n_days = F.col("n_days")
    missed_visits = (
        (idle_days - 1) * n_days / (F.col("known_days") - idle_days + horizon_days)
    )
    features = [
        F.log(idle_days),
        F.log(n_days),
        F.log("n_events"),
        F.log1p("n_recent_days"),
        F.log1p(missed_visits),
        n_days / F.col("known_days"),
    ]
    training = snapshots.filter(F.col("horizons_back") == 2)
    score = fit_probability(
        training, features, "returned", F.exp(-idle_days / horizon_days)
    )
    scored = snapshots.filter(F.col("horizons_back") == 1).select(
        "actor_id", "n_events", "returned", score.alias("score")
    )
    auc = area_under_roc(scored, "returned")
    log.info("return model: AUC %s on the outcome period", auc)
    return scored, auc


def _build_snapshots(
    events: DataFrame, last_day: Column, horizon_days: int
) -> DataFrame:
    """Build each user's features and ``returned`` label as of one and two horizons ago."""
    age = F.col("age")
    is_before_cutoff = age > 0
    return (
        events.groupBy("actor_id", "date")
        .count()
        .withColumn("horizons_back", F.explode(F.lit([1, 2])))
        .withColumn(
            "age", F.datediff(last_day, "date") - F.col("horizons_back") * horizon_days
        )
        .groupBy("actor_id", "horizons_back")
        .agg(
            sum_if(is_before_cutoff, "count").alias("n_events"),
            F.count_if(is_before_cutoff).alias("n_days"),
            F.count_if(age.between(1, horizon_days)).alias("n_recent_days"),
            F.min(F.when(is_before_cutoff, age)).alias("idle_days"),
            F.max(age).alias("known_days"),
            F.bool_or(age.between(1 - horizon_days, 0)).alias("returned"),
        )
        .filter(F.col("n_days") > 0)
    )
