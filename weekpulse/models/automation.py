"""Score how likely accounts are to be automated when their login does not mark them as bots."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekpulse.functions import utc
from weekpulse.functions.aggregates import sum_if
from weekpulse.functions.cycles import mean_resultant_length
from weekpulse.models.scoring import area_under_roc, fit_probability
from weekpulse.operators.event_types import PUSH, STAR
from weekpulse.operators.events import filter_human_events
from weekpulse.workspace import checkpoint

log = logging.getLogger(__name__)

HOLDOUT_MODULUS = 4


def build_behaviour_features(silver: DataFrame) -> DataFrame:
    """Build per-account features: volume, burstiness, periodicity, weekend share and event mix."""
    seconds = F.col("minute") * 60
    n_events = F.sum("n_events")
    is_weekend = utc.is_weekend(utc.utc_date(F.timestamp_seconds(seconds)))
    return (
        filter_human_events(silver)
        .groupBy("actor_id", utc.period_number("created_at", 60).alias("minute"))
        .agg(
            F.count("*").alias("n_events"),
            F.count_if(F.col("event_type") == PUSH).alias("n_pushes"),
            F.count_if(F.col("event_type") == STAR).alias("n_stars"),
        )
        .groupBy("actor_id")
        .agg(
            F.log(n_events).alias("log_events"),
            (1 - F.count("*") / n_events).alias("same_minute_share"),
            mean_resultant_length(seconds, utc.DAY_S).alias("time_of_day_focus"),
            mean_resultant_length(seconds, utc.HOUR_S).alias("minute_of_hour_focus"),
            (sum_if(is_weekend, "n_events") / n_events).alias("weekend_share"),
            (F.sum("n_pushes") / n_events).alias("push_share"),
            (F.sum("n_stars") / n_events).alias("star_share"),
        )
    )


def score_automation(
    silver: DataFrame, reviews: DataFrame
) -> tuple[DataFrame, float | None]:
    """Return each account's probability of being automated, and the model's holdout AUC.

    An account is labelled automated if any review marks it so. Labelled accounts whose id is
    divisible by four form the holdout set, and the rest form the training set.
    """
    features = build_behaviour_features(silver)
    labels = reviews.groupBy("actor_id").agg(F.bool_or("automated").alias("label"))
    split = (
        F.when(F.col("label").isNull(), "unlabelled")
        .when(F.col("actor_id") % HOLDOUT_MODULUS == 0, "test")
        .otherwise("train")
    )
    accounts = checkpoint(
        features.join(labels, "actor_id", "left").withColumn("split", split)
    )

    feature_cols = [F.col(name) for name in features.columns if name != "actor_id"]
    training = accounts.filter(F.col("split") == "train")
    score = fit_probability(training, feature_cols, "label", fallback=F.lit(0.5))
    scored = accounts.select("actor_id", "label", "split", score.alias("score"))
    auc = area_under_roc(scored.filter(F.col("split") == "test"), "label")
    log.info("automation model: AUC %s on the held-out accounts", auc)
    return scored, auc
