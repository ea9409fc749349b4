"""Train and evaluate binary classifiers."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SCORE_BINS = 10_000


def fit_probability(
    examples: DataFrame, features: Sequence[Column], label_col: str, fallback: Column
) -> Column:
    """Fit a ridge logistic regression and return its predicted probability as a column expression.

    Return ``fallback`` if the examples do not contain both classes.
    """
    if examples.select(label_col).distinct().count() < 2:
        return fallback
    training = examples.select(
        array_to_vector(F.array(*features)).alias("features"),
        F.col(label_col).cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=0.01, tol=1e-4).fit(training)
    terms = (
        float(weight) * feature for weight, feature in zip(model.coefficients, features)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))


def area_under_roc(scored: DataFrame, label_col: str) -> float | None:
    """Compute the ROC AUC of ``score``, or return None if either class is missing.

    Scores are binned to four decimal places, and ties count as half.
    """
    n_positive = F.col("n_with")
    n_negative = F.col("n_without")
    n_negative_below = F.sum(n_negative).over(Window.orderBy("bin")) - n_negative / 2
    return (
        scored.groupBy(F.floor(F.col("score") * _SCORE_BINS).alias("bin"))
        .agg(
            F.count_if(label_col).alias("n_with"),
            F.count_if(~F.col(label_col)).alias("n_without"),
        )
        .withColumn("wins", n_positive * n_negative_below)
        .agg(
            F.try_divide(
                F.try_divide(F.sum("wins"), F.sum(n_positive)), F.sum(n_negative)
            )
        )
        .first()[0]
    )
