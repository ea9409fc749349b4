"""Sensitivity of the headline weekend change metric to data quality issues."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekpulse.analytics.days_off import WEEKEND, WORKDAY, working_calendar
from weekpulse.operators.dedup import dedup_events
from weekpulse.operators.events import automated_actors
from weekpulse.operators.stacking import union_with_labels
from weekpulse.reports import daily, weekly


def headline_sensitivity(
    silver_df: DataFrame, event_types_df: DataFrame, reviews_df: DataFrame
) -> DataFrame:
    """Return each category's weekend change as reported and with one issue fixed per ``variant``.

    The reports double-count redelivered events, treat undeclared bots as humans, and average over
    holidays and partially loaded days. A result that holds across all variants is robust.
    """
    baseline_df = daily.from_events(silver_df, event_types_df)
    human_events_df = silver_df.join(
        automated_actors(reviews_df), "actor_id", "left_anti"
    )
    regular_days_df = working_calendar(silver_df).filter(
        F.col("day_type").isin(WORKDAY, WEEKEND)
    )
    variants = {
        "as_reported": baseline_df,
        "without_redeliveries": daily.from_events(
            dedup_events(silver_df), event_types_df
        ),
        "without_undeclared_bots": daily.from_events(human_events_df, event_types_df),
        "ordinary_days_only": baseline_df.join(regular_days_df, "date", "left_semi"),
    }
    changes = {
        name: weekly.weekend_change(totals_df) for name, totals_df in variants.items()
    }
    return union_with_labels(changes, "variant")
