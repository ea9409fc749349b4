"""Event sequence analyses per account or repository.

Nearly all accounts and repositories are small enough to sort in one task, but a single hot key
may hold a third of all events. To handle this skew, hot keys are split into time buckets. Each
bucket is processed independently, and the results are combined using only per-bucket summaries.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekpulse.functions import utc
from weekpulse.functions.aggregates import sum_if
from weekpulse.operators import sessions
from weekpulse.operators.event_types import PULL_REQUEST, PUSH
from weekpulse.operators.events import filter_not_null
from weekpulse.operators.skew import HOT_KEY_MIN_ROWS, split_hot_keys
from weekpulse.operators.stacking import union_by_name


def actor_sessions(silver: DataFrame, hot_rows: int = HOT_KEY_MIN_ROWS) -> DataFrame:
    """Sessionize events by account, counting events and distinct repositories per session."""
    spans = sessions.as_spans(filter_not_null(silver, "created_at", "actor_id"))
    regular_df, hot_df = split_hot_keys(spans, "actor_id", hot_rows)

    is_bot = F.bool_or("is_bot").alias("is_bot")
    hot_repo_spans = hot_df.groupBy(*sessions.SLOT_KEY, "repo_name").agg(
        *sessions.span_merge_aggregates(), is_bot
    )
    hot_slots = sessions.number_sessions(sessions.merge_spans_per_slot(hot_df))
    sessionized_hot_df = hot_repo_spans.join(
        hot_slots.select(*sessions.SLOT_KEY, "session_no"), sessions.SLOT_KEY
    )

    def aggregate_sessions(sessionized_df: DataFrame) -> DataFrame:
        return sessionized_df.groupBy("actor_id", "session_no").agg(
            *sessions.span_merge_aggregates(),
            F.count_distinct("repo_name").alias("n_repos"),
            is_bot,
            utc.part_of_week(utc.utc_date(F.min("started_at"))).alias("part_of_week"),
        )

    return union_by_name(
        aggregate_sessions(sessions.number_sessions(regular_df)),
        aggregate_sessions(sessionized_hot_df),
    )


def bot_response_lag(
    silver: DataFrame, patience_s: int = utc.HOUR_S, hot_rows: int = HOT_KEY_MIN_ROWS
) -> DataFrame:
    """Compute bot response counts and latency for human pushes and pull requests, per repository.

    Hot repositories use time buckets as wide as the response timeout ``patience_s``, so a response
    is either the next bot event in the trigger's bucket or the first one in the following bucket.
    """
    is_bot, lag = F.col("is_bot"), F.col("lag")
    events = (
        filter_not_null(silver, "created_at", "repo_name")
        .filter(is_bot | F.col("event_type").isin(PUSH, PULL_REQUEST))
        .select("repo_name", "created_at", is_bot)
    )
    regular_df, hot_df = split_hot_keys(events, "repo_name", hot_rows)
    hot_df = hot_df.withColumn("slice", utc.period_number("created_at", patience_s))
    next_bucket_first_bot = (
        hot_df.filter(is_bot)
        .groupBy("repo_name", is_bot, (F.col("slice") - 1).alias("slice"))
        .agg(F.min("created_at").alias("created_at"))
    )
    timeline = union_by_name(
        regular_df.withColumn("count", F.lit(1)),
        hot_df.groupBy(hot_df.columns).count(),
        next_bucket_first_bot,
    )
    # Sort triggers first on timestamp ties, so they only match strictly later bot events.
    lookahead_window = (
        Window.partitionBy("repo_name", "slice")
        .orderBy(F.desc("created_at"), is_bot)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    next_bot_at = F.min(F.when(is_bot, F.col("created_at"))).over(lookahead_window)
    is_answered = lag <= patience_s
    n_answered = sum_if(is_answered, "count")
    total_lag = F.sum(F.when(is_answered, lag * F.col("count")))
    return (
        timeline.withColumn("lag", utc.seconds_between("created_at", next_bot_at))
        .filter(~is_bot)
        .groupBy("repo_name")
        .agg(
            F.sum("count").alias("n_triggers"),
            n_answered.alias("n_answered"),
            F.try_divide(total_lag, n_answered).alias("avg_lag_s"),
            F.max(F.when(is_answered, lag)).alias("max_lag_s"),
        )
    )


def pauses(events: DataFrame, hot_rows: int = HOT_KEY_MIN_ROWS) -> DataFrame:
    """Compute the gaps between consecutive distinct timestamps per account and bot flag.

    Returns one row per gap, with its duration in ``pause_s`` and its end time in ``created_at``.
    """
    actor_keys = ["actor_id", "is_bot"]
    event_times = filter_not_null(events, "created_at", "actor_id").select(
        *actor_keys, "created_at"
    )
    regular_df, hot_df = split_hot_keys(event_times, "actor_id", hot_rows)
    hot_df = hot_df.withColumn("slice", utc.hour_number("created_at"))

    bucket_window = Window.partitionBy(*actor_keys, "slice").orderBy("created_at")
    in_bucket_gaps = union_by_name(regular_df, hot_df.distinct()).withColumn(
        "since", F.lag("created_at").over(bucket_window)
    )
    cross_bucket_gaps = (
        hot_df.groupBy(*actor_keys, "slice")
        .agg(F.min("created_at").alias("created_at"), F.max("created_at").alias("last"))
        .withColumn(
            "since", F.lag("last").over(Window.partitionBy(actor_keys).orderBy("slice"))
        )
    )
    return (
        union_by_name(in_bucket_gaps, cross_bucket_gaps)
        .filter(F.col("since") < F.col("created_at"))
        .select(
            *actor_keys,
            "created_at",
            utc.seconds_between("since", "created_at").alias("pause_s"),
        )
    )
