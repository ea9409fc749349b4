"""Tests for skew handling. Hot keys use a separate code path that must produce the same results."""

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, collect_sorted_rows
from weekpulse.analytics import logins, timelines
from weekpulse.operators.dedup import dedup_events
from weekpulse.operators.skew import split_hot_keys
from weekpulse.sources import tables

ANALYSES = [
    dedup_events,
    logins.login_history,
    timelines.actor_sessions,
    timelines.bot_response_lag,
    timelines.pauses,
]


def test_split_hot_keys_isolates_all_rows_of_skewed_key(spark):
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 100).alias("key")
    regular_df, hot_df = split_hot_keys(spark.range(300_000).select(key), "key")
    assert collect_sorted_rows(hot_df.groupBy("key").count()) == [(-1, 100_000)]
    assert regular_df.count() == 200_000


@pytest.mark.parametrize("hot_rows", [1, 100], ids=["all keys hot", "the largest hot"])
@pytest.mark.parametrize("analysis", ANALYSES)
def test_skew_handling_does_not_change_results(spark, folders, analysis, hot_rows):
    silver_df = tables.silver(spark, folders["awkward"])
    assert_same_rows(
        collect_sorted_rows(analysis(silver_df, hot_rows=hot_rows)),
        collect_sorted_rows(analysis(silver_df)),
    )
