"""Check that hot keys are spread across tasks, using task metrics from Spark's event log."""

import json
from collections import defaultdict
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tests.support import data_folder, local_session
from weekpulse.catalog import named_queries
from weekpulse.sources import tables

KEYED_QUERIES = [
    "active_actors",
    "activity_rollup",
    "actor_sessions",
    "approx_gap_quantiles",
    "bot_response_lag",
    "dedup_events",
    "login_history",
    "owner_activity",
    "top_repos_daily",
]
# These queries rely on adaptive query execution (AQE) to handle skewed join keys.
JOIN_QUERIES = ["collaboration_core", "headline_sensitivity", "related_repos"]
CONTROL = "window_by_account"

# Simulate large-scale execution on small tables: disable automatic broadcast joins and partition
# coalescing, and split files and skewed partitions.
LARGE_SCALE_CONF = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.files.maxRecordsPerFile": "2000",
    "spark.sql.files.minPartitionNum": "32",
    "spark.eventLog.enabled": "true",
    "spark.eventLog.compress": "false",
    "spark.eventLog.rolling.enabled": "false",
}


def window_by_account(spark: SparkSession, folder: str) -> DataFrame:
    actor_window = Window.partitionBy("actor_id").orderBy("created_at")
    return tables.silver(spark, folder).select(F.row_number().over(actor_window))


def write_skewed_tables(spark: SparkSession, folder: str) -> int:
    """Write tables where one event ID, one actor and one repo each have a third of the events."""
    source_dir = data_folder("sf0.1")
    hot_keys = {"id": "7", "actor_id": 7, "repo_name": "hot/repo"}
    skewed_df = tables.silver(spark, source_dir).withColumns(
        {
            name: F.when(F.hash("id", F.lit(name)) % 3 == 0, value).otherwise(
                F.col(name)
            )
            for name, value in hot_keys.items()
        }
    )
    skewed_df.repartition(16).write.parquet(tables.table_path(folder, "silver_events"))
    tables.event_types(spark, source_dir).write.parquet(
        tables.table_path(folder, "dim_event_type")
    )
    tables.actor_reviews(spark, source_dir).write.parquet(
        tables.table_path(folder, "actor_reviews")
    )
    return skewed_df.count()


def measure(scratch: Path) -> dict[str, list[list[float]]]:
    """Return each task's shuffle records read as a fraction of all events, by query and stage."""
    (scratch / "log").mkdir()
    spark = local_session(
        scratch, LARGE_SCALE_CONF | {"spark.eventLog.dir": str(scratch / "log")}
    )
    n_events = write_skewed_tables(spark, str(scratch))
    queries = named_queries() | {CONTROL: window_by_account}
    for name in (*KEYED_QUERIES, *JOIN_QUERIES, CONTROL):
        spark.sparkContext.setJobGroup(name, name)
        queries[name](spark, str(scratch)).write.format("noop").mode("append").save()
    spark.stop()

    [event_log] = (scratch / "log").glob("local-*")
    shuffle_reads = defaultdict(lambda: defaultdict(list))
    query_name = None
    for entry in map(json.loads, event_log.read_text("utf-8").splitlines()):
        if entry["Event"] == "SparkListenerJobStart":
            query_name = entry["Properties"].get("spark.jobGroup.id")
        elif entry["Event"] == "SparkListenerTaskEnd":
            records_read = entry["Task Metrics"]["Shuffle Read Metrics"][
                "Total Records Read"
            ]
            shuffle_reads[query_name][entry["Stage ID"]].append(records_read / n_events)
    return {
        name: list(reads_by_stage.values())
        for name, reads_by_stage in shuffle_reads.items()
    }


@pytest.fixture(scope="module")
def shares(tmp_path_factory) -> dict[str, list[list[float]]]:
    # Event logging can only be enabled in a new session, which requires a separate process.
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        return pool.submit(measure, tmp_path_factory.mktemp("hot")).result()


def test_metrics_detect_skew_in_naive_window(shares):
    assert max(map(max, shares[CONTROL])) > 1 / 3


@pytest.mark.parametrize("name", KEYED_QUERIES)
def test_each_task_reads_less_than_half_of_hot_key_rows(shares, name):
    assert max(map(max, shares[name])) < 1 / 6


@pytest.mark.parametrize("name", JOIN_QUERIES)
def test_tasks_in_large_stages_read_less_than_twice_an_even_share(shares, name):
    large_stages = [stage for stage in shares[name] if sum(stage) > 1 / 20]
    assert max(max(stage) / sum(stage) for stage in large_stages) < 2 / 16
