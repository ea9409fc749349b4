"""Check the physical plan properties that queries need to scale to large inputs."""

import re

import pytest

from tests.support import get_query_plan
from weekpulse.catalog import named_queries

QUERIES = named_queries()


@pytest.fixture(scope="module")
def plan(spark, folders):
    """Return a function that explains a named query with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return lambda name: get_query_plan(QUERIES[name](session, folders["sf0.001"]))


def count_plan_nodes(plan_text: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan_text, re.MULTILINE))


def test_hourly_counts_prune_columns_and_preaggregate_before_single_shuffle(plan):
    plan_text = plan("hourly_event_counts")
    assert "struct<created_at:timestamp,event_type:string,is_bot:boolean>" in plan_text
    assert "partial_count" in plan_text and count_plan_nodes(plan_text, "Exchange") == 1


@pytest.mark.parametrize(
    "name", ["flatten_events", "event_lateness", "stage_row_counts"]
)
def test_json_is_parsed_once_without_python_udfs(plan, name):
    plan_text = plan(name)
    assert plan_text.count("from_json(") == 1 and "Python" not in plan_text


def test_event_enrichment_does_not_shuffle(plan):
    assert count_plan_nodes(plan("enriched_events"), "Exchange") == 0


@pytest.mark.parametrize("name", ["dedup_events", "actor_sessions"])
def test_query_uses_single_shuffle(plan, name):
    assert count_plan_nodes(plan(name), "Exchange") == 1


@pytest.mark.parametrize("name", ["top_repos_daily", "trending_repos"])
def test_rankings_apply_window_group_limit_before_shuffle(plan, name):
    assert count_plan_nodes(plan(name), "WindowGroupLimit") == 2


@pytest.mark.parametrize(
    "name",
    [
        name
        for name, query in QUERIES.items()
        if not re.search("graph|models", query.__module__)
    ],
)
def test_no_cartesian_or_nested_loop_joins(plan, name):
    assert not re.search("CartesianProduct|NestedLoop", plan(name))
