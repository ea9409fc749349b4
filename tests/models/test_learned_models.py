"""Tests for the ML models: performance on held-out data and absence of data leakage."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    event,
    collect_sorted_rows,
    silver_rows,
    sql_rows,
)
from weekpulse.models import forecast, queries, recommendations
from weekpulse.models.automation import score_automation
from weekpulse.models.returning import score_returns
from weekpulse.sources import tables

HUMAN_EVENTS_SQL = """(
    SELECT *, max(created_at::DATE) OVER () - created_at::DATE AS age FROM silver_events
    WHERE created_at IS NOT NULL AND actor_id IS NOT NULL AND NOT is_bot
)"""


def reference_auc(labelled_scores: list[tuple[bool, float]]) -> float:
    positive_scores = np.array([score for label, score in labelled_scores if label])
    negative_scores = np.array([score for label, score in labelled_scores if not label])
    return float(np.mean(np.sign(positive_scores[:, None] - negative_scores)) + 1) / 2


def test_detects_automation_in_held_out_accounts(spark, folders):
    silver_df = tables.silver(spark, folders["sf0.1"])
    scored_df, auc = score_automation(
        silver_df, tables.actor_reviews(spark, folders["sf0.1"])
    )
    held_out = collect_sorted_rows(scored_df.where("split = 'test'"), "label", "score")
    assert auc == pytest.approx(reference_auc(held_out), abs=0.002)
    assert auc >= 0.8


def test_held_out_labels_do_not_leak_into_scores(spark, folders):
    silver_df = tables.silver(spark, folders["sf0.01"])
    reviews_df = tables.actor_reviews(spark, folders["sf0.01"])
    flipped_df = reviews_df.withColumn(
        "automated", F.col("automated") != (F.col("actor_id") % 4 == 0)
    )
    scored_dfs = [
        score_automation(silver_df, labels_df)[0]
        for labels_df in (reviews_df, flipped_df)
    ]
    assert_same_rows(
        *(collect_sorted_rows(df, "actor_id", "score") for df in scored_dfs)
    )


def test_scores_every_account_despite_sparse_labels(spark, folders):
    scored_df = queries.automation_classifier(spark, folders["awkward"])
    expected_actors = sql_rows(
        folders["awkward"], f"SELECT DISTINCT actor_id FROM {HUMAN_EVENTS_SQL}"
    )
    assert (
        collect_sorted_rows(scored_df.where("score BETWEEN 0 AND 1"), "actor_id")
        == expected_actors
    )
    assert collect_sorted_rows(
        scored_df.where("split != 'unlabelled'").drop("score")
    ) == [
        (2, True, "train"),
        (4, False, "test"),
        (5, True, "train"),
    ]


@pytest.mark.parametrize("data", ["sf0.01", "sf0.1", "awkward"])
def test_predicts_returns_for_all_actors_active_before_outcome_period(
    spark, folders, data
):
    expected_sql = f"""
        SELECT actor_id, count(*) FILTER (age > 14) AS n, bool_or(age BETWEEN 1 AND 14)
        FROM {HUMAN_EVENTS_SQL} GROUP BY ALL HAVING n > 0
    """
    scored_df, auc = score_returns(tables.silver(spark, folders[data]))
    valid_df = scored_df.where("score BETWEEN 0 AND 1")
    assert collect_sorted_rows(valid_df.drop("score")) == sql_rows(
        folders[data], expected_sql
    )
    if data != "awkward":
        assert auc >= 0.72


def test_outcome_period_does_not_leak_into_return_scores(spark, folders):
    silver_df = tables.silver(spark, folders["sf0.01"])
    without_outcomes_df = silver_df.where(
        "date NOT BETWEEN '2025-01-01' AND '2025-01-14'"
    )
    scored_dfs = [
        score_returns(events_df)[0] for events_df in (silver_df, without_outcomes_df)
    ]
    assert_same_rows(
        *(collect_sorted_rows(df, "actor_id", "score") for df in scored_dfs)
    )


@pytest.mark.parametrize("data", ["sf0.01", "awkward"])
def test_clusters_explain_activity_profile_variance(spark, folders, tmp_path, data):
    bucket_counts_sql = """
        SELECT actor_id, hour(created_at) + if(isodow(created_at) > 5, 24, 0), count(*)
        FROM silver_events WHERE created_at IS NOT NULL AND actor_id IS NOT NULL GROUP BY ALL
    """
    counts = defaultdict(lambda: np.zeros(48))
    for actor, hour_bucket, n_events in sql_rows(folders[data], bucket_counts_sql):
        counts[actor][hour_bucket] = n_events
    clusters_path = str(tmp_path / "clusters")
    assignments = queries.actor_rhythm_clusters(
        spark, folders[data], clusters_path
    ).toPandas()

    assert set(assignments.actor_id) == {
        actor for actor in counts if counts[actor].sum() >= 20
    }
    profiles = np.array(
        [counts[actor] / counts[actor].sum() for actor in assignments.actor_id]
    )
    for cluster, n_actors, centroid in collect_sorted_rows(
        spark.read.parquet(clusters_path)
    ):
        member_mask = (assignments.cluster == cluster).to_numpy()
        distances = np.linalg.norm(
            profiles[member_mask] - profiles[member_mask].mean(axis=0), axis=1
        )
        assert cluster in range(6) and n_actors == member_mask.sum()
        assert centroid == pytest.approx(profiles[member_mask].mean(axis=0))
        assert assignments.distance[member_mask].to_numpy() == pytest.approx(distances)
    assert (assignments.distance**2).sum() <= 0.8 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize("data", ["sf0.01", "sf0.1"])
def test_forecast_beats_seasonal_naive_and_mean_baselines(spark, folders, data):
    hourly_counts_sql = """
        SELECT event_type, is_bot, epoch(date_trunc('hour', created_at))::BIGINT // 3600, count(*)
        FROM silver_events JOIN dim_event_type USING (event_type)
        WHERE created_at IS NOT NULL GROUP BY ALL
    """
    counts = Counter(
        {row[:3]: row[3] for row in sql_rows(folders[data], hourly_counts_sql)}
    )
    forecast_rows = collect_sorted_rows(
        queries.hourly_volume_forecast(spark, folders[data])
    )
    keys = [
        (event_type, is_bot, hour.timestamp() // 3600)
        for event_type, is_bot, hour, *_ in forecast_rows
    ]
    actual, predicted = np.array([row[3:] for row in forecast_rows]).T
    assert list(actual) == [counts[key] for key in keys] and predicted.min() >= 0

    def sum_squared_errors(predictions) -> float:
        return ((actual - predictions) ** 2).sum()

    assert sum_squared_errors(predicted) <= 0.8 * sum_squared_errors(
        [counts[*key[:2], key[2] - 168] for key in keys]
    )
    if data == "sf0.1":
        start = min(key[2] for key in counts)
        end = min(key[2] for key in keys)
        train_counts = Counter(key[:2] for key in counts.elements() if key[2] < end)
        assert sum_squared_errors(predicted) <= 0.8 * sum_squared_errors(
            [train_counts[key[:2]] / (end - start) for key in keys]
        )


def test_held_out_week_does_not_leak_into_forecast(spark, folders):
    silver_df = tables.silver(spark, folders["sf0.001"])
    event_types_df = tables.event_types(spark, folders["sf0.001"])
    doubled_df = silver_df.union(silver_df.where("date >= '2025-01-08'"))
    forecast_dfs = [
        forecast.backtest(events_df, event_types_df)
        for events_df in (silver_df, doubled_df)
    ]
    assert_same_rows(*(collect_sorted_rows(df.drop("actual")) for df in forecast_dfs))


def test_recommendations_beat_popularity_baseline_on_last_two_weeks(spark, folders):
    interactions_sql = f"SELECT DISTINCT actor_id, repo_name, age > 14 FROM {HUMAN_EVENTS_SQL} WHERE repo_name NOTNULL"
    train_repos = defaultdict(set)
    test_repos = defaultdict(set)
    for actor, repo, is_train in sql_rows(folders["sf0.01"], interactions_sql):
        (train_repos if is_train else test_repos)[actor].add(repo)
    popularity = Counter(repo for repos in train_repos.values() for repo in repos)
    ranked_repos = sorted(popularity, key=lambda repo: (-popularity[repo], repo))

    result = recommendations.backtest(tables.silver(spark, folders["sf0.01"]))
    model_recs = defaultdict(list)
    for actor, rank, repo in collect_sorted_rows(result.recommendations):
        model_recs[actor].append(repo)
        assert (
            rank == len(model_recs[actor])
            and repo in popularity
            and repo not in train_repos[actor]
        )
    assert {
        actor: len(set(model_recs[actor])) for actor in model_recs
    } == dict.fromkeys(train_repos, 10)

    baseline_recs = {
        actor: [r for r in ranked_repos if r not in train_repos[actor]][:10]
        for actor in train_repos
    }
    for recs, n_hit in (
        (model_recs, result.n_hit),
        (baseline_recs, result.n_baseline_hit),
    ):
        assert n_hit == sum(
            not test_repos[actor].isdisjoint(recs[actor]) for actor in recs
        )
    assert result.n_hit >= 1.2 * result.n_baseline_hit


def test_recommends_all_unseen_repos_when_candidates_are_few(spark):
    history = [(1, "a"), (1, "b"), (1, "c"), (2, "a"), (3, "c")]
    events = [
        event("2025-01-01", actor_id=actor, repo_name=repo) for actor, repo in history
    ]
    events += [event("2025-01-20", actor_id=4, repo_name="new")]
    recs_df = recommendations.backtest(silver_rows(spark, events)).recommendations
    assert collect_sorted_rows(recs_df, "actor_id", "repo_name") == [
        (2, "b"),
        (2, "c"),
        (3, "a"),
        (3, "b"),
    ]
