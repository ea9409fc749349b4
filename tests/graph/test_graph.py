from collections import Counter
from random import Random

import pytest

from tests.graph import brute_force
from tests.support import assert_same_rows, event, collect_sorted_rows, silver_rows
from weekpulse.graph import neighbours, peeling, propagation, similarity, structure
from weekpulse.graph.network import Network, join_in_blocks
from weekpulse.workspace import revolving_table

LINKS_SQL = """
    SELECT DISTINCT actor_id, repo_name FROM silver_events
    WHERE NOT is_bot AND actor_id IS NOT NULL AND repo_name IS NOT NULL
"""
CODE_LINKS_SQL = LINKS_SQL + "AND event_type IN ('PushEvent', 'PullRequestEvent')"


def make_network(spark, links: brute_force.Links) -> Network:
    events = [
        event(None, actor_id=actor, repo_name=repo) for actor, repo in sorted(links)
    ]
    return Network.of(silver_rows(spark, events))


@pytest.fixture(scope="module")
def hub_links() -> brute_force.Links:
    """Build a skewed graph: teams, mirrors, hub actors of varying degree and one hub repository."""
    rng = Random(1)
    repos = [f"team/{number}" for number in range(120)]
    links = {(actor, "all/famous") for actor in range(150)}
    for actor in range(150):
        team_repos = repos[actor % 20 * 6 :][:6]
        links |= {(actor, repo) for repo in rng.sample(team_repos, rng.randint(1, 6))}
    for hub, degree in enumerate([120, 120, 110, 70, 40, 40, 25, 12], 1000):
        links |= {(hub, repo) for repo in rng.sample(repos, degree)}
    return links | {
        (actor, f"mirror/{n}") for actor in range(2000, 2006) for n in range(12)
    }


@pytest.fixture(scope="module")
def hubs(spark, hub_links) -> Network:
    return make_network(spark, hub_links)


def test_sharding_hubs_does_not_change_results(hubs, hub_links):
    scores = propagation.influence_rank(hubs, n_iterations=3, links_per_shard=10)
    assert_same_rows(
        collect_sorted_rows(scores), brute_force.influence_rank(hub_links, 3)
    )
    labels = propagation.communities(hubs, n_iterations=1, links_per_shard=10)
    assert_same_rows(collect_sorted_rows(labels), brute_force.communities(hub_links, 1))


@pytest.mark.parametrize(
    ("max_direct_degree", "min_shared"), [(4, 3), (16, 1), (128, 3)]
)
def test_related_repos_are_exact_for_any_hub_threshold(
    hubs, hub_links, max_direct_degree, min_shared
):
    actual = neighbours.related_repos(hubs, 5, min_shared, max_direct_degree)
    assert_same_rows(
        collect_sorted_rows(actual), brute_force.related_repos(hub_links, 5, min_shared)
    )


def test_similar_repos_match_brute_force_with_hubs_and_mirrors(hubs, hub_links):
    assert_same_rows(
        collect_sorted_rows(similarity.similar_repos(hubs)),
        brute_force.similar_repos(hub_links),
    )


@pytest.fixture
def joined_rows(monkeypatch) -> list[int]:
    """Record the output row count of each join that generates repository pairs."""
    row_counts = []

    def join_spy(*args):
        joined = join_in_blocks(*args)
        row_counts.append(joined.count())
        return joined

    monkeypatch.setattr(neighbours, "join_in_blocks", join_spy)
    monkeypatch.setattr(similarity, "join_in_blocks", join_spy)
    return row_counts


def test_unrelated_hubs_do_not_cause_join_explosion(spark, joined_rows):
    links = {
        (hub, f"r/{n}")
        for hub in range(40)
        for n in Random(hub).sample(range(1500), 300)
    }
    network = make_network(spark, links)
    n_candidates = neighbours.candidate_pairs(
        network, 5, 3, neighbours.MAX_DIRECT_DEGREE
    ).count()
    assert sum(joined_rows) + n_candidates < 10 * len(links)
    assert_same_rows(
        collect_sorted_rows(neighbours.related_repos(network)),
        brute_force.related_repos(links, 5, 3),
    )


def test_single_shared_actor_does_not_generate_candidate_pair(spark, joined_rows):
    links = {
        (actor, f"r/{n}")
        for n in range(1000)
        for actor in Random(n).sample(range(200), 6)
    }
    actual = similarity.similar_repos(make_network(spark, links))
    assert_same_rows(collect_sorted_rows(actual), brute_force.similar_repos(links))
    assert sum(joined_rows) < 3 * len(links)


def test_finds_similar_pairs_at_jaccard_threshold_across_set_sizes(spark):
    links = set()
    for size in range(5, 70):
        actors = range(1000 * size, 1000 * size + 2 * size)
        subsets = {
            "all": actors,
            "half": actors[:size],
            "shifted": actors[size // 3 :][:size],
        }
        links |= {
            (actor, f"{size}/{name}")
            for name, subset in subsets.items()
            for actor in subset
        }
    actual = similarity.similar_repos(make_network(spark, links))
    assert_same_rows(collect_sorted_rows(actual), brute_force.similar_repos(links))


def test_connected_components_merge_long_chains_across_tasks(spark):
    links = {
        (n, f"chain/{n + step}") for n in range(3000) for step in (0, 1) if n != 250
    }
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    actual = structure.components(make_network(session, links))
    assert_same_rows(collect_sorted_rows(actual), brute_force.components(links))


def test_peeling_converges_to_k_core(spark):
    core_links = {(actor, f"core/{n}") for actor in range(-3, 0) for n in range(3)}
    chain_links = {(n, f"band/{n + step}") for n in range(8) for step in range(3)}
    actual = structure.core(
        make_network(spark, core_links | chain_links | {(0, "core/0")})
    )
    assert collect_sorted_rows(actual) == [
        ("core/0", 4, 3),
        ("core/1", 3, 3),
        ("core/2", 3, 3),
    ]


@pytest.mark.parametrize(
    ("length", "n_tasks", "max_pending", "n_rewrites"),
    [(2000, 1, 10_000, 1), (6, 4, 10_000, 1), (2000, 1, 100, 2)],
)
def test_peeling_chain_does_not_rewrite_table_per_layer(
    spark, monkeypatch, length, n_tasks, max_pending, n_rewrites
):
    write_counts = Counter()

    def revolving_table_spy(session, name):
        checkpoint = revolving_table(session, name)
        return lambda df: write_counts.update([name]) or checkpoint(
            df.repartition(n_tasks)
        )

    monkeypatch.setattr(peeling, "revolving_table", revolving_table_spy)
    core_links = [(actor, repo) for actor in range(-3, 0) for repo in range(-3, 0)]
    chain_links = [(n, n + step) for n in range(length) for step in range(3)]
    links = spark.createDataFrame(
        [*core_links, *chain_links, (0, -1)], "actor long, repo long"
    )
    assert collect_sorted_rows(peeling.core_links(links, 3, max_pending)) == core_links
    assert write_counts["core-links"] == n_rewrites
