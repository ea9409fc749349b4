"""Brute-force reference graph algorithms over a set of ``(actor, repository)`` edges."""

from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import permutations

Links = set[tuple[int, str]]


def neighbours(links: Links) -> dict[int | str, set]:
    """Build an adjacency map. Actor nodes are integers and repository nodes are strings."""
    adjacency = defaultdict(set)
    for actor, repo in links:
        adjacency[actor].add(repo)
        adjacency[repo].add(actor)
    return adjacency


def distinct_repos(links: Links) -> list[str]:
    return sorted({repo for _, repo in links})


def influence_rank(links: Links, n_iterations: int = 20) -> list[tuple]:
    adjacency = neighbours(links)
    scores = dict.fromkeys(adjacency, 1 / len(adjacency))
    for _ in range(n_iterations):
        scores = {
            node: 0.15 / len(adjacency)
            + 0.85 * sum(scores[n] / len(adjacency[n]) for n in adjacency[node])
            for node in adjacency
        }
    return [
        (repo, len(adjacency[repo]), scores[repo]) for repo in distinct_repos(links)
    ]


def communities(links: Links, n_iterations: int = 10) -> list[tuple]:
    adjacency = neighbours(links)
    repos = distinct_repos(links)
    labels = {repo: repo for repo in repos}
    for _ in range(n_iterations):
        for nodes in ({actor for actor, _ in links}, repos):
            labels |= {
                node: _most_frequent(labels[n] for n in adjacency[node])
                for node in nodes
            }
    sizes = Counter(labels[repo] for repo in repos)
    return [(repo, labels[repo], sizes[labels[repo]]) for repo in repos]


def components(links: Links) -> list[tuple]:
    adjacency, component_by_repo = neighbours(links), {}
    for repo in distinct_repos(links):
        if repo not in component_by_repo:
            members, frontier = set(), {repo}
            while frontier:
                members |= frontier
                frontier = {n for node in frontier for n in adjacency[node]} - members
            repos = [node for node in members if isinstance(node, str)]
            component_by_repo |= dict.fromkeys(
                repos, (repo, len(repos), len(members) - len(repos))
            )
    return [(repo, *component) for repo, component in component_by_repo.items()]


def core(links: Links) -> list[tuple]:
    full_adjacency = neighbours(links)
    previous_links = None
    while links != previous_links:
        adjacency, previous_links = neighbours(links), links
        links = {
            link for link in links if all(len(adjacency[node]) >= 3 for node in link)
        }
    return [
        (repo, len(full_adjacency[repo]), len(adjacency[repo]))
        for repo in distinct_repos(links)
    ]


def related_repos(links: Links, k: int = 5, min_shared: int = 3) -> list[tuple]:
    ranked_pairs = sorted(_overlaps(links, 1), key=lambda pair: (-pair[3], pair[1]))
    rank, rows = Counter(), []
    for repo, other_repo, n_shared, jaccard in ranked_pairs:
        if n_shared >= min_shared and rank[repo] < k:
            rank[repo] += 1
            rows.append((repo, rank[repo], other_repo, n_shared, jaccard))
    return rows


def similar_repos(links: Links) -> list[tuple]:
    return [
        pair for pair in _overlaps(links, 5) if pair[0] < pair[1] and pair[3] >= 0.5
    ]


def _overlaps(links: Links, min_actors: int) -> list[tuple]:
    adjacency = neighbours(links)
    repos = [
        repo for repo in distinct_repos(links) if len(adjacency[repo]) >= min_actors
    ]
    shared_counts = (
        (a, b, len(adjacency[a] & adjacency[b])) for a, b in permutations(repos, 2)
    )
    return [
        (a, b, n, n / len(adjacency[a] | adjacency[b]))
        for a, b, n in shared_counts
        if n
    ]


def _most_frequent(labels: Iterable[str]) -> str:
    counts = Counter(labels)
    return min(counts, key=lambda label: (-counts[label], label))
