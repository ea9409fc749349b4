"""K-core computation by iteratively peeling low-degree nodes.

Each link stores its endpoint degrees, so a task can cascade removals through its own links.
Peeled links are tracked in a separate table and filtered out of the stored links on read.
The stored links are rewritten only when that table grows large.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekpulse.graph.network import ACTOR, REPO
from weekpulse.workspace import checkpoint, revolving_table, register_pickle_by_value

register_pickle_by_value(__name__)

MAX_PENDING_LINKS = 500_000

# At the default Arrow batch size, a task holds a million links in memory at a time.
_BATCHES_AT_ONCE = 100
_DEGREE = {ACTOR: "actor_degree", REPO: "repo_degree"}


def core_links(
    links: DataFrame, min_links: int, max_pending: int = MAX_PENDING_LINKS
) -> DataFrame:
    """Return the links in the k-core, broadcasting at most ``max_pending`` peeled links at once."""
    save_snapshot = revolving_table(links.sparkSession, "core-links")
    save_peeled = revolving_table(links.sparkSession, "peeled-links")
    peel = partial(_peel, min_links)
    remaining = snapshot = save_snapshot(_with_degrees(links))
    peeled, n_peeled = links.limit(0), 0
    while True:
        peeled = save_peeled(peeled.union(remaining.mapInArrow(peel, links.schema)))
        prev_n_peeled, n_peeled = n_peeled, peeled.count()
        if n_peeled == prev_n_peeled:
            return remaining.select(ACTOR, REPO)
        if n_peeled <= max_pending:
            remaining = _remove_peeled_links(snapshot, peeled)
        else:
            remaining = snapshot = save_snapshot(
                _with_degrees(snapshot.join(peeled, [ACTOR, REPO], "left_anti"))
            )
            peeled, n_peeled = links.limit(0), 0


def _with_degrees(links: DataFrame) -> DataFrame:
    links_with_degrees = links.select(ACTOR, REPO)
    for node_col, degree_col in _DEGREE.items():
        degrees = checkpoint(
            links.groupBy(node_col).agg(F.count("*").alias(degree_col))
        )
        links_with_degrees = links_with_degrees.join(degrees, node_col)
    return links_with_degrees


def _remove_peeled_links(snapshot: DataFrame, peeled: DataFrame) -> DataFrame:
    remaining = snapshot.join(F.broadcast(peeled), [ACTOR, REPO], "left_anti")
    for node_col, degree_col in _DEGREE.items():
        remaining = (
            remaining.join(
                F.broadcast(peeled.groupBy(node_col).count()), node_col, "left"
            )
            .withColumn(degree_col, F.col(degree_col) - F.zeroifnull("count"))
            .drop("count")
        )
    return remaining


def _peel(
    min_links: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the links to remove, decrementing degrees to cascade removals within each chunk."""
    while chunk := list(islice(batches, _BATCHES_AT_ONCE)):
        links = pa.concat_batches(chunk)
        actors, repos = (
            np.unique_inverse(links[node_col].to_numpy())[1] for node_col in _DEGREE
        )
        endpoints = np.column_stack([2 * actors, 2 * repos + 1])
        degrees = np.full(2 * len(links), min_links)
        degrees[endpoints] = np.column_stack(
            [links[name].to_numpy() for name in _DEGREE.values()]
        )
        sort_order = endpoints.ravel().argsort()
        links_by_node = pa.ListArray.from_arrays(
            endpoints.ravel()[sort_order].searchsorted(np.arange(len(degrees) + 1)),
            sort_order // 2,
        )

        is_removed = np.zeros(len(links), bool)
        frontier = (degrees < min_links).nonzero()[0]
        while len(frontier):
            to_remove = np.unique(links_by_node.take(frontier).flatten())
            to_remove = to_remove[~is_removed[to_remove]]
            is_removed[to_remove] = True
            affected_nodes, decrements = np.unique_counts(endpoints[to_remove])
            degrees[affected_nodes] -= decrements
            new_degrees = degrees[affected_nodes]
            frontier = affected_nodes[
                (new_degrees < min_links) & (new_degrees + decrements >= min_links)
            ]
        yield links.select([ACTOR, REPO]).filter(is_removed)
