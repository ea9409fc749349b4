"""The bipartite actor-repository graph and helpers for message passing over its links."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekpulse.operators.events import filter_not_null, without_bots
from weekpulse.workspace import cached, save_table

ACTOR = "actor"
REPO = "repo"

MIN_LINKS_PER_SHARD = 50_000
MAX_HUBS = 100_000

_REPOS_PER_BLOCK = 256


@dataclass(frozen=True)
class Network:
    """A bipartite graph stored as two tables in the shared directory.

    ``links`` has one row per ``actor`` and ``repo``. ``repos`` maps each ``repo`` to its
    ``repo_name`` and ``n_actors``. Repository IDs are assigned in name order, so sorting by ID
    is equivalent to sorting by name.
    """

    links: DataFrame
    repos: DataFrame

    @classmethod
    def of(cls, events: DataFrame) -> "Network":
        """Build a graph linking each non-bot actor to every repository they have an event in."""
        human_events = without_bots(filter_not_null(events, "actor_id", "repo_name"))
        with cached(
            human_events.select(F.col("actor_id").alias(ACTOR), "repo_name").distinct()
        ) as pairs:
            repos = save_table(
                pairs.groupBy("repo_name")
                .agg(F.count("*").alias("n_actors"))
                .orderBy("repo_name")
                .withColumn(REPO, F.monotonically_increasing_id()),
                "repos",
            )
            links = save_table(
                pairs.join(repos, "repo_name").select(ACTOR, REPO), "links"
            )
        return cls(links, repos)

    def name_of(self, df: DataFrame, id_col: str, name_col: str) -> DataFrame:
        """Look up the repository name for ``id_col`` and add it as ``name_col``."""
        names = self.repos.select(
            F.col(REPO).alias(id_col), F.col("repo_name").alias(name_col)
        )
        return df.join(names, id_col)


def repartition_without_coalescing(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by key with an explicit count so that AQE does not coalesce small partitions."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def join_in_blocks(
    repos: DataFrame, other_repos: DataFrame, join_key: str, count_col: str
) -> DataFrame:
    """Run a salted join. ``count_col``, present on both sides, bounds the ``repos`` rows per key.

    The output is far larger than the input, which Spark cannot estimate. The join is therefore
    spread explicitly across all partitions, with the repositories of a hot key hashed into blocks.
    """
    n_blocks = F.ceil(F.col(count_col) / _REPOS_PER_BLOCK)
    salted = repos.withColumn("block", F.pmod(F.xxhash64(REPO), n_blocks))
    replicated = other_repos.withColumn(
        "block", F.explode(F.sequence(F.lit(0), n_blocks - 1))
    ).drop(count_col)
    salted_key = [join_key, "block"]
    return repartition_without_coalescing(salted, *salted_key).join(
        replicated.hint("shuffle_hash"), salted_key
    )


class Fanout:
    """Links pre-partitioned for repeated message passing from one side of the graph.

    Links are partitioned by source node once, so only the values are shuffled afterwards.
    To limit skew, a hub's links are hashed into shards and its value is replicated to each shard.
    """

    def __init__(self, links: DataFrame, source_col: str, links_per_shard: int):
        self._side = source_col
        degrees = links.groupBy(source_col).agg(F.count("*").alias("degree"))
        n_links, max_degree = (
            degrees.agg(F.sum("degree"), F.max("degree")).fillna(0).first()
        )
        # At most MAX_HUBS nodes can exceed this degree, which bounds the broadcast in send().
        shard_size = max(links_per_shard, n_links / MAX_HUBS)
        n_shards = F.ceil(F.col("degree") / shard_size)

        links = links.join(degrees, source_col)
        self._hubs = None
        self._key = [source_col]
        if max_degree > shard_size:
            hubs = degrees.select(source_col, n_shards.alias("n_shards")).filter(
                F.col("n_shards") > 1
            )
            self._hubs = save_table(hubs, "hubs")
            self._key = [source_col, "shard"]
            links = links.withColumn("shard", F.pmod(F.xxhash64(ACTOR, REPO), n_shards))
        self.links = repartition_without_coalescing(links, *self._key)

    def send(self, values: DataFrame) -> DataFrame:
        """Return one row per link, with the source node's ``degree`` and ``values`` columns."""
        if self._hubs is not None:
            shards = F.sequence(F.lit(0), F.coalesce("n_shards", F.lit(1)) - 1)
            values = values.join(F.broadcast(self._hubs), self._side, "left")
            values = values.withColumn("shard", F.explode(shards))
        return self.links.join(values.hint("shuffle_hash"), self._key)


@contextmanager
def fanouts(network: Network, links_per_shard: int) -> Iterator[tuple[Fanout, Fanout]]:
    """Yield the repository and actor fanouts, in that order, with their links cached."""
    from_repos = Fanout(network.links, REPO, links_per_shard)
    from_actors = Fanout(network.links, ACTOR, links_per_shard)
    with cached(from_repos.links), cached(from_actors.links):
        yield from_repos, from_actors
