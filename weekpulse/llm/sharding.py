"""Range-partition documents into shards of similar byte size using size-weighted key samples.

Documents are keyed by text hash, then id, so identical texts are adjacent. The key space is split
at sample quantiles into many more ranges than shards. Exact range sizes are computed, and oversized
ranges are resampled and split again. Consecutive ranges are then combined into shards. The driver
collects only samples and per-range totals, both bounded by the number of ranges.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import count, groupby
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from weekpulse.llm import corpus
from weekpulse.llm.positions import constant_array, find_range_index
from weekpulse.llm.scratch import scratch_tables

_SAMPLES_PER_RANGE = 8
# A range is oversized if it exceeds this multiple of its target byte size.
_RANGE_SIZE_TOLERANCE = 2
_SMALLEST, _LARGEST = -(2**63), 2**63 - 1


class _Key(NamedTuple):
    variant: int
    id: int


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    columns: Sequence[Column | str] = ("*",),
    ranges_per_shard: int = 128,
) -> DataFrame:
    """Select ``columns`` and add each row's ``size``, ``shard`` and ``slot`` within the shard.

    Size is the text's UTF-8 byte length plus one, so null or empty text has size 1. A shard
    deviates from the mean size by at most ``2 / ranges_per_shard`` of it, or by the longest
    document. Identical texts share a shard unless their total size exceeds both margins. Rows with
    the same id (null-safe) and text always do, and get consecutive slots. Slots are contiguous from
    0. The new columns replace any with the same names, and empty input returns an empty result.
    """
    doc_id, variant = corpus.identity()
    records = docs.select(
        F.struct(*columns).alias("row"),
        F.struct(variant, doc_id).alias("key"),
        (F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1).alias("size"),
    )
    with scratch_tables(docs.sparkSession) as save:
        splitters, range_stats = _split(
            save(records.drop("row")), n_shards * ranges_per_shard
        )
    shards, first_slots = _assign_ranges_to_shards(
        range_stats, len(splitters) + 1, n_shards
    )

    rank_in_range = F.row_number().over(Window.partitionBy("range").orderBy("key")) - 1
    output_row = (
        F.col("row")
        .withField("size", F.col("size"))
        .withField("shard", constant_array(shards, "int")[F.col("range")])
        .withField(
            "slot",
            constant_array(first_slots, "long")[F.col("range")] + F.col("in_range"),
        )
    )
    ranked = _with_range(records, splitters).withColumn("in_range", rank_in_range)
    return ranked.select(output_row.alias("row")).select("row.*")


def write_shards(docs: DataFrame, n_shards: int, path: str) -> None:
    """Write :func:`assign_shards` output to a new directory as Parquet, partitioned by shard."""
    assign_shards(docs, n_shards).sortWithinPartitions("shard", "slot").write.parquet(
        path, partitionBy="shard"
    )


def _with_range(records: DataFrame, splitters: set[_Key]) -> DataFrame:
    bounds = [splitter._asdict() for splitter in sorted(splitters)]
    key_type = "struct<variant: long, id: long>"
    return records.withColumn("range", find_range_index(F.col("key"), bounds, key_type))


def _split(records: DataFrame, n_ranges: int) -> tuple[set[_Key], list[Row]]:
    """Split until no splittable range is oversized, then return the splitters and range stats."""
    splitters: set[_Key] = set()
    for attempt in count():
        ranged = _with_range(records, splitters)
        range_stats = _collect_range_stats(ranged)
        target_bytes = sum(stats.n_bytes for stats in range_stats) / n_ranges
        # Splitting identical texts cannot improve balance if one indivisible text is larger.
        max_doc_size = max((stats.longest for stats in range_stats), default=0)
        oversized = {
            stats.range: stats
            for stats in range_stats
            if stats.n_bytes > _RANGE_SIZE_TOLERANCE * target_bytes or not splitters
            if stats.low.variant != stats.high.variant or stats.n_bytes > max_doc_size
            if stats.low != stats.high
        }
        if not oversized:
            return splitters, range_stats
        is_oversized = constant_array(
            [i in oversized for i in range(len(splitters) + 1)], "boolean"
        )
        sample = _sample_keys(
            ranged.filter(is_oversized[F.col("range")]), target_bytes, attempt
        )
        for range_id, range_sample in groupby(sample, key=itemgetter("range")):
            splitters.update(
                _compute_splitters(
                    list(range_sample), oversized[range_id], target_bytes
                )
            )


def _collect_range_stats(ranged: DataFrame) -> list[Row]:
    range_stats = ranged.groupBy("range").agg(
        F.sum("size").alias("n_bytes"),
        F.count("*").alias("n_rows"),
        F.max("size").alias("longest"),
        F.min("key").alias("low"),
        F.max("key").alias("high"),
    )
    return sorted(range_stats.collect())


def _sample_keys(ranged: DataFrame, target_bytes: float, seed: int) -> list[Row]:
    """Return a sorted, size-proportional sample of keys, weighted by the bytes each represents."""
    stride = target_bytes / _SAMPLES_PER_RANGE
    uniform = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "key"), 11) / 2**53
    sampled = ranged.filter(uniform * stride < F.col("size")).groupBy("range", "key")
    return sorted(
        sampled.agg(F.sum(F.greatest("size", F.lit(stride))).alias("weight")).collect()
    )


def _compute_splitters(
    sample: list[Row], stats: Row, target_bytes: float
) -> Iterator[_Key]:
    """Yield splitters at weighted quantiles: between texts, or between ids if all texts match."""
    step = sum(row.weight for row in sample) / max(
        2, round(stats.n_bytes / target_bytes)
    )
    cumulative_weight = 0.0
    for _, key, weight in sample:
        crosses_quantile = (
            cumulative_weight + weight
        ) // step > cumulative_weight // step
        cumulative_weight += weight
        if crosses_quantile and stats.low.variant == stats.high.variant:
            yield _Key(*key) if key != stats.low else _Key(key.variant, key.id + 1)
        elif crosses_quantile:
            yield _Key(key.variant, _SMALLEST)
            if weight >= step or key.variant == stats.low.variant:
                yield _Key(min(key.variant + 1, _LARGEST), _SMALLEST)


def _assign_ranges_to_shards(
    range_stats: list[Row], n_ranges: int, n_shards: int
) -> tuple[list[int], list[int]]:
    """Return each range's shard, chosen by its byte midpoint, and its first slot in that shard."""
    total_bytes = sum(stats.n_bytes for stats in range_stats)
    byte_offset = 0
    shards = [0] * n_ranges
    first_slots = [0] * n_ranges
    n_rows = Counter()
    for stats in range_stats:
        shard = (2 * byte_offset + stats.n_bytes) * n_shards // (2 * total_bytes)
        shards[stats.range], first_slots[stats.range] = shard, n_rows[shard]
        n_rows[shard] += stats.n_rows
        byte_offset += stats.n_bytes
    return shards, first_slots
