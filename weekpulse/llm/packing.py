"""Pack pieces of token ids into fixed-length sequences with little padding.

Lengths are rounded up into a fixed number of buckets, whose histogram determines the packing plan
(see ``pack_plan``). The n-th piece in a bucket is assigned the plan's n-th slot for that bucket.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekpulse.llm.pack_plan import Pattern, plan_packs
from weekpulse.llm.positions import constant_array, with_offset
from weekpulse.llm.scratch import materialize

_RANK_RANGE_SCHEMA = "struct<class: int, first_rank: long, last_rank: long, each: int, first_sequence: long>"


def pack_pieces(
    pieces: DataFrame, seq_length: int, max_depth: int = 3, n_buckets: int = 256
) -> DataFrame:
    """Add each piece's ``sequence_id`` and ``offset`` in that sequence, both contiguous from 0.

    Raises ``ValueError`` unless every ``length`` is between 1 and ``seq_length``. Input columns
    are preserved unless a new column replaces them. Duplicate pieces each get their own slot,
    packing is deterministic, and empty input returns an empty result. Each piece leaves fewer
    than ``seq_length / n_buckets`` tokens of its slot unused.
    """
    bucket_width = -(-seq_length // n_buckets)
    capacity = seq_length // bucket_width
    length = F.col("piece.length").cast("long")
    bucket = F.when(
        length.between(1, seq_length),
        F.least(F.ceil(length / bucket_width), F.lit(capacity)),
    )
    bucketed = materialize(
        pieces.select(F.struct("*").alias("piece"))
        .withColumn("class", bucket.cast("int"))
        .withColumn("draw", F.xxhash64(F.to_json("piece"))),
        "pieces",
    )
    counts = dict(bucketed.groupBy("class").count().collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {seq_length}")
    histogram = np.array(
        [counts.get(bucket_id, 0) for bucket_id in range(capacity + 1)]
    )

    n_salts = constant_array(np.ceil(np.sqrt(histogram)).astype(int).tolist(), "int")
    salted = bucketed.withColumn("part", F.pmod("draw", n_salts[F.col("class")]))
    ranked = with_offset(salted, "rank", F.lit(1), "class", "part", ["draw"])
    # The plan has only a few patterns per bucket, regardless of the number of pieces.
    plan = constant_array(
        _assign_rank_ranges(plan_packs(histogram, max_depth)), _RANK_RANGE_SCHEMA
    )
    rank_ranges = F.broadcast(pieces.sparkSession.range(1).select(F.inline(plan)))
    sequence_window = Window.partitionBy("sequence_id").orderBy(F.desc("class"), "rank")
    packed_piece = (
        F.col("piece")
        .withField("sequence_id", F.col("sequence_id"))
        .withField("offset", F.col("offset"))
    )
    return (
        ranked.join(rank_ranges, "class")
        .filter(F.col("rank").between(F.col("first_rank"), F.col("last_rank")))
        .withColumn(
            "sequence_id", F.expr("first_sequence + (rank - first_rank) div each")
        )
        .withColumn("offset", F.sum(length).over(sequence_window) - length)
        .select(packed_piece.alias("piece"))
        .select("piece.*")
    )


def assemble_sequences(packed: DataFrame, seq_length: int, pad_id: int) -> DataFrame:
    """Return each sequence's ``ids``, padded to ``seq_length``, and its piece ``lengths``."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "length", "ids")))
    padding = F.lit(np.full(seq_length, pad_id, "<u4").tobytes())
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.substring(F.concat(ids, padding), 1, 4 * seq_length).alias("ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def _assign_rank_ranges(packs: Counter[Pattern]) -> Iterator[dict]:
    """Yield a rank range per pattern and bucket. ``each`` is the piece count per sequence."""
    n_assigned, n_sequences = Counter(), 0
    for pattern, repeats in sorted(packs.items()):
        for bucket, per_sequence in Counter(pattern).items():
            first_rank = n_assigned[bucket]
            n_assigned[bucket] += per_sequence * repeats
            yield {
                "class": bucket,
                "first_rank": first_rank,
                "last_rank": n_assigned[bucket] - 1,
                "each": per_sequence,
                "first_sequence": n_sequences,
            }
        n_sequences += repeats
