"""Mix sources to target weights using a low-discrepancy schedule.

Each source's documents are shuffled, concatenated for as many epochs as its target requires, and
split into blocks with a fixed word count. Each slot in the mix gets a van der Corput point, which
selects a source from the cumulative targets. A source's k-th slot holds its k-th block. The full
mix therefore meets the word targets exactly, and any contiguous range is within a few blocks.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekpulse.llm import corpus
from weekpulse.llm.positions import with_offset
from weekpulse.llm.scratch import materialize, scratch_tables

_WORD_PATTERN = f"[^{corpus.WHITE_SPACE}]+"
_WORD_END_PATTERN = f"(?<=[^{corpus.WHITE_SPACE}])(?=[{corpus.WHITE_SPACE}])"
_POSITION_COLUMNS = ["source_index", "offset", "size"]


@dataclass(frozen=True)
class Mix:
    """A mixing plan, expressed as word counts and offsets rather than text.

    ``layout`` has one row per input row, with its ``size`` and its ``offset`` within its source.
    ``pieces`` defines the mix when ordered by ``slot`` and ``slot_offset``: each row represents
    ``n_words`` words of a document, starting at ``first_word``, in one ``epoch`` of its source.
    """

    docs: DataFrame
    layout: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return the number of words ``taken`` from each input row, summed across epochs."""
        word_counts = self.pieces.groupBy(_POSITION_COLUMNS).agg(
            F.sum("n_words").alias("taken")
        )
        return (
            self.layout.join(word_counts, _POSITION_COLUMNS, "left")
            .fillna({"taken": 0})
            .select("doc_id", "size", "source_size", "target", "taken", "source")
        )

    def documents(self) -> DataFrame:
        """Return each input row once per use, truncating each source's last use at its target."""
        occurrences = self.pieces.groupBy(
            *corpus.IDENTITY_COLUMNS, *_POSITION_COLUMNS, "epoch"
        ).agg(F.sum("n_words").alias("n_words"))
        unique_docs = corpus.nest_rows(self.docs, "source").dropDuplicates(
            corpus.IDENTITY_COLUMNS
        )
        words = F.slice(
            F.split("row.text", _WORD_END_PATTERN), 1, F.col("n_words").cast("int")
        )
        is_complete = F.col("n_words") == F.col("size")
        text = F.when(is_complete, F.col("row.text")).otherwise(F.array_join(words, ""))
        return corpus.unnest_with_text(
            unique_docs.join(occurrences, corpus.IDENTITY_COLUMNS), text
        )


def cyclic_weights(docs: DataFrame, cycle: tuple[float, ...]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.lit([float(weight) for weight in cycle])[source_index % len(cycle)]
    return docs.select("source").distinct().withColumn("weight", weight)


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: float = 3.0,
    block_words: int = 1024,
    seed: int = 0,
) -> Mix:
    """Allocate ``budget`` times the word count of ``docs`` across sources by ``weights``.

    Each source is capped at ``max_epochs`` times its word count, and any shortfall is redistributed
    by weight. ``weights`` has ``source`` and ``weight`` columns. Weights for the same source are
    summed, and a source without a positive weight is excluded. Null is treated as a regular source.
    Null or empty texts have size 0 and are never sampled; long texts span multiple blocks.
    Duplicate rows and rows with a null id each count as a document. The result is deterministic
    for the same rows and seed, and empty input produces an empty mix.
    """
    size = (
        F.regexp_count(corpus.text_or_empty(), F.lit(_WORD_PATTERN))
        .cast("long")
        .alias("size")
    )
    with scratch_tables(docs.sparkSession) as save:
        sizes = save(docs.select("doc_id", "source", *corpus.identity("source"), size))
        targets = _compute_source_targets(sizes, weights, budget, max_epochs)
        sources = materialize(_with_block_quotas(targets, block_words), "sources")
        layout = materialize(_shuffle_documents(sizes, sources, seed), "layout")
    pieces = _split_into_blocks(layout, block_words).join(
        _schedule_blocks(sources), ["source_index", "block"]
    )
    return Mix(docs, layout, pieces)


def _join_on_source(df: DataFrame, per_source: DataFrame) -> DataFrame:
    lookup = per_source.withColumnRenamed("source", "other")
    return df.join(lookup, F.col("source").eqNullSafe(F.col("other")), "left").drop(
        "other"
    )


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Compute targets by water-filling: each source gets ``min(cap, weight * level)``.

    Sources reach their caps in order of ``cap / weight``. Each source gives a candidate level by
    assuming that only the preceding sources are capped. The common level is the maximum of these.
    """
    weight, cap = F.col("weight"), F.col("cap")
    totals = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("n_docs")
    )
    source_weights = weights.groupBy("source").agg(F.sum("weight").alias("weight"))
    sources = _join_on_source(totals, source_weights).withColumns(
        {
            "weight": F.greatest(weight, F.lit(0.0)),
            "cap": F.col("source_size") * float(max_epochs),
        }
    )
    window = Window.orderBy(F.try_divide(cap, weight).asc_nulls_last(), "source")
    first = Window.unboundedPreceding
    last = Window.unboundedFollowing
    full_window = window.rowsBetween(first, last)
    capped_before = F.sum(cap).over(window.rowsBetween(first, 0)) - cap
    weight_before = F.sum(weight).over(window.rowsBetween(first, 0)) - weight
    level = F.try_divide(
        budget * F.sum("source_size").over(full_window) - capped_before,
        F.sum(weight).over(full_window) - weight_before,
    )
    return sources.withColumn(
        "level", F.when(weight > 0, level).otherwise(0.0)
    ).withColumn("target", F.least(cap, weight * F.max("level").over(full_window)))


def _with_block_quotas(targets: DataFrame, block_words: int) -> DataFrame:
    """Round each source's target to a word ``quota`` and allocate one schedule point per block."""
    window = Window.orderBy(F.asc_nulls_last("source"))
    return (
        targets.withColumn(
            "quota", F.least(F.round("target"), F.floor("cap")).cast("long")
        )
        .withColumn("n_blocks", F.ceil(F.col("quota") / block_words))
        .withColumn("source_index", F.row_number().over(window))
        .withColumn("first_point", F.sum("n_blocks").over(window) - F.col("n_blocks"))
    )


def _shuffle_documents(sizes: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    source_stats = sources.select(
        "source", "source_index", "source_size", "n_docs", "target", "quota"
    )
    hashed_docs = (
        _join_on_source(sizes, source_stats)
        .withColumn("draw", F.xxhash64(F.lit(seed), *corpus.IDENTITY_COLUMNS))
        .withColumn("part", F.pmod("draw", F.ceil(F.sqrt("n_docs"))))
    )
    order_cols = ["draw", *corpus.IDENTITY_COLUMNS]
    layout = with_offset(
        hashed_docs, "offset", F.col("size"), "source_index", "part", order_cols
    )
    return layout.drop("draw", "part", "n_docs")


def _split_into_blocks(layout: DataFrame, block_words: int) -> DataFrame:
    """Split documents at block boundaries, returning one row per document, epoch and block."""
    last_epoch = F.expr("(quota - offset - 1) div source_size")
    blocks = F.expr(f"sequence(begin div {block_words}, (stop - 1) div {block_words})")
    block_begin = F.col("block") * block_words
    piece_begin = F.greatest("begin", block_begin)
    return (
        layout.filter((F.col("size") > 0) & (F.col("offset") < F.col("quota")))
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), last_epoch)))
        .withColumn("begin", F.col("epoch") * F.col("source_size") + F.col("offset"))
        .withColumn("stop", F.least(F.col("begin") + F.col("size"), "quota"))
        .withColumn("block", F.explode(blocks))
        .withColumn("slot_offset", piece_begin - block_begin)
        .withColumn("first_word", piece_begin - F.col("begin"))
        .withColumn("n_words", F.least("stop", block_begin + block_words) - piece_begin)
        .drop("begin", "stop", "source_size", "target", "quota")
    )


def _schedule_blocks(sources: DataFrame) -> DataFrame:
    """Assign each slot a source and a ``block``, the slot's rank within that source.

    The first ``2**bits`` points are distinct, so each source is selected exactly once per block.
    Slots whose point falls past the last source's interval are left unused.
    """
    n_blocks = sources.agg(F.sum("n_blocks")).first()[0] or 1
    bits = (n_blocks - 1).bit_length()

    def to_bucket(value: Column | str) -> Column:
        return F.shiftright(value, bits // 2)

    slots = (
        sources.sparkSession.range(2**bits)
        .select(
            F.col("id").alias("slot"), _van_der_corput(F.col("id"), bits).alias("point")
        )
        .withColumn("cell", to_bucket("point"))
    )
    intervals = (
        sources.filter(F.col("n_blocks") > 0)
        .withColumn("last_point", F.col("first_point") + F.col("n_blocks") - 1)
        .withColumn(
            "cell",
            F.explode(F.sequence(to_bucket("first_point"), to_bucket("last_point"))),
        )
    )
    assigned_slots = (
        slots.join(intervals, "cell")
        .filter(F.col("point").between(F.col("first_point"), F.col("last_point")))
        .select("source_index", "slot", to_bucket("slot").alias("part"))
    )
    return with_offset(
        assigned_slots, "block", F.lit(1), "source_index", "part", ["slot"]
    ).drop("part")


def _van_der_corput(index: Column, bits: int) -> Column:
    """Bit-reverse ``index`` to get its base-2 van der Corput point, scaled by ``2**bits``."""
    digits = (F.getbit(index, F.lit(bit)).cast("long") for bit in reversed(range(bits)))
    return sum(
        (F.shiftleft(digit, position) for position, digit in enumerate(digits)),
        F.lit(0),
    )
