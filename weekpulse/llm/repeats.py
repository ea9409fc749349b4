"""Exact substring deduplication with suffix arrays, keeping the first occurrence in the corpus.

Texts are split into fragments such that identical windows share an anchor (see ``anchors``). A
fragment with a unique anchor cannot contain a duplicate. Every other anchor gets a shard key
(``home``): one of the pages it occurs on. Adjacent fragments usually share a shard key and are
shuffled as one passage. Each shard's suffix array and longest common prefix (LCP) array then
identify the windows that have an earlier occurrence.

Hot anchors from boilerplate or heavily duplicated text would skew their shards. Their fragments
are deduplicated to the earliest copy, first within each task, and then repartitioned by window.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekpulse.llm import corpus
from weekpulse.llm.anchors import (
    MAX_WINDOW_BYTES,
    MIN_ANCHOR_BYTES,
    Fragments,
    iter_fragments,
)
from weekpulse.llm.batches import (
    Batches,
    binary_array,
    flatten_bytes,
    rebatch_by_bytes,
    lengths_to_offsets,
    expand_ranges,
    runs,
    rebatch_by_key,
)
from weekpulse.llm.scratch import Save, materialize, scratch_tables
from weekpulse.llm.suffix_array import permuted_common_prefixes, suffix_array

_POSITION_COLUMNS = [*corpus.IDENTITY_COLUMNS, "start"]
_FRAGMENT_SCHEMA = "id long, variant long, start long, bytes binary, home long"
_WINDOW_SCHEMA = "id long, variant long, start long, n_windows long"

# A page is a 4 KB block of a passage. Its index is stored in the low bits of the passage hash.
_PAGE_BYTES, _PAGES = 2**12, 2**19
# Sentinel shard keys for hot anchors and for their fragments already known to be duplicates.
_HOT, _COPY = -1, -2


def find_repeats(
    docs: DataFrame,
    window: int = 100,
    hot_threshold: int = 32,
    shard_bytes: int = 2**20,
) -> DataFrame:
    """Return each input ``row`` with its duplicate UTF-8 byte ``spans`` and the bytes ``kept``.

    A byte is removed if it lies in a ``window``-byte substring that also starts earlier, in the
    same document or one with a smaller ``doc_id``. Matches use the original input and may overlap,
    but never cross documents. Spans are maximal and sorted, each with a ``start`` and a ``stop``.

    Null text is treated as empty, and texts are never truncated. Null ids sort last, texts sharing
    an id are ordered by hash, and rows with the same id and text get the same result. Empty input
    returns an empty result. ``hot_threshold`` and ``shard_bytes`` affect partitioning, not results.
    """
    if not MIN_ANCHOR_BYTES <= window <= MAX_WINDOW_BYTES:
        raise ValueError(
            f"window must be {MIN_ANCHOR_BYTES} to {MAX_WINDOW_BYTES} bytes"
        )
    nested = corpus.nest_rows(docs)
    content = F.coalesce("row.text", F.lit("")).cast("binary").alias("bytes")
    passages = nested.select(
        *corpus.IDENTITY_COLUMNS, F.lit(0).cast("long").alias("start"), content
    )
    with scratch_tables(docs.sparkSession) as save:
        duplicates = _find_repeated_windows(
            passages, window, hot_threshold, shard_bytes, save
        )
        spans = materialize(
            _collect_spans(reduce(DataFrame.union, duplicates), window), "spans"
        )
    return (
        nested.join(spans, corpus.IDENTITY_COLUMNS, "left")
        .select("row", F.coalesce("spans", F.array()).alias("spans"))
        .withColumn("kept", F.arrow_udf(_remove_spans, "binary")(content, "spans"))
    )


def remove_repeats(docs: DataFrame, window: int = 100) -> DataFrame:
    """Remove the spans found by :func:`find_repeats` from each text, keeping all rows and columns.

    Partially covered characters are preserved, so texts remain valid UTF-8. A text may become
    empty, and null text stays null.
    """
    content = F.coalesce("row.text", F.lit("")).cast("binary")
    deduplicated = F.arrow_udf(_remove_spans_utf8_safe, "binary")(
        content, "spans"
    ).cast("string")
    text = F.when(F.col("row.text").isNotNull(), deduplicated)
    return corpus.unnest_with_text(find_repeats(docs, window), text)


def _find_repeated_windows(
    passages: DataFrame, window: int, hot_threshold: int, shard_bytes: int, save: Save
) -> Iterator[DataFrame]:
    """Yield runs of duplicate windows. A second pass with full-window anchors finds the rest."""
    for anchor_bytes in (max(MIN_ANCHOR_BYTES, min(32, window // 3)), window):
        fragments = save(
            _find_shared_fragments(passages, window, anchor_bytes, hot_threshold, save)
        )
        yield save(
            _search_shards(fragments.filter(F.col("home") >= 0), window, shard_bytes)
        )

        n_windows = (F.length("bytes") - window + 1).cast("long").alias("n_windows")
        yield fragments.filter(F.col("home") == _COPY).select(
            *_POSITION_COLUMNS, n_windows
        )
        hot_fragments = fragments.filter(F.col("home") == _HOT)
        earliest = hot_fragments.groupBy("bytes").agg(
            F.min(F.struct(*_POSITION_COLUMNS, n_windows)).alias("first")
        )
        passages = save(earliest.select("first.*", "bytes"))
        yield hot_fragments.select(*_POSITION_COLUMNS, n_windows).join(
            passages, [*_POSITION_COLUMNS, "n_windows"], "left_anti"
        )
        if passages.isEmpty():
            return


def _find_shared_fragments(
    passages: DataFrame, window: int, anchor_bytes: int, hot_threshold: int, save: Save
) -> DataFrame:
    """Return fragments whose anchor occurs more than once, identified by shuffling only hashes."""
    key = F.pmod(F.xxhash64(*_POSITION_COLUMNS), F.lit(2**63 // _PAGES)) * _PAGES
    keyed = passages.select(key.alias("passage"), *_POSITION_COLUMNS, "bytes")
    anchors = keyed.select("passage", "bytes").mapInArrow(
        partial(_list_anchors, window, anchor_bytes), "page long, anchor long"
    )
    shard_key = F.when(F.count("*") > hot_threshold, _HOT).when(
        F.count("*") > 1, F.min("page")
    )
    shared_anchors = save(
        anchors.groupBy("anchor").agg(shard_key.alias("home")).dropna()
    )
    # Passage key collisions are harmless: they only add lookup entries for anchors a passage lacks.
    anchors_by_passage = (
        anchors.join(shared_anchors.hint("shuffle_hash"), "anchor")
        .groupBy((F.col("page") - F.col("page") % _PAGES).alias("passage"))
        .agg(F.collect_set(F.array("anchor", "home")).alias("homes"))
    )
    extract = partial(_extract_fragments, window, anchor_bytes)
    return keyed.join(save(anchors_by_passage), "passage").mapInArrow(
        extract, _FRAGMENT_SCHEMA
    )


def _list_anchors(window: int, anchor_bytes: int, batches: Batches) -> Batches:
    for batch in rebatch_by_bytes(batches, "bytes"):
        data, offsets = flatten_bytes(batch["bytes"])
        passage_keys = batch["passage"].to_numpy()
        for fragments in iter_fragments(data, offsets, window, anchor_bytes):
            rows = offsets.searchsorted(fragments.begins, "right") - 1
            pages = (
                passage_keys[rows] + (fragments.begins - offsets[rows]) // _PAGE_BYTES
            )
            yield pa.record_batch({"page": pages, "anchor": fragments.anchors})


def _extract_fragments(window: int, anchor_bytes: int, batches: Batches) -> Batches:
    for batch in rebatch_by_bytes(batches, "bytes"):
        data, offsets = flatten_bytes(batch["bytes"])
        build_batch = partial(_build_fragment_batch, batch, data, offsets, window)
        pairs = batch["homes"].flatten().flatten().to_numpy().reshape(-1, 2)
        shared_anchors, anchor_shard_keys = pairs[pairs[:, 0].argsort()].T.copy()
        for fragments in iter_fragments(data, offsets, window, anchor_bytes):
            idx = np.minimum(
                shared_anchors.searchsorted(fragments.anchors), len(shared_anchors) - 1
            )
            is_shared = shared_anchors[idx] == fragments.anchors
            shard_keys = anchor_shard_keys[idx[is_shared]]
            begins = fragments.begins[is_shared]
            n_windows = fragments.n_windows[is_shared]
            hot_idx = (shard_keys == _HOT).nonzero()[0]
            shard_keys[
                hot_idx[
                    _has_earlier_copy(build_batch(begins[hot_idx], n_windows[hot_idx]))
                ]
            ] = _COPY

            is_run_start = (shard_keys == _HOT) | (shard_keys != np.roll(shard_keys, 1))
            run_starts = (
                is_run_start | (begins != np.roll(begins + n_windows, 1))
            ).nonzero()[0]
            merged = build_batch(
                begins[run_starts], np.add.reduceat(n_windows, run_starts)
            )
            yield merged.append_column("home", pa.array(shard_keys[run_starts]))


def _build_fragment_batch(
    passages: pa.RecordBatch,
    data: np.ndarray,
    offsets: np.ndarray,
    window: int,
    begins: np.ndarray,
    n_windows: np.ndarray,
) -> pa.RecordBatch:
    rows = offsets.searchsorted(begins, "right") - 1
    lengths = n_windows + window - 1
    ids, variants, starts = (
        passages[name].to_numpy()[rows] for name in _POSITION_COLUMNS
    )
    contents = binary_array(data[expand_ranges(begins, lengths)], lengths)
    columns = [ids, variants, starts + begins - offsets[rows], contents]
    return pa.record_batch(columns, [*_POSITION_COLUMNS, "bytes"])


def _has_earlier_copy(fragments: pa.RecordBatch) -> np.ndarray:
    position_columns = [fragments[name].to_numpy() for name in _POSITION_COLUMNS]
    content_ids = fragments["bytes"].dictionary_encode().indices.to_numpy()
    order = np.lexsort((*reversed(position_columns), content_ids))
    earliest = order[runs(content_ids[order])[0]][content_ids]
    return np.any([column != column[earliest] for column in position_columns], axis=0)


def _search_shards(fragments: DataFrame, window: int, shard_bytes: int) -> DataFrame:
    n_bytes = fragments.agg(F.sum(F.length("bytes"))).first()[0] or 0
    shard = F.pmod(F.xxhash64("home"), F.lit(n_bytes // shard_bytes + 1)).alias("shard")
    return (
        fragments.select(shard, *_POSITION_COLUMNS, "bytes")
        .repartition("shard")
        .sortWithinPartitions("shard", *corpus.IDENTITY_COLUMNS)
        .mapInArrow(partial(_find_repeats_in_shards, window), _WINDOW_SCHEMA)
    )


def _find_repeats_in_shards(window: int, batches: Batches) -> Batches:
    """Find duplicate windows per shard. Later copies of a passage match in full and skip sorting."""
    for shard in rebatch_by_key(batches, "shard"):
        is_duplicate = _has_earlier_copy(shard)
        n_windows = (
            pc.binary_length(shard["bytes"]).to_numpy().astype(np.int64) - window + 1
        )
        yield shard.select(_POSITION_COLUMNS).append_column(
            "n_windows", pa.array(n_windows)
        ).filter(is_duplicate)
        yield _search_suffixes(shard.filter(~is_duplicate), window)


def _search_suffixes(shard: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Group sorted suffixes by ``window``-byte prefix and flag all but each group's earliest."""
    ids, variants, starts = (shard[name].to_numpy() for name in _POSITION_COLUMNS)
    data, offsets = flatten_bytes(shard["bytes"])
    # Separate fragments with 0xFF, which never occurs in UTF-8, so byte runs cannot span them.
    data = np.insert(data, offsets[1:], 0xFF)
    begins = offsets[:-1] + np.arange(len(ids))
    n_windows = np.diff(offsets) - window + 1

    doc_idx = lengths_to_offsets(
        (ids[1:] != ids[:-1]) | (variants[1:] != variants[:-1])
    )
    corpus_order = np.full(len(data), np.iinfo(np.int64).max)
    positions = expand_ranges(begins, n_windows)
    corpus_order[positions] = expand_ranges((doc_idx << 32) + starts, n_windows)

    suffixes = suffix_array(data)
    group_starts = (
        permuted_common_prefixes(data, suffixes)[suffixes] < window
    ).nonzero()[0]
    order = corpus_order[suffixes]
    earliest = np.minimum.reduceat(order, group_starts).repeat(
        np.diff(group_starts, append=len(data))
    )
    is_duplicate = np.empty(len(data), bool)
    is_duplicate[suffixes] = order > earliest

    duplicates = positions[is_duplicate[positions]]
    run_starts, run_lengths = runs(duplicates - np.arange(len(duplicates)))
    rows = begins.searchsorted(duplicates[run_starts], "right") - 1
    start = starts[rows] + duplicates[run_starts] - begins[rows]
    return pa.record_batch(
        {
            "id": ids[rows],
            "variant": variants[rows],
            "start": start,
            "n_windows": run_lengths,
        }
    )


def _collect_spans(duplicates: DataFrame, window: int) -> DataFrame:
    stop = (F.col("start") + F.col("n_windows") + window - 1).alias("stop")
    covered = F.collect_set(F.struct("start", stop)).alias("covered")
    merge_udf = F.arrow_udf(_merge_spans, "array<struct<start: long, stop: long>>")
    by_document = duplicates.groupBy(corpus.IDENTITY_COLUMNS).agg(covered)
    return by_document.select(
        *corpus.IDENTITY_COLUMNS, merge_udf("covered").alias("spans")
    )


def _merge_spans(covered: pa.Array) -> pa.Array:
    """Merge overlapping or adjacent spans within each list."""
    # Shift each list into a disjoint range so that all lists can be merged in one pass.
    shifts = np.repeat(
        np.arange(len(covered)) << 32, covered.value_lengths().to_numpy()
    )
    starts, stops = (
        np.sort(shifts + bounds.to_numpy()) for bounds in covered.flatten().flatten()
    )
    is_gap = starts[1:] > stops[:-1]
    starts = starts[np.append(True, is_gap)]
    stops = stops[np.append(is_gap, True)]
    spans = pa.StructArray.from_arrays(
        [starts % 2**32, stops % 2**32], ["start", "stop"]
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(starts >> 32)), spans
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array(map(_remove_spans_from_text, texts, spans), pa.binary())


def _remove_spans_utf8_safe(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array(
        map(partial(_remove_spans_from_text, keep_partial=True), texts, spans),
        pa.binary(),
    )


def _remove_spans_from_text(
    text: pa.Scalar, spans: pa.Scalar, keep_partial: bool = False
) -> bytes:
    data, parts, cursor = text.as_py(), [], 0

    def splits_character(offset: int) -> bool:
        return keep_partial and offset < len(data) and data[offset] & 0xC0 == 0x80

    for span in spans.as_py():
        start, stop = span["start"], span["stop"]
        while start < stop and splits_character(start):
            start += 1
        while start < stop and splits_character(stop):
            stop -= 1
        parts.append(data[cursor:start])
        cursor = stop
    return b"".join([*parts, data[cursor:]])
