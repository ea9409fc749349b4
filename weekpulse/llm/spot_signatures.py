"""Document fingerprints based on spot signatures (Theobald, Siddharth and Paepcke, 2008).

A signature is a common anchor word plus the chain of content words that follows it. Anchors are
frequent in prose but rare in menus and lists, so a fingerprint captures a page's main content.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekpulse.llm import corpus, linking
from weekpulse.llm.batches import binary_array, chunk_bounds, flatten_bytes
from weekpulse.llm.linking import make_jaccard_predicate
from weekpulse.llm.scratch import Save, materialize, scratch_tables
from weekpulse.llm.words import split_normalized_words, splitmix64, sorted_sets

# Articles and auxiliary verbs of English, German, French and Spanish.
ANCHORS = """
    a an the is are was were be been has have had can will
    der die das dem den des ein eine ist sind war hat
    le la les un une est sont ont
    el los las una es son fue
""".split()

# The most common conjunctions, prepositions and pronouns in the same languages.
STOPWORDS = """
    and or of to in on at by for from with as that this it not
    und oder von zu im mit auf für sich nicht
    et ou de du au dans sur par pour avec que qui pas
    y o del al en por para con se su no
""".split()

_SIGNATURE_HEX_DIGITS = 16
_DOCS_PER_BLOCK = 256
_SIGNATURES_PER_BLOCK = 200_000
# Tolerance that keeps floating-point rounding errors from tightening a bound.
_EPSILON = 1e-9


@dataclass(frozen=True)
class SpotSettings:
    """Signature settings: anchor words, additional words to skip, chain length and stride."""

    anchors: tuple[str, ...] = tuple(ANCHORS)
    fillers: tuple[str, ...] = tuple(STOPWORDS)
    chain_words: int = 3
    stride: int = 1


def fingerprint(text: Column | str, settings: SpotSettings = SpotSettings()) -> Column:
    """Return the full text's distinct signatures, sorted and concatenated, as 16 hex digits each.

    Case and ASCII punctuation are ignored. The first word always starts a chain; if the text has
    no anchors, every word does. Null texts and texts with no words get an empty fingerprint.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        chunks = (texts.slice(start, n_rows) for start, n_rows in chunk_bounds(texts))
        return pa.concat_arrays(
            [_compute_fingerprints(chunk, settings) for chunk in chunks]
        )

    return F.arrow_udf(fingerprint_batch, "string")(corpus.text_or_empty(text))


def jaccard_similarity(left: Column, right: Column, threshold: float = 0.0) -> Column:
    """Return the Jaccard similarity of two fingerprints, or 0 if it is below ``threshold``.

    Identical fingerprints score 1, even when empty. Pairs whose set sizes rule out reaching the
    threshold are pruned before their signatures are compared.
    """
    min_size, max_size = (
        fn(_count_signatures(left), _count_signatures(right))
        for fn in (F.least, F.greatest)
    )
    union_size = F.size(
        F.array_union(_split_signatures(left), _split_signatures(right))
    )
    jaccard = (min_size + max_size - union_size) / union_size
    return (
        F.when(left == right, 1.0)
        .when((min_size == 0) | (min_size / max_size < threshold), 0.0)
        .otherwise(
            F.when(jaccard >= threshold, jaccard).otherwise(0.0)
            if threshold
            else jaccard
        )
    )


def find_matching_groups(
    docs: DataFrame, threshold: float = 0.8, settings: SpotSettings = SpotSettings()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``component_id``, the smallest id in its connected component.

    Every pair of documents whose :func:`jaccard_similarity` reaches ``threshold`` is linked. Pairs
    are compared only within a set-size partition, and only if they share one of their rarest
    signatures. Empty fingerprints never match, rows with a null id get a null component, and rows
    with the same id share a component. Empty input returns an empty result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    fingerprint_col = fingerprint("text", settings).alias("spots")
    with scratch_tables(docs.sparkSession) as save:
        fingerprints = save(docs.select(docs["doc_id"].cast("long"), fingerprint_col))
        valid_docs = fingerprints.filter(
            F.col("doc_id").isNotNull() & (F.col("spots") != "")
        )
        nodes, duplicate_edges = linking.deduplicate_nodes(
            valid_docs.withColumn("digest", F.md5("spots")), save
        )
        groups = linking.candidate_groups(
            save(_index_keys(nodes, threshold, save)), save
        )
        weight = F.greatest(
            _count_signatures("spots") / _SIGNATURES_PER_BLOCK,
            F.lit(1 / _DOCS_PER_BLOCK),
        )
        edges = linking.link_groups(
            groups, nodes, weight, partial(_build_matcher, threshold), save
        )
        components = linking.with_component_id(
            fingerprints.select("doc_id"), edges.union(duplicate_edges), save
        )
        return materialize(components, "matches")


def _compute_fingerprints(texts: pa.Array, settings: SpotSettings) -> pa.Array:
    words = split_normalized_words(texts)

    def is_in_word_list(word_list: tuple[str, ...]) -> np.ndarray:
        is_listed = pc.is_in(words.vocabulary, pa.array(word_list, pa.string()))
        return is_listed.to_numpy(zero_copy_only=False)[words.ids]

    is_anchor = is_in_word_list(settings.anchors)
    hashes = words.hashes()
    content_positions = (~is_anchor & ~is_in_word_list(settings.fillers)).nonzero()[0]
    lacks_anchors = np.bincount(words.rows[is_anchor], minlength=len(texts)) == 0
    chain_starts = (is_anchor | words.is_first() | lacks_anchors[words.rows]).nonzero()[
        0
    ]

    row_indices = words.rows[chain_starts]
    signatures = hashes[chain_starts]
    content_rows = np.append(words.rows[content_positions], -1)
    content_hashes = np.append(hashes[content_positions], np.uint64(0))
    cursors = content_positions.searchsorted(chain_starts, "right") - 1
    for _ in range(settings.chain_words):
        cursors = np.minimum(cursors + settings.stride, len(content_positions))
        signatures = splitmix64(signatures) + content_hashes[cursors] * (
            content_rows[cursors] == row_indices
        )

    unique_signatures, sizes = sorted_sets(signatures, row_indices, len(texts))
    hex_digits = np.frombuffer(
        unique_signatures.astype(">u8").tobytes().hex().encode(), np.uint8
    )
    return binary_array(hex_digits, sizes * _SIGNATURE_HEX_DIGITS).view(pa.string())


def _count_signatures(fingerprint_col: Column | str) -> Column:
    return (F.octet_length(fingerprint_col) / _SIGNATURE_HEX_DIGITS).cast("long")


def _split_signatures(fingerprint_col: Column | str) -> Column:
    return F.regexp_extract_all(
        fingerprint_col, F.lit(f".{{{_SIGNATURE_HEX_DIGITS}}}"), 0
    )


def _index_keys(nodes: DataFrame, threshold: float, save: Save) -> DataFrame:
    """Return each node's inverted index keys, using length and prefix filtering.

    Similar sets differ in size by at most a factor of the threshold, so with partitions of that
    width they fall in the same or adjacent partitions. They must also share one of their rarest
    ``(1 - threshold) * size + 1`` signatures.
    """
    size = F.col("size")
    postings = nodes.select(
        "node",
        _count_signatures("spots").alias("size"),
        F.explode(_split_signatures("spots")).alias("signature"),
    )
    shared_signatures = postings.groupBy("signature").count().filter(F.col("count") > 1)
    frequency_window = Window.partitionBy("node", "size").orderBy(
        F.desc("count"), "signature"
    )
    partition = F.floor(F.log(size) / (_EPSILON - math.log(threshold)))
    return (
        postings.join(save(shared_signatures), "signature")
        .withColumn("rank", F.row_number().over(frequency_window))
        .filter(F.col("rank") >= threshold * size - _EPSILON)
        .withColumn("partition", F.explode(F.array(partition, partition + 1)))
        .select("node", F.xxhash64("partition", "signature").alias("key"))
    )


def _build_matcher(threshold: float, rows: pa.RecordBatch) -> Callable:
    hex_digits, offsets = flatten_bytes(rows["spots"])
    row_indices = np.arange(len(rows)).repeat(np.diff(offsets) // _SIGNATURE_HEX_DIGITS)
    signatures = binary_array(
        hex_digits, np.full(len(row_indices), _SIGNATURE_HEX_DIGITS)
    )
    return make_jaccard_predicate(signatures, row_indices, len(rows), threshold)
