"""Detect near-duplicate documents with HyperMinHash and verify them on full shingle sets.

Documents with identical shingle sets are deduplicated first. LSH banding assigns the rest to
buckets, where Jaccard estimates from the sketches link candidate pairs into clusters. Only then
are the texts shuffled, each to its single cluster, for exact comparison.
"""

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekpulse.llm import corpus, hyperminhash, linking
from weekpulse.llm.batches import Batches, binary_array, flatten_bytes, rebatch_by_bytes
from weekpulse.llm.linking import make_jaccard_predicate
from weekpulse.llm.scratch import Save, materialize, scratch_tables
from weekpulse.llm.words import Words, sorted_sets, split_words

# For a pair exactly at the threshold: the LSH false negative rate, and the number of standard
# errors by which its similarity may be underestimated.
_MISS_CHANCE, _ERRORS_ALLOWED = 5e-6, 6

_SKETCHES_PER_BLOCK = 512
_TEXTS_PER_BLOCK = 256
_SHINGLES_PER_BLOCK = 200_000
_SKETCH_SCHEMA = "doc_id long, n_shingles long, digest binary, sketch binary"


def near_duplicate_groups(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    Text is ASCII-lowercased and split on ASCII whitespace. Documents are linked if the Jaccard
    similarity of their shingle sets is at least ``threshold``. A component is identified by its
    smallest id, which is the document kept. A text shorter than ``shingle_words`` forms a single
    shingle, and texts are never truncated. Null or blank texts match nothing. Rows with a null id
    are never linked, have a null component and are kept. Rows with the same id share a component.
    Empty input produces empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    texts = docs.select(
        docs["doc_id"].cast("long"), corpus.text_or_empty().alias("text")
    )
    with scratch_tables(docs.sparkSession) as save:
        sketches = save(
            texts.mapInArrow(partial(_compute_sketches, shingle_words), _SKETCH_SCHEMA)
        )
        linkable = sketches.filter(
            F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
        )
        nodes, duplicate_edges = linking.deduplicate_nodes(linkable, save)
        clusters = save(_find_candidate_clusters(nodes, threshold, save))
        verified_edges = _verify_candidate_links(
            clusters, texts, threshold, shingle_words, save
        )
        sizes = sketches.select("doc_id", "n_shingles")
        groups = linking.with_component_id(
            sizes, verified_edges.union(duplicate_edges), save
        )
        is_kept = F.col("component_id").eqNullSafe(F.col("doc_id"))
        return materialize(groups.withColumn("kept", is_kept), "near-duplicates")


def drop_near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Return the rows kept by :func:`near_duplicate_groups`, deduplicated by id and text."""
    groups = near_duplicate_groups(docs, threshold)
    duplicate_ids = groups.filter(~F.col("kept")).select(F.col("doc_id").alias("id"))
    retained_docs = corpus.nest_rows(docs).join(duplicate_ids, "id", "left_anti")
    return retained_docs.dropDuplicates(corpus.IDENTITY_COLUMNS).select("row.*")


def _shingle_starts(words: Words, shingle_words: int) -> np.ndarray:
    return ((words.remaining() >= shingle_words) | words.is_first()).nonzero()[0]


def _compute_sketches(shingle_words: int, batches: Batches) -> Batches:
    for batch in rebatch_by_bytes(batches, "text"):
        words = split_words(pc.ascii_lower(batch["text"]))
        starts = _shingle_starts(words, shingle_words)
        shingles = words.ngrams(words.hashes(), shingle_words)[starts]
        hashes, sizes = sorted_sets(shingles, words.rows[starts], len(batch))
        digests = map(xxhash.xxh3_128_digest, np.split(hashes, np.cumsum(sizes)[:-1]))
        registers = hyperminhash.sketch_sets(hashes, sizes)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": sizes,
                "digest": pa.array(digests, pa.binary()),
                "sketch": binary_array(
                    registers, np.full(len(batch), hyperminhash.N_BUCKETS)
                ),
            }
        )


def _decode_registers(rows: pa.RecordBatch) -> np.ndarray:
    return flatten_bytes(rows["sketch"])[0].view(np.uint16).reshape(len(rows), -1)


def _find_candidate_clusters(
    nodes: DataFrame, threshold: float, save: Save
) -> DataFrame:
    width = hyperminhash.band_width(threshold, _MISS_CHANCE)
    bands = nodes.mapInArrow(partial(_compute_band_keys, width), "node long, key long")
    buckets = linking.candidate_groups(bands, save)
    std_error = math.sqrt(threshold * (1 - threshold) / hyperminhash.N_BUCKETS)
    cutoff = threshold - _ERRORS_ALLOWED * std_error - 1 / hyperminhash.N_BUCKETS
    weight = F.lit(1 / _SKETCHES_PER_BLOCK)
    matcher = partial(_build_sketch_matcher, cutoff)
    edges = linking.link_groups(buckets, nodes, weight, matcher, save)
    return linking.components(edges, save).withColumnRenamed("component", "group")


def _compute_band_keys(width: int, batches: Batches) -> Batches:
    for batch in rebatch_by_bytes(batches, "sketch"):
        keys = hyperminhash.band_keys(_decode_registers(batch), width)
        nodes = batch["node"].to_numpy().repeat(keys.shape[1])
        yield pa.record_batch({"node": nodes, "key": keys.ravel()})


def _build_sketch_matcher(cutoff: float, rows: pa.RecordBatch) -> Callable:
    sketches = _decode_registers(rows)
    sizes = rows["n_shingles"].to_numpy()

    def is_linked(row: int, candidates: np.ndarray) -> np.ndarray:
        pairs = sketches[row], sizes[row], sketches[candidates], sizes[candidates]
        return hyperminhash.estimate_jaccard(*pairs) >= cutoff

    return is_linked


def _verify_candidate_links(
    clusters: DataFrame,
    texts: DataFrame,
    threshold: float,
    shingle_words: int,
    save: Save,
) -> DataFrame:
    nodes = texts.withColumnRenamed("doc_id", "node").join(
        clusters, "node", "left_semi"
    )
    # Estimate the shingle count at about six bytes per word, including the trailing space.
    block_fraction = F.octet_length("text") / 6 / _SHINGLES_PER_BLOCK
    weight = F.greatest(block_fraction, F.lit(1 / _TEXTS_PER_BLOCK))
    matcher = partial(_build_exact_matcher, threshold, shingle_words)
    return linking.link_groups(clusters, save(nodes.distinct()), weight, matcher, save)


def _build_exact_matcher(
    threshold: float, shingle_words: int, rows: pa.RecordBatch
) -> Callable:
    """Build an exact Jaccard predicate, encoding shingles as word ids to avoid hash collisions."""
    words = split_words(pc.ascii_lower(rows["text"]))
    starts = _shingle_starts(words, shingle_words)
    word_offsets = np.arange(shingle_words)
    word_ids = words.ids.take(starts[:, None] + word_offsets, mode="clip")
    word_ids[word_offsets >= words.remaining()[starts, None]] = -1
    shingles = binary_array(word_ids, np.full(len(starts), shingle_words))
    return make_jaccard_predicate(shingles, words.rows[starts], len(rows), threshold)
