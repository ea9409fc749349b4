"""Shared text classifier utilities: feature hashing, bounded training samples and scoring."""

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from weekpulse.llm import corpus
from weekpulse.llm.batches import (
    Batches,
    binary_array,
    chunk_bounds,
    rebatch_by_bytes,
    lengths_to_offsets,
    expand_ranges,
    runs,
)
from weekpulse.llm.scratch import scratch_tables
from weekpulse.llm.words import split_words

FEATURE_BITS = 21
N_FEATURES = 2**FEATURE_BITS

_EXAMPLE_SCHEMA = (
    "id long, variant long, label double, family long, features binary, values binary"
)


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in CSR format: row ``i`` holds entries ``offsets[i]:offsets[i + 1]``."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def take(self, rows: np.ndarray) -> "SparseRows":
        lengths = self.offsets[rows + 1] - self.offsets[rows]
        entries = expand_ranges(self.offsets[rows], lengths)
        return SparseRows(
            lengths_to_offsets(lengths), self.features[entries], self.values[entries]
        )

    def row_sums(self, entry_values: np.ndarray) -> np.ndarray:
        sums = np.zeros((len(self), *entry_values.shape[1:]))
        is_nonempty = self.lengths() > 0
        sums[is_nonempty] = np.add.reduceat(
            entry_values, self.offsets[:-1][is_nonempty]
        )
        return sums


Featurizer = Callable[[pa.Array], SparseRows]


class Classifier(Protocol):
    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text."""


@dataclass(frozen=True)
class SampleLimits:
    """Maximum rows and text bytes in a training sample. Each label may use half of each limit."""

    n_rows: int = 40_000
    n_bytes: int = 32 * 2**20


@dataclass(frozen=True)
class Examples:
    """Labelled training examples. Exact and near duplicates share a total weight of one."""

    rows: SparseRows
    labels: np.ndarray
    weights: np.ndarray


def hashed_counts(
    terms: list[tuple[np.ndarray, np.ndarray]], n_rows: int
) -> SparseRows:
    """Count hashed features per row, given pairs of row indices and term hashes."""
    cell_keys = np.concatenate(
        [
            rows << FEATURE_BITS | hashes.view(np.int64) & N_FEATURES - 1
            for rows, hashes in terms
        ]
    )
    cell_keys.sort()
    run_starts, counts = runs(cell_keys)
    cell_keys = cell_keys[run_starts]
    offsets = cell_keys.searchsorted(np.arange(n_rows + 1) << FEATURE_BITS)
    return SparseRows(
        offsets,
        (cell_keys & N_FEATURES - 1).astype(np.int32),
        counts.astype(np.float32),
    )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def training_sample(
    docs: DataFrame, labels: DataFrame, featurizer: Featurizer, limits: SampleLimits
) -> Examples:
    """Sample and featurize untruncated labelled texts in id-hash order, up to ``limits``.

    ``labels`` has ``doc_id`` and ``label`` columns. Labels that are null, are not 0 or 1, or match
    no document are ignored. Conflicting labels for an id are resolved by majority vote, with ties
    going to 1. Duplicate rows count once. Texts over an eighth of the byte limit are excluded.
    """
    majority_labels = (
        labels.select("doc_id", F.col("label").cast("int"))
        .filter(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.round(F.avg("label")).alias("label"))
    )
    texts = docs.select(
        "doc_id", *corpus.identity(), corpus.text_or_empty().alias("text")
    )
    sizes = texts.select(
        "doc_id", *corpus.IDENTITY_COLUMNS, F.octet_length("text").alias("size")
    )
    sample_order = [F.xxhash64("id"), *corpus.IDENTITY_COLUMNS]
    with scratch_tables(docs.sparkSession) as save:
        eligible = sizes.join(majority_labels, "doc_id").filter(
            F.col("size") <= limits.n_bytes // 8
        )
        labelled = save(eligible.drop("doc_id").distinct())
        negatives, positives = (
            labelled.filter(F.col("label") == label)
            .orderBy(sample_order)
            .limit(limits.n_rows // 2)
            for label in (0, 1)
        )
        cumulative_bytes = F.sum("size").over(
            Window.partitionBy("label").orderBy(*sample_order)
        )
        candidates = negatives.union(positives).withColumn("n_bytes", cumulative_bytes)
        sampled_ids = F.broadcast(
            candidates.filter(F.col("n_bytes") <= limits.n_bytes // 2)
        )
        sample = texts.join(sampled_ids, corpus.IDENTITY_COLUMNS).select(
            *corpus.IDENTITY_COLUMNS, "label", "text"
        )
        examples = save(
            sample.distinct().mapInArrow(
                partial(_featurize, featurizer), _EXAMPLE_SCHEMA
            )
        )
        return _as_examples(sorted(examples.toLocalIterator()))


def score_documents(docs: DataFrame, model: Classifier) -> DataFrame:
    """Return each input row as a ``row`` struct with a ``score`` from 0 to 1 for its full text.

    The score is determined by the text alone, with null treated as an empty string. The model is
    serialized to every task; the fixed feature count bounds its size.
    """
    # Mark the UDF nondeterministic so a filter on the score does not evaluate it twice.
    score_udf = F.arrow_udf(
        lambda texts: _score(model, texts), "double"
    ).asNondeterministic()
    return docs.select(
        F.struct("*").alias("row"), score_udf(corpus.text_or_empty()).alias("score")
    )


def filter_by_score(docs: DataFrame, model: Classifier, min_score: float) -> DataFrame:
    """Return the rows that score at least ``min_score``, with their columns unchanged."""
    return (
        score_documents(docs, model).filter(F.col("score") >= min_score).select("row.*")
    )


def _as_examples(sample: list[Row]) -> Examples:
    rows = SparseRows(
        lengths_to_offsets([len(row.features) // 4 for row in sample]),
        np.frombuffer(b"".join(row.features for row in sample), np.int32),
        np.frombuffer(b"".join(row.values for row in sample), np.float32),
    )
    family_sizes = Counter(row.family for row in sample)
    weights = np.array([1 / family_sizes[row.family] for row in sample])
    return Examples(rows, np.array([row.label for row in sample]), weights)


def _score(model: Classifier, texts: pa.Array) -> pa.Array:
    chunks = (texts.slice(start, n_rows) for start, n_rows in chunk_bounds(texts))
    return pa.array(np.concatenate([[], *map(model.probabilities, chunks)]))


def _featurize(featurizer: Featurizer, batches: Batches) -> Batches:
    for batch in rebatch_by_bytes(batches, "text"):
        rows = featurizer(batch["text"])
        words = split_words(batch["text"])
        # Near duplicates are likely to share the same minimum shingle hash.
        min_hashes = np.full(len(batch), np.iinfo(np.int64).max)
        np.minimum.at(
            min_hashes, words.rows, words.ngrams(words.hashes(), 5).view(np.int64)
        )
        yield (
            batch.drop_columns("text")
            .append_column("family", pa.array(min_hashes))
            .append_column("features", binary_array(rows.features, rows.lengths()))
            .append_column("values", binary_array(rows.values, rows.lengths()))
        )
