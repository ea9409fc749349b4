"""Quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

The update rule follows McMahan et al. (2013). Word-shape n-grams are also used as features, so
low-quality text is still detected when its words are out of vocabulary.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from weekpulse.llm.batches import binary_array, flatten_bytes, lengths_to_offsets
from weekpulse.llm.classifiers import (
    N_FEATURES,
    Examples,
    SampleLimits,
    SparseRows,
    hashed_counts,
    sigmoid,
    training_sample,
)
from weekpulse.llm.words import Words, splitmix64, split_words, string_hashes

_SHAPE_OF_BYTE = np.arange(256, dtype=np.uint8)
_SHAPE_OF_BYTE[ord("0") : ord("9") + 1] = ord("0")
_SHAPE_OF_BYTE[ord("A") : ord("Z") + 1] = ord("A")
_SHAPE_OF_BYTE[ord("a") : ord("z") + 1] = _SHAPE_OF_BYTE[128:] = ord("a")


@dataclass(frozen=True)
class FtrlSettings:
    """FTRL hyperparameters. The learning rate is ``alpha / (beta + sqrt(sum(gradient**2)))``."""

    alpha: float = 1.0
    beta: float = 0.5
    l1: float = 0.1
    l2: float = 0.01
    passes: int = 5


@dataclass(frozen=True)
class QualityModel:
    """Sparse logistic regression model with one weight per hashed n-gram."""

    weights: np.ndarray
    bias: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        rows = ngram_features(texts)
        return sigmoid(
            self.bias + rows.row_sums(self.weights[rows.features] * rows.values)
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    settings: FtrlSettings = FtrlSettings(),
    bound: SampleLimits = SampleLimits(),
) -> QualityModel:
    """Fit the model on a sample of documents with a ``label`` of 0 or 1, limited by ``bound``.

    See ``classifiers.training_sample`` for label and row edge cases. A text without words has no
    features and is scored by the bias alone. With no labelled text, every score is 0.5.
    """
    return fit_ftrl(training_sample(docs, labels, ngram_features, bound), settings)


def ngram_features(texts: pa.Array) -> SparseRows:
    """Compute square-root term frequencies for unigrams and bigrams of words and word shapes."""
    words = split_words(texts)
    starts_bigram = words.remaining() > 1
    terms = []
    for hashes in (words.hashes(), _shape_hashes(words)):
        terms.append((words.rows, hashes))
        terms.append(
            (words.rows[starts_bigram], words.ngrams(hashes, 2)[starts_bigram])
        )
    counts = hashed_counts(terms, len(texts))
    frequencies = counts.values / words.counts.astype(np.float32).repeat(
        counts.lengths()
    )
    return SparseRows(counts.offsets, counts.features, np.sqrt(frequencies))


def fit_ftrl(examples: Examples, settings: FtrlSettings) -> QualityModel:
    """Fit logistic regression with online FTRL-Proximal updates, one example at a time."""
    z_sums = np.zeros(N_FEATURES + 1)
    grad_sq_sums = np.zeros(N_FEATURES + 1)

    def compute_weights(z: np.ndarray, grad_sq: np.ndarray) -> np.ndarray:
        thresholded = z - np.clip(z, -settings.l1, settings.l1)
        return -thresholded / (
            (settings.beta + np.sqrt(grad_sq)) / settings.alpha + settings.l2
        )

    rows = examples.rows
    rng = np.random.default_rng(0)
    for _ in range(settings.passes):
        for row in rng.permutation(len(rows)):
            entries = slice(rows.offsets[row], rows.offsets[row + 1])
            features = np.append(rows.features[entries], N_FEATURES)
            values = np.append(rows.values[entries], 1.0)
            z, grad_sq = z_sums[features], grad_sq_sums[features]
            weights = compute_weights(z, grad_sq)
            error = sigmoid(weights @ values) - examples.labels[row]
            gradient = examples.weights[row] * error * values
            grad_sq_sums[features] = new_grad_sq = grad_sq + gradient**2
            sigma = (np.sqrt(new_grad_sq) - np.sqrt(grad_sq)) / settings.alpha
            z_sums[features] = z + gradient - sigma * weights
    weights = compute_weights(z_sums, grad_sq_sums)
    return QualityModel(weights[:-1].astype(np.float32), float(weights[-1]))


def _shape_hashes(words: Words) -> np.ndarray:
    """Hash word shapes (``Hello!!`` becomes ``Aa!``). Consecutive repeats get a special shape."""
    data, offsets = flatten_bytes(words.vocabulary)
    char_classes = _SHAPE_OF_BYTE[data]
    is_run_start = np.ones(len(data) + 1, bool)
    is_run_start[1:-1] = char_classes[1:] != char_classes[:-1]
    is_run_start[offsets] = True
    shapes = binary_array(
        char_classes[is_run_start[:-1]],
        np.diff(lengths_to_offsets(is_run_start)[offsets]),
    )
    is_new_word = (words.ids != np.roll(words.ids, 1)) | words.is_first()
    return splitmix64(string_hashes(shapes)[words.ids] * is_new_word)
