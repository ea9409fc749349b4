"""A toxicity classifier: a factorization machine (Rendle, 2010) over hashed terms.

Every term has a weight and a latent vector, and each pair of terms in a text contributes the dot
product of their vectors. This captures interactions: an insult combined with a mention of a group
can raise the score even if neither does alone.

A few words can make a text toxic regardless of its length. A term's feature value therefore adds
its salience, the confidence that it is associated with toxic training texts, to a length-normalized
base value.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from weekpulse.llm.batches import lengths_to_offsets
from weekpulse.llm.classifiers import (
    N_FEATURES,
    Examples,
    SampleLimits,
    SparseRows,
    hashed_counts,
    sigmoid,
    training_sample,
)
from weekpulse.llm.words import split_normalized_words, splitmix64, string_hashes

_STEM_LENGTHS = (4, 5, 6, 7)
# Cap on the per-text term count that multiplies a term's salience.
_MAX_TERM_COUNT = 3
# Z-score for the Wilson lower bound on a term's toxicity rate.
_WILSON_Z = 1.5


@dataclass(frozen=True)
class FactorizationMachineSettings:
    """Hyperparameters: factor count, L2 penalty, AdaGrad schedule and minimum document frequency."""

    n_factors: int = 4
    rate: float = 2.0
    factor_rate: float = 0.1
    l2: float = 0.1
    batch_rows: int = 128
    n_steps: int = 300
    min_texts: int = 2


@dataclass(frozen=True)
class Lexicon:
    """Document frequencies of each known term in toxic and clean texts.

    ``term_of`` maps a hashed feature to its term index, or to -1 for unknown terms.
    """

    term_of: np.ndarray
    n_toxic: np.ndarray
    n_clean: np.ndarray

    def inputs(
        self, counts: SparseRows, labels: np.ndarray | None = None
    ) -> SparseRows:
        """Return each row's known terms with their feature values.

        Pass ``labels`` for training rows. Each row is then excluded from its own terms' counts
        (leave-one-out); otherwise every rare word in a toxic text would leak the label.
        """
        terms = self.term_of[counts.features]
        is_known = terms >= 0
        offsets = lengths_to_offsets(is_known)[counts.offsets]
        terms = terms[is_known]
        n_toxic = self.n_toxic[terms]
        n_clean = self.n_clean[terms]
        if labels is not None:
            entry_labels = labels.astype(np.float32).repeat(np.diff(offsets))
            n_toxic = np.maximum(n_toxic - entry_labels, 0)
            n_clean = np.maximum(n_clean - 1 + entry_labels, 0)
        base_rate = self.n_toxic.sum() / (self.n_toxic.sum() + self.n_clean.sum() + 1)
        capped_counts = np.minimum(counts.values[is_known], _MAX_TERM_COUNT)
        length_norms = (np.maximum(counts.lengths(), 1) ** -0.5).repeat(
            np.diff(offsets)
        )
        values = capped_counts * _salience(n_toxic, n_clean, base_rate) + length_norms
        return SparseRows(offsets, terms, values.astype(np.float32))


@dataclass(frozen=True)
class FactorizationMachine:
    """A model with a global bias, plus a weight and a latent vector per lexicon term."""

    lexicon: Lexicon
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        margins, _ = self.margins(self.lexicon.inputs(term_counts(texts)))
        return sigmoid(margins)

    def margins(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's log odds and, per entry, the sum of its row's other scaled vectors."""
        scaled = self.factors[rows.features] * rows.values[:, None]
        other_sums = (
            rows.row_sums(scaled).astype(np.float32).repeat(rows.lengths(), axis=0)
            - scaled
        )
        interactions = np.einsum("ij,ij->i", scaled, other_sums) / 2
        return (
            self.bias
            + rows.row_sums(self.weights[rows.features] * rows.values + interactions),
            other_sums,
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    settings: FactorizationMachineSettings = FactorizationMachineSettings(),
    bound: SampleLimits = SampleLimits(),
) -> FactorizationMachine:
    """Fit the model on a sample, limited by ``bound``, of documents with a ``label`` of 0 or 1.

    See ``classifiers.training_sample`` for how irregular labels and rows are handled. A text with
    no known terms is scored by the bias alone. If there are no labelled texts, every score is 0.5.
    """
    return fit_factorization_machine(
        training_sample(docs, labels, term_counts, bound), settings
    )


def term_counts(texts: pa.Array) -> SparseRows:
    """Count hashed words and word prefixes, which act as stems shared by inflected forms."""
    words = split_normalized_words(texts)
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()
    terms = [(words.rows, words.hashes())]
    for length in _STEM_LENGTHS:
        stem_hashes = string_hashes(
            pc.utf8_slice_codeunits(words.vocabulary, 0, length)
        )
        has_stem = (word_lengths >= length)[words.ids]
        terms.append(
            (words.rows[has_stem], splitmix64(stem_hashes)[words.ids[has_stem]])
        )
    return hashed_counts(terms, len(texts))


def fit_factorization_machine(
    examples: Examples, settings: FactorizationMachineSettings
) -> FactorizationMachine:
    """Minimise the logistic loss with mini-batch AdaGrad and an L2 penalty on the latent vectors."""
    rng = np.random.default_rng(0)
    model = _init_model(examples, settings, rng)
    n_examples = len(examples.rows)
    n_terms = len(model.weights)
    batch_size = min(settings.batch_rows, n_examples)
    bias_optimizer = _AdaGrad(model.bias, settings.rate)
    weight_optimizer = _AdaGrad(model.weights, settings.rate)
    factor_optimizer = _AdaGrad(model.factors, settings.factor_rate)

    for _ in range(settings.n_steps if batch_size else 0):
        batch_indices = rng.choice(n_examples, batch_size, replace=False)
        batch = model.lexicon.inputs(
            examples.rows.take(batch_indices), examples.labels[batch_indices]
        )
        margins, other_sums = model.margins(batch)
        errors = (sigmoid(margins) - examples.labels[batch_indices]) * examples.weights[
            batch_indices
        ]
        entry_grads = errors.repeat(batch.lengths()) * batch.values
        factor_grads = settings.l2 * batch_size / n_examples * model.factors
        for factor in range(settings.n_factors):
            factor_grads[:, factor] += np.bincount(
                batch.features, entry_grads * other_sums[:, factor], n_terms
            )
        bias_optimizer.step(errors.sum())
        weight_optimizer.step(np.bincount(batch.features, entry_grads, n_terms))
        factor_optimizer.step(factor_grads)
    return model


class _AdaGrad:
    """In-place optimizer whose per-parameter step size shrinks as squared gradients accumulate."""

    def __init__(self, params: np.ndarray, learning_rate: float):
        self._values = params
        self._rate = learning_rate
        self._squares = np.ones_like(params)

    def step(self, gradient: np.ndarray) -> None:
        self._squares += gradient**2
        self._values -= self._rate * gradient / np.sqrt(self._squares)


def _init_model(
    examples: Examples, settings: FactorizationMachineSettings, rng: np.random.Generator
) -> FactorizationMachine:
    n_clean, n_toxic = np.zeros((2, N_FEATURES), np.float32)
    features_per_text = np.split(examples.rows.features, examples.rows.offsets[1:-1])
    for features, label, weight in zip(
        features_per_text, examples.labels, examples.weights
    ):
        (n_toxic if label else n_clean)[features] += weight
    known_features = ((n_toxic + n_clean).round(3) >= settings.min_texts).nonzero()[0]
    feature_to_term = np.full(N_FEATURES, -1, np.int32)
    feature_to_term[known_features] = np.arange(len(known_features))
    return FactorizationMachine(
        Lexicon(feature_to_term, n_toxic[known_features], n_clean[known_features]),
        bias=np.zeros(1),
        weights=np.zeros(len(known_features), np.float32),
        factors=rng.normal(0, 0.05, (len(known_features), settings.n_factors)).astype(
            np.float32
        ),
    )


def _salience(n_toxic: np.ndarray, n_clean: np.ndarray, base_rate: float) -> np.ndarray:
    """Score from 0 to 1 how far a term's toxicity rate (Wilson lower bound) exceeds the base rate."""
    n_texts = n_toxic + n_clean
    spread = _WILSON_Z * np.sqrt(
        n_toxic * n_clean / np.maximum(n_texts, 1) + _WILSON_Z**2 / 4
    )
    lower_bound = (n_toxic + _WILSON_Z**2 / 2 - spread) / (n_texts + _WILSON_Z**2)
    return np.maximum((lower_bound - base_rate) / (1 - base_rate), 0)
