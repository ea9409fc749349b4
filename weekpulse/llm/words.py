"""Vectorized word splitting, n-grams and 64-bit hashing for batches of texts."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from weekpulse.llm.batches import binary_array, flatten_bytes, lengths_to_offsets

_PUNCTUATION_TO_SPACE = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)], np.uint8
)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, in order, encoded as indices into the batch's vocabulary."""

    vocabulary: pa.Array
    ids: np.ndarray
    rows: np.ndarray
    counts: np.ndarray

    def hashes(self) -> np.ndarray:
        return string_hashes(self.vocabulary)[self.ids]

    def remaining(self) -> np.ndarray:
        """Return the number of words from each position to the end of its text, inclusive."""
        return np.repeat(np.cumsum(self.counts), self.counts) - np.arange(len(self.ids))

    def is_first(self) -> np.ndarray:
        return np.diff(self.rows, prepend=-1) != 0

    def ngrams(self, hashes: np.ndarray, n: int) -> np.ndarray:
        """Hash the n-gram starting at each word, truncated at the end of its text."""
        remaining, ngram_hashes = self.remaining(), hashes
        for offset in range(1, n):
            ngram_hashes = splitmix64(ngram_hashes) + np.roll(hashes, -offset) * (
                remaining > offset
            )
        return splitmix64(ngram_hashes)


def split_words(texts: pa.Array) -> Words:
    """Split texts into words on ASCII whitespace."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.dictionary_encode()
    ids = encoded.indices.to_numpy()
    row_indices = pc.list_parent_indices(token_lists).to_numpy()[is_word]
    return Words(
        encoded.dictionary,
        ids[is_word],
        row_indices,
        np.bincount(row_indices, minlength=len(texts)),
    )


def split_normalized_words(texts: pa.Array) -> Words:
    """Split texts into lowercase words on ASCII whitespace and punctuation."""
    data, offsets = flatten_bytes(texts)
    cleaned_texts = binary_array(_PUNCTUATION_TO_SPACE[data], np.diff(offsets)).view(
        pa.string()
    )
    words = split_words(cleaned_texts)
    return Words(pc.utf8_lower(words.vocabulary), words.ids, words.rows, words.counts)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 output function, a bijective mix of uint64 values."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def string_hashes(strings: pa.Array) -> np.ndarray:
    """Hash each string by summing the hashes of its (position, byte) pairs."""
    data, offsets = flatten_bytes(strings)
    positions = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(splitmix64((positions << 8 | data).view(np.uint64)), out=prefix_sums[1:])
    return np.diff(prefix_sums[offsets])


def sorted_sets(
    values: np.ndarray, row_indices: np.ndarray, n_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's sorted distinct values and their count. ``row_indices`` must be ascending."""
    values = values.copy()
    for start, stop in pairwise(lengths_to_offsets(np.bincount(row_indices)).tolist()):
        values[start:stop].sort()
    is_first_occurrence = np.diff(row_indices, prepend=-1) != 0
    is_first_occurrence[1:] |= values[1:] != values[:-1]
    return values[is_first_occurrence], np.bincount(
        row_indices[is_first_occurrence], minlength=n_rows
    )
