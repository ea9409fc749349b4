"""Tokenize documents and split the token ids into pieces that fit a context window."""

import json
from functools import partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from weekpulse.llm import corpus
from weekpulse.llm.batches import (
    Batches,
    binary_array,
    flatten_bytes,
    rebatch_by_bytes,
    expand_ranges,
)

# Bytes of text per batched cache lookup, and uncached words per tokenizer call.
_BYTES_AT_ONCE, _WORDS_AT_ONCE = 3 * 2**20, 64
_WORD_CACHE_SIZE = 2**20
_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, window: int, end_id: int
) -> DataFrame:
    """Tokenize each row, append ``end_id``, and split the ids into full windows and a remainder.

    Each piece has the ``doc_id``, its ``start`` and ``length`` within the ``doc_tokens`` total, and
    its ``ids`` as little-endian uint32 values. A null or empty text yields only ``end_id``.
    Rows are processed independently, regardless of ``doc_id``. ``tokenizer_file`` uses the
    ``tokenizers`` library format and is read only on the driver.
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )
    texts = docs.select(
        docs["doc_id"].cast("long"), corpus.text_or_empty().alias("text")
    )
    return texts.mapInArrow(
        partial(_tokenize_batches, definition, window, end_id), _PIECE_SCHEMA
    )


class Encoder:
    """Tokenizer wrapper that caches token ids per distinct word where possible.

    A plain byte-level tokenizer always starts a new token at a space before a visible character,
    so texts can be split there and rejoined in any order. Other tokenizers encode whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        self._is_wordwise = _starts_tokens_at_spaces(config)

        # UTF-8 characters with these leading bytes may be whitespace.
        self._opens_word = ~np.isin(
            np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
        )
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token in config["added_tokens"]:
            content = token["content"].encode()
            self._token_bytes[token["id"]], self._opens_word[content[0]] = (
                len(content),
                False,
            )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each text."""
        if not self._is_wordwise:
            id_lists = list(map(self._ids, texts.to_pylist()))
            return np.fromiter(chain(*id_lists), np.uint32), np.array(
                list(map(len, id_lists))
            )
        words, word_offsets = self._split(texts)
        cache_indices = self._learn(words.dictionary)
        ids_per_word = self._ids_of_words.take(cache_indices).take(words.indices)
        return ids_per_word.flatten().to_numpy(), np.diff(
            ids_per_word.offsets.to_numpy()[word_offsets]
        )

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_binary())
        self._ids_of_words = pa.array([], pa.large_list(pa.uint32()))

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, encoding and caching any misses."""
        if len(self._words) > _WORD_CACHE_SIZE:
            self._forget()
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = (word_indices >= 0).nonzero()[
            0
        ]
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids_of_words = pa.concat_arrays(
            [self._ids_of_words, self._encode_words(new_words)]
        )
        return cache_indices

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _is_cut(self, data: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        np.equal(data[:-1], ord(" "), out=is_boundary[:-2])
        is_boundary[:-2] &= self._opens_word[data[1:]]
        return is_boundary

    def _split(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        data, offsets = flatten_bytes(texts)
        is_boundary = self._is_cut(data)
        is_boundary[offsets] = True
        boundaries = is_boundary.nonzero()[0]
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        words = pa.Array.from_buffers(pa.large_binary(), len(boundaries) - 1, buffers)
        return words.dictionary_encode(), boundaries.searchsorted(offsets)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(words)
        can_concatenate = self._is_cut(data)[offsets[:-1]] & (np.diff(offsets) > 1)
        can_concatenate[::_WORDS_AT_ONCE] = False
        chunk_offsets = [*offsets[:-1][~can_concatenate].tolist(), len(data)]
        content = data.tobytes()
        id_lists = (
            self._ids(content[start:stop].decode())
            for start, stop in pairwise(chunk_offsets)
        )
        ids = np.fromiter(chain.from_iterable(id_lists), np.uint32)
        token_offsets = np.cumsum(self._token_bytes[ids]).searchsorted(offsets, "right")
        return pa.LargeListArray.from_arrays(token_offsets, ids)


def _starts_tokens_at_spaces(config: dict) -> bool:
    byte_level_config = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }
    added_tokens = config["added_tokens"]
    return (
        config["normalizer"] is None
        and byte_level_config.items() <= (config["pre_tokenizer"] or {}).items()
        and not config["model"].get("end_of_word_suffix")
        and not config["model"].get("continuing_subword_prefix")
        and not any(
            " " in token["content"] or token["lstrip"] or token["rstrip"]
            for token in added_tokens
        )
    )


def _tokenize_batches(
    definition: Broadcast, window: int, end_id: int, batches: Batches
) -> Batches:
    encoder = None
    for batch in rebatch_by_bytes(batches, "text", _BYTES_AT_ONCE):
        encoder = encoder or Encoder(definition.value)
        ids, counts = encoder.encode(batch["text"])
        ids = np.insert(ids, np.cumsum(counts), end_id)
        counts = counts + 1
        n_pieces = -(-counts // window)
        row_indices = np.arange(len(counts)).repeat(n_pieces)
        starts = expand_ranges(np.zeros_like(counts), n_pieces) * window
        lengths = np.minimum(counts[row_indices] - starts, window)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "start": starts,
                "length": lengths,
                "doc_tokens": counts[row_indices],
                "ids": binary_array(ids.astype("<u4", copy=False), lengths),
            }
        )
