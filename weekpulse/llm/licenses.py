"""Detect short license notices in text, using fuzzy matching to tolerate typos.

A notice that allows k edits is split into k + 1 seeds, so any match must contain at least one seed
exactly. A single Aho-Corasick pass finds all seeds, and the ``regex`` library's fuzzy matching
runs only around those hits.
"""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from weekpulse.llm import corpus
from weekpulse.llm.batches import Batches, rebatch_by_bytes


@dataclass(frozen=True, order=True)
class Notice:
    """A license label, the phrase that identifies it, and the maximum edit distance for a match."""

    label: str
    phrase: str
    max_edits: int


# Phrases commonly used to declare a license. Abbreviations that are one letter away from
# another license require an exact match.
CORE_NOTICES = (
    Notice("mit", "under the mit license", 1),
    Notice("apache-2", "apache license version 2", 2),
    Notice("cc-by-nc", "cc by nc", 0),
)
NOTICES = (
    *CORE_NOTICES,
    Notice("mit", "permission is hereby granted free of charge", 4),
    Notice("cc-by-nc", "creative commons attribution noncommercial", 3),
    Notice("cc-by-sa", "cc by sa", 0),
    Notice("cc-by-sa", "creative commons attribution sharealike", 3),
    Notice("bsd", "redistribution and use in source and binary forms", 4),
    Notice("gpl", "gnu general public license", 2),
    Notice("lgpl", "gnu lesser general public license", 2),
    Notice("agpl", "gnu affero general public license", 2),
    Notice("mpl", "mozilla public license", 2),
    Notice("public-domain", "released into the public domain", 2),
    Notice("all-rights-reserved", "all rights reserved", 1),
)

# Words consist of digits, letters and any non-ASCII characters.
_WORD = regex.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_NUMBER = regex.compile(r"[0-9]+")
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()

_MATCH_TYPE = pa.struct(
    {
        "label": pa.string(),
        "phrase": pa.string(),
        "edits": pa.int32(),
        "word": pa.int64(),
        "start": pa.int64(),
        "stop": pa.int64(),
    }
)
_RESULT_SCHEMA = """doc_id long, n_words long, matches array<struct<
    label: string, phrase: string, edits: int, word: long, start: long, stop: long>>"""


def scan_notices(docs: DataFrame, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words`` and license notice ``matches`` in text order.

    ASCII case and punctuation do not count as edits. A match must cover whole words and preserve
    the notice's digits, since a different number means a different license. Each match has the
    ``label``, the ``phrase``, the number of ``edits``, the zero-based index of its first ``word``,
    and ``start`` and ``stop`` code point offsets. Texts are never truncated, and a null or empty
    text has no words or matches. Rows are scanned independently, regardless of their ids.
    """
    if not notices or any(
        len(_normalize_text(notice.phrase)) <= notice.max_edits for notice in notices
    ):
        raise ValueError(
            "give at least one notice, each with more characters than edits"
        )
    texts = docs.select(
        docs["doc_id"].cast("long"), corpus.text_or_empty().alias("text")
    )
    return texts.mapInArrow(partial(_scan, tuple(notices)), _RESULT_SCHEMA)


@dataclass(frozen=True, order=True)
class _Span:
    begin: int
    edits: int
    end: int


class _Searcher:
    """Finds notices in normalized text: lowercase words separated by single spaces."""

    def __init__(self, notices: Sequence[Notice]):
        self._phrases = {notice: _normalize_text(notice.phrase) for notice in notices}
        self._patterns = {}
        self._seeds = ahocorasick.Automaton()
        seed_index = defaultdict(list)
        for notice, phrase in self._phrases.items():
            n_seeds = notice.max_edits + 1
            for start, stop in pairwise(
                len(phrase) * i // n_seeds for i in range(n_seeds + 1)
            ):
                seed_index[phrase[start:stop]].append((notice, stop))
            self._patterns[notice] = [
                regex.compile(f" (?:{regex.escape(phrase)}){{e<={edits}}} ")
                for edits in range(n_seeds)
            ]
        for seed, occurrences in seed_index.items():
            self._seeds.add_word(seed, occurrences)
        self._seeds.make_automaton()

    def search(self, normalized: str) -> Iterator[tuple[_Span, Notice]]:
        padded = f" {normalized} "
        candidates = defaultdict(set)
        for end_index, occurrences in self._seeds.iter(normalized):
            for notice, seed_stop in occurrences:
                candidates[notice].add(end_index + 1 - seed_stop)
        for notice, starts in candidates.items():
            spans = {self._verify(padded, notice, start) for start in starts} - {None}
            yield from ((span, notice) for span in _resolve_overlapping_spans(spans))

    def _verify(self, padded: str, notice: Notice, start: int) -> _Span | None:
        """Return the match with the fewest edits that begins near ``start``, or None."""
        phrase = self._phrases[notice]
        numbers = _NUMBER.findall(phrase)
        for edits, pattern in enumerate(self._patterns[notice]):
            # The pattern includes a space on each side, so it matches whole words.
            low = max(0, start - edits)
            high = start + len(phrase) + edits + 2
            match = pattern.search(padded, low, high)
            if match and (not numbers or _NUMBER.findall(match[0]) == numbers):
                return _Span(match.start(), sum(match.fuzzy_counts), match.end() - 2)
        return None


def _resolve_overlapping_spans(spans: set[_Span]) -> list[_Span]:
    """Keep all exact matches and resolve other overlaps in favour of the fewest edits."""
    resolved: list[_Span] = []
    for span in sorted(spans):
        if (
            not resolved
            or span.begin >= resolved[-1].end
            or span.edits == resolved[-1].edits == 0
        ):
            resolved.append(span)
        elif span.edits < resolved[-1].edits:
            resolved[-1] = span
    return resolved


def _normalize_text(text: str) -> str:
    return b" ".join(text.encode().translate(_NORMALIZATION_TABLE).split()).decode()


def _scan(notices: Sequence[Notice], batches: Batches) -> Batches:
    searcher = _Searcher(notices)
    for batch in rebatch_by_bytes(batches, "text"):
        n_words, matches = [], []
        for text in batch["text"].to_pylist():
            normalized = _normalize_text(text)
            hits = sorted(searcher.search(normalized))
            n_words.append(normalized.count(" ") + 1 if normalized else 0)
            matches.append(
                list(_locate_matches(hits, normalized, text)) if hits else []
            )
        match_array = pa.array(matches, pa.list_(_MATCH_TYPE))
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "n_words": n_words, "matches": match_array}
        )


def _locate_matches(
    hits: list[tuple[_Span, Notice]], normalized: str, text: str
) -> Iterator[tuple]:
    """Yield matches with their offsets mapped back to the original text."""
    word_starts = [0, *accumulate(len(word) + 1 for word in normalized.split(" "))]
    word_spans = [word.span() for word in _WORD.finditer(text)]
    for span, notice in hits:
        first = bisect_left(word_starts, span.begin)
        last = bisect_left(word_starts, span.end) - 1
        yield notice.label, notice.phrase, span.edits, first, word_spans[first][
            0
        ], word_spans[last][1]
