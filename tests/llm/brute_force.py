"""Brute-force reference implementations of the corpus operators."""

import re
from collections.abc import Callable
from itertools import combinations, groupby


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def shingle_set(text: str | None) -> set[tuple]:
    words = split_words(lower_ascii(text))
    return (
        {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}
        if words
        else set()
    )


def jaccard(left: set, right: set) -> float:
    n_shared = len(left & right)
    return n_shared and n_shared / (len(left) + len(right) - n_shared)


def components(items: list[tuple], is_linked: Callable) -> dict:
    """Map each id to the smallest id in its connected component.

    ``items`` holds ``(id, value)`` pairs. Two items share an edge if ``is_linked`` is true for
    their values.
    """
    items = [item for item in items if item[0] is not None]
    roots = {key: key for key, _ in items}
    for (key, value), (other_key, other_value) in combinations(items, 2):
        if roots[key] != roots[other_key] and is_linked(value, other_value):
            min_root, max_root = sorted((roots[key], roots[other_key]))
            roots = {
                k: min_root if root == max_root else root for k, root in roots.items()
            }
    return roots | {None: None}


def remove_repeated_spans(rows: list[tuple], window: int) -> list[tuple]:
    """Return ``(doc_id, removed spans, remaining bytes)`` for each ``(doc_id, text)`` row."""
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                duplicate_mask[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        spans, offset = [], 0
        for is_duplicate, run in groupby(duplicate_mask):
            length = len(list(run))
            spans += [(offset, offset + length)] * is_duplicate
            offset += length
        results[doc_id, text] = spans, bytes(
            b for b, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
    return [(doc_id, *results[doc_id, text]) for doc_id, text in rows]
