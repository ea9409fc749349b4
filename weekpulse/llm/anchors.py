"""Minimizer-based text fragmentation that assigns identical byte windows the same key.

A window's anchor is its minimizer: the fixed-length substring with the smallest hash. It depends
only on the window's bytes, and adjacent windows usually share it. A fragment is a run of windows
with the same anchor, so every window of a text belongs to exactly one fragment.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from weekpulse.llm.batches import runs
from weekpulse.llm.suffix_array import uint64_view

# Windows hashed per step, sized so that indices fit in a hash's low bits and data in the CPU cache.
_STEP = 2**15
_NO_WINDOW = _STEP * 2 - 1
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Buffer fragments until they reach this many bytes to amortize the fixed per-chunk overhead.
_CHUNK_BYTES = 2**21

MIN_ANCHOR_BYTES, MAX_WINDOW_BYTES = 8, _STEP


@dataclass(frozen=True)
class Fragments:
    """Parallel arrays holding each fragment's anchor hash, start offset and window count."""

    anchors: np.ndarray
    begins: np.ndarray
    n_windows: np.ndarray


def iter_fragments(
    data: np.ndarray, offsets: np.ndarray, window_bytes: int, anchor_bytes: int
) -> Iterator[Fragments]:
    """Yield fragments of the concatenated texts in ``data``, in chunks of bounded size."""
    buffer, n_bytes = [], 0
    for anchors, starts, n_windows in _fragments_by_step(
        data, offsets, window_bytes, anchor_bytes
    ):
        buffer.append((anchors, starts, n_windows))
        n_bytes += n_windows.sum() + len(n_windows) * (window_bytes - 1)
        if n_bytes >= _CHUNK_BYTES:
            yield Fragments(*map(np.concatenate, zip(*buffer)))
            buffer, n_bytes = [], 0
    if buffer:
        yield Fragments(*map(np.concatenate, zip(*buffer)))


def _fragments_by_step(
    data: np.ndarray, offsets: np.ndarray, window_bytes: int, anchor_bytes: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    lengths = np.diff(offsets)
    n_windows = np.maximum(lengths - window_bytes + 1, 0)
    run_lengths = np.column_stack([n_windows, lengths - n_windows]).ravel()
    crosses_boundary = np.repeat(np.tile([False, True], len(lengths)), run_lengths)
    indices = np.arange(_STEP + window_bytes, dtype=np.uint64)

    for step_start in range(0, len(data) - window_bytes + 1, _STEP):
        hashes = _rolling_hashes(
            data[step_start : step_start + _STEP + window_bytes - 1], anchor_bytes
        )
        packed_keys = hashes & ~np.uint64(_NO_WINDOW)
        packed_keys |= indices[: len(packed_keys)]
        anchor_indices = _sliding_minimum(
            packed_keys, window_bytes - anchor_bytes + 1
        ).astype(np.uint16)
        anchor_indices[
            crosses_boundary[step_start : step_start + len(anchor_indices)]
        ] = _NO_WINDOW
        starts, counts = runs(anchor_indices)
        is_valid = anchor_indices[starts] != _NO_WINDOW
        starts = starts[is_valid]
        yield hashes[anchor_indices[starts]].view(
            np.int64
        ), step_start + starts, counts[is_valid]


def _doubling_shifts(width: int, target_width: int) -> Iterator[int]:
    """Yield shifts that grow a window to ``target_width`` by merging it with shifted copies."""
    while width < target_width:
        yield min(width, target_width - width)
        width *= 2


def _rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    hashes = uint64_view(data) * _ODD_MULTIPLIER
    for shift in _doubling_shifts(8, width):
        combined = hashes[:-shift] >> 29
        combined ^= hashes[:-shift]
        combined += hashes[shift:]
        combined *= _ODD_MULTIPLIER
        hashes = combined
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    for shift in _doubling_shifts(1, width):
        values = np.minimum(values[:-shift], values[shift:])
    return values
