"""Utilities for splitting and regrouping Arrow record batches within a task."""

from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

CHUNK_BYTES = 2**20


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    boundaries = is_boundary.nonzero()[0]
    return boundaries[:-1], boundaries[1:] - boundaries[:-1]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand the given ranges into a flat array of positions."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def chunk_bounds(
    texts: pa.Array, n_bytes: int = CHUNK_BYTES
) -> Iterable[tuple[int, int]]:
    """Return the start row and row count of chunks of about ``n_bytes``, never splitting a text."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy() + 1, dtype=np.int64)
    return zip(*runs(end_offsets // n_bytes))


def rebatch_by_bytes(
    batches: Batches, column: str, n_bytes: int = CHUNK_BYTES
) -> Batches:
    """Split batches so that ``column`` holds about ``n_bytes`` per batch."""
    for batch in batches:
        for start, n_rows in chunk_bounds(batch[column], n_bytes):
            yield batch.slice(start, n_rows)
            # Workers are reused across tasks, and Arrow would otherwise retain this memory.
            pa.default_memory_pool().release_unused()


def rebatch_by_key(batches: Batches, key: str) -> Batches:
    """Yield one batch per value of the integer column ``key``. Rows must be sorted by that key.

    With many small groups this is far cheaper than having Spark send each one separately.
    """

    def iter_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = batch[key].to_numpy()
            for start, n_rows in zip(*runs(keys)):
                yield keys[start], batch.slice(start, n_rows)

    for _, group in groupby(iter_slices(), key=itemgetter(0)):
        yield pa.concat_batches([batch_slice for _, batch_slice in group])


def coalesce_batches(batches: Batches, n_batches: int = 256) -> Batches:
    """Concatenate batches to amortize the per-batch overhead of returning them to Spark."""
    while chunk := list(islice(batches, n_batches)):
        yield pa.concat_batches(chunk)


def binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build a binary array from consecutive slices of ``data``, with ``lengths`` in elements."""
    offsets = lengths_to_offsets(lengths) * data.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a string or binary array into bytes and offsets (see :func:`lengths_to_offsets`)."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]
