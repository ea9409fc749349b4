"""HyperMinHash sketches (Yu and Weber, 2017): MinHash in floating-point notation.

The high bits of a hash select a bucket. Each bucket's 16-bit register encodes its minimum hash:
six bits for the leading-zero count and ten for the bits after the leading one. Zero means empty.
"""

import numpy as np

from weekpulse.llm.batches import runs
from weekpulse.llm.words import splitmix64

_BUCKET_BITS, _MANTISSA_BITS = 8, 10
N_BUCKETS = 2**_BUCKET_BITS

# Lower bounds of the hashes with 0, 1, 2, ... leading zeros, scaled to [0, 1).
_OCTAVES = 0.5 ** np.arange(1, 33)


def sketch_sets(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build one row of registers per set. ``hashes`` concatenates the sets, each ascending."""
    register_ids = np.repeat(np.arange(len(sizes)) * N_BUCKETS, sizes)
    register_ids += (hashes >> (64 - _BUCKET_BITS)).astype(np.int64)
    min_indices, _ = runs(register_ids)
    fraction, exponent = np.frexp(
        (hashes[min_indices] << _BUCKET_BITS >> 12 | 1) / 2**52
    )
    mantissa = ((2 * fraction - 1) * 2**_MANTISSA_BITS).astype(np.int32)
    registers = np.zeros(len(sizes) * N_BUCKETS, np.uint16)
    registers[register_ids[min_indices]] = (1 - exponent) << _MANTISSA_BITS | mantissa
    return registers.reshape(-1, N_BUCKETS)


def estimate_jaccard(
    sketch: np.ndarray, size: int, other_sketches: np.ndarray, other_sizes: np.ndarray
) -> np.ndarray:
    """Estimate Jaccard similarity as the collision-corrected match rate of non-empty buckets."""
    n_nonempty = np.count_nonzero(other_sketches | sketch, axis=1)
    n_matching = np.count_nonzero(other_sketches == sketch, axis=1) - (
        N_BUCKETS - n_nonempty
    )
    return (n_matching - expected_collisions(size, other_sizes)) / np.maximum(
        n_nonempty, 1
    )


def expected_collisions(size: int, other_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between disjoint sets of these sizes.

    A bucket's minimum hash is approximately exponentially distributed, with a rate equal to the
    set's hashes per bucket. Two minima collide if they fall in the same mantissa step, whose width
    is constant within each octave (power-of-two interval).
    """
    rate = size / N_BUCKETS
    other_rates = other_sizes / N_BUCKETS
    tail_probs = np.exp(-np.outer(rate + other_rates, _OCTAVES))
    mean_step = (tail_probs - tail_probs**2) @ _OCTAVES / 2**_MANTISSA_BITS
    return N_BUCKETS * mean_step * rate * other_rates / (rate + other_rates)


def band_width(similarity: float, max_miss_rate: float) -> int:
    """Return the largest LSH band width that meets the false negative limit at ``similarity``."""
    widths = range(1, N_BUCKETS + 1)
    valid_widths = (
        n for n in widths if (1 - similarity**n) ** (N_BUCKETS // n) <= max_miss_rate
    )
    return max(valid_widths, default=1)


def band_keys(sketches: np.ndarray, width: int) -> np.ndarray:
    """Return one hash per LSH band of ``width`` registers for each sketch."""
    n_bands = N_BUCKETS // width
    bands = _densify(sketches)[:, : n_bands * width].reshape(
        len(sketches), width, n_bands
    )
    keys = splitmix64(np.arange(n_bands, dtype=np.uint64))
    for register in range(width):
        keys = splitmix64(keys + bands[:, register])
    return keys.view(np.int64)


def _densify(sketches: np.ndarray) -> np.ndarray:
    """Fill each empty bucket from the first non-empty bucket in its fixed probe sequence.

    This makes register matches between small sets reflect overlap rather than shared empty buckets.
    """
    densified = sketches.astype(np.uint32)
    rows, buckets = (sketches == 0).nonzero()
    for probe_offset in np.argsort(splitmix64(np.arange(N_BUCKETS, dtype=np.uint64))):
        if not len(rows):
            break
        probed_values = sketches[rows, (buckets + probe_offset) % N_BUCKETS]
        densified[rows, buckets] = probe_offset << 16 | probed_values
        rows = rows[probed_values == 0]
        buckets = buckets[probed_values == 0]
    return densified
