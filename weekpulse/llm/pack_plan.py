"""Histogram-based sequence packing: choose patterns and repeat counts (Krell et al., 2021).

The cost depends on the number of length buckets, not on the number of pieces.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np

Pattern = tuple[int, ...]


def plan_packs(histogram: np.ndarray, max_depth: int) -> Counter[Pattern]:
    """Return length patterns and repeat counts that cover the histogram exactly.

    ``histogram[n]`` counts the pieces of length ``n``, and its last index is the pack capacity.
    Non-negative least squares selects from the patterns of at most ``max_depth`` pieces that fill
    a pack. The resulting counts are rounded, and the remaining pieces are packed greedily.
    """
    capacity = len(histogram) - 1
    patterns = list(enumerate_exact_patterns(capacity, max_depth, capacity))
    padded = np.array(
        [pattern + (0,) * (max_depth - len(pattern)) for pattern in patterns]
    )
    selected, repeats = solve_pattern_counts(padded, histogram.astype(float))

    packs, remaining = Counter(), histogram.tolist()
    for idx in np.argsort(-repeats, kind="stable"):
        pattern = patterns[selected[idx]]
        max_repeats = min(
            remaining[length] // pattern.count(length) for length in pattern
        )
        packs[pattern] = min(round(repeats[idx]), max_repeats)
        for length in pattern:
            remaining[length] -= packs[pattern]
    return packs + pack_best_fit(remaining)


def enumerate_exact_patterns(
    capacity: int, max_depth: int, max_length: int
) -> Iterator[Pattern]:
    """Yield all descending patterns that sum to ``capacity`` within the depth and length limits."""
    if capacity == 0:
        yield ()
        return
    for length in range(min(capacity, max_length), (capacity - 1) // max_depth, -1):
        yield from (
            (length, *rest)
            for rest in enumerate_exact_patterns(
                capacity - length, max_depth - 1, length
            )
        )


def solve_pattern_counts(
    patterns: np.ndarray, target: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return selected pattern indices and repeat counts using the Lawson-Hanson active-set method.

    The solution has no more patterns than there are lengths, so the rounding loss is small. Zeros
    in a row of ``patterns`` are padding.
    """
    one_hot = np.diag(np.arange(len(target)) > 0).astype(float)
    selected = np.empty(0, int)
    repeats = np.empty(0)
    residual = target @ one_hot
    tolerance = 1e-9 * max(1.0, target.max())
    # The iteration cap only guards against cycling from rounding errors. Every iterate is feasible.
    for _ in range(20 * len(target)):
        gains = residual[patterns].sum(axis=1)
        gains[selected] = 0
        if gains.max() <= tolerance:
            break
        selected = np.append(selected, gains.argmax())
        repeats = np.append(repeats, 0.0)
        while True:
            counts = one_hot[patterns[selected]].sum(axis=1)
            solution = np.linalg.solve(counts @ counts.T, counts @ target)
            negative = (solution < 0).nonzero()[0]
            if not len(negative):
                break
            step_sizes = repeats[negative] / (repeats[negative] - solution[negative])
            repeats = np.maximum(repeats + step_sizes.min() * (solution - repeats), 0)
            drop_idx = negative[step_sizes.argmin()]
            selected = np.delete(selected, drop_idx)
            repeats = np.delete(repeats, drop_idx)
        repeats = solution
        residual = target @ one_hot - solution @ counts
    return selected, repeats


def pack_best_fit(histogram: list[int]) -> Counter[Pattern]:
    """Pack pieces using best-fit decreasing, updating identical packs in bulk."""
    capacity = len(histogram) - 1
    by_free_space: dict[int, list[tuple[Pattern, int]]] = defaultdict(list)
    by_free_space[capacity].append(((), sum(histogram)))
    for length in range(capacity, 0, -1):
        remaining = histogram[length]
        while remaining:
            space = next(
                space for space in range(length, capacity + 1) if by_free_space[space]
            )
            pattern, n_packs = by_free_space[space].pop()
            per_pack = min(space // length, remaining)
            n_filled = min(n_packs, remaining // per_pack)
            by_free_space[space - per_pack * length].append(
                (pattern + (length,) * per_pack, n_filled)
            )
            if n_filled < n_packs:
                by_free_space[space].append((pattern, n_packs - n_filled))
            remaining -= per_pack * n_filled
    packs = Counter()
    for space in range(capacity):
        for pattern, n_packs in by_free_space[space]:
            packs[pattern] += n_packs
    return packs
