"""Suffix array (SA-IS) and permuted longest common prefix (PLCP) construction for one shard.

Induced sorting follows Nong, Zhang and Chan (2009), and the PLCP array follows Kärkkäinen,
Manzini and Puglisi (2009). Induction is inherently sequential, but all slots before the first
unfilled one can be vectorized, which makes it fast enough in NumPy. Short blocks, such as those in
runs of one symbol or deep in the recursion, fall back to a plain loop.
"""

import numpy as np

from weekpulse.llm.batches import expand_ranges, runs

_UNFILLED = -1
_BLOCK_BITS = 15
# Below this block size, NumPy's per-call overhead makes a plain loop faster.
_SHORT_BLOCK = 128


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offsets of the byte array's suffixes, in lexicographic order."""
    symbols = np.zeros(len(data) + 1, np.int16)
    np.add(data, 1, out=symbols[:-1], dtype=np.int16)
    return _sort_suffixes(symbols)[1:] if len(data) else np.empty(0, np.int32)


def permuted_common_prefixes(data: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return each suffix's common prefix length with its lexicographic predecessor, in text order.

    If both suffixes are preceded by the same byte, the value is the previous position's minus one.
    Only the remaining (irreducible) values are computed by comparing bytes, eight at a time.
    """
    n = len(data)
    predecessors = np.full(n, n, np.int32)
    predecessors[suffixes[1:]] = suffixes[:-1]
    is_irreducible = (predecessors == 0) | (predecessors == n)
    is_irreducible[1:] |= data[:-1] != data[predecessors[1:] - 1]
    is_irreducible[:1] = True
    starts = is_irreducible.nonzero()[0].astype(np.int32)
    match_ends = np.zeros(n, np.int32)
    match_ends[starts] = starts + _common_prefix_lengths(
        data, starts, predecessors[starts]
    )
    return np.maximum.accumulate(match_ends) - np.arange(n, dtype=np.int32)


def uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view of each overlapping eight-byte window as a little-endian uint64."""
    return np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))


def _common_prefix_lengths(
    data: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    words = uint64_view(np.concatenate([data, np.zeros(8, np.uint8)]))
    max_lengths = len(data) - np.maximum(left, right)
    lengths = np.zeros_like(left)
    active_pairs = np.arange(len(left), dtype=np.int32)
    offset = 0
    while len(active_pairs):
        diff_bits = (
            words[left[active_pairs] + offset] ^ words[right[active_pairs] + offset]
        )
        trailing_zeros = np.bitwise_count(~diff_bits & (diff_bits - 1))
        lengths[active_pairs] += trailing_zeros >> 3
        offset += 8
        active_pairs = active_pairs[diff_bits == 0]
        active_pairs = active_pairs[max_lengths[active_pairs] > offset]
    return np.minimum(lengths, max_lengths)


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array. Requires at least two symbols, ending in a unique 0 sentinel."""
    is_s_type = _classify_suffixes(symbols)
    is_lms = np.concatenate([[False], is_s_type[1:] & ~is_s_type[:-1]])
    lms_positions = is_lms.nonzero()[0].astype(np.int32)
    buckets = _Buckets(symbols, is_s_type)

    order = buckets.induce(
        lms_positions[np.argsort(symbols[lms_positions], kind="stable")]
    )
    order = order[is_lms[order].nonzero()[0]]
    ranks = _rank_lms_substrings(symbols, lms_positions, order)
    if ranks.max() + 1 < len(ranks):
        order = lms_positions[_sort_suffixes(ranks)]
    return buckets.induce(order)


def _classify_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes (those smaller than the next). The last one is S-type."""
    is_s_type = np.append(symbols[:-1] < symbols[1:], True)
    ties = (symbols[:-1] == symbols[1:]).nonzero()[0]
    run_starts, run_lengths = runs(ties - np.arange(len(ties)))
    is_s_type[ties] = np.repeat(is_s_type[ties[run_starts] + run_lengths], run_lengths)
    return is_s_type


def _rank_lms_substrings(
    symbols: np.ndarray, lms_positions: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Return the rank of each leftmost S-type (LMS) substring, in text order."""
    by_position = np.zeros(len(symbols), np.int32)
    by_position[lms_positions[:-1]] = np.diff(lms_positions)
    lengths = by_position[order]
    is_new_rank = np.ones(len(order), bool)
    active_pairs = (lengths[1:] == lengths[:-1]).nonzero()[0]
    offset = 0
    while len(active_pairs):
        shifted = symbols[offset:]
        active_pairs = active_pairs[
            shifted[order[active_pairs]] == shifted[order[1:][active_pairs]]
        ]
        is_full_match = lengths[active_pairs] == offset
        is_new_rank[1:][active_pairs[is_full_match]] = False
        active_pairs = active_pairs[~is_full_match]
        offset = offset + 1
    by_position[order] = np.cumsum(is_new_rank, dtype=np.int32) - 1
    return by_position[lms_positions]


class _Buckets:
    """Suffix array slots bucketed by first symbol, with L-type suffixes before S-type ones."""

    def __init__(self, symbols: np.ndarray, is_s_type: np.ndarray):
        counts = np.bincount(
            2 * symbols + is_s_type, minlength=2 * int(symbols.max()) + 2
        )
        self._symbols = symbols
        self._ends = np.cumsum(counts)[1::2]
        self._starts = np.concatenate([[0], self._ends[:-1]])
        self._is_smaller_slot = np.repeat(np.arange(len(counts)) % 2 == 1, counts)
        # Bucket of the suffix preceding each position, or 0 if that suffix is of the other type.
        self._larger_before = np.roll(symbols * ~is_s_type, 1)
        self._smaller_before = np.roll(symbols * is_s_type, 1)

    def induce(self, lms_order: np.ndarray) -> np.ndarray:
        """Induce the order of all suffixes from the order of the LMS suffixes."""
        slots = np.where(self._is_smaller_slot, np.int32(0), np.int32(_UNFILLED))
        run_starts, counts = runs(self._symbols[lms_order])
        slots[
            expand_ranges(
                self._ends[self._symbols[lms_order[run_starts]]] - counts, counts
            )
        ] = lms_order
        _induce_suffixes(slots, self._larger_before, self._starts.copy())
        slots[1:][self._is_smaller_slot[1:]] = _UNFILLED
        reversed_slots = slots[::-1].copy()
        _induce_suffixes(reversed_slots, self._smaller_before, len(slots) - self._ends)
        return reversed_slots[::-1]


def _induce_suffixes(
    slots: np.ndarray, preceding_buckets: np.ndarray, heads: np.ndarray
) -> None:
    """Scan the slots and append each entry's preceding suffix to its bucket, in place."""
    key_type = np.int32 if len(heads) < 2 ** (31 - _BLOCK_BITS) else np.int64
    block_offsets = np.arange(2**_BLOCK_BITS)
    views = [memoryview(values) for values in (slots, preceding_buckets, heads)]
    position, lookahead = 0, 2**_BLOCK_BITS
    while position < len(slots):
        block = slots[position : position + lookahead]
        min_index = block.argmin()
        if block[min_index] == _UNFILLED:
            block = block[:min_index]
        lookahead = min(1024 + 4 * len(block), 2**_BLOCK_BITS)
        if len(block) < _SHORT_BLOCK:
            _induce_suffixes_sequentially(*views, position, position + 2 * _SHORT_BLOCK)
            position += 2 * _SHORT_BLOCK
            continue
        position += len(block)
        buckets = preceding_buckets.take(block)
        source_indices = (buckets != 0).nonzero()[0]
        if len(source_indices):
            keys = np.left_shift(buckets[source_indices], _BLOCK_BITS, dtype=key_type)
            keys |= source_indices
            keys.sort()
            buckets = keys >> _BLOCK_BITS
            run_starts, counts = runs(buckets)
            buckets = buckets[run_starts].astype(np.intp)
            next_free = heads[buckets]
            heads[buckets] = next_free + counts
            targets = (next_free - run_starts).repeat(counts) + block_offsets[
                : len(keys)
            ]
            slots[targets] = block.take(keys & (2**_BLOCK_BITS - 1)) - 1


def _induce_suffixes_sequentially(
    slots: memoryview,
    preceding_buckets: memoryview,
    heads: memoryview,
    start: int,
    stop: int,
) -> None:
    """Induce suffixes one slot at a time, so slots filled during the scan are also processed."""
    for suffix in slots[start:stop]:
        if bucket := preceding_buckets[suffix]:
            next_free = heads[bucket]
            slots[next_free] = suffix - 1
            heads[bucket] = next_free + 1
