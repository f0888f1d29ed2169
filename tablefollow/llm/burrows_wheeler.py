"""Longest common prefix (LCP) array of a shard, computed from its Burrows-Wheeler transform (BWT).

This follows Beller, Gog, Ohlebusch and Schnattinger, "Computing the longest common prefix array
based on the Burrows-Wheeler transform" (2013), with the search stopped at a threshold.
"""

import numpy as np

from tablefollow.llm.arrays import changes


def build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Build a suffix array by prefix doubling, sorted by at least the first ``depth`` symbols.

    The last symbol must be a zero sentinel that occurs nowhere else.
    """
    ranks, sorted_depth = symbols.astype(np.int64), 1
    spare_bits = 63 - len(ranks).bit_length()
    while True:
        rank_bits = max(1, int(ranks.max()).bit_length())
        ranks_per_key = max(2, spare_bits // rank_bits)
        keys = ranks.copy()
        for i in range(1, ranks_per_key):
            next_ranks = ranks[i * sorted_depth :]
            keys <<= rank_bits
            keys[: len(next_ranks)] |= next_ranks
        keys, order = _sort_with_indices(
            keys, has_room=ranks_per_key * rank_bits <= spare_bits
        )
        is_new = changes(keys)
        sorted_depth *= ranks_per_key
        if sorted_depth >= depth or is_new.all():
            return order
        ranks[order] = np.cumsum(is_new) - 1


def compute_bounded_lcp(bwt: np.ndarray, threshold: int) -> np.ndarray:
    """Return each sorted suffix's LCP length with its predecessor, capped at ``threshold``.

    Level ``n`` holds intervals of suffixes that share a prefix of ``n`` symbols. Extending an
    interval backwards by each symbol in its BWT range gives the intervals of level ``n + 1``.
    The first interval to end at a given row establishes that this row and the next have an LCP
    of exactly ``n``; only those intervals are extended further.
    """
    size = len(bwt)
    last_to_first = np.empty(size, np.int32)
    last_to_first[np.argsort(bwt, kind="stable")] = np.arange(size, dtype=np.int32)
    lcp = np.full(size + 1, threshold, np.int32)
    lcp[[0, size]] = 0

    rows = np.arange(size, dtype=np.int32)
    intervals = np.zeros(size, np.int32)
    for prefix_length in range(threshold):
        if not len(rows):
            break
        symbols = bwt.take(rows)
        symbol_order = np.argsort(symbols, kind="stable")
        rows = last_to_first.take(rows).take(symbol_order)
        starts = np.flatnonzero(
            changes(symbols.take(symbol_order), intervals.take(symbol_order))
        )
        widths = np.diff(starts, append=len(rows)).astype(np.int32)
        ends = rows.take(starts) + widths
        is_new = lcp.take(ends) == threshold
        ends = ends.compress(is_new)
        lcp[ends] = prefix_length
        rows = rows.compress(np.repeat(is_new, widths))
        intervals = np.repeat(ends, widths.compress(is_new))
    return lcp[:size]


def group_equal_substrings(
    data: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all positions in suffix order and their group IDs, which ascend from 0.

    Two positions share a group if and only if the same ``length`` bytes start at both.
    """
    symbols = np.append(data.astype(np.uint16) + 1, np.uint16(0))
    suffix_array = build_suffix_array(symbols, length)
    lcp = compute_bounded_lcp(symbols[suffix_array - 1], length)
    return suffix_array[1:], np.cumsum(lcp[1:] < length) - 1


def _sort_with_indices(
    keys: np.ndarray, has_room: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys and their original indices.

    If ``has_room`` is true, indices are packed into the low bits, which is much faster than argsort.
    """
    if not has_room:
        order = np.argsort(keys)
        return keys[order], order
    index_bits = len(keys).bit_length()
    packed = np.sort((keys << index_bits) | np.arange(len(keys)))
    return packed >> index_bits, packed & ((1 << index_bits) - 1)
