"""Suffix array and longest common prefix (LCP) array construction for a single shard."""

from __future__ import annotations

import numpy as np

from ratewright.llm.arrays import run_start_mask

# Two ranks and a position must fit in one 63-bit sort key.
MAX_SYMBOLS = (1 << 21) - 1
_LANE_LENGTH = 256


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes in sorted order, using Larsson-Sadakane prefix doubling.

    Suffixes are first grouped by as many leading symbols as fit in one integer. Each later pass doubles
    the depth: it sorts groups of tied suffixes by the rank of the suffix that starts ``depth`` symbols
    later, and skips groups that are already fully sorted.
    """
    size = len(symbols)
    if size > MAX_SYMBOLS:
        raise ValueError(f"A shard holds at most {MAX_SYMBOLS} symbols, not {size}")
    index_bits = size.bit_length()
    symbol_ranks = np.cumsum(np.bincount(symbols, minlength=1) > 0)
    symbol_bits = max(int(symbol_ranks[-1]).bit_length(), 1)
    depth = (63 - index_bits) // symbol_bits
    padded = np.concatenate([symbol_ranks[symbols], np.zeros(depth, np.int64)])
    keys = np.zeros(size, np.int64)
    for shift in range(depth):
        keys <<= symbol_bits
        keys |= padded[shift : shift + size]

    rank = np.zeros(size + 1, np.int32)
    slots = np.arange(1, size + 1, dtype=np.int32)
    suffixes = np.arange(size)
    while len(slots):
        keys <<= index_bits
        keys |= suffixes
        # Later passes handle long repeats, whose keys are nearly sorted and suit merge sort.
        keys.sort(kind="stable" if depth > 16 else "quicksort")
        suffixes = keys & ((1 << index_bits) - 1)
        is_group_start = run_start_mask(keys >> index_bits)
        group_ranks = np.maximum.accumulate(slots * is_group_start)
        rank[suffixes] = group_ranks
        tied = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        slots, suffixes = slots[tied], suffixes[tied]
        keys = group_ranks[tied].astype(np.int64) << index_bits
        keys |= rank.take(suffixes + depth, mode="clip")
        depth *= 2

    suffix_array = np.empty(size, np.int64)
    suffix_array[rank[:size] - 1] = np.arange(size)
    return suffix_array


def build_lcp_array(
    symbols: np.ndarray, suffix_array: np.ndarray, limit: int
) -> np.ndarray:
    """Return the LCP length of each suffix and its predecessor in ``suffix_array``, capped at ``limit``.

    Uses Kasai's algorithm: in text order, the LCP drops by at most one per position, so each comparison
    resumes from there. The work is vectorized across lanes of consecutive positions, comparing four
    symbols at a time. Symbols must be below 65,535.
    """
    size = len(symbols)
    padded = np.concatenate([symbols.astype("<u2") + 1, np.zeros(4, "<u2")])
    packed_symbols = np.ndarray(size + 1, "<u8", padded, strides=(2,)).copy()
    previous = np.full(size, size)
    previous[suffix_array[1:]] = suffix_array[:-1]

    lcp = np.empty(size, np.int32)
    position = np.arange(0, size, _LANE_LENGTH)
    stop = np.minimum(position + _LANE_LENGTH, size)
    match_length = np.zeros(len(position), np.int64)
    while len(position):
        difference = (
            packed_symbols[position + match_length]
            ^ packed_symbols[previous[position] + match_length]
        )
        equal_symbols = np.bitwise_count(~difference & (difference - 1)) >> 4
        match_length = np.minimum(match_length + equal_symbols, limit)
        lcp[position] = match_length
        is_final = (difference != 0) | (match_length == limit)
        position += is_final
        match_length = np.maximum(match_length - is_final, 0)
        if not (is_active := position < stop).all():
            position = position[is_active]
            stop = stop[is_active]
            match_length = match_length[is_active]
    return lcp[suffix_array]
