"""An FM-index over one shard's symbols, with vectorised search and locate for batches of patterns."""

from __future__ import annotations

import numpy as np

from ratewright.llm.arrays import lengths_to_offsets, concat_ranges
from ratewright.llm.suffixes import build_suffix_array

SAMPLE_STEP = 16


class _RankBitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.concatenate(
            [packed, np.zeros(8 - len(packed) % 8, np.uint8)]
        ).view("<u8")
        self._before = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._before[-1]

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).view(np.uint64)
        ) & 1 == 1

    def ones_before(self, positions: np.ndarray) -> np.ndarray:
        low_mask = (np.uint64(1) << (positions & 63).view(np.uint64)) - 1
        return self._before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & low_mask
        )

    def descend(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map positions through a stable partition that puts the vector's zeros before its ones."""
        ones = self.ones_before(positions)
        return np.where(bits, self.zeros + ones, positions - ones)


class WaveletTree:
    """Rank queries over a symbol sequence, stored as one bit vector per level, least significant bit first.

    This sorts the leaves by symbol, so a traversal from the root yields the number of smaller symbols
    plus the symbol's rank, which is the LF mapping of an FM-index.
    """

    def __init__(self, symbols: np.ndarray, alphabet_size: int) -> None:
        symbols = symbols.astype(np.min_scalar_type(alphabet_size))
        self._levels = []
        for level in range((alphabet_size - 1).bit_length()):
            bits = symbols & (1 << level) != 0
            self._levels.append(_RankBitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the total count of smaller symbols plus the count of equal symbols before each position."""
        for level, bit_vector in enumerate(self._levels):
            positions = bit_vector.descend(positions, (symbols >> level) & 1)
        return positions

    def own_rank(self, positions: np.ndarray) -> np.ndarray:
        """Return ``rank`` for the symbol stored at each position."""
        for bit_vector in self._levels:
            positions = bit_vector.descend(positions, bit_vector.at(positions))
        return positions


class FmIndex:
    """The Burrows-Wheeler transform of symbols in ``[0, alphabet_size)``, with a sampled suffix array."""

    def __init__(self, symbols: np.ndarray, alphabet_size: int) -> None:
        terminated = np.append(symbols + 1, 0)
        suffix_array = build_suffix_array(terminated)
        self._rows = len(suffix_array)
        self._transform = WaveletTree(terminated[suffix_array - 1], alphabet_size + 1)
        is_sampled = suffix_array % SAMPLE_STEP == 0
        self._sampled = _RankBitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def occurrences(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the pattern index and text position of every match. Patterns are slices of ``symbols``."""
        lower, upper = self._search(symbols + 1, starts, lengths)
        return np.repeat(np.arange(len(starts)), upper - lower), self._locate(
            concat_ranges(lower, upper - lower)
        )

    def _search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Find the suffix array interval of each pattern by backward search."""
        intervals = np.repeat([[0], [self._rows]], len(starts), axis=1)
        remaining = lengths.copy()
        active = np.arange(len(starts))
        while len(active):
            remaining[active] -= 1
            intervals[:, active] = self._transform.rank(
                symbols[starts[active] + remaining[active]], intervals[:, active]
            )
            active = active[
                (remaining[active] > 0) & (intervals[0, active] < intervals[1, active])
            ]
        return intervals

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve rows to text positions by applying the LF mapping until a sampled row is reached."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        for steps in range(SAMPLE_STEP):
            is_sampled = self._sampled.at(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.ones_before(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._transform.own_rank(rows[~is_sampled])
        return positions
