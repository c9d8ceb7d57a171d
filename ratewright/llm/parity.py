"""Shingle sets and their parity sketches.

A sketch is initialised to zeros, and each shingle is XOR-ed into the bucket selected by its hash. Shared
shingles cancel out, so the number of differing buckets is at most the size of the sets' symmetric difference.
64-bit buckets, called segments, provide join keys; 1-bit buckets provide a cheap prefilter.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from ratewright.llm.arrays import run_start_mask, find_sorted, mix64
from ratewright.llm.words import NON_WHITESPACE, TokenizedTexts, window_hashes

_MIN_BAND_SIZE = 32


@dataclass(frozen=True)
class Similarity:
    """Two texts match if their ``shingle_words``-word shingle sets have a Jaccard similarity of at least ``percent``."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 50 <= self.percent <= 100:
            raise ValueError(
                "A shingle needs a word, and the similarity must lie between 50 and 100 percent"
            )

    def shingle_sets(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes. A short text's words form a single shingle."""
        words = TokenizedTexts(texts, NON_WHITESPACE)
        word_hashes = words.hashes()
        shingles = window_hashes(word_hashes, self.shingle_words)
        shingle_sets = []
        for start, end in pairwise(words.bounds.tolist()):
            if end - start < self.shingle_words:
                shingle_sets.append(
                    window_hashes(word_hashes[start:end], max(end - start, 1))
                )
            else:
                sorted_shingles = np.sort(
                    shingles[start : end - self.shingle_words + 1]
                )
                shingle_sets.append(sorted_shingles[run_start_mask(sorted_shingles)])
        return shingle_sets

    def allowed_difference(self, size: int) -> int:
        """Return the maximum symmetric difference between a set of ``size`` and a match at least as large."""
        return size * (100 - self.percent) // self.percent

    def bands(self, size: int) -> Iterator[tuple[int, int]]:
        """Yield the one or two size bands in which a set is compared, with the maximum difference for each.

        A band covers sizes up to a power of two, and a pair is compared in the band of its smaller set.
        """
        min_match_size = -(-size * self.percent // 100)
        min_band, max_band = (
            ((count - 1) // _MIN_BAND_SIZE).bit_length()
            for count in (min_match_size, size)
        )
        for band in range(min_band, max_band + 1) if size else ():
            yield band, self.allowed_difference(min(size, _MIN_BAND_SIZE << band))

    def segment_keys(
        self, shingles: np.ndarray, band: int, at_least: int = 0
    ) -> np.ndarray:
        """Return a join key per non-empty segment, padded to ``at_least`` keys with the first empty segments.

        The segment count exceeds the maximum difference between matching sets by enough that empty
        segments, whose keys are shared by many sets, are almost never needed.
        """
        max_size = _MIN_BAND_SIZE << band
        n_segments = (
            self.allowed_difference(max_size) * 5 // 4 + 3 * math.isqrt(max_size) + 8
        )
        segment_ids = (shingles >> 32) * np.uint64(n_segments) >> 32
        segment_starts = run_start_mask(segment_ids).nonzero()[0]
        keys = np.bitwise_xor.reduceat(shingles, segment_starts)
        if len(keys) < at_least:
            empty_segments = np.setdiff1d(
                np.arange(at_least, dtype=np.uint64), segment_ids
            )[: at_least - len(keys)]
            keys = np.concatenate([keys, mix64(empty_segments)])
        return (keys + np.uint64(band)).view(np.int64)

    def close_enough(
        self, total_size: np.ndarray | int, difference: np.ndarray | int
    ) -> np.ndarray | bool:
        """Check the Jaccard threshold, given two sets' summed sizes and the size of their symmetric difference."""
        return (100 + self.percent) * difference <= (100 - self.percent) * total_size

    def linked(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether the exact Jaccard similarity of two shingle sets meets the threshold."""
        total_size = len(left) + len(right)
        return self.close_enough(
            total_size, total_size - 2 * np.count_nonzero(find_sorted(left, right)[1])
        )


def build_bit_sketches(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Build one row of 64-bit words per set, sized at about four bits per shingle of the largest set."""
    sketch_width = max(map(len, shingle_sets)) // 16 + 1
    sketches = np.empty((len(shingle_sets), sketch_width), np.uint64)
    for sketch, shingles in zip(sketches, shingle_sets):
        bucket_counts = np.bincount(
            (shingles % np.uint64(64 * sketch_width)).view(np.int64),
            minlength=64 * sketch_width,
        )
        sketch[:] = np.packbits(bucket_counts & 1).view(np.uint64)
    return sketches


def hamming_distances(sketches: np.ndarray, query_sketch: np.ndarray) -> np.ndarray:
    """Return each sketch's Hamming distance to ``query_sketch``, a lower bound on the sets' symmetric difference."""
    return np.bitwise_count(sketches ^ query_sketch).sum(axis=1, dtype=np.int64)
