"""Tokenize a shard of UTF-8 texts into lowercase tokens without creating a Python object per token."""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ratewright.llm.arrays import lengths_to_offsets, mix64, concat_ranges

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_PREFIX_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def _build_byte_class_table(*patterns: bytes) -> bytes:
    """Build a lookup table mapping each byte to the 1-based index of its first matching pattern, or 0 if none."""
    return bytes(
        next(
            (
                byte_class
                for byte_class, pattern in enumerate(patterns, 1)
                if re.match(pattern, bytes([byte]))
            ),
            0,
        )
        for byte in range(256)
    )


# Byte class tables that define a token. Non-ASCII characters are always treated as letters.
NON_WHITESPACE = _build_byte_class_table(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = _build_byte_class_table(rb"[0-9a-z\x80-\xFF]")
ALPHANUMERIC_OR_PUNCTUATION = _build_byte_class_table(
    rb"[0-9a-z\x80-\xFF]", rb"[^\x20\x09-\x0D]"
)


class TokenizedTexts:
    """A batch of tokenized texts. A token is a run of bytes of the same nonzero class, after lowercasing A-Z.

    The tokens of text ``i`` span ``bounds[i]:bounds[i + 1]``. ``starts`` and ``ends`` are byte
    offsets into the concatenated texts, where text ``i`` begins at ``origins[i]``.
    """

    def __init__(self, texts: Sequence[bytes], byte_class_table: bytes) -> None:
        self._data = b" ".join([b"", *texts, b" " * 8]).lower()
        byte_classes = np.frombuffer(self._data.translate(byte_class_table), np.uint8)
        self._edges = np.flatnonzero(byte_classes[1:] != byte_classes[:-1]) + 1
        self._runs = np.flatnonzero(byte_classes[self._edges] != 0)
        self.starts, self.ends = self._edges[self._runs], self._edges[self._runs + 1]
        self.origins = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
        self.bounds = np.searchsorted(self.starts, self.origins)

    def __len__(self) -> int:
        return len(self.starts)

    def counts(self) -> np.ndarray:
        """Return the number of tokens in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def strings(self) -> pa.Array:
        """Return the tokens as an Arrow binary array."""
        if not len(self):
            return pa.array([], pa.large_binary())
        buffers = [None, pa.py_buffer(self._edges), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self._edges) - 1, buffers
        ).take(self._runs)

    def numbers(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each token's 1-based vocabulary index, or 0 for out-of-vocabulary tokens."""
        return (
            pc.index_in(self.strings(), value_set=vocabulary).fill_null(-1).to_numpy()
            + 1
        )

    def hashes(self, prefix_length: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each token, or of its first ``prefix_length`` bytes."""
        lengths = self.ends - self.starts
        if prefix_length:
            lengths = np.minimum(lengths, prefix_length)
        chunks = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=(1,))

        def hash_chunks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return mix64(
                mix64(chunks[starts] & _PREFIX_BYTE_MASKS[np.minimum(remaining, 8)])
                + remaining.view(np.uint64)
            )

        hashes = hash_chunks(self.starts, lengths)
        long_indices = np.flatnonzero(lengths > 8)
        tail_chunk_counts = (lengths[long_indices] - 1) // 8
        token_indices = np.repeat(long_indices, tail_chunk_counts)
        offsets = 8 * concat_ranges(1, tail_chunk_counts)
        tail_hashes = hash_chunks(
            self.starts[token_indices] + offsets, lengths[token_indices] - offsets
        )
        hashes[long_indices] += np.add.reduceat(
            tail_hashes, lengths_to_offsets(tail_chunk_counts)[:-1]
        )
        return hashes


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of ``window_size`` consecutive hashes."""
    num_windows = max(len(hashes) - window_size + 1, 0)
    combined = np.full(num_windows, window_size, np.uint64)
    for offset in range(window_size):
        combined *= _HASH_MULTIPLIER
        combined += hashes[offset : offset + num_windows]
    return mix64(combined)
