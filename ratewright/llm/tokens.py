"""Tokenize texts and split the token ids into pieces that fit in a training sequence."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Tokenizer

from ratewright.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    concat_ranges,
    slice_by_size,
)
from ratewright.llm.frames import broadcast_object, text_or_empty
from ratewright.llm.words import NON_WHITESPACE, TokenizedTexts

_SHARD_BYTES = 3 << 19
_SLOTS = 1 << 23
_REMEMBERED_BYTES = 96 << 20
_PROBE_TEXT = "It's  THE 21st\tCafé,\nisn't unputdownable\x0bit?\r\n \x0c<|endoftext|>a"
_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path to a tokenizer JSON file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def tokenize_documents(
    documents: DataFrame,
    tokenizer_path: Path,
    *,
    capacity: int = 2048,
    end_id: int = 0,
    keep_ids: bool = True,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split the result into pieces of at most ``capacity`` tokens.

    Returns one row per piece with ``doc_id``, the ``piece`` index, ``start``, ``length``, the CRC-32 of its
    ids as little-endian 32-bit integers and, if ``keep_ids`` is set, ``ids``. A null or empty text yields one
    piece containing only ``end_id``. Each row is a separate document, even if its id is null or duplicated.
    Other columns are ignored. The tokenizer file is read on the driver and broadcast to the executors.
    """
    if capacity < 1:
        raise ValueError("A piece needs room for at least one token")
    encoder = broadcast_object(
        documents.sparkSession,
        _CachingEncoder(tokenizer_path.read_text(encoding="utf-8")),
    )
    text = make_valid_utf8(text_or_empty()).cast("binary")
    texts_df = documents.select(col("doc_id").cast("long"), text.alias("text"))
    schema = f"{_PIECE_SCHEMA}, ids array<int>" if keep_ids else _PIECE_SCHEMA
    return texts_df.mapInArrow(
        partial(_tokenize_batches, encoder, capacity, end_id, keep_ids), schema
    )


class _CachingEncoder:
    """Tokenizer wrapper that caches each word's token ids per worker, if words are encoded independently.

    Workers reuse broadcast values across tasks, so the cache persists too. It only affects
    performance: a new worker produces the same ids.
    """

    def __init__(self, definition: str) -> None:
        self._definition = definition
        self._slots: np.ndarray | None = None

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _ignores_case_and_spacing(self) -> bool:
        ids, word_indices = self._encode_words(
            pa.array(_PROBE_TEXT.encode().lower().split(), pa.large_string())
        )
        return (
            self._encode_text(_PROBE_TEXT)
            == ids[np.argsort(word_indices, kind="stable")].tolist()
        )

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return the token ids for each text."""
        if not self._ignores_case_and_spacing:
            return [np.array(self._encode_text(text.decode()), "<u4") for text in texts]
        words = TokenizedTexts(texts, NON_WHITESPACE)
        cache_indices = self._remember(words)
        starts = self._bounds[cache_indices]
        lengths = self._bounds[cache_indices + 1] - starts
        encoded = np.split(
            self._ids[concat_ranges(starts, lengths)],
            lengths_to_offsets(lengths)[words.bounds[1:-1]],
        )
        # Added tokens are matched before lowercasing, so they are case-sensitive.
        added_tokens = [
            token.content.encode().lower()
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        for row, text in enumerate(map(bytes.lower, texts)):
            if any(token in text for token in added_tokens):
                encoded[row] = np.array(self._encode_text(texts[row].decode()), "<u4")
        return encoded

    def _encode_text(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _forget(self) -> None:
        """Reset the cache to just entry 0, an empty sentinel that never matches a real word."""
        self._words, self._ids, self._bounds = (
            pa.array([b""], pa.large_binary()),
            np.empty(0, "<u4"),
            lengths_to_offsets([0]),
        )
        self._slots = np.zeros(_SLOTS, np.int32)

    def _remember(self, words: TokenizedTexts) -> np.ndarray:
        """Return each word's cache index, encoding and caching the word on a miss or hash slot collision."""
        if (
            self._slots is None
            or self._words.nbytes + self._ids.nbytes + self._bounds.nbytes
            > _REMEMBERED_BYTES
        ):
            self._forget()
        strings = words.strings()
        slots = words.hashes().view(np.int64) & (_SLOTS - 1)
        cache_indices = self._slots[slots]
        misses = np.flatnonzero(
            pc.not_equal(self._words.take(cache_indices), strings).to_numpy(
                zero_copy_only=False
            )
        )
        new_words = strings.take(misses).dictionary_encode()
        self._slots[slots[misses]] = cache_indices[misses] = (
            len(self._words) + new_words.indices.to_numpy()
        )
        ids, word_indices = self._encode_words(
            new_words.dictionary.cast(pa.large_string())
        )
        self._words = pa.concat_arrays([self._words, new_words.dictionary])
        pa.default_memory_pool().release_unused()
        ends = (
            len(self._ids)
            + np.bincount(word_indices, minlength=len(new_words.dictionary)).cumsum()
        )
        self._bounds = np.append(self._bounds, ends)
        self._ids = np.append(self._ids, ids[np.argsort(word_indices, kind="stable")])
        return cache_indices

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and each id's word index. Words of only ASCII letters go directly to the model."""
        is_alpha = pc.ascii_is_alpha(words).to_numpy(zero_copy_only=False)
        tokenize = self._tokenizer.model.tokenize
        ids = []
        counts = []
        for word in words.filter(is_alpha).to_pylist():
            tokens = tokenize(word)
            ids += [token.id for token in tokens]
            counts.append(len(tokens))
        word_indices = [np.repeat(np.flatnonzero(is_alpha), counts)]
        non_alpha_indices = np.flatnonzero(~is_alpha)
        for batch_indices in np.array_split(
            non_alpha_indices, len(non_alpha_indices) // 256 + 1
        ):
            batch_words = words.take(batch_indices).to_pylist()
            encoding = self._tokenizer.encode(
                batch_words, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            word_indices.append(batch_indices[encoding.word_ids])
        return np.array(ids, "<u4"), np.concatenate(word_indices)


def _tokenize_batches(
    encoder: Broadcast,
    capacity: int,
    end_id: int,
    keep_ids: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    end_token = np.array([end_id], "<u4")
    for batch in batches:
        for shard in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy() + 1, _SHARD_BYTES
        ):
            encoded = encoder.value.encode(batch["text"][shard].to_pylist())
            ids = np.concatenate(
                [part for text_ids in encoded for part in (text_ids, end_token)]
            )
            token_counts = np.array([len(text_ids) + 1 for text_ids in encoded])
            piece_counts = -(-token_counts // capacity)
            row_indices = np.repeat(np.arange(len(token_counts)), piece_counts)
            piece_indices = concat_ranges(0, piece_counts)
            lengths = np.minimum(
                token_counts[row_indices] - piece_indices * capacity, capacity
            )
            offsets = lengths_to_offsets(lengths)
            columns = {
                "doc_id": batch["doc_id"][shard].take(row_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * capacity,
                "length": lengths,
                "ids_crc32": pa.array(
                    map(zlib.crc32, np.split(ids, offsets[1:-1])), pa.int64()
                ),
            }
            yield pa.record_batch(
                columns
                | (
                    {"ids": to_list_array(ids.view(np.int32), offsets)}
                    if keep_ids
                    else {}
                )
            )
