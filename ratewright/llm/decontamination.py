"""Detect and remove benchmark contamination using an FM-index over each corpus shard."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, pmod, xxhash64

from ratewright.llm.arrays import (
    lengths_to_offsets,
    run_start_mask,
    remove_spans,
    merge_spans,
)
from ratewright.llm.fm_index import FmIndex
from ratewright.llm.frames import annotate_documents, broadcast_object, text_bytes
from ratewright.llm.words import ALPHANUMERIC, TokenizedTexts
from ratewright.session import checkpoint

_INDEX_WORDS = 1 << 19
_ITEM_IDS_TYPE = "array<string>"
_SPANS_TYPE = "array<struct<first_word: long, n_words: long, start: long, end: long>>"
_OUTPUT_SCHEMA = (
    f"n_words long, item_ids {_ITEM_IDS_TYPE}, spans {_SPANS_TYPE}, clean_text binary"
)


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = 10,
    shard_bytes: int = 2 << 20,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Flag and remove every word that is part of a benchmark n-gram match.

    ``benchmark`` has ``item_id`` and ``text`` columns. Words are alphanumeric runs, compared ignoring ASCII
    case. An n-gram is ``window_words`` consecutive words of an item, or the entire item if it is shorter.
    Input columns are preserved and the following are added, replacing any of the same name:

    - ``n_words``, the word count;
    - ``item_ids``, the ids of the matched items, as sorted strings;
    - ``spans``, the merged spans of flagged words, as word and UTF-8 byte offsets;
    - ``clean_text``, the text with those spans removed.

    Rows are processed independently, so duplicates get identical results and ids are ignored. Null text
    has no words and stays null. Items without words match nothing; an item with a null id flags words
    but is omitted from ``item_ids``. Matching runs on the input text only: if one passage interrupts another,
    removing it can join two short fragments into a new match, which a second call would find.

    The corpus is not shuffled. The benchmark is broadcast in blocks of about ``block_bytes``, and each
    block takes one pass over the corpus.
    """
    if window_words < 1:
        raise ValueError("A window needs at least one word")
    annotated_df = documents.withColumns(
        {"item_ids": array().cast(_ITEM_IDS_TYPE), "spans": array().cast(_SPANS_TYPE)}
    )
    for block_idx, items in enumerate(_partition_benchmark(benchmark, block_bytes)):
        search = partial(
            _search_shard,
            broadcast_object(
                documents.sparkSession, _BenchmarkNgrams(items, window_words)
            ),
        )
        input_df = checkpoint(annotated_df) if block_idx else annotated_df
        annotated_df = annotate_documents(
            input_df,
            search,
            _OUTPUT_SCHEMA,
            col("item_ids"),
            col("spans"),
            shard_bytes=shard_bytes,
        )
    return annotated_df.withColumn(
        "clean_text", coalesce(col("clean_text").cast("string"), "text")
    )


def _partition_benchmark(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[list[tuple[str | None, bytes]]]:
    """Hash-partition the distinct benchmark items into blocks of about ``block_bytes`` and collect each in turn."""
    items_df = benchmark.select(
        col("item_id").cast("string"), text_bytes().alias("text")
    ).distinct()
    total_bytes = items_df.agg(F.sum(F.length("text") + 1)).first()[0] or 0
    num_blocks = total_bytes // block_bytes + 1
    for block_idx in range(num_blocks):
        yield items_df.filter(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_idx
        ).collect()


class _BenchmarkNgrams:
    """The distinct n-grams in a block of benchmark items, encoded as word ids."""

    def __init__(
        self, items: list[tuple[str | None, bytes]], window_words: int
    ) -> None:
        words = TokenizedTexts([text for _, text in items], ALPHANUMERIC)
        self.vocabulary = words.strings().unique()
        self.symbols = words.numbers(self.vocabulary)
        ngram_to_id: dict[bytes, int] = {}
        ngram_spans, ngram_item_pairs = [], []
        for item_idx, (item_start, item_end) in enumerate(
            pairwise(words.bounds.tolist())
        ):
            length = min(window_words, item_end - item_start)
            for start in range(item_start, item_end - length + 1) if length else ():
                ngram_id = ngram_to_id.setdefault(
                    self.symbols[start : start + length].tobytes(), len(ngram_spans)
                )
                if ngram_id == len(ngram_spans):
                    ngram_spans.append((start, length))
                ngram_item_pairs.append((ngram_id, item_idx))
        self.starts, self.lengths = np.array(ngram_spans, np.int64).reshape(-1, 2).T
        ngram_ids, self._items = np.unique(
            np.array(ngram_item_pairs, np.int64).reshape(-1, 2), axis=0
        ).T
        self._item_bounds = lengths_to_offsets(np.bincount(ngram_ids))
        self._item_ids = [item_id for item_id, _ in items]

    def item_ids(self, ngram_ids: np.ndarray) -> set[str]:
        """Return the non-null ids of items containing any of the given n-grams."""
        posting_lists = (
            self._items[self._item_bounds[ngram_id] : self._item_bounds[ngram_id + 1]]
            for ngram_id in set(ngram_ids)
        )
        return {
            self._item_ids[item_idx]
            for postings in posting_lists
            for item_idx in postings
        } - {None}


def _find_occurrences(
    words: TokenizedTexts, ngrams: _BenchmarkNgrams
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram id and starting word position of every match, sorted by position.

    Words outside the benchmark vocabulary are encoded as 0, and consecutive zeros are collapsed. A 0 also
    follows each text, so no match crosses a document boundary. Very long texts use several overlapping indexes.
    """
    symbols = np.insert(words.numbers(ngrams.vocabulary), words.bounds[1:], 0)
    word_positions = np.insert(np.arange(len(words)), words.bounds[1:], 0)
    indexed_positions = np.flatnonzero((symbols > 0) | run_start_mask(symbols))
    overlap = ngrams.lengths.max(initial=1) - 1
    matches = []
    for chunk_start in range(0, len(indexed_positions), _INDEX_WORDS):
        chunk = indexed_positions[chunk_start : chunk_start + _INDEX_WORDS + overlap]
        index = FmIndex(symbols[chunk], len(ngrams.vocabulary) + 1)
        ngram_ids, positions = index.occurrences(
            ngrams.symbols, ngrams.starts, ngrams.lengths
        )
        matches.append((ngram_ids, word_positions[chunk[positions]]))
    ngram_ids, match_starts = np.concatenate(matches, axis=1)
    order = np.argsort(match_starts)
    return ngram_ids[order], match_starts[order]


def _search_shard(
    block: Broadcast, texts: list[bytes], earlier_ids: pa.Array, earlier_spans: pa.Array
) -> tuple:
    """Merge this block's matches with earlier ones. Unchanged texts are returned as null to avoid transferring them."""
    ngrams = block.value
    words = TokenizedTexts(texts, ALPHANUMERIC)
    ngram_ids, match_starts = _find_occurrences(words, ngrams)
    item_ids = earlier_ids.to_pylist()
    spans = earlier_spans.to_pylist()
    clean_texts = [None] * len(texts)
    for row, (lo, hi) in enumerate(
        pairwise(np.searchsorted(match_starts, words.bounds).tolist())
    ):
        if lo == hi and not spans[row]:
            continue
        word_offset, byte_offset = words.bounds[row], words.origins[row]
        existing_spans = np.array(
            [
                (word_offset + span["first_word"], span["n_words"])
                for span in spans[row]
            ],
            np.int64,
        )
        new_spans = np.column_stack(
            [match_starts[lo:hi], ngrams.lengths[ngram_ids[lo:hi]]]
        )
        word_starts, lengths = np.concatenate(
            [existing_spans.reshape(-1, 2), new_spans]
        ).T
        word_starts, word_ends = merge_spans(word_starts, word_starts + lengths)
        byte_starts = words.starts[word_starts] - byte_offset
        byte_ends = words.ends[word_ends - 1] - byte_offset
        item_ids[row] = sorted(ngrams.item_ids(ngram_ids[lo:hi]).union(item_ids[row]))
        spans[row] = list(
            zip(
                word_starts - word_offset,
                word_ends - word_starts,
                byte_starts,
                byte_ends,
            )
        )
        clean_texts[row] = remove_spans(texts[row], byte_starts, byte_ends)
    return words.counts(), item_ids, spans, clean_texts
