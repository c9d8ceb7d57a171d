"""Exact substring deduplication: use suffix arrays to remove every long string that is repeated in a corpus.

1. A window is a substring of the minimum length, and its anchor (minimizer) is the smallest hash
   among its substrings of half that length. Equal windows have equal anchors, so Spark counts the
   anchors, and only the passages around anchors that occur more than once are duplicate candidates.
2. Passages are sharded by their smallest anchor, which co-locates most duplicates. Each shard's
   suffix array and longest common prefix (LCP) array identify the windows repeated within it.
3. A window whose anchor also occurs outside its shard needs a cross-shard check. Each shard emits one
   digest per distinct such window, in sorted runs, and the runs from all shards are merged using
   binary search. Digests are evenly distributed, so heavily duplicated passages cause no skew.

By default, the symbols of a text are its bytes. The same steps find repeated word sequences by using
each word's hash as the symbol.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    make_valid_utf8,
    sort_array,
    struct,
)

from ratewright.llm.arrays import (
    lengths_to_offsets,
    run_start_mask,
    remove_spans,
    find_sorted,
    flatten_list_array,
    to_list_array,
    merge_spans,
    mix64,
    concat_ranges,
    slice_by_size,
)
from ratewright.llm.frames import (
    SHARD_BYTES,
    annotate_documents,
    deduplicate_by_id,
    aggregate_by_key,
    text_bytes,
)
from ratewright.llm.suffixes import build_lcp_array, build_suffix_array
from ratewright.llm.words import NON_WHITESPACE, TokenizedTexts

MAX_LENGTH = 100_000
# Together these keep a word-level shard below the LCP array's limit of 65,535 distinct symbols.
MAX_WORDS = 50_000
_WORD_SHARD_BYTES = 1 << 17
# Size limits, in windows, for a same-anchor segment, a passage and the input to one merge.
_SEGMENT_WINDOWS = 2048
_PASSAGE_WINDOWS = 8192
_MERGE_WINDOWS = 4 << 20
_SEGMENTS_PER_PASSAGE = 32
_COPIES_PER_SALT = 128
_SEPARATOR = 256
_HASH_BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)

_SPANS_TYPE = "array<struct<start: long, end: long>>"
_MATCH_SCHEMA = "doc_id long, start int, end int"
_SEGMENT_SCHEMA = "doc_id long, start int, windows int, anchor long, uses int"
_PASSAGE_SCHEMA = (
    "home long, salt long, doc_id long, start int, text binary, "
    "stretches array<struct<windows: int, anchor: long, uses: int, corpus_uses: long>>"
)
_SORTED_RUN_SCHEMA = (
    "part long, repeated array<long>, single array<long>, doc_ids array<long>, starts array<int>, "
    "settled array<struct<doc_id: long, start: int, end: int>>"
)


def remove_repeats(
    documents: DataFrame,
    *,
    min_bytes: int = 400,
    shard_bytes: int = 1 << 19,
    report_words: int | None = None,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` that also occurs elsewhere in the corpus.

    All occurrences are removed, including overlapping ones and those within one document; matches never
    cross document boundaries. Returns one row per ``doc_id``, with ``n_bytes``, the removed ``spans`` as
    UTF-8 byte offsets, the remaining bytes as ``kept``, and their decoded form as ``clean_text``, in
    which a character split by a span boundary becomes U+FFFD.

    A duplicated passage of short words can fall below ``min_bytes``. Setting ``report_words`` adds
    ``word_spans``: the word offsets covered by any repeated sequence of that many words, whether or not
    it is removed. Words are split on whitespace with A-Z lowercased, and two distinct words collide
    with probability 2**-32. This option does not affect any other column.

    Null text is treated as empty. Rows with a null id are dropped, and rows that share an id count as one
    document, not a repeat. Other columns are ignored. Bytes are compared exactly within a shard; across
    shards, each window's collision probability is below 1e-12, regardless of corpus size.
    """
    if not 1 <= min_bytes <= MAX_LENGTH or not 1 <= shard_bytes <= 1 << 20:
        raise ValueError(
            f"min_bytes must lie between 1 and {MAX_LENGTH}, and shard_bytes between 1 and 2**20"
        )
    if report_words is not None and not 1 <= report_words <= MAX_WORDS:
        raise ValueError(f"report_words must lie between 1 and {MAX_WORDS}")
    n_partitions = (
        documents.agg(F.sum(F.length(text_bytes()))).first()[0] or 0
    ) // _MERGE_WINDOWS + 1
    # All consumers of the texts are in one query plan and reuse the same shuffle.
    texts = deduplicate_by_id(documents, text=text_bytes())

    byte_spans = _find_repeats(texts, _BYTES, min_bytes, shard_bytes, n_partitions)
    annotated = texts.join(byte_spans.hint("merge"), "doc_id", "left")
    report_columns = []
    if report_words:
        word_spans = _find_repeats(
            texts,
            _WORDS,
            report_words,
            min(shard_bytes, _WORD_SHARD_BYTES),
            n_partitions,
        )
        annotated = annotated.join(
            word_spans.withColumnRenamed("found", "found_words").hint("merge"),
            "doc_id",
            "left",
        )
        report_columns = [
            arrow_udf(_merge_row_spans, _SPANS_TYPE)("found_words").alias("word_spans")
        ]

    deduplicated = annotate_documents(
        annotated,
        _remove_repeated_spans,
        f"spans {_SPANS_TYPE}, kept binary",
        col("found"),
    )
    remaining_bytes = coalesce("kept", "text")
    return deduplicated.select(
        "doc_id",
        F.length("text").cast("long").alias("n_bytes"),
        "spans",
        remaining_bytes.alias("kept"),
        make_valid_utf8(remaining_bytes.cast("string")).alias("clean_text"),
        *report_columns,
    )


class _Alphabet(NamedTuple):
    """A symbol dtype and the function that encodes each text as an array of symbols."""

    symbol: np.dtype
    spell: Callable[[pa.Array], Iterator[np.ndarray]]


def _byte_symbols(texts: pa.Array) -> Iterator[np.ndarray]:
    return (np.frombuffer(text.as_py(), np.uint8) for text in texts)


def _word_symbols(texts: pa.Array) -> Iterator[np.ndarray]:
    for row_slice in slice_by_size(pc.binary_length(texts).to_numpy() + 1, SHARD_BYTES):
        words = TokenizedTexts(texts[row_slice].to_pylist(), NON_WHITESPACE)
        hashes = words.hashes().astype(np.uint32)
        yield from (hashes[start:end] for start, end in pairwise(words.bounds.tolist()))


_BYTES = _Alphabet(np.dtype(np.uint8), _byte_symbols)
_WORDS = _Alphabet(np.dtype(np.uint32), _word_symbols)


def _find_repeats(
    texts: DataFrame, alphabet: _Alphabet, length: int, shard_bytes: int, parts: int
) -> DataFrame:
    """Return the possibly overlapping spans, as ``found``, for each text with repeated windows of ``length`` symbols."""
    segments = texts.mapInArrow(
        partial(_extract_anchor_segments, alphabet, length), _SEGMENT_SCHEMA
    )
    repeated_anchors = aggregate_by_key(
        segments, "anchor", F.sum("uses").alias("corpus_uses")
    ).filter(col("corpus_uses") > 1)
    sorted_segments = sort_array(
        collect_list(struct("start", "windows", "anchor", "uses", "corpus_uses"))
    )
    candidates = (
        segments.join(repeated_anchors, "anchor")
        .groupBy("doc_id")
        .agg(sorted_segments.alias("stretches"))
    )
    candidate_texts = texts.join(candidates.hint("merge"), "doc_id")
    passages = candidate_texts.mapInArrow(
        partial(_build_passages, alphabet, length), _PASSAGE_SCHEMA
    )

    # A total ordering keeps sharding deterministic, so a retried task reproduces the lost output.
    shards = passages.repartition("home", "salt").sortWithinPartitions(
        "home", "salt", "doc_id", "start"
    )
    runs = shards.mapInArrow(
        partial(_search_shards, alphabet, length, shard_bytes, parts),
        _SORTED_RUN_SCHEMA,
    )
    matches = runs.groupBy("part").applyInArrow(
        lambda table: _merge_runs(table, length), _MATCH_SCHEMA
    )
    return matches.groupBy("doc_id").agg(
        collect_list(struct("start", "end")).alias("found")
    )


class _RollingHash:
    """Computes polynomial hashes modulo 2**64 of all fixed-width substrings using prefix sums."""

    def __init__(self, base: int, width: int) -> None:
        self._factors = np.array([[base], [pow(base, -1, 1 << 64)]], np.uint64)
        self._width = width
        self._powers = self._inverses = np.empty(0, np.uint64)

    def __call__(self, symbols: np.ndarray) -> np.ndarray:
        if len(symbols) > len(self._powers):
            self._powers, self._inverses = np.cumprod(
                np.repeat(self._factors, len(symbols) * 5 // 4, axis=1), axis=1
            )
        prefix_sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * self._powers[: len(symbols)], out=prefix_sums[1:])
        hashes = prefix_sums[self._width :] - prefix_sums[: -self._width]
        hashes *= self._inverses[: len(hashes)]
        return hashes.view(np.int64)


def _make_window_hasher(base: int, length: int) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that hashes each window as a polynomial over the mixed hashes of its half-length substrings.

    With a polynomial over the raw bytes, a long Thue-Morse string would collide with its complement.
    """
    half_length = (length + 1) // 2
    inner_hash = _RollingHash(base, half_length)
    outer_hash = _RollingHash(base, length - half_length + 1)
    return lambda symbols: outer_hash(mix64(inner_hash(symbols)))


def _extract_anchor_segments(
    alphabet: _Alphabet, length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per segment of consecutive windows that share an anchor."""
    width = (length + 1) // 2
    rolling_hash = _RollingHash(_HASH_BASES[0], width)
    for batch in batches:
        segments = []
        for doc_id, symbols in zip(
            batch["doc_id"].to_pylist(), alphabet.spell(batch["text"])
        ):
            for offset in range(0, len(symbols) - length + 1, SHARD_BYTES):
                hashes = rolling_hash(
                    symbols[offset : offset + SHARD_BYTES + length - 1]
                )
                starts, *other_columns = _find_minimizer_runs(
                    hashes, length - width + 1
                )
                segments.append(
                    (np.full(len(starts), doc_id), starts + offset, *other_columns)
                )
        if segments:
            doc_ids, starts, window_counts, anchors, anchor_counts = map(
                np.concatenate, zip(*segments)
            )
            columns = [
                doc_ids,
                starts.astype(np.int32),
                window_counts.astype(np.int32),
                anchors,
                anchor_counts.astype(np.int32),
            ]
            yield pa.record_batch(
                columns, names=["doc_id", "start", "windows", "anchor", "uses"]
            )


def _find_minimizer_runs(hashes: np.ndarray, choices: int) -> tuple[np.ndarray, ...]:
    """Return the start, length, value and occurrence count of each run of equal sliding-window minima.

    Periodic text repeats within a single run, which shows up as the minimum occurring at multiple positions.
    """
    minima, width = hashes, 1
    while width < choices:
        step = min(width, choices - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width += step
    is_new_occurrence = run_start_mask(minima)
    is_new_occurrence[1:] |= minima[:-1] == hashes[: len(minima) - 1]
    occurrences = is_new_occurrence.nonzero()[0]
    run_offsets = (
        run_start_mask(minima[occurrences])
        | run_start_mask(occurrences // _SEGMENT_WINDOWS)
    ).nonzero()[0]
    starts = occurrences[run_offsets]
    lengths = np.concatenate([starts[1:], [len(minima)]]) - starts
    return (
        starts,
        lengths,
        minima[starts],
        np.concatenate([run_offsets[1:], [len(occurrences)]]) - run_offsets,
    )


def _build_passages(
    alphabet: _Alphabet, length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge adjacent candidate segments into passages. Content-defined chunking splits long duplicates consistently."""
    for batch in batches:
        segments, offsets = flatten_list_array(batch["stretches"])
        starts, window_counts, anchors, _, corpus_counts = (
            column.to_numpy() for column in segments.flatten()
        )
        row_indices = np.repeat(np.arange(len(batch)), np.diff(offsets))
        ends = starts + window_counts
        anchors = mix64(anchors)
        is_passage_start = (
            run_start_mask(row_indices)
            | (starts != np.roll(ends, 1))
            | (anchors % _SEGMENTS_PER_PASSAGE == 0)
        )
        is_passage_start |= run_start_mask(
            (starts - starts[is_passage_start][np.cumsum(is_passage_start) - 1])
            // _PASSAGE_WINDOWS
        )
        boundaries = np.append(np.flatnonzero(is_passage_start), len(is_passage_start))
        first, last = boundaries[:-1], boundaries[1:] - 1

        min_anchor_indices = np.lexsort((anchors, np.cumsum(is_passage_start)))[first]
        segments_without_starts = pa.StructArray.from_arrays(
            segments.flatten()[1:], segments.type.names[1:]
        )
        doc_ids, texts = batch["doc_id"].to_numpy()[row_indices[first]], list(
            alphabet.spell(batch["text"])
        )
        passage_spans = zip(
            row_indices[first].tolist(),
            starts[first].tolist(),
            (ends[last] + length - 1).tolist(),
        )
        yield pa.record_batch(
            {
                "home": anchors[min_anchor_indices].view(np.int64),
                "salt": mix64(doc_ids + starts[first]).view(np.int64)
                % (corpus_counts[min_anchor_indices] // _COPIES_PER_SALT + 1),
                "doc_id": doc_ids,
                "start": starts[first],
                "text": pa.array(
                    (
                        texts[row][start:end].tobytes()
                        for row, start, end in passage_spans
                    ),
                    pa.binary(),
                ),
                "stretches": to_list_array(segments_without_starts, boundaries),
            }
        )


def _search_shards(
    alphabet: _Alphabet,
    length: int,
    shard_bytes: int,
    parts: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Search each shard for duplicates and emit one row per merge partition that it has data for."""
    window_hash = _make_window_hasher(_HASH_BASES[0], length)
    partition_hash = _RollingHash(_HASH_BASES[1], length)
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy() + 1, shard_bytes
        ):
            shard = _Shard(batch[row_slice], alphabet.symbol, length)
            candidates = shard.doubtful_windows()
            positions = shard.positions[candidates]
            digests = window_hash(shard.symbols)[positions]
            partition_ids = mix64(partition_hash(shard.symbols)[positions]) % parts
            order = np.lexsort((digests, partition_ids))
            singletons = order[~shard.repeated[candidates[order]]]
            duplicates = order[shard.repeated[candidates[order]]]
            doc_ids, starts = shard.places(candidates[singletons])

            # Within-shard matches need no merge. Pass them through an arbitrary partition to avoid a second scan.
            local_spans = shard.repeated_spans()
            span_partition_ids = np.full(
                len(local_spans),
                batch["home"][row_slice.start].as_py() % parts,
                np.uint64,
            )
            output_partitions = np.union1d(partition_ids, span_partition_ids)
            flat_columns = {
                "repeated": (digests[duplicates], partition_ids[duplicates]),
                "single": (digests[singletons], partition_ids[singletons]),
                "doc_ids": (doc_ids, partition_ids[singletons]),
                "starts": (starts, partition_ids[singletons]),
                "settled": (local_spans, span_partition_ids),
            }
            columns = {
                name: to_list_array(
                    values,
                    np.append(
                        np.searchsorted(partitions, output_partitions), len(partitions)
                    ),
                )
                for name, (values, partitions) in flat_columns.items()
            }
            yield pa.record_batch({"part": output_partitions.view(np.int64), **columns})


class _Shard:
    """A batch of passages with sequentially indexed windows. Passages are deduplicated before suffix sorting."""

    def __init__(self, passages: pa.RecordBatch, dtype: np.dtype, length: int) -> None:
        self._passages, self._length = passages, length
        encoded = passages["text"].dictionary_encode()
        distinct_texts = encoded.dictionary.to_pylist()
        text_indices = encoded.indices.to_numpy()
        offsets = lengths_to_offsets(
            [len(text) // dtype.itemsize + 1 for text in distinct_texts]
        )
        concatenated = np.frombuffer(
            bytes(dtype.itemsize).join([*distinct_texts, b""]), dtype
        )
        self.symbols = concatenated.astype(np.promote_types(dtype, np.uint16))
        self.symbols[offsets[1:] - 1] = _SEPARATOR

        symbol_codes = (
            self.symbols
            if dtype.itemsize == 1
            else np.unique(self.symbols, return_inverse=True)[1]
        )
        suffix_array = build_suffix_array(symbol_codes)
        prefix_class = np.empty(len(suffix_array), np.int32)
        prefix_class[suffix_array] = np.cumsum(
            build_lcp_array(symbol_codes, suffix_array, length) < length
        )

        window_counts = np.diff(offsets)[text_indices] - length
        self._bounds = lengths_to_offsets(window_counts)
        self.positions = concat_ranges(offsets[text_indices], window_counts)
        self._classes = prefix_class[self.positions]
        self.repeated = (np.bincount(self._classes) > 1)[self._classes]

    def places(self, window_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's document id and start offset within that document."""
        passage_indices = np.searchsorted(self._bounds, window_indices, "right") - 1
        starts = (
            self._passages["start"].to_numpy()[passage_indices]
            + window_indices
            - self._bounds[passage_indices]
        )
        return self._passages["doc_id"].to_numpy()[passage_indices], starts.astype(
            np.int32
        )

    def repeated_spans(self) -> pa.StructArray:
        """Return the spans covered by windows that repeat within this shard."""
        is_run_start = run_start_mask(self.repeated)
        is_run_start[self._bounds[:-1]] = True
        boundaries = np.append(np.flatnonzero(is_run_start), len(is_run_start))
        is_repeated = self.repeated[boundaries[:-1]]
        doc_ids, starts = self.places(boundaries[:-1][is_repeated])
        ends = (
            starts
            + np.diff(boundaries)[is_repeated].astype(np.int32)
            + (self._length - 1)
        )
        return pa.StructArray.from_arrays(
            [doc_ids, starts, ends], ["doc_id", "start", "end"]
        )

    def doubtful_windows(self) -> np.ndarray:
        """Return one representative index for each distinct window whose anchor also occurs in another shard."""
        segments, _ = flatten_list_array(self._passages["stretches"])
        window_counts, anchors, anchor_counts, corpus_counts = (
            column.to_numpy() for column in segments.flatten()
        )
        anchor_ids = np.unique(anchors, return_inverse=True)[1]
        candidates = np.flatnonzero(
            np.repeat(
                np.bincount(anchor_ids, anchor_counts)[anchor_ids] < corpus_counts,
                window_counts,
            )
        )
        representatives = np.full(len(self.symbols) + 1, -1)
        representatives[self._classes[candidates]] = candidates
        return representatives[representatives >= 0]


def _merge_runs(table: pa.Table, length: int) -> pa.Table:
    """Merge the shards' sorted runs pairwise using binary search; a digest present in both runs marks a duplicate."""
    runs: deque[np.ndarray] = deque()
    for name in ("repeated", "single"):
        values, offsets = flatten_list_array(table[name])
        runs.extend(
            run for run in np.split(values.to_numpy(), offsets[1:-1]) if len(run)
        )
    duplicate_digests = [np.empty(0, np.int64)]
    while len(runs) > 1:
        left, right = runs.popleft(), runs.popleft()
        positions, is_match = find_sorted(left, right)
        duplicate_digests.append(right[is_match])
        runs.append(np.insert(left, positions[~is_match], right[~is_match]))

    singleton_digests, doc_ids, starts = (
        flatten_list_array(table[name])[0].to_numpy()
        for name in ("single", "doc_ids", "starts")
    )
    _, is_match = find_sorted(
        np.sort(np.concatenate(duplicate_digests)), singleton_digests
    )
    cross_shard_spans = pa.table(
        {
            "doc_id": doc_ids[is_match],
            "start": starts[is_match],
            "end": starts[is_match] + length,
        }
    )
    local_spans = pa.table(
        flatten_list_array(table["settled"])[0].flatten(),
        names=cross_shard_spans.column_names,
    )
    return pa.concat_tables([cross_shard_spans, local_spans])


def _merge_row_spans(found: pa.Array) -> pa.Array:
    """Merge overlapping or adjacent spans within each row."""
    values, offsets = flatten_list_array(found)
    # Encode the row index in the upper bits so spans from different rows are never merged.
    row_prefixes = np.repeat(np.arange(len(found)), np.diff(offsets)) << 32
    starts, ends = merge_spans(
        *(row_prefixes + column.to_numpy() for column in values.flatten())
    )
    spans = pa.StructArray.from_arrays(
        [starts & 0xFFFFFFFF, ends & 0xFFFFFFFF], ["start", "end"]
    )
    return to_list_array(
        spans, np.searchsorted(starts >> 32, np.arange(len(found) + 1))
    )


def _remove_repeated_spans(texts: list[bytes], found: pa.Array) -> tuple[list, list]:
    """Return each text's merged spans and remaining bytes, using None for unchanged texts to avoid sending them back."""
    values, offsets = flatten_list_array(found)
    all_starts, all_ends = (column.to_numpy() for column in values.flatten())
    spans = [[] for _ in texts]
    remaining_bytes = [None] * len(texts)
    for row, (lo, hi) in enumerate(pairwise(offsets.tolist())):
        if lo < hi:
            starts, ends = (
                boundaries.tolist()
                for boundaries in merge_spans(all_starts[lo:hi], all_ends[lo:hi])
            )
            spans[row], remaining_bytes[row] = list(zip(starts, ends)), remove_spans(
                texts[row], starts, ends
            )
    return spans, remaining_bytes
