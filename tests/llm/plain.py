"""Brute-force reference implementations of the operators in pure Python."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from itertools import combinations, groupby


def _to_lowercase_bytes(text: str | None) -> bytes:
    return (text or "").encode().lower()


def _word_ngrams(words: list, ngram_size: int) -> list[tuple]:
    """Return all word n-grams. Non-empty input shorter than ``ngram_size`` yields a single n-gram."""
    return (
        [
            tuple(words[start : start + ngram_size])
            for start in range(max(len(words) - ngram_size, 0) + 1)
        ]
        if words
        else []
    )


def runs(positions: Iterable[int]) -> list[tuple[int, int]]:
    """Merge consecutive positions into half-open ranges."""
    consecutive = groupby(enumerate(sorted(positions)), lambda pair: pair[1] - pair[0])
    groups = ([position for _, position in run] for _, run in consecutive)
    return [(group[0], group[-1] + 1) for group in groups]


def find_benchmark_matches(
    texts: Mapping[int, str | None], items: Iterable[tuple], ngram_size: int = 10
) -> dict[int, tuple]:
    """Return each document's word count, matched word spans and sorted matching benchmark item IDs."""
    word_pattern = rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        for ngram in _word_ngrams(
            re.findall(word_pattern, _to_lowercase_bytes(text)), ngram_size
        ):
            item_ids_by_ngram[ngram].add(item_id)
    lengths = set(map(len, item_ids_by_ngram))
    results = {}
    for doc_id, text in texts.items():
        words = re.findall(word_pattern, _to_lowercase_bytes(text))
        matched_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + length])
                ):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        results[doc_id] = (
            len(words),
            runs(matched_positions),
            sorted(map(str, matched_ids - {None})),
        )
    return results


def compute_text_stats(text: str | None) -> tuple[int, int, int, int, int, bool]:
    """Return counts of words, word characters, symbols, duplicate lines and repeated words, plus a failure flag."""
    text, word_pattern = text or "", r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    metrics = (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        n_repeat_words,
    )
    return *metrics, len(words) < 50 or 2 * n_repeat_words > len(words)


def shingles(text: str | None, ngram_size: int = 5) -> set[tuple]:
    return set(_word_ngrams(_to_lowercase_bytes(text).split(), ngram_size))


def jaccard_links(
    texts: Mapping[int, str | None], ngram_size: int = 5, threshold_pct: int = 80
) -> set[tuple[int, int]]:
    """Return all document ID pairs that share a shingle and meet the Jaccard similarity threshold."""
    shingle_sets = {
        doc_id: shingles(text, ngram_size) for doc_id, text in sorted(texts.items())
    }
    doc_ids_by_shingle = defaultdict(list)
    for doc_id, doc_shingles in shingle_sets.items():
        for shingle in doc_shingles:
            doc_ids_by_shingle[shingle].append(doc_id)
    overlaps = Counter(
        pair
        for doc_ids in doc_ids_by_shingle.values()
        for pair in combinations(doc_ids, 2)
    )
    return {
        (a, b)
        for (a, b), overlap in overlaps.items()
        if 100 * overlap
        >= threshold_pct * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    }


def components(
    doc_ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each document ID to the smallest ID in its connected component."""
    groups = {doc_id: {doc_id} for doc_id in doc_ids}
    for left, right in edges:
        if groups[left] is not groups[right]:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return {doc_id: min(group) for doc_id, group in groups.items()}


def remove_repeated_bytes(
    texts: Mapping[int, str | None], length: int = 400
) -> dict[int, tuple[list, bytes]]:
    """Remove repeated ``length``-byte windows and return each document's removed spans and remaining bytes."""
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    counts = Counter(
        data[i : i + length]
        for data in encoded.values()
        for i in range(len(data) - length + 1)
    )
    results = {}
    for doc_id, data in encoded.items():
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if counts[data[start : start + length]] > 1:
                removal_mask[start : start + length] = b"\1" * length
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        results[doc_id] = spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
    return results


def find_repeated_words(
    texts: Mapping[int, str | None], length: int = 50
) -> dict[int, set[int]]:
    """Return each document's word positions covered by a ``length``-word window that repeats in the corpus."""
    words_by_doc = {
        doc_id: tuple(_to_lowercase_bytes(text).split())
        for doc_id, text in texts.items()
    }
    windows_by_doc = {
        doc_id: [words[i : i + length] for i in range(len(words) - length + 1)]
        for doc_id, words in words_by_doc.items()
    }
    counts = Counter(
        window for windows in windows_by_doc.values() for window in windows
    )
    return {
        doc_id: {
            start + offset
            for start, window in enumerate(windows)
            if counts[window] > 1
            for offset in range(length)
        }
        for doc_id, windows in windows_by_doc.items()
    }
