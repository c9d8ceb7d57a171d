"""Detect license notices anywhere in a text: retrieve candidates with MinHash LSH, then verify by containment."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame

from ratewright.llm.arrays import (
    lengths_to_offsets,
    find_sorted,
    mix64,
    concat_ranges,
    slice_by_size,
)
from ratewright.llm.frames import annotate_documents, broadcast_object
from ratewright.llm.license_texts import (
    ALL_RIGHTS_RESERVED,
    TEMPLATES,
    TERMS,
    LicenseTemplate,
)
from ratewright.llm.words import ALPHANUMERIC, TokenizedTexts

SHINGLE_WORDS = 3
# Limits the broadcast size and lets a shingle's three word ids pack losslessly into one integer.
MAX_TEMPLATE_WORDS = (1 << 20) - 1
_HASH_BATCH_SIZE = 1 << 20
_OUTPUT_SCHEMA = (
    "licenses array<string>, terms string, "
    "notices array<struct<license: string, containment: double, start: long, end: long>>"
)


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    *,
    containment: float = 0.8,
    recall: float = 0.999,
    rows_per_band: int = 2,
) -> DataFrame:
    """Find text spans that contain at least a ``containment`` fraction of a template's three-word shingles.

    Case and punctuation are ignored. The number of LSH bands is chosen so that a matching span no longer
    than the template is retrieved with probability ``recall``. Overlapping matches resolve to the best one.
    Adds these columns, replacing any of the same name:

    - ``notices``: the license, containment and UTF-8 byte range of each match;
    - ``licenses``: the distinct license names, sorted;
    - ``terms``: the most restrictive terms found, or null. "All rights reserved" is ignored if the same
      text also grants a license.

    Rows are processed independently, without a shuffle. A null or empty text has no notices.
    """
    index = broadcast_object(
        documents.sparkSession,
        _TemplateIndex(templates, containment, recall, rows_per_band),
    )
    return annotate_documents(documents, partial(_scan_shard, index), _OUTPUT_SCHEMA)


def min_bands_for_recall(jaccard: float, rows_per_band: int, recall: float) -> int:
    """Return the minimum number of bands for sets with this Jaccard similarity to collide with probability ``recall``."""
    return math.ceil(math.log1p(-recall) / math.log1p(-(jaccard**rows_per_band)))


class _LshBands:
    """LSH band keys for templates with up to ``stride`` shingles.

    Text windows are two strides long and start at every stride, so some window contains the whole notice.
    """

    def __init__(
        self,
        stride: int,
        shingle_sets: dict[int, np.ndarray],
        containment: float,
        recall: float,
        rows_per_band: int,
    ) -> None:
        self.stride = stride
        self.least_shared = _min_matching_shingles(
            min(map(len, shingle_sets.values())), containment
        )
        overlaps = [
            (_min_matching_shingles(len(shingles), containment), len(shingles))
            for shingles in shingle_sets.values()
        ]
        n_bands = min_bands_for_recall(
            min(overlap / (2 * stride + size - overlap) for overlap, size in overlaps),
            rows_per_band,
            recall,
        )
        self.factors = (mix64(np.arange(1, n_bands * rows_per_band + 1)) | 1).reshape(
            n_bands, rows_per_band
        )
        keys = np.concatenate(
            [self._keys(shingles[None, :])[0] for shingles in shingle_sets.values()]
        )
        order = np.argsort(keys)
        self._sorted_keys = keys[order]
        self._templates = np.repeat(list(shingle_sets), n_bands)[order]

    def _keys(self, windows: np.ndarray) -> np.ndarray:
        minhashes = (mix64(windows + 1)[:, :, None, None] * self.factors).min(axis=1)
        return mix64(minhashes).sum(axis=2)

    def retrieve(self, windows: np.ndarray) -> np.ndarray:
        """Return the distinct (window index, template id) pairs that collide in at least one band."""
        keys = self._keys(windows).ravel()
        lower, upper = (
            np.searchsorted(self._sorted_keys, keys, side) for side in ("left", "right")
        )
        window_indices = np.repeat(
            np.arange(len(keys)) // len(self.factors), upper - lower
        )
        return np.unique(
            np.column_stack(
                [window_indices, self._templates[concat_ranges(lower, upper - lower)]]
            ),
            axis=0,
        )


class _TemplateIndex:
    """An index of template shingle sets, with LSH bands grouped by template size."""

    def __init__(
        self,
        templates: Sequence[LicenseTemplate],
        containment: float,
        recall: float,
        rows_per_band: int,
    ) -> None:
        words = TokenizedTexts(
            [template.text.encode() for template in templates], ALPHANUMERIC
        )
        if (
            not 0 < len(words) <= MAX_TEMPLATE_WORDS
            or words.counts().min() < SHINGLE_WORDS
        ):
            raise ValueError(
                f"Templates need {SHINGLE_WORDS} words each, and at most {MAX_TEMPLATE_WORDS} together"
            )
        if (
            not 0 < containment <= 1
            or not 0 < recall < 1
            or any(template.terms not in TERMS for template in templates)
        ):
            raise ValueError(
                f"containment and recall must be shares, and a template's terms one of {TERMS}"
            )
        self.templates = templates
        self._containment = containment
        self._vocabulary = words.strings().unique()
        shingles = self._shingles(words)
        template_shingles = [
            shingles[start : end - SHINGLE_WORDS + 1]
            for start, end in pairwise(words.bounds.tolist())
        ]
        self._sets = list(map(np.unique, template_shingles))
        self._known = np.unique(np.concatenate(template_shingles))
        by_stride: dict[int, dict[int, np.ndarray]] = defaultdict(dict)
        for template_id, sequence in enumerate(template_shingles):
            by_stride[1 << (len(sequence) - 1).bit_length()][template_id] = self._sets[
                template_id
            ]
        self._bands = [
            _LshBands(stride, sets, containment, recall, rows_per_band)
            for stride, sets in by_stride.items()
        ]

    def _shingles(self, words: TokenizedTexts) -> np.ndarray:
        """Encode the shingle starting at each word. Out-of-vocabulary words map to 0, which can only raise similarity."""
        word_ids = np.append(
            words.numbers(self._vocabulary), np.zeros(SHINGLE_WORDS, np.int64)
        )
        return sum(
            word_ids[offset : offset + len(words)] << 20 * offset
            for offset in range(SHINGLE_WORDS)
        )

    def matches(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[int, float, int, int, int, int]]:
        """Yield (row, containment, shared shingle count, first word, last word, template id) for each verified match."""
        shingles = self._shingles(words)
        for row, start, end, template_id in self._candidates(words, shingles):
            template_set = self._sets[template_id]
            indices, found = find_sorted(template_set, shingles[start:end])
            n_shared = len(set(indices[found].tolist()))
            if n_shared >= _min_matching_shingles(len(template_set), self._containment):
                first, last = _find_shortest_covering_span(
                    np.flatnonzero(found).tolist(), indices[found].tolist(), n_shared
                )
                yield row, n_shared / len(
                    template_set
                ), n_shared, start + first, start + last + SHINGLE_WORDS - 1, template_id

    def _candidates(
        self, words: TokenizedTexts, shingles: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield LSH candidates. Windows with too few template shingles to pass verification are not hashed."""
        known_prefix_sums = lengths_to_offsets(find_sorted(self._known, shingles)[1])
        shingle_counts = np.maximum(words.counts() - SHINGLE_WORDS + 1, 0)
        for bands in self._bands:
            window_counts = -(-shingle_counts // bands.stride) * (
                np.diff(known_prefix_sums[words.bounds]) >= bands.least_shared
            )
            rows = np.repeat(np.arange(len(shingle_counts)), window_counts)
            starts = words.bounds[rows] + bands.stride * concat_ranges(0, window_counts)
            ends = np.minimum(
                starts + 2 * bands.stride, (words.bounds[:-1] + shingle_counts)[rows]
            )
            passes_prefilter = (
                known_prefix_sums[ends] - known_prefix_sums[starts]
                >= bands.least_shared
            )
            windows = np.column_stack([rows, starts, ends])[passes_prefilter]
            for batch in slice_by_size(
                [2 * bands.stride * bands.factors.size] * len(windows), _HASH_BATCH_SIZE
            ):
                positions = np.minimum(
                    windows[batch, 1:2] + np.arange(2 * bands.stride),
                    windows[batch, 2:3] - 1,
                )
                for window_index, template_id in bands.retrieve(
                    shingles[positions]
                ).tolist():
                    yield *windows[batch][window_index].tolist(), template_id


def _min_matching_shingles(size: int, containment: float) -> int:
    return math.ceil(round(size * containment, 9))


def _find_shortest_covering_span(
    positions: list[int], shingles: list[int], n_distinct: int
) -> tuple[int, int]:
    """Return the shortest inclusive span of positions that covers every distinct shingle."""
    last_seen, spans = {}, []
    for position, shingle in zip(positions, shingles):
        last_seen.pop(shingle, None)
        last_seen[shingle] = position
        if len(last_seen) == n_distinct:
            spans.append((next(iter(last_seen.values())), position))
    return min(spans, key=lambda span: span[1] - span[0])


def _scan_shard(broadcast: Broadcast, texts: list[bytes]) -> tuple[list, list, list]:
    index = broadcast.value
    words = TokenizedTexts(texts, ALPHANUMERIC)
    is_covered = np.zeros(len(words), bool)
    notices_by_row = [[] for _ in texts]
    # Score matches as shared minus missing shingles, so a longer template outranks one that it extends.
    ranked_matches = sorted(
        index.matches(words), key=lambda match: (match[2] * (1 / match[1] - 2), match)
    )
    for row, containment, _, first, last, template_id in ranked_matches:
        if 2 * np.count_nonzero(is_covered[first : last + 1]) <= last - first:
            is_covered[first : last + 1] = True
            span = (
                words.starts[first] - words.origins[row],
                words.ends[last] - words.origins[row],
            )
            notices_by_row[row].append(
                (*span, containment, index.templates[template_id])
            )

    def resolve_terms(templates: list[LicenseTemplate]) -> str | None:
        granted = [
            template
            for template in templates
            if template.license != ALL_RIGHTS_RESERVED
        ] or templates
        return max(
            (template.terms for template in granted), key=TERMS.index, default=None
        )

    return (
        [
            sorted({template.license for *_, template in notices})
            for notices in notices_by_row
        ],
        [
            resolve_terms([template for *_, template in notices])
            for notices in notices_by_row
        ],
        [
            [
                (template.license, score, *span)
                for *span, score, template in sorted(notices)
            ]
            for notices in notices_by_row
        ],
    )
