"""Test the per-shard index structures against naive implementations."""

from __future__ import annotations

import os
import re
import subprocess
import sys
from functools import partial

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

from ratewright.llm.fm_index import FmIndex, WaveletTree
from ratewright.llm.parity import Similarity, build_bit_sketches, hamming_distances
from ratewright.llm.suffixes import MAX_SYMBOLS, build_lcp_array, build_suffix_array
from ratewright.llm.words import ALPHANUMERIC, NON_WHITESPACE, TokenizedTexts

relaxed_settings = settings(deadline=None, database=None)
units = st.lists(st.integers(0, 3))
tails = st.lists(st.integers(0, 5))
repetitive_strategy = st.builds(
    lambda unit, n_repeats, tail: unit * n_repeats + tail,
    units,
    st.integers(1, 60),
    tails,
)


@relaxed_settings
@given(st.lists(st.text(st.sampled_from("aB9 \n\x00.é日"), max_size=40)))
def test_tokenization_matches_regex_and_hashes_are_consistent(texts):
    texts = [text.encode() for text in texts]
    for char_class, pattern in (
        (NON_WHITESPACE, rb"\S+"),
        (ALPHANUMERIC, rb"[0-9a-z\x80-\xff]+"),
    ):
        tokenized = TokenizedTexts(texts, char_class)
        expected = [re.findall(pattern, text.lower()) for text in texts]
        strings = tokenized.strings().to_pylist()
        hashes = tokenized.hashes().tolist()
        assert (strings, list(tokenized.counts())) == (
            sum(expected, []),
            list(map(len, expected)),
        )
        assert len(set(strings)) == len(set(hashes)) == len(set(zip(strings, hashes)))


@relaxed_settings
@given(repetitive_strategy, st.integers(1, 500))
def test_suffix_and_lcp_arrays_match_reference(symbols, limit):
    suffix_array = build_suffix_array(np.array(symbols, np.int64))
    assert list(suffix_array) == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )
    suffixes = [[], *(symbols[start : start + limit] for start in suffix_array)]
    expected = [len(os.path.commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])]
    assert (
        list(build_lcp_array(np.array(symbols, np.int64), suffix_array, limit))
        == expected
    )


def test_suffix_array_rejects_oversized_shard():
    with pytest.raises(ValueError, match="at most"):
        build_suffix_array(np.zeros(MAX_SYMBOLS + 1, np.uint8))


@relaxed_settings
@given(st.lists(st.integers(0, 300), min_size=1), st.integers(0, 300))
def test_wavelet_rank_counts_smaller_symbols_and_prior_occurrences(symbols, target):
    positions = np.arange(len(symbols) + 1)
    ranks = WaveletTree(np.array(symbols), 301).rank(
        np.full(len(positions), target), positions
    )
    n_smaller = sum(symbol < target for symbol in symbols)
    assert list(ranks) == [
        n_smaller + symbols[:position].count(target) for position in positions
    ]


@relaxed_settings
@given(
    repetitive_strategy,
    st.lists(st.lists(st.integers(0, 5), min_size=1, max_size=4), min_size=1),
)
def test_fm_index_locates_all_occurrences(symbols, patterns):
    lengths = np.array(list(map(len, patterns)))
    index = FmIndex(np.array(symbols, np.int64), 6)
    matches = index.occurrences(
        np.concatenate(patterns), lengths.cumsum() - lengths, lengths
    )
    assert sorted(zip(*matches)) == [
        (pattern_idx, start)
        for pattern_idx, pattern in enumerate(patterns)
        for start in range(len(symbols))
        if symbols[start : start + len(pattern)] == pattern
    ]


@relaxed_settings
@given(
    st.integers(1, 600),
    st.integers(0, 80),
    st.integers(0, 80),
    st.sampled_from([50, 80, 95, 100]),
)
def test_sketch_distance_is_bounded_by_symmetric_difference(
    n_shared, n_left_only, n_right_only, threshold_pct
):
    similarity = Similarity(1, threshold_pct)
    word_ranges = (
        range(n_shared + n_left_only),
        range(n_left_only, n_left_only + n_shared + n_right_only),
    )
    shingle_sets = similarity.shingle_sets(
        [" ".join(map(str, words)).encode() for words in word_ranges]
    )
    sketches = build_bit_sketches(shingle_sets)
    assert hamming_distances(sketches, sketches[0])[1] <= n_left_only + n_right_only
    assert similarity.linked(*shingle_sets) == (
        100 * n_shared >= threshold_pct * (n_shared + n_left_only + n_right_only)
    )
    if similarity.linked(*shingle_sets):
        left_bands, right_bands = (
            dict(similarity.bands(len(shingles))) for shingles in shingle_sets
        )
        band = max(left_bands.keys() & right_bands.keys())
        left_keys, right_keys = (
            similarity.segment_keys(shingles, band, max_distances[band] + 1)
            for shingles, max_distances in zip(shingle_sets, (left_bands, right_bands))
        )
        assert set(left_keys) & set(right_keys)


def test_pickled_task_runs_without_library_installed(tmp_path):
    script = "import pickle, sys; sys.modules['ratewright'] = None; print(len(pickle.load(sys.stdin.buffer)()[0]))"
    pickled_task = cloudpickle.dumps(
        partial(Similarity().shingle_sets, [b"a b c d e f g"])
    )
    assert (
        int(
            subprocess.check_output(
                [sys.executable, "-c", script], input=pickled_task, cwd=tmp_path
            )
        )
        == 3
    )
