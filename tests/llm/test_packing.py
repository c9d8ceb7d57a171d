"""Test tokenization against direct tokenizer output, and sequence packing against a per-piece reference."""

from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict
from itertools import batched
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ratewright.llm import queries, tokens
from ratewright.llm.packing import assemble_sequences, pack_pieces, plan_packing
from ratewright.llm.tokens import tokenize_documents, resolve_tokenizer_path
from tests.builders import table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_text,
    read_sample_mapping,
    with_conflicting_columns,
    make_corpus_with_edge_case_ids,
)


def tokenize_texts(texts, tokenizer_name=queries.TOKENIZER):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(tokenizer_name)))
    return {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for doc_id, text in texts.items()
    }


def check_sequence_lengths(pieces, capacity):
    """Assert that sequences have no gaps or overlaps and fit the capacity, then return their sorted lengths."""
    sequence_lengths = Counter()
    for sequence_id, offset, length in sorted(pieces):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values(), default=0) <= capacity
    return sorted(sequence_lengths.values())


def reference_sequence_lengths(lengths, capacity):
    large_lengths = sorted(length for length in lengths if 3 * length > capacity)
    sequence_lengths = []
    while large_lengths:
        sequence_lengths.append(large_lengths.pop())
        if candidates := [
            length
            for length in large_lengths
            if length + sequence_lengths[-1] <= capacity
        ]:
            sequence_lengths[-1] += large_lengths.pop(len(candidates) - 1)
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if best_fit := max(
            (used for used in sequence_lengths if used + length <= capacity), default=0
        ):
            sequence_lengths.remove(best_fit)
        sequence_lengths.append(best_fit + length)
    return sorted(sequence_lengths)


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.integers(1, 30), max_size=120))
def test_histogram_plan_matches_reference_packing(lengths):
    plan = plan_packing(Counter(lengths), 30)
    packed_pieces = [
        (
            placement.first_sequence + i // placement.per_sequence,
            placement.offset + i % placement.per_sequence * placement.length,
            placement.length,
        )
        for placement in plan
        for i in range(placement.pieces)
    ]
    assert sorted(length for *_, length in packed_pieces) == sorted(lengths)
    assert check_sequence_lengths(packed_pieces, 30) == reference_sequence_lengths(
        lengths, 30
    )


def test_plan_stays_small_for_a_trillion_pieces():
    rng = Random(0)
    counts = {length: rng.randrange(10**9) for length in range(1, 2049)}
    plan = plan_packing(counts, 2048)
    assert sum(placement.pieces for placement in plan) == sum(counts.values())
    assert len(plan) < 10_000


def test_packing_query_uses_near_optimal_sequence_count(spark, data_dir):
    token_ids_by_doc = tokenize_texts(read_sample_mapping(data_dir, "documents"))
    rows = queries.packed_pieces(spark, data_dir).collect()
    pieces = [
        (doc_id, *indexed_piece)
        for doc_id, token_ids in token_ids_by_doc.items()
        for indexed_piece in enumerate(batched(token_ids, 2048))
    ]
    expected = [
        (
            doc_id,
            piece_idx,
            piece_idx * 2048,
            len(token_ids),
            zlib.crc32(np.array(token_ids, "<u4")),
        )
        for doc_id, piece_idx, token_ids in pieces
    ]
    assert sorted(row[:5] for row in rows) == sorted(expected)
    sequence_lengths = check_sequence_lengths(
        [(row.sequence_id, row.offset, row.length) for row in rows], 2048
    )
    assert len(sequence_lengths) <= math.ceil(sum(sequence_lengths) / 2048) + 1


@pytest.mark.parametrize("name", [queries.TOKENIZER, "byte_bpe_50k.json"])
def test_token_ids_round_trip_through_packing(spark, monkeypatch, name):
    monkeypatch.setattr(tokens, "_SLOTS", 16)
    monkeypatch.setattr(tokens, "_SHARD_BYTES", 500)
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 3000)
    rng = Random(0)
    fragments = [
        "It'S",
        "ΟΔΟΣ",
        "12",
        "?!",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        *"İe\u0301' \u00a0\x1c\n",
    ]
    fuzzed_texts = ["".join(rng.choices(fragments, k=6)) for _ in range(300)]
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *fuzzed_texts,
                "a " * 31,
                "a " * 32,
                generate_text(rng, 20_000),
            ]
        )
    )
    pieces_df = tokenize_documents(
        make_corpus(spark, texts), resolve_tokenizer_path(name), capacity=32
    )
    packed_df = pack_pieces(pieces_df, capacity=32)
    sequences = dict(
        assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    )
    unpacked = defaultdict(list)
    for row in packed_df.orderBy("piece").collect():
        unpacked[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ]
    assert unpacked == tokenize_texts(texts, name)


def test_handles_edge_case_ids_conflicting_columns_and_empty_input(spark):
    tokenizer_path = resolve_tokenizer_path(queries.TOKENIZER)
    pieces_df = tokenize_documents(
        with_conflicting_columns(
            make_corpus_with_edge_case_ids(spark, "a b", None), "piece", "length"
        ),
        tokenizer_path,
    )
    packed_df = pack_pieces(
        with_conflicting_columns(
            pieces_df, "salt", "number", "place", "count", "offset"
        )
    )
    assert check_sequence_lengths(
        packed_df.select("sequence_id", "offset", "length").collect(), 2048
    ) == [10]
    assert packed_df.select(
        "salt", "number", "place", "count"
    ).distinct().collect() == [("mine",) * 4]
    invalid_pieces_df = table(
        spark,
        "doc_id long, piece int, length long",
        [(1, 0, None), (2, 0, 0), (3, 0, 2049)],
    )
    assert (
        pack_pieces(invalid_pieces_df).select("sequence_id").collect() == [(None,)] * 3
    )
    assert pack_pieces(
        tokenize_documents(make_corpus(spark, []), tokenizer_path)
    ).isEmpty()
