"""Test benchmark decontamination against a brute-force n-gram lookup."""

from __future__ import annotations

import hashlib
from random import Random

import pytest

from ratewright.llm import queries
from ratewright.llm.decontamination import decontaminate
from tests.builders import table
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    apply_random_edits,
    generate_text,
    read_sample_mapping,
    with_conflicting_columns,
    make_corpus_with_edge_case_ids,
)


def make_benchmark(spark, items):
    return table(spark, "item_id long, text string", items)


def hash_ids(ids):
    return hashlib.sha256(",".join(ids).encode()).hexdigest()


def collect_findings(df):
    return {
        doc_id: (
            row.n_words,
            [(span.first_word, span.first_word + span.n_words) for span in row.spans],
            row.item_ids,
        )
        for doc_id, row in collect_by_id(df).items()
    }


def test_benchmark_overlap_query_matches_reference(spark, data_dir):
    matches = plain.find_benchmark_matches(
        read_sample_mapping(data_dir, "documents"),
        read_sample_mapping(data_dir, "benchmark", "item_id").items(),
    )
    expected = {
        doc_id: (
            n_words,
            sum(end - start for start, end in spans),
            len(item_ids),
            hash_ids(item_ids),
            bool(spans),
        )
        for doc_id, (n_words, spans, item_ids) in matches.items()
    }
    assert any(row[-1] for row in expected.values())
    assert {
        doc_id: row[1:6]
        for doc_id, row in collect_by_id(
            queries.benchmark_overlap(spark, data_dir)
        ).items()
    } == expected


@pytest.mark.parametrize(
    "sizes",
    [{}, {"shard_bytes": 900, "block_bytes": 700}],
    ids=["whole", "shards and blocks"],
)
def test_edge_case_items_and_texts_match_reference(spark, sizes):
    rng = Random(0)
    passages = [generate_text(rng, n_words) for n_words in (1, 3, 9, 10, 11, 40, 60)]
    items = [
        *enumerate(passages, 7),
        (99, passages[5]),
        (9, passages[2]),
        (None, "nul words"),
        (1, None),
        (2, "?!"),
    ]
    mixed_texts = [
        " ".join(
            apply_random_edits(rng, f"{passage} , end", 1)
            for passage in rng.choices(passages, k=3)
        )
        for _ in range(60)
    ]
    passage_words = passages[3].split()
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *mixed_texts,
                " ".join(passage_words[:5]),
                " ".join(passage_words[5:]),
                passages[6].upper(),
            ]
        )
    )
    result_df = decontaminate(
        make_corpus(spark, texts), make_benchmark(spark, items), **sizes
    )
    assert collect_findings(result_df) == plain.find_benchmark_matches(texts, items)


def test_merges_spans_and_removes_them_by_byte_offset(spark):
    benchmark_df = make_benchmark(spark, [(10, "one two three four"), (9, "four five")])
    texts = ["Ça va: ONE, two three-four five! Fin", "one two", None]
    rows = collect_by_id(
        decontaminate(make_corpus(spark, texts), benchmark_df, window_words=3)
    )
    assert (rows[0].spans, rows[0].item_ids) == ([(2, 5, 8, 32)], ["10", "9"])
    assert [rows[doc_id].clean_text for doc_id in range(3)] == [
        "Ça va: ! Fin",
        "one two",
        None,
    ]


def test_searches_all_of_text_exceeding_index_size(spark):
    row = decontaminate(
        make_corpus(spark, ["a b c " * 200_000 + "z"]),
        make_benchmark(spark, [(1, "a b c")]),
    ).first()
    assert (row.n_words, row.spans[0].n_words, row.clean_text) == (
        600_001,
        600_000,
        " z",
    )


def test_handles_edge_case_ids_conflicting_columns_and_empty_input(spark):
    documents_df = with_conflicting_columns(
        make_corpus_with_edge_case_ids(spark, "a b", "c"),
        "spans",
        "item_ids",
        "annotation",
    )
    benchmark_df = make_benchmark(spark, [(1, "b")])
    rows = (
        decontaminate(documents_df, benchmark_df)
        .select("doc_id", "clean_text", "annotation")
        .collect()
    )
    assert rows == [
        (1, "a ", "mine"),
        (1, "a ", "mine"),
        (None, "a ", "mine"),
        (2, "c", "mine"),
    ]
    assert (
        decontaminate(documents_df, make_benchmark(spark, []))
        .filter("clean_text = text")
        .count()
        == 4
    )
    assert decontaminate(make_corpus(spark, []), benchmark_df).isEmpty()
