"""Test repeated substring removal against brute-force sliding-window counts."""

from __future__ import annotations

import hashlib
from random import Random

import pytest

from ratewright.llm import queries, repeats
from ratewright.llm.repeats import remove_repeats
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


def collect_results(df):
    return {doc_id: (row.spans, row.kept) for doc_id, row in collect_by_id(df).items()}


def test_repeated_passages_query_matches_reference_and_scans_input_once(
    spark, small_dir, configure, capsys
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    texts = read_sample_mapping(small_dir, "documents")
    expected = [
        (
            doc_id,
            n_bytes := len(texts[doc_id].encode()),
            n_bytes - len(remaining_bytes),
            len(spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        for doc_id, (spans, remaining_bytes) in sorted(
            plain.remove_repeated_bytes(texts).items()
        )
    ]
    repeated_positions = plain.find_repeated_words(texts)
    expected = [(*row, len(repeated_positions[row[0]])) for row in expected]
    result_df = queries.repeated_passages(spark, small_dir)
    assert sorted(result_df.collect()) == expected
    result_df.explain()
    assert capsys.readouterr().out.partition("Initial Plan")[0].count("FileScan") == 1


@pytest.mark.parametrize(
    ("length", "shard_bytes"),
    [(400, 1 << 19), (400, 1), (37, 3000), (2, 500), (1, 500)],
)
def test_removes_repeats_within_and_across_shards(
    spark, monkeypatch, length, shard_bytes
):
    monkeypatch.setattr(repeats, "_MERGE_WINDOWS", 20_000)
    rng = Random(length)
    passage = "".join(rng.choices("abcdefgh", k=length))
    article = generate_text(rng, 900)
    samples = [*EDGE_CASE_TEXTS, "ab" * 3000, "§" * length]
    samples += [
        f"1{passage}2",
        f"3{passage}",
        f"4{passage[1:]}5",
        passage[:-1],
        passage[-1:],
    ]
    samples += [apply_random_edits(rng, article, 12) for _ in range(8)]
    samples += [
        generate_text(rng, 5) + article[start : start + 700] + generate_text(rng, 5)
        for start in range(0, 3000, 100)
    ]
    samples += [
        generate_text(rng, 90) * 2,
        generate_text(rng, 300),
        *[generate_text(rng, 80)] * 300,
    ]
    texts = dict(enumerate(samples))
    result_df = remove_repeats(
        make_corpus(spark, texts), min_bytes=length, shard_bytes=shard_bytes
    )
    assert collect_results(result_df) == plain.remove_repeated_bytes(texts, length)


def test_repeated_words_below_byte_threshold_are_counted_but_not_removed(
    spark, tmp_path
):
    words = [f"w{i}" for i in range(55)]
    passage = " ".join(words)
    short_passage = " ".join(words[:49])
    texts = [
        f"one {passage} two",
        "three four " + "\n".join(words).upper(),
        f"five {short_passage} six",
        None,
    ]
    make_corpus(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = sorted(queries.repeated_passages(spark, str(tmp_path)).collect())
    assert [(row.n_removed, row.n_repeated_words) for row in rows] == [
        (0, 55),
        (0, 55),
        (0, 0),
        (0, 0),
    ]


@pytest.mark.parametrize(("length", "shard_bytes"), [(50, 1 << 19), (50, 1), (1, 500)])
def test_reports_repeated_words_within_and_across_shards(
    spark, monkeypatch, length, shard_bytes
):
    monkeypatch.setattr(repeats, "_MERGE_WINDOWS", 200_000)
    rng = Random(length)
    article = generate_text(rng, 900)
    large_vocab_text = " ".join(f"{i:x}" for i in range(70_000))
    samples = [
        *EDGE_CASE_TEXTS,
        "a b " * 3000,
        large_vocab_text,
        large_vocab_text.upper(),
        *[generate_text(rng, 55)] * 300,
    ]
    samples += [apply_random_edits(rng, article, 12) for _ in range(8)]
    samples += [
        generate_text(rng, 5) + article[start : start + 700] + generate_text(rng, 5)
        for start in range(0, 3000, 100)
    ]
    texts = dict(enumerate(samples))
    rows = collect_by_id(
        remove_repeats(
            make_corpus(spark, texts), shard_bytes=shard_bytes, report_words=length
        )
    )
    expected = {
        doc_id: plain.runs(positions)
        for doc_id, positions in plain.find_repeated_words(texts, length).items()
    }
    assert {doc_id: row.word_spans for doc_id, row in rows.items()} == expected
    assert {
        doc_id: (row.spans, row.kept) for doc_id, row in rows.items()
    } == plain.remove_repeated_bytes(texts)


def test_finds_repeats_at_both_ends_of_long_text(spark):
    filler = Random(0).randbytes(1_200_000).hex()
    row = remove_repeats(
        make_corpus(spark, [f"{filler}-{filler[:400]}-{filler[1_048_400:1_048_900]}"])
    ).first()
    assert row.spans == [
        (0, 400),
        (1_048_400, 1_048_900),
        (2_400_001, 2_400_401),
        (2_400_402, 2_400_902),
    ]


def test_polynomial_hash_collisions_cause_no_false_matches_across_shards(spark):
    thue_morse = [
        "".join(letters[i.bit_count() % 2] for i in range(1024))
        for letters in ("ab", "ba")
    ]
    paddings = [Random(seed).randbytes(1500).hex() for seed in range(12)]
    texts = [
        padding[:1500] + middle + padding[1500:]
        for padding in paddings
        for middle in thue_morse
    ]
    result_df = remove_repeats(make_corpus(spark, texts), min_bytes=2400, shard_bytes=1)
    assert [row.spans for row in result_df.collect()] == [[]] * len(texts)


def test_split_utf8_sequence_becomes_replacement_character(spark):
    rows = collect_by_id(
        remove_repeats(make_corpus(spark, ["1abcé", "2abcè"]), min_bytes=4)
    )
    assert (rows[0].kept, rows[0].clean_text) == (b"1\xa9", "1\ufffd")


def test_handles_edge_case_ids_conflicting_columns_and_empty_input(spark):
    documents_df = with_conflicting_columns(
        make_corpus_with_edge_case_ids(spark, "abcdef", None), "spans", "found", "kept"
    )
    assert collect_results(remove_repeats(documents_df, min_bytes=3)) == {
        1: ([], b"abcdef"),
        2: ([], b""),
    }
    assert remove_repeats(make_corpus(spark, [])).isEmpty()
