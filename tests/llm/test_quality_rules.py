"""Test per-document text metrics and per-host removal of frequent lines."""

from __future__ import annotations

import re
from random import Random

from pyspark.sql.functions import lit

from ratewright.llm import queries
from ratewright.llm.quality_rules import (
    QualityThresholds,
    apply_quality_rules,
    with_text_metrics,
    remove_frequent_lines,
)
from tests.builders import table
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    generate_text,
    read_sample_mapping,
    with_conflicting_columns,
    make_corpus_with_edge_case_ids,
)


def make_pages(spark, pages):
    return table(
        spark,
        "doc_id long, source string, text string",
        [(doc_id, *page) for doc_id, page in enumerate(pages)],
    )


def test_quality_query_avoids_python_udfs_and_keeps_valid_documents(
    spark, data_dir, capsys
):
    result_df = queries.quality_verdicts(spark, data_dir)
    result_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
    rows = collect_by_id(result_df)
    expected = {
        doc_id: plain.compute_text_stats(text)
        for doc_id, text in read_sample_mapping(data_dir, "documents").items()
    }
    assert {doc_id: row[1:7] for doc_id, row in rows.items()} == expected
    assert not any(row.kept for row in rows.values() if row.base_failed)
    assert sum(row.kept for row in rows.values()) > 0.99 * sum(
        not row.base_failed for row in rows.values()
    )


def test_metrics_match_reference_for_edge_case_and_long_texts(spark):
    rng = Random(0)
    fuzzed_texts = [
        "".join(
            rng.choices(["a", "A", "b#", " ", "\n", "\r\n", "\u2003", "<😀>"], k=90)
        )
        for _ in range(200)
    ]
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                "a a a",
                "a a a a",
                "ab c d a bc d",
                *fuzzed_texts,
                generate_text(rng, 100_000) * 2,
            ]
        )
    )
    rows = collect_by_id(
        with_text_metrics(make_corpus(spark, texts)).where("n_repeat_words >= 0")
    )
    assert {doc_id: row[2:] for doc_id, row in rows.items()} == {
        doc_id: plain.compute_text_stats(text) for doc_id, text in texts.items()
    }


def test_removes_lines_exceeding_per_host_document_frequency(spark):
    rng = Random(0)
    bodies = [generate_text(rng, 60) for _ in range(17)]
    footers = [
        f"Page {n}  of the SITE" if n % 2 else f" page {n}1 of the site"
        for n in range(17)
    ]
    hosts = ["often"] * 6 + ["seldom"] * 5 + [None] * 6
    pages = [
        (host, f"{footer}\n{body}\n\n{footer}")
        for host, body, footer in zip(hosts, bodies, footers)
    ]
    rows = collect_by_id(apply_quality_rules(make_pages(spark, pages)))
    for doc_id, (host, text) in enumerate(pages):
        expected = (
            (text, 0, 0)
            if host == "seldom"
            else (f"{bodies[doc_id]}\n", 2, 2 * len("page 0 of the site"))
        )
        assert (
            rows[doc_id].clean_text,
            rows[doc_id].n_removed_lines,
            rows[doc_id].n_removed_chars,
        ) == expected
        assert rows[doc_id].kept
    lenient_df = remove_frequent_lines(
        make_pages(spark, pages), QualityThresholds(max_line_share=1.0)
    )
    assert lenient_df.where("clean_text = text").count() == 17


def test_rejects_mostly_boilerplate_documents_but_keeps_exact_duplicates(spark):
    rng = Random(0)
    boilerplate = generate_text(rng, 200)[:699] + "."
    article = generate_text(rng, 80)
    boilerplate_pages = [
        ("a", f"{boilerplate}\n{'x' * n_chars}") for n_chars in (1, 2, 3, 149, 299, 300)
    ]
    rows = collect_by_id(
        apply_quality_rules(
            make_pages(spark, boilerplate_pages + [("a", article)] * 500)
        )
    )
    assert [rows[doc_id].kept for doc_id in range(506)] == [False] * 5 + [True] * 501
    assert not any(row.base_failed for row in rows.values())


def test_removes_only_frequent_lines_from_long_text(spark):
    rng = Random(0)
    shared_lines = [generate_text(rng, 6) for _ in range(30_000)]
    unique_lines = [generate_text(rng, 6) for _ in range(30_000)]
    pages = [
        ("a", "\n".join(shared_lines)),
        (
            "a",
            "\n".join(
                line for pair in zip(shared_lines, unique_lines) for line in pair
            ),
        ),
    ]
    rows = collect_by_id(
        remove_frequent_lines(
            make_pages(spark, pages), QualityThresholds(max_line_documents=1)
        )
    )
    assert (rows[0].clean_text, rows[1].clean_text) == ("", "\n".join(unique_lines))


def test_handles_edge_case_ids_conflicting_columns_and_empty_input(spark):
    conflicting_columns = ("source", "kept", "n_words", "words", "page", "loss", "line")
    documents_df = with_conflicting_columns(
        make_corpus_with_edge_case_ids(spark, "a b", None), *conflicting_columns
    )
    result_df = apply_quality_rules(documents_df)
    rows = sorted(result_df.select("n_words", "clean_text", "kept").collect())
    assert rows == [(0, None, False), *[(2, "a b", False)] * 3]
    assert result_df.select("words", "page", "loss", "line").distinct().collect() == [
        ("mine",) * 4
    ]
    assert apply_quality_rules(
        make_corpus(spark, []).withColumn("source", lit("a"))
    ).isEmpty()
