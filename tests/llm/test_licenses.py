"""Test license detection against brute-force template containment checks."""

from __future__ import annotations

import re
from random import Random

import pytest

from ratewright.llm import queries
from ratewright.llm.license_texts import ALL_RIGHTS_RESERVED, TEMPLATES, LicenseTemplate
from ratewright.llm.licenses import min_bands_for_recall, scan_licenses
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


def test_license_query_detects_notices_in_sample_data(spark, data_dir):
    license_phrases = {
        "Apache-2.0": "apache license version 2 0",
        "CC-BY-NC-4.0": "cc by nc 4 0",
        "GPL-3.0": "general public license version 3",
        ALL_RIGHTS_RESERVED: "all rights reserved",
        "MIT": "under the mit license",
    }
    texts = {
        doc_id: re.sub(r"\W+", " ", text.lower())
        for doc_id, text in read_sample_mapping(data_dir, "documents").items()
    }
    expected = {
        doc_id: [name for name, phrase in license_phrases.items() if phrase in text]
        for doc_id, text in texts.items()
    }
    assert {
        doc_id: row.licenses
        for doc_id, row in collect_by_id(
            queries.license_notices(spark, data_dir)
        ).items()
    } == expected


def test_distinguishes_similar_templates_at_any_offset(spark):
    rng = Random(0)
    injected_templates = [template for template in TEMPLATES for _ in range(5)]
    texts = [
        f"{generate_text(rng, rng.randrange(300))} {template.text.upper()} {generate_text(rng, rng.randrange(3))}"
        for template in injected_templates
    ]
    rows = collect_by_id(scan_licenses(make_corpus(spark, texts)))
    actual = [
        (rows[doc_id].licenses, rows[doc_id].terms) for doc_id in range(len(texts))
    ]
    assert actual == [
        ([template.license], template.terms) for template in injected_templates
    ]


def test_detects_corrupted_notices_only_when_containment_meets_threshold(spark):
    rng = Random(0)
    templates = [
        LicenseTemplate(str(n_words), "permissive", generate_text(rng, n_words))
        for n_words in (12, 19, 35, 70, 131, 400)
    ]
    texts, expected = [], []
    for template in templates * 40:
        words = template.text.split()
        for position in rng.sample(range(len(words)), rng.randint(0, len(words) // 8)):
            words[position] = "blot"
        template_shingles = plain.shingles(template.text, 3)
        containment = len(template_shingles & plain.shingles(" ".join(words), 3)) / len(
            template_shingles
        )
        texts.append(
            " ".join(
                [
                    generate_text(rng, rng.randrange(500)),
                    *words,
                    generate_text(rng, 500),
                ]
            )
        )
        expected.append([(template.license, containment)] if containment >= 0.8 else [])
    rows = collect_by_id(scan_licenses(make_corpus(spark, texts), templates))
    assert 60 < expected.count([]) < 180
    assert [
        [notice[:2] for notice in rows[doc_id].notices] for doc_id in range(len(texts))
    ] == expected


def test_band_count_is_minimum_for_target_recall():
    n_bands = min_bands_for_recall(0.19, 2, 0.999)
    assert 1 - (1 - 0.19**2) ** n_bands >= 0.999 > 1 - (1 - 0.19**2) ** (n_bands - 1)


def test_detects_multiple_notices_in_long_text(spark):
    text = f"Tous é. All rights reserved. Under the MIT license. {generate_text(Random(0), 300_000)} (CC BY-SA 4.0)"
    row = scan_licenses(make_corpus(spark, [text])).first()
    matched_bytes = [text.encode()[notice.start : notice.end] for notice in row.notices]
    assert (matched_bytes, row.terms) == (
        [b"All rights reserved", b"Under the MIT license", b"CC BY-SA 4.0"],
        "copyleft",
    )


def test_handles_edge_case_rows_conflicting_columns_and_empty_input(spark):
    split_notice_df = (
        make_corpus(spark, [*EDGE_CASE_TEXTS, "all rights", "reserved"])
        .orderBy("doc_id")
        .coalesce(1)
    )
    assert scan_licenses(split_notice_df).select(
        "licenses", "terms"
    ).distinct().collect() == [([], None)]
    documents_df = with_conflicting_columns(
        make_corpus_with_edge_case_ids(spark, "CC0 1.0", None), "terms", "annotation"
    )
    rows = scan_licenses(documents_df).select("terms", "annotation").collect()
    assert rows == [("public_domain", "mine")] * 3 + [(None, "mine")]
    assert scan_licenses(make_corpus(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="3 words"):
        scan_licenses(
            documents_df, [LicenseTemplate("short", "permissive", "two words")]
        )
