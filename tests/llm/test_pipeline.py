"""Test the pipeline end to end on a synthetic corpus with one test case per stage."""

from __future__ import annotations

from random import Random

import pytest

import corpus_pipeline
from ratewright.llm.secret_scan import MASK
from tests.builders import table
from tests.llm.corpora import collect_by_id, apply_random_edits, generate_text

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, clean_text string"


@pytest.fixture
def run(spark, tmp_path):
    def run_pipeline(texts, high_quality_ids, benchmark_passages):
        rows = [
            (doc_id, text, None, None, len(text or ""), "mine", "mine")
            for doc_id, text in texts
        ]
        tables = {
            "documents": table(spark, DOCUMENTS_SCHEMA, rows),
            "labels": table(
                spark,
                "doc_id long, quality int",
                [(doc_id, 1) for doc_id in high_quality_ids],
            ),
            "benchmark": table(
                spark, "item_id long, text string", list(enumerate(benchmark_passages))
            ),
        }
        for name, df in tables.items():
            df.write.parquet(str(tmp_path / f"{name}.parquet"))
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "work"))
        return [
            spark.read.parquet(str(tmp_path / "work" / name))
            for name, _ in corpus_pipeline.STAGES
        ]

    return run_pipeline


def test_each_stage_affects_only_targeted_documents(run):
    rng = Random(0)
    clean_docs = {doc_id: generate_text(rng, 200) for doc_id in range(100)}
    benchmark_passage = generate_text(rng, 30)
    contaminated_body = generate_text(rng, 200)
    secret_body = generate_text(rng, 200)
    # The token is a dummy value, not a real credential.
    dirty_docs = {
        200: f"{contaminated_body} {benchmark_passage}",
        201: f"{secret_body} token=9f2c47ab01de6835c7e9",
    }
    low_quality_docs = {
        doc_id: generate_text(rng, 200).replace(" ", "$$$ ")
        for doc_id in range(300, 320)
    } | {320: None, 321: ""}
    duplicate_docs = {
        400: clean_docs[0],
        401: apply_random_edits(rng, clean_docs[1], 1),
    }
    texts = [
        *(clean_docs | dirty_docs | low_quality_docs | duplicate_docs).items(),
        (2, clean_docs[2]),
        (None, generate_text(rng, 200)),
    ]
    selected_df, deduplicated_df, decontaminated_df, masked_df, packed_df = run(
        texts, range(50), [benchmark_passage]
    )

    assert (
        collect_by_id(selected_df).keys()
        == (clean_docs | dirty_docs | duplicate_docs).keys()
    )
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [
        *clean_docs,
        *dirty_docs,
    ]
    assert collect_by_id(decontaminated_df)[200].text == f"{contaminated_body} "
    expected_docs = clean_docs | {
        200: f"{contaminated_body} ",
        201: f"{secret_body} token={MASK}",
    }
    assert collect_by_id(masked_df) == {
        doc_id: (doc_id, text, None, None, len(text), "mine", "mine")
        for doc_id, text in expected_docs.items()
    }
    assert (
        selected_df.dtypes
        == deduplicated_df.dtypes
        == decontaminated_df.dtypes
        == masked_df.dtypes
    )
    assert collect_by_id(packed_df).keys() == expected_docs.keys()


def test_empty_corpus_produces_empty_outputs(run):
    assert all(stage_df.isEmpty() for stage_df in run([], [], []))
