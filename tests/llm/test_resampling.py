"""Test importance resampling: document selection, sample size and sampling probabilities."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest

from ratewright.llm import queries
from ratewright.llm.resampling import importance_resample, kth_largest, count_ngrams
from tests.builders import table
from tests.llm.corpora import (
    collect_by_id,
    make_corpus,
    generate_text,
    read_sample_mapping,
    with_conflicting_columns,
    make_corpus_with_edge_case_ids,
)


def test_samples_held_out_high_quality_documents_and_rejects_low_quality(
    spark, data_dir
):
    target_df = queries.quality_target(spark, data_dir).filter("doc_id % 2 = 0")
    rows = collect_by_id(
        importance_resample(queries.read(spark, data_dir, "documents"), target_df)
    )
    held_out = [
        (is_high_quality, rows[doc_id].kept)
        for doc_id, is_high_quality in read_sample_mapping(
            data_dir, "labels", value="quality"
        ).items()
        if doc_id % 2
    ]
    assert (
        np.mean(
            [is_sampled for is_high_quality, is_sampled in held_out if is_high_quality]
        )
        > 0.98
    )
    assert (
        np.mean(
            [
                is_sampled
                for is_high_quality, is_sampled in held_out
                if not is_high_quality
            ]
        )
        < 0.05
    )


def test_keeps_all_documents_when_corpus_matches_target_distribution(spark):
    rng = Random(0)
    documents_df, target_df = (
        make_corpus(spark, [generate_text(rng, n_words) for n_words in range(20, 220)])
        for _ in range(2)
    )
    assert importance_resample(documents_df, target_df).filter("kept").count() == 200


def test_sampling_follows_weights_and_is_independent_of_partitioning(spark):
    documents_df = make_corpus(spark, ["often", "seldom"] * 20_000)
    target_df = make_corpus(spark, ["often"] * 3000 + ["seldom"] * 1000)
    rows = collect_by_id(importance_resample(documents_df, target_df, keep=2000))
    sampled_ids = {doc_id for doc_id, row in rows.items() if row.kept}
    odds = np.exp(rows[0].log_weight - rows[1].log_weight)
    assert len(sampled_ids) == 2000 and 2.5 < odds <= 3
    assert np.mean([doc_id % 2 == 0 for doc_id in sampled_ids]) == pytest.approx(
        odds / (1 + odds), abs=0.035
    )
    resampled_dfs = (
        importance_resample(
            documents_df.repartition(5), target_df, keep=2000, seed=seed
        )
        for seed in (0, 1)
    )
    assert [
        set(collect_by_id(df.filter("kept"))) == sampled_ids for df in resampled_dfs
    ] == [True, False]


def test_counts_all_ngrams_in_long_text(spark):
    assert (
        count_ngrams(
            make_corpus(spark, [generate_text(Random(0), 300_000), "a, b"]), 100
        ).sum()
        == 599_999 + 5
    )


@pytest.mark.parametrize("k", [0, 1, 3, 5, 7, 8, 99])
def test_kth_largest_threshold_selects_top_k_with_ties(spark, k):
    values = [2**63 - 1, 70_001, 70_000, 70_000, 0, -1, -2, -(2**63)]
    threshold = kth_largest(
        table(spark, "x long", [(value,) for value in (*values, None)]), "x", k
    )
    selected = [
        value for value in values if threshold is not None and value >= threshold
    ]
    assert selected == [value for value in values if value in values[:k]]


def test_handles_edge_case_ids_conflicting_columns_and_empty_input(spark):
    documents_df = with_conflicting_columns(
        make_corpus_with_edge_case_ids(spark, "a b", None), "kept", "draw"
    )
    empty_df = make_corpus(spark, [])
    rows = importance_resample(documents_df, empty_df).collect()
    assert rows == [
        (1, 3, 0, True),
        (1, 3, 0, True),
        (None, 3, 0, True),
        (2, 0, None, False),
    ]
    assert importance_resample(empty_df, documents_df).isEmpty()
