"""Tests for error metrics and loss curves against hand-computed values."""

from __future__ import annotations

import math

import pytest
from ratewright.operators import evaluation, training_log
from ratewright.schemas import EPOCH_LOG_SCHEMA
from tests.builders import column, day, table

PAIRS_SCHEMA = "series_id long, run_id long, base_date date, base_price double, actual double, predicted double"


def make_prediction_pairs(spark, actual, predicted, run_id=1):
    rows = [
        (1, run_id, day(n), 10, *prices)
        for n, prices in enumerate(zip(actual, predicted))
    ]
    return table(spark, PAIRS_SCHEMA, rows).selectExpr(
        "*", "actual - predicted AS residual"
    )


def test_price_metrics_and_residual_stats(spark):
    pairs_df = make_prediction_pairs(spark, [10, 12, 14, 16], [11, 12, 12, 17])
    assert evaluation.compute_price_metrics(pairs_df).first()[2:] == pytest.approx(
        (4, math.sqrt(1.5), 1, 0.7)
    )
    assert evaluation.compute_residual_stats(pairs_df).first()[2:] == pytest.approx(
        (4, 0, math.sqrt(1.5), -1, 2)
    )


@pytest.mark.parametrize(
    ("actual", "predicted", "expected"),
    [([5], [4], None), ([5, 5], [5, 5], 1), ([5, 5], [5, 6], 0), ([1, 3], [3, 1], -3)],
)
def test_r2_edge_cases(spark, actual, predicted, expected):
    assert (
        evaluation.compute_price_metrics(
            make_prediction_pairs(spark, actual, predicted)
        )
        .first()
        .r2_score
        == expected
    )


def test_huber_loss_is_linear_beyond_one(spark):
    schema = "series_id long, run_id long, base_price double, actual double, predicted_return double"
    matched_df = table(
        spark,
        schema,
        [(1, 1, 5, 5, error) for error in (1, 0, -2, 1)] + [(1, 1, 0, 5, 9)],
    )
    assert evaluation.compute_return_losses(matched_df).first()[2:] == (
        4,
        0.625,
        1,
        1.5,
    )


def test_bins_include_lower_edge_and_last_bin_includes_upper_edge(spark):
    histogram_df = evaluation.compute_residual_histogram(
        make_prediction_pairs(spark, [0, 1, 1, 4], [0] * 4), bins=4
    )
    assert column(histogram_df, "frequency", "bin_no") == [1, 2, 0, 1]


def test_boundary_residuals_are_binned_by_reported_edges(spark):
    residuals = [cents / 100 for cents in range(-37, 314, 7)]
    for row in (
        evaluation.compute_residual_histogram(
            make_prediction_pairs(spark, residuals, [0] * len(residuals))
        )
        .filter("bin_no < 50")
        .collect()
    ):
        assert row.frequency == sum(
            row.bin_low <= residual < row.bin_high for residual in residuals
        )


def test_constant_residuals_fall_in_middle_bin_and_have_no_normal_curve(spark):
    pairs_df = make_prediction_pairs(spark, [3, 3], [0, 0])
    assert evaluation.compute_residual_histogram(pairs_df).filter(
        "frequency > 0"
    ).collect() == [(1, 1, 26, 3, pytest.approx(3.02), 2)]
    assert evaluation.compute_normal_curve(pairs_df).isEmpty()


def test_sigma_bands_are_centred_on_zero(spark):
    bands_df = evaluation.assign_sigma_bands(
        make_prediction_pairs(spark, [1, 3, 1, 3], [0] * 4)
    )
    assert column(bands_df, "band", "base_date") == ["within_1", "beyond_2"] * 2


def test_runs_with_null_rmse_ratio_rank_last(spark):
    pairs_df = (
        make_prediction_pairs(spark, [10], [10], 1)
        .union(make_prediction_pairs(spark, [12], [15], 2))
        .union(make_prediction_pairs(spark, [12], [11], 3))
    )
    ranked_df = evaluation.rank_runs(
        evaluation.compare_to_naive_baseline(pairs_df)
    ).orderBy("run_rank")
    assert ranked_df.select("run_id", "rmse_ratio", "beats_baseline").collect() == [
        (3, 0.5, True),
        (2, 1.5, False),
        (1, None, False),
    ]


def test_plateau_halves_learning_rate_every_five_epochs_and_stops_after_fifteen(spark):
    schedule_df = training_log.replay_schedule(
        table(spark, EPOCH_LOG_SCHEMA, [(1, 1, epoch, 1.0, 1.0) for epoch in range(30)])
    )
    assert (
        column(schedule_df, "learning_rate", "epoch_no")
        == [1e-3] * 6 + [5e-4] * 5 + [2.5e-4] * 5
    )
    assert column(schedule_df, "is_stop", "epoch_no") == [False] * 15 + [True]
