"""Tests for feature scaling, dataset splits and sample tables."""

from __future__ import annotations

import math
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from ratewright.operators import scaling, splits
from ratewright.operators.features import build_features
from ratewright.operators.timeline import SERIES_DAILY_WINDOW
from ratewright.schemas import PANEL_SCHEMA
from tests.builders import column, day, make_panel_row, make_series, table


@pytest.fixture(scope="module")
def features(spark):
    """Build 80 feature rows with prices 1059, 1060 and so on."""
    return build_features(
        table(
            spark,
            PANEL_SCHEMA,
            [make_panel_row(1, day(n), 1000.0 + n) for n in range(146)],
        )
    ).cache()


@pytest.mark.parametrize(
    ("values", "expected"),
    [([2, None, 4, 6], [0, None, 0.5, 1]), ([5, 5, 5], [0, 0, 0])],
)
def test_scaling_preserves_nulls_and_maps_constants_to_zero(spark, values, expected):
    assert (
        column(scaling.scale_series(make_series(spark, values), ["x"]), "x") == expected
    )


def test_values_outside_fitted_range_are_scaled_without_clipping(spark):
    scaled_df = scaling.scale_series(
        make_series(spark, [2, 4, 10, 0]), ["x"], fit_on=col("x").isin(2, 4)
    )
    assert column(scaled_df, "x") == [0, 1, 4, -1]


@pytest.mark.parametrize(
    ("rule", "rows", "expected"),
    [
        (splits.three_way, 100, (72, 18, 10)),
        (splits.three_way, 13, (9, 2, 2)),
        (splits.three_way, 1, (0, 0, 1)),
        (splits.holdout, 100, (72, 18, 10)),
        (splits.holdout, 13, (8, 3, 2)),
    ],
)
def test_splits_are_consecutive(spark, rule, rows, expected):
    split_names = [
        name
        for name, size in zip((splits.TRAIN, splits.VALIDATION, splits.TEST), expected)
        for _ in range(size)
    ]
    assert (
        column(
            splits.split_daily_samples(make_series(spark, [0] * rows), rule),
            "split_name",
        )
        == split_names
    )


def test_gap_prevents_label_leakage_between_splits(spark):
    split_names = column(
        splits.split_long_histories(
            make_series(spark, [0] * 100), SERIES_DAILY_WINDOW, gap=7
        ),
        "split_name",
    )
    assert Counter(split_names) == {
        "train": 65,
        "validation": 11,
        "test": 10,
        "gap": 14,
    }
    assert all(
        label_split in (split, "gap")
        for split, label_split in zip(split_names, split_names[7:])
        if split != "gap"
    )
