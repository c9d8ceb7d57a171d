"""Tests for gap filling and the panel built from filled observations."""

from __future__ import annotations

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratewright.operators import fills, observations
from ratewright.operators.timeline import SERIES_DAILY_WINDOW
from tests.builders import column, day, make_series, table

VALUES_WITH_GAPS = [None, 10, None, None, 16, None]


@pytest.mark.parametrize(
    ("fill", "expected"),
    [
        (fills.forward_fill, [None, 10, 10, 10, 16, 16]),
        (fills.backward_fill, [10, 10, 16, 16, 16, None]),
        (fills.step_fill, [10, 10, 10, 10, 16, 16]),
        (fills.interpolate, [None, 10, 12, 14, 16, 16]),
    ],
)
def test_fills_use_row_positions_not_calendar_days(spark, fill, expected):
    assert (
        column(
            fill(make_series(spark, VALUES_WITH_GAPS), SERIES_DAILY_WINDOW, ["x"]), "x"
        )
        == expected
    )


@pytest.mark.parametrize(
    ("leading", "expected"),
    [("fill", [10, 10, 12, 14, 16, 16]), ("drop", [10, 12, 14, 16, 16])],
)
def test_leading_gaps_can_be_filled_or_dropped(spark, leading, expected):
    assert (
        column(
            fills.interpolate(
                make_series(spark, VALUES_WITH_GAPS),
                SERIES_DAILY_WINDOW,
                ["x"],
                leading,
            ),
            "x",
        )
        == expected
    )


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(st.lists(st.none() | st.floats(-1e6, 1e6), min_size=1, max_size=30))
def test_interpolation_matches_pandas(spark, values):
    filled = pd.Series(
        column(
            fills.interpolate(make_series(spark, values), SERIES_DAILY_WINDOW, ["x"]),
            "x",
        ),
        dtype=float,
    )
    pd.testing.assert_series_equal(
        filled, pd.Series(values, dtype=float).interpolate(), atol=1e-6
    )


def test_expand_to_calendar_forward_fills_missing_dates(spark):
    df = table(
        spark, "series_id long, obs_date date, x int", [(1, day(2), 1), (1, day(4), 2)]
    )
    assert column(fills.expand_to_calendar(df, SERIES_DAILY_WINDOW), "x") == [1, 1, 2]
    assert column(
        fills.expand_to_calendar(df, SERIES_DAILY_WINDOW, day(0), day(5)), "x"
    ) == [1, 1, 1, 1, 2, 2]
