"""Edge-case tests for column expressions."""

from __future__ import annotations

import math
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col

from ratewright.functions import arrays, numeric, text
from tests.builders import column, table


@pytest.fixture
def evaluate(spark):
    def apply(column_func, data_type, values):
        df = table(spark, f"place int, x {data_type}", list(enumerate(values)))
        return column(df.withColumn("y", column_func(col("x"))), "y", "place")

    return apply


def test_non_finite_values_become_null(evaluate):
    values = [1.5, -0.0, None, math.nan, math.inf, -math.inf]
    assert evaluate(numeric.finite_or, "double", values) == [
        1.5,
        0,
        None,
        None,
        None,
        None,
    ]


def test_floor_fraction_avoids_floating_point_error(evaluate):
    assert math.floor(0.29 * 100) == 28
    assert evaluate(
        lambda count: numeric.floor_fraction(count, 0.29), "long", [100, 3, 0, 10**15]
    ) == [29, 0, 0, 29 * 10**13]


def test_log_return_requires_two_positive_prices(evaluate):
    returns = evaluate(
        lambda pair: numeric.log_return(pair[0], pair[1]),
        "array<double>",
        [[2, 1], [-2, -1], [1, 0]],
    )
    assert returns == [pytest.approx(math.log(2)), None, None]


def test_numbers_are_parsed_strictly(evaluate):
    cases = {
        "1300": 1300,
        "-.5": -0.5,
        "1.3e+3": 1300,
        "1e-999": 0,
        "0" * 5000 + "7": 7,
    }
    cases |= dict.fromkeys(
        [
            "",
            "5.",
            "+5",
            "1e999",
            "1,300",
            "1300d",
            "NaN",
            "1300\n",
            "１３",
            "9" * 200_000 + "x",
        ]
    )
    assert evaluate(text.parse_number, "string", cases) == list(cases.values())


def test_dates_are_parsed_strictly(evaluate):
    cases = {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(
        ["2025-02-29", "2025-1-5", "2025-01-05T00", "0000-01-01"]
    )
    assert evaluate(text.parse_date, "string", cases) == list(cases.values())


def test_format_decimal_rounds_half_away_from_zero_without_separators(evaluate):
    cases = {
        0.125: "0.13",
        -0.125: "-0.13",
        1e7: "10000000.00",
        -0.001: "-0.00",
        -0.0: "0.00",
        math.inf: None,
    }
    assert evaluate(lambda x: text.format_decimal(x, 2), "double", cases) == list(
        cases.values()
    )


@pytest.mark.parametrize("places", [2, 4])
def test_format_decimal_rounds_exact_binary_value_not_shortest_repr(evaluate, places):
    values = [
        1400.145,
        0.99995,
        9.999,
        5e-324,
        2.0**52 + 1,
        *(n / (2 * 10**places) for n in range(4000)),
    ]
    expected = [
        str(Decimal(value).quantize(Decimal(10) ** -places, ROUND_HALF_UP))
        for value in values
    ]
    assert (
        evaluate(lambda x: text.format_decimal(x, places), "double", values) == expected
    )


def test_iso_format_preserves_timestamps_in_session_dst_gap(evaluate, configure):
    configure("spark.sql.session.timeZone", "America/New_York")
    timestamps = [datetime(2025, 3, 9, 2, 30), datetime(2025, 3, 9, 2, 30, 1, 120000)]
    assert evaluate(text.iso_microseconds, "timestamp_ntz", timestamps) == [
        "2025-03-09T02:30:00.000000",
        "2025-03-09T02:30:01.120000",
    ]


def test_tail_preserves_short_arrays_and_maps_null_to_empty(evaluate):
    tails = evaluate(
        lambda x: arrays.tail(x, 2), "array<int>", [[1, None, 3], [1], [], None]
    )
    assert tails == [[None, 3], [1], [], []]


def test_rate_outlook_uses_first_minimum_and_is_null_for_invalid_arrays(evaluate):
    rate_arrays = [
        [1400, 1398, 1395, 1395, 1399, 1401, 1405],
        [],
        [1, None],
        [1, math.nan],
        [math.inf],
    ]
    assert evaluate(arrays.rate_outlook, "array<double>", rate_arrays) == [
        (1395, 1405, 1399, 3),
        None,
        None,
        None,
        None,
    ]
