"""Queries on a handful of rows, against results that were worked out by hand."""

from __future__ import annotations

import math
from datetime import date, datetime

import pytest

from ratewright.queries import feed, panel, serving
from ratewright.schemas import COLLECTED_MEASURES, MARKET_MEASURES
from tests.builders import day, write_landing_tables, make_panel_row
from tests.odd_data import INSTRUMENTS, code


@pytest.fixture
def run(spark, tmp_path):
    def rows(query, **tables):
        return sorted(
            query(
                spark,
                write_landing_tables(
                    tmp_path / query.__name__, instruments=INSTRUMENTS, **tables
                ),
            ).collect()
        )

    return rows


def november(number):
    return date(2025, 11, number)


def make_observations(*facts):
    """Quotes or readings of series 1 from a measure, a day of November and a value each, in order of arrival."""
    return [
        dict.fromkeys(("quote_id", "reading_id"), number)
        | dict.fromkeys(("close_price", "rate_value"), value)
        | {
            "series_id": 1,
            "instrument": code(name),
            "obs_date": november(on),
            "fetched_at": datetime(2025, 11, 6),
        }
        for number, (name, on, value) in enumerate(facts)
    ]


def make_rising_series(days):
    """A series whose price is 100 on day 0 and gains 1 a day."""
    return [make_panel_row(1, day(n), 100.0 + n) for n in range(days)]


def make_published_run_row(run_id, trained_date, rates, **fields):
    return {
        "run_id": run_id,
        "series_id": 1,
        "trained_date": trained_date,
        "predicted_rates": rates,
        **fields,
    }


def test_source_counts_count_finished_days_with_a_finite_value(run):
    quotes = make_observations(
        ("gold", 3, 1),
        ("gold", 3, 2),
        ("gold", 4, 3),
        ("gold", 6, 4),
        ("vix", 3, math.nan),
    )
    rows = run(
        feed.source_counts,
        market_quotes=quotes,
        rate_readings=make_observations(("us_rate", 6, 4.0)),
    )
    assert {row.instrument: row.observed_days for row in rows if row.is_found} == {
        code("gold"): 2,
        code("us_rate"): 1,
    }
    assert [row.market_found for row in rows] == [1] * 13


def test_missed_revisions_are_gaps_and_changed_values_among_the_stored_days(run):
    quotes = make_observations(
        ("gold", 2, 7), ("gold", 3, 1), ("vix", 3, 9), ("gold", 4, 5), ("gold", 6, 7)
    )
    stored = [make_panel_row(1, november(3)), make_panel_row(1, november(5))]
    assert run(feed.missed_revisions, market_quotes=quotes, macro_panel=stored) == [
        (1, november(3), "vix", "revised", 1, 9),
        (1, november(4), "gold", "missing_row", None, 5),
    ]


def test_a_series_is_held_back_by_the_codes_without_news(run):
    quotes = make_observations(
        *((name, 3 if name == "vix" else 4, 1) for name in MARKET_MEASURES)
    )
    readings = make_observations(
        ("us_rate", 1, 4), ("kr_rate", 4, 3), ("ust_spread", 6, 1)
    )
    stored = [make_panel_row(1, november(3))]
    rows = run(
        feed.held_back_series,
        market_quotes=quotes,
        rate_readings=readings,
        macro_panel=stored,
    )
    assert rows == [(1, [code("vix"), code("us_rate")])]


def test_a_first_load_interpolates_prices_and_carries_rates(run):
    quotes = make_observations(
        *((name, 3, 100) for name in MARKET_MEASURES),
        ("gold", 4, 1),
        ("kospi_index", 5, 150),
    )
    readings = make_observations(
        ("us_rate", 1, 4), ("us_rate", 5, 5), ("kr_rate", 4, 2.5), ("ust_spread", 6, -1)
    )
    rows = run(panel.initial_panel_load, market_quotes=quotes, rate_readings=readings)
    assert [
        (row.obs_date.day, row.kospi_index, row.gold, row.ird, row.ust_spread)
        for row in rows
    ] == [
        (3, 100, 100, 1.5, -1),
        (4, 125, 1, 1.5, -1),
        (5, 150, 1, 2.5, -1),
    ]
    assert [row.kospi_volatility for row in rows] == pytest.approx([0, 25, 20])
    assert all(row[name] is not None for row in rows for name in COLLECTED_MEASURES)


def test_a_summary_counts_samples_of_thirty_rows_and_a_label(run):
    assert run(panel.panel_summary, macro_panel=make_rising_series(73)) == [
        (1, 73, day(0), day(72), 136, 100, 172, 0.2, 37, 29, 8)
    ]


def make_prediction_rows(name, *values):
    return [
        {"run_id": 9, "series_id": 1, "base_date": day(n), name: value}
        for n, value in values
    ]


def test_blank_fields_take_the_first_forecast_rate_and_a_trip_in_a_week(run):
    form = {"series_id": 1, "requested_at": datetime(2025, 10, 30, 23)}
    blank = {"current_rate": " "}
    filled = {"current_rate": "x", "travel_date": "y"}
    requests = [form | blank | {"request_id": 1}, form | filled | {"request_id": 2}]
    history = [make_published_run_row(9, "2025-10-01", [1, 1400.145, 3, 4, 5, 6, 7, 8])]
    assert run(
        serving.request_defaults, advice_requests=requests, run_history=history
    ) == [
        (1, 1, "1400.14", "2025-11-06", True, True),
        (2, 1, "x", "y", False, False),
    ]


def test_the_horizon_and_the_tail_come_from_the_newest_run(run):
    newest = make_published_run_row(
        8, "2025-11-02", [5, 6], actual_rates=[4], dates=["a", "b"]
    )
    history = [
        make_published_run_row(9, "2025-11-01", [1]),
        make_published_run_row(7, "2025-11-02", [2]),
        make_published_run_row(10, None, [3]),
        newest,
    ]
    assert run(serving.forecast_horizon, run_history=history) == [
        (1, 1, 8, november(6), 5),
        (1, 2, 8, november(7), 6),
    ]
    assert run(serving.performance_tail, run_history=history) == [
        (1, 1, 8, "a", 4, 5),
        (1, 2, 8, "b", None, 6),
    ]


def test_an_audit_recomputes_scores_and_finds_flaws_and_repeats(run):
    sound = {
        "actual_rates": [0, 4],
        "dates": ["a", "b"],
        "test_data_count": 2,
        "rmse": 1.5,
        "r2_score": 0.75,
    }
    flawed = {"actual_rates": [1], "rmse": math.nan}
    history = [
        make_published_run_row(1, "2025-11-01", [1, 3], **sound),
        make_published_run_row(2, "2025-02-30", [math.nan], **flawed),
        make_published_run_row(3, "2025-02-30", [math.nan], **flawed),
        make_published_run_row(4, "2025-02-30", [None], **flawed),
    ]
    flaws = ["undated", "unequal_lengths", "bad_rates", "bad_metrics"]
    assert run(serving.audit_run_history, run_history=history) == [
        (1, 1, 2, 1, 1, 0.75, 0.5, 0, None, []),
        *(
            (run_id, 1, 0, *[None] * 5, original, flaws)
            for run_id, original in ((2, None), (3, 2), (4, None))
        ),
    ]


def test_shown_forecasts_are_settled_on_their_very_day(run):
    history = [
        make_published_run_row(1, "2025-11-03T03", [0, 0]),
        make_published_run_row(2, "2025-11-03T09", [101, 105, math.nan, 113]),
    ]
    stored = [
        make_panel_row(1, november(n), price)
        for n, price in ((1, 100), (3, 104), (6, 110))
    ]
    assert run(
        serving.published_forecast_accuracy, run_history=history, macro_panel=stored
    ) == [
        (1, 1, 1, 1, 3, 3, 3, 4),
        (1, 2, 1, 0, None, None, None, None),
        (1, 4, 1, 1, -3, 3, 3, 10),
    ]
