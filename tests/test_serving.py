"""Tests for run documents, the dashboard and exchange advice."""

from __future__ import annotations

import math
from datetime import date, datetime

import pytest

from ratewright.operators import advice, runs
from ratewright.queries import serving
from ratewright.schemas import PANEL_SCHEMA, REQUESTS_SCHEMA, RUNS_SCHEMA
from tests.builders import column, write_landing_tables, make_panel_row, table

HORIZON = [1400.0, 1398.0, 1395.0, 1395.0, 1399.0, 1401.0, 1405.0]
REQUESTED_AT = datetime(2025, 11, 6, 9)


def make_run_history(spark, *run_rows):
    fields = ("run_id", "trained_date", "predicted_rates")
    return table(
        spark,
        RUNS_SCHEMA,
        [{"series_id": 1, **dict(zip(fields, row))} for row in run_rows],
    )


def make_requests(spark, *rates, travel_date="2025-12-01"):
    return table(
        spark,
        REQUESTS_SCHEMA,
        [(n, 1, REQUESTED_AT, rate, travel_date) for n, rate in enumerate(rates)],
    )


@pytest.fixture
def outlooks(spark):
    return advice.published_outlooks(
        make_run_history(spark, (1, "2025-11-01", [math.nan, *HORIZON]))
    )


def test_advice_selects_wait_now_or_neutral_with_strict_thresholds(spark, outlooks):
    advice_df = advice.answer_requests(
        make_requests(spark, "1400", "1390", "1396", "1394", "-1"), outlooks
    ).orderBy("request_id")
    assert advice_df.select(
        "advice", "amount", "day_number", "best_date"
    ).collect() == [
        ("wait", 500, 3, date(2025, 11, 8)),
        ("now", 500, None, None),
        ("neutral", None, None, None),
        ("neutral", None, None, None),
        ("now", 139600, None, None),
    ]


def test_threshold_and_amount_are_configurable(spark, outlooks):
    rule = advice.AdviceRule(threshold=5, dollars=250)
    messages_df = advice.format_advice_messages(
        advice.answer_requests(make_requests(spark, "1400", "1401"), outlooks, rule),
        rule,
    )
    assert column(messages_df, "message", "request_id") == [
        "Exchange whenever it suits you: the rate should stay from 1395.00 to 1405.00.",
        "Wait: the rate should fall to 1395.00 on day 3 (2025-11-08), saving 1500.00 won per 250 dollars.",
    ]


def test_rejection_reason_is_first_failed_check(spark):
    invalid_outlooks_df = advice.published_outlooks(
        make_run_history(spark, (1, "2025-11-01", HORIZON), (2, "2025-11-01", [None]))
    )
    rejected_df = advice.answer_requests(
        make_requests(spark, "0", "1400", travel_date="soon"), invalid_outlooks_df
    )
    assert column(rejected_df, "reason", "request_id") == ["bad_rate", "bad_date"]
    assert advice.answer_requests(
        make_requests(spark, "1400"), invalid_outlooks_df
    ).first()[2:] == ("rejected", "no_forecast", *[None] * 6)


def test_wait_advice_ending_on_weekend_is_evaluated_at_last_stored_rate(spark):
    runs_df = make_run_history(
        spark,
        (1, "2025-11-06T09:00:00", HORIZON),
        (2, "2025-11-06T09:00:00.000001", [1.0]),
    )
    advice_df = advice.with_advice(
        advice.validate_at_request_time(make_requests(spark, "1400"), runs_df)
    )
    friday = make_panel_row(1, date(2025, 11, 7), 1398.0)
    monday = make_panel_row(1, date(2025, 11, 10))
    assert advice.evaluate_advice(
        advice_df, table(spark, PANEL_SCHEMA, [friday, monday])
    ).collect() == [(1, 1, 1, 1, 500, 200)]
    assert advice.evaluate_advice(
        advice_df, table(spark, PANEL_SCHEMA, [friday])
    ).collect() == [(1, 1, 0, 0, 0, 0)]


def test_dashboard_shows_latest_run_with_horizon_starting_today(spark):
    runs_df = make_run_history(
        spark,
        (9, None, [1.0]),
        (3, "2025-01-05T03:00:00", [1.0, 1234.125, 3.0]),
        (4, "2024-12-31", [1.0]),
    )
    (dashboard,) = runs.build_dashboard(runs_df, date(2025, 1, 31), points=2).collect()
    assert (
        dashboard.run_id,
        dashboard.model_name,
        dashboard.trained_label,
        dashboard.default_rate,
    ) == (3, "Bi-LSTM", "1월 5일", "1.00")
    assert dashboard.horizon_dates == [
        date(2025, 1, 31),
        date(2025, 2, 1),
        date(2025, 2, 2),
    ]
    assert (dashboard.tail_dates, dashboard.tail_predicted) == ([], [1234.125, 3.0])


@pytest.mark.parametrize("query", [serving.latest_run, serving.dashboard_snapshot])
def test_empty_run_history_raises(spark, tmp_path, query):
    with pytest.raises(runs.EmptyHistoryError, match="publish a run first"):
        query(spark, write_landing_tables(tmp_path, run_history=[]))
