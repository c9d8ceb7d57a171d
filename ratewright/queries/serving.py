"""Queries for the run history, the dashboard and exchange advice requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ratewright.operators import advice, audits, runs
from ratewright.plans import publishing
from ratewright.plans.collection import cycle_moment
from ratewright.queries.context import TODAY, get_query_store, read
from ratewright.schemas import RUN_KEY, RUNS_SCHEMA
from ratewright.sources import exchange


def publish_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish pending predictions and return the documents appended to the run history."""
    store = get_query_store(spark)
    history = _read_run_history(spark, data_dir)
    store.runs.open(history)
    predictions = read(spark, data_dir, "return_predictions")
    panel = read(spark, data_dir, "macro_panel")
    trained_at = cycle_moment(TODAY)
    publishing.publish_predictions(predictions, panel, store, trained_at)
    current_cycle_runs = store.runs.read().filter(
        col("trained_date") == trained_at.isoformat()
    )
    value_columns = [
        name
        for name in RUNS_SCHEMA.names
        if name not in (*RUN_KEY, "train_data_count", "val_data_count")
    ]
    return current_cycle_runs.join(history, "run_id", "left_anti").select(
        *RUN_KEY, *value_columns
    )


def export_run_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the run history as JSON documents and read it back."""
    export_dir = get_query_store(spark).root / "runs_json"
    exchange.write_run_documents(_read_run_history(spark, data_dir), export_dir)
    return exchange.read_run_documents(export_dir)


def latest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest published run for each series."""
    count_columns = ("train_data_count", "val_data_count", "test_data_count")
    history = runs.require_runs(_read_run_history(spark, data_dir))
    return runs.get_latest_runs(
        history, "model_type", "rmse", "r2_score", "predicted_rates", *count_columns
    )


def run_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's summary metrics, formatted for display."""
    return _read_run_history(spark, data_dir).select(
        "run_id", "series_id", *runs.scorecard_columns()
    )


def forecast_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's seven-day rate forecast for each series."""
    return runs.horizon_days(_read_run_history(spark, data_dir), TODAY)


def performance_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last 60 predicted and actual rates from each series' latest run."""
    return runs.recent_performance(_read_run_history(spark, data_dir))


def horizon_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the min, max and mean rate over each run's forecast horizon, and the day of the minimum."""
    return runs.horizon_outlooks(_read_run_history(spark, data_dir))


def dashboard_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all dashboard fields, one row per series."""
    return runs.build_dashboard(
        runs.require_runs(_read_run_history(spark, data_dir)), TODAY
    )


def audit_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each run document's metrics and flag data quality issues and duplicates of earlier runs."""
    return audits.audit_documents(_read_run_history(spark, data_dir))


def published_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for published forecasts, per series and horizon day."""
    return audits.compute_published_forecast_errors(
        _read_run_history(spark, data_dir), read(spark, data_dir, "macro_panel")
    )


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and validate advice requests, adding a rejection reason to invalid ones."""
    outlooks = advice.published_outlooks(_read_run_history(spark, data_dir))
    return publishing.screen_requests(
        _read_requests(spark, data_dir), outlooks, get_query_store(spark)
    )


def request_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill blank fields in advice requests with the form's default values."""
    return advice.with_defaults(
        _read_requests(spark, data_dir), _read_run_history(spark, data_dir)
    )


def exchange_advice(
    spark: SparkSession, data_dir: str, rule: advice.AdviceRule = advice.AdviceRule()
) -> DataFrame:
    """Store and return advice for each request, based on its series' latest run."""
    outlooks = advice.published_outlooks(_read_run_history(spark, data_dir))
    return publishing.answer_requests(
        _read_requests(spark, data_dir), outlooks, get_query_store(spark), rule
    )


def advice_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user-facing advice message for each request."""
    outlooks = advice.published_outlooks(_read_run_history(spark, data_dir))
    return advice.format_advice_messages(
        advice.answer_requests(_read_requests(spark, data_dir), outlooks)
    )


def advice_at_request_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return advice for each request, based on the latest run as of the request time."""
    return _compute_historical_advice(spark, data_dir).select(
        *advice.REQUEST_KEY, "run_id", *advice.ANSWER_COLUMNS
    )


def advice_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate, per series, whether advice to wait resulted in a better rate."""
    return advice.evaluate_advice(
        _compute_historical_advice(spark, data_dir),
        read(spark, data_dir, "macro_panel"),
    )


def _read_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "run_history")


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "advice_requests")


def _compute_historical_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    return advice.with_advice(
        advice.validate_at_request_time(
            _read_requests(spark, data_dir), _read_run_history(spark, data_dir)
        )
    )
