"""Streaming jobs that process run documents, advice requests and predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull
from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
)

from ratewright.operators import advice, evaluation
from ratewright.operators.runs import horizon_rates
from ratewright.plans.derived import refresh_groups
from ratewright.schemas import RUN_KEY, double_fields, extend_schema, make_schema
from ratewright.session import checkpoint
from ratewright.sources.layouts import WeekLayout
from ratewright.sources.store import Store
from ratewright.streaming.runner import for_each_batch, upsert_latest

_RUN_KEY_SCHEMA = make_schema(series_id=LongType(), run_id=LongType())
LATEST_RUNS_SCHEMA = extend_schema(
    _RUN_KEY_SCHEMA, trained_date=StringType(), horizon_rates=ArrayType(DoubleType())
)
RESIDUALS_SCHEMA = extend_schema(
    _RUN_KEY_SCHEMA, base_date=DateType(), residual=DoubleType()
)
LIVE_METRICS_SCHEMA = extend_schema(
    _RUN_KEY_SCHEMA, pairs=LongType(), **double_fields("rmse", "mae", "mean_error")
)

ADVICE_LOG_SCHEMA = make_schema(
    request_id=LongType(),
    series_id=LongType(),
    requested_at=TimestampNTZType(),
    advice=StringType(),
    reason=StringType(),
    **double_fields("min_rate", "max_rate", "avg_rate", "amount"),
    day_number=IntegerType(),
    best_date=DateType(),
)


def track_latest_runs(documents_df: DataFrame, store: Store) -> DataFrame:
    """Upsert each series' latest run and its horizon rates into ``latest_runs``, and return that table."""
    runs_df = documents_df.filter(isnotnull("trained_date")).select(
        *RUN_KEY, "trained_date", horizon_rates()
    )
    latest_runs = store.table_by_series(
        "latest_runs", LATEST_RUNS_SCHEMA, ("series_id",)
    ).open()
    for_each_batch(
        runs_df,
        store,
        "latest_runs",
        lambda batch_df: upsert_latest(
            latest_runs, batch_df, ["trained_date", "run_id"]
        ),
    )
    return latest_runs.read()


def process_advice_requests(
    requests_df: DataFrame,
    history_df: DataFrame,
    store: Store,
    rule: advice.AdviceRule = advice.AdviceRule(),
) -> DataFrame:
    """Append one response per request to ``advice_log``, and return that table.

    A redelivered request keeps its original timestamp, so deduplication only scans the week
    partitions present in the batch.
    """
    advice_log = store.table(
        "advice_log", ADVICE_LOG_SCHEMA, ("request_id",), WeekLayout("requested_at")
    ).open()
    outlooks_df = checkpoint(advice.published_outlooks(history_df))

    def process_batch(batch_df: DataFrame) -> None:
        advice_log.insert_missing(
            advice.with_advice(advice.validate_requests(batch_df, outlooks_df), rule)
        )

    for_each_batch(requests_df, store, "advice_log", process_batch)
    return advice_log.read()


def track_forecast_metrics(
    predictions_df: DataFrame, panel_df: DataFrame, store: Store
) -> DataFrame:
    """Update ``live_metrics`` with each run's cumulative error metrics, and return that table.

    Each prediction's residual is stored in ``residuals``, so duplicate predictions are counted once.
    """
    residuals = store.table_by_run(
        "residuals", RESIDUALS_SCHEMA, (*RUN_KEY, "base_date")
    ).open()
    metrics = store.table_by_run("live_metrics", LIVE_METRICS_SCHEMA).open()
    outcomes_df = checkpoint(evaluation.compute_outcomes(panel_df))

    def process_batch(batch_df: DataFrame) -> None:
        residuals.insert_missing(
            evaluation.with_prices(evaluation.match_outcomes(batch_df, outcomes_df))
        )
        refresh_groups(
            residuals, evaluation.size_and_bias, metrics, batch_df.select(*RUN_KEY)
        )

    for_each_batch(predictions_df, store, "live_metrics", process_batch)
    return metrics.read()
