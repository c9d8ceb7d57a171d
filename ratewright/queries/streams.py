"""Queries that read landing tables as streams and return the resulting state of the store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratewright.queries.context import TODAY, get_query_store
from ratewright.schemas import AUDIT_COLUMNS
from ratewright.sources.landing import Landing
from ratewright.streaming import panel, quotes, serving


def stream_panel_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the panel and its features in an empty store from the quote and rate streams, and return the panel."""
    feed = Landing(spark, data_dir).feed_stream()
    store = get_query_store(spark)
    panel.refresh_from_feed(feed, store, TODAY)
    return store.panel.read().drop(*AUDIT_COLUMNS)


def stream_panel_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stream of staged rows and return the panel with the batch that last wrote each row."""
    landing = Landing(spark, data_dir)
    upserted_df = panel.apply_staged_rows(
        landing.stream("panel_batches"),
        landing.read("macro_panel"),
        get_query_store(spark),
    )
    return upserted_df.drop("staged_at")


def stream_feature_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table from the stream of panel rows."""
    store = get_query_store(spark)
    panel.refresh_from_panel_rows(Landing(spark, data_dir).stream("macro_panel"), store)
    return store.features.read()


def stream_daily_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest close per market instrument and day, with its source quote."""
    landing = Landing(spark, data_dir)
    return quotes.track_closes(
        landing.stream("market_quotes"), landing.catalogue(), get_query_store(spark)
    )


def stream_live_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest close and technical indicators for each market instrument."""
    landing = Landing(spark, data_dir)
    return quotes.track_indicators(
        landing.stream("market_quotes"), landing.catalogue(), get_query_store(spark)
    )


def stream_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of series and series-days per market instrument and year."""
    landing = Landing(spark, data_dir)
    return quotes.track_coverage(
        landing.stream("market_quotes"), landing.catalogue(), get_query_store(spark)
    )


def stream_latest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest run and its forecast horizon for each series."""
    return serving.track_latest_runs(
        Landing(spark, data_dir).stream("run_history"), get_query_store(spark)
    )


def stream_exchange_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the stream of advice requests and return one response per request."""
    landing = Landing(spark, data_dir)
    store = get_query_store(spark)
    responses = serving.process_advice_requests(
        landing.stream("advice_requests"), landing.read("run_history"), store
    )
    return responses.drop("requested_at")


def stream_forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's error metrics from the prediction stream."""
    landing = Landing(spark, data_dir)
    return serving.track_forecast_metrics(
        landing.stream("return_predictions"),
        landing.read("macro_panel"),
        get_query_store(spark),
    )
