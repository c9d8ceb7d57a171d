"""Queries for indicators, labels and the feature table."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ratewright.operators import indicators
from ratewright.operators.blocks import over_trailing_rows
from ratewright.operators.browse import listing
from ratewright.operators.features import with_label
from ratewright.operators.timeline import INSTRUMENT_QUOTE_WINDOW, SERIES_DAILY_WINDOW
from ratewright.plans.features import rebuild_features, upsert_and_refresh
from ratewright.queries.context import (
    get_query_store,
    build_panel_features,
    read_priced_quotes,
    read,
    create_store_with_panel,
)
from ratewright.schemas import PANEL_KEY, TARGET


def technical_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the target's moving averages, MACD, RSI and Bollinger bands for every panel row."""
    return indicators.with_indicators(
        _read_target_prices(spark, data_dir), SERIES_DAILY_WINDOW, TARGET
    )


def latest_indicators(spark: SparkSession, data_dir: str, rows: int = 5) -> DataFrame:
    """Return the latest ``rows`` indicator records per series, computed from its full history."""
    return listing(
        indicators.compute_latest_indicators(
            _read_target_prices(spark, data_dir), SERIES_DAILY_WINDOW, TARGET, rows
        )
    )


def forward_log_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every panel row with the target's log return over the next seven rows."""
    return with_label(_read_target_prices(spark, data_dir))


def quote_moving_averages(
    spark: SparkSession, data_dir: str, sizes: tuple[int, ...] = (7, 20, 60)
) -> DataFrame:
    """Compute simple moving averages for every quote, including intraday snapshots."""
    return _compute_quote_indicator(
        spark,
        data_dir,
        partial(indicators.moving_averages, sizes=sizes),
        max(sizes) - 1,
    )


def quote_ema_macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages and MACD for every quote, including intraday snapshots."""
    return _compute_quote_indicator(
        spark,
        data_dir,
        indicators.macd,
        indicators.ema_lookback_rows(max(indicators.MACD_SPANS)),
    )


def quote_rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gain, loss and RSI for every quote, including intraday snapshots."""
    return _compute_quote_indicator(
        spark, data_dir, indicators.relative_strength, indicators.RSI_ROWS
    )


def quote_bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Bollinger bands for every quote, including intraday snapshots."""
    return _compute_quote_indicator(
        spark, data_dir, indicators.bollinger_bands, indicators.BOLLINGER_ROWS - 1
    )


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the feature table from the panel and return the stored result."""
    feature_table = get_query_store(spark).features
    rebuild_features(read(spark, data_dir, "macro_panel"), feature_table)
    return feature_table.read()


def scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature rows, including the latest ones that have no label yet."""
    return build_panel_features(spark, data_dir, keep_unlabelled=True)


def refresh_touched_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged batches, refresh the affected series and return the stored feature table."""
    store = create_store_with_panel(spark, data_dir)
    upsert_and_refresh(read(spark, data_dir, "panel_batches"), store)
    return store.features.read()


def _read_target_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "macro_panel").select(*PANEL_KEY, TARGET)


def _compute_quote_indicator(
    spark: SparkSession,
    data_dir: str,
    indicator: Callable[..., DataFrame],
    lookback: int,
) -> DataFrame:
    indicator_fn = partial(indicator, price="close_price")
    return over_trailing_rows(
        read_priced_quotes(spark, data_dir),
        INSTRUMENT_QUOTE_WINDOW,
        lookback,
        indicator_fn,
    ).drop("fetched_at")
