"""Queries on the quotes and rates in the landing zone."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ratewright.functions.numeric import finite_or
from ratewright.operators import observations, panel, rates
from ratewright.operators.features import with_return_and_volatility
from ratewright.operators.fills import with_gap_fills
from ratewright.operators.timeline import (
    INSTRUMENT_DAILY_WINDOW,
    INSTRUMENT_QUOTE_WINDOW,
)
from ratewright.plans.collection import unstored_feed
from ratewright.queries.context import HISTORY_START, TODAY, read
from ratewright.session import checkpoint
from ratewright.sources.instruments import MARKET, RATE, Catalogue
from ratewright.sources.landing import Landing

log = logging.getLogger(__name__)


def scan_market_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market instrument's daily closes with measure names for the last fifteen years, excluding today."""
    quotes, market_catalogue = _read_quote_observations(
        spark, data_dir, HISTORY_START, TODAY
    )
    closes = checkpoint(
        observations.get_latest_per_day(quotes).drop("fetched_at", "arrival_id")
    )
    if missing_instruments := observations.instruments_without_data(
        closes, market_catalogue
    ):
        log.warning("No quotes have landed for %s", missing_instruments)
    return observations.with_measure_names(closes, market_catalogue, "close_price")


def scan_rate_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each interest rate's value per observation date, with measure names, for the last fifteen years."""
    readings, rate_catalogue = _read_rate_observations(
        spark, data_dir, HISTORY_START, TODAY
    )
    return observations.with_measure_names(
        observations.get_latest_per_day(readings), rate_catalogue, "rate_value"
    )


def source_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count observed days per series and instrument, to help diagnose why a series has no panel rows."""
    return observations.count_delivered_days(
        Landing(spark, data_dir).feed(), HISTORY_START, TODAY
    )


def incremental_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' high-water mark and the date range for its next load."""
    landed_series = observations.landed_series(
        read(spark, data_dir, "market_quotes"), read(spark, data_dir, "rate_readings")
    )
    return panel.collection_ranges(
        read(spark, data_dir, "macro_panel"), landed_series, TODAY
    )


def held_back_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the series whose new observations cannot be loaded today, with their missing instrument codes."""
    feed = Landing(spark, data_dir).feed()
    high_water_marks = checkpoint(
        panel.high_water_marks(read(spark, data_dir, "macro_panel"))
    )
    pending = panel.pending_days(
        observations.daily_values(
            unstored_feed(feed, high_water_marks, TODAY), end=TODAY
        ),
        high_water_marks,
        TODAY,
    )
    return panel.missing_instruments(pending, feed.catalogue)


def missed_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late-arriving and revised closes in each series' stored date range, which only a backfill would load."""
    return panel.revisions_behind(
        read(spark, data_dir, "macro_panel"), *_read_quote_observations(spark, data_dir)
    )


def align_market_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot daily closes into one column per market instrument, null on that instrument's holidays."""
    return observations.pivot_by_instrument(*_read_quote_observations(spark, data_dir))


def daily_rate_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the interest rates and their differential for every calendar day of the last fifteen years."""
    daily_rates = observations.pivot_by_instrument(
        *_read_rate_observations(spark, data_dir, HISTORY_START, TODAY)
    )
    return rates.rate_calendar(daily_rates, HISTORY_START, TODAY)


def asof_join_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join every landed quote to the interest rates as of its trading day."""
    quotes = read(spark, data_dir, "market_quotes").select(
        "quote_id", *observations.DAILY_KEY
    )
    return rates.with_rates_as_of(
        quotes,
        observations.pivot_by_instrument(*_read_rate_observations(spark, data_dir)),
    )


def causal_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the panel using only values dated on or before each row, to avoid look-ahead bias in backtests."""
    daily_values = observations.daily_values(
        Landing(spark, data_dir).feed(), HISTORY_START, TODAY
    )
    return panel.integrate(daily_values, causal=True)


def fill_quote_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every quote with missing prices forward-filled, backward-filled and linearly interpolated."""
    quotes = read(spark, data_dir, "market_quotes").withColumn(
        "price", finite_or(col("close_price"))
    )
    prices = quotes.select("quote_id", *observations.DAILY_KEY, "fetched_at", "price")
    return with_gap_fills(prices, INSTRUMENT_QUOTE_WINDOW, "price").drop(
        "fetched_at", "price"
    )


def daily_returns_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each market instrument's daily close, return and volatility (absolute percentage return)."""
    quotes, _ = _read_quote_observations(spark, data_dir)
    closes = observations.get_latest_per_day(quotes).select(
        *observations.DAILY_KEY, col("value").alias("close_price")
    )
    return with_return_and_volatility(closes, INSTRUMENT_DAILY_WINDOW, "close_price")


def _read_quote_observations(
    spark: SparkSession, data_dir: str, *bounds: date
) -> tuple[DataFrame, Catalogue]:
    landing = Landing(spark, data_dir)
    market_catalogue = landing.catalogue().of_kind(MARKET)
    return (
        observations.quote_observations(
            landing.read("market_quotes"), market_catalogue, *bounds
        ),
        market_catalogue,
    )


def _read_rate_observations(
    spark: SparkSession, data_dir: str, *bounds: date
) -> tuple[DataFrame, Catalogue]:
    landing = Landing(spark, data_dir)
    rate_catalogue = landing.catalogue().of_kind(RATE)
    return (
        observations.reading_observations(
            landing.read("rate_readings"), rate_catalogue, *bounds
        ),
        rate_catalogue,
    )
