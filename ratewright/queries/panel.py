"""Queries that load, update, browse and export the stored panel."""

from __future__ import annotations

import logging
from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession

from ratewright.operators import browse
from ratewright.operators.features import numeric_columns
from ratewright.operators.fills import interpolate
from ratewright.operators.panel import after_stored, high_water_marks
from ratewright.operators.timeline import SERIES_DAILY_WINDOW
from ratewright.plans import collection
from ratewright.queries.context import (
    TODAY,
    get_query_store,
    read,
    create_store_with_panel,
)
from ratewright.schemas import AUDIT_COLUMNS
from ratewright.sources import exchange
from ratewright.sources.landing import Landing

log = logging.getLogger(__name__)


def initial_panel_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial load of fifteen years of history and return the stored panel."""
    store = get_query_store(spark)
    collection.load_history(Landing(spark, data_dir).feed(), store, TODAY)
    return store.panel.read().drop(*AUDIT_COLUMNS)


def incremental_panel_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run today's incremental load and return the full panel."""
    store = create_store_with_panel(spark, data_dir)
    collection.update_panel(Landing(spark, data_dir).feed(), store, TODAY)
    return store.panel.read()


def continuous_panel_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run today's incremental load, seeded with each series' last stored values, and return the inserted rows."""
    store = create_store_with_panel(spark, data_dir)
    collection.update_panel(
        Landing(spark, data_dir).feed(), store, TODAY, from_stored_values=True
    )
    created_today = store.panel.read().filter(collection.was_created_by_cycle(TODAY))
    return after_stored(
        created_today, high_water_marks(read(spark, data_dir, "macro_panel"))
    ).drop(*AUDIT_COLUMNS)


def backfill_panel_range(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2025, 9, 1),
    end: date = TODAY,
) -> DataFrame:
    """Backfill a date range, timestamped an hour after today's load cycle, and return the full panel."""
    store = create_store_with_panel(spark, data_dir)
    collection.collect_range(
        Landing(spark, data_dir).feed(),
        store,
        start,
        end,
        datetime.combine(TODAY, time(4)),
    )
    return store.panel.read()


def catch_up_missed_cycles(
    spark: SparkSession, data_dir: str, first_cycle: date = date(2025, 10, 9)
) -> DataFrame:
    """Run every load cycle from ``first_cycle`` to today and return the inserted rows with their cycle dates."""
    return collection.catch_up(
        Landing(spark, data_dir).feed(),
        create_store_with_panel(spark, data_dir),
        first_cycle,
        TODAY,
    )


def upsert_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged batches and return the full panel."""
    store = create_store_with_panel(spark, data_dir)
    collection.upsert_staged(read(spark, data_dir, "panel_batches"), store)
    return store.panel.read()


def panel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each series' date coverage, target statistics and available training sample count."""
    return browse.summarise(read(spark, data_dir, "macro_panel"))


def load_panel_range(
    spark: SparkSession,
    data_dir: str,
    start: date | None = date(2024, 10, 1),
    end: date | None = date(2025, 9, 30),
    newest_first: bool = True,
) -> DataFrame:
    """Return the measures from ``start`` through ``end``, with row numbers per series. None means unbounded."""
    filtered_panel = browse.between_dates(
        read(spark, data_dir, "macro_panel"), start, end
    )
    if log.isEnabledFor(logging.INFO):
        log.info(
            "Loaded %d rows from %s to %s", *browse.coverage(filtered_panel).first()
        )
    return browse.listing(filtered_panel, newest_first=newest_first)


def recent_rows(
    spark: SparkSession, data_dir: str, limit: int | None = 5, newest_first: bool = True
) -> DataFrame:
    """Return the newest or oldest ``limit`` rows per series, or all rows if ``limit`` is 0 or None."""
    return browse.listing(
        read(spark, data_dir, "macro_panel"), limit, newest_first=newest_first
    )


def interpolate_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel with missing values interpolated for every measure."""
    panel = read(spark, data_dir, "macro_panel").drop(*AUDIT_COLUMNS)
    return interpolate(panel, SERIES_DAILY_WINDOW, numeric_columns(panel))


def export_display_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the panel to CSV with display names as headers, then read it back."""
    catalogue = Landing(spark, data_dir).catalogue()
    export_dir = get_query_store(spark).root / "panel_csv"
    exchange.write_display_panel(
        read(spark, data_dir, "macro_panel"), catalogue, export_dir
    )
    return exchange.read_display_panel(catalogue, export_dir)
