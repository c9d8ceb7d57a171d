"""Streaming jobs that process market quotes."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    xxhash64,
    year,
)
from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    TimestampNTZType,
)

from ratewright.operators.indicators import with_indicators
from ratewright.operators.observations import (
    DAILY_KEY,
    plan_day_partitions,
    get_latest_per_day,
    quote_observations,
)
from ratewright.operators.timeline import INSTRUMENT_DAILY_WINDOW
from ratewright.plans.derived import refresh_groups
from ratewright.schemas import INDICATORS, double_fields, extend_schema, make_schema
from ratewright.session import repartition_by_keys, estimate_num_partitions
from ratewright.sources.instruments import Catalogue
from ratewright.sources.layouts import RangePartitionedYearLayout
from ratewright.sources.store import Store
from ratewright.sources.tables import ParquetTable
from ratewright.streaming.runner import for_each_batch, upsert_latest

_INSTRUMENT_KEY_SCHEMA = make_schema(series_id=LongType(), instrument=StringType())
CLOSES_SCHEMA = extend_schema(
    _INSTRUMENT_KEY_SCHEMA,
    obs_date=DateType(),
    close_price=DoubleType(),
    quote_id=LongType(),
    fetched_at=TimestampNTZType(),
)
LIVE_INDICATORS_SCHEMA = extend_schema(
    _INSTRUMENT_KEY_SCHEMA,
    trading_days=LongType(),
    obs_date=DateType(),
    **double_fields("close_price", *INDICATORS),
)

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14


def track_closes(quotes: DataFrame, catalogue: Catalogue, store: Store) -> DataFrame:
    """Upsert the latest finite quote per instrument and day into ``closes``, and return that table."""
    closes = store.table_by_year("closes", CLOSES_SCHEMA, DAILY_KEY).open()
    for_each_batch(
        quote_observations(quotes, catalogue),
        store,
        "closes",
        lambda batch_df: _merge_closes(closes, batch_df),
    )
    return closes.read()


def track_indicators(
    quotes: DataFrame, catalogue: Catalogue, store: Store
) -> DataFrame:
    """Update ``live_indicators`` with each instrument's latest close and indicators, and return that table.

    A late revision to any day changes the exponential moving averages, so the job stores all closes
    and recomputes the instruments affected by each batch.
    """
    closes = store.table_by_year(
        "live_indicator_closes", CLOSES_SCHEMA, DAILY_KEY
    ).open()
    indicators = store.table_by_series(
        "live_indicators", LIVE_INDICATORS_SCHEMA, INSTRUMENT_DAILY_WINDOW.keys
    ).open()

    def process_batch(batch_df: DataFrame) -> None:
        _merge_closes(closes, batch_df)
        refresh_groups(
            closes,
            _compute_latest_indicators,
            indicators,
            batch_df.select(*INSTRUMENT_DAILY_WINDOW.keys),
        )

    for_each_batch(
        quote_observations(quotes, catalogue), store, "live_indicators", process_batch
    )
    return indicators.read()


def track_coverage(quotes: DataFrame, catalogue: Catalogue, store: Store) -> DataFrame:
    """Update ``feed_coverage`` with the date range and approximate series and series-day counts.

    Results are grouped by instrument and year. The state is two fixed-size sketches per group,
    regardless of how long the stream runs.
    """

    def estimate_distinct_count(column: Column) -> Column:
        return hll_sketch_estimate(hll_sketch_agg(column, _SKETCH_BITS))

    coverage_df = (
        quote_observations(quotes, catalogue)
        .groupBy("instrument", year("obs_date").alias("obs_year"))
        .agg(
            F.min("obs_date").alias("first_date"),
            F.max("obs_date").alias("last_date"),
            estimate_distinct_count(col("series_id")).alias("series_count"),
            estimate_distinct_count(xxhash64("series_id", "obs_date")).alias(
                "series_days"
            ),
        )
    )
    folder = store.root / "feed_coverage"
    for_each_batch(
        coverage_df, store, "feed_coverage", folder.save, output_mode="complete"
    )
    return folder.load(coverage_df.schema)


def _merge_closes(closes: ParquetTable, observations_df: DataFrame) -> None:
    partition_plan = plan_day_partitions(observations_df)
    latest_df = get_latest_per_day(observations_df, partition_plan).withColumnsRenamed(
        {"value": "close_price", "arrival_id": "quote_id"}
    )
    num_partitions = partition_plan.tasks if partition_plan else None
    if partition_plan and not closes.partitions():
        # With no existing rows to merge, write directly from the deduplication tasks to avoid another shuffle.
        closes = replace(closes, layout=RangePartitionedYearLayout())
        num_partitions = None
    upsert_latest(closes, latest_df, ["fetched_at", "quote_id"], num_partitions)


def _compute_latest_indicators(closes: DataFrame) -> DataFrame:
    prices_df = closes.select(*DAILY_KEY, "close_price")
    daily_df = repartition_by_keys(
        prices_df, INSTRUMENT_DAILY_WINDOW.keys, estimate_num_partitions(prices_df)
    ).withColumns(
        {
            "trading_days": INSTRUMENT_DAILY_WINDOW.length(),
            "_position": INSTRUMENT_DAILY_WINDOW.position(),
        }
    )
    is_latest = col("_position") == col("trading_days") - 1
    return (
        with_indicators(daily_df, INSTRUMENT_DAILY_WINDOW, "close_price")
        .filter(is_latest)
        .select(*LIVE_INDICATORS_SCHEMA.names)
    )
