"""Reduce landed quotes and readings, including duplicates and revisions, to one value per day.

To avoid skew, shuffles use either map-side aggregation or evenly sized partitions. After that, a
series' row count is bounded by its number of days, regardless of polling frequency.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from statistics import median
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count_if,
    date_add,
    greatest,
    inline,
    isnull,
    lead,
    lit,
    pmod,
    struct,
    when,
)

from ratewright.functions.numeric import is_finite
from ratewright.operators.timeline import OrderedWindow
from ratewright.schemas import PANEL_KEY
from ratewright.session import estimate_num_partitions
from ratewright.sources.instruments import MARKET, RATE, Catalogue
from ratewright.sources.landing import Feed

DAILY_KEY = ("series_id", "instrument", "obs_date")

# Daily keys are hashed into this many buckets to bound the number of counts collected to the driver.
_DAY_SLOTS = 1024


class DayPartitionPlan(NamedTuple):
    """A partition count (``tasks``) and a predicate matching potentially skewed daily keys (``is_crowded``)."""

    tasks: int
    is_crowded: Column


def quote_observations(
    quotes: DataFrame,
    catalogue: Catalogue,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Return the finite, unadjusted closing prices of market instruments dated in ``[start, end)``.

    ``end`` is excluded because markets have not yet closed on that day.
    """
    valid_df = quotes.filter(_is_valid_quote(catalogue, start, end))
    return _as_observations(valid_df, "close_price", "quote_id")


def reading_observations(
    readings: DataFrame,
    catalogue: Catalogue,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Return the finite interest rate values dated from ``start`` to ``end``, inclusive."""
    valid_df = readings.filter(_is_valid_reading(catalogue, start, end))
    return _as_observations(valid_df, "rate_value", "reading_id")


def feed_observations(
    feed: Feed, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Return the union of a feed's quote and reading observations."""
    quotes = quote_observations(feed.quotes, feed.catalogue, start, end)
    return quotes.unionByName(
        reading_observations(feed.readings, feed.catalogue, start, end)
    )


def landed_series(quotes: DataFrame, readings: DataFrame) -> DataFrame:
    """Return the distinct ids of series with at least one landed row, valid or not."""
    return quotes.select("series_id").union(readings.select("series_id")).distinct()


def plan_day_partitions(observations: DataFrame) -> DayPartitionPlan | None:
    """Count observations to size partitions and detect skew. Return None if they fit in one partition."""
    bucket = pmod(F.hash(*DAILY_KEY), lit(_DAY_SLOTS))
    bucket_counts = dict(observations.groupBy(bucket).count().collect())
    total_rows = sum(bucket_counts.values())
    num_partitions = estimate_num_partitions(observations, total_rows)
    if not num_partitions:
        return None
    # A task may sort its rows again on write, so halve the usual partition size.
    num_partitions *= 2
    skew_threshold = (
        median(bucket_counts.get(bucket_id, 0) for bucket_id in range(_DAY_SLOTS))
        + total_rows / num_partitions / 2
    )
    skewed_buckets = [
        bucket_id
        for bucket_id, count in bucket_counts.items()
        if count > skew_threshold
    ]
    return DayPartitionPlan(
        num_partitions, bucket.isin(skewed_buckets) if skewed_buckets else lit(False)
    )


def get_latest_per_day(
    observations: DataFrame, partition_plan: DayPartitionPlan | None = None
) -> DataFrame:
    """Keep the latest observation per series, instrument and day, by ``fetched_at`` and then ``arrival_id``.

    With ``partition_plan``, rows are range-partitioned by date into evenly sized partitions. Only
    skewed keys are salted and pre-aggregated; the rest would barely shrink, so they are shuffled once.
    """
    revisions = observations.select(*DAILY_KEY, _revision().alias("newest"))
    latest_revision = F.max("newest").alias("newest")
    if partition_plan:
        num_partitions, is_skewed = partition_plan
        salted_key = (*DAILY_KEY, "_part")
        salted_df = revisions.filter(is_skewed).withColumn(
            "_part", F.hash("newest.arrival_id") % num_partitions
        )
        preaggregated_df = (
            salted_df.repartition(num_partitions, *salted_key)
            .groupBy(*salted_key)
            .agg(latest_revision)
            .drop("_part")
        )
        combined_df = revisions.filter(~is_skewed).unionByName(preaggregated_df)
        revisions = combined_df.repartitionByRange(
            num_partitions, "obs_date", "series_id", "instrument"
        )
    latest_df = revisions.groupBy(*DAILY_KEY).agg(latest_revision)
    return latest_df.select(
        *DAILY_KEY, "newest.value", "newest.fetched_at", "newest.arrival_id"
    )


def newest_side_by_side(
    observations: DataFrame, catalogue: Catalogue, by: Sequence[str] = PANEL_KEY
) -> DataFrame:
    """Pivot to one row per series and day, with each measure's latest revision as a struct.

    A single aggregation both deduplicates and pivots. The structs sort chronologically, so results
    can be merged later by taking their maximum again.
    """
    code = col("instrument")
    revision = col("_revision")
    pivot_exprs = [
        F.max(when(code == instrument.code, revision)).alias(instrument.measure_name)
        for instrument in catalogue
    ]
    return (
        observations.withColumn("_revision", _revision()).groupBy(*by).agg(*pivot_exprs)
    )


def extract_revision_values(revisions: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Extract the ``value`` field from each struct produced by :func:`newest_side_by_side`."""
    return revisions.selectExpr(
        *PANEL_KEY, *(f"{name}.value AS {name}" for name in catalogue.measures)
    )


def filter_available_as_of(
    daily_df: DataFrame, catalogue: Catalogue, start: date, today: date
) -> DataFrame:
    """Apply the date bounds of :func:`feed_observations` to daily values, keeping today's rates but not its prices."""
    obs_date = col("obs_date")
    masked_prices = {
        name: when(obs_date < today, col(name))
        for name in catalogue.of_kind(MARKET).measures
    }
    return daily_df.filter(obs_date.between(start, today)).withColumns(masked_prices)


def pivot_by_instrument(observations: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Pivot to one row per series and observed day, with one column per instrument and nulls for missing values."""
    return extract_revision_values(
        newest_side_by_side(observations, catalogue), catalogue
    )


def daily_values(
    feed: Feed, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Apply :func:`pivot_by_instrument` to all instruments in a feed."""
    return pivot_by_instrument(feed_observations(feed, start, end), feed.catalogue)


def daily_versions(feed: Feed, cycles: Sequence[date]) -> DataFrame:
    """Return point-in-time :func:`daily_values` for each collection date in ``cycles``, which must be ascending.

    A day gets one version per cycle with new observations for it, valid over
    ``[valid_from, valid_until)``, so a single pass over the feed covers all cycles.
    """
    is_quote = feed.catalogue.of_kind(MARKET).lists(col("instrument"))
    usable_from = greatest(
        col("fetched_at").cast("date"), date_add("obs_date", is_quote.cast("int"))
    )
    first_cycle = coalesce(
        *(when(col("_usable_from") <= cycle, lit(cycle)) for cycle in cycles)
    )
    version_window = OrderedWindow(PANEL_KEY, ("valid_from",))
    cumulative_window = version_window.past
    return (
        feed_observations(feed, end=cycles[-1])
        .withColumn("_usable_from", usable_from)
        .filter(col("_usable_from") <= cycles[-1])
        .withColumn("valid_from", first_cycle)
        .transform(newest_side_by_side, feed.catalogue, by=(*PANEL_KEY, "valid_from"))
        .withColumns(
            {
                name: F.max(name).over(cumulative_window)["value"]
                for name in feed.catalogue.measures
            }
        )
        .withColumn("valid_until", lead("valid_from").over(version_window.forward))
    )


def get_version_as_of(versions: DataFrame, cycle: date) -> DataFrame:
    """Return the snapshot of :func:`daily_versions` as of one of its cycles."""
    is_effective = (col("valid_from") <= cycle) & (
        isnull("valid_until") | (col("valid_until") > cycle)
    )
    return versions.filter(is_effective).drop("valid_from", "valid_until")


def with_measure_names(
    observations: DataFrame, catalogue: Catalogue, value_name: str
) -> DataFrame:
    """Return daily observations with ``measure_name`` and ``display_name`` from the catalogue."""
    name_cols = [
        catalogue.look_up(col("instrument"), name).alias(name)
        for name in ("measure_name", "display_name")
    ]
    return observations.select(*DAILY_KEY, *name_cols, col("value").alias(value_name))


def instruments_without_data(
    observations: DataFrame, catalogue: Catalogue
) -> list[str]:
    """Return the instrument codes in ``catalogue`` that have no observations in any series."""
    (observed_codes,) = (
        observations.filter(catalogue.lists(col("instrument")))
        .agg(collect_set("instrument"))
        .first()
    )
    return [
        instrument.code
        for instrument in catalogue
        if instrument.code not in observed_codes
    ]


def count_delivered_days(feed: Feed, start: date, end: date) -> DataFrame:
    """Count the days with valid data per series and instrument, including series with no valid rows."""

    def select_instrument_days(df: DataFrame, is_valid: Column) -> DataFrame:
        return df.select(
            "series_id",
            "obs_date",
            when(is_valid, col("instrument")).alias("instrument"),
        )

    catalogue = feed.catalogue
    code = col("instrument")
    day_counts_df = (
        select_instrument_days(feed.quotes, _is_valid_quote(catalogue, start, end))
        .unionByName(
            select_instrument_days(
                feed.readings, _is_valid_reading(catalogue, start, end)
            )
        )
        .groupBy(*PANEL_KEY)
        .agg(
            *(
                F.max(code == instrument.code).alias(instrument.measure_name)
                for instrument in catalogue
            )
        )
        .groupBy("series_id")
        .agg(*(count_if(name).alias(name) for name in catalogue.measures))
    )
    instrument_stats = array(
        *(
            struct(
                lit(instrument.code).alias("instrument"),
                lit(instrument.kind).alias("kind"),
                col(instrument.measure_name).alias("observed_days"),
                (col(instrument.measure_name) > 0).alias("is_found"),
            )
            for instrument in catalogue
        )
    )
    num_markets_found = sum(
        (col(name) > 0).cast("int") for name in catalogue.of_kind(MARKET).measures
    )
    return day_counts_df.select(
        "series_id", inline(instrument_stats), num_markets_found.alias("market_found")
    )


def _is_valid_quote(
    catalogue: Catalogue, start: date | None, end: date | None
) -> Column:
    is_valid = _is_usable(catalogue.of_kind(MARKET), "close_price", start)
    return is_valid & (col("obs_date") < end) if end else is_valid


def _is_valid_reading(
    catalogue: Catalogue, start: date | None, end: date | None
) -> Column:
    is_valid = _is_usable(catalogue.of_kind(RATE), "rate_value", start)
    return is_valid & (col("obs_date") <= end) if end else is_valid


def _is_usable(catalogue: Catalogue, value_col: str, start: date | None) -> Column:
    is_valid = catalogue.lists(col("instrument")) & is_finite(col(value_col))
    return is_valid & (col("obs_date") >= start) if start else is_valid


def _as_observations(df: DataFrame, value_col: str, arrival_id_col: str) -> DataFrame:
    return df.select(
        *DAILY_KEY,
        col(value_col).alias("value"),
        "fetched_at",
        col(arrival_id_col).alias("arrival_id"),
    )


def _revision() -> Column:
    return struct("fetched_at", "arrival_id", "value")
