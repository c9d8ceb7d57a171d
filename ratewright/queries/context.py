"""The as-of date, settings and stores used by the predefined queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ratewright.functions.numeric import is_finite
from ratewright.operators.features import build_features
from ratewright.operators.panel import HISTORY
from ratewright.session import new_workspace_path
from ratewright.sources.landing import Landing
from ratewright.sources.store import Store

# Queries use a fixed as-of date so that results are reproducible. Jobs take the date as an argument.
TODAY = date(2025, 11, 6)
HISTORY_START = TODAY - HISTORY

# Sets the store path for the next query that runs a job. If unset, each gets a new store in the shared directory.
STORE_CONF_KEY = "spark.ratewright.queryStore"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from the landing zone."""
    return Landing(spark, data_dir).read(table)


def read_priced_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all landed quotes with a finite closing price, regardless of instrument code."""
    return (
        read(spark, data_dir, "market_quotes")
        .filter(is_finite(col("close_price")))
        .drop("adj_close")
    )


def build_panel_features(
    spark: SparkSession, data_dir: str, *, keep_unlabelled: bool = False
) -> DataFrame:
    """Build features from the landed panel."""
    return build_features(
        read(spark, data_dir, "macro_panel"), keep_unlabelled=keep_unlabelled
    )


def get_query_store(spark: SparkSession) -> Store:
    """Return the store for a query's job: the one set in the session config, or a new one if unset."""
    return Store.at(
        spark, spark.conf.get(STORE_CONF_KEY, None) or new_workspace_path(spark)
    )


def create_store_with_panel(spark: SparkSession, data_dir: str) -> Store:
    """Create a store and seed its panel table from the landed panel."""
    store = get_query_store(spark)
    store.panel.open(read(spark, data_dir, "macro_panel"))
    return store
