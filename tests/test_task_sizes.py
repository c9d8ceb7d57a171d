"""Tests that task count scales with table size while task size stays bounded and results are unchanged."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import input_file_name, regexp_extract, spark_partition_id
from ratewright.operators.fills import interpolate
from ratewright.operators.observations import plan_day_partitions, get_latest_per_day
from ratewright.queries import (
    features,
    feed,
)
from ratewright.schemas import FEATURES_SCHEMA, FEATURES, LABEL
from ratewright.session import VALUES_PER_TASK_CONF_KEY
from ratewright.streaming.quotes import track_indicators
from tests.builders import STORED_AT, day, write_landing_tables, make_panel_row, table

VALUES_PER_TASK = 6000


@pytest.fixture(autouse=True)
def small_tasks(configure):
    configure("spark.sql.shuffle.partitions", 2)
    configure(VALUES_PER_TASK_CONF_KEY, VALUES_PER_TASK)


@pytest.fixture(scope="module")
def quotes_dir(tmp_path_factory):
    """Write 70 days of quotes for each of 200 series to a landing directory."""
    quotes = [
        {
            "quote_id": n,
            "series_id": n // 70,
            "instrument": "WON",
            "obs_date": day(n % 70),
            "fetched_at": STORED_AT,
            "close_price": 1000.0 + n * n % 97 if n % 23 else None,
        }
        for n in range(14_000)
    ]
    return write_landing_tables(tmp_path_factory.mktemp("quotes"), market_quotes=quotes)


def max_rows_per_writer(stored_df: DataFrame) -> int:
    task_id = regexp_extract(input_file_name(), r"part-(\d+)", 1)
    return max(row["count"] for row in stored_df.groupBy(task_id).count().collect())


def max_rows_per_partition(df: DataFrame) -> int:
    return max(
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    )


def test_partition_plan_splits_only_skewed_days_and_preserves_edge_case_results(spark):
    hot_key_rows = [(1, "WON", day(0), float(n), STORED_AT, n) for n in range(1000)]
    daily_rows = [
        (n % 10, "YEN", day(n // 10), float(n), STORED_AT, n) for n in range(4000)
    ]
    rows_with_nulls = [
        (None, "WON", day(0), 1.0, STORED_AT, 1),
        (1, None, None, 2.0, STORED_AT, 2),
        (1, "WON", day(0), 3.0, None, None),
    ]
    schema = "series_id long, instrument string, obs_date date, value double, fetched_at timestamp_ntz, arrival_id long"
    observations_df = table(
        spark, schema, hot_key_rows + daily_rows + daily_rows[:50] + rows_with_nulls * 2
    )
    partition_plan = plan_day_partitions(observations_df)
    skewed_df = observations_df.filter(partition_plan.is_crowded)
    assert skewed_df.filter("instrument = 'WON' AND series_id = 1").count() == 1002
    assert skewed_df.count() < 1050
    assert Counter(
        get_latest_per_day(observations_df, partition_plan).collect()
    ) == Counter(get_latest_per_day(observations_df).collect())
    assert plan_day_partitions(observations_df.limit(0)) is None


def make_features(spark: SparkSession, series_lengths: list[int]) -> DataFrame:
    rows = [
        make_panel_row(series_id, day(n))
        | dict.fromkeys((*FEATURES, LABEL), (series_id + n * n) % 97 / 100)
        for series_id, length in enumerate(series_lengths)
        for n in range(length)
    ]
    return table(spark, FEATURES_SCHEMA, rows)
