"""Tests for landing zone reads, JDBC reads and writes, and the checkpoint directory."""

from __future__ import annotations

import json
import math
from datetime import date
from unittest.mock import MagicMock

import pytest
from ratewright.queries import feed
from ratewright.schemas import MEASURES, PANEL_SCHEMA
from ratewright.session import get_checkpoint_dir
from ratewright.sources.database import DatabaseTable, as_panel
from ratewright.sources.landing import Landing
from tests.builders import day, write_landing_tables, make_panel_row, table
from tests.compare import assert_same_rows
from tests.odd_data import INSTRUMENTS, code


@pytest.mark.parametrize("instruments", [INSTRUMENTS[1:], INSTRUMENTS * 2])
def test_catalogue_requires_exactly_one_instrument_per_measure(
    spark, tmp_path, instruments
):
    with pytest.raises(ValueError, match="one instrument for each"):
        Landing(
            spark, write_landing_tables(tmp_path, instruments=instruments)
        ).catalogue()


def test_jdbc_read_is_partitioned_by_date():
    mock_spark = MagicMock()
    DatabaseTable("jdbc:example", "macro", connections=4).read(
        mock_spark, "date", date(2010, 1, 1), date(2025, 1, 1)
    )
    options = mock_spark.read.format("jdbc").options.call_args.kwargs
    assert (
        options.items()
        >= {"dbtable": "macro", "partitionColumn": "date", "numPartitions": "4"}.items()
    )
    assert (options["lowerBound"], options["upperBound"]) == (
        "2010-01-01",
        "2025-01-01",
    )


def test_jdbc_overwrite_limits_connections():
    mock_df = MagicMock()
    DatabaseTable(
        "jdbc:example", "features", {"batchsize": "500"}, connections=2
    ).replace(mock_df)
    options = mock_df.write.format("jdbc").options
    options.assert_called_once_with(
        url="jdbc:example", dbtable="features", batchsize="500", numPartitions="2"
    )
    options.return_value.mode.assert_called_once_with("overwrite")


def test_converts_single_series_table_to_panel_schema(spark):
    panel_df = table(spark, PANEL_SCHEMA, [make_panel_row(0, day(0), vix=math.nan)])
    single_series_df = panel_df.selectExpr(
        "obs_date AS date",
        *(f"float({name}) AS {name}" for name in MEASURES),
        "created_at",
        "updated_at",
    )
    assert_same_rows(
        as_panel(single_series_df, 7),
        table(spark, PANEL_SCHEMA, [make_panel_row(7, day(0), vix=None)]),
    )


def test_checkpoint_dir_is_read_from_spark_conf():
    mock_spark = MagicMock(
        **{
            "conf.get.return_value": "hdfs:///shared/",
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    assert get_checkpoint_dir(mock_spark) == "hdfs:///shared"
    mock_spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared/")


def test_checkpoint_dir_falls_back_to_warehouse_in_local_mode():
    mock_spark = MagicMock(**{"sparkContext.getCheckpointDir.return_value": None})
    mock_spark.conf, mock_spark.sparkContext.master = {
        "spark.sql.warehouse.dir": "file:/warehouse"
    }, "local[8]"
    assert get_checkpoint_dir(mock_spark) == "file:/warehouse/_checkpoints"


def test_missing_checkpoint_dir_raises_on_cluster():
    mock_spark = MagicMock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_spark)
