"""Tests that long histories are split into balanced blocks and give the same results as an unsplit window."""

from __future__ import annotations

import subprocess
import sys
from datetime import datetime
from functools import partial
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from ratewright.operators import fills, indicators
from ratewright.operators.blocks import (
    BLOCK_COLUMN,
    MAX_UNSPLIT_ROWS_SETTING,
    Blocks,
    over_trailing_rows,
    with_positions,
)
from ratewright.operators.joins import join_as_of
from ratewright.operators.timeline import INSTRUMENT_QUOTE_WINDOW
from ratewright.schemas import QUOTES_SCHEMA
from tests.builders import day, table
from tests.compare import assert_same_rows

LONG_HISTORY_ROWS = 9000


@pytest.fixture(autouse=True)
def small_blocks(configure):
    configure(MAX_UNSPLIT_ROWS_SETTING, 1)


@pytest.fixture(scope="module")
def quotes(spark):
    """Build a few short histories and one long one with mostly tied timestamps and null gaps longer than a block."""
    rng = Random(0)

    def make_quote(quote_id: int, series_id: int) -> dict:
        is_gap = (
            quote_id < 700
            or 3000 <= quote_id < 4500
            or 8500 <= quote_id < LONG_HISTORY_ROWS
            or rng.random() < 0.2
        )
        return {
            "quote_id": quote_id,
            "series_id": series_id,
            "instrument": 'ＷＯＮ "1"',
            "obs_date": day(quote_id // 8000),
            "fetched_at": datetime(2024, 1, 1, microsecond=max(quote_id, 6000)),
            "close_price": None if is_gap else rng.gauss(1300, 9),
            "adj_close": rng.gauss(1300, 9),
        }

    rows = [make_quote(n, 1) for n in range(LONG_HISTORY_ROWS)] + [
        make_quote(LONG_HISTORY_ROWS + n, 2 + n % 9) for n in range(300)
    ]
    rows += [rows[5000]] * 3000
    return table(spark, QUOTES_SCHEMA, rng.sample(rows, len(rows))).repartition(5)


def test_splits_only_long_histories_even_with_tied_timestamps(quotes):
    blocks = Blocks.cut(quotes, INSTRUMENT_QUOTE_WINDOW, shortest=100)
    block_sizes = (
        blocks.rows.groupBy("series_id", BLOCK_COLUMN)
        .count()
        .orderBy(BLOCK_COLUMN)
        .collect()
    )
    long_history_sizes = [size for series_id, _, size in block_sizes if series_id == 1]
    assert sum(long_history_sizes) == LONG_HISTORY_ROWS
    assert min(long_history_sizes[:-1]) >= 100
    assert max(long_history_sizes) < LONG_HISTORY_ROWS / 20
    assert all(block is None for series_id, block, _ in block_sizes if series_id != 1)


@pytest.mark.parametrize(
    ("indicator", "lookback"),
    [
        (partial(indicators.moving_averages, sizes=(7, 300)), 299),
        (indicators.relative_strength, indicators.RSI_ROWS),
        (indicators.bollinger_bands, indicators.BOLLINGER_ROWS - 1),
        (indicators.macd, indicators.ema_lookback_rows(26)),
    ],
)
def test_trailing_frames_span_block_boundaries(quotes, indicator, lookback):
    operator = partial(indicator, price="adj_close")
    assert_same_rows(
        over_trailing_rows(quotes, INSTRUMENT_QUOTE_WINDOW, lookback, operator),
        operator(quotes.distinct(), INSTRUMENT_QUOTE_WINDOW),
    )


@pytest.mark.parametrize("instrument", ["WON", None])
def test_lookback_scan_pushes_down_filter_on_split_histories(
    quotes, instrument, tmp_path, capsys
):
    quotes.withColumn("instrument", lit(instrument).cast("string")).write.parquet(
        str(tmp_path / "quotes")
    )
    stored_df = quotes.sparkSession.read.parquet(str(tmp_path / "quotes"))
    operator = partial(indicators.moving_averages, price="adj_close", sizes=(7,))
    blockwise_df = over_trailing_rows(stored_df, INSTRUMENT_QUOTE_WINDOW, 6, operator)
    blockwise_df.explain("formatted")
    assert "EqualTo(series_id,1)" in capsys.readouterr().out
    assert_same_rows(
        blockwise_df, operator(stored_df.distinct(), INSTRUMENT_QUOTE_WINDOW)
    )


def test_positions_are_continuous_across_blocks(quotes):
    expected_df = quotes.distinct().withColumns(
        {
            "position": INSTRUMENT_QUOTE_WINDOW.position(),
            "length": INSTRUMENT_QUOTE_WINDOW.length(),
        }
    )
    assert_same_rows(with_positions(quotes, INSTRUMENT_QUOTE_WINDOW), expected_df)


def test_fills_gaps_spanning_multiple_blocks(quotes):
    fill_methods = {
        "forward_filled": fills.forward_fill,
        "backward_filled": fills.backward_fill,
        "interpolated": fills.interpolate,
    }
    expected_df = quotes.distinct()
    for name, fill in fill_methods.items():
        expected_df = fill(
            expected_df.withColumn(name, col("close_price")),
            INSTRUMENT_QUOTE_WINDOW,
            [name],
        )
    assert_same_rows(
        fills.with_gap_fills(quotes, INSTRUMENT_QUOTE_WINDOW, "close_price"),
        expected_df,
    )


def test_as_of_join_matches_brute_force_search(spark):
    rng = Random(1)
    events = [(n, rng.choice((1, 1, 1, 2, 3)), rng.randrange(100)) for n in range(2000)]
    versions = [
        (n, rng.choice((1, 1, 1, 2)), rng.choice((None, 20, 20, 21, 90)))
        for n in range(500)
    ]
    joined_df = join_as_of(
        table(spark, "event long, series_id long, at int", events + events[:50]),
        table(spark, "version long, series_id long, at int", versions),
        time="at",
        event_id="event",
        version_id="version",
    )

    def get_latest_version(series_id: int, event_time: int) -> int | None:
        candidates = [
            (valid_from, version)
            for version, version_series_id, valid_from in versions
            if version_series_id == series_id
            and valid_from is not None
            and valid_from <= event_time
        ]
        return max(candidates, default=(None, None))[1]

    assert sorted(joined_df.collect()) == [
        (event, series_id, event_time, get_latest_version(series_id, event_time))
        for event, series_id, event_time in events
    ]


def test_with_positions_handles_empty_input(quotes):
    assert with_positions(
        quotes.filter("quote_id < 0"), INSTRUMENT_QUOTE_WINDOW
    ).isEmpty()
