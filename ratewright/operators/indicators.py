"""Technical indicators computed over a price column with no missing values."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lag,
    last,
    lit,
    row_number,
    stddev_samp,
    try_divide,
    when,
)

from ratewright.functions.numeric import integer_divide
from ratewright.operators.timeline import OrderedWindow
from ratewright.schemas import INDICATORS

MOVING_AVERAGE_ROWS = (7, 60)
MACD_SPANS = (12, 26)
RSI_ROWS = 14
BOLLINGER_ROWS = 20

# This weight is fourteen orders of magnitude below double precision.
_NEGLIGIBLE_WEIGHT = 1e-30
# Spans whose lookbacks are within this ratio share one pass without overflowing the shortest span's weights.
_SHARED_LOOKBACK_RATIO = 4


def moving_averages(
    rows: DataFrame, timeline: OrderedWindow, price: str, sizes: Sequence[int]
) -> DataFrame:
    """Add ``ma<size>``, the simple moving average over ``size`` rows, null until the window is full."""
    return rows.withColumns(
        {
            f"ma{size}": _over_full_frame(F.sum(price), timeline, size) / size
            for size in sizes
        }
    )


def bollinger_bands(
    rows: DataFrame,
    timeline: OrderedWindow,
    price: str,
    size: int = BOLLINGER_ROWS,
    deviations: float = 2.0,
) -> DataFrame:
    """Add ``bb_mid`` (rolling mean), ``bb_std`` (sample standard deviation), ``bb_upper`` and ``bb_lower``."""
    middle_band = col("bb_mid")
    band_offset = col("bb_std") * deviations
    return rows.withColumns(
        {
            "bb_mid": _over_full_frame(F.sum(price), timeline, size) / size,
            "bb_std": _over_full_frame(stddev_samp(price), timeline, size),
        }
    ).withColumns(
        {"bb_upper": middle_band + band_offset, "bb_lower": middle_band - band_offset}
    )


def relative_strength(
    rows: DataFrame, timeline: OrderedWindow, price: str, size: int = RSI_ROWS
) -> DataFrame:
    """Add ``gain``, ``loss`` and ``rsi``, the relative strength index over the last ``size`` price changes.

    Uses simple averages without smoothing. ``rsi`` is null if the price is flat over the whole window.
    """
    price_change = _price_change(timeline, price)
    zero = lit(0.0)
    gains, losses = (
        _over_full_frame(F.sum(name), timeline, size) for name in ("gain", "loss")
    )
    gain_loss_df = rows.withColumns(
        {"gain": greatest(zero, price_change), "loss": greatest(zero, -price_change)}
    )
    return gain_loss_df.withColumn("rsi", try_divide(gains, gains + losses) * 100)


def ema_lookback_rows(span: int) -> int:
    """Return the number of rows after which a price no longer affects a double-precision EMA."""
    return math.ceil(math.log(_NEGLIGIBLE_WEIGHT, _decay(span)))


def exponential_moving_averages(
    rows: DataFrame, timeline: OrderedWindow, price: str, spans: Sequence[int]
) -> DataFrame:
    """Add ``ema<span>``, an EMA seeded with the first price, with smoothing factor 2 / (span + 1).

    The residual (price minus EMA) satisfies ``residual[t] = decay * (residual[t-1] + change[t])``.
    This unrolls to ``decay^(t+1) * sum(change[k] / decay^k)``, a running sum that needs no recursion.
    To keep the weights from overflowing, the sum resets in each block of :func:`ema_lookback_rows`
    rows, and the residual accumulated in the previous block is carried over.
    """
    block_size = ema_lookback_rows(max(spans))
    short_spans = [
        span
        for span in spans
        if ema_lookback_rows(span) * _SHARED_LOOKBACK_RATIO < block_size
    ]
    if short_spans:
        rows = exponential_moving_averages(rows, timeline, price, short_spans)

    position = timeline.position()
    step = col("_step")
    indexed_df = rows.withColumns(
        {
            "_stretch": integer_divide(position, block_size),
            "_step": position % block_size,
            "_move": _price_change(timeline, price),
        }
    )
    # Both windows need the same row order, so they share a sort.
    block_window = OrderedWindow((*timeline.keys, "_stretch"), ("_step",)).past
    preceding_window = OrderedWindow(timeline.keys, ("_stretch", "_step")).earlier
    residual_cols, ema_cols = {}, {}
    for span in (span for span in spans if span not in short_spans):
        decay = lit(_decay(span))
        residual = col(f"_lead{span}")
        cumulative_decay = F.pow(decay, step + 1)
        residual_cols[f"_lead{span}"] = cumulative_decay * F.sum(
            col("_move") * F.pow(decay, -step)
        ).over(block_window)
        carryover = last(when(step == block_size - 1, residual), ignorenulls=True).over(
            preceding_window
        )
        ema_cols[f"ema{span}"] = col(price) - (
            residual + cumulative_decay * coalesce(carryover, lit(0.0))
        )
    return (
        indexed_df.withColumns(residual_cols)
        .withColumns(ema_cols)
        .select(*rows.columns, *ema_cols)
    )


def macd(
    rows: DataFrame,
    timeline: OrderedWindow,
    price: str,
    spans: tuple[int, int] = MACD_SPANS,
) -> DataFrame:
    """Add the fast and slow EMAs and their difference, ``macd``."""
    fast, slow = (col(f"ema{span}") for span in spans)
    return exponential_moving_averages(rows, timeline, price, spans).withColumn(
        "macd", fast - slow
    )


def with_indicators(rows: DataFrame, timeline: OrderedWindow, price: str) -> DataFrame:
    """Add the eight indicators used as model features, with a single shuffle."""
    return macd(
        _with_rolling_indicators(rows, timeline, price), timeline, price
    ).select(*rows.columns, *INDICATORS)


def compute_latest_indicators(
    rows: DataFrame, timeline: OrderedWindow, price: str, num_rows: int
) -> DataFrame:
    """Return the latest ``num_rows`` rows of :func:`with_indicators` for each window partition.

    Only MACD needs the full history. Rolling indicators are computed on just the requested rows and their lookback.
    """
    recency_rank = col("_age")
    lookback = max(*MOVING_AVERAGE_ROWS, BOLLINGER_ROWS, RSI_ROWS + 1)
    ranked_df = macd(rows, timeline, price).withColumn(
        "_age", row_number().over(timeline.backward)
    )
    indicators_df = _with_rolling_indicators(
        ranked_df.filter(recency_rank < num_rows + lookback), timeline, price
    )
    return indicators_df.filter(recency_rank <= num_rows).select(
        *rows.columns, *INDICATORS
    )


def _with_rolling_indicators(
    rows: DataFrame, timeline: OrderedWindow, price: str
) -> DataFrame:
    return (
        rows.transform(moving_averages, timeline, price, MOVING_AVERAGE_ROWS)
        .transform(bollinger_bands, timeline, price)
        .transform(relative_strength, timeline, price)
    )


def _decay(span: int) -> float:
    if span <= 1:
        raise ValueError(f"The span of an exponential mean must be above 1, not {span}")
    return 1 - 2 / (span + 1)


def _price_change(timeline: OrderedWindow, price: str) -> Column:
    """Return the change from the previous price, or 0 for the first row."""
    return coalesce(col(price) - lag(price).over(timeline.forward), lit(0.0))


def _over_full_frame(aggregate: Column, timeline: OrderedWindow, size: int) -> Column:
    return when(
        row_number().over(timeline.forward) >= size,
        aggregate.over(timeline.trailing(size)),
    )
