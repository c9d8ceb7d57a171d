"""Build the feature table for model training from the daily panel."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lag, lead
from pyspark.sql.types import NumericType

from ratewright.functions.numeric import log_return, pct_change, volatility
from ratewright.operators.fills import drop_incomplete, interpolate
from ratewright.operators.indicators import with_indicators
from ratewright.operators.timeline import SERIES_DAILY_WINDOW, OrderedWindow
from ratewright.schemas import (
    CHANGE_MEASURES,
    CHANGES,
    HORIZON_ROWS,
    INDICATORS,
    LABEL,
    PANEL_KEY,
    TARGET,
)
from ratewright.session import repartition_by_keys, estimate_num_partitions


def numeric_columns(rows: DataFrame, exclude: Sequence[str] = PANEL_KEY) -> list[str]:
    """Return the names of the numeric columns not in ``exclude``, in schema order."""
    return [
        f.name
        for f in rows.schema
        if isinstance(f.dataType, NumericType) and f.name not in exclude
    ]


def with_changes(
    rows: DataFrame, timeline: OrderedWindow, columns: Sequence[str]
) -> DataFrame:
    """Add ``<column>_chg``, the fractional change from the previous row."""
    window = timeline.forward
    return rows.withColumns(
        {
            f"{name}_chg": pct_change(col(name), lag(name).over(window))
            for name in columns
        }
    )


def with_return_and_volatility(
    rows: DataFrame, timeline: OrderedWindow, price: str
) -> DataFrame:
    """Add ``pct_change`` from the previous row and ``volatility``, its absolute value in percent."""
    change = pct_change(col(price), lag(price).over(timeline.forward))
    return rows.withColumn("pct_change", change).withColumn(
        "volatility", volatility(col("pct_change"))
    )


def with_outcome(panel: DataFrame, horizon: int = HORIZON_ROWS) -> DataFrame:
    """Add the ``target_date`` and ``actual`` target price ``horizon`` rows ahead, or null past the series' end."""
    window = SERIES_DAILY_WINDOW.forward
    return panel.withColumns(
        {
            "target_date": lead("obs_date", horizon).over(window),
            "actual": lead(TARGET, horizon).over(window),
        }
    )


def with_label(panel: DataFrame, horizon: int = HORIZON_ROWS) -> DataFrame:
    """Add ``target_date`` and the label: the target's log return from this row to that date."""
    return (
        with_outcome(panel, horizon)
        .withColumn(LABEL, log_return(col("actual"), col(TARGET)))
        .drop("actual")
    )


def build_features(
    panel: DataFrame,
    *,
    keep_unlabelled: bool = False,
    horizon: int = HORIZON_ROWS,
    num_partitions: int | None = None,
) -> DataFrame:
    """Interpolate the panel's nulls, add indicators, the label and daily changes, and drop incomplete rows.

    The first 59 rows of each series are dropped as warm-up for the longest moving average. The last ``horizon``
    rows have no label and are dropped unless ``keep_unlabelled`` is set, which is required to forecast from them.
    The pipeline needs one shuffle, sized from the panel's row count unless ``num_partitions`` is given.
    """
    # The other indicators are non-null wherever ma60 is. Not filtering on them lets Catalyst prune unused ones.
    required_columns = ["ma60", "rsi", *CHANGES] + ([] if keep_unlabelled else [LABEL])
    return (
        repartition_by_keys(
            panel,
            SERIES_DAILY_WINDOW.keys,
            num_partitions or estimate_num_partitions(panel),
        )
        .transform(
            interpolate, SERIES_DAILY_WINDOW, numeric_columns(panel), leading="drop"
        )
        .transform(with_label, horizon)
        .transform(with_changes, SERIES_DAILY_WINDOW, CHANGE_MEASURES)
        .transform(with_indicators, SERIES_DAILY_WINDOW, TARGET)
        .transform(drop_incomplete, required_columns)
        .select(*panel.columns, *INDICATORS, LABEL, *CHANGES)
    )
