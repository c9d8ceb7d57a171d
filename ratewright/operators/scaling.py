"""Per-series min-max scaling of daily tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, posexplode, struct, when, zip_with
from pyspark.sql.types import ArrayType

from ratewright.functions.numeric import min_max_scale
from ratewright.operators.timeline import SERIES_DAILY_WINDOW
from ratewright.schemas import FEATURES, LABEL, double_fields, make_schema

# A computed feature whose range is within this floating-point tolerance is treated as constant.
RANGE_EPSILON = 1e-9

# Data type of a fitted scaler: the min and max of each feature, followed by those of the label.
RANGES_TYPE = ArrayType(make_schema(**double_fields("min_value", "max_value")))
_SCALED_COLUMNS = (*FEATURES, LABEL)


def scale_series(
    df: DataFrame, columns: Sequence[str], *, fit_on: Column | None = None
) -> DataFrame:
    """Min-max scale ``columns`` per series, fitting only on rows that match ``fit_on`` if it is given.

    The ranges come from window functions, so the input is read once and stays partitioned by series.
    """
    series_window = SERIES_DAILY_WINDOW.whole
    range_cols, scaled_cols = {}, {}
    for name in columns:
        value = col(name)
        fit_value = value if fit_on is None else when(fit_on, value)
        range_cols[f"_low_{name}"], range_cols[f"_high_{name}"] = F.min(fit_value).over(
            series_window
        ), F.max(fit_value).over(series_window)
        scaled_cols[name] = min_max_scale(
            value, col(f"_low_{name}"), col(f"_high_{name}")
        )
    return df.withColumns(range_cols).withColumns(scaled_cols).select(*df.columns)


def series_range_columns() -> Column:
    """Return a ``RANGES_TYPE`` column of min/max ranges computed over each row's entire series."""
    return _min_max_ranges(lambda aggregate: aggregate.over(SERIES_DAILY_WINDOW.whole))


def scale_feature_vector(values: Column, ranges: Column) -> Column:
    """Min-max scale each element of a feature vector by its fitted range.

    Uses one higher-order function over the array because the code generated for one expression per
    column would be too large for the JVM to compile.
    """
    feature_ranges = F.slice(ranges, 1, len(FEATURES))
    return zip_with(
        values,
        feature_ranges,
        lambda x, bounds: min_max_scale(
            x, bounds["min_value"], bounds["max_value"], RANGE_EPSILON
        ),
    )


def fit_scalers(features: DataFrame) -> DataFrame:
    """Fit a min-max scaler per series and return it in the format of :func:`build_scaler_rows`."""
    return build_scaler_rows(
        features.groupBy("series_id").agg(
            _min_max_ranges(lambda aggregate: aggregate).alias("ranges")
        )
    )


def build_scaler_rows(ranges_df: DataFrame) -> DataFrame:
    """Explode ``ranges`` to one row per series and column. ``feature_pos`` is the feature index, null for the label."""
    position = col("pos")
    return ranges_df.select("series_id", posexplode("ranges")).select(
        "series_id",
        lit(list(_SCALED_COLUMNS))[position].alias("feature_name"),
        when(position < len(FEATURES), position).alias("feature_pos"),
        "col.*",
    )


def _min_max_ranges(wrap_aggregate: Callable[[Column], Column]) -> Column:
    bounds = (
        (
            wrap_aggregate(F.min(name)).alias("min_value"),
            wrap_aggregate(F.max(name)).alias("max_value"),
        )
        for name in _SCALED_COLUMNS
    )
    return array(*(struct(*pair) for pair in bounds))
