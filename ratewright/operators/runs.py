"""Build run documents from backtest results and derive dashboard views from them."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    get,
    isnotnull,
    lit,
    nullif,
    posexplode,
    size,
    sort_array,
    struct,
    substring,
    transform,
)

from ratewright.functions import metrics
from ratewright.functions.arrays import rate_outlook, tail
from ratewright.functions.text import (
    format_decimal,
    format_iso_midnight,
    format_month_day,
    parse_date,
)
from ratewright.operators.joins import join_per_series
from ratewright.operators.upsert import keep_latest_by_key
from ratewright.schemas import FEATURES, HORIZON_ROWS, RUN_KEY, RUNS_SCHEMA, WINDOW_ROWS

MODEL_TYPE = "Bi-LSTM"
PERFORMANCE_POINTS = 60


class EmptyHistoryError(LookupError):
    """Raised when the run history contains no published runs."""


def compute_data_ranges(df: DataFrame) -> DataFrame:
    """Return each series' first and last ``obs_date`` as a run document's ``data_range`` struct."""
    start_date = format_iso_midnight(F.min("obs_date"))
    end_date = format_iso_midnight(F.max("obs_date"))
    data_range = struct(start_date.alias("start_date"), end_date.alias("end_date"))
    return df.groupBy("series_id").agg(data_range.alias("data_range"))


def build_run_documents(
    predictions: DataFrame,
    series_metadata: DataFrame,
    trained_at: datetime,
    window_size: int = WINDOW_ROWS,
    horizon: int = HORIZON_ROWS,
) -> DataFrame:
    """Build one document per run with its settings, metrics, and predicted and actual rates, oldest first.

    ``series_metadata`` provides each series' ``data_range`` and, optionally, ``train_data_count``
    and ``val_data_count``.
    """
    residual = col("residual")
    point = struct(
        "base_date",
        format_iso_midnight(col("target_date")).alias("date"),
        "predicted",
        "actual",
    )
    count_cols = ("train_data_count", "val_data_count")
    missing_cols = {
        name: lit(None).cast("long")
        for name in count_cols
        if name not in series_metadata.columns
    }
    return (
        predictions.groupBy(*RUN_KEY)
        .agg(
            sort_array(collect_list(point)).alias("points"),
            metrics.rmse(residual).alias("rmse"),
            metrics.r2_score(col("actual"), residual).alias("r2_score"),
            count("*").alias("test_data_count"),
        )
        .transform(join_per_series, series_metadata, spread_by="run_id")
        .withColumns(
            {
                "trained_date": lit(trained_at.isoformat()),
                "model_type": lit(MODEL_TYPE),
                "window_size": lit(window_size),
                "forecast_days": lit(horizon),
                "predicted_rates": col("points.predicted"),
                "actual_rates": col("points.actual"),
                "dates": col("points.date"),
                "features_used": lit(list(FEATURES)),
                **missing_cols,
            }
        )
        .select(*RUNS_SCHEMA.names)
    )


def require_runs(history: DataFrame) -> DataFrame:
    """Return ``history``, or raise :class:`EmptyHistoryError` if it has no rows."""
    if history.isEmpty():
        raise EmptyHistoryError("The run history is empty; publish a run first")
    return history


def get_latest_runs(history: DataFrame, *columns: str | Column) -> DataFrame:
    """Return the run key, ``trained_date`` and ``columns`` of the latest run for each series.

    Dates are compared as strings, ties are broken by the highest ``run_id``, and runs with a null
    date are excluded. Columns are projected first so that long arrays are sliced before the shuffle.
    """
    dated_runs = history.filter(isnotnull("trained_date")).select(
        *RUN_KEY, "trained_date", *columns
    )
    return keep_latest_by_key(dated_runs, ["series_id"], ["trained_date", "run_id"])


def horizon_rates() -> Column:
    """Return a run's last predicted rates, which are displayed as the forecast for the coming days."""
    return tail(col("predicted_rates"), HORIZON_ROWS).alias("horizon_rates")


def trained_day() -> Column:
    """Return a run's publication date, or null if ``trained_date`` does not start with a valid date."""
    return parse_date(substring("trained_date", 1, 10))


def default_rate() -> Column:
    """Format the first element of ``horizon_rates`` as the advice form's default rate."""
    return format_decimal(get("horizon_rates", 0), 2).alias("default_rate")


def scorecard_columns() -> list[Column]:
    """Return a run's RMSE, R-squared, model name and training date, formatted for display."""
    return [
        format_decimal(col("rmse"), 2).alias("rmse_text"),
        format_decimal(col("r2_score"), 4).alias("r2_text"),
        coalesce(nullif("model_type", lit("")), lit(MODEL_TYPE)).alias("model_name"),
        format_month_day(trained_day()).alias("trained_label"),
    ]


def horizon_outlooks(history: DataFrame) -> DataFrame:
    """Return the length, range, mean and lowest-rate day of each run's forecast horizon."""
    rates = col("horizon_rates")
    return (
        history.select("run_id", "series_id", horizon_rates())
        .select(
            "run_id",
            "series_id",
            size(rates).alias("horizon_days"),
            rate_outlook(rates).alias("outlook"),
        )
        .select("run_id", "series_id", "horizon_days", "outlook.*")
    )


def horizon_days(history: DataFrame, today: date) -> DataFrame:
    """Explode the forecast of each series' latest run into one row per calendar day, starting at ``today``."""
    exploded_df = get_latest_runs(history, horizon_rates()).select(
        *RUN_KEY, posexplode("horizon_rates").alias("_index", "predicted_rate")
    )
    return exploded_df.select(
        "series_id",
        (col("_index") + 1).alias("day_number"),
        "run_id",
        date_add(lit(today), "_index").alias("forecast_date"),
        "predicted_rate",
    )


def recent_performance(
    history: DataFrame, points: int = PERFORMANCE_POINTS
) -> DataFrame:
    """Return the last dates, actual rates and predicted rates of each series' latest run, one row per point."""
    exploded_df = get_latest_runs(history, *_recent_performance_columns(points)).select(
        *RUN_KEY,
        posexplode(arrays_zip("tail_dates", "tail_actual", "tail_predicted")).alias(
            "_index", "point"
        ),
    )
    return exploded_df.select(
        "series_id",
        (col("_index") + 1).alias("point_no"),
        "run_id",
        col("point.tail_dates").alias("date_text"),
        col("point.tail_actual").alias("actual_rate"),
        col("point.tail_predicted").alias("predicted_rate"),
    )


def build_dashboard(
    history: DataFrame, today: date, points: int = PERFORMANCE_POINTS
) -> DataFrame:
    """Build one dashboard row per series with its scorecard, forecast, default rate and recent performance."""
    latest_df = get_latest_runs(
        history,
        "rmse",
        "r2_score",
        "model_type",
        horizon_rates(),
        *_recent_performance_columns(points),
    )
    return latest_df.select(
        *RUN_KEY,
        *scorecard_columns(),
        default_rate(),
        transform("horizon_rates", lambda _, index: date_add(lit(today), index)).alias(
            "horizon_dates"
        ),
        "horizon_rates",
        "tail_dates",
        "tail_actual",
        "tail_predicted",
    )


def _recent_performance_columns(points: int) -> list[Column]:
    source_cols = {
        "tail_dates": "dates",
        "tail_actual": "actual_rates",
        "tail_predicted": "predicted_rates",
    }
    return [
        tail(col(source_col), points).alias(name)
        for name, source_col in source_cols.items()
    ]
