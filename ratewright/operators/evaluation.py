"""Evaluate predictions against actual prices.

A run predicts each day once, so after deduplication its row count is bounded by the number of days. Joins and
windows are keyed by run or date as well as by series, which spreads a series with many runs across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    percentile_approx,
    sequence,
    stddev_pop,
    struct,
    try_divide,
    try_element_at,
    when,
)

from ratewright.functions import metrics
from ratewright.functions.numeric import (
    EqualWidthBins,
    is_finite,
    log_return,
    normal_density,
    price_from_log_return,
)
from ratewright.operators.blocks import with_positions
from ratewright.operators.features import with_outcome
from ratewright.operators.samples import restored_return, with_next_row_label
from ratewright.operators.timeline import OrderedWindow
from ratewright.schemas import RUN_KEY, TARGET
from ratewright.session import checkpoint

HISTOGRAM_BINS = 50

_BASE_KEY = ["series_id", "base_date"]


def compute_outcomes(panel: DataFrame) -> DataFrame:
    """Return the ``base_price``, ``target_date`` and ``actual`` price for each date whose horizon has elapsed."""
    return (
        with_outcome(panel)
        .filter(isnotnull("target_date"))
        .withColumnsRenamed({"obs_date": "base_date", TARGET: "base_price"})
        .select(*_BASE_KEY, "base_price", "target_date", "actual")
    )


def with_prices(predictions: DataFrame) -> DataFrame:
    """Add the ``predicted`` price and its ``residual``, and drop rows where either is not finite."""
    return (
        predictions.withColumn(
            "predicted",
            price_from_log_return(col("base_price"), col("predicted_return")),
        )
        .withColumn("residual", col("actual") - col("predicted"))
        .filter(is_finite(col("residual")))
    )


def match_outcomes(predictions: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Join distinct, finite predicted returns to the output of :func:`compute_outcomes` on series and base date."""
    return (
        predictions.filter(is_finite(col("predicted_return")))
        .distinct()
        .join(outcomes, _BASE_KEY)
    )


def build_price_pairs(predictions: DataFrame, panel: DataFrame) -> DataFrame:
    """Convert predicted returns to the predicted/actual price pairs that the other operators take as input."""
    return with_prices(match_outcomes(predictions, compute_outcomes(panel)))


def inverse_scale_predictions(predictions: DataFrame, features: DataFrame) -> DataFrame:
    """Convert min-max scaled model outputs to prices, using the same label alignment as globally scaled samples."""
    labelled = (
        with_next_row_label(features)
        .filter(isnotnull("label"))
        .withColumnRenamed("obs_date", "base_date")
    )
    predicted_return = restored_return(col("scaled_output"))
    return (
        predictions.filter(is_finite(col("scaled_output")))
        .distinct()
        .join(labelled, _BASE_KEY)
        .select(
            *RUN_KEY,
            "base_date",
            predicted_return.alias("predicted_return"),
            col(TARGET).alias("base_price"),
            price_from_log_return(col(TARGET), predicted_return).alias("predicted"),
            "actual",
        )
    )


def compute_price_metrics(pairs: DataFrame) -> DataFrame:
    """Compute the RMSE, MAE and R-squared of each run's predicted prices."""
    residual = col("residual")
    return _aggregate_by_run(
        pairs,
        rmse=metrics.rmse(residual),
        mae=metrics.mae(residual),
        r2_score=metrics.r2_score(col("actual"), residual),
    )


def size_and_bias(residuals: DataFrame) -> DataFrame:
    """Compute each run's RMSE, MAE and mean error. Requires only the run key and ``residual`` columns."""
    residual = col("residual")
    return _aggregate_by_run(
        residuals,
        rmse=metrics.rmse(residual),
        mae=metrics.mae(residual),
        mean_error=avg(residual),
    )


def compute_return_losses(matched: DataFrame) -> DataFrame:
    """Compute the Huber loss, MAE and MSE of each run's log returns from the output of :func:`match_outcomes`."""
    errors = matched.withColumn(
        "error", log_return(col("actual"), col("base_price")) - col("predicted_return")
    )
    error = col("error")
    return _aggregate_by_run(
        errors.filter(error.isNotNull()),
        huber=metrics.huber(error),
        mae=metrics.mae(error),
        mse=metrics.mse(error),
    )


def compute_residual_stats(pairs: DataFrame) -> DataFrame:
    """Compute the mean, population standard deviation, minimum and maximum of each run's residuals."""
    return _aggregate_by_run(
        pairs,
        mean_error=avg("residual"),
        std_error=stddev_pop("residual"),
        min_error=F.min("residual"),
        max_error=F.max("residual"),
    )


def compute_residual_histogram(
    pairs: DataFrame, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Count each run's residuals in equal-width bins over their range, including empty bins.

    If all residuals are equal, the range is extended by 0.5 on each side.
    """
    run_window = Window.partitionBy(*RUN_KEY)
    bin_no = col("bin_no")
    min_residual = col("_least")
    max_residual = col("_greatest")
    is_constant = min_residual == max_residual
    margin = when(is_constant, 0.5).otherwise(0.0)
    bin_spec = EqualWidthBins(min_residual - margin, max_residual + margin, bins)
    return (
        pairs.withColumns(
            {
                "_least": F.min("residual").over(run_window),
                "_greatest": F.max("residual").over(run_window),
            }
        )
        .withColumn(
            "bin_no",
            when(is_constant, bins // 2 + 1).otherwise(
                bin_spec.number_of(col("residual"))
            ),
        )
        .groupBy(*RUN_KEY, min_residual, max_residual, bin_no)
        .count()
        .groupBy(*RUN_KEY, min_residual, max_residual)
        .agg(map_from_entries(collect_list(struct(bin_no, "count"))).alias("_counts"))
        .withColumn("bin_no", explode(sequence(lit(1), lit(bins))))
        .select(
            *RUN_KEY,
            bin_no,
            bin_spec.edge(bin_no - 1).alias("bin_low"),
            bin_spec.edge(bin_no).alias("bin_high"),
            coalesce(try_element_at("_counts", bin_no), lit(0)).alias("frequency"),
        )
    )


def compute_normal_curve(
    pairs: DataFrame, num_points: int = 100, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Compute the expected :func:`compute_residual_histogram` frequencies for normally distributed residuals."""
    error_range = col("max_error") - col("min_error")
    density = normal_density(col("error_value"), col("mean_error"), col("std_error"))
    return (
        compute_residual_stats(pairs)
        .filter(error_range > 0)
        .withColumn("point_no", explode(sequence(lit(0), lit(num_points - 1))))
        .withColumn(
            "error_value",
            col("min_error") + col("point_no") * error_range / (num_points - 1),
        )
        .withColumn("expected_frequency", density * col("pairs") * error_range / bins)
        .select(*RUN_KEY, "point_no", "error_value", "expected_frequency")
    )


def assign_sigma_bands(pairs: DataFrame) -> DataFrame:
    """Label each residual as within one, within two or beyond two standard deviations of zero.

    The bands are not centred on the mean, so a biased run's residuals can fall outside them.
    """
    abs_residual = F.abs("residual")
    sigma = col("sigma")
    band = (
        when(abs_residual <= sigma, "within_1")
        .when(abs_residual <= sigma * 2, "within_2")
        .otherwise("beyond_2")
    )
    with_sigma = pairs.withColumn(
        "sigma",
        stddev_pop("residual").over(OrderedWindow(RUN_KEY, ("base_date",)).whole),
    )
    return with_sigma.select(
        *RUN_KEY, "base_date", "predicted", "residual", sigma, band.alias("band")
    )


def compare_to_naive_baseline(pairs: DataFrame) -> DataFrame:
    """Compare each run's RMSE with that of a naive no-change forecast.

    R-squared on prices rewards a model for merely tracking the base price; this comparison does not.
    """
    model_rmse = col("model_rmse")
    baseline_rmse = col("baseline_rmse")
    return _aggregate_by_run(
        pairs,
        model_rmse=metrics.rmse(col("residual")),
        baseline_rmse=metrics.rmse(col("actual") - col("base_price")),
    ).withColumns(
        {
            "rmse_ratio": try_divide(model_rmse, baseline_rmse),
            "beats_baseline": model_rmse < baseline_rmse,
        }
    )


def rank_runs(runs: DataFrame) -> DataFrame:
    """Add a per-series ``run_rank``, best first, to the output of :func:`compare_to_naive_baseline`.

    Scales to any number of runs per series.
    """
    rank_window = OrderedWindow(
        ("series_id",), ("_has_no_ratio", "rmse_ratio", "run_id")
    )
    ranked = with_positions(
        checkpoint(runs).withColumn("_has_no_ratio", isnull("rmse_ratio")), rank_window
    )
    return ranked.select(
        *runs.columns, (col("position") + 1).cast("int").alias("run_rank")
    )


def compute_error_quantiles(
    pairs: DataFrame, percentiles: Sequence[int] = (50, 90, 99), accuracy: int = 2000
) -> DataFrame:
    """Compute approximate percentiles of each series' absolute residuals, with a rank error of ``1 / accuracy``."""
    estimates = percentile_approx(
        F.abs("residual"), [percentile / 100 for percentile in percentiles], accuracy
    )
    percentile_columns = (
        estimates[index].alias(f"p{percentile}")
        for index, percentile in enumerate(percentiles)
    )
    return pairs.groupBy("series_id").agg(
        count("*").alias("pairs"), *percentile_columns
    )


def _aggregate_by_run(rows: DataFrame, **aggregates: Column) -> DataFrame:
    aggregate_columns = (
        aggregate.alias(name) for name, aggregate in aggregates.items()
    )
    return rows.groupBy(*RUN_KEY).agg(count("*").alias("pairs"), *aggregate_columns)
