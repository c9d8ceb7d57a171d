"""Audit published runs for internal consistency and for accuracy against actual prices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    arrays_zip,
    avg,
    coalesce,
    col,
    count,
    date_add,
    exists,
    inline,
    isnotnull,
    last,
    lit,
    nullif,
    posexplode,
    sha2,
    struct,
    to_json,
    transform,
    unhex,
    when,
)

from ratewright.functions import metrics
from ratewright.functions.numeric import finite_or, is_finite
from ratewright.operators.runs import horizon_rates, trained_day
from ratewright.operators.timeline import OrderedWindow
from ratewright.operators.upsert import keep_latest_by_key
from ratewright.schemas import PANEL_KEY, RUNS_SCHEMA, TARGET


def audit_documents(run_history: DataFrame) -> DataFrame:
    """Recompute each run's metrics from its rate arrays, and flag duplicates and data quality issues.

    Documents are compared by a SHA-256 of their JSON, so only digests are shuffled to find duplicates.
    """
    actual = col("actual_rates")
    predicted = col("predicted_rates")
    recomputed_metrics = (
        run_history.select("run_id", inline(arrays_zip(actual, predicted)))
        .filter(is_finite(actual) & is_finite(predicted))
        .groupBy("run_id")
        .agg(
            count("*").alias("pairs"),
            metrics.rmse(actual - predicted).alias("recomputed_rmse"),
            metrics.mae(actual - predicted).alias("recomputed_mae"),
            metrics.r2_score(actual, actual - predicted).alias("recomputed_r2"),
        )
    )
    documents = run_history.select(
        "run_id", "series_id", "rmse", "r2_score", _digest(), _audit_findings()
    )
    digest_groups = documents.groupBy("digest").agg(
        F.min("run_id").alias("original"), count("*").alias("copies")
    )
    return (
        documents.join(digest_groups.filter(col("copies") > 1), "digest", "left")
        .join(recomputed_metrics, "run_id", "left")
        .select(
            "run_id",
            "series_id",
            coalesce("pairs", lit(0)).alias("pairs"),
            "recomputed_rmse",
            "recomputed_mae",
            "recomputed_r2",
            (finite_or(col("rmse")) - finite_or(col("recomputed_rmse"))).alias(
                "rmse_gap"
            ),
            (finite_or(col("r2_score")) - finite_or(col("recomputed_r2"))).alias(
                "r2_gap"
            ),
            nullif("original", "run_id").alias("duplicate_of"),
            "findings",
        )
    )


def compute_published_forecast_errors(
    run_history: DataFrame, panel: DataFrame
) -> DataFrame:
    """Compute the errors of published forecasts and of a naive no-change baseline, per series and horizon day.

    The published run is each day's latest, as shown on the dashboard. A forecast is settled once the panel
    has its exact date and at least one date before the run. Runs are first deduplicated to one per day, so
    the number of calendar days bounds the rows per series in the window and the join.
    """
    runs = run_history.select(
        "series_id",
        trained_day().alias("obs_date"),
        "trained_date",
        "run_id",
        horizon_rates(),
    )
    published_runs = keep_latest_by_key(
        runs.filter(isnotnull("obs_date")), PANEL_KEY, ["trained_date", "run_id"]
    )
    prices = panel.select(*PANEL_KEY, TARGET)
    # Run rows have a null price, so they sort before the panel row for the same date.
    last_price = last(TARGET, ignorenulls=True).over(
        OrderedWindow(("series_id",), ("obs_date", TARGET)).past
    )
    actual = when(isnotnull("baseline"), col(TARGET))
    error = actual - col("forecast")
    return (
        published_runs.unionByName(prices, allowMissingColumns=True)
        .withColumn("baseline", last_price)
        .select(
            *PANEL_KEY,
            "baseline",
            posexplode("horizon_rates").alias("days_ahead", "forecast"),
        )
        .filter(is_finite(col("forecast")))
        .withColumn("obs_date", date_add("obs_date", "days_ahead"))
        .join(prices, list(PANEL_KEY), "left")
        .groupBy("series_id", (col("days_ahead") + 1).alias("day_number"))
        .agg(
            count("*").alias("forecasts"),
            count(actual).alias("settled"),
            avg(error).alias("mean_error"),
            metrics.mae(error).alias("mae"),
            metrics.rmse(error).alias("rmse"),
            metrics.rmse(actual - col("baseline")).alias("baseline_rmse"),
        )
    )


def _digest() -> Column:
    """Hash every run field except ``run_id``. Adding 0.0 normalises -0.0, so both zeros serialise identically."""
    normalised = {name: col(name) + 0.0 for name in ("rmse", "r2_score")}
    normalised |= {
        name: transform(name, lambda rate: rate + 0.0)
        for name in ("predicted_rates", "actual_rates")
    }
    fields = (
        normalised.get(name, col(name)).alias(name)
        for name in RUNS_SCHEMA.names
        if name != "run_id"
    )
    return unhex(sha2(to_json(struct(*fields)), 256)).alias("digest")


def _audit_findings() -> Column:
    def is_invalid(value: Column) -> Column:
        return finite_or(value).isNull()

    lengths = [
        coalesce(array_size(name), lit(0))
        for name in ("predicted_rates", "actual_rates", "dates")
    ]
    checks = {
        "undated": trained_day().isNull(),
        "empty": lengths[0] == 0,
        "unequal_lengths": exists(
            array(*lengths), lambda length: ~length.eqNullSafe(col("test_data_count"))
        ),
        "bad_rates": exists("predicted_rates", is_invalid)
        | exists("actual_rates", is_invalid),
        "bad_metrics": is_invalid(col("rmse")) | is_invalid(col("r2_score")),
    }
    return array_compact(
        array(*(when(condition, name) for name, condition in checks.items()))
    ).alias("findings")
