"""Analyse the loss curves logged by training runs. Rows per run are bounded by the epoch limit."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    greatest,
    isnotnull,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from ratewright.functions.numeric import finite_or
from ratewright.model.settings import Schedule
from ratewright.operators.timeline import OrderedWindow
from ratewright.schemas import RUN_KEY

_EPOCH_WINDOW = OrderedWindow(RUN_KEY, ("epoch_no",))


def summarise_loss_curves(
    epoch_log: DataFrame, schedule: Schedule = Schedule()
) -> DataFrame:
    """Return one row per run with its first and final losses, validation-to-training loss ratios and best epoch.

    ``stop_marker`` is the position of the early stopping marker on a loss chart: the epoch count
    minus the patience, whether or not the run actually stopped early.
    """

    def build_loss_columns(prefix: str, epoch: Column) -> list[Column]:
        return [
            epoch["loss"].alias(f"{prefix}_loss"),
            epoch["val_loss"].alias(f"{prefix}_val_loss"),
            try_divide(epoch["val_loss"], epoch["loss"]).alias(f"{prefix}_ratio"),
        ]

    num_epochs = count("*").cast("int")
    epoch = struct("epoch_no", "loss", "val_loss")
    best_epoch = F.min(when(isnotnull("val_loss"), struct("val_loss", "epoch_no")))
    return (
        _deduplicate_epochs(epoch_log)
        .groupBy(*RUN_KEY)
        .agg(
            num_epochs.alias("epochs"),
            *build_loss_columns("first", F.min(epoch)),
            *build_loss_columns("final", F.max(epoch)),
            when(
                num_epochs > schedule.stop_patience, num_epochs - schedule.stop_patience
            ).alias("stop_marker"),
            best_epoch["epoch_no"].alias("best_epoch"),
            best_epoch["val_loss"].alias("best_val_loss"),
        )
    )


def replay_schedule(epoch_log: DataFrame, schedule: Schedule = Schedule()) -> DataFrame:
    """Compute each logged epoch's learning rate under ``schedule``, up to the early stopping epoch."""
    replayed_df = _with_learning_rate(
        _apply_early_stopping(_deduplicate_epochs(epoch_log), schedule), schedule
    )
    return replayed_df.select(
        *RUN_KEY, "epoch_no", "learning_rate", "idle_epochs", "is_stop"
    )


def _apply_early_stopping(epochs: DataFrame, schedule: Schedule) -> DataFrame:
    """Add ``_step`` (row number) and ``idle_epochs`` (epochs without improvement), and drop epochs after the early stop."""
    step = col("_step")
    is_best = col("val_loss") < coalesce(
        F.min("val_loss").over(_EPOCH_WINDOW.earlier), lit(math.inf)
    )
    return (
        epochs.withColumns(
            {"_step": row_number().over(_EPOCH_WINDOW.forward), "_is_best": is_best}
        )
        .withColumn(
            "idle_epochs",
            step
            - F.max(when(col("_is_best"), step).otherwise(0)).over(_EPOCH_WINDOW.past),
        )
        .withColumn("is_stop", col("idle_epochs") >= schedule.stop_patience)
        .withColumn("_stops_before", count_if("is_stop").over(_EPOCH_WINDOW.earlier))
        .filter(col("_stops_before") == 0)
    )


def _with_learning_rate(epochs: DataFrame, schedule: Schedule) -> DataFrame:
    """Add ``learning_rate`` using reduce-on-plateau decay.

    Patience resets when validation loss improves by more than ``decay_min_gain`` since the last reset.
    Only a new best epoch can qualify, so only those epochs are aggregated.
    """

    def update_last_improvement(acc: Column, candidate: Column) -> Column:
        return when(
            candidate["val_loss"] < acc["val_loss"] - schedule.decay_min_gain, candidate
        ).otherwise(acc)

    new_best = when(col("idle_epochs") == 0, struct("_step", "val_loss"))
    initial_state = struct(lit(0).alias("_step"), lit(math.inf).alias("val_loss"))
    plateau_epochs = col("_waited")
    num_decays = count_if(
        (plateau_epochs > 0) & (plateau_epochs % schedule.decay_patience == 0)
    ).over(_EPOCH_WINDOW.earlier)
    decayed_lr = F.pow(lit(schedule.decay_factor), num_decays) * schedule.learning_rate
    return (
        epochs.withColumn("_bests", collect_list(new_best).over(_EPOCH_WINDOW.past))
        .withColumn(
            "_waited",
            col("_step")
            - aggregate("_bests", initial_state, update_last_improvement)["_step"],
        )
        .withColumn(
            "learning_rate", greatest(decayed_lr, lit(schedule.min_learning_rate))
        )
    )


def _deduplicate_epochs(epoch_log: DataFrame) -> DataFrame:
    return epoch_log.withColumns(
        {name: finite_or(col(name)) for name in ("loss", "val_loss")}
    ).distinct()
