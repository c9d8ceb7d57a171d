"""Chronological train/validation/test splits, with no random shuffling."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from ratewright.functions.numeric import floor_fraction
from ratewright.operators.blocks import with_positions
from ratewright.operators.timeline import SERIES_DAILY_WINDOW, OrderedWindow

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"
GAP = "gap"

# Cumulative fractions of a series at which the training and validation sets end.
TRAIN_END_FRACTION = 0.72
VALIDATION_END_FRACTION = 0.9


class SplitBoundaries(NamedTuple):
    """The start indices of the validation and test sets."""

    validation: Column
    test: Column


SplitRule = Callable[[Column], SplitBoundaries]


def three_way(
    samples: Column,
    before_validation: float = TRAIN_END_FRACTION,
    before_test: float = VALIDATION_END_FRACTION,
) -> SplitBoundaries:
    """Compute both split boundaries as fractions of the total sample count."""
    return SplitBoundaries(
        floor_fraction(samples, before_validation), floor_fraction(samples, before_test)
    )


def holdout(
    samples: Column,
    train_share: float = 0.8,
    before_test: float = VALIDATION_END_FRACTION,
) -> SplitBoundaries:
    """Hold out the test set first, and train on ``train_share`` of the remainder."""
    test_start = floor_fraction(samples, before_test)
    return SplitBoundaries(floor_fraction(test_start, train_share), test_start)


def split_name(index: Column, boundaries: SplitBoundaries, gap: int = 0) -> Column:
    """Return the split name for a sample index. The ``gap`` samples before each boundary are marked ``GAP``."""
    return (
        when(index >= boundaries.test, TEST)
        .when(index < boundaries.validation - gap, TRAIN)
        .when(
            (index >= boundaries.validation) & (index < boundaries.test - gap),
            VALIDATION,
        )
        .otherwise(GAP)
    )


def split_daily_samples(df: DataFrame, rule: SplitRule = three_way) -> DataFrame:
    """Add ``sample_idx`` and ``split_name`` to a daily table in which each row is a sample."""
    indexed_df = df.withColumns(
        {
            "sample_idx": SERIES_DAILY_WINDOW.position(),
            "_samples": SERIES_DAILY_WINDOW.length(),
        }
    )
    return indexed_df.withColumn(
        "split_name", split_name(col("sample_idx"), rule(col("_samples")))
    ).drop("_samples")


def split_long_histories(
    df: DataFrame, timeline: OrderedWindow, gap: int, rule: SplitRule = three_way
) -> DataFrame:
    """Assign splits like :func:`split_daily_samples`, but for series of any length.

    Setting ``gap`` to the label horizon prevents label leakage from a later split.
    """
    indexed_df = with_positions(df, timeline).withColumnRenamed(
        "position", "sample_idx"
    )
    return indexed_df.withColumn(
        "split_name", split_name(col("sample_idx"), rule(col("length")), gap)
    ).drop("length")


def compute_cutoff_dates(df: DataFrame) -> DataFrame:
    """Return each series' row count (``rows``) and the end dates of its training and validation sets.

    Pre-aggregating to daily counts bounds the table by the number of days, so the cutoffs are exact
    to the day and need no approximate quantiles.
    """

    def get_cutoff_date(fraction: float) -> Column:
        return F.min(
            when(
                col("_so_far") >= floor_fraction(col("_all"), fraction), col("obs_date")
            )
        )

    return (
        df.groupBy("series_id", "obs_date")
        .count()
        .withColumns(
            {
                "_so_far": F.sum("count").over(SERIES_DAILY_WINDOW.past),
                "_all": F.sum("count").over(SERIES_DAILY_WINDOW.whole),
            }
        )
        .groupBy("series_id")
        .agg(
            F.sum("count").alias("rows"),
            get_cutoff_date(TRAIN_END_FRACTION).alias("train_end"),
            get_cutoff_date(VALIDATION_END_FRACTION).alias("validation_end"),
        )
    )
