"""Idempotent operators for deduplicating a batch and upserting it into stored rows."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lag,
    lit,
    max_by,
    struct,
    when,
)

from ratewright.functions.text import timestamp_literal
from ratewright.operators.blocks import over_trailing_rows
from ratewright.operators.timeline import OrderedWindow
from ratewright.schemas import AUDIT_COLUMNS, MEASURES, PANEL_KEY, TARGET

_STAGING_WINDOW = OrderedWindow(PANEL_KEY, ("staged_at", "batch_id"))


def keep_latest_by_key(
    df: DataFrame, key_cols: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate to the latest row per key, ordered by ``version_cols``. Null versions sort as oldest."""
    value_cols = [name for name in df.columns if name not in key_cols]
    latest_df = df.groupBy(*key_cols).agg(
        max_by(struct(*value_cols), struct(*version_cols)).alias("_newest")
    )
    return latest_df.select(*key_cols, "_newest.*").select(*df.columns)


def split_rejected(staged_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split staged rows into valid rows and deduplicated rejected rows, whose target is null."""
    return (
        staged_df.filter(isnotnull(TARGET)),
        staged_df.filter(isnull(TARGET)).distinct(),
    )


def compact_staged_rows(staged_df: DataFrame) -> DataFrame:
    """Compact staged rows into one write per panel key, equivalent to applying them in staging order.

    The result has the final ``measures``, ``written_at`` for the first write, and ``changed_at`` for
    the last write that differed from the previous one, if any.
    """

    def flag_changes(df: DataFrame, timeline: OrderedWindow) -> DataFrame:
        # Struct comparison treats two null fields as equal.
        measures = struct(*MEASURES)
        return df.withColumns(
            {
                "measures": measures,
                "_changed": measures != lag(measures).over(timeline.forward),
            }
        )

    return (
        over_trailing_rows(staged_df, _STAGING_WINDOW, 1, flag_changes)
        .groupBy(*PANEL_KEY)
        .agg(
            max_by("measures", struct(*_STAGING_WINDOW.order)).alias("measures"),
            F.min("staged_at").alias("written_at"),
            F.max(when(col("_changed"), col("staged_at"))).alias("changed_at"),
        )
    )


def to_timestamped_writes(df: DataFrame, written_at: datetime) -> DataFrame:
    """Convert rows with unique keys to the output schema of :func:`compact_staged_rows`, timestamped ``written_at``."""
    return df.select(
        *PANEL_KEY,
        struct(*MEASURES).alias("measures"),
        timestamp_literal(written_at).alias("written_at"),
        lit(None).cast("timestamp_ntz").alias("changed_at"),
    )


def apply_writes(stored: DataFrame, writes: DataFrame) -> DataFrame:
    """Upsert ``writes`` into ``stored``, overwriting all measures of existing keys, even with nulls.

    ``created_at`` is preserved, and ``updated_at`` changes only when a measure changes.
    """
    old_measures = col("_stored")
    new_measures = col("measures")
    written_at = col("written_at")
    first_changed_at = when(~new_measures.eqNullSafe(old_measures), written_at)
    return (
        stored.select(*PANEL_KEY, struct(*MEASURES).alias("_stored"), *AUDIT_COLUMNS)
        .join(writes, list(PANEL_KEY), "full")
        .select(
            *PANEL_KEY,
            coalesce(new_measures, old_measures).alias("measures"),
            coalesce("created_at", written_at).alias("created_at"),
            coalesce("changed_at", first_changed_at, "updated_at").alias("updated_at"),
        )
        .select(*PANEL_KEY, "measures.*", *AUDIT_COLUMNS)
    )
