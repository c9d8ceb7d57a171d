"""Fill nulls in time series. Distances are measured in rows, not days."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import Literal

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    explode,
    expr,
    first,
    isnotnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    row_number,
    sequence,
    struct,
    when,
)

from ratewright.operators.blocks import Blocks
from ratewright.operators.timeline import OrderedWindow


def forward_fill(
    rows: DataFrame, timeline: OrderedWindow, columns: Sequence[str]
) -> DataFrame:
    """Fill each null with the previous non-null value, if any."""
    window = timeline.past
    return rows.withColumns(
        {name: last(name, ignorenulls=True).over(window) for name in columns}
    )


def backward_fill(
    rows: DataFrame, timeline: OrderedWindow, columns: Sequence[str]
) -> DataFrame:
    """Fill each null with the next non-null value, if any."""
    window = timeline.future
    return rows.withColumns(
        {name: last(name, ignorenulls=True).over(window) for name in columns}
    )


def step_fill(
    rows: DataFrame, timeline: OrderedWindow, columns: Sequence[str]
) -> DataFrame:
    """Forward-fill, and fill leading nulls with the key's first non-null value. Both windows share one sort."""
    past_window = timeline.past
    full_window = timeline.whole
    return rows.withColumns(
        {
            name: coalesce(
                last(name, ignorenulls=True).over(past_window),
                first(name, ignorenulls=True).over(full_window),
            )
            for name in columns
        }
    )


def interpolate(
    rows: DataFrame,
    timeline: OrderedWindow,
    columns: Sequence[str],
    leading: Literal["keep", "fill", "drop"] = "keep",
) -> DataFrame:
    """Linearly interpolate nulls between their nearest non-null neighbours. Trailing nulls are forward-filled.

    ``leading`` controls whether to keep leading nulls, backward-fill them, or drop their rows.
    The backward pass runs first, so downstream windows can reuse the forward sort order.
    """

    def find_nearest_non_null(side: str, frame: WindowSpec) -> dict[str, Column]:
        sources = (source for name in columns for source in (name, f"_row_{name}"))
        return {
            f"_{side}_{source}": expr(f"last({source}, true)").over(frame)
            for source in sources
        }

    def fill_column(name: str) -> Column:
        before = f"_before_{name}"
        after = f"_after_{name}"
        interpolation_sql = _linear_interpolation_sql(
            before, f"_before__row_{name}", after, f"_after__row_{name}"
        )
        return expr(
            f"coalesce({name}, {interpolation_sql}, {before}, {after if leading == 'fill' else 'NULL'})"
        )

    with_neighbours = (
        rows.withColumn("_row", row_number().over(timeline.backward).cast("double"))
        .withColumns(
            {
                f"_row_{name}": expr(f"if({name} IS NULL, NULL, _row)")
                for name in columns
            }
        )
        .withColumns(find_nearest_non_null("after", timeline.future))
        .withColumns(find_nearest_non_null("before", timeline.past))
    )
    if leading == "drop":
        with_neighbours = drop_incomplete(
            with_neighbours, [f"_before_{name}" for name in columns]
        )
    return with_neighbours.withColumns(
        {name: fill_column(name) for name in columns}
    ).select(*rows.columns)


def drop_incomplete(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``columns``.

    ``dropna`` would build one predicate over all of them, from which Catalyst infers a constraint for
    every subset of the computed columns. One predicate per column keeps planning time linear.
    """
    return rows.filter(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def forward_fill_in_blocks(
    rows: DataFrame, timeline: OrderedWindow, column: str
) -> DataFrame:
    """Deduplicate rows and apply :func:`forward_fill`, splitting skewed keys into blocks."""
    blocks = Blocks.cut(rows, timeline)
    sort_key_if_not_null = when(isnotnull(column), struct(*timeline.order))
    summaries = blocks.summarise(
        blocks.rows, max_by(column, sort_key_if_not_null).alias("_last")
    ).select(
        *blocks.within.keys,
        last("_last", ignorenulls=True).over(blocks.across.earlier).alias("_carried"),
    )
    return (
        blocks.attach(forward_fill(blocks.rows, blocks.within, [column]), summaries)
        .withColumn(column, coalesce(column, "_carried"))
        .select(*rows.columns)
    )


def with_gap_fills(rows: DataFrame, timeline: OrderedWindow, column: str) -> DataFrame:
    """Add ``forward_filled``, ``backward_filled`` and ``interpolated``, splitting skewed keys into blocks.

    Consecutive nulls may span any number of blocks. Duplicate rows are dropped.
    """
    blocks = Blocks.cut(rows, timeline)
    indexed = blocks.rows.withColumn("_row", blocks.within.position().cast("double"))
    row_index = col("_row")
    offset = col("_offset")
    known_point = when(
        isnotnull(column), struct(row_index.alias("row"), col(column).alias("value"))
    )

    def shift_point(point: Column, distance: Column) -> Column:
        return point.withField("row", point["row"] + distance)

    def find_nearest_across_blocks(endpoint_column: str, frame: WindowSpec) -> Column:
        """Return the nearest non-null point in other blocks, with its row index relative to this block's start."""
        return shift_point(
            last(shift_point(col(endpoint_column), offset), ignorenulls=True).over(
                frame
            ),
            -offset,
        )

    summaries = blocks.summarise(
        indexed, F.min(known_point).alias("_first"), F.max(known_point).alias("_last")
    ).select(
        *blocks.within.keys,
        find_nearest_across_blocks("_last", blocks.across.earlier).alias("_far_before"),
        find_nearest_across_blocks("_first", blocks.across.later).alias("_far_after"),
    )
    nearest_point = last(known_point, ignorenulls=True)
    interpolated = expr(
        _linear_interpolation_sql(
            "_before.value", "_before.row", "_after.value", "_after.row"
        )
    )
    return (
        indexed.withColumn("_before", nearest_point.over(blocks.within.past))
        .withColumn("_after", nearest_point.over(blocks.within.future))
        .transform(blocks.attach, summaries)
        .withColumns(
            {side: coalesce(side, f"_far{side}") for side in ("_before", "_after")}
        )
        .select(
            *rows.columns,
            col("_before.value").alias("forward_filled"),
            col("_after.value").alias("backward_filled"),
            coalesce(column, interpolated, "_before.value").alias("interpolated"),
        )
    )


def expand_to_calendar(
    rows: DataFrame,
    timeline: OrderedWindow,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Upsample to daily frequency by repeating each row until the next row for its key.

    If given, ``start`` extends the first row backward and ``end`` extends the last row forward. All
    input dates must fall within that range.
    """
    (date_column,) = timeline.order
    row_date = col(date_column)
    is_first = lag(row_date).over(timeline.forward).isNull()
    next_date = lead(row_date).over(timeline.forward)
    bounds = {
        "_from": when(is_first, lit(start)).otherwise(row_date) if start else row_date,
        "_until": coalesce(date_sub(next_date, 1), lit(end) if end else row_date),
    }
    return (
        rows.withColumns(bounds)
        .withColumn(date_column, explode(sequence(*bounds)))
        .drop(*bounds)
    )


def _linear_interpolation_sql(
    before: str, before_row: str, after: str, after_row: str
) -> str:
    """Return SQL that linearly interpolates the value at ``_row`` between two points.

    Row numbers are doubles here. Integer overflow checks would make the generated code for a
    full panel too large for the JVM to compile, and three times slower.
    """
    return f"{before} + try_divide(({after} - {before}) * (_row - {before_row}), {after_row} - {before_row})"
