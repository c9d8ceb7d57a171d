"""Exact window computations over skewed keys.

The number of intraday quotes or requests per key is unbounded, so a plain window could send a large
share of a table to one task. This module splits a skewed key's rows into consecutive blocks, each its
own window partition. A block receives the context it needs from its neighbours: either their last
rows or a one-row summary of each. Split points use the full sort key, so even a single day or
timestamp can be split. Other keys are left unsplit, and if no key is skewed, Catalyst prunes the
plan to one plain window.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    dense_rank,
    from_json,
    get,
    isnull,
    lit,
    row_number,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from ratewright.operators.timeline import OrderedWindow
from ratewright.session import (
    repartition_by_keys,
    get_shuffle_partitions,
    estimate_num_partitions,
)

# Keys with at most this many rows are never split. The Spark setting overrides the default per session.
MAX_UNSPLIT_ROWS_SETTING = "spark.ratewright.uncutHistoryRows"
MAX_UNSPLIT_ROWS = 50_000
# Upper bound on the target block size, regardless of table size.
MAX_BLOCK_ROWS = 4_000_000
# Split points are embedded in the plan and block summaries are broadcast. This limit covers four trillion rows.
MAX_SPLIT_POINTS = 1_000_000
# Minimum number of sampled rows per block needed for evenly sized blocks.
_SAMPLES_PER_BLOCK = 64
_MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

BLOCK_COLUMN = "_block"


@dataclass(frozen=True)
class Blocks:
    """Deduplicated rows with a block ID in ``BLOCK_COLUMN``, which is null for unsplit keys."""

    rows: DataFrame
    timeline: OrderedWindow

    @classmethod
    def cut(cls, rows: DataFrame, timeline: OrderedWindow, shortest: int = 1) -> Blocks:
        """Split skewed keys into blocks, then repartition by block and deduplicate in a single shuffle."""
        num_partitions, block_size = _plan_partition_sizes(rows, timeline)
        boundaries = _find_block_boundaries(rows, timeline, block_size, shortest)
        if boundaries is None:
            return cls(
                _repartition_and_deduplicate(rows, timeline, num_partitions).withColumn(
                    BLOCK_COLUMN, lit(None).cast("int")
                ),
                timeline,
            )
        return cls(
            _repartition_and_deduplicate(
                rows.withColumn(BLOCK_COLUMN, boundaries.block),
                _block_timeline(timeline),
                num_partitions,
            ),
            timeline,
        )

    @property
    def within(self) -> OrderedWindow:
        """The window over the rows of one block."""
        return _block_timeline(self.timeline)

    @property
    def across(self) -> OrderedWindow:
        """The window over one key's block summaries, ordered by block ID."""
        return OrderedWindow(self.timeline.keys, (BLOCK_COLUMN,))

    def summarise(self, rows: DataFrame, *aggregates: Column) -> DataFrame:
        """Return one row per block of a split key, with ``aggregates``, ``_size`` and its first row's ``_offset``."""
        return (
            rows.filter(col(BLOCK_COLUMN).isNotNull())
            .groupBy(*self.within.keys)
            .agg(F.count("*").alias("_size"), *aggregates)
            .withColumn("_offset", F.sum("_size").over(self.across.past) - col("_size"))
        )

    def attach(self, rows: DataFrame, summaries: DataFrame) -> DataFrame:
        """Join rows to their block summaries. Broadcasting is safe, as each split point adds at most two blocks."""
        return rows.join(broadcast(summaries), list(self.within.keys), "left")


def over_trailing_rows(
    rows: DataFrame,
    timeline: OrderedWindow,
    lookback: int,
    operator: Callable[[DataFrame, OrderedWindow], DataFrame],
) -> DataFrame:
    """Deduplicate rows and apply a window ``operator`` that reads at most ``lookback`` preceding rows.

    Each block is padded with the last rows of the previous block, which are dropped from the result.
    These overlap rows are selected before they are shuffled, by a scan that can skip files with no
    split keys, so the full table is shuffled only once.
    """
    num_partitions, block_size = _plan_partition_sizes(rows, timeline)
    boundaries = _find_block_boundaries(rows, timeline, block_size, lookback)
    if boundaries is None:
        return operator(
            _repartition_and_deduplicate(rows, timeline, num_partitions), timeline
        )
    with_block_ids = rows.withColumn(BLOCK_COLUMN, boundaries.block)
    block_window = _block_timeline(timeline)
    overlap = (
        with_block_ids.filter(boundaries.key_filter & col(BLOCK_COLUMN).isNotNull())
        .withColumn("_from_end", dense_rank().over(block_window.backward))
        .filter(col("_from_end") <= lookback)
        .withColumn(BLOCK_COLUMN, col(BLOCK_COLUMN) + 1)
    )
    padded = _repartition_and_deduplicate(
        with_block_ids.unionByName(overlap, allowMissingColumns=True),
        block_window,
        num_partitions,
    )
    return (
        operator(padded, block_window)
        .filter(col("_from_end").isNull())
        .drop(BLOCK_COLUMN, "_from_end")
    )


def with_positions(rows: DataFrame, timeline: OrderedWindow) -> DataFrame:
    """Deduplicate rows, then add each row's 0-based ``position`` in its key and the key's row count as ``length``."""
    blocks = Blocks.cut(rows, timeline)
    summaries = blocks.summarise(blocks.rows).withColumn(
        "_length", F.sum("_size").over(blocks.across.whole)
    )
    return blocks.attach(blocks.rows, summaries).select(
        *rows.columns,
        (blocks.within.position() + coalesce("_offset", lit(0))).alias("position"),
        coalesce("_length", blocks.within.length()).alias("length"),
    )


def _block_timeline(timeline: OrderedWindow) -> OrderedWindow:
    return OrderedWindow((*timeline.keys, BLOCK_COLUMN), timeline.order)


def _repartition_and_deduplicate(
    rows: DataFrame, timeline: OrderedWindow, num_partitions: int | None
) -> DataFrame:
    return repartition_by_keys(rows, timeline.keys, num_partitions).distinct()


class _BlockBoundaries(NamedTuple):
    # Block ID: the number of split points that sort before a row, or null if its key is not split.
    block: Column
    # A predicate on raw key values that can be pushed down to the scan and matches every split key.
    key_filter: Column


def _find_block_boundaries(
    rows: DataFrame, timeline: OrderedWindow, block_size: float | None, shortest: int
) -> _BlockBoundaries | None:
    """Return the block boundaries for skewed keys, or None if there are none.

    Every block except a key's last has at least ``shortest`` distinct rows. The split points are
    embedded in the plan as a literal, so block assignment is deterministic across task retries.
    """
    if block_size is None:
        return None
    split_points = _sample_split_points(rows, timeline, block_size, shortest)
    sort_key = struct(*split_points.columns)
    key_hash = xxhash64(*timeline.keys)
    num_points, split_key_hashes, points_json, *key_values = split_points.agg(
        F.count("*"),
        collect_set(key_hash),
        to_json(sort_array(collect_list(sort_key)), _MICROSECOND_TIMESTAMP_OPTIONS),
        *map(collect_set, timeline.keys),
    ).first()
    if not num_points:
        return None
    sorted_points = from_json(
        lit(points_json), ArrayType(split_points.schema), _MICROSECOND_TIMESTAMP_OPTIONS
    )
    key_filters = (
        col(key).isin(values) | isnull(key)
        for key, values in zip(timeline.keys, key_values)
    )
    return _BlockBoundaries(
        when(
            key_hash.isin(split_key_hashes),
            _count_below(sorted_points, num_points, sort_key),
        ),
        reduce(and_, key_filters),
    )


def _plan_partition_sizes(
    rows: DataFrame, timeline: OrderedWindow
) -> tuple[int | None, float | None]:
    """Return the partition count and the target rows per block (None if no key would cause a straggler task)."""
    spark = rows.sparkSession
    total_rows, max_key_rows = (
        rows.groupBy(*timeline.keys).count().agg(F.sum("count"), F.max("count")).first()
    )
    if not total_rows:
        return None, None
    num_partitions = estimate_num_partitions(rows, total_rows)
    half_partition_rows = (
        total_rows / (num_partitions or get_shuffle_partitions(spark)) / 2
    )
    max_unsplit_rows = max(
        int(spark.conf.get(MAX_UNSPLIT_ROWS_SETTING, str(MAX_UNSPLIT_ROWS))),
        4 * math.ceil(total_rows / MAX_SPLIT_POINTS),
    )
    skew_threshold = min(max(half_partition_rows, max_unsplit_rows), 4 * MAX_BLOCK_ROWS)
    if max_key_rows <= skew_threshold:
        return num_partitions, None
    # Keep blocks well below the threshold, because several may hash to the same partition.
    block_size = skew_threshold / 4
    if total_rows / block_size > MAX_SPLIT_POINTS:
        raise ValueError(
            f"{total_rows} rows would need more than {MAX_SPLIT_POINTS} blocks; process fewer series at a time"
        )
    return num_partitions, block_size


def _sample_split_points(
    rows: DataFrame, timeline: OrderedWindow, block_size: float, shortest: int
) -> DataFrame:
    """Sample the sort keys at which blocks end.

    Sampling affects only the block boundaries, never the results. Taking every stride-th
    distinct sampled row guarantees that split points are at least that many rows apart.
    """
    stride = max(shortest, _SAMPLES_PER_BLOCK)
    sort_keys = rows.select(*timeline.keys, *timeline.order)
    return (
        sort_keys.sample(min(1.0, stride / block_size), seed=0)
        .distinct()
        .withColumn("_rank", row_number().over(timeline.forward))
        .filter(col("_rank") % stride == 0)
        .drop("_rank")
    )


def _count_below(sorted_array: Column, size: int, value: Column) -> Column:
    """Count the elements less than ``value`` in a sorted array of length ``size``, using binary search.

    ``value`` is passed through the accumulator rather than captured by the lambda. Catalyst can mistake a captured
    column for a lambda variable if it is among the first created in a session, and then fails to plan a union.
    """
    steps = lit([1 << bit for bit in reversed(range(size.bit_length()))])

    def make_state(count: Column, target: Column) -> Column:
        return struct(count.alias("passed"), target.alias("sought"))

    def advance(acc: Column, step: Column) -> Column:
        count, target = acc["passed"], acc["sought"]
        return when(
            get(sorted_array, count + step - 1) < target,
            make_state(count + step, target),
        ).otherwise(acc)

    return aggregate(
        steps, make_state(lit(0), value), advance, lambda acc: acc["passed"]
    )
