"""Bin-pack document pieces into training sequences: pair the large pieces, then best-fit the small ones.

Pieces of equal length are interchangeable, so the packing plan for the whole corpus is computed from
the length histogram, which has at most ``capacity`` rows. Spark then indexes the pieces of each length
and joins them to the plan on that index. No capacity is wasted at partition boundaries.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    collect_list,
    flatten,
    lit,
    pmod,
    row_number,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from ratewright.llm.frames import unique_column_name
from ratewright.session import checkpoint


class Placement(NamedTuple):
    """Assigns equal-length ``pieces``, starting at ``first_piece``, to consecutive sequences, ``per_sequence`` each."""

    length: int
    first_piece: int
    pieces: int
    first_sequence: int
    per_sequence: int
    offset: int


def pack_pieces(
    pieces: DataFrame, *, capacity: int = 2048, rows_per_task: int = 200_000
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have ``doc_id``, ``piece`` and ``length``.

    Sequences are numbered from 0 and filled contiguously from offset 0. Pieces of equal length are
    ordered deterministically by their ids, and duplicate rows are placed separately. Rows whose length
    is null or outside 1 to ``capacity`` cannot be packed and get nulls. Other columns are preserved
    unless they share a name with an output column. Frequent lengths are salted into buckets of about
    0.1% of all pieces, with the target size capped at ``rows_per_task``.
    """
    pieces = checkpoint(pieces)
    is_packable = col("length").between(1, capacity)
    length_counts = dict(pieces.filter(is_packable).groupBy("length").count().collect())
    plan = pa.Table.from_pylist(
        [placement._asdict() for placement in plan_packing(length_counts, capacity)],
        pa.schema((name, pa.int64()) for name in Placement._fields),
    )
    salt_col, index_col, placement_col = (
        unique_column_name(pieces, name) for name in ("salt", "number", "place")
    )
    placements = pieces.sparkSession.createDataFrame(plan).select(
        struct("*").alias(placement_col)
    )

    rows_per_bucket = min(sum(length_counts.values()) // 1000 + 1, rows_per_task)
    bucket_counts_csv = ",".join(
        str(length_counts.get(length, 0) // rows_per_bucket + 1)
        for length in range(capacity + 1)
    )
    n_buckets = when(
        is_packable,
        split(lit(bucket_counts_csv), ",").cast("array<long>")[col("length")],
    ).otherwise(1 << 30)
    salted = pieces.withColumn(salt_col, pmod(xxhash64("doc_id", "piece"), n_buckets))
    bucket_sizes = salted.filter(is_packable).groupBy("length", salt_col).count()
    bucket_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy(salt_col)
    ) - col("count")
    index_in_bucket = (
        row_number().over(
            Window.partitionBy("length", salt_col).orderBy("doc_id", "piece")
        )
        - 1
    )
    indexed = salted.join(
        bucket_sizes.select("length", salt_col, bucket_offset.alias(index_col)),
        ["length", salt_col],
        "left",
    )
    indexed = indexed.withColumn(index_col, col(index_col) + index_in_bucket)

    target = col(placement_col)
    relative_index = col(index_col) - target["first_piece"]
    join_condition = (
        (col("length") == target["length"])
        & (relative_index >= 0)
        & (relative_index < target["pieces"])
    )
    position_columns = {
        "sequence_id": target["first_sequence"]
        + call_function("div", relative_index, target["per_sequence"]),
        "offset": target["offset"]
        + relative_index % target["per_sequence"] * target["length"],
    }
    joined = indexed.join(broadcast(placements), join_condition, "left").select(
        pieces["*"], index_col, placement_col
    )
    return joined.withColumns(position_columns).drop(index_col, placement_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its ``ids`` and the ``doc_ids`` and ``offsets`` needed for attention masks."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    sequences = (
        packed.filter(col("sequence_id").isNotNull()).groupBy("sequence_id").agg(pieces)
    )
    return sequences.select(
        "sequence_id",
        flatten("pieces.ids").alias("ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def plan_packing(length_counts: Mapping[int, int], capacity: int) -> list[Placement]:
    """Build a packing plan from a histogram of piece lengths. The plan's size is bounded by ``capacity`` alone.

    A sequence holds at most two pieces longer than a third of the capacity. In descending length
    order, each of these is paired with the longest such piece that still fits. The smaller pieces are
    then packed using best-fit decreasing.
    """
    plan = _PackingPlan(length_counts, capacity)
    large_lengths = sorted(length for length in plan.waiting if 3 * length > capacity)
    while large_lengths:
        longest = large_lengths[-1]
        candidates = large_lengths if plan.waiting[longest] > 1 else large_lengths[:-1]
        best_match = candidates[: bisect_right(candidates, capacity - longest)][-1:]
        plan.open_with([longest, *best_match])
        large_lengths = [length for length in large_lengths if plan.waiting[length]]
    for length in sorted(plan.waiting, reverse=True):
        while plan.waiting[length]:
            plan.fill_tightest(length)
    return plan.placements


class _PackingPlan:
    """Bin-packing state. Sequences with the same layout are tracked together as a range of ids."""

    def __init__(self, length_counts: Mapping[int, int], capacity: int) -> None:
        self.waiting = +Counter(length_counts)
        self.placements: list[Placement] = []
        self._counts = length_counts
        self._capacity = capacity
        self._opened = 0
        self._by_gap: dict[int, list[range]] = defaultdict(list)
        self._gaps: list[int] = []

    def open_with(self, lengths: list[int]) -> None:
        """Open as many sequences containing ``lengths`` as the unplaced pieces allow."""
        sequence_ids = self._open(
            min(self.waiting[length] // lengths.count(length) for length in lengths)
        )
        free_space = self._capacity
        for length in lengths:
            free_space = self._place(length, sequence_ids, 1, free_space)
        self._shelve(sequence_ids, free_space)

    def fill_tightest(self, length: int) -> None:
        """Place pieces by best fit. A sequence stays the best fit until it runs out of room, so fill each in turn."""
        best_fit_index = bisect_left(self._gaps, length)
        if best_fit_index < len(self._gaps):
            free_space = self._gaps.pop(best_fit_index)
            sequence_ids = self._by_gap[free_space].pop()
        else:
            free_space = self._capacity
            sequence_ids = self._open(
                max(self.waiting[length] // (free_space // length), 1)
            )
        per_sequence = min(free_space // length, self.waiting[length])
        n_sequences = self.waiting[length] // per_sequence
        self._shelve(sequence_ids[n_sequences:], free_space)
        self._shelve(
            sequence_ids[:n_sequences],
            self._place(length, sequence_ids[:n_sequences], per_sequence, free_space),
        )

    def _open(self, count: int) -> range:
        self._opened += count
        return range(self._opened - count, self._opened)

    def _place(
        self, length: int, sequence_ids: range, per_sequence: int, free_space: int
    ) -> int:
        first_piece = self._counts[length] - self.waiting[length]
        n_pieces = per_sequence * len(sequence_ids)
        self.placements.append(
            Placement(
                length,
                first_piece,
                n_pieces,
                sequence_ids.start,
                per_sequence,
                self._capacity - free_space,
            )
        )
        self.waiting[length] -= n_pieces
        return free_space - per_sequence * length

    def _shelve(self, sequence_ids: range, free_space: int) -> None:
        if sequence_ids and free_space:
            self._by_gap[free_space].append(sequence_ids)
            insort(self._gaps, free_space)
