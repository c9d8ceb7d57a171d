"""Window specifications for partitioning and ordering time series."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import count, desc, row_number


@dataclass(frozen=True)
class OrderedWindow:
    """Window specs partitioned by ``keys`` and sorted by ``order``, which must be unique within a partition.

    Frames are row-based, not date-based. Each window partition runs in a single task, which suits daily
    tables, where the number of days bounds its size. Otherwise, use :mod:`ratewright.operators.blocks`.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]

    @property
    def forward(self) -> WindowSpec:
        """The window in ascending order (oldest first)."""
        return Window.partitionBy(*self.keys).orderBy(*self.order)

    @property
    def backward(self) -> WindowSpec:
        """The window in descending order (newest first)."""
        return Window.partitionBy(*self.keys).orderBy(*map(desc, self.order))

    @property
    def past(self) -> WindowSpec:
        """The frame covering the current row and all earlier rows."""
        return self.forward.rowsBetween(Window.unboundedPreceding, 0)

    @property
    def future(self) -> WindowSpec:
        """The frame covering the current row and all later rows, newest first.

        The order is reversed because Spark evaluates a growing frame in linear time but a shrinking one in quadratic time.
        """
        return self.backward.rowsBetween(Window.unboundedPreceding, 0)

    @property
    def earlier(self) -> WindowSpec:
        """The frame covering all rows before the current row."""
        return self.forward.rowsBetween(Window.unboundedPreceding, -1)

    @property
    def later(self) -> WindowSpec:
        """The frame covering all rows after the current row, newest first."""
        return self.backward.rowsBetween(Window.unboundedPreceding, -1)

    @property
    def whole(self) -> WindowSpec:
        """The frame covering the entire partition, oldest first."""
        return self.forward.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )

    def trailing(self, num_rows: int) -> WindowSpec:
        """Return a sliding frame of the last ``num_rows`` rows, including the current row."""
        return self.forward.rowsBetween(1 - num_rows, 0)

    def position(self) -> Column:
        """Return the zero-based row index within the window partition."""
        return row_number().over(self.forward).cast("long") - 1

    def length(self) -> Column:
        """Return the number of rows in the window partition."""
        return count("*").over(self.whole)


SERIES_DAILY_WINDOW = OrderedWindow(("series_id",), ("obs_date",))
INSTRUMENT_DAILY_WINDOW = OrderedWindow(("series_id", "instrument"), ("obs_date",))
INSTRUMENT_QUOTE_WINDOW = OrderedWindow(
    ("series_id", "instrument"), ("obs_date", "fetched_at", "quote_id")
)
