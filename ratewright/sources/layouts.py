"""Partition layouts for stored tables, and the distribution of rows across write tasks."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, pmod, unix_date, xxhash64, year

from ratewright.session import get_shuffle_partitions

# Initial maximum number of write tasks per partition. Adaptive query execution adds more based on size.
_WRITERS_PER_PARTITION = 8


class PartitionLayout(ABC):
    """A partition column derived from the ``source`` column. Rows with the same key must share a partition."""

    source: str

    @property
    @abstractmethod
    def column(self) -> str:
        """The name of the partition column."""

    @abstractmethod
    def value(self) -> Column:
        """Return the expression that computes a row's partition value."""

    def distribute(self, df: DataFrame, spread_by: str) -> DataFrame:
        """Salt and rebalance rows so that write tasks are evenly sized and span few partitions, even under skew."""
        salt = pmod(xxhash64(spread_by), lit(_WRITERS_PER_PARTITION))
        salted_df = df.withColumns({"_partition": self.value(), "_writer": salt})
        return salted_df.hint("rebalance", "_partition", "_writer").drop(
            "_partition", "_writer"
        )


@dataclass(frozen=True)
class YearLayout(PartitionLayout):
    """Partitions by year, for tables updated by date, so that an update rewrites only recent rows."""

    source: str = "obs_date"

    @property
    def column(self) -> str:
        return "obs_year"

    def value(self) -> Column:
        return year(self.source)


@dataclass(frozen=True)
class RangePartitionedYearLayout(YearLayout):
    """A :class:`YearLayout` that skips the shuffle, for input that is already range-partitioned by date."""

    def distribute(self, df: DataFrame, spread_by: str) -> DataFrame:
        return df


@dataclass(frozen=True)
class WeekLayout(PartitionLayout):
    """Partitions log tables by the week of the ``source`` timestamp, counted from the Unix epoch."""

    source: str

    @property
    def column(self) -> str:
        return "week_no"

    def value(self) -> Column:
        return floor(unix_date(col(self.source).cast("date")) / 7).cast("int")


@dataclass(frozen=True)
class BucketLayout(PartitionLayout):
    """Hash-partitions tables that are updated by ``source`` and have no high-volume ``source`` values.

    The partition column name includes the bucket ``count``. Set ``is_gathered`` if rows are already computed
    per ``source`` value in tasks of bounded size. Those tasks then write them without another shuffle.
    """

    source: str
    count: int
    is_gathered: bool = field(default=False, compare=False)

    @property
    def column(self) -> str:
        return f"bucket_of_{self.count}"

    def value(self) -> Column:
        return pmod(F.hash(self.source), lit(self.count))

    def distribute(self, df: DataFrame, spread_by: str) -> DataFrame:
        """Distribute rows for writing, reusing a shuffle by ``source`` where possible.

        Buckets use the same hash function as shuffles. If the bucket count divides the shuffle partition
        count, each shuffle partition maps to one bucket, so rows computed per key need no second shuffle.
        """
        if self.is_gathered:
            return df
        if get_shuffle_partitions(df.sparkSession) % self.count == 0:
            return df.repartition(self.source)
        return super().distribute(df, spread_by)
