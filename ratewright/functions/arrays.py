"""Column expressions for the array fields of run documents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_position,
    coalesce,
    forall,
    greatest,
    lit,
    size,
    struct,
    try_divide,
    when,
)

from ratewright.functions.numeric import is_finite


def tail(values: Column, length: int) -> Column:
    """Return the last ``length`` elements, or the whole array if shorter. Null becomes an empty array."""
    start = greatest(size(values) - (length - 1), lit(1))
    return coalesce(F.slice(values, start, length), array())


def rate_outlook(rates: Column) -> Column:
    """Summarise an array of rates as a struct of ``min_rate``, ``max_rate``, ``avg_rate`` and ``day_number``.

    ``day_number`` is the 1-based position of the first minimum. The struct is null if the array is
    empty or contains a non-finite value, because it cannot be used to generate advice.
    """
    min_rate = array_min(rates)
    total = aggregate(rates, lit(0.0), lambda acc, rate: acc + rate)
    outlook = struct(
        min_rate.alias("min_rate"),
        array_max(rates).alias("max_rate"),
        try_divide(total, size(rates)).alias("avg_rate"),
        array_position(rates, min_rate).cast("int").alias("day_number"),
    )
    return when((size(rates) > 0) & forall(rates, is_finite), outlook)
