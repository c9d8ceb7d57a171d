"""Arithmetic on prices and returns. Undefined operations return null instead of raising an error."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    exp,
    least,
    lit,
    log,
    try_divide,
    when,
    width_bucket,
)


def is_finite(value: Column) -> Column:
    """Return false for NaN and +/-infinity, and null for null. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < math.inf


def finite_or(value: Column, fallback: float | None = None) -> Column:
    """Return ``value`` if it is finite, otherwise ``fallback``."""
    return when(is_finite(value), value).otherwise(fallback)


def floor_fraction(count: Column, fraction: float) -> Column:
    """Compute ``floor(fraction * count)`` in integer arithmetic, so float error cannot shift a split boundary."""
    ratio = Fraction(str(fraction))
    return integer_divide(count.cast("long") * ratio.numerator, ratio.denominator)


def integer_divide(dividend: Column, divisor: int) -> Column:
    """Perform integer division, truncating towards zero."""
    return call_function("div", dividend, lit(divisor))


def pct_change(value: Column, previous: Column) -> Column:
    """Return the fractional change from ``previous``, or null if ``previous`` is null or zero."""
    return try_divide(value, previous) - 1


def volatility(change: Column) -> Column:
    """Convert a fractional change to an absolute percentage, or 0 if the change is undefined."""
    return finite_or(F.abs(change) * 100, 0.0)


def log_return(price: Column, base_price: Column) -> Column:
    """Return ``ln(price / base_price)`` if both prices are positive, otherwise null."""
    return when((price > 0) & (base_price > 0), log(try_divide(price, base_price)))


def price_from_log_return(base_price: Column, log_change: Column) -> Column:
    """Apply a log return to ``base_price`` to get the resulting price."""
    return base_price * exp(log_change)


def scaling_range(low: Column, high: Column, tolerance: float = 0.0) -> Column:
    """Return the min-max scaling divisor. A range of ``tolerance`` or less becomes 1, so constants scale to 0."""
    value_range = high - low
    return when(value_range <= tolerance, 1.0).otherwise(value_range)


def min_max_scale(
    value: Column, low: Column, high: Column, tolerance: float = 0.0
) -> Column:
    """Map ``low`` to 0 and ``high`` to 1. Out-of-range values are not clipped."""
    return (value - low) / scaling_range(low, high, tolerance)


def normal_density(value: Column, mean: Column, stddev: Column) -> Column:
    """Return the normal probability density at ``value``, or null if ``stddev`` is zero."""
    z_score = try_divide(value - mean, stddev)
    return try_divide(exp(-z_score * z_score / 2), stddev * math.sqrt(2 * math.pi))


@dataclass(frozen=True)
class EqualWidthBins:
    """``count`` bins from ``low`` to ``high``. Each includes its lower edge; the last also includes its upper edge."""

    low: Column
    high: Column
    count: int

    def edge(self, bin_number: Column) -> Column:
        """Return the upper edge of a bin, which is also the lower edge of the next."""
        inner_edge = self.low + bin_number * (self.high - self.low) / self.count
        return when(bin_number == self.count, self.high).otherwise(inner_edge)

    def number_of(self, value: Column) -> Column:
        """Return the 1-based bin number of an in-range value."""
        bucket = width_bucket(value, self.low, self.high, self.count).cast("int")
        # Floating-point error can make width_bucket off by one near a bin edge.
        corrected = when(value < self.edge(bucket - 1), bucket - 1).when(
            value >= self.edge(bucket), bucket + 1
        )
        return least(corrected.otherwise(bucket), lit(self.count))
