"""Strict parsing of user input, and formatting that is independent of locale and time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    day,
    floor,
    format_string,
    lit,
    month,
    rpad,
    substring,
    trim,
    when,
)

from ratewright.functions.numeric import finite_or, is_finite

# A signed decimal number with an optional exponent. Possessive quantifiers keep matching linear
# in the input length, even for long pasted text.
_NUMBER_PATTERN = r"\A-?(?:[0-9]++(?:[.][0-9]++)?|[.][0-9]++)(?:[eE][-+]?[0-9]++)?\z"
# yyyy-MM-dd. The calendar has no year 0.
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_number(text: Column) -> Column:
    """Parse the entire string as a finite number in ASCII digits, returning null if invalid."""
    return when(text.rlike(_NUMBER_PATTERN), finite_or(text.try_cast("double")))


def parse_date(text: Column) -> Column:
    """Parse the entire string as a yyyy-MM-dd date, returning null if invalid."""
    return when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def is_blank(text: Column) -> Column:
    """Return true if ``text`` is null, empty or contains only spaces."""
    return coalesce(trim(text) == "", lit(True))


def format_decimal(value: Column, places: int) -> Column:
    """Format a number to 1 to 8 decimal places, rounding exact ties away from zero; null if not finite.

    Java rounds a double's shortest decimal representation, so 1400.145 rounds up even though the stored
    value is below the midpoint. To avoid this, the fractional part is split into high and low bits, each
    of which can be multiplied by a power of ten exactly.
    """
    magnitude, scale = F.abs(value), 10**places
    low_bits = magnitude % 2.0**-32
    scaled_high = (magnitude % 1 - low_bits) * scale
    scaled_low = low_bits * scale
    fraction_digits = floor(scaled_high) + (scaled_low >= 0.5 - scaled_high % 1).cast(
        "long"
    )
    integer_part = magnitude - magnitude % 1 + (fraction_digits == scale).cast("double")
    sign = when(value < 0, "-").otherwise("")
    return when(
        is_finite(value),
        format_string(
            f"%s%.0f.%0{places}d", sign, integer_part, fraction_digits % scale
        ),
    )


def format_month_day(date_col: Column) -> Column:
    """Format a date as a Korean month and day, such as ``11월 6일``."""
    return concat(
        month(date_col).cast("string"),
        lit("월 "),
        day(date_col).cast("string"),
        lit("일"),
    )


def format_iso_midnight(date_col: Column) -> Column:
    """Format a date as ``yyyy-MM-ddT00:00:00``."""
    return concat(date_col.cast("string"), lit("T00:00:00"))


def iso_microseconds(moment: Column) -> Column:
    """Format a ``timestamp_ntz`` as ``yyyy-MM-ddTHH:mm:ss.SSSSSS``.

    ``date_format`` would convert through the session time zone and shift times that fall in a DST gap.
    """
    text = moment.cast("string")
    fraction = rpad(substring(text, 21, 6), 6, "0")
    return concat(
        substring(text, 1, 10), lit("T"), substring(text, 12, 8), lit("."), fraction
    )


def timestamp_literal(moment: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal with the same wall-clock time as ``moment``."""
    return lit(moment.isoformat()).cast("timestamp_ntz")
