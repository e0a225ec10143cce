"""Shortest round-trip decimal formatting for floating-point numbers.

Java 17's string representation round-trips, but sometimes has more digits than necessary.
If a shorter decimal also round-trips, so does Java's output rounded down or up to that length.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    flatten,
    get,
    greatest,
    length,
    lit,
    overlay,
    repeat,
    replace,
    rpad,
    rtrim,
    split_part,
    substring_index,
    transform,
    when,
)
from pyspark.sql.types import DataType, FloatType

_POWERS_OF_TEN = [10**power for power in reversed(range(19))]


def format_shortest_decimal(value: Column, kind: DataType) -> Column:
    """Format a float or double with no exponent and at least one fractional digit."""
    text = value.cast("string")
    # Distinct decimals of up to 6 digits map to distinct floats; for doubles the limit is 15.
    safe_digits = 6 if isinstance(kind, FloatType) else 15
    is_shortest = (length(text) <= safe_digits + 1) & ~text.contains(
        "E"
    ) | text.endswith("ity")
    double_text = F.abs(value).cast("double").cast("string")
    shortened = _let(double_text, lambda s: _shorten_digits(s, F.abs(value), kind))
    sign = when(value < 0, "-").otherwise("")
    return when(is_shortest, text).otherwise(concat(sign, shortened))


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often it is referenced."""
    return transform(array(value), func)[0]


def _shorten_digits(formatted: Column, magnitude: Column, kind: DataType) -> Column:
    mantissa = substring_index(formatted, "E", 1)
    digits = replace(mantissa, lit(".")).try_cast("long")
    exponent = coalesce(split_part(formatted, lit("E"), lit(2)).try_cast("int"), lit(0))
    power = exponent - length(substring_index(mantissa, ".", -1))

    def get_candidates(unit: Column) -> Column:
        """Return the two adjacent multiples of ``unit``, nearest first, with ties to even."""
        remainder = digits % unit
        low = digits - remainder
        high = digits - remainder + unit
        rounds_up = (remainder * 2 > unit) | (
            (remainder * 2 == unit) & (low % (unit * 2) > 0)
        )
        return when(rounds_up, array(high, low)).otherwise(array(low, high))

    def round_trips(candidate: Column) -> Column:
        return concat(candidate, lit("E"), power).try_cast(kind) == magnitude

    best = get(
        F.filter(flatten(transform(lit(_POWERS_OF_TEN), get_candidates)), round_trips),
        0,
    )
    return _let(
        best.cast("string"),
        lambda text: _insert_decimal_point(text, length(text) + power),
    )


def _insert_decimal_point(digits: Column, offset: Column) -> Column:
    """Insert a decimal point after ``offset`` digits, zero-padding if it is out of range."""
    digits = rtrim(digits, lit("0"))
    padded = rpad(digits, greatest(length(digits), offset + 1), "0")
    fraction = concat(lit("0."), repeat(lit("0"), -offset), digits)
    return when(offset <= 0, fraction).otherwise(
        overlay(padded, lit("."), offset + 1, 0)
    )
