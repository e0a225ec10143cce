"""Parse numbers and keys from strings. Invalid input returns null, regardless of ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, rint, when

# Spark's casts also accept "NaN", "7d", hexadecimal and tabs, so validate with a regex first.
NUMBER_CHARACTERS = r"\A[0-9.eE +-]++\z"
PLAIN_NUMBER = r"\A[0-9]{1,18}+(?:\.0)?+\z"
INTEGER = r"\A *[+-]?[0-9]++ *\z"
NUMERIC_ID = r"\A[0-9]{1,18}\z"

_LONG_LIMIT = 2.0**63


def to_number(text: Column) -> Column:
    """Parse a finite double, allowing a sign, fraction, exponent and surrounding spaces."""
    value = text.try_cast("double")
    return when(text.rlike(NUMBER_CHARACTERS) & (F.abs(value) < float("inf")), value)


def is_number(text: Column) -> Column:
    """Check whether :func:`to_number` can parse a non-null string. Common formats skip the cast."""
    return text.rlike(PLAIN_NUMBER) | to_number(text).isNotNull()


def parse_numeric_id(text: Column) -> Column:
    """Parse an id consisting solely of 1 to 18 digits as a bigint."""
    return when(text.rlike(NUMERIC_ID), text.try_cast("long"))


def truncate_to_bigint(number: Column) -> Column:
    """Truncate a double toward zero to a bigint. Return null on NaN or 64-bit overflow."""
    return when(
        (number >= -_LONG_LIMIT) & (number < _LONG_LIMIT), number.try_cast("long")
    )


def to_exact_bigint(number: Column) -> Column:
    """Convert a double to a bigint. Return null unless the conversion is lossless."""
    return when(number == rint(number), truncate_to_bigint(number))


def truncate_toward_zero(number: Column) -> Column:
    """Truncate a double toward zero. Values beyond 64 bits are already integral and unchanged."""
    return coalesce(truncate_to_bigint(number).cast("double"), number)
