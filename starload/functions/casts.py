"""Casts between typed values and strings, with one canonical format per type."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    lit,
    rpad,
    timestamp_add,
    to_json,
    try_parse_json,
    unhex,
    unix_micros,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    MapType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from starload.functions.floats import format_shortest_decimal
from starload.functions.numbers import INTEGER, to_number

_NESTED = (ArrayType, MapType, StructType)
_FLOATING = (FloatType, DoubleType)
BOOLEAN = r"(?i)\A *(?:true|false) *\z"


def cast_to_string(value: Column, kind: DataType) -> Column:
    """Format a value of type ``kind`` as a string, preserving nulls.

    Booleans are ``True`` or ``False``, timestamps look like ``2021-07-01 09:30:00.000000``
    (in UTC if timezone-aware), floats use the shortest round-trip representation, binary values
    are hexadecimal and nested values are JSON.
    """
    if isinstance(kind, BooleanType):
        return when(value, "True").when(~value, "False")
    if isinstance(kind, TimestampNTZType):
        return _format_padded_timestamp(value)
    if isinstance(kind, TimestampType):
        epoch = lit("1970-01-01").cast("timestamp_ntz")
        return _format_padded_timestamp(
            timestamp_add("MICROSECOND", unix_micros(value), epoch)
        )
    if isinstance(kind, _FLOATING):
        return format_shortest_decimal(value, kind)
    if isinstance(kind, BinaryType):
        return F.hex(value)
    if isinstance(kind, _NESTED):
        return to_json(value)
    return value.cast("string")


def cast_from_string(text: Column, kind: DataType) -> Column:
    """Parse a string as type ``kind``, ignoring surrounding spaces. Return null if invalid.

    Decimals are rounded half away from zero from the exact digits, with no intermediate double.
    """
    if isinstance(kind, IntegralType):
        return when(text.rlike(INTEGER), text.try_cast(kind))
    if isinstance(kind, BooleanType):
        return when(text.rlike(BOOLEAN), text.try_cast(kind))
    if isinstance(kind, _FLOATING):
        value = to_number(text).cast(kind)
        return when(F.abs(value) < float("inf"), value)
    if isinstance(kind, DecimalType):
        # Handle extreme exponents as doubles, because exact arithmetic would expand them in full.
        magnitude = F.abs(to_number(text))
        underflows = magnitude < 10.0 ** -(kind.scale + 1)
        return when(underflows, lit(0).cast(kind)).when(
            magnitude.isNotNull(), text.try_cast(kind)
        )
    if isinstance(kind, BinaryType):
        return unhex(text)
    if isinstance(kind, _NESTED):
        return try_parse_json(text).try_cast(kind)
    return text.try_cast(kind)


def _format_padded_timestamp(timestamp: Column) -> Column:
    # Avoid date_format: it converts via the session time zone and shifts timestamps in a DST gap.
    text = timestamp.cast("string")
    return rpad(
        when(text.contains("."), text).otherwise(concat(text, lit("."))), 26, "0"
    )
