"""Helpers for timezone-naive timestamps, independent of the session time zone and DST."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_sub,
    floor,
    lit,
    make_date,
    month,
    raise_error,
    substring_index,
    translate,
    weekday,
    when,
)
from pyspark.sql.types import DataType

from starload.functions.casts import cast_to_string

QUARTERS = (1, 2, 3, 4)

# Matches e.g. 2021-07-01T09:30:00Z. Zero-padding is optional and Z is a literal, not a time zone.
TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}T[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}Z\z"
)


def parse_time(text: Column, strict: bool = False) -> Column:
    """Parse a timestamp string as a ``timestamp_ntz``.

    Null and empty strings always return null. Other invalid timestamps return null by default,
    or fail the query if ``strict`` is set.
    """
    time = when(
        text.rlike(TIMESTAMP_PATTERN),
        substring_index(text, "Z", 1).try_cast("timestamp_ntz"),
    )
    if not strict:
        return time
    parse_error = raise_error(concat(lit("malformed time: "), text))
    return coalesce(time, when(text != "", parse_error))


def format_time(time: Column, kind: DataType) -> Column:
    """Format a timestamp, truncated to seconds, as a string that :func:`parse_time` accepts."""
    truncated = substring_index(cast_to_string(time, kind), ".", 1)
    return concat(translate(truncated, " ", "T"), lit("Z"))


def is_in_year(text: Column, year: int) -> Column:
    """Check whether a timestamp string is in ``year``. Supports pushdown to files and databases."""
    return text.startswith(f"{year:04d}-")


def quarter_flag(time: Column, quarter: int) -> Column:
    """Return 1 if ``time`` is in the given calendar quarter, otherwise 0 (including for null)."""
    return F.quarter(time).eqNullSafe(quarter).cast("long")


def month_index(time: Column) -> Column:
    """Return calendar months since the start of year 0, so consecutive months differ by one."""
    return F.year(time) * 12 + month(time) - 1


def month_start(index: Column) -> Column:
    """Return the first day of the month for a :func:`month_index` value."""
    return make_date(floor(index / 12).cast("int"), index % 12 + 1, lit(1))


def quarter_index(time: Column) -> Column:
    """Return calendar quarters since the start of year 0."""
    return F.year(time) * 4 + F.quarter(time) - 1


def week_start(time: Column) -> Column:
    """Return the Monday on or before ``time``."""
    day = time.cast("date")
    return date_sub(day, weekday(day))
