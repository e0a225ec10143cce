"""Normalize column names and cast types to match a database or an existing target schema."""

from collections import Counter
from collections.abc import Callable
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import assert_true, col, isnan, lit, struct, when
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    FractionalType,
    IntegralType,
    LongType,
    NullType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from starload.functions.casts import cast_from_string, cast_to_string
from starload.functions.names import column
from starload.functions.text import is_blank, concat_reason_codes

REASON, ORIGINAL = "REJECT_REASON", "REJECTED_ROW"

FieldPair = tuple[StructField, StructField]

_TEXT = StringType()
_FLOATING = (FloatType, DoubleType)
_BOOLEAN_AND_TIMESTAMP_TYPES = (BooleanType, TimestampType, TimestampNTZType)


class SchemaError(ValueError):
    """Raised when a table's schema is incompatible with its target."""


class ValidationResult(NamedTuple):
    """Accepted rows, and rejected rows with their original values and a ``REJECT_REASON``."""

    accepted: DataFrame
    rejected: DataFrame


def validate_rows(
    df: DataFrame, reject_conditions: dict[str, Column]
) -> ValidationResult:
    """Split rows into accepted and rejected, rejecting those that match any named condition."""
    is_invalid = _any_of(reject_conditions)
    return ValidationResult(
        df.filter(~is_invalid),
        df.filter(is_invalid).withColumn(
            REASON, concat_reason_codes(reject_conditions)
        ),
    )


def flag_invalid_rows(df: DataFrame, reject_conditions: dict[str, Column]) -> DataFrame:
    """Like :func:`validate_rows`, but flag rows so they can be read once and split later.

    Each invalid row gets a ``REJECT_REASON`` and a copy of its current values in ``REJECTED_ROW``.
    """
    flagged_df = df.withColumn(
        REASON, when(_any_of(reject_conditions), concat_reason_codes(reject_conditions))
    )
    original_row = struct(*map(column, df.columns))
    return flagged_df.withColumn(ORIGINAL, when(col(REASON).isNotNull(), original_row))


def split_flagged(df: DataFrame) -> ValidationResult:
    """Split the output of :func:`flag_invalid_rows` into accepted and rejected rows."""
    is_invalid = col(REASON).isNotNull()
    rejected_df = df.filter(is_invalid).select(f"{ORIGINAL}.*", REASON)
    return ValidationResult(df.filter(~is_invalid).drop(REASON, ORIGINAL), rejected_df)


def uppercase_column_names(df: DataFrame) -> DataFrame:
    """Convert all column names to uppercase."""
    return _rename(df, str.upper)


def underscore_column_names(df: DataFrame) -> DataFrame:
    """Replace hyphens in column names with underscores."""
    return _rename(df, lambda name: name.replace("-", "_"))


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Uppercase column names and replace hyphens. Raise :class:`SchemaError` if names collide."""
    return uppercase_column_names(underscore_column_names(df))


def warehouse_type(kind: DataType) -> DataType:
    """Return the warehouse type for ``kind``: bigint, double, boolean, timestamp, or else string."""
    if isinstance(kind, IntegralType):
        return LongType()
    if isinstance(kind, _FLOATING):
        return DoubleType()
    return kind if isinstance(kind, _BOOLEAN_AND_TIMESTAMP_TYPES) else _TEXT


def coerce_for_database(df: DataFrame) -> DataFrame:
    """Widen integers and floats, and cast booleans and timestamps to string; keep other types."""

    def coerce(value: Column, kind: DataType) -> Column:
        if isinstance(kind, (IntegralType, *_FLOATING)):
            return value.cast(warehouse_type(kind))
        return (
            cast_to_string(value, kind)
            if isinstance(kind, _BOOLEAN_AND_TIMESTAMP_TYPES)
            else value
        )

    return _map_columns(df, coerce)


def cast_all_to_string(df: DataFrame) -> DataFrame:
    """Cast every column to string, preserving nulls."""
    return _map_columns(df, cast_to_string)


def fill_blank(df: DataFrame) -> DataFrame:
    """Cast every column to string, replacing null and NaN with ``''``."""

    def fill(value: Column, kind: DataType) -> Column:
        is_missing = (
            value.isNull() | isnan(value)
            if isinstance(kind, _FLOATING)
            else value.isNull()
        )
        return when(is_missing, "").otherwise(cast_to_string(value, kind))

    return _map_columns(df, fill)


def match_columns(
    df: DataFrame, target_schema: StructType, partial: bool = False
) -> list[FieldPair]:
    """Pair each field of ``df`` with the target field of the same name, in target schema order.

    Matching is case-insensitive. Extra columns raise :class:`SchemaError`, as do missing target
    columns unless ``partial`` is set.
    """
    _check_unique_names(df.columns)
    source_fields = {field.name.upper(): field for field in df.schema}
    target_fields = {field.name.upper(): field for field in target_schema}
    extra_cols = sorted(source_fields.keys() - target_fields.keys())
    missing_cols = (
        [] if partial else sorted(target_fields.keys() - source_fields.keys())
    )
    if extra_cols or missing_cols:
        raise SchemaError(
            f"columns do not fit the target: extra {extra_cols}, absent {missing_cols}"
        )
    return [
        (source_fields[name], field)
        for name, field in target_fields.items()
        if name in source_fields
    ]


def align_to_schema(df: DataFrame, target_schema: StructType) -> DataFrame:
    """Apply the target schema's column order, name casing and types, using only safe casts.

    Integers may widen to bigint, floats to double, and any type to string; other mismatches raise.
    """
    field_pairs = match_columns(df, target_schema)
    for source, target in field_pairs:
        if not _is_safe_cast(source.dataType, target.dataType):
            raise SchemaError(
                f"column {source.name} is {source.dataType.simpleString()}, "
                f"but the target holds {target.dataType.simpleString()}"
            )
    return _select_cast_columns(df, field_pairs)


def cast_or_reject(df: DataFrame, target_schema: StructType) -> ValidationResult:
    """Cast the columns present in ``df`` to their target types, rejecting rows that fail to cast.

    Blank strings become null in non-string columns. The reject reason lists each failed column.
    """
    field_pairs = match_columns(df, target_schema, partial=True)
    accepted_df, rejected_df = validate_rows(df, _cast_failure_conditions(field_pairs))
    return ValidationResult(_select_cast_columns(accepted_df, field_pairs), rejected_df)


def cast_or_fail(df: DataFrame, target_schema: StructType) -> DataFrame:
    """Cast ``df`` to the full target schema, failing the query if a value cannot be cast."""
    field_pairs = match_columns(df, target_schema)
    for reason, cast_failed in _cast_failure_conditions(field_pairs).items():
        df = df.filter(
            assert_true(~cast_failed, f"a row does not convert: {reason}").isNull()
        )
    return _select_cast_columns(df, field_pairs)


def conform_to_schema(df: DataFrame, target_schema: StructType) -> ValidationResult:
    """Like :func:`cast_or_reject`, but also add missing target columns as nulls."""
    accepted_df, rejected_df = cast_or_reject(df, target_schema)
    missing_cols = {
        field.name: lit(None).cast(field.dataType)
        for field in target_schema
        if field.name not in accepted_df.columns
    }
    return ValidationResult(
        accepted_df.withColumns(missing_cols).select(*map(column, target_schema.names)),
        rejected_df,
    )


def _any_of(conditions: dict[str, Column]) -> Column:
    return reduce(or_, conditions.values(), lit(False)).eqNullSafe(True)


def _rename(df: DataFrame, rename_fn: Callable[[str], str]) -> DataFrame:
    names = [rename_fn(name) for name in df.columns]
    _check_unique_names(names)
    return df if names == df.columns else df.toDF(*names)


def _check_unique_names(names: list[str]) -> None:
    duplicates = [
        name for name, count in Counter(map(str.upper, names)).items() if count > 1
    ]
    if duplicates:
        raise SchemaError(f"several columns would be called {duplicates}")


def _map_columns(
    df: DataFrame, transform_fn: Callable[[Column, DataType], Column]
) -> DataFrame:
    return df.select(
        *[
            transform_fn(column(field.name), field.dataType).alias(field.name)
            for field in df.schema
        ]
    )


def _is_safe_cast(source_type: DataType, target_type: DataType) -> bool:
    return (
        source_type.simpleString() == target_type.simpleString()
        or isinstance(source_type, NullType)
        or target_type in (_TEXT, warehouse_type(source_type))
    )


def _cast_failure_conditions(field_pairs: list[FieldPair]) -> dict[str, Column]:
    return {
        f"bad_{source.name.lower()}": _has_value(source)
        & _cast_field(source, target).isNull()
        for source, target in field_pairs
        if not _is_safe_cast(source.dataType, target.dataType)
    }


def _has_value(field: StructField) -> Column:
    value = column(field.name)
    return ~is_blank(value) if field.dataType == _TEXT else value.isNotNull()


def _select_cast_columns(df: DataFrame, field_pairs: list[FieldPair]) -> DataFrame:
    if df.dtypes == [
        (target.name, target.dataType.simpleString()) for _, target in field_pairs
    ]:
        return df
    return df.select(*[_cast_field(*pair) for pair in field_pairs])


def _cast_field(source: StructField, target: StructField) -> Column:
    value = column(source.name)
    target_type = target.dataType
    if target_type == _TEXT:
        value = cast_to_string(value, source.dataType)
    elif source.dataType == _TEXT:
        value = cast_from_string(value, target_type)
    elif isinstance(source.dataType, FractionalType) and isinstance(
        target_type, IntegralType
    ):
        value = when(value == value.try_cast(target_type), value.try_cast(target_type))
    else:
        value = value.try_cast(target_type)
    return value.alias(target.name)
