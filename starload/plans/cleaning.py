"""Parse, validate and clean the foreign keys and timestamps of hires for loading and reporting."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnan, lit, when
from pyspark.sql.types import DoubleType, FloatType, TimestampNTZType, TimestampType

from starload.functions.evaluation import evaluate_once
from starload.functions.names import column
from starload.functions.numbers import (
    is_number,
    parse_numeric_id,
    to_number,
    truncate_to_bigint,
    to_exact_bigint,
)
from starload.functions.text import is_blank
from starload.functions.times import (
    QUARTERS,
    format_time,
    parse_time,
    quarter_flag,
    is_in_year,
)
from starload.operators.schema import (
    ValidationResult,
    align_to_schema,
    flag_invalid_rows,
    validate_rows,
    uppercase_column_names,
)
from starload.plans.model import (
    HIRE_COLUMNS,
    HIRE_SCHEMA,
    KEY_COLUMNS,
    LOAD_TIME_SENTINEL,
    MISSING_KEY,
    REPORT_TIME_SENTINEL,
)

# A fractional department key is truncated toward zero, while a fractional job key never matches.
_KEY_RULES = {"department": truncate_to_bigint, "job": to_exact_bigint}


def is_invalid_key(raw_key: Column) -> Column:
    """Return whether a key string is neither blank nor numeric."""
    return ~is_blank(raw_key) & ~is_number(raw_key)


def is_malformed_time(raw_time: Column) -> Column:
    """Return whether a string is neither blank nor a valid timestamp."""
    return ~is_blank(raw_time) & parse_time(raw_time).isNull()


def cast_hires_to_string(source_df: DataFrame) -> DataFrame:
    """Cast hires to five string columns, handling sources with typed timestamps and keys."""
    conversions = {}
    for field in source_df.schema:
        if isinstance(field.dataType, (TimestampType, TimestampNTZType)):
            conversions[field.name] = format_time(column(field.name), field.dataType)
        elif isinstance(field.dataType, (FloatType, DoubleType)):
            conversions[field.name] = when(
                ~isnan(column(field.name)), column(field.name)
            )
    return align_to_schema(source_df.withColumns(conversions), HIRE_SCHEMA)


def validate_hires(
    source_df: DataFrame, **extra_conditions: Column
) -> ValidationResult:
    """Validate hires without cleaning them, rejecting on an invalid key or any extra condition."""
    return validate_rows(
        cast_hires_to_string(source_df),
        {**_invalid_key_conditions(), **extra_conditions},
    )


def flag_invalid_hires(source_df: DataFrame) -> DataFrame:
    """Return all source hires, flagging those that :func:`validate_hires` would reject."""
    return flag_invalid_rows(cast_hires_to_string(source_df), _invalid_key_conditions())


def fill_time_for_load(raw_time: Column) -> Column:
    """Replace blank timestamp strings with the load sentinel, leaving other values unchanged."""
    return when(is_blank(raw_time), LOAD_TIME_SENTINEL).otherwise(raw_time)


def clean_for_load(accepted_df: DataFrame) -> DataFrame:
    """Clean validated hires: cast keys to double (0 for ``''``) and fill blank timestamps."""
    key_exprs = {
        name: when(col(name) == "", MISSING_KEY).otherwise(col(name).try_cast("double"))
        for name in KEY_COLUMNS
    }
    return accepted_df.withColumns(
        {"datetime": fill_time_for_load(col("datetime")), **key_exprs}
    )


def prepare_load_order(hires_df: DataFrame) -> tuple[DataFrame, list[Column]]:
    """Return the hires and their load order: by numeric id (non-numeric last), then all columns.

    The sort expressions are bound to the current values, even if the hires are cleaned later.
    """
    numeric_id_df = hires_df.withColumn("serial", parse_numeric_id(col("id")))
    order_by = [
        numeric_id_df[name].asc_nulls_last() for name in ("serial", *HIRE_COLUMNS)
    ]
    return numeric_id_df.drop("serial"), order_by


def parse_key(
    hires_df: DataFrame, key_col: str, missing: int | None = MISSING_KEY
) -> Column:
    """Parse a string or numeric key as a double: ``missing`` if absent, null if non-numeric."""
    key = col(key_col)
    if {name.lower(): dtype for name, dtype in hires_df.dtypes}[key_col] == "string":
        return when(is_blank(key), missing).otherwise(to_number(key))
    return when(key.isNull() | isnan(key), missing).otherwise(key.cast("double"))


def with_key(
    hires_df: DataFrame, dimension: str, missing: int | None = MISSING_KEY
) -> DataFrame:
    """Add the join key ``department_key`` or ``job_key``, null if it cannot match any id."""
    key_col = f"{dimension}_key"
    parsed_df = hires_df.withColumn(
        key_col, evaluate_once(parse_key(hires_df, f"{dimension}_id", missing))
    )
    return parsed_df.withColumn(key_col, _KEY_RULES[dimension](col(key_col)))


def with_keys(hires_df: DataFrame) -> DataFrame:
    """Add the department and job join keys, defaulting missing keys to 0."""
    return with_key(with_key(hires_df, "department"), "job")


def with_hired_at(hires_df: DataFrame, year: int | None = None) -> DataFrame:
    """Add the parsed ``hired_at`` timestamp (null if invalid), optionally filtering to ``year``."""
    if year is not None:
        hires_df = hires_df.filter(is_in_year(col("datetime"), year))
    return hires_df.withColumn("hired_at", evaluate_once(parse_time(col("datetime"))))


def distinct_ids(dimension_df: DataFrame, key_col: str) -> DataFrame:
    """Return the distinct non-null ids of a dimension table, aliased as ``key_col``."""
    return (
        dimension_df.select(col("id").cast("long").alias(key_col)).dropna().distinct()
    )


def fill_time_for_report(raw_time: Column) -> Column:
    """Replace null timestamp strings with the report sentinel, leaving ``''`` unchanged."""
    return coalesce(raw_time, lit(REPORT_TIME_SENTINEL))


def clean_for_report(stored_df: DataFrame) -> DataFrame:
    """Fill missing keys and timestamps with sentinels, and truncate the department key to bigint."""
    cleaned_cols = {
        "datetime": fill_time_for_report(col("datetime")),
        "department_id": truncate_to_bigint(parse_key(stored_df, "department_id")),
        "job_id": parse_key(stored_df, "job_id"),
    }
    return uppercase_column_names(stored_df.withColumns(cleaned_cols))


def describe_times(hires_df: DataFrame, strict: bool = False) -> DataFrame:
    """Return each hire's timestamp with its parse status, year, quarter, quarter flags and their sum.

    With ``strict``, an unparseable timestamp fails the query instead of being marked ``malformed``.
    """
    raw_time = col("datetime")
    hired_at = col("hired_at")
    status = (
        when(is_blank(raw_time), "missing")
        .when(hired_at.isNull(), "malformed")
        .otherwise("valid")
    )
    quarter_flags = {
        f"q{quarter}": quarter_flag(hired_at, quarter) for quarter in QUARTERS
    }
    return hires_df.withColumn("hired_at", parse_time(raw_time, strict)).select(
        "id",
        "datetime",
        status.alias("status"),
        hired_at,
        F.year(hired_at).alias("hire_year"),
        F.quarter(hired_at).alias("hire_quarter"),
        *[flag.alias(name) for name, flag in quarter_flags.items()],
        sum(quarter_flags.values()).alias("total_hired"),
    )


def _invalid_key_conditions() -> dict[str, Column]:
    return {
        f"bad_{dimension}": is_invalid_key(col(f"{dimension}_id"))
        for dimension in _KEY_RULES
    }
