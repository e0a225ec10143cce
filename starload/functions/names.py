"""Quoting and escaping for caller-supplied column names, table names and string literals."""

from pyspark.sql import Column
from pyspark.sql.functions import col


def quote_identifier(name: str) -> str:
    """Quote ``name`` as a single Spark SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def quote_literal(value: object) -> str:
    """Quote ``value`` as a Spark SQL string literal."""
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def column(name: str) -> Column:
    """Return the top-level column ``name``, even if the name contains dots or backticks."""
    return col(quote_identifier(name))
