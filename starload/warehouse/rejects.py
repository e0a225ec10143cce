"""Rejects tables that quarantine a load's invalid rows along with the rejection reason."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from starload.operators.schema import (
    REASON,
    cast_all_to_string,
    conform_to_schema,
    uppercase_column_names,
)
from starload.warehouse.loads import LOAD_ID, Load
from starload.warehouse.tables import Warehouse


def get_rejects_table_name(table: str) -> str:
    """Return the name of the rejects table for ``table``."""
    return f"{table}_REJECTED"


def write_rejected_rows(
    warehouse: Warehouse, table: str, rejected: Sequence[DataFrame], load: Load
) -> None:
    """Write a load's rejected rows, cast to strings, to the rejects table for ``table``.

    Each load has its own ``LOAD_ID`` partition, so retries are idempotent. Any new columns are
    added to the rejects table's schema.
    """
    rejects_table = get_rejects_table_name(table)
    string_dfs = [
        cast_all_to_string(uppercase_column_names(rejected_df))
        for rejected_df in rejected
    ]
    rejected_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), string_dfs
    )
    if warehouse.exists(rejects_table):
        warehouse.add_columns(rejects_table, rejected_df.schema)
        rejected_df = conform_to_schema(
            rejected_df, warehouse.read(rejects_table).drop(LOAD_ID).schema
        ).accepted
    load.store(warehouse, rejects_table, rejected_df)


def count_rejected_rows(
    warehouse: Warehouse, tables: Sequence[str], load: Load
) -> DataFrame:
    """Count a load's rejected rows by table and rejection reason."""
    reason_dfs = [
        warehouse.read(get_rejects_table_name(table))
        .filter(col(LOAD_ID) == str(load))
        .select(lit(table).alias("table_name"), col(REASON).alias("reason"))
        for table in tables
    ]
    grouped = reduce(DataFrame.unionByName, reason_dfs).groupBy("table_name", "reason")
    return grouped.agg(count("*").alias("row_count"))
