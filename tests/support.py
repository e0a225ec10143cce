"""Helpers for building test inputs and comparing results."""

import math
from collections import Counter

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import assert_true, spark_partition_id
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from starload.queries.inputs import TABLES, get_table_path

HIRES_DDL = (
    "id string, name string, datetime string, department_id string, job_id string"
)
WAREHOUSE_HIRES_DDL = TABLES["warehouse_hires"]


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


def make_frame(spark, ddl, rows):
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def to_multiset(rows):
    """Return rows as a multiset, with NaNs equal and floats rounded to 11 significant digits."""
    return Counter(
        map(_normalize_value, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def values(df, column):
    return [row[0] for row in df.select(column).collect()]


def list_table_names(warehouse):
    return sorted(
        values(warehouse.spark.sql(f"SHOW TABLES IN {warehouse.schema}"), "tableName")
    )


def inject_task_failure(df, condition):
    """Return the same rows, but fail any task that processes a row matching `condition`."""
    non_foldable_true = spark_partition_id() >= 0
    return df.repartition(4).where(
        assert_true(~(condition & non_foldable_true), "boom").isNull()
    )


def get_max_partition_fraction(df):
    """Return the fraction of rows in the largest partition."""
    partition_sizes = values(df.groupBy(spark_partition_id()).count(), "count")
    return max(partition_sizes) / sum(partition_sizes)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_table_files(warehouse, table):
    return set(warehouse.read(table).inputFiles())


def open_in_duckdb(data_dir):
    connection = duckdb.connect()
    for table in TABLES:
        connection.execute(
            f"CREATE TABLE {table} AS FROM '{get_table_path(data_dir, table)}'"
        )
    return connection


def assert_matches_sql(df, connection, query):
    expected = connection.sql(query)
    assert df.columns == expected.columns
    assert to_multiset(df) == to_multiset(expected.fetchall())


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its component, using naive label propagation."""
    labels = {node: node for node in nodes}
    while any(labels[src] != labels[dst] for src, dst in edges):
        for src, dst in edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels


def _normalize_value(value):
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.11g}")
    if isinstance(value, dict):
        value = tuple(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, (list, tuple))
        else value
    )
