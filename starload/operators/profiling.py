"""Exact statistics for every column of a table, computed in a single scan."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit, struct, when

from starload.functions.names import column
from starload.functions.numbers import is_number
from starload.operators.schema import cast_all_to_string


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column, cast to string: missing, numeric and distinct counts, and mode.

    Values are pre-aggregated before the shuffle, so a very frequent value costs one row per
    task, and each distinct value is evaluated once. The mode excludes null and ``''``, and ties
    resolve to the smallest value.
    """
    column_names = [name.lower() for name in df.columns]
    string_df = cast_all_to_string(df).toDF(*column_names)
    unpivoted_df = string_df.unpivot(
        [], list(map(column, column_names)), "column_name", "value"
    )
    counts_df = unpivoted_df.groupBy("column_name", "value").count()
    # Report every column even when the input is empty.
    column_names_df = df.sparkSession.tvf.explode(lit(column_names)).toDF("column_name")
    counts_df = counts_df.unionByName(column_names_df, allowMissingColumns=True)

    value, count = col("value"), col("count")
    most_frequent = F.min(when(value != "", struct((-count).alias("rarity"), value)))
    return counts_df.groupBy("column_name").agg(
        _count_cells_where(lit(True)).alias("row_count"),
        _count_cells_where(value.isNull()).alias("null_count"),
        _count_cells_where(value == "").alias("empty_count"),
        _count_cells_where(is_number(value)).alias("number_count"),
        F.count(value).alias("distinct_count"),
        F.max(length(value)).alias("max_length"),
        most_frequent["value"].alias("top_value"),
        coalesce(-most_frequent["rarity"], lit(0)).alias("top_count"),
    )


def _count_cells_where(condition: Column) -> Column:
    return coalesce(F.sum(when(condition, col("count"))), lit(0))
