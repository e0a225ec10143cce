"""Per-key window operations (previous, next, rank, as-of) that split hot keys across tasks.

:func:`with_slice` range-partitions each hot key's rows into consecutive slices. Each operation is
then a window within a slice, plus one value carried over from the preceding slices. The slice count
is at most the number of hot keys plus shuffle partitions, which bounds the carry-over broadcast.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    last,
    lit,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from starload.operators.skew import hash_keys, find_hot_keys
from starload.runtime import stage

SLICE = "_slice"

_UNSLICED = -1
_CARRY_OVER = "_carried"


def with_slice(df: DataFrame, key: str, order_by: list[str]) -> DataFrame:
    """Add the slice column required by the window operations below. Only hot keys are split."""
    unsliced_df = df.withColumn(SLICE, lit(_UNSLICED))
    hot_keys = find_hot_keys(df, [key])
    if not hot_keys:
        return unsliced_df
    is_hot = hash_keys([key]).isin(list(hot_keys))
    # Break ties by input partition ID so that even duplicate rows can span several slices.
    hot_df = df.filter(is_hot).withColumn(SLICE, spark_partition_id())
    sliced_df = hot_df.repartitionByRange(key, *order_by, SLICE).withColumn(
        SLICE, spark_partition_id()
    )
    return unsliced_df.filter(~is_hot).unionByName(stage(sliced_df))


def with_previous(
    df: DataFrame, key: str, order_by: list[str], output_col: str, value: Column
) -> DataFrame:
    """Add the last non-null ``value`` from the preceding rows with the same key."""
    return _with_nearest(df, key, order_by, output_col, value, asc, max_by)


def with_next(
    df: DataFrame, key: str, order_by: list[str], output_col: str, value: Column
) -> DataFrame:
    """Add the first non-null ``value`` from the following rows with the same key."""
    return _with_nearest(df, key, order_by, output_col, value, desc, min_by)


def with_row_number(
    df: DataFrame, key: str, order_by: list[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number within each key."""
    slice_sizes_df = _group_by_slice(df, key).agg(count("*").alias(_CARRY_OVER))
    offsets_df = slice_sizes_df.withColumn(
        _CARRY_OVER, F.sum(_CARRY_OVER).over(_preceding_window([key], [asc(SLICE)]))
    )
    slice_row_number = row_number().over(
        Window.partitionBy(key, SLICE).orderBy(*order_by)
    )
    joined_df = _join_carry_over(df, key, offsets_df)
    return joined_df.withColumn(
        output_col, coalesce(_CARRY_OVER, lit(0)) + slice_row_number
    ).drop(_CARRY_OVER)


def asof_join(
    df: DataFrame, changes_df: DataFrame, key: str, time_col: str, tiebreak_col: str
) -> DataFrame:
    """Left-join each row to the latest change for its key at or before the row's time.

    Both sides need ``key`` and ``time_col``; a null in either never matches. Among changes with the
    same time, the one with the highest ``tiebreak_col`` is used. The two sides are unioned and
    sorted, so the cost is that of a sort rather than O(rows * changes).
    """
    value_cols = [name for name in changes_df.columns if name not in (key, time_col)]
    events_df = changes_df.dropna(subset=[key, time_col]).select(
        key,
        time_col,
        lit(False).alias("_asks"),
        col(tiebreak_col).alias("_tiebreak"),
        struct(*value_cols).alias("_change"),
    )
    combined_df = df.withColumn("_asks", lit(True)).unionByName(
        events_df, allowMissingColumns=True
    )
    order_by = [time_col, "_asks", "_tiebreak"]
    matched_df = with_previous(
        with_slice(combined_df, key, order_by), key, order_by, "_match", col("_change")
    )
    return matched_df.filter("_asks").select(*df.columns, "_match.*")


def _with_nearest(
    df, key, order_by, output_col, value, sort_direction, boundary_agg
) -> DataFrame:
    boundary_value = boundary_agg(value, when(value.isNotNull(), struct(*order_by)))
    boundaries_df = _group_by_slice(df, key).agg(boundary_value.alias(_CARRY_OVER))
    carry_over = last(_CARRY_OVER, ignorenulls=True).over(
        _preceding_window([key], [sort_direction(SLICE)])
    )
    nearest_in_slice = last(value, ignorenulls=True).over(
        _preceding_window([key, SLICE], map(sort_direction, order_by))
    )
    joined_df = _join_carry_over(
        df, key, boundaries_df.withColumn(_CARRY_OVER, carry_over)
    )
    return joined_df.withColumn(
        output_col, coalesce(nearest_in_slice, _CARRY_OVER)
    ).drop(_CARRY_OVER)


def _group_by_slice(df: DataFrame, key: str) -> GroupedData:
    return df.filter(col(SLICE) != _UNSLICED).groupBy(key, SLICE)


def _preceding_window(
    partition_by: list[str], order_by: Iterable[Column]
) -> WindowSpec:
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _join_carry_over(df: DataFrame, key: str, carry_over_df: DataFrame) -> DataFrame:
    carry_over_df = broadcast(
        carry_over_df.toDF("_into_key", "_into_slice", _CARRY_OVER)
    )
    join_condition = col(key).eqNullSafe(col("_into_key")) & (
        col(SLICE) == col("_into_slice")
    )
    return df.join(carry_over_df, join_condition, "left").drop(
        "_into_key", "_into_slice"
    )
