"""Single-pass estimates using Spark's mergeable sketches. Only sketches are shuffled, never rows.

Sketches are merged in two stages, so no single task merges a sketch from every input partition.
"""

import math

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    posexplode,
    spark_partition_id,
)

_SHARDS = 256
_HLL_BITS = 14
_QUANTILE_ITEMS = 16_384
_TRACKED_ITEMS = 10_000
# The frequent-items sketch overestimates a count by at most this fraction of all rows.
_COUNT_ERROR = 3.5 / _TRACKED_ITEMS


def distinct_counts(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Return the exact ``row_count`` and approximate ``distinct_count`` of a column per group.

    An extra row with a null group holds the overall counts. The standard error is under 1%.
    """
    sketch = col("sketch")
    count = col("row_count")
    shards_df = _group_by_shard(df, group_col).agg(
        F.count("*").alias("row_count"),
        hll_sketch_agg(value_col, _HLL_BITS).alias("sketch"),
    )
    merge_exprs = (
        coalesce(F.sum(count), lit(0)).alias("row_count"),
        hll_sketch_estimate(hll_union_agg(sketch)).alias("distinct_count"),
    )
    overall_df = shards_df.agg(*merge_exprs)
    return (
        shards_df.groupBy(group_col)
        .agg(*merge_exprs)
        .unionByName(overall_df, allowMissingColumns=True)
    )


def range_bounds(df: DataFrame, value_col: str, num_ranges: int) -> DataFrame:
    """Return the approximate quantiles that split a bigint column into nearly equal ranges.

    Each range but the last gets a ``cut`` number and an ``upper`` bound. Bounds are actual column
    values, even beyond double precision, with a rank error of at most about 0.02% of the rows.
    """
    shards_df = _group_by_shard(df.dropna(subset=[value_col])).agg(
        kll_sketch_agg_bigint(value_col, _QUANTILE_ITEMS).alias("sketch")
    )
    merged_df = _group_all_shards(shards_df).agg(
        kll_merge_agg_bigint("sketch", _QUANTILE_ITEMS).alias("sketch")
    )
    ranks = lit([i / num_ranges for i in range(1, num_ranges)]).cast("array<double>")
    quantiles = kll_sketch_get_quantile_bigint("sketch", ranks)
    bounds_df = merged_df.select(posexplode(quantiles).alias("place", "upper"))
    return bounds_df.select((col("place") + 1).alias("cut"), "upper")


def approx_frequent_values(
    df: DataFrame, value_col: str, min_support: float
) -> DataFrame:
    """Return values found in at least ``min_support`` of non-null rows, with ``estimated_count``.

    Counts are never underestimated, and are overestimated by at most 0.035% of the rows.
    """
    if not 2 * _COUNT_ERROR < min_support <= 1:
        raise ValueError(
            f"share must be above {2 * _COUNT_ERROR} and at most 1, not {min_support}"
        )
    max_items_tracked = lit(_TRACKED_ITEMS)
    shards_df = _group_by_shard(df.dropna(subset=[value_col])).agg(
        call_function(
            "approx_top_k_accumulate", col(value_col), max_items_tracked
        ).alias("sketch"),
        F.count("*").alias("total"),
    )
    merged_df = _group_all_shards(shards_df).agg(
        call_function("approx_top_k_combine", col("sketch"), max_items_tracked).alias(
            "sketch"
        ),
        F.sum("total").alias("total"),
    )
    max_frequent_items = lit(math.ceil(1 / (min_support - _COUNT_ERROR)))
    top_k = call_function("approx_top_k_estimate", col("sketch"), max_frequent_items)
    counts_df = merged_df.select("total", inline(top_k))
    frequent_df = counts_df.filter(col("count") / col("total") >= min_support)
    return frequent_df.select(
        col("item").alias(value_col), col("count").alias("estimated_count")
    )


def _group_by_shard(df: DataFrame, *group_cols: str) -> GroupedData:
    return df.withColumn("_shard", spark_partition_id() % _SHARDS).groupBy(
        *group_cols, "_shard"
    )


def _group_all_shards(shards_df: DataFrame) -> GroupedData:
    """Group by a constant so empty input yields no rows, since an empty sketch cannot be queried."""
    return shards_df.groupBy(lit(True))
