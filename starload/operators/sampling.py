"""Deterministic stratified sampling with a fixed sample size per group.

Each row gets an exponentially distributed arrival time derived from a hash, and the earliest
arrivals are selected. Duplicate rows are counted first and only their first few arrival times are
generated, so each duplicate is sampled independently at a bounded cost.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    count,
    explode,
    least,
    lit,
    log,
    pmod,
    sequence,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from starload.functions.names import column
from starload.operators.skew import skew_join
from starload.runtime import stage

_BUCKETS = 4096
_HASH = "_hash"
_BUCKET = "_bucket"
_COPIES = "_copies"
_PLACE = "_place"


def sample_per_group(
    df: DataFrame, group_col: str, size: int, seed: int = 0
) -> DataFrame:
    """Sample ``size`` rows per group, including the null group, uniformly without replacement.

    Adds ``group_rows`` and each row's sampling ``weight``. The sample depends only on the values
    and the seed, not on the order or partitioning of the input.

    The first pass counts each group's rows by hash bucket and allocates a sample quota to each
    bucket. The second pass keeps only the buckets with a quota, so about 1% of the rows are
    shuffled for a sample of 50.
    """
    columns = [column(name) for name in df.columns]
    null_flags = [col.isNull() for col in columns]
    hashed_df = df.withColumn(_HASH, xxhash64(lit(seed), *columns, *null_flags))
    # Wrapping the group key in a struct makes the join null-safe.
    bucket = struct(
        column(group_col).alias("group"), pmod(_HASH, _BUCKETS).alias("number")
    )
    bucketed_df = hashed_df.withColumn(_BUCKET, bucket)

    candidates_df = skew_join(
        bucketed_df,
        stage(_allocate_bucket_quotas(bucketed_df, size, seed)),
        [_BUCKET],
        "inner",
    )
    counts_df = candidates_df.groupBy(*map(column, candidates_df.columns)).agg(
        count("*").alias(_COPIES)
    )
    sampled_df = _take_earliest_arrivals(counts_df, F.col(_BUCKET), size).filter(
        F.col(_PLACE) <= F.col("_quota")
    )
    weight = F.col("group_rows") / least("group_rows", lit(size))
    return sampled_df.select(*columns, "group_rows", weight.alias("weight"))


def _allocate_bucket_quotas(bucketed_df: DataFrame, size: int, seed: int) -> DataFrame:
    """Return the sample quota of each selected bucket, along with its group's row count."""
    counts_df = bucketed_df.groupBy(_BUCKET).agg(count("*").alias(_COPIES))
    counts_df = counts_df.select(
        "*", f"{_BUCKET}.group", xxhash64(lit(seed), _BUCKET).alias(_HASH)
    )
    counts_df = counts_df.withColumn(
        "group_rows", F.sum(_COPIES).over(Window.partitionBy("group"))
    )
    sampled_df = _take_earliest_arrivals(counts_df, F.col("group"), size)
    return sampled_df.groupBy(_BUCKET, "group_rows").agg(count("*").alias("_quota"))


def _take_earliest_arrivals(
    counts_df: DataFrame, partition_by: Column, size: int
) -> DataFrame:
    """Keep the first ``size`` arrivals per window partition. Spark applies the limit pre-shuffle."""

    def take_earliest(df: DataFrame, time: Column) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(partition_by).orderBy(time, _HASH)
        )
        return df.withColumn(_PLACE, row_number).filter(F.col(_PLACE) <= size)

    # A row's later duplicates can only be selected if its first arrival is.
    copy_index = explode(sequence(lit(0), least(_COPIES, lit(size)) - 1))
    exploded_df = take_earliest(
        counts_df, _interarrival_time(lit(0).cast("long"))
    ).withColumn("_copy", copy_index)
    arrival_time = aggregate(
        sequence(lit(0), "_copy"), lit(0.0), lambda acc, i: acc + _interarrival_time(i)
    )
    return take_earliest(exploded_df, arrival_time)


def _interarrival_time(copy_index: Column) -> Column:
    """Return the time to a row's next copy: exponential, with rate equal to the copies remaining."""
    uniform = (shiftrightunsigned(xxhash64(_HASH, copy_index), 11) + 1) / 2.0**53
    return -log(uniform) / (F.col(_COPIES) - copy_index)
