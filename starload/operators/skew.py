"""Detect hot keys, and salt joins and sorts so that skewed keys do not overload a single task."""

import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    from_json,
    inline,
    lit,
    pmod,
    posexplode,
    sequence,
    spark_partition_id,
    xxhash64,
)

from starload.functions.names import column
from starload.runtime import can_broadcast, get_shuffle_partitions

SAMPLE_FRACTION_CONF = "spark.starload.skew.sampleFraction"

HotKeys = dict[int, int]

_DEFAULT_SAMPLE_FRACTION = "0.01"
_MIN_SAMPLE_COUNT = 100
_SALT_BUCKETS_PER_PARTITION = 4
_FINGERPRINT = "_fingerprint"
_PIECES = "_pieces"
_SALT = "_salt"


class Lookup(NamedTuple):
    """A lookup table with its join keys and join type (``inner`` or ``left``)."""

    table: DataFrame
    keys: list[str]
    how: str


def hash_keys(keys: list[str]) -> Column:
    """Hash the key columns for :func:`find_hot_keys`. A collision only salts a non-skewed key."""
    return xxhash64(*map(column, keys))


def find_hot_keys(df: DataFrame, keys: list[str]) -> HotKeys:
    """Map the hash of each hot key, including null keys, to its number of salt buckets.

    A key is hot if a sample shows that it would fill over a quarter of an average shuffle
    partition, so there are fewer than four hot keys per partition for any data distribution.
    """
    return _find_hot_keys_per_join(df, [keys])[tuple(keys)]


def skew_join(
    df: DataFrame, lookup_df: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` (``inner`` or ``left``), handling skewed join keys in ``df``.

    A small enough lookup table is left for Spark to broadcast. Otherwise each hot key is salted
    across several tasks, and only that key's lookup rows are replicated to each salt bucket.
    Adaptive query execution cannot do this when the lookup is an aggregate, as most here are.
    """
    return skew_join_many(df, [Lookup(lookup_df, keys, how)])


def skew_join_many(df: DataFrame, lookups: Sequence[Lookup]) -> DataFrame:
    """Apply :func:`skew_join` for each lookup in order, detecting all hot keys in a single pass."""
    for lookup_df, keys, how in lookups:
        if how not in ("inner", "left"):
            raise ValueError(f"only inner and left joins can be spread, not {how!r}")
        if (
            df.select(*map(column, keys)).dtypes
            != lookup_df.select(*map(column, keys)).dtypes
        ):
            raise ValueError(f"the keys {keys} must have the same types on both sides")
    shuffle_join_keys = [
        keys for lookup_df, keys, _ in lookups if not can_broadcast(lookup_df)
    ]
    hot_keys_by_join = (
        _find_hot_keys_per_join(df, shuffle_join_keys) if shuffle_join_keys else {}
    )
    for lookup in lookups:
        df = _salted_join(df, lookup, hot_keys_by_join.get(tuple(lookup.keys), {}))
    return df


def skew_sort(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort rows, breaking ties by input partition ID so equal sort keys can span many tasks."""
    return (
        df.withColumn(_SALT, spark_partition_id()).orderBy(*order_by, _SALT).drop(_SALT)
    )


def _find_hot_keys_per_join(
    df: DataFrame, key_lists: list[list[str]]
) -> dict[tuple, HotKeys]:
    spark = df.sparkSession
    total_buckets = _SALT_BUCKETS_PER_PARTITION * get_shuffle_partitions(spark)
    sample_df = df.sample(
        float(spark.conf.get(SAMPLE_FRACTION_CONF, _DEFAULT_SAMPLE_FRACTION)), seed=0
    )
    key_hashes = posexplode(array(*map(hash_keys, key_lists))).alias(
        "keys", _FINGERPRINT
    )
    counts_df = sample_df.select(key_hashes).groupBy("keys", _FINGERPRINT).count()
    row_fraction = (
        col("count") * len(key_lists) / counts_df.agg(F.sum("count")).scalar()
    )
    hot_keys_df = counts_df.filter(
        (col("count") >= _MIN_SAMPLE_COUNT) & (row_fraction * total_buckets > 1)
    )
    hot_keys_by_join = {tuple(keys): {} for keys in key_lists}
    for join_index, key_hash, num_buckets in hot_keys_df.select(
        "keys", _FINGERPRINT, ceil(row_fraction * total_buckets)
    ).collect():
        hot_keys_by_join[tuple(key_lists[join_index])][key_hash] = num_buckets
    return hot_keys_by_join


def _salted_join(df: DataFrame, lookup: Lookup, hot_keys: HotKeys) -> DataFrame:
    lookup_df, keys, how = lookup
    if not hot_keys:
        return df.join(lookup_df, keys, how)
    # Salt on row values and input partition ID: unlike row order, they are stable across retries.
    hashable_cols = [
        column(name) for name, dtype in df.dtypes if not _is_unhashable(dtype)
    ]
    salt = pmod(F.hash(spark_partition_id(), *hashable_cols), col(_PIECES))
    salted_df = _with_salt_bucket_count(df, keys, hot_keys).withColumn(_SALT, salt)
    all_salts = explode(sequence(lit(0), col(_PIECES) - 1))
    replicated_df = _with_salt_bucket_count(lookup_df, keys, hot_keys).withColumn(
        _SALT, all_salts
    )
    return (
        salted_df.drop(_PIECES)
        .join(replicated_df.drop(_PIECES), [*keys, _SALT], how)
        .drop(_SALT)
    )


def _is_unhashable(kind: str) -> bool:
    return "map<" in kind or "variant" in kind


def _with_salt_bucket_count(
    df: DataFrame, keys: list[str], hot_keys: HotKeys
) -> DataFrame:
    records_json = json.dumps(
        [
            {_FINGERPRINT: key_hash, _PIECES: num_buckets}
            for key_hash, num_buckets in hot_keys.items()
        ]
    )
    records = from_json(
        lit(records_json), f"array<struct<{_FINGERPRINT}: bigint, {_PIECES}: int>>"
    )
    bucket_counts_df = broadcast(
        df.sparkSession.range(0, 1, numPartitions=1).select(inline(records))
    )
    joined_df = df.withColumn(_FINGERPRINT, hash_keys(keys)).join(
        bucket_counts_df, _FINGERPRINT, "left"
    )
    return joined_df.withColumn(_PIECES, coalesce(_PIECES, lit(1))).drop(_FINGERPRINT)
