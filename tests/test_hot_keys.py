"""Joins and ordered scans stay correct and keep partitions balanced under key skew."""

import random
from itertools import groupby

import pytest
from pyspark.sql.functions import col, lit, when

from starload.operators.skew import find_hot_keys, skew_join
from starload.operators.timeline import SLICE, asof_join, with_slice, with_previous
from starload.plans.details import hire_details
from starload.plans.history import build_title_history
from starload.plans.source_audits import flag_hire_problems
from starload.runtime import override_session_conf
from tests import golden
from tests.support import (
    to_multiset,
    get_max_partition_fraction,
    get_executed_plan,
    values,
)


@pytest.fixture
def uncoalesced(spark, as_if_large):
    with override_session_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def make_skewed_df(spark, hot_key):
    key = when(col("id") % 3 > 0, lit(hot_key).cast("long")).otherwise(col("id") % 1000)
    return spark.range(0, 30_000, numPartitions=24).withColumn("key", key)


def test_find_hot_keys_returns_only_skewed_keys(spark):
    assert len(find_hot_keys(make_skewed_df(spark, 7), ["key"])) == 1
    assert find_hot_keys(make_skewed_df(spark, 7), ["id"]) == {}


@pytest.mark.parametrize("hot_key, how", [(7, "inner"), (None, "left")])
def test_skew_join_matches_plain_join_and_splits_hot_key(
    spark, uncoalesced, hot_key, how
):
    df = make_skewed_df(spark, hot_key)
    lookup_df = spark.range(900).select(
        (col("id") % 800).alias("key"), col("id").alias("value")
    )
    joined_df = skew_join(df, lookup_df, ["key"], how)
    assert to_multiset(joined_df) == to_multiset(df.join(lookup_df, "key", how))
    assert (
        get_max_partition_fraction(joined_df)
        < 0.35
        < get_max_partition_fraction(df.join(lookup_df, "key", how))
    )


def test_skew_join_splits_hot_key_from_single_input_partition(spark, uncoalesced):
    df = make_skewed_df(spark, 7).coalesce(1)
    assert (
        get_max_partition_fraction(
            skew_join(df, spark.range(900).toDF("key"), ["key"], "left")
        )
        < 0.35
    )


@pytest.mark.parametrize("job, scans", [(flag_hire_problems, 3), (hire_details, 2)])
def test_job_detects_all_hot_keys_in_one_pass(spark, frame, as_if_large, job, scans):
    star = golden.star(frame)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    job(
        star._replace(hires=star.hires.mapInArrow(count_rows, star.hires.schema))
    ).collect()
    assert rows_read.value == scans * len(golden.HIRES)


def test_skew_join_broadcasts_small_lookup_without_salting(spark):
    plan = get_executed_plan(
        skew_join(make_skewed_df(spark, 7), spark.range(9).toDF("key"), ["key"], "left")
    )
    assert "BroadcastHashJoin" in plan and "salt" not in plan


def test_skew_join_rejects_key_type_mismatch_and_unsupported_join_type(spark):
    df = spark.range(1)
    with pytest.raises(ValueError, match="same types"):
        skew_join(df, df.select(col("id").cast("int")), ["id"], "inner")
    with pytest.raises(ValueError, match="inner and left"):
        skew_join(df, df, ["id"], "full")


@pytest.mark.parametrize("hot_key", [-1, None])
def test_with_previous_forward_fills_across_all_null_slices(
    spark, uncoalesced, hot_key
):
    df = with_slice(make_skewed_df(spark, hot_key), "key", ["id"])
    sparse_col = when(col("id").isin(1, 25_001), col("id"))
    hot_key_df = with_previous(df, "key", ["id"], "seen", sparse_col).filter(
        col("key").eqNullSafe(hot_key)
    )
    assert len(set(values(hot_key_df, SLICE))) == 8
    for row in hot_key_df.collect():
        assert row.seen == (None if row.id == 1 else 1 if row.id <= 25_001 else 25_001)


def generate_random_changes(count):
    rng = random.Random(1)
    keys = [1] * 6 + [2, 3, 4, None]
    return [
        (
            change_id,
            rng.randrange(300),
            rng.choice(keys),
            rng.choice(["a", "a", "b", None]),
        )
        for change_id in rng.sample(range(count), count)
    ]


def test_asof_join_matches_brute_force_search(frame, uncoalesced):
    changes = generate_random_changes(400)
    rng = random.Random(2)
    keys = [1, 1, 2, 9, None]
    times = [None, *range(300)]
    left_rows = [(rng.choice(keys), rng.choice(times)) for _ in range(600)]
    left_rows += [(1, 150)] * 500

    def find_latest_change(key, as_of):
        can_match = key is not None and as_of is not None
        key_changes = [
            (ts, n, title)
            for n, ts, job_id, title in changes
            if can_match and job_id == key
        ]
        candidates = [change for change in key_changes if change[0] <= as_of]
        return max(candidates)[1:] if candidates else (None, None)

    joined_df = asof_join(
        frame("key int, at int", left_rows).repartition(6),
        frame("n int, at int, key int, title string", changes),
        "key",
        "at",
        "n",
    )
    assert to_multiset(joined_df) == to_multiset(
        [(*row, *find_latest_change(*row)) for row in left_rows]
    )


def test_title_history_matches_sequential_reference_under_skew(frame, uncoalesced):
    changes = generate_random_changes(900)
    expected = []
    for job_id in (1, 2, 3, 4):
        deduplicated = sorted(
            {
                ts: title for _, ts, key, title in sorted(changes) if key == job_id
            }.items()
        )
        period_starts = [
            next(group)
            for _, group in groupby(deduplicated, key=lambda change: change[1])
        ]
        period_ends = [ts for ts, _ in period_starts[1:]] + [None]
        for version, ((start, title), end) in enumerate(
            zip(period_starts, period_ends), 1
        ):
            expected.append((job_id, version, title, start, end))
    changes_df = frame(
        "change_id long, changed_at int, id long, job string", changes * 2
    )
    assert to_multiset(build_title_history(changes_df)) == to_multiset(expected)
