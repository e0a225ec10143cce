from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, when

from starload.operators.sampling import sample_per_group
from starload.operators.sketches import (
    distinct_counts,
    approx_frequent_values,
    range_bounds,
)
from starload.queries import insights, insights_sql
from tests.support import to_multiset, values


def assert_even_ranges(bounds, sorted_values):
    assert [bucket for bucket, _ in bounds] == list(range(1, 16))
    for bucket, upper in bounds:
        assert bisect_left(sorted_values, upper) < bisect_right(sorted_values, upper)
        assert (
            bisect_left(sorted_values, upper)
            <= (bucket / 16 + 0.001) * len(sorted_values) + 1
        )
        assert (
            bisect_right(sorted_values, upper)
            >= (bucket / 16 - 0.001) * len(sorted_values) - 1
        )


def test_approx_distinct_hires_are_close_to_exact_counts(spark, snapshot, duck):
    exact = {
        row[0]: row[1:]
        for row in duck.sql(insights_sql.EXACT_DISTINCT_HIRES).fetchall()
    }
    estimates = insights.approx_distinct_hires(spark, snapshot).collect()
    assert Counter(row.department_id for row in estimates) == Counter(exact.keys())
    for department, row_count, estimate in estimates:
        assert row_count == exact[department][0]
        assert estimate == pytest.approx(exact[department][1], rel=0.05, abs=2)


def test_distinct_counts_of_overlapping_groups(spark):
    df = spark.range(400_000).selectExpr("id % 2 AS g", "id % 150001 AS v")
    counts = distinct_counts(df, "g", "v").collect()
    assert to_multiset(row[:2] for row in counts) == to_multiset(
        [(0, 200_000), (1, 200_000), (None, 400_000)]
    )
    assert [row.distinct_count for row in counts] == pytest.approx(
        [150_001] * 3, rel=0.03
    )


def test_extract_bounds_partition_ids_evenly(spark, snapshot, duck):
    ids = [row[0] for row in duck.sql(insights_sql.SORTED_NUMERIC_IDS).fetchall()]
    assert_even_ranges(
        sorted(insights.approx_extract_bounds(spark, snapshot).collect()), ids
    )


def test_range_bounds_stay_exact_beyond_double_precision(spark):
    ids = range(10**17 + 1, 10**17 + 1_000_001, 2)
    df = spark.range(ids.start, ids.stop, ids.step)
    assert_even_ranges(sorted(range_bounds(df, "id", 16).collect()), ids)


def test_finds_all_frequent_jobs(spark, snapshot, duck):
    exact = dict(duck.sql(insights_sql.EXACT_JOB_COUNTS).fetchall())
    total = sum(exact.values())
    estimates = dict(insights.approx_frequent_jobs(spark, snapshot).collect())
    assert {
        job for job, count in exact.items() if count >= 0.005 * total
    } <= estimates.keys()
    for job, estimate in estimates.items():
        assert exact[job] >= 0.004 * total
        assert abs(estimate - exact[job]) <= 0.001 * total


def test_finds_frequent_values_in_long_tailed_data(spark):
    id_col = col("id")
    value_col = (
        when(id_col % 200 == 0, -1).when(id_col % 250 == 1, -2).otherwise(id_col)
    )
    df = spark.range(500_000).select(value_col.alias("v"))
    ((frequent_value, estimate),) = approx_frequent_values(df, "v", 0.005).collect()
    assert frequent_value == -1 and 2500 <= estimate <= 2500 + 175


def test_sketches_handle_empty_input(spark):
    empty_df = spark.range(10).filter("id < 0").withColumn("g", lit(1))
    assert distinct_counts(empty_df, "g", "id").collect() == [(None, 0, 0)]
    assert range_bounds(empty_df, "id", 16).collect() == []
    assert approx_frequent_values(empty_df, "id", 0.005).collect() == []


def test_audit_sample_is_uniform_subset_of_each_department(spark, snapshot, duck):
    population = duck.sql(insights_sql.SAMPLED_POPULATION).fetchall()
    sample = insights.audit_sample_per_department(spark, snapshot).collect()
    assert to_multiset(row[:5] for row in sample) <= to_multiset(population)
    for department in {row[0] for row in population}:
        population_batch_ids = sorted(
            row[4] for row in population if row[0] == department
        )
        sampled_rows = [row for row in sample if row.department_id == department]
        assert len(sampled_rows) == min(50, len(population_batch_ids))
        assert {row[5:] for row in sampled_rows} == {
            (len(population_batch_ids), len(population_batch_ids) / len(sampled_rows))
        }
        sample_batch_ids = sorted(row.batch_id for row in sampled_rows)
        for batch_id in set(population_batch_ids):
            sample_cdf = bisect_right(sample_batch_ids, batch_id) / len(sampled_rows)
            cdf_diff = sample_cdf - bisect_right(population_batch_ids, batch_id) / len(
                population_batch_ids
            )
            assert abs(cdf_diff) <= 0.4


def test_duplicates_are_sampled_as_separate_rows_regardless_of_partitioning(spark):
    id_col = col("id")
    df = spark.range(120_000).select(
        (id_col % 40).alias("g"), when(id_col % 3 > 0, id_col).alias("v")
    )
    sample_df = sample_per_group(df, "g", 50)
    duplicate_counts = Counter(values(sample_df.filter("v IS NULL"), "g"))
    assert sum(duplicate_counts.values()) / 2000 == pytest.approx(1 / 3, abs=0.04)
    assert len(duplicate_counts) == 40 and max(duplicate_counts.values()) < 35
    assert to_multiset(sample_df) == to_multiset(
        sample_per_group(df.repartition(7), "g", 50)
    )
    assert to_multiset(sample_df) != to_multiset(sample_per_group(df, "g", 50, seed=1))


def test_rows_are_sampled_with_equal_probability(spark):
    df = spark.range(16_000).selectExpr("id div 8 AS g", "least(id % 8, 5) AS v")
    sample_counts = Counter(values(sample_per_group(df, "g", 3), "v"))
    assert [sample_counts[v] for v in range(6)] == pytest.approx(
        [750] * 5 + [2250], rel=0.1
    )
