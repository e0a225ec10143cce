"""Approximate statistics for very large hire tables, computed from sketches and samples."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starload.functions.numbers import parse_numeric_id
from starload.operators.sampling import sample_per_group
from starload.operators.sketches import (
    distinct_counts,
    approx_frequent_values,
    range_bounds,
)
from starload.operators.skew import skew_join
from starload.plans.cleaning import distinct_ids, with_key

_LARGEST_EXACT_KEY = 2**53


def approx_count_distinct_hires(hires: DataFrame, departments: DataFrame) -> DataFrame:
    """Count rows and estimate distinct hire ids, per known department and across all of them."""
    hires_with_id = with_key(hires.filter(col("id") != ""), "department")
    department_keys = distinct_ids(departments, "department_key")
    matched = skew_join(hires_with_id, department_keys, ["department_key"], "inner")
    counts = distinct_counts(matched, "department_key", "id")
    return counts.toDF("department_id", "row_count", "distinct_hires")


def estimate_partition_bounds(hires: DataFrame, num_partitions: int = 16) -> DataFrame:
    """Estimate id bounds that split hires with a numeric id into balanced range partitions."""
    numeric_ids = hires.select(parse_numeric_id(col("id")).alias("number"))
    return range_bounds(numeric_ids, "number", num_partitions).toDF("cut", "upper_id")


def estimate_frequent_jobs(hires: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Estimate which job keys, known or not, have at least ``min_share`` of validly keyed hires."""
    keyed = with_key(hires, "job").filter(col("job_key").between(1, _LARGEST_EXACT_KEY))
    return approx_frequent_values(keyed, "job_key", min_share).toDF(
        "job_id", "estimated_hires"
    )


def audit_sample(
    hires: DataFrame, departments: DataFrame, sample_size: int = 50, seed: int = 0
) -> DataFrame:
    """Return a reproducible, weighted sample of stored hires, stratified by department.

    Hires with an unknown department form an extra stratum with a null ``department_id``.
    """
    output_cols = ("id", "name", "datetime", "batch_id")
    lookup = distinct_ids(departments, "department_key")
    lookup = lookup.withColumn("department_id", col("department_key"))
    keyed = with_key(hires, "department").select("department_key", *output_cols)
    joined = skew_join(keyed, lookup, ["department_key"], "left").select(
        "department_id", *output_cols
    )
    return sample_per_group(joined, "department_id", sample_size, seed)
