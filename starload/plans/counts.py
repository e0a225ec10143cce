"""Hire counts per department and job, the base of every report.

Hires are aggregated by key before joining the dimensions. The fact table is thus scanned once and
partially aggregated before any shuffle, and a skewed job with a third of all hires reaches the join
as one row per department. No join hints are used: Spark broadcasts a dimension only if it is small.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from starload.functions.times import QUARTERS
from starload.plans.cleaning import with_keys, with_hired_at
from starload.plans.model import Star

QUARTER_COLUMNS = tuple(f"q{quarter}" for quarter in QUARTERS)
MEASURES = (*QUARTER_COLUMNS, "total_hired")


def count_by_keys(
    hires: DataFrame, year: int | None = None, **period_cols: Column
) -> DataFrame:
    """Count hires with a valid timestamp per department and job key, by quarter and in total.

    ``period_cols`` are extra grouping columns derived from ``hired_at``. Supports streaming input.
    """
    hires_df = with_keys(with_hired_at(hires, year))
    hires_df = hires_df.withColumns({**period_cols, "quarter": F.quarter("hired_at")})
    counts = hires_df.groupBy("department_key", "job_key", *period_cols).agg(
        *[
            count_if(col("quarter") == quarter).alias(f"q{quarter}")
            for quarter in QUARTERS
        ],
        count("quarter").alias("total_hired"),
    )
    return counts.filter(col("total_hired") > 0)


def join_dimension_names(
    counts: DataFrame,
    departments: DataFrame,
    jobs: DataFrame,
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """Replace the keys in ``counts`` with ``department`` and ``job`` names, which may be null.

    A hire counts once per matching pair of dimension rows, so duplicate dimension rows multiply
    the measures instead of fanning out the join.
    """
    joined = counts.join(
        _build_name_lookup(departments, "department"), "department_key"
    )
    joined = joined.join(_build_name_lookup(jobs, "job"), "job_key")
    match_count = col("department_rows") * col("job_rows")
    weighted = joined.withColumns({name: col(name) * match_count for name in measures})
    return weighted.drop("department_key", "job_key", "department_rows", "job_rows")


def count_with_names(
    star: Star, year: int | None = None, **period_cols: Column
) -> DataFrame:
    """Count hires with :func:`count_by_keys`, then apply :func:`join_dimension_names`."""
    return join_dimension_names(
        count_by_keys(star.hires, year, **period_cols), star.departments, star.jobs
    )


def sum_by(
    counts: DataFrame, *group_cols: str, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Sum the measures per group. Null grouping keys are dropped, while ``''`` is kept."""
    sums = [F.sum(name).alias(name) for name in measures]
    return counts.dropna(subset=group_cols).groupBy(*group_cols).agg(*sums)


def _build_name_lookup(dimension: DataFrame, name_col: str) -> DataFrame:
    row_counts = dimension.groupBy("id", name_col).count()
    return row_counts.toDF(f"{name_col}_key", name_col, f"{name_col}_rows")
