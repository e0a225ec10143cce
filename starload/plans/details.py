"""Reports that join individual hires to their department and job names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bit_or,
    call_function,
    col,
    count,
    getbit,
    lit,
)

from starload.functions.times import QUARTERS
from starload.operators.numbering import POSITION, with_position
from starload.operators.schema import uppercase_column_names
from starload.operators.skew import Lookup, skew_join_many
from starload.plans.cleaning import fill_time_for_report, with_keys, with_hired_at
from starload.plans.model import REPORT_YEAR, Star


def hire_details(star: Star) -> DataFrame:
    """Return hires from all years, once per matching pair of department and job rows."""
    joined = _join_names(star.hires, ["name", "datetime"], star.departments, star.jobs)
    hire_time = fill_time_for_report(col("datetime")).alias("datetime")
    return uppercase_column_names(joined.select("job", "department", "name", hire_time))


def year_roster(star: Star, year: int = REPORT_YEAR) -> DataFrame:
    """Return the hires in a year's reports, numbered from 1 by department, job, time and name."""
    sort_cols = ("department", "job", "hired_at", "name")
    hires = with_hired_at(star.hires, year).dropna(subset="hired_at")
    joined = _join_names(
        hires, ["hired_at", "name"], star.departments, star.jobs
    ).select(*sort_cols)
    numbered = with_position(joined, [asc_nulls_last(name) for name in sort_cols])
    return numbered.select((col(POSITION) + 1).alias(POSITION), *sort_cols)


def distinct_quarterly_report(star: Star, year: int = REPORT_YEAR) -> DataFrame:
    """Build the quarterly report from distinct hire ids, so repeated loads cannot inflate it."""
    hires = with_hired_at(star.hires.filter(col("id") != ""), year)
    departments = star.departments.select("id", "department").dropna().distinct()
    jobs = star.jobs.select("id", "job").dropna().distinct()
    joined = _join_names(hires, ["id", "hired_at"], departments, jobs)
    # A bitmask of quarters lets all five distinct counts share a single shuffle of the ids.
    quarter_bit = call_function("shiftleft", lit(1), F.quarter("hired_at"))
    masks = joined.groupBy("department", "job", "id").agg(
        bit_or(quarter_bit).alias("quarters")
    )
    counts = (
        masks.dropna(subset="quarters")
        .groupBy("department", "job")
        .agg(
            *[
                F.sum(getbit("quarters", lit(quarter))).alias(f"q{quarter}")
                for quarter in QUARTERS
            ],
            count("*").alias("total_hired"),
        )
    )
    return uppercase_column_names(counts)


def _join_names(
    hires: DataFrame, hire_cols: list[str], departments: DataFrame, jobs: DataFrame
) -> DataFrame:
    lookups = []
    for dimension, name in ((departments, "department"), (jobs, "job")):
        lookup_df = dimension.select(col("id").cast("long"), name).toDF(
            f"{name}_key", name
        )
        lookups.append(Lookup(lookup_df, [f"{name}_key"], "inner"))
    return skew_join_many(
        with_keys(hires).select("department_key", "job_key", *hire_cols), lookups
    )
