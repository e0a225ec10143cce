"""Approximate aggregates, sampling, record linkage and machine learning models."""

from pyspark.sql import DataFrame, SparkSession

from starload.plans import estimates, forecast, learning, linking
from starload.queries.inputs import read

HELD_OUT_YEAR = 2023


def approx_distinct_hires(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct stored hires, per department and overall."""
    departments = read(spark, folder, "warehouse_departments")
    return estimates.approx_count_distinct_hires(
        read(spark, folder, "warehouse_hires"), departments
    )


def approx_extract_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the id bounds that split the source hires into 16 roughly equal partitions."""
    return estimates.estimate_partition_bounds(read(spark, folder, "hired_employees"))


def approx_frequent_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """Find the job keys that occur in at least 0.5% of source hires, with estimated counts."""
    return estimates.estimate_frequent_jobs(read(spark, folder, "hired_employees"))


def audit_sample_per_department(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a reproducible stratified sample of 50 stored hires per department, with weights."""
    departments = read(spark, folder, "warehouse_departments")
    return estimates.audit_sample(read(spark, folder, "warehouse_hires"), departments)


def link_duplicate_hires(spark: SparkSession, folder: str) -> DataFrame:
    """Group source ids that refer to the same hire, including transitive duplicates."""
    return linking.duplicate_hire_groups(read(spark, folder, "hired_employees"))


def group_job_title_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Group spelling and case variants of job titles and assign each group a canonical title."""
    return linking.title_variant_groups(read(spark, folder, "jobs"))


def forecast_department_hires(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each department's quarterly hires for the held-out year, alongside the actuals."""
    hires = read(spark, folder, "hired_employees")
    departments = read(spark, folder, "departments")
    return forecast.forecast_hires(hires, departments, HELD_OUT_YEAR)


def impute_missing_department(spark: SparkSession, folder: str) -> DataFrame:
    """Predict a department for hires missing one, and for held-out hires to evaluate the model."""
    hires = read(spark, folder, "hired_employees")
    departments = read(spark, folder, "departments")
    return learning.suggest_departments(hires, departments, HELD_OUT_YEAR)


def cluster_jobs_by_season(spark: SparkSession, folder: str) -> DataFrame:
    """Group jobs into four clusters by their quarterly distribution of hires."""
    hires = read(spark, folder, "hired_employees")
    jobs = read(spark, folder, "jobs")
    return learning.cluster_jobs_by_seasonality(hires, jobs)
