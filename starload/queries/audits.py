"""Pre-load source audits and post-load warehouse audits."""

from pyspark.sql import DataFrame, SparkSession

from starload.operators.profiling import profile_columns
from starload.plans import source_audits, warehouse_audits
from starload.queries.inputs import (
    lowercase_columns,
    read,
    read_source_star,
    read_stored_star,
)
from starload.warehouse.tables import Warehouse


def validate_source_hires(spark: SparkSession, folder: str) -> DataFrame:
    """Store and return source hires that would be rejected, defaulted, duplicated or unreported."""
    warehouse = Warehouse.scratch(spark)
    source_audits.store_hire_problems(warehouse, read_source_star(spark, folder))
    return lowercase_columns(warehouse.read(source_audits.HIRE_PROBLEMS))


def profile_source_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each source hire column: missing, numeric and distinct counts, max length and mode."""
    return profile_columns(read(spark, folder, "hired_employees"))


def dimension_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find null, duplicate and conflicting ids and shared names in source and stored dimensions."""
    tables = ("departments", "jobs", "warehouse_departments", "warehouse_jobs")
    return source_audits.audit_dimensions(
        {name: read(spark, folder, name) for name in tables}
    )


def dimension_change_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the jobs upsert action for each id without writing anything."""
    incoming = read(spark, folder, "jobs")
    stored = read(spark, folder, "warehouse_jobs")
    return source_audits.preview_upsert(incoming, stored, "job")


def report_exclusion_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Count the stored hires included in the reports, and the rest by exclusion reason."""
    return warehouse_audits.count_exclusion_reasons(read_stored_star(spark, folder))


def orphan_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find orphaned foreign keys in the stored hires and flag those that exist in the source."""
    departments = read(spark, folder, "departments")
    jobs = read(spark, folder, "jobs")
    return warehouse_audits.find_orphaned_keys(
        read_stored_star(spark, folder), departments, jobs
    )


def reconcile_source_and_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each hire id as not loaded, missing from the source, unchanged or changed."""
    source = read(spark, folder, "hired_employees")
    stored = read(spark, folder, "warehouse_hires")
    return warehouse_audits.reconcile(source, stored)


def batch_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each stored batch's size, id range, missing values and reloaded rows."""
    return warehouse_audits.summarize_batches(read(spark, folder, "warehouse_hires"))


def missing_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Find batch id gaps caused by lost chunks, with the hire ids before and after each gap."""
    return warehouse_audits.find_batch_gaps(read(spark, folder, "warehouse_hires"))


def report_drift_from_source(spark: SparkSession, folder: str) -> DataFrame:
    """Find differences between warehouse and source hire counts for the report year."""
    return warehouse_audits.find_report_drift(
        read_source_star(spark, folder), read_stored_star(spark, folder)
    )
