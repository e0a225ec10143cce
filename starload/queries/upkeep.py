"""Idempotent loads, fact table maintenance and job title history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starload.plans import history, loading, maintenance
from starload.plans.model import HIRES
from starload.queries.inputs import (
    lowercase_columns,
    get_middle_batch_id,
    read,
    create_warehouse_copy,
)
from starload.warehouse.batches import BATCH_ID
from starload.warehouse.tables import Warehouse


def incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Run the incremental load twice and return the appended rows. The second run adds nothing."""
    warehouse = create_warehouse_copy(spark, folder, HIRES)
    source = read(spark, folder, "hired_employees")
    batch_ids = loading.append_new_hires(warehouse, source)
    loading.append_new_hires(warehouse, source)
    return warehouse.read(HIRES).filter(col(BATCH_ID) >= batch_ids.start)


def upsert_hires_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the source hires by id, including corrections, and return the hires table."""
    warehouse = create_warehouse_copy(spark, folder, HIRES)
    loading.upsert_hires(warehouse, read(spark, folder, "hired_employees"))
    return warehouse.read(HIRES)


def deduplicate_reloaded_hires(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate and return the hires table, keeping the latest loaded version of each hire."""
    warehouse = create_warehouse_copy(spark, folder, HIRES)
    maintenance.deduplicate_hires(warehouse)
    return warehouse.read(HIRES)


def rollback_to_batch(
    spark: SparkSession, folder: str, batch_id: int | None = None
) -> DataFrame:
    """Roll the hires table back to ``batch_id`` (the middle batch by default) and return it."""
    warehouse = create_warehouse_copy(spark, folder, HIRES)
    maintenance.roll_back(
        warehouse,
        get_middle_batch_id(warehouse.read(HIRES)) if batch_id is None else batch_id,
    )
    return warehouse.read(HIRES)


def compact_hires_table(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the hires table's files, sorting by year and batch, and return the unchanged rows."""
    warehouse = create_warehouse_copy(spark, folder, HIRES)
    maintenance.compact_hires(warehouse)
    return warehouse.read(HIRES)


def year_partitioned_hires(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return a typed copy of the hires table, partitioned by year."""
    warehouse = Warehouse.scratch(spark)
    maintenance.store_by_year(warehouse, read(spark, folder, "warehouse_hires"))
    return warehouse.read(maintenance.HIRES_BY_YEAR)


def job_title_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the SCD Type 2 history of job titles."""
    warehouse = Warehouse.scratch(spark)
    history.store_title_history(warehouse, read(spark, folder, "job_changes"))
    return lowercase_columns(warehouse.read(history.TITLE_HISTORY))


def hires_with_title_at_hire(spark: SparkSession, folder: str) -> DataFrame:
    """Join each source hire to its job title as of the hire timestamp."""
    hires = read(spark, folder, "hired_employees")
    changes = read(spark, folder, "job_changes")
    return history.join_title_at_hire(hires, changes)
