"""Queries that demonstrate table maintenance and type handling on the snapshot tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, lit

from starload.operators import schema
from starload.operators.numbering import with_chunks
from starload.plans import loading
from starload.plans.model import DEPARTMENTS, JOBS
from starload.queries.inputs import read, create_warehouse_copy
from starload.warehouse import batches
from starload.warehouse.loads import Load
from starload.warehouse.rejects import write_rejected_rows
from starload.warehouse.tables import Warehouse
from starload.warehouse.upsert import upsert

PROFILES = "EMPLOYEE_PROFILES"


def ensure_table_types(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip the profiles through a table created with the warehouse's five column types."""
    warehouse = Warehouse.scratch(spark)
    profiles = read(spark, folder, "employee_profiles")
    warehouse.ensure(PROFILES, profiles.schema)
    warehouse.append(PROFILES, profiles)
    warehouse.ensure(PROFILES.lower(), profiles.schema)
    return warehouse.read(PROFILES)


def append_single_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Append warehouse jobs as batch 1 and source jobs as batch 2 to a new table and return it."""
    warehouse = Warehouse.scratch(spark)
    batches.append_batch(warehouse, JOBS, read(spark, folder, "warehouse_jobs"), 1)
    batches.append_batch(warehouse, JOBS, read(spark, folder, "jobs"), 2)
    return warehouse.read(JOBS)


def conform_to_target(spark: SparkSession, folder: str) -> DataFrame:
    """Conform the profile updates to the profiles schema, quarantining rejected rows."""
    target_schema = schema.uppercase_column_names(
        read(spark, folder, "employee_profiles")
    ).schema
    accepted, rejected = schema.conform_to_schema(
        read(spark, folder, "profile_updates"), target_schema
    )
    write_rejected_rows(Warehouse.scratch(spark), PROFILES, [rejected], Load())
    return accepted


def upsert_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert source rows into both dimension tables by id and return their union."""
    warehouse = create_warehouse_copy(spark, folder, DEPARTMENTS, JOBS)
    departments = read(spark, folder, "departments")
    jobs = read(spark, folder, "jobs")
    loading.upsert_dimensions(warehouse, departments, jobs)
    departments, jobs = (
        warehouse.read(table).select(lit(table.lower()), "*")
        for table in (DEPARTMENTS, JOBS)
    )
    return departments.union(jobs).toDF("DIMENSION", "ID", "NAME")


def upsert_partial_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert string-typed updates for a subset of columns and return the profiles table."""
    warehouse = Warehouse.scratch(spark)
    warehouse.replace(PROFILES, read(spark, folder, "employee_profiles"))
    upsert(warehouse, PROFILES, read(spark, folder, "profile_updates"), "employee_id")
    return warehouse.read(PROFILES)


def drop_and_replace_table(spark: SparkSession, folder: str) -> DataFrame:
    """Drop a table twice, recreate it, replace it with a different schema and return it."""
    warehouse = Warehouse.scratch(spark)
    warehouse.append("result", read(spark, folder, "warehouse_jobs"))
    warehouse.drop("RESULT")
    warehouse.drop("result")
    warehouse.replace("Result", read(spark, folder, "jobs"))
    warehouse.replace("RESULT", read(spark, folder, "hired_employees"))
    return warehouse.read("result")


def last_batch_id(spark: SparkSession, folder: str) -> DataFrame:
    """Return the batch ID the next load continues from for populated, empty and missing tables."""
    warehouse = Warehouse.scratch(spark)
    hires = read(spark, folder, "warehouse_hires")
    warehouse.append("filled", hires)
    warehouse.ensure("empty", hires.schema)
    batch_id_columns = [
        lit(batches.get_last_batch_id(warehouse, table)).cast("long").alias(table)
        for table in ("filled", "empty", "missing")
    ]
    return (
        spark.range(1)
        .select(*batch_id_columns)
        .unpivot([], None, "target", "last_batch_id")
    )


def chunk_rows(spark: SparkSession, folder: str, size: int = 500) -> DataFrame:
    """Assign each profile a row position and chunk, ordered by start date and employee id."""
    profiles = read(spark, folder, "employee_profiles").select(
        "employee_id", "start_date"
    )
    return with_chunks(profiles, [asc_nulls_last("start_date"), "employee_id"], size)


def coerce_for_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Coerce the profile column types for writing to a relational database."""
    return schema.coerce_for_database(read(spark, folder, "employee_profiles"))


def fill_blank(spark: SparkSession, folder: str) -> DataFrame:
    """Cast the simple profile columns to strings and fill missing values with ``''``."""
    profiles = read(spark, folder, "employee_profiles")
    return schema.fill_blank(profiles.drop("seen_at", "tags", "desk"))
