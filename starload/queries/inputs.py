"""Schemas and readers for snapshot tables, and scratch targets for jobs that write."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.plans.model import DEPARTMENTS, HIRES, JOBS, SOURCE_SCHEMAS, Star
from starload.plans.settings import read_sources
from starload.runtime import run_concurrently
from starload.sources.jdbc import Database
from starload.sources.specs import FileSource
from starload.warehouse.batches import BATCH_ID
from starload.warehouse.layouts import Layout
from starload.warehouse.tables import Warehouse

JDBC_URL_CONF = "spark.starload.jdbc.url"

TABLES = {
    **SOURCE_SCHEMAS,
    "warehouse_hires": (
        "id string, name string, datetime string, department_id double, job_id double,"
        " batch_id bigint"
    ),
    "warehouse_departments": SOURCE_SCHEMAS["departments"],
    "warehouse_jobs": SOURCE_SCHEMAS["jobs"],
    "hire_csv_lines": "line_id bigint, file_name string, line string",
    "job_changes": "change_id bigint, changed_at timestamp_ntz, id bigint, job string",
    "hire_arrivals": (
        "arrival_id bigint, arrived_at timestamp_ntz, id string, datetime string,"
        " department_id string, job_id string"
    ),
    "employee_profiles": (
        "employee_id bigint, grade int, score float, remark string, active boolean,"
        " seen_at timestamp_ntz, start_date date, salary decimal(10,2), tags array<string>,"
        " desk struct<site:string,room:int>"
    ),
    "profile_updates": "employee_id bigint, salary string, active string, grade string",
}

_SNAPSHOTS = {
    HIRES: "warehouse_hires",
    DEPARTMENTS: "warehouse_departments",
    JOBS: "warehouse_jobs",
}


def get_table_path(folder: str, table: str) -> str:
    """Return the path of a snapshot table, which may be a single Parquet file or a directory."""
    return f"{folder}/{table}.parquet"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a snapshot table with its declared schema."""
    return spark.read.schema(TABLES[table]).parquet(get_table_path(folder, table))


def read_source_star(spark: SparkSession, folder: str) -> Star:
    """Read the source hires, departments and jobs."""
    return Star(*[read(spark, folder, table) for table in SOURCE_SCHEMAS])


def read_validated_source(spark: SparkSession, folder: str) -> Star:
    """Like :func:`read_source_star`, but reject files whose columns do not match the schema."""
    sources = {
        table: FileSource("parquet", get_table_path(folder, table))
        for table in SOURCE_SCHEMAS
    }
    return read_sources(spark, sources).star


def read_stored_star(spark: SparkSession, folder: str) -> Star:
    """Read the warehouse hires, departments and jobs loaded by previous runs."""
    return Star(*[read(spark, folder, snapshot) for snapshot in _SNAPSHOTS.values()])


def create_warehouse_copy(spark: SparkSession, folder: str, *tables: str) -> Warehouse:
    """Copy the given warehouse tables (default: all three) from the snapshot to a scratch warehouse."""
    warehouse = Warehouse.scratch(spark)

    def copy_table(table: str) -> None:
        df = read(spark, folder, _SNAPSHOTS[table])
        layout = (
            Layout.by_batch(spark, BATCH_ID)
            if table == HIRES
            else Layout.by_key(df, "id")
        )
        warehouse.replace(table, df, layout=layout)

    run_concurrently(
        spark, *[partial(copy_table, table) for table in tables or _SNAPSHOTS]
    )
    return warehouse


def get_scratch_database(spark: SparkSession) -> Database:
    """Return the database configured by ``spark.starload.jdbc.url``, or an embedded one if unset."""
    url = spark.conf.get(JDBC_URL_CONF, None)
    return Database(spark, url) if url else Database.embedded(spark)


def get_middle_batch_id(hires: DataFrame) -> int:
    """Return the midpoint of the min and max batch ids, rounded down, or 0 if there are no rows."""
    min_batch_id, max_batch_id = hires.agg(F.min("batch_id"), F.max("batch_id")).first()
    return 0 if min_batch_id is None else (min_batch_id + max_batch_id) // 2


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Restore lowercase column names on a DataFrame read from the warehouse."""
    return df.toDF(*map(str.lower, df.columns))
