"""Run the streaming jobs by replaying a table in micro-batches, restarting between batches."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_date

from starload.plans.model import ABOVE_MEAN_REPORT, HIRES, JOBS, QUARTERLY_REPORT, Star
from starload.queries.inputs import (
    lowercase_columns,
    read,
    read_source_star,
    create_warehouse_copy,
)
from starload.streaming import loading, quarters, reports
from starload.streaming.jobs import StreamJob
from starload.streaming.replay import replay_in_micro_batches
from starload.warehouse.loads import LOAD_ID
from starload.warehouse.tables import Warehouse


def stream_ingest_hires(spark: SparkSession, folder: str) -> DataFrame:
    """Clean and stream the source hires into a new fact table and return it."""
    warehouse = Warehouse.scratch(spark)
    replay_in_micro_batches(
        read(spark, folder, "hired_employees"), partial(loading.ingest_hires, warehouse)
    )
    return warehouse.read(HIRES)


def stream_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream CSV lines and return the skipped, malformed, bad-key and accepted counts per file."""
    warehouse = Warehouse.scratch(spark)
    replay_in_micro_batches(
        read(spark, folder, "hire_csv_lines"),
        partial(loading.load_csv_lines, warehouse),
    )
    return loading.read_file_line_counts(warehouse)


def stream_upsert_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert an out-of-order feed of title changes and return the jobs table."""
    warehouse = create_warehouse_copy(spark, folder, JOBS)
    replay_in_micro_batches(
        read(spark, folder, "job_changes"),
        partial(loading.upsert_job_titles, warehouse),
    )
    return warehouse.read(JOBS)


def stream_drop_repeated_hires(spark: SparkSession, folder: str) -> DataFrame:
    """Return the source hires deduplicated across micro-batches."""
    warehouse = Warehouse.scratch(spark)
    replay_in_micro_batches(
        read(spark, folder, "hired_employees"),
        partial(loading.deduplicate_records, warehouse),
    )
    return lowercase_columns(warehouse.read(loading.DISTINCT_HIRES).drop(LOAD_ID))


def stream_quarterly_hires(spark: SparkSession, folder: str) -> DataFrame:
    """Return the quarterly report after the final micro-batch of hires."""
    return _replay_hires(spark, folder, reports.track_quarterly_report).read(
        QUARTERLY_REPORT
    )


def stream_above_mean_departments(spark: SparkSession, folder: str) -> DataFrame:
    """Return the above-mean departments report after the final micro-batch of hires."""
    return _replay_hires(spark, folder, reports.track_above_mean_report).read(
        ABOVE_MEAN_REPORT
    )


def stream_rolling_hires(spark: SparkSession, folder: str) -> DataFrame:
    """Return the final hire counts per department and four-week sliding window."""
    warehouse = Warehouse.scratch(spark)
    departments = read(spark, folder, "departments")
    build_job = partial(reports.track_rolling_hires, warehouse, departments=departments)
    replay_in_micro_batches(read(spark, folder, "hired_employees"), build_job)
    return lowercase_columns(warehouse.read(reports.ROLLING_HIRES_TABLE))


def stream_close_quarters(spark: SparkSession, folder: str) -> DataFrame:
    """Replay hires in arrival order and return the quarters whose grace period has expired."""
    warehouse = Warehouse.scratch(spark)
    star = read_source_star(spark, folder)
    arrived_at = col("arrived_at")

    def build_job(hires: DataFrame) -> StreamJob:
        return quarters.finalize_quarters(
            warehouse, star._replace(hires=hires), arrived_at
        )

    replay_in_micro_batches(
        read(spark, folder, "hire_arrivals"),
        build_job,
        arrival=unix_date(arrived_at.cast("date")),
    )
    return warehouse.read(quarters.CLOSED_QUARTERS).drop(LOAD_ID)


def _replay_hires(
    spark: SparkSession, folder: str, build_job: Callable[[Warehouse, Star], StreamJob]
) -> Warehouse:
    """Run a job with streaming hires and static dimensions, and return its warehouse."""
    warehouse = Warehouse.scratch(spark)
    star = read_source_star(spark, folder)
    replay_in_micro_batches(
        star.hires, lambda hires: build_job(warehouse, star._replace(hires=hires))
    )
    return warehouse
