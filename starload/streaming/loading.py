"""Streaming ingestion of hires, CSV lines and job title changes."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    struct,
    unix_micros,
    when,
)

from starload.operators.schema import validate_rows
from starload.plans.cleaning import clean_for_load, is_invalid_key, validate_hires
from starload.plans.model import CSV_HIRES, HIRE_SCHEMA, HIRES, JOBS
from starload.runtime import run_concurrently
from starload.sources.csv import ACCEPTED, MALFORMED, SKIPPED, parse_lines, screen_lines
from starload.streaming.jobs import StreamJob
from starload.warehouse.batches import BatchConfig, append_batches
from starload.warehouse.loads import Load
from starload.warehouse.rejects import write_rejected_rows
from starload.warehouse.tables import Warehouse
from starload.warehouse.upsert import upsert

CSV_LINE_COUNTS = "CSV_TALLIES"
DISTINCT_HIRES = "DISTINCT_HIRES"

BAD_KEY = "bad_key"
_LINE_CLASSES = (SKIPPED, MALFORMED, BAD_KEY, ACCEPTED)


def ingest_hires(
    warehouse: Warehouse, hires: DataFrame, chunk_size: int = 500
) -> StreamJob:
    """Clean each micro-batch of hires and append it in batches with consecutive IDs from 1.

    Hires are batched in arrival order, so a micro-batch is never shuffled.
    """
    # If the first micro-batch has no valid rows, the table is left empty. IDs must still start at 1.
    batch_config = BatchConfig(chunk_size, if_empty=0)

    def process_batch(batch_df: DataFrame, load: Load) -> None:
        valid_df, rejected_df = validate_hires(batch_df)
        cleaned_df = clean_for_load(valid_df)
        append_batches(
            warehouse,
            HIRES,
            cleaned_df,
            [],
            batch_config,
            load=load,
            rejected=[rejected_df],
        )

    return StreamJob(hires, process_batch)


def load_csv_lines(warehouse: Warehouse, lines: DataFrame) -> StreamJob:
    """Load hires from streaming CSV lines, quarantine invalid lines and count lines per file."""
    status = col("status")
    has_invalid_key = is_invalid_key(col("record.department_id")) | is_invalid_key(
        col("record.job_id")
    )
    validated_status = when((status == ACCEPTED) & has_invalid_key, BAD_KEY).otherwise(
        status
    )

    def process_batch(batch_df: DataFrame, load: Load) -> None:
        parsed_df = parse_lines(batch_df, HIRE_SCHEMA).withColumn(
            "status", validated_status
        )
        valid_df, rejected_df = screen_lines(parsed_df)
        line_counts_df = parsed_df.groupBy("file_name", "status").agg(
            count("*").alias("lines")
        )
        run_concurrently(
            warehouse.spark,
            partial(load.store, warehouse, CSV_HIRES, valid_df),
            partial(load.store, warehouse, CSV_LINE_COUNTS, line_counts_df),
            partial(write_rejected_rows, warehouse, CSV_HIRES, [rejected_df], load),
        )

    return StreamJob(lines, process_batch)


def read_file_line_counts(warehouse: Warehouse) -> DataFrame:
    """Return the total and per-status line counts for each CSV file ingested so far."""
    status_counts = [
        F.sum(when(col("status") == status, col("lines")).otherwise(0)).alias(status)
        for status in _LINE_CLASSES
    ]
    by_file = warehouse.read(CSV_LINE_COUNTS).groupBy("file_name")
    return by_file.agg(F.sum("lines").alias("line_count"), *status_counts)


def upsert_job_titles(warehouse: Warehouse, changes: DataFrame) -> StreamJob:
    """Upsert each job's latest title change into the jobs table, regardless of arrival order.

    The state holds each job's latest change and the micro-batch it first appeared in, so stale
    or redelivered changes are not emitted. Changes with a null job ID are rejected once each.
    """
    fallback_key = when(col("id").isNull(), col("change_id"))
    timestamped_df = changes.withColumn("age", -unix_micros(current_timestamp()))
    latest_change = F.max(struct("changed_at", "change_id", "job", "age")).alias(
        "winner"
    )
    state_df = timestamped_df.groupBy("id", fallback_key).agg(
        latest_change, F.min("age").alias("newest")
    )
    updates_df = (
        state_df.filter("winner.age = newest").select("id", "winner.*").drop("age")
    )

    def process_batch(batch_df: DataFrame, load: Load) -> None:
        valid_df, rejected_df = validate_rows(
            batch_df, {"missing_id": col("id").isNull()}
        )
        upsert(
            warehouse,
            JOBS,
            valid_df.select("id", "job"),
            "id",
            load=load,
            rejected=[rejected_df],
        )

    return StreamJob(updates_df, process_batch, "update")


def deduplicate_records(
    warehouse: Warehouse, df: DataFrame, table: str = DISTINCT_HIRES
) -> StreamJob:
    """Write each distinct record once, no matter how late its duplicates arrive.

    There is no watermark, so the state holds every distinct record. An aggregation is used instead
    of ``dropDuplicates`` so that duplicates are combined before the shuffle. A record is new when
    its first-seen and last-seen micro-batch timestamps are equal.
    """
    by_record = df.withColumn("_delivered", current_timestamp()).groupBy(*df.columns)
    flagged_df = by_record.agg(
        (F.min("_delivered") == F.max("_delivered")).alias("_new")
    )

    def process_batch(batch_df: DataFrame, load: Load) -> None:
        load.store(warehouse, table, batch_df.filter("_new").drop("_new"))

    return StreamJob(flagged_df, process_batch, "update")
