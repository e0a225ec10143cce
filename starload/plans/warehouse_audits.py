"""Post-load audits for missing batches, reloaded rows, orphaned keys and drift from the source.

Each audit aggregates the hires before any join, so skewed ids and keys add no extra cost.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    every,
    lit,
    min_by,
    when,
)

from starload.functions.numbers import (
    parse_numeric_id,
    truncate_toward_zero,
    to_exact_bigint,
)
from starload.functions.text import is_blank
from starload.operators.numbering import POSITION, with_position
from starload.plans.cleaning import (
    parse_key,
    distinct_ids,
    fill_time_for_load,
    with_keys,
    with_hired_at,
)
from starload.plans.counts import count_with_names
from starload.plans.model import (
    HIRE_COLUMNS,
    KEY_COLUMNS,
    LOAD_TIME_SENTINEL,
    MISSING_KEY,
    REPORT_TIME_SENTINEL,
    REPORT_YEAR,
    Star,
)


def count_exclusion_reasons(star: Star, year: int = REPORT_YEAR) -> DataFrame:
    """Count the hires included in a year's reports, and the rest by first exclusion reason."""
    raw_time = col("datetime")
    hired_at = col("hired_at")
    time_reason = (
        when(
            is_blank(raw_time)
            | raw_time.isin(LOAD_TIME_SENTINEL, REPORT_TIME_SENTINEL),
            "missing_time",
        )
        .when(hired_at.isNull(), "malformed_time")
        .when(F.year(hired_at) != year, "other_year")
        .otherwise("counted")
    )
    hires = with_keys(with_hired_at(star.hires)).withColumn("reason", time_reason)
    counts = hires.groupBy("department_key", "job_key", "reason").agg(
        count("*").alias("hires")
    )

    # Resolve departments first, so the job join sees only one row per job and reason.
    counts = _with_unmatched_reason(
        counts, star.departments, "department", "job_key", "reason"
    )
    counts = _with_unmatched_reason(
        counts, star.jobs, "job", "department_reason", "reason"
    )
    reason = coalesce("department_reason", "job_reason", "reason").alias("reason")
    reason_counts = counts.groupBy(reason).agg(F.sum("hires").alias("hires"))
    return reason_counts.withColumn(
        "share", col("hires") / star.hires.agg(count("*")).scalar()
    )


def find_orphaned_keys(
    stored: Star, source_departments: DataFrame, source_jobs: DataFrame
) -> DataFrame:
    """Find stored hires' foreign keys missing from the stored dimensions; flag those in the source."""
    keys = stored.hires.select(
        "batch_id",
        truncate_toward_zero(parse_key(stored.hires, "department_id")).alias(
            "departments"
        ),
        parse_key(stored.hires, "job_id").alias("jobs"),
    ).unpivot("batch_id", ["departments", "jobs"], "dimension", "key_value")
    key_stats = (
        keys.filter(col("key_value") != MISSING_KEY)
        .groupBy("dimension", "key_value")
        .agg(
            count("*").alias("hires"),
            F.min("batch_id").alias("first_batch_id"),
            F.max("batch_id").alias("last_batch_id"),
        )
    )
    id_matches = to_exact_bigint(col("key_value")) == col("id")
    join_condition = (col("dimension") == col("table")) & id_matches
    orphans = key_stats.join(
        _ids_by_table(stored.departments, stored.jobs), join_condition, "left_anti"
    )
    joined = orphans.join(
        _ids_by_table(source_departments, source_jobs), join_condition, "left"
    )
    return joined.select(*key_stats.columns, col("id").isNotNull().alias("in_source"))


def reconcile(source: DataFrame, stored: DataFrame) -> DataFrame:
    """Reconcile source and stored hires by comparing each id's set of cleaned row versions."""

    def normalize_hires(hires: DataFrame, in_source: bool) -> DataFrame:
        cleaned_cols = {name: parse_key(hires, name) for name in KEY_COLUMNS}
        cleaned_cols["datetime"] = fill_time_for_load(col("datetime"))
        cleaned_hires = hires.filter(col("id") != "").withColumns(cleaned_cols)
        return cleaned_hires.select(*HIRE_COLUMNS, lit(in_source).alias("in_source"))

    source_count = col("source_rows")
    stored_count = col("warehouse_rows")
    by_version = (
        normalize_hires(source, True)
        .unionByName(normalize_hires(stored, False))
        .groupBy(*HIRE_COLUMNS)
    )
    version_counts = by_version.agg(
        count_if("in_source").alias("source_rows"),
        count_if(~col("in_source")).alias("warehouse_rows"),
    )
    id_counts = version_counts.groupBy("id").agg(
        F.sum(source_count).alias("source_rows"),
        F.sum(stored_count).alias("warehouse_rows"),
        every((source_count > 0) & (stored_count > 0)).alias("alike"),
    )
    status = (
        when(stored_count == 0, "not_loaded")
        .when(source_count == 0, "gone_from_source")
        .when(col("alike"), "same")
        .otherwise("differs")
    )
    return id_counts.select("id", source_count, stored_count, status.alias("status"))


def compute_batch_stats(hires: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute each batch's ``row_count`` and numeric id range, plus any extra aggregates."""
    parsed_hires = hires.withColumn("number", parse_numeric_id(col("id")))
    return parsed_hires.groupBy("batch_id").agg(
        count("*").alias("row_count"),
        F.min("number").alias("min_id"),
        F.max("number").alias("max_id"),
        *extra_aggs,
    )


def summarize_batches(hires: DataFrame) -> DataFrame:
    """Summarize each batch's size, id range, missing values and rows with a previously loaded id.

    A row with an id is either reloaded or in that id's first batch. Counting the latter needs
    only aggregation, which avoids joining ids back to their rows.
    """
    has_id = col("id") != ""
    department_key, job_key = (parse_key(hires, name) for name in KEY_COLUMNS)
    batch_stats = compute_batch_stats(
        hires,
        count_if(fill_time_for_load(col("datetime")) == LOAD_TIME_SENTINEL).alias(
            "missing_times"
        ),
        count_if((department_key == MISSING_KEY) | (job_key == MISSING_KEY)).alias(
            "missing_keys"
        ),
        count_if(has_id).alias("with_id"),
    )
    id_batch_counts = hires.filter(has_id).groupBy("id", "batch_id").count()
    first_batches = id_batch_counts.groupBy("id").agg(
        F.min("batch_id").alias("batch_id"), min_by("count", "batch_id").alias("count")
    )
    new_row_counts = first_batches.groupBy("batch_id").agg(
        F.sum("count").alias("fresh")
    )
    reloaded_count = col("with_id") - coalesce("fresh", lit(0))
    summaries = batch_stats.join(new_row_counts, "batch_id", "left").withColumn(
        "reloaded_rows", reloaded_count
    )
    return summaries.drop("with_id", "fresh")


def find_batch_gaps(hires: DataFrame) -> DataFrame:
    """Find gaps in the batch id sequence, with the hire ids before and after each gap."""
    batches = with_position(compute_batch_stats(hires), ["batch_id"])
    prev_batches = batches.select(POSITION, "batch_id", "max_id").toDF(
        POSITION, "below", "id_before"
    )
    next_batches = batches.select(col(POSITION) - 1, "batch_id", "min_id")
    adjacent_batches = prev_batches.join(
        next_batches.toDF(POSITION, "above", "id_after"), POSITION
    )
    gap_start = col("below") + 1
    gap_end = col("above") - 1
    return adjacent_batches.filter(gap_start <= gap_end).select(
        gap_start.alias("first_missing"),
        gap_end.alias("last_missing"),
        (gap_end - gap_start + 1).alias("batches"),
        "id_before",
        "id_after",
    )


def find_report_drift(source: Star, stored: Star, year: int = REPORT_YEAR) -> DataFrame:
    """Find (department, job) pairs whose source and warehouse hire counts differ for a year."""
    combined = count_with_names(source, year).withColumn("in_source", lit(True))
    combined = combined.unionByName(
        count_with_names(stored, year).withColumn("in_source", lit(False))
    )
    in_source = col("in_source")
    hire_count = col("total_hired")
    counts = (
        combined.dropna(subset=["department", "job"])
        .groupBy("department", "job")
        .agg(
            F.sum(when(in_source, hire_count).otherwise(0)).alias("source_count"),
            F.sum(when(~in_source, hire_count).otherwise(0)).alias("warehouse_count"),
        )
    )
    drift = counts.withColumn(
        "difference", col("warehouse_count") - col("source_count")
    )
    return drift.filter(col("difference") != 0)


def _with_unmatched_reason(
    counts: DataFrame, dimension: DataFrame, name: str, *group_cols: str
) -> DataFrame:
    """Re-aggregate counts, replacing a dimension key with its unmatched reason (null if matched)."""
    key = col(f"{name}_key")
    unmatched_reason = when(key == MISSING_KEY, f"missing_{name}").otherwise(
        f"unknown_{name}"
    )
    reason = when(col("id").isNull(), unmatched_reason).alias(f"{name}_reason")
    joined = counts.join(distinct_ids(dimension, "id"), key == col("id"), "left")
    return joined.groupBy(reason, *group_cols).agg(F.sum("hires").alias("hires"))


def _ids_by_table(departments: DataFrame, jobs: DataFrame) -> DataFrame:
    department_ids = distinct_ids(departments, "id").withColumn(
        "table", lit("departments")
    )
    return department_ids.unionByName(
        distinct_ids(jobs, "id").withColumn("table", lit("jobs"))
    )
