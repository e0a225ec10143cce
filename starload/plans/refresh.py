"""Incrementally refresh and backfill the stored quarterly reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from starload.operators.schema import uppercase_column_names
from starload.plans.counts import (
    QUARTER_COLUMNS,
    count_by_keys,
    count_with_names,
    sum_by,
    join_dimension_names,
)
from starload.plans.model import HIRES, QUARTERLY_REPORT, REPORT_YEAR, Star
from starload.plans.reports import quarterly_report
from starload.runtime import staged
from starload.warehouse.batches import get_pending_batch_ranges
from starload.warehouse.tables import Warehouse

YEARLY_REPORTS = "QUARTERLY_HIRES_BY_YEAR"
COUNTS_BY_KEY = "QUARTERLY_HIRES_BY_KEY"

_MEASURES = (*QUARTER_COLUMNS, "added")


def refresh_quarterly_report(
    warehouse: Warehouse, star: Star, year: int = REPORT_YEAR
) -> None:
    """Add the batches loaded since the last refresh to the stored quarterly report.

    Counts are stored by key with a batch watermark and joined to the dimension names only at
    publish time, so the result matches a full rebuild even if the dimensions have changed.
    ``ADDED`` shows what the latest batches contributed. All batches are recounted if the counts
    are missing or for another year, or if hires have since been updated or deleted. Batches from
    an interrupted load onward are deferred until that load is resumed.
    """
    batch_id = col("batch_id")
    hires = star.hires
    for pending_range in get_pending_batch_ranges(warehouse, HIRES):
        hires = hires.filter(batch_id < pending_range.start)
    max_batch_id = hires.agg(F.max(batch_id)).first()[0]
    watermark_key = f"last_batch.year_{year}.rewrite_{warehouse.rewrites(HIRES)}"
    watermark = warehouse.notes(COUNTS_BY_KEY).get(watermark_key)
    properties = {watermark_key: max_batch_id}

    if watermark is None or max_batch_id is None or int(watermark) > max_batch_id:
        counts = _counts(hires.filter(batch_id <= max_batch_id), year, added=lit(0))
        warehouse.replace(COUNTS_BY_KEY, counts, notes=properties)
    elif int(watermark) < max_batch_id:
        new_hires = hires.filter(batch_id.between(int(watermark) + 1, max_batch_id))
        counts = _merge_counts(
            warehouse.read(COUNTS_BY_KEY), _counts(new_hires, year, col("total_hired"))
        )
        warehouse.replace(COUNTS_BY_KEY, counts, notes=properties)
    joined = join_dimension_names(
        warehouse.read(COUNTS_BY_KEY), star.departments, star.jobs, _MEASURES
    )
    report = uppercase_column_names(
        sum_by(joined, "department", "job", measures=_MEASURES)
    )
    warehouse.replace(QUARTERLY_REPORT, report, notes=properties)


def backfill_years(warehouse: Warehouse, star: Star) -> None:
    """Write the quarterly report for all years, partitioned by year, from one scan of the hires."""
    counts = count_with_names(star, hire_year=F.year("hired_at"))
    warehouse.replace(
        YEARLY_REPORTS, quarterly_report(counts, "hire_year"), ["HIRE_YEAR"]
    )


def rebuild_year(warehouse: Warehouse, star: Star, year: int) -> None:
    """Overwrite one year's quarterly report partition, leaving the other years untouched."""
    # Materialize the report first so that a failed aggregation leaves the partition intact.
    with staged(quarterly_report(count_with_names(star, year))) as report:
        warehouse.replace_partition(YEARLY_REPORTS, report, HIRE_YEAR=year)


def _counts(hires: DataFrame, year: int, added: Column) -> DataFrame:
    return (
        count_by_keys(hires, year)
        .withColumn("added", added.cast("long"))
        .drop("total_hired")
    )


def _merge_counts(existing_counts: DataFrame, new_counts: DataFrame) -> DataFrame:
    combined = existing_counts.withColumn("added", lit(0)).unionByName(new_counts)
    return sum_by(combined, "department_key", "job_key", measures=_MEASURES)
