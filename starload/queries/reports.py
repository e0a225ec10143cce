"""The two published reports, their detail rows and additional breakdowns of the hire counts."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starload.plans import breakdowns, cleaning, details, refresh, reports
from starload.plans.counts import count_with_names
from starload.plans.model import ABOVE_MEAN_REPORT, QUARTERLY_REPORT, REPORT_YEAR
from starload.queries.inputs import (
    get_middle_batch_id,
    read,
    read_source_star,
    read_stored_star,
)
from starload.warehouse.tables import Warehouse

log = logging.getLogger(__name__)


def quarterly_hires(
    spark: SparkSession, folder: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Publish and return a year's stored hire counts per department, job and quarter."""
    warehouse = Warehouse.scratch(spark)
    malformed_count = reports.publish_quarterly_report(
        warehouse, read_stored_star(spark, folder), year
    )
    if malformed_count:
        log.warning(
            "%d hires have a malformed time and are in no report", malformed_count
        )
    return reports.read_quarterly_report(warehouse)


def above_mean_departments(
    spark: SparkSession, folder: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Publish and return the departments that hired more than the rounded mean in a year."""
    warehouse = Warehouse.scratch(spark)
    reports.publish_above_mean_report(warehouse, read_stored_star(spark, folder), year)
    return warehouse.read(ABOVE_MEAN_REPORT)


def department_totals_and_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Return each hiring department's total, with the mean and the comparison threshold."""
    star = read_stored_star(spark, folder)
    return reports.department_totals(
        count_with_names(star, REPORT_YEAR), star.departments
    )


def clean_report_input(spark: SparkSession, folder: str) -> DataFrame:
    """Fill stored hires' missing keys and timestamps with sentinels and truncate department keys."""
    return cleaning.clean_for_report(read(spark, folder, "warehouse_hires"))


def parse_hire_times(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Parse each source hire's timestamp, year and quarter flags; ``strict`` fails if malformed."""
    return cleaning.describe_times(read(spark, folder, "hired_employees"), strict)


def hire_details_join(spark: SparkSession, folder: str) -> DataFrame:
    """Join the stored hires for all years to their department and job names."""
    return details.hire_details(read_stored_star(spark, folder))


def sorted_year_roster(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored hires included in the reports, numbered in department and job order."""
    return details.year_roster(read_stored_star(spark, folder))


def quarterly_hires_counted_once(spark: SparkSession, folder: str) -> DataFrame:
    """Build the quarterly report from distinct hires, so reloads do not inflate the counts."""
    return details.distinct_quarterly_report(read_stored_star(spark, folder))


def incremental_report_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Build the quarterly report from earlier batches, then incrementally add the later ones."""
    warehouse = Warehouse.scratch(spark)
    star = read_stored_star(spark, folder)
    initial_hires = star.hires.filter(
        col("batch_id") <= get_middle_batch_id(star.hires)
    )
    # The last refresh is a no-op because there are no new batches.
    for hires in (initial_hires, star.hires, star.hires):
        refresh.refresh_quarterly_report(warehouse, star._replace(hires=hires))
    return warehouse.read(QUARTERLY_REPORT)


def quarterly_hires_all_years(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the quarterly report from the source, partitioned by year, then rebuild one year."""
    warehouse = Warehouse.scratch(spark)
    star = read_source_star(spark, folder)
    refresh.backfill_years(warehouse, star)
    refresh.rebuild_year(warehouse, star, REPORT_YEAR)
    yearly_reports = warehouse.read(refresh.YEARLY_REPORTS)
    return yearly_reports.select("HIRE_YEAR", *yearly_reports.drop("HIRE_YEAR").columns)


def above_mean_departments_all_years(spark: SparkSession, folder: str) -> DataFrame:
    """Return the source departments with above-mean hires for each year, with that year's threshold."""
    return breakdowns.above_mean_by_year(read_source_star(spark, folder))


def above_mean_jobs_per_department(spark: SparkSession, folder: str) -> DataFrame:
    """Return the jobs with more hires than their department's rounded mean."""
    return breakdowns.above_mean_jobs(read_source_star(spark, folder))


def hiring_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the quarterly report with department and job subtotals and a grand total."""
    return breakdowns.subtotals(read_source_star(spark, folder))


def top_jobs_per_department(spark: SparkSession, folder: str) -> DataFrame:
    """Return each department's top five jobs by hire count, with their share of its hires."""
    return breakdowns.top_jobs(read_source_star(spark, folder))


def monthly_hiring_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly hires per department, with year-to-date and prior-year counts."""
    return breakdowns.monthly_trend(read_source_star(spark, folder))


def unusual_hiring_days(spark: SparkSession, folder: str) -> DataFrame:
    """Find days when a department's hires exceed its daily mean by over three standard deviations."""
    return breakdowns.unusual_days(read_source_star(spark, folder))
