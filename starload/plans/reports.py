"""The two published reports: hires per quarter, and departments that hired above the mean."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starload.operators.schema import uppercase_column_names
from starload.operators.thresholds import with_threshold
from starload.plans.cleaning import is_malformed_time
from starload.plans.counts import QUARTER_COLUMNS, count_with_names, sum_by
from starload.plans.model import ABOVE_MEAN_REPORT, QUARTERLY_REPORT, REPORT_YEAR, Star
from starload.runtime import run_concurrently, staged
from starload.warehouse.tables import Warehouse


def quarterly_report(counts: DataFrame, *period_cols: str) -> DataFrame:
    """Return ``Q1`` to ``Q4`` counts for each ``DEPARTMENT`` and ``JOB`` pair that has hires."""
    group_cols = (*period_cols, "department", "job")
    return uppercase_column_names(
        sum_by(counts, *group_cols).select(*group_cols, *QUARTER_COLUMNS)
    )


def department_totals(
    counts: DataFrame, departments: DataFrame, *period_cols: str
) -> DataFrame:
    """Return each department row whose name has hires, with its total, the mean and the threshold.

    Totals are aggregated by name, so ids that share a name each get the combined total and each
    count towards the mean. Departments without hires are excluded from the mean.
    """
    totals = sum_by(counts, *period_cols, "department")
    joined = totals.join(departments.select("id", "department"), "department")
    totals_with_id = joined.select(*period_cols, "id", "department", "total_hired")
    return with_threshold(totals_with_id, "total_hired", period_cols).withColumnRenamed(
        "mean", "mean_hired"
    )


def above_mean_report(counts: DataFrame, departments: DataFrame) -> DataFrame:
    """Return ``ID``, ``DEPARTMENT`` and ``TOTAL_HIRED`` for departments above the rounded mean."""
    above_mean = department_totals(counts, departments).filter("above")
    return uppercase_column_names(above_mean.select("id", "department", "total_hired"))


def count_malformed_times(hires: DataFrame) -> int:
    """Count hires excluded from reports because their timestamp is neither blank nor valid."""
    return hires.filter(is_malformed_time(col("datetime"))).count()


def publish_quarterly_report(
    warehouse: Warehouse, star: Star, year: int = REPORT_YEAR
) -> int:
    """Overwrite the stored quarterly report and return the number of malformed hire timestamps."""

    def publish() -> None:
        warehouse.replace(
            QUARTERLY_REPORT, quarterly_report(count_with_names(star, year))
        )

    return run_concurrently(
        warehouse.spark, partial(count_malformed_times, star.hires), publish
    )[0]


def publish_above_mean_report(
    warehouse: Warehouse, star: Star, year: int = REPORT_YEAR
) -> None:
    """Overwrite the stored report of departments above the mean."""
    report = above_mean_report(count_with_names(star, year), star.departments)
    warehouse.replace(ABOVE_MEAN_REPORT, report)


def replace_reports(warehouse: Warehouse, star: Star, year: int = REPORT_YEAR) -> None:
    """Overwrite both reports from a single aggregation of the hires."""
    with staged(count_with_names(star, year)) as counts:
        quarterly = quarterly_report(counts)
        above_mean = above_mean_report(counts, star.departments)
        run_concurrently(
            warehouse.spark,
            partial(warehouse.replace, QUARTERLY_REPORT, quarterly),
            partial(warehouse.replace, ABOVE_MEAN_REPORT, above_mean),
        )


def publish_reports(warehouse: Warehouse, star: Star, year: int = REPORT_YEAR) -> int:
    """Overwrite both reports and return the number of malformed hire timestamps."""
    publish = partial(replace_reports, warehouse, star, year)
    return run_concurrently(
        warehouse.spark, partial(count_malformed_times, star.hires), publish
    )[0]


def read_quarterly_report(warehouse: Warehouse) -> DataFrame:
    """Read the stored quarterly report, sorted by department and job."""
    return warehouse.read(QUARTERLY_REPORT).orderBy("DEPARTMENT", "JOB")
