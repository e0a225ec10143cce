"""Update reports incrementally from a stream of hires.

Only counts are stored, not individual hires. There is no watermark, so late hires always count.
The two published reports add each micro-batch's counts to stored totals exactly once, so their
cost scales with the size of the micro-batch rather than the size of the report.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, date_add, date_sub, explode

from starload.functions.times import week_start
from starload.plans.cleaning import distinct_ids, with_key, with_hired_at
from starload.plans.counts import count_with_names, sum_by
from starload.plans.model import ABOVE_MEAN_REPORT, QUARTERLY_REPORT, REPORT_YEAR, Star
from starload.plans.reports import above_mean_report, quarterly_report
from starload.streaming.jobs import StreamJob
from starload.warehouse.loads import Load
from starload.warehouse.tables import Warehouse
from starload.warehouse.upsert import add_counts

DEPARTMENT_HIRES_TABLE = "DEPARTMENT_HIRES"
ROLLING_HIRES_TABLE = "ROLLING_HIRES"


def track_quarterly_report(
    warehouse: Warehouse, star: Star, year: int = REPORT_YEAR
) -> StreamJob:
    """Add the counts from each micro-batch of ``star.hires`` to the stored quarterly report."""

    def process_batch(batch_df: DataFrame, load: Load) -> None:
        counts_df = quarterly_report(
            count_with_names(star._replace(hires=batch_df), year)
        )
        add_counts(warehouse, QUARTERLY_REPORT, counts_df, ["DEPARTMENT", "JOB"], load)

    return StreamJob(star.hires, process_batch)


def track_above_mean_report(
    warehouse: Warehouse, star: Star, year: int = REPORT_YEAR
) -> StreamJob:
    """Update department totals and republish those above the mean after each micro-batch."""

    def process_batch(batch_df: DataFrame, load: Load) -> None:
        counts_df = sum_by(
            count_with_names(star._replace(hires=batch_df), year), "department"
        )
        add_counts(warehouse, DEPARTMENT_HIRES_TABLE, counts_df, ["DEPARTMENT"], load)
        report_df = above_mean_report(
            warehouse.read(DEPARTMENT_HIRES_TABLE), star.departments
        )
        warehouse.replace(ABOVE_MEAN_REPORT, report_df)

    return StreamJob(star.hires, process_batch)


def track_rolling_hires(
    warehouse: Warehouse, hires: DataFrame, departments: DataFrame, weeks: int = 4
) -> StreamJob:
    """Count hires per known department in sliding windows of ``weeks`` weeks, starting each Monday.

    Hires are aggregated by week first, so only the weekly counts are exploded into windows.
    """
    keyed_df = with_key(with_hired_at(hires), "department", missing=None)
    weekly_counts_df = keyed_df.groupBy(
        col("department_key").alias("department_id"),
        week_start(col("hired_at")).alias("week"),
    ).count()

    def process_batch(batch_df: DataFrame, _: Load) -> None:
        matched_df = batch_df.dropna().join(
            distinct_ids(departments, "department_id"), "department_id"
        )
        window_starts = array(
            *[date_sub("week", 7 * offset) for offset in range(weeks)]
        )
        by_window = matched_df.withColumn(
            "window_start", explode(window_starts)
        ).groupBy(
            "department_id",
            "window_start",
            date_add("window_start", 7 * weeks).alias("window_end"),
        )
        warehouse.replace(
            ROLLING_HIRES_TABLE, by_window.agg(F.sum("count").alias("hires"))
        )

    return StreamJob(weekly_counts_df, process_batch, "complete")
