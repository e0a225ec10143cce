"""Repairs and other layouts of the fact table. A failure leaves the table as it was."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, substring_index, when

from starload.functions.text import is_blank
from starload.functions.times import parse_time
from starload.operators.skew import skew_sort
from starload.plans.model import (
    DEPARTMENTS,
    HIRES,
    JOBS,
    LOAD_TIME_SENTINEL,
    REPORT_TIME_SENTINEL,
)
from starload.plans.publishing import republish_if_stale
from starload.warehouse.batches import BATCH_ID, list_loads_after, remove_batches_after
from starload.warehouse.layouts import PARTITION_COLUMN
from starload.warehouse.loads import check_no_unfinished_loads
from starload.warehouse.tables import Warehouse

HIRES_BY_YEAR = "HIRED_EMPLOYEES_BY_YEAR"


def get_latest_versions(hires: DataFrame) -> DataFrame:
    """One row per hire id: that of the highest batch, ties going to the greatest values.

    Rows without an id cannot be told apart and all stay. An aggregate picks the row, so the
    copies of an id combine before the shuffle.
    """
    blank = is_blank(col("id"))
    version = struct("batch_id", "datetime", "name", "department_id", "job_id")
    latest = hires.filter(~blank).groupBy("id").agg(F.max(version).alias("version"))
    return hires.filter(blank).unionByName(latest.select("id", "version.*"))


def deduplicate_hires(warehouse: Warehouse) -> None:
    """Repair a fact table that repeated loads have inflated, keeping each hire's latest version."""
    check_no_unfinished_loads(warehouse, HIRES)
    warehouse.rewrite(HIRES, get_latest_versions(warehouse.read(HIRES)))


def roll_back(warehouse: Warehouse, mark: int) -> None:
    """Remove every batch above ``mark``, and publish again the reports that a run has published.

    The runs that are undone, finished or stopped, are forgotten, so their ids can be used again.
    What they merged into the dimensions stays.
    """
    forgotten = {load.tag: None for load in list_loads_after(warehouse, HIRES, mark)}
    for dimension in filter(warehouse.exists, (DEPARTMENTS, JOBS)):
        warehouse.annotate(dimension, forgotten)
    remove_batches_after(warehouse, HIRES, mark)
    republish_if_stale(warehouse)


def compact_hires(warehouse: Warehouse) -> None:
    """Merge the small files of many loads, ordering each part by year and then by batch.

    A yearly report and a refresh from new batches can then both skip most files by their
    statistics. No value changes.
    """
    year = substring_index("datetime", "-", 1)
    warehouse.rewrite(
        HIRES,
        skew_sort(warehouse.read_parts(HIRES), [PARTITION_COLUMN, year, BATCH_ID]),
    )


def store_by_year(warehouse: Warehouse, hires: DataFrame) -> None:
    """Store hires with a typed time, one partition per year, so a report reads only its year.

    Hires whose time is missing, a sentinel or malformed are kept, in the null partition. Rows
    are not shuffled, so a busy year is written by as many tasks as read it.
    """
    text = col("datetime")
    time = when(~text.isin(LOAD_TIME_SENTINEL, REPORT_TIME_SENTINEL), parse_time(text))
    dated = hires.withColumn("HIRED_AT", time).withColumn(
        "HIRE_YEAR", F.year("HIRED_AT")
    )
    warehouse.replace(HIRES_BY_YEAR, dated, ["HIRE_YEAR"])
