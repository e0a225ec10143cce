"""Rebuild job title history (SCD Type 2) from a change feed, since upserts overwrite titles."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by, struct

from starload.functions.times import parse_time
from starload.operators.timeline import (
    asof_join,
    with_slice,
    with_next,
    with_previous,
    with_row_number,
)
from starload.plans.cleaning import with_key
from starload.warehouse.tables import Warehouse

TITLE_HISTORY = "JOB_TITLE_HISTORY"


def build_title_history(changes: DataFrame) -> DataFrame:
    """Return each job's title versions with their validity periods; the latest is open-ended.

    For changes with the same job and timestamp, only the highest ``change_id`` is kept. A change
    that repeats the current title creates no version. The result is independent of arrival order.
    """
    latest_title = max_by("job", "change_id").alias("job")
    deduped = changes.dropna(subset="id").groupBy("id", "changed_at").agg(latest_title)
    sort_cols = ["changed_at"]
    # Wrap the title in a struct to distinguish a null title from a missing previous row.
    title = struct("job")
    lagged = with_previous(
        with_slice(deduped, "id", sort_cols), "id", sort_cols, "before", title
    )
    title_changes = lagged.filter(~col("before").eqNullSafe(title))
    periods = with_row_number(title_changes, "id", sort_cols, "version")
    periods = with_next(periods, "id", sort_cols, "valid_to", col("changed_at"))
    valid_from = col("changed_at").alias("valid_from")
    return periods.select("id", "version", "job", valid_from, "valid_to")


def store_title_history(warehouse: Warehouse, changes: DataFrame) -> None:
    """Overwrite the history table with a rebuild from the full change feed."""
    warehouse.replace(TITLE_HISTORY, build_title_history(changes))


def join_title_at_hire(hires: DataFrame, changes: DataFrame) -> DataFrame:
    """As-of join each source hire to the job title change in effect at hire time, if any."""
    hires_df = with_key(hires.select("id", "datetime", "job_id"), "job", missing=None)
    hires_df = hires_df.withColumn("hired_at", parse_time(col("datetime")))
    titles = changes.select("id", "changed_at", "change_id", "job")
    titles = titles.toDF("job_key", "hired_at", "change_id", "job_at_hire")
    joined = asof_join(hires_df, titles, "job_key", "hired_at", "change_id")
    return joined.drop("job_key", "hired_at")
