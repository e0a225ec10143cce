"""Finalize quarterly hire counts: each quarter is published once and is then immutable.

Spark watermarks are unsuitable here: calendar quarters are not fixed-length windows, late rows
would be dropped instead of retained, and one mistyped year would close every earlier quarter.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, floor, greatest, lit

from starload.functions.times import parse_time, quarter_index
from starload.plans.counts import count_by_keys, sum_by, join_dimension_names
from starload.plans.model import Star
from starload.runtime import run_concurrently
from starload.streaming.jobs import StreamJob
from starload.warehouse.loads import Load
from starload.warehouse.tables import Warehouse

CLOSED_QUARTERS = "CLOSED_QUARTERS"
ON_TIME_COUNTS_TABLE = "TIMELY_HIRE_COUNTS"
LATE_HIRES_TABLE = "LATE_HIRES"

_FIRST_OPEN_QUARTER_KEY = "first_open_quarter"


def finalize_quarters(
    warehouse: Warehouse, star: Star, arrived_at: Column, grace_days: int = 30
) -> StreamJob:
    """Publish each quarter's hire counts by department and job once its grace period ends.

    ``arrived_at`` is each hire's ingestion time: a source column or the current timestamp. Event
    time never advances it. Once a hire arrives more than ``grace_days`` after a quarter's last
    day, that quarter is written to ``CLOSED_QUARTERS``. A hire that arrives after its own quarter's
    grace period, or is processed after the quarter closes, goes to ``LATE_HIRES_TABLE`` unchanged.
    For in-order input, the result is therefore independent of micro-batch boundaries.
    """
    first_open_at_arrival = quarter_index(date_sub(arrived_at.cast("date"), grace_days))

    def process_batch(batch_df: DataFrame, load: Load) -> None:
        if load.progress(warehouse, CLOSED_QUARTERS):
            return
        prev_first_open = int(
            warehouse.notes(CLOSED_QUARTERS).get(_FIRST_OPEN_QUARTER_KEY, 0)
        )

        hire_quarter = quarter_index(parse_time(col("datetime")))
        is_late = hire_quarter < greatest(first_open_at_arrival, lit(prev_first_open))
        late_df = batch_df.filter(is_late)
        on_time_counts_df = count_by_keys(
            batch_df.filter(~is_late), period=quarter_index(col("hired_at"))
        )
        (batch_first_open,), *_ = run_concurrently(
            warehouse.spark,
            batch_df.agg(F.max(first_open_at_arrival)).first,
            partial(load.store, warehouse, LATE_HIRES_TABLE, late_df),
            partial(load.store, warehouse, ON_TIME_COUNTS_TABLE, on_time_counts_df),
        )
        first_open = max(prev_first_open, batch_first_open or 0)
        if first_open > prev_first_open or not warehouse.exists(CLOSED_QUARTERS):
            report_df = _build_quarterly_report(
                warehouse, star, range(prev_first_open, first_open)
            )
            load.store(warehouse, CLOSED_QUARTERS, report_df)
        warehouse.annotate(
            CLOSED_QUARTERS, {**load.note(), _FIRST_OPEN_QUARTER_KEY: first_open}
        )

    return StreamJob(star.hires, process_batch)


def _build_quarterly_report(
    warehouse: Warehouse, star: Star, periods: range
) -> DataFrame:
    period = col("period")
    counts_df = warehouse.read(ON_TIME_COUNTS_TABLE).filter(
        period.between(periods.start, periods.stop - 1)
    )
    totals_df = sum_by(
        join_dimension_names(counts_df, star.departments, star.jobs),
        "period",
        "department",
        "job",
    )
    return totals_df.select(
        floor(period / 4).cast("int").alias("hire_year"),
        (period % 4 + 1).alias("hire_quarter"),
        "department",
        "job",
        "total_hired",
    )
