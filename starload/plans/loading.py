"""Load strategies for source hires and dimensions, and the end-to-end pipeline."""

import logging
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, lit, nanvl

from starload.functions.text import is_blank
from starload.operators.schema import match_columns
from starload.plans.cleaning import (
    clean_for_load,
    flag_invalid_hires,
    prepare_load_order,
    validate_hires,
)
from starload.plans.model import (
    DEPARTMENTS,
    HIRE_COLUMNS,
    HIRES,
    JOBS,
    KEY_COLUMNS,
    REPORT_YEAR,
    Star,
)
from starload.plans.publishing import publish_stored_reports
from starload.runtime import run_concurrently
from starload.warehouse.batches import (
    BATCH_ID,
    BatchConfig,
    append_batches,
    validate_batch_schema,
    get_next_batch_id,
)
from starload.warehouse.layouts import Layout
from starload.warehouse.loads import Load
from starload.warehouse.tables import Warehouse
from starload.warehouse.upsert import upsert

# Called with the table name after each commit of hires and just before a merged dimension is
# swapped in, then with INGESTED and PUBLISHED. Raising an exception aborts the run at that point.
Listener = Callable[[str], None]
INGESTED, PUBLISHED = "ingested", "published"
# Records already rejected while reading the sources, keyed by warehouse table.
UnreadableRecords = Mapping[str, Sequence[DataFrame]]

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunResult:
    """Summary of a run. ``batches`` covers all its hires, including those from earlier attempts."""

    run_id: str
    batches: range
    malformed_times: int
    elapsed_seconds: float


def log_step(step: str) -> None:
    """Log a pipeline step. This is the default listener."""
    log.info("reached %s", step)


def append_hires(
    warehouse: Warehouse,
    source: DataFrame,
    batch_config: BatchConfig = BatchConfig(),
    load: Load | None = None,
    listener: Listener = log_step,
    unreadable: UnreadableRecords | None = None,
) -> range:
    """Clean and append source hires without deduplicating, and return the batch ids."""
    hires, load_order = prepare_load_order(flag_invalid_hires(source))
    return append_batches(
        warehouse,
        HIRES,
        clean_for_load(hires),
        load_order,
        batch_config,
        load=load,
        rejected=(unreadable or {}).get(HIRES, ()),
        on_commit=lambda batches: listener(HIRES),
    )


def append_new_hires(
    warehouse: Warehouse,
    source: DataFrame,
    batch_config: BatchConfig = BatchConfig(),
    load: Load | None = None,
) -> range:
    """Deduplicate cleaned hires on all five columns and append those not already stored."""
    accepted, rejected = validate_hires(source)
    hires = clean_for_load(accepted).withColumn("stored", lit(False))
    if warehouse.exists(HIRES):
        normalized_keys = {name: nanvl(name, lit(None)) for name in KEY_COLUMNS}
        existing = (
            warehouse.read(HIRES).select(*HIRE_COLUMNS).withColumns(normalized_keys)
        )
        hires = hires.unionByName(existing.withColumn("stored", lit(True)))
    # Grouping the union takes one shuffle, and partial aggregation collapses duplicates before it.
    grouped = hires.groupBy(*HIRE_COLUMNS).agg(bool_or("stored").alias("stored"))
    new_hires, load_order = prepare_load_order(
        grouped.filter(~col("stored")).drop("stored")
    )
    return append_batches(
        warehouse,
        HIRES,
        new_hires,
        load_order,
        batch_config,
        load=load,
        rejected=[rejected],
    )


def upsert_hires(
    warehouse: Warehouse, source: DataFrame, load: Load | None = None
) -> None:
    """Upsert cleaned hires by id, updating existing rows and inserting new ids as one batch."""
    accepted, rejected = validate_hires(source, missing_id=is_blank(col("id")))
    hires = clean_for_load(accepted)
    batch_id = get_next_batch_id(warehouse, HIRES)
    upsert(
        warehouse,
        HIRES,
        hires,
        "id",
        load=load,
        rejected=[rejected],
        on_insert={BATCH_ID: lit(batch_id).cast("long")},
        layout=Layout.by_batch(warehouse.spark, BATCH_ID),
        details={"stop": batch_id + 1},
    )


def upsert_dimensions(
    warehouse: Warehouse,
    departments: DataFrame,
    jobs: DataFrame,
    load: Load | None = None,
    listener: Listener = log_step,
    unreadable: UnreadableRecords | None = None,
) -> None:
    """Upsert both dimensions into their tables by id."""

    def upsert_dimension(table: str, df: DataFrame) -> None:
        rejected = (unreadable or {}).get(table, ())
        notify = partial(listener, table)
        upsert(
            warehouse, table, df, "id", load=load, rejected=rejected, before_swap=notify
        )

    run_concurrently(
        warehouse.spark,
        lambda: upsert_dimension(JOBS, jobs),
        lambda: upsert_dimension(DEPARTMENTS, departments),
    )


def ingest(
    warehouse: Warehouse,
    source: Star,
    batch_config: BatchConfig = BatchConfig(),
    load: Load | None = None,
    listener: Listener = log_step,
    unreadable: UnreadableRecords | None = None,
) -> range:
    """Append the hires and upsert both dimensions concurrently, and return the batch ids.

    Nothing is written unless all three source schemas are compatible with their target tables.
    """
    load = load or Load()
    validate_batch_schema(
        warehouse, HIRES, clean_for_load(validate_hires(source.hires).accepted)
    )
    for table, df in ((DEPARTMENTS, source.departments), (JOBS, source.jobs)):
        if warehouse.exists(table):
            match_columns(df, warehouse.read(table).schema, partial=True)
    common_args = load, listener, unreadable
    batches, _ = run_concurrently(
        warehouse.spark,
        lambda: append_hires(warehouse, source.hires, batch_config, *common_args),
        lambda: upsert_dimensions(
            warehouse, source.departments, source.jobs, *common_args
        ),
    )
    listener(INGESTED)
    return batches


def load_and_report(
    warehouse: Warehouse,
    source: Star,
    batch_config: BatchConfig = BatchConfig(),
    year: int = REPORT_YEAR,
    run_id: str | None = None,
    listener: Listener = log_step,
    unreadable: UnreadableRecords | None = None,
) -> RunResult:
    """Run the full pipeline: ingest the source, then rebuild both reports from all stored data.

    Each new run appends the whole source again. To resume an interrupted run, pass its
    ``run_id``: steps already committed to the warehouse are skipped.
    """
    start_time = time.perf_counter()
    load = Load() if run_id is None else Load(run_id)
    log.info("starting run %s", load.writer)
    batches = ingest(warehouse, source, batch_config, load, listener, unreadable)
    malformed_count = publish_stored_reports(warehouse, year, load)
    listener(PUBLISHED)
    return RunResult(
        load.writer, batches, malformed_count, time.perf_counter() - start_time
    )
