"""Append rows to a fact table in numbered batches, exactly once across failures and restarts."""

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from starload.operators.numbering import (
    POSITION,
    SortedRuns,
    validate_chunk_size,
    chunk_number,
    sort_into_runs,
)
from starload.operators.schema import ORIGINAL, align_to_schema, split_flagged
from starload.runtime import Scratch, run_concurrently
from starload.warehouse.layouts import PARTITION_COLUMN, Layout
from starload.warehouse.loads import Load, list_started_loads, list_unfinished_loads
from starload.warehouse.rejects import write_rejected_rows
from starload.warehouse.tables import TableProperties, Warehouse

BATCH_ID = "BATCH_ID"

_MAX_BATCH_ID_KEY = "highest_batch"


@dataclass(frozen=True)
class BatchConfig:
    """Settings for splitting a load into batches.

    Batches of ``size`` rows are committed about ``rows_per_commit`` rows at a time, which limits
    the work lost to an interruption. ``if_empty`` is the last batch ID assumed for an empty table.
    """

    size: int = 500
    rows_per_commit: int = 20_000_000_000
    if_empty: int = 1

    def __post_init__(self) -> None:
        validate_chunk_size(self.size)


@dataclass(frozen=True)
class _BatchReservation:
    """The batch IDs ``[first, stop)`` reserved by a load. IDs below ``reached`` are committed."""

    size: int
    first: int
    reached: int
    stop: int

    def note(self, load: Load) -> TableProperties:
        return load.note(done=self.reached == self.stop, **asdict(self))


def get_last_batch_id(warehouse: Warehouse, table: str, if_empty: int = 1) -> int:
    """Return the highest stored batch ID, from which the next load continues numbering.

    Returns 0 for a missing table and ``if_empty`` for an empty one. Any other failure propagates,
    since a fallback value could cause duplicate batch IDs. Each load caches the ID in the table
    summary; after any other write, it is read from the highest partition.
    """
    if not warehouse.exists(table):
        return 0
    max_id = warehouse.summary(table).get(_MAX_BATCH_ID_KEY)
    if max_id is None and _get_batch_layout(warehouse, table):
        last_partition_df = warehouse.read_parts(
            table, sorted(warehouse.parts(table))[-1:]
        )
        max_id = last_partition_df.agg(F.max(BATCH_ID)).first()[0]
    if max_id is None:
        max_id = warehouse.read(table).agg(F.max(BATCH_ID)).first()[0]
    return if_empty if max_id is None else max_id


def read_batches(
    warehouse: Warehouse, table: str, first_id: int, last_id: int = 2**63 - 1
) -> DataFrame:
    """Read batches ``first_id`` to ``last_id`` inclusive, keeping ``PARTITION_COLUMN``.

    If the table is partitioned by batch ID, all other partitions are pruned.
    """
    df = warehouse.read_parts(table)
    if layout := _get_batch_layout(warehouse, table):
        df = df.filter(
            col(PARTITION_COLUMN).between(
                layout.part(lit(first_id)), layout.part(lit(last_id))
            )
        )
    return df.filter(col(BATCH_ID).between(first_id, last_id))


def list_loads_after(warehouse: Warehouse, table: str, batch_id: int) -> list[Load]:
    """Return the loads, finished or interrupted, that reserved an ID above ``batch_id``."""
    started = list_started_loads(warehouse, table)
    return [
        progress.load
        for progress in started
        if progress.details.get("stop", batch_id) > batch_id + 1
    ]


def remove_batches_after(warehouse: Warehouse, table: str, batch_id: int) -> None:
    """Delete every batch above ``batch_id`` and clear the progress of the affected loads.

    Those loads (see :func:`list_loads_after`) can be rerun under the same name, and interrupted
    ones are abandoned. Later partitions are dropped; only the one holding ``batch_id`` is rewritten.
    """
    reverted_loads = list_loads_after(warehouse, table, batch_id)
    for batch_ids in get_pending_batch_ranges(warehouse, table):
        _recover_committed_batches(warehouse, table, batch_ids)
    partitions_df = (
        read_batches(warehouse, table, batch_id + 1).select(PARTITION_COLUMN).distinct()
    )
    partitions = [partition for (partition,) in partitions_df.collect()]
    if partitions or reverted_loads:
        partitions = partitions if warehouse.layout(table) else [0]
        retained_df = read_batches(warehouse, table, -(2**63), batch_id).filter(
            col(PARTITION_COLUMN).isin(partitions)
        )
        warehouse.rewrite(
            table,
            retained_df,
            {load.tag: None for load in reverted_loads},
            parts=partitions,
        )
    for load in reverted_loads:
        warehouse.drop(_get_staging_table_name(table, load))


def get_pending_batch_ranges(warehouse: Warehouse, table: str) -> list[range]:
    """Return the batch IDs that each unfinished load has reserved but not recorded as committed."""
    reservations = [
        _BatchReservation(**progress.details)
        for progress in list_unfinished_loads(warehouse, table)
    ]
    return [
        range(reservation.reached, reservation.stop) for reservation in reservations
    ]


def get_next_batch_id(warehouse: Warehouse, table: str, if_empty: int = 1) -> int:
    """Return the first batch ID above all those stored or reserved by unfinished loads."""
    reservation_ends = [
        batch_ids.stop for batch_ids in get_pending_batch_ranges(warehouse, table)
    ]
    return max([get_last_batch_id(warehouse, table, if_empty) + 1, *reservation_ends])


def append_batch(
    warehouse: Warehouse, table: str, rows: DataFrame, batch_id: int
) -> None:
    """Append all rows with a single batch ID."""
    batch_df = _with_batch_id(rows, lit(batch_id))
    warehouse.ensure(
        table, batch_df.schema, layout=Layout.by_batch(warehouse.spark, BATCH_ID)
    )
    warehouse.append(table, batch_df)


def validate_batch_schema(warehouse: Warehouse, table: str, rows: DataFrame) -> None:
    """Raise if the rows, with a batch ID added, are incompatible with the table's schema."""
    if warehouse.exists(table):
        align_to_schema(_with_batch_id(rows, lit(0)), warehouse.read(table).schema)


def append_batches(
    warehouse: Warehouse,
    table: str,
    rows: DataFrame,
    order_by: Sequence[Column | str],
    batch_config: BatchConfig = BatchConfig(),
    *,
    load: Load | None = None,
    rejected: Sequence[DataFrame] = (),
    on_commit: Callable[[range], None] = lambda batch_ids: None,
) -> range:
    """Append rows in order, in batches numbered from the next available ID, and return the IDs.

    The rows are sorted once into a staging table, ``rejected`` rows go to the rejects table, and
    the batch IDs are reserved in a table property. After that the source is no longer needed:
    retrying with the same ``load`` writes only the missing rows, and is a no-op once it is done.
    An empty ``order_by`` keeps the input order and skips the sort. Rows marked by
    ``flag_invalid_rows`` are also rejected, and are read from staging to avoid another scan.
    """
    load = load or Load()
    staging_table = _get_staging_table_name(table, load)
    progress = load.progress(warehouse, table)
    if progress is None:
        runs, reservation = _stage_and_reserve_batches(
            warehouse, table, rows, order_by, batch_config, load, rejected
        )
    else:
        reservation = _BatchReservation(**progress.details)
        runs = (
            None
            if progress.done
            else SortedRuns(_drop_rejected_rows(warehouse.read(staging_table)))
        )

    first_id = reservation.first
    batch_size = reservation.size
    batches_per_commit = max(1, batch_config.rows_per_commit // batch_size)
    for start_id in range(reservation.reached, reservation.stop, batches_per_commit):
        stop_id = min(start_id + batches_per_commit, reservation.stop)
        commit_df = runs.between(
            (start_id - first_id) * batch_size, (stop_id - first_id) * batch_size
        )
        commit_df = _with_batch_id(commit_df, chunk_number(batch_size) + first_id).drop(
            POSITION
        )
        with Scratch(warehouse.spark) as scratch:
            if progress is not None and start_id == reservation.reached:
                # The interrupted attempt may have committed any of these rows without recording it.
                _recover_committed_batches(warehouse, table, range(start_id, stop_id))
                existing_df = read_batches(
                    warehouse, table, start_id, stop_id - 1
                ).drop(PARTITION_COLUMN)
                commit_df = _find_unwritten_rows(
                    align_to_schema(commit_df, existing_df.schema),
                    existing_df,
                    batch_size,
                    scratch,
                )
            warehouse.append(table, commit_df)
        # Another load may have written higher batch IDs while this one was interrupted.
        summary = {_MAX_BATCH_ID_KEY: stop_id - 1} if progress is None else None
        warehouse.annotate(
            table, replace(reservation, reached=stop_id).note(load), summary
        )
        on_commit(range(start_id, stop_id))
    warehouse.drop(staging_table)
    return range(first_id, reservation.stop)


def _stage_and_reserve_batches(
    warehouse: Warehouse,
    table: str,
    rows: DataFrame,
    order_by: Sequence[Column | str],
    batch_config: BatchConfig,
    load: Load,
    rejected: Sequence[DataFrame],
) -> tuple[SortedRuns, _BatchReservation]:
    valid_df = _drop_rejected_rows(rows)
    staging_table = _get_staging_table_name(table, load)
    validate_batch_schema(warehouse, table, valid_df)
    if ORIGINAL in rows.columns:
        # Sort rejected rows last so that valid rows have contiguous positions.
        order_by = [col(ORIGINAL).isNotNull(), *order_by]
    first_id, _ = run_concurrently(
        warehouse.spark,
        partial(get_next_batch_id, warehouse, table, batch_config.if_empty),
        partial(warehouse.replace, staging_table, sort_into_runs(rows, order_by)),
    )

    staged_df = warehouse.read(staging_table)
    if ORIGINAL in rows.columns:
        rejected = [split_flagged(staged_df).rejected, *rejected]
    tasks = [partial(SortedRuns, _drop_rejected_rows(staged_df))]
    if rejected:
        tasks.append(partial(write_rejected_rows, warehouse, table, rejected, load))
    runs = run_concurrently(warehouse.spark, *tasks)[0]
    num_batches = (runs.count + batch_config.size - 1) // batch_config.size
    reservation = _BatchReservation(
        batch_config.size, first_id, first_id, first_id + num_batches
    )
    # Create the table with its reservation, or a restart could see it empty and assign other IDs.
    layout = Layout.by_batch(warehouse.spark, BATCH_ID)
    warehouse.ensure(
        table, _with_batch_id(valid_df, lit(0)).schema, reservation.note(load), layout
    )
    warehouse.annotate(table, reservation.note(load))
    return runs, reservation


def _drop_rejected_rows(rows: DataFrame) -> DataFrame:
    return split_flagged(rows).accepted if ORIGINAL in rows.columns else rows


def _get_batch_layout(warehouse: Warehouse, table: str) -> Layout | None:
    """Return the table's layout if it is range-partitioned by batch ID, otherwise None."""
    layout = warehouse.layout(table)
    return layout if layout and layout.column == BATCH_ID and not layout.count else None


def _recover_committed_batches(
    warehouse: Warehouse, table: str, batch_ids: range
) -> None:
    """Recover these batches' partitions so rows committed by an interrupted load are visible."""
    if layout := _get_batch_layout(warehouse, table):
        first_partition, last_partition = (
            int(Fraction(batch_id, layout.width))
            for batch_id in (batch_ids[0], batch_ids[-1])
        )
        warehouse.recover_parts(table, range(first_partition, last_partition + 1))


def _find_unwritten_rows(
    rows: DataFrame, existing_df: DataFrame, batch_size: int, scratch: Scratch
) -> DataFrame:
    """Return the rows that have not been written yet.

    Row counts identify missing and complete batches. Only partial batches are compared row by row.
    """
    batch_counts_df = scratch.stage(existing_df.groupBy(BATCH_ID).count())
    partial_batches_df = batch_counts_df.filter(col("count") < batch_size)
    expected_df, written_df = (
        df.join(partial_batches_df, BATCH_ID, "left_semi") for df in (rows, existing_df)
    )
    return rows.join(batch_counts_df, BATCH_ID, "left_anti").unionByName(
        expected_df.exceptAll(written_df)
    )


def _get_staging_table_name(table: str, load: Load) -> str:
    return f"{table}__{load.tag}"


def _with_batch_id(rows: DataFrame, batch_id: Column) -> DataFrame:
    return rows.withColumn(BATCH_ID, batch_id.cast("long"))
