"""Publish reports from the warehouse tables and record which table state they reflect."""

import json
from functools import partial

from starload.plans.model import HIRES, QUARTERLY_REPORT, Star
from starload.plans.reports import count_malformed_times, replace_reports
from starload.runtime import run_concurrently
from starload.warehouse.batches import (
    get_last_batch_id,
    read_batches,
    get_pending_batch_ranges,
)
from starload.warehouse.loads import Load
from starload.warehouse.tables import Warehouse

_PUBLISHED_PROPERTY = "published"


def publish_stored_reports(warehouse: Warehouse, year: int, load: Load) -> int:
    """Overwrite both reports, unless ``load`` already did and no stored hire has changed since.

    Returns the number of stored hires with a malformed timestamp. As long as hires are only
    appended, the count is updated incrementally from the batches since the last publication.
    """
    rewrites = warehouse.rewrites(HIRES)
    progress = load.progress(warehouse, QUARTERLY_REPORT)
    if progress and progress.details.get("rewrites") == rewrites:
        return progress.details["malformed_times"]

    publish = partial(replace_reports, warehouse, Star.stored_in(warehouse), year)
    count = partial(_count_stored_malformed_times, warehouse, rewrites)
    (malformed_count, watermark), _ = run_concurrently(warehouse.spark, count, publish)
    state = {
        "year": year,
        "rewrites": rewrites,
        "batch": watermark,
        "malformed": malformed_count,
    }
    warehouse.annotate(HIRES, {_PUBLISHED_PROPERTY: json.dumps(state)})
    warehouse.annotate(
        QUARTERLY_REPORT, load.note(malformed_times=malformed_count, rewrites=rewrites)
    )
    return malformed_count


def republish_if_stale(warehouse: Warehouse) -> None:
    """Republish the last published year if hires have since been updated or deleted."""
    state = _get_last_publication(warehouse)
    if state and state["rewrites"] != warehouse.rewrites(HIRES):
        publish_stored_reports(warehouse, state["year"], Load())


def _count_stored_malformed_times(
    warehouse: Warehouse, rewrites: int
) -> tuple[int, int | None]:
    """Return the malformed timestamp count and the batch watermark up to which it is final.

    The watermark is ``None`` if an interrupted load has left a gap in the batches.
    """
    state = _get_last_publication(warehouse)
    previous_count = 0
    unprocessed = warehouse.read(HIRES)
    if state.get("rewrites") == rewrites and state["batch"] is not None:
        previous_count = state["malformed"]
        unprocessed = read_batches(warehouse, HIRES, state["batch"] + 1)
    watermark = (
        None
        if get_pending_batch_ranges(warehouse, HIRES)
        else get_last_batch_id(warehouse, HIRES, 0)
    )
    return previous_count + count_malformed_times(unprocessed), watermark


def _get_last_publication(warehouse: Warehouse) -> dict:
    return json.loads(warehouse.notes(HIRES).get(_PUBLISHED_PROPERTY, "{}"))
