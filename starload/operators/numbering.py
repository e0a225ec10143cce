"""Exact row positions and chunks for any ordering, without a single-partition window.

Rows are range-partitioned into sorted runs and materialized with their offset within the run. A
row's global position is that offset plus the sizes of the preceding runs. Only those sizes, one
count per partition, are collected to the driver.
"""

import json
from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    from_json,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from starload.operators.skew import skew_sort
from starload.runtime import stage

POSITION = "row_position"

_SLOT = "_slot"
# monotonically_increasing_id puts the row offset in the lower 33 bits and the partition ID above.
_ROW_OFFSET_BITS = 33


def validate_chunk_size(size: object) -> None:
    """Refuse anything but a positive integer."""
    if isinstance(size, bool) or not isinstance(size, int) or size < 1:
        raise ValueError(f"chunk size must be a positive integer, not {size!r}")


def sort_into_runs(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort rows for :class:`SortedRuns`. The result must be materialized before use.

    If ``order_by`` is empty, the existing partitions serve as the runs and there is no shuffle.
    """
    sorted_df = skew_sort(df, order_by) if order_by else df
    return sorted_df.withColumn(_SLOT, monotonically_increasing_id())


class SortedRuns:
    """The materialized output of :func:`sort_into_runs`, indexed by zero-based row position."""

    def __init__(self, staged_df: DataFrame):
        run_sizes = dict(
            staged_df.groupBy(shiftright(_SLOT, _ROW_OFFSET_BITS)).count().collect()
        )
        run_ids = range(max(run_sizes, default=0) + 1)
        self._stored = staged_df
        self._offsets = list(
            accumulate((run_sizes.get(run_id, 0) for run_id in run_ids), initial=0)
        )
        self.count = self._offsets[-1]

    def between(self, start: int, stop: int) -> DataFrame:
        """Return the rows at positions ``[start, stop)``, with a ``row_position`` column.

        The range filter is pushed down to the file scan, so other runs are skipped.
        """
        slot = col(_SLOT)
        offsets = from_json(lit(json.dumps(self._offsets)), "array<bigint>")
        position = offsets[shiftright(slot, _ROW_OFFSET_BITS)] + slot.bitwiseAND(
            2**_ROW_OFFSET_BITS - 1
        )
        in_range = (slot >= self._slot_at(start)) & (slot < self._slot_at(stop))
        return self._stored.filter(in_range).withColumn(POSITION, position).drop(_SLOT)

    def _slot_at(self, position: int) -> int:
        position = min(position, self.count)
        run_id = bisect_right(self._offsets, position) - 1
        return (run_id << _ROW_OFFSET_BITS) + position - self._offsets[run_id]


def with_position(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add a zero-based, contiguous ``row_position``. Tied rows get consecutive positions."""
    runs = SortedRuns(stage(sort_into_runs(df, order_by)))
    return runs.between(0, runs.count)


def chunk_number(size: int) -> Column:
    """Return the zero-based chunk index for each ``row_position``."""
    return call_function("div", col(POSITION), lit(size))


def with_chunks(
    df: DataFrame, order_by: Sequence[Column | str], size: int
) -> DataFrame:
    """Add ``row_position`` and ``chunk``. Every chunk but the last has exactly ``size`` rows."""
    validate_chunk_size(size)
    return with_position(df, order_by).withColumn("chunk", chunk_number(size))
