"""Run numpy code on the partitions of a DataFrame, in slices of bounded size."""

import io
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from pathlib import Path
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from starload.llm.arrays import lengths_to_offsets, find_run_starts
from starload.runtime import (
    Scratch,
    resolve_hadoop_path,
    create_scratch_dir,
    override_session_conf,
    get_shuffle_partitions,
    unique_name,
)

Columns = Sequence[np.ndarray | pa.Array | list]

SLICE_BYTES = 1 << 20

_CELLS_PER_ROW = 4096
_TASKS_PER_CORE = 8
_LOW_FOOTPRINT_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Several copies of each batch are held off-heap, across the JVM and the Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}
# Rows can be megabytes wide, so the Parquet writer must check buffer sizes from the first row.
WIDE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}


class Workspace(Scratch):
    """Scratch space for corpus-scale stages, with small Arrow batches and shuffle file cleanup."""

    def __init__(self, spark: SparkSession):
        super().__init__(spark, {"compression": "zstd", **WIDE_ROW_PARQUET_OPTIONS})

    def stage(self, df: DataFrame) -> DataFrame:
        with override_session_conf(self.spark, _LOW_FOOTPRINT_CONF):
            return super().stage(df)

    def result(self, df: DataFrame) -> DataFrame:
        """Stage a DataFrame that remains readable after the context manager exits."""
        return self.keep(self.stage(df))


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to slices of whole rows, each with about ``slice_bytes`` of ``text``."""
    return map_partitions(df, lambda slices: map(func, slices), schema, slice_bytes)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Like :func:`map_slices`, but ``func`` can keep state across the slices of a partition."""
    arrow_schema = _arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        slices = (
            part for batch in batches for part in _split_batch(batch, slice_bytes)
        )
        for columns in func(slices):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        # Python workers are reused, so release memory to keep this task's peak out of the next.
        pa.default_memory_pool().release_unused()

    _ship_library(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    keys: list[str],
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group. The caller must ensure that each group fits in task memory.

    Spark reuses an existing partitioning on a subset of the keys, so a caller that has added
    a salt must repartition by all the keys first.
    """
    arrow_schema = _arrow_schema(schema)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.table(
            list(func(group.combine_chunks().to_batches()[0])), schema=arrow_schema
        )

    _ship_library(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(process_group, schema)


def aggregate_array(
    df: DataFrame,
    accumulate: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: int | tuple[int, ...],
    dtype: type = np.int64,
) -> np.ndarray:
    """Aggregate all rows into a fixed-size array by calling ``accumulate(array, slice)``.

    Each task computes a partial array. A shuffle sums these chunk by chunk, so the driver collects
    a single array regardless of the number of tasks.
    """

    def aggregate_partition(slices: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        totals = np.zeros(shape, dtype)
        for batch in slices:
            accumulate(totals, batch)
        starts = range(0, totals.size, _CELLS_PER_ROW)
        yield _serialize_chunks(
            {start: totals.ravel()[start : start + _CELLS_PER_ROW] for start in starts}
        )

    def merge(slices: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        chunks = {}
        for batch in slices:
            for start, cells in zip(batch["start"].to_pylist(), batch["cells"]):
                chunks[start] = chunks.get(start, 0) + np.frombuffer(
                    cells.as_buffer(), dtype
                )
        yield _serialize_chunks(chunks)

    spark = df.sparkSession
    schema = "start long, cells binary"
    n_tasks = max(
        _TASKS_PER_CORE * spark.sparkContext.defaultParallelism,
        get_shuffle_partitions(spark),
    )
    partials = map_partitions(df.coalesce(n_tasks), aggregate_partition, schema)
    totals = np.zeros(shape, dtype)
    with override_session_conf(spark, _LOW_FOOTPRINT_CONF):
        for start, cells in map_partitions(
            partials.repartition("start"), merge, schema
        ).collect():
            totals.ravel()[start : start + _CELLS_PER_ROW] = np.frombuffer(cells, dtype)
    return totals


def _serialize_chunks(chunks: dict[int, np.ndarray]) -> Columns:
    starts = [start for start, cells in chunks.items() if cells.any()]
    return starts, [chunks[start].tobytes() for start in starts]


def _arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def _split_batch(batch: pa.RecordBatch, slice_bytes: int) -> list[pa.RecordBatch]:
    if "text" in batch.schema.names:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
    else:
        sizes = np.full(len(batch), batch.nbytes // max(len(batch), 1))
    bounds = [
        *find_run_starts(lengths_to_offsets(sizes)[:-1] // slice_bytes),
        len(batch),
    ]
    return [batch.slice(start, stop - start) for start, stop in zip(bounds, bounds[1:])]


@cache
def _ship_library(spark: SparkSession) -> None:
    """Distribute the package sources to the executors so they don't need it installed."""
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        # The package was imported from an archive that --py-files has already distributed.
        return
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source in package_dir.rglob("*.py"):
            archive.write(source, source.relative_to(package_dir.parent))
    archive_uri = f"{create_scratch_dir(spark)}/{unique_name()}.zip"
    fs, path = resolve_hadoop_path(spark, archive_uri)
    stream = fs.create(path)
    stream.write(buffer.getvalue())
    stream.close()
    spark.sparkContext.addPyFile(archive_uri)
