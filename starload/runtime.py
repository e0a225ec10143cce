"""Spark runtime utilities: scratch storage, size estimation and concurrent execution."""

import tempfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SCRATCH_DIR_CONF = "spark.checkpoint.dir"

_PROCESS_NAME = f"starload-{uuid4().hex}"


def unique_name() -> str:
    """Generate a unique name that is valid for a directory, schema, table or load."""
    return f"starload_{uuid4().hex[:20]}"


def resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a directory accessible to all executors. It is deleted when the application exits."""
    fs, path = resolve_hadoop_path(spark, f"{_get_scratch_root(spark)}/{unique_name()}")
    fs.mkdirs(path)
    fs.deleteOnExit(path.getParent())
    return fs.makeQualified(path).toString()


class Scratch:
    """Context manager that stages DataFrames in shared scratch storage and deletes them on exit.

    ``options`` are passed to the Parquet writer.
    """

    def __init__(
        self, spark: SparkSession, options: Mapping[str, str | int] | None = None
    ):
        self.spark = spark
        self._options = options or {}
        self._folders: dict[DataFrame, str] = {}

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.release(*self._folders)

    def stage(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` to scratch storage and return a DataFrame that reads it back.

        This truncates the lineage, pins partition-dependent values, tolerates executor loss
        and gives the optimizer accurate size statistics.
        """
        scratch_dir = create_scratch_dir(self.spark)
        try:
            df.write.options(**self._options).parquet(f"{scratch_dir}/rows")
        except Exception:
            self._remove(scratch_dir)
            raise
        staged_df = self.spark.read.schema(df.schema).parquet(f"{scratch_dir}/rows")
        self._folders[staged_df] = scratch_dir
        return staged_df

    def release(self, *staged_dfs: DataFrame) -> None:
        """Delete the files backing DataFrames returned by :meth:`stage`."""
        for df in staged_dfs:
            self._remove(self._folders.pop(df))

    def keep(self, staged_df: DataFrame) -> DataFrame:
        """Retain a staged DataFrame beyond the ``with`` block, until the application exits."""
        del self._folders[staged_df]
        return staged_df

    def _remove(self, scratch_dir: str) -> None:
        fs, path = resolve_hadoop_path(self.spark, scratch_dir)
        fs.delete(path, True)


def stage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` with :meth:`Scratch.stage` and retain it until the application exits."""
    return Scratch(df.sparkSession).stage(df)


@contextmanager
def staged(df: DataFrame, spark: SparkSession | None = None) -> Iterator[DataFrame]:
    """Like :func:`stage`, but delete the staged files when the block exits.

    The data is read back using ``spark``, which defaults to the session of ``df``.
    """
    with Scratch(spark or df.sparkSession) as scratch:
        yield scratch.stage(df)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df`` in bytes, based on input file sizes."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def can_broadcast(df: DataFrame) -> bool:
    """Whether the rows are expected to be within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


@contextmanager
def override_session_conf(
    spark: SparkSession, overrides: Mapping[str, str | int]
) -> Iterator[None]:
    """Override the session configuration and restore the original values on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    try:
        for name, value in overrides.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run independent steps as concurrent Spark jobs and return their results in order.

    All steps finish before the first exception is raised, so no writes are still running
    in the background when the caller restarts.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def _get_scratch_root(spark: SparkSession) -> str:
    """Return the root scratch directory for this process."""
    sc = spark.sparkContext
    root = spark.conf.get(SCRATCH_DIR_CONF, None) or sc.getCheckpointDir()
    if not root and not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SCRATCH_DIR_CONF} to a folder that all executors share"
        )
    return f"{(root or tempfile.gettempdir()).rstrip('/')}/{_PROCESS_NAME}"
