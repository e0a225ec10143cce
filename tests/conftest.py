import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from starload.operators.skew import SAMPLE_FRACTION_CONF
from starload.runtime import override_session_conf
from starload.warehouse.tables import Warehouse
from tests.awkward_rows import write_snapshot
from tests.support import make_frame, open_in_duckdb


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    root = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.ui.explainMode", "simple")
        # Use a time zone with daylight saving to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.sql.warehouse.dir", str(root / "warehouse"))
        .config("spark.checkpoint.dir", str(root / "scratch"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def frame(spark):
    """Build a DataFrame from a DDL schema and tuples."""
    return lambda schema, rows: make_frame(spark, schema, rows)


@pytest.fixture
def warehouse(spark):
    return Warehouse.scratch(spark)


@pytest.fixture
def as_if_large(spark):
    """Force large-table code paths: disable auto-broadcast and treat keys with 100 rows as hot."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        SAMPLE_FRACTION_CONF: "1.0",
    }
    with override_session_conf(spark, overrides):
        yield


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def snapshot(data_root, tmp_path_factory):
    """Return a directory containing the smallest dataset plus the edge-case rows."""
    snapshot_dir = tmp_path_factory.mktemp("snapshot")
    write_snapshot(data_root / "sf0.001", snapshot_dir)
    return str(snapshot_dir)


@pytest.fixture(scope="session")
def duck(snapshot):
    return open_in_duckdb(snapshot)
