"""Write cost scales with the size of the change, not the size of the table."""

import shutil
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from starload.runtime import override_session_conf
from starload.warehouse.batches import BatchConfig, append_batches, remove_batches_after
from starload.warehouse.layouts import BATCHES_PER_PARTITION_CONF, PARTITION_COLUMN
from starload.warehouse.loads import Load
from starload.warehouse.tables import Warehouse
from tests.support import (
    SimulatedCrash,
    to_multiset,
    inject_task_failure,
    get_table_files,
)

KEY_VALUE_DDL = "id string, v string"
EXISTING_ROWS = [(f"k{n}", "old") for n in range(40)]


@pytest.fixture
def facts(spark, warehouse):
    """Write ids 0-89 to table t, partitioned into batches 1-2, 3-5, 6-8 and 9, and return its files."""
    with override_session_conf(spark, {BATCHES_PER_PARTITION_CONF: 3}):
        append_batches(warehouse, "t", spark.range(90), ["id"], BatchConfig(10))
    return get_table_files(warehouse, "t")


def get_partition_ids(files):
    return {int(Path(path).parent.name.partition("=")[2]) for path in files}


def corrupt_files(files):
    for path in files:
        Path(path.removeprefix("file://")).write_bytes(b"corrupted on purpose")


def test_append_does_not_read_existing_rows(spark, warehouse, facts):
    corrupt_files(facts)
    assert append_batches(warehouse, "t", spark.range(1), ["id"]) == range(10, 11)


def test_append_after_rollback_reads_only_last_partition(spark, warehouse, facts):
    corrupt_files(path for path in facts if get_partition_ids([path]) == {0})
    remove_batches_after(warehouse, "t", 4)
    assert append_batches(warehouse, "t", spark.range(1), ["id"]) == range(5, 6)


def test_next_batch_id_is_correct_after_rollback_append_and_rewrite(
    spark, frame, warehouse, facts
):
    def append_next_batch():
        return append_batches(warehouse, "t", spark.range(1), []).start

    remove_batches_after(warehouse, "t", 4)
    assert append_next_batch() == 5
    warehouse.append("t", frame("id long, batch_id long", [(0, 20)]))
    assert append_next_batch() == 21
    warehouse.rewrite("t", warehouse.read("t").filter("BATCH_ID < 3"))
    assert append_next_batch() == 3


def test_retry_does_not_duplicate_rows_in_unregistered_partition(
    warehouse, monkeypatch, tmp_path
):
    original_append = Warehouse.append
    df = warehouse.spark.range(5)

    def crash_before_registering_partition(self, table, batch_df):
        original_append(self, table, batch_df)
        partition_dir = Path(
            get_table_files(self, table).pop().removeprefix("file://")
        ).parent
        shutil.copytree(partition_dir, tmp_path / "part")
        self.spark.sql(
            f"ALTER TABLE {self.qualified(table)} DROP PARTITION ({PARTITION_COLUMN} = 0)"
        )
        shutil.copytree(tmp_path / "part", partition_dir)
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Warehouse, "append", crash_before_registering_partition)
        append_batches(warehouse, "t", df, ["id"], load=Load("night"))
    append_batches(warehouse, "t", df, ["id"], load=Load("night"))
    assert to_multiset(warehouse.read("t").select("id")) == to_multiset(df)


def test_rollback_rewrites_only_partition_containing_target_batch(warehouse, facts):
    remove_batches_after(warehouse, "t", 4)
    files_after = get_table_files(warehouse, "t")
    assert get_partition_ids(files_after & facts) == {0} and get_partition_ids(
        files_after - facts
    ) == {1}
    assert warehouse.read("t").columns == ["ID", "BATCH_ID"]
    assert to_multiset(warehouse.read("t")) == to_multiset(
        (n, 1 + n // 10) for n in range(40)
    )


def test_failed_partition_rewrite_leaves_table_intact(warehouse, facts):
    failing_df = inject_task_failure(warehouse.read_parts("t", [0]), col("id") == 3)
    with pytest.raises(Exception, match="boom"):
        warehouse.rewrite("t", failing_df, parts=[0])
    assert get_table_files(warehouse, "t") == facts
