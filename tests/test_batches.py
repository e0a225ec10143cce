import pytest
from pyspark.sql.functions import col

from starload.warehouse.batches import BatchConfig, append_batches, get_last_batch_id
from starload.warehouse.loads import Load
from starload.warehouse.tables import Warehouse
from tests.support import SimulatedCrash, to_multiset, list_table_names

MULTI_COMMIT_CONFIG = BatchConfig(size=7, rows_per_commit=14)


def make_expected_batch_rows(first_batch_id, count=40):
    return [(n, first_batch_id + n // 7) for n in range(count)]


def run_nightly_load(warehouse, rows=None, **options):
    rows = warehouse.spark.range(40).repartition(3) if rows is None else rows
    return append_batches(
        warehouse,
        "t",
        rows,
        ["id"],
        MULTI_COMMIT_CONFIG,
        load=Load("nightly"),
        **options
    )


def stop(_):
    raise SimulatedCrash


def test_batch_ids_continue_from_existing_table(spark, frame, warehouse):
    df = spark.range(18)
    warehouse.append("empty", frame("id long, batch_id long", []))
    assert append_batches(warehouse, "empty", df, ["id"], BatchConfig(7)) == range(2, 5)
    assert append_batches(warehouse, "t", df, ["id"], BatchConfig(7)) == range(1, 4)
    assert append_batches(warehouse, "t", df, ["id"], BatchConfig(7)) == range(4, 7)
    assert to_multiset(warehouse.read("t")) == to_multiset(
        make_expected_batch_rows(1, 18) + make_expected_batch_rows(4, 18)
    )
    assert list_table_names(warehouse) == ["empty", "t"]


def test_get_last_batch_id_raises_without_batch_id_column(spark, warehouse):
    warehouse.append("t", spark.range(1))
    with pytest.raises(Exception, match="BATCH_ID"):
        get_last_batch_id(warehouse, "t")


def test_load_resumes_without_source_and_rerun_is_idempotent(spark, warehouse):
    with pytest.raises(SimulatedCrash):
        run_nightly_load(warehouse, on_commit=stop)
    assert warehouse.read("t").count() == 14
    for _ in range(2):
        assert run_nightly_load(warehouse, rows=spark.range(100, 103)) == range(1, 7)
        assert to_multiset(warehouse.read("t")) == to_multiset(
            make_expected_batch_rows(1)
        )


@pytest.mark.parametrize("committed", ["false", "id % 3 = 0", "true"])
def test_retry_completes_partial_or_unrecorded_commit(
    warehouse, monkeypatch, committed
):
    original_append = Warehouse.append

    def append_then_crash(self, table, rows):
        original_append(self, table, rows.filter(committed))
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Warehouse, "append", append_then_crash)
        run_nightly_load(warehouse)
    run_nightly_load(warehouse)
    assert to_multiset(warehouse.read("t")) == to_multiset(make_expected_batch_rows(1))


def test_new_load_skips_batch_ids_reserved_by_interrupted_load(spark, warehouse):
    with pytest.raises(SimulatedCrash):
        run_nightly_load(warehouse, on_commit=stop)
    assert append_batches(warehouse, "t", spark.range(1), ["id"]) == range(7, 8)
    run_nightly_load(warehouse)
    assert to_multiset(warehouse.read("t").filter(col("BATCH_ID") < 7)) == to_multiset(
        make_expected_batch_rows(1)
    )
