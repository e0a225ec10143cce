from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from starload.operators.schema import SchemaError
from starload.plans import loading, maintenance
from starload.plans.counts import count_with_names
from starload.plans.model import (
    ABOVE_MEAN_REPORT,
    DEPARTMENTS,
    HIRES,
    JOBS,
    QUARTERLY_REPORT,
)
from starload.plans.refresh import refresh_quarterly_report
from starload.plans.reports import quarterly_report
from starload.runtime import override_session_conf
from starload.warehouse.batches import BatchConfig
from starload.warehouse.loads import Load
from starload.warehouse.rejects import get_rejects_table_name
from starload.warehouse.tables import Warehouse
from tests import golden
from tests.support import (
    HIRES_DDL,
    WAREHOUSE_HIRES_DDL,
    SimulatedCrash,
    to_multiset,
    get_table_files,
    list_table_names,
    values,
)

BAD_HIRE = ("19", "p19", "", "tbd", " ")


def make_crash_listener(*crash_steps):
    def listener(step):
        if step in crash_steps:
            raise SimulatedCrash

    return listener


@pytest.fixture
def source(frame):
    return golden.star(
        frame, [*golden.HIRES, BAD_HIRE], jobs=[*golden.JOBS, (None, "Unfiled")]
    )


def assert_matches_uninterrupted_run(warehouse):
    assert to_multiset(warehouse.read(HIRES).select("ID", "BATCH_ID")) == to_multiset(
        (str(n + 1), 1 + n // 7) for n in range(18)
    )
    rejected_df = warehouse.read(get_rejects_table_name(HIRES)).drop("LOAD_ID")
    assert rejected_df.collect() == [(*BAD_HIRE, "bad_department,bad_job")]
    assert warehouse.read(JOBS).count() == 3
    assert to_multiset(warehouse.read(QUARTERLY_REPORT)) == to_multiset(
        golden.EXPECTED_QUARTERLY
    )
    assert to_multiset(warehouse.read(ABOVE_MEAN_REPORT)) == to_multiset(
        golden.EXPECTED_ABOVE_MEAN
    )


def test_run_resumed_after_each_step_matches_uninterrupted_run(warehouse, source):
    def run_pipeline(listener=loading.log_step):
        reopened = Warehouse(warehouse.spark, warehouse.schema)
        return loading.load_and_report(
            reopened, source, BatchConfig(7, 7), 2021, "night", listener
        )

    for crash_steps in ([HIRES, JOBS], [JOBS], [loading.INGESTED], [loading.PUBLISHED]):
        with pytest.raises(SimulatedCrash):
            run_pipeline(make_crash_listener(*crash_steps))
        assert warehouse.read(JOBS).isEmpty() == (JOBS in crash_steps)
        assert warehouse.exists(QUARTERLY_REPORT) == (loading.PUBLISHED in crash_steps)
    published_files = warehouse.read(QUARTERLY_REPORT).inputFiles()
    assert run_pipeline().batches == range(1, 4)
    assert warehouse.read(QUARTERLY_REPORT).inputFiles() == published_files
    assert_matches_uninterrupted_run(warehouse)


@pytest.mark.parametrize("new_name", ["JOBS__PREVIOUS", "JOBS", ABOVE_MEAN_REPORT])
def test_run_recovers_from_crash_during_table_swap(
    warehouse, source, monkeypatch, new_name
):
    original_rename = Warehouse._rename

    def rename_then_crash(self, table, name):
        original_rename(self, table, name)
        if name == new_name:
            raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Warehouse, "_rename", rename_then_crash)
        loading.load_and_report(warehouse, source, BatchConfig(7), run_id="night")
    loading.load_and_report(warehouse, source, BatchConfig(7), run_id="night")
    assert_matches_uninterrupted_run(warehouse)


@pytest.mark.parametrize("part", ["hires", "departments"])
def test_ingest_writes_nothing_on_schema_mismatch(warehouse, source, part):
    warehouse.ensure(DEPARTMENTS, source.departments.schema)
    mismatched_source = source._replace(
        **{part: getattr(source, part).withColumn("extra", lit(1))}
    )
    with pytest.raises(SchemaError):
        loading.ingest(warehouse, mismatched_source)
    assert not warehouse.exists(HIRES) and not warehouse.exists(JOBS)


def test_hires_are_ordered_by_numeric_id_then_raw_values(frame, warehouse):
    sorted_rows = [
        ("2", "a", "", "10", "1"),
        ("2", "a", "", "9", "1"),
        ("2", "a", "1900-01-01T00:00:00Z", "8", "1"),
        ("2", "a", None, "7", "1"),
        ("010", None, "", "6", "1"),
        ("10", "a", "", "5", "1"),
        ("", "a", "", "4", "1"),
        ("1.0", "a", "", "", "1"),
        (None, "a", "", None, "1"),
    ]
    loading.append_hires(warehouse, frame(HIRES_DDL, sorted_rows[::-1]), BatchConfig(1))
    stored_df = warehouse.read(HIRES).orderBy("BATCH_ID")
    assert values(stored_df, "DEPARTMENT_ID") == [10, 9, 8, 7, 6, 5, 4, 0, None]


@pytest.mark.parametrize("load", [loading.append_new_hires, loading.upsert_hires])
def test_incremental_loads_create_table_and_are_idempotent(warehouse, source, load):
    for _ in range(2):
        load(warehouse, source.hires)
        assert to_multiset(warehouse.read(HIRES).select("BATCH_ID")) == to_multiset(
            [(1,)] * 18
        )


def test_deduplication_and_rollback_are_idempotent(frame, warehouse):
    rows = [
        ("1", "a", "t", 1, 1, 1),
        ("1", "b", "t", 1, 1, 2),
        ("2", "c", "t", 1, 1, 9),
    ]
    blank_id_rows = [("", "d", "t", 1, 1, 1)] * 2
    warehouse.append(HIRES, frame(WAREHOUSE_HIRES_DDL, rows + blank_id_rows))
    for _ in range(2):
        maintenance.deduplicate_hires(warehouse)
        maintenance.roll_back(warehouse, 5)
        assert to_multiset(warehouse.read(HIRES)) == to_multiset(
            [rows[1], *blank_id_rows]
        )


def test_refresh_stays_correct_across_interrupted_load_and_deduplication(
    warehouse, source
):
    def refresh_and_sum_q1():
        refresh_quarterly_report(
            warehouse, source._replace(hires=warehouse.read(HIRES))
        )
        return warehouse.read(QUARTERLY_REPORT).agg(F.sum("Q1")).first()[0]

    run_load = partial(
        loading.append_hires, warehouse, source.hires, BatchConfig(7, 7), Load("night")
    )
    with pytest.raises(SimulatedCrash):
        run_load(make_crash_listener(HIRES))
    loading.append_hires(warehouse, source.hires)
    assert refresh_and_sum_q1() == 2
    run_load()
    assert refresh_and_sum_q1() == 6
    maintenance.deduplicate_hires(warehouse)
    assert refresh_and_sum_q1() == 3


def test_compaction_merges_files_and_clusters_by_year(warehouse, source):
    for _ in range(2):
        loading.append_hires(warehouse, source.hires)
    maintenance.compact_hires(warehouse)
    hires_df = warehouse.read(HIRES)
    sort_keys = [(row.DATETIME[:4], row.BATCH_ID) for row in hires_df.collect()]
    assert (
        len(hires_df.inputFiles()) == 1
        and len(sort_keys) == 36
        and sort_keys == sorted(sort_keys)
    )


def test_compaction_enables_file_skipping_by_year(spark, frame, warehouse):
    def count_2021_and_total_files():
        footers = [pq.read_metadata(path) for path in get_table_files(warehouse, HIRES)]
        datetime_stats = [
            footer.row_group(0).column(2).statistics for footer in footers
        ]
        return sum(
            stats.min < "2022" and stats.max >= "2021" for stats in datetime_stats
        ), len(datetime_stats)

    rows = [
        (str(n), "p", f"{2020 + n % 4}-05-05T12:00:00Z", "1", "1") for n in range(8)
    ]
    for _ in range(4):
        loading.append_hires(warehouse, frame(HIRES_DDL, rows))
    assert count_2021_and_total_files() == (4, 4)
    with override_session_conf(spark, {"spark.sql.files.maxRecordsPerFile": 8}):
        maintenance.compact_hires(warehouse)
    assert count_2021_and_total_files() == (1, 4)


def test_deduplication_and_upsert_raise_with_id_of_unfinished_load(warehouse, source):
    load = Load("hourly")
    with pytest.raises(SimulatedCrash):
        loading.append_hires(
            warehouse, source.hires, BatchConfig(7, 7), load, make_crash_listener(HIRES)
        )
    with pytest.raises(RuntimeError, match="has not finished.*hourly"):
        maintenance.deduplicate_hires(warehouse)
    with pytest.raises(RuntimeError, match="has not finished.*hourly"):
        loading.upsert_hires(warehouse, source.hires)


def test_rollback_aborts_unfinished_load(warehouse, source):
    with pytest.raises(SimulatedCrash):
        loading.append_hires(
            warehouse,
            source.hires,
            BatchConfig(7, 7),
            Load("d1"),
            make_crash_listener(HIRES),
        )
    maintenance.roll_back(warehouse, 0)
    assert warehouse.read(HIRES).isEmpty()
    assert list_table_names(warehouse) == [
        "hired_employees",
        "hired_employees_rejected",
    ]
    loading.upsert_hires(warehouse, source.hires)
    assert warehouse.read(HIRES).count() == 18


def test_rolled_back_run_can_be_rerun(warehouse, source):
    bad_source = source._replace(jobs=source.jobs.withColumn("job", lit("Wrong")))
    loading.load_and_report(warehouse, bad_source, run_id="d1")
    maintenance.roll_back(warehouse, 0)
    assert warehouse.read(QUARTERLY_REPORT).isEmpty()
    assert warehouse.read(ABOVE_MEAN_REPORT).isEmpty()
    loading.load_and_report(warehouse, source, run_id="d1")
    assert warehouse.read(HIRES).count() == 18
    assert to_multiset(warehouse.read(QUARTERLY_REPORT)) == to_multiset(
        golden.EXPECTED_QUARTERLY
    )
    assert to_multiset(warehouse.read(ABOVE_MEAN_REPORT)) == to_multiset(
        golden.EXPECTED_ABOVE_MEAN
    )


def test_malformed_timestamp_count_accumulates_across_runs(frame, warehouse):
    source = golden.star(frame, golden.make_hires(1, 2, time="soon"))
    assert [
        loading.load_and_report(warehouse, source).malformed_times for _ in "ab"
    ] == [2, 4]


def test_incremental_refresh_matches_full_rebuild_after_dimension_changes(
    frame, warehouse
):
    old_rows = [("1", "p", "2021-01-01T0:0:0Z", 1, job_id, 1) for job_id in (1, 9)]
    new_rows = [("2", "p", "2021-01-01T0:0:0Z", 1, 1, 2)]
    refresh_quarterly_report(
        warehouse,
        golden.star(frame)._replace(hires=frame(WAREHOUSE_HIRES_DDL, old_rows)),
    )

    star = golden.star(frame, jobs=[(1, "Renamed"), (9, "Formerly Unknown")])
    # Omit the old batch to prove that the refresh does not re-read it.
    refresh_quarterly_report(
        warehouse, star._replace(hires=frame(WAREHOUSE_HIRES_DDL, new_rows))
    )
    rebuilt_df = quarterly_report(
        count_with_names(
            star._replace(hires=frame(WAREHOUSE_HIRES_DDL, old_rows + new_rows))
        )
    )
    assert to_multiset(warehouse.read(QUARTERLY_REPORT).drop("ADDED")) == to_multiset(
        rebuilt_df
    )
    assert sorted(values(rebuilt_df, "Q1")) == [1, 2]
