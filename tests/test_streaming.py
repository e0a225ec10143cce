from collections import Counter
from dataclasses import replace
from datetime import datetime
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from starload.plans.model import (
    ABOVE_MEAN_REPORT,
    CSV_HIRES,
    HIRES,
    JOBS,
    QUARTERLY_REPORT,
)
from starload.queries import streams, streams_sql
from starload.queries.inputs import TABLES
from starload.streaming import loading, quarters, reports
from starload.streaming.jobs import StreamJob
from starload.streaming.replay import replay_in_micro_batches
from starload.warehouse.rejects import get_rejects_table_name
from tests import golden
from tests.golden import make_hires
from tests.support import (
    HIRES_DDL,
    SimulatedCrash,
    to_multiset,
    get_table_files,
    list_table_names,
    values,
)


def crash_and_restart(job, checkpoint):
    """Crash between writing a micro-batch and its checkpoint commit, then restart to replay it."""

    def handle_then_crash(batch_df, load):
        job.handle(batch_df, load)
        raise SimulatedCrash("died after writing")

    with pytest.raises(StreamingQueryException, match="died after writing"):
        replace(job, handle=handle_then_crash).catch_up(checkpoint)
    job.catch_up(checkpoint)


@pytest.fixture
def deliver(spark, frame, tmp_path):
    def run_micro_batch(make_job, rows, schema=HIRES_DDL):
        frame(schema, rows).write.mode("append").parquet(f"{tmp_path}/landing")
        stream_df = spark.readStream.schema(schema).parquet(f"{tmp_path}/landing")
        crash_and_restart(make_job(stream_df), f"{tmp_path}/checkpoint")

    return run_micro_batch


@pytest.mark.parametrize("in_order", [False, True])
def test_replay_emits_each_row_exactly_once(frame, in_order):
    df = frame("n long", [(n % 90 or None,) for n in range(300)])
    micro_batches = []

    def make_job(stream_df):
        return StreamJob(
            stream_df, lambda batch_df, _: micro_batches.append(to_multiset(batch_df))
        )

    replay_in_micro_batches(df, make_job, arrival=col("n") if in_order else None)
    assert (
        len(micro_batches) == 3
        and all(micro_batches)
        and sum(micro_batches, Counter()) == to_multiset(df)
    )
    assert (
        max(micro_batches[1].keys() - {(None,)})
        < min(micro_batches[2].keys() - {(None,)})
    ) == in_order


def test_stream_ingest_loads_all_hires_with_contiguous_batch_ids(spark, snapshot, duck):
    ingested_df = streams.stream_ingest_hires(spark, snapshot)
    expected = duck.sql(streams_sql.STREAM_INGESTED_VALUES).fetchall()
    assert to_multiset(ingested_df.drop("BATCH_ID")) == to_multiset(expected)
    batch_sizes = Counter(values(ingested_df, "BATCH_ID"))
    assert (
        sorted(batch_sizes) == list(range(1, len(batch_sizes) + 1))
        and max(batch_sizes.values()) == 500
    )


def test_hires_are_ingested_exactly_once(warehouse, deliver):
    invalid_hire = ("19", "p", "", "tbd", "1")
    for micro_batch in ([invalid_hire], golden.HIRES[10:], golden.HIRES[:10]):
        deliver(
            lambda hires_df: loading.ingest_hires(warehouse, hires_df, 7), micro_batch
        )
    batch_sizes = Counter(values(warehouse.read(HIRES), "BATCH_ID"))
    assert batch_sizes == {1: 7, 2: 1, 3: 7, 4: 3}
    assert warehouse.read(get_rejects_table_name(HIRES)).count() == 1


def test_multiple_micro_batches_in_one_query_keep_one_metadata_entry(
    spark, frame, warehouse, tmp_path
):
    frame(HIRES_DDL, golden.HIRES).coalesce(1).write.option(
        "maxRecordsPerFile", 6
    ).parquet(f"{tmp_path}/landing")
    reader = spark.readStream.schema(HIRES_DDL).option("maxFilesPerTrigger", 1)
    job = loading.ingest_hires(warehouse, reader.parquet(f"{tmp_path}/landing"), 4)
    job.catch_up(f"{tmp_path}/checkpoint")
    assert Counter(values(warehouse.read(HIRES), "BATCH_ID")) == dict(
        enumerate([4, 2] * 3, 1)
    )
    assert len(warehouse.notes(HIRES)) == 1
    assert list_table_names(warehouse) == [
        "hired_employees",
        "hired_employees_rejected",
    ]


def test_above_mean_report_adds_and_removes_departments(frame, warehouse, deliver):
    def make_job(hires_df):
        return reports.track_above_mean_report(
            warehouse, golden.star(frame)._replace(hires=hires_df)
        )

    deliver(make_job, make_hires(1, 1, 1, 2))
    assert warehouse.read(ABOVE_MEAN_REPORT).collect() == [(1, "Audit", 3)]
    deliver(make_job, make_hires(2, 2, 2, 2))
    assert warehouse.read(ABOVE_MEAN_REPORT).collect() == [(2, "Billing", 5)]


def test_single_hire_micro_batch_rewrites_one_report_file(frame, warehouse, deliver):
    star = golden.star(frame, jobs=[(n, f"Job {n}") for n in range(12)])

    def make_job(hires_df):
        return reports.track_quarterly_report(warehouse, star._replace(hires=hires_df))

    deliver(make_job, [hire for n in range(12) for hire in make_hires(1, job=str(n))])
    files_before = get_table_files(warehouse, QUARTERLY_REPORT)
    deliver(make_job, make_hires(1, job="3"))
    assert (
        len(files_before) > 4
        and len(files_before - get_table_files(warehouse, QUARTERLY_REPORT)) == 1
    )
    expected = [("Audit", f"Job {n}", 0, 1 + (n == 3), 0, 0) for n in range(12)]
    assert to_multiset(warehouse.read(QUARTERLY_REPORT)) == to_multiset(expected)


def test_redelivered_changes_do_not_rewrite_files_or_duplicate_rejects(
    warehouse, deliver
):
    changes = [
        (1, datetime(2021, 5, 1), 7, "Clerk"),
        (2, datetime(2021, 5, 1), None, "nobody's"),
    ]
    deliver(
        partial(loading.upsert_job_titles, warehouse), changes, TABLES["job_changes"]
    )
    files_before = get_table_files(warehouse, JOBS)
    deliver(
        partial(loading.upsert_job_titles, warehouse), changes, TABLES["job_changes"]
    )
    assert get_table_files(warehouse, JOBS) == files_before
    assert warehouse.read(get_rejects_table_name(JOBS)).count() == 1


def test_late_arriving_change_does_not_overwrite_newer_title(frame, warehouse, deliver):
    warehouse.append(
        JOBS, frame("id long, job string", [(1, "stored"), (1, "twice"), (None, "x")])
    )
    may = datetime(2021, 5, 1)
    june = datetime(2021, 6, 1)
    for changes in (
        [(5, june, 1, "newest"), (6, may, None, "nobody's"), (7, may, 2, "first")],
        [(8, may, 1, "late"), (4, june, 1, "tied"), (9, may, 2, None)],
    ):
        deliver(
            partial(loading.upsert_job_titles, warehouse),
            changes,
            TABLES["job_changes"],
        )
    assert to_multiset(warehouse.read(JOBS)) == to_multiset(
        [(1, "newest"), (1, "newest"), (2, None), (None, "x")]
    )
    assert values(warehouse.read(get_rejects_table_name(JOBS)), "CHANGE_ID") == ["6"]


def test_deduplicates_records_across_restarts(warehouse, deliver):
    hire = golden.HIRES[0]
    blank_row = ("",) * 5
    null_row = (None,) * 5
    for micro_batch in ([hire, hire, null_row], [hire, blank_row, null_row, blank_row]):
        deliver(
            lambda hires_df: loading.deduplicate_records(warehouse, hires_df),
            micro_batch,
        )
    assert to_multiset(
        warehouse.read(loading.DISTINCT_HIRES).drop("LOAD_ID")
    ) == to_multiset([hire, blank_row, null_row])


@pytest.fixture
def closed_after(frame, warehouse, deliver):
    """Stream one hire per date, all with the same arrival time, and return the closed quarters."""

    def make_job(hires_df):
        star = golden.star(frame)._replace(hires=hires_df)
        return quarters.finalize_quarters(warehouse, star, col("arrived_at"))

    def run_micro_batch(arrival_time, *hire_dates):
        arrived_at = datetime.fromisoformat(arrival_time)
        hires = [
            (1, arrived_at, "1", f"{hire_date}T12:00:00Z", "1", "1")
            for hire_date in hire_dates
        ]
        deliver(make_job, hires, TABLES["hire_arrivals"])
        return warehouse.read(quarters.CLOSED_QUARTERS).drop("LOAD_ID").collect()

    return run_micro_batch


def test_quarter_is_published_once_after_grace_period(warehouse, closed_after):
    assert (
        closed_after("2021-04-30 23:59:59", "2021-03-31", "2021-01-01", "9999-01-01")
        == []
    )
    first_quarter = [(2021, 1, "Audit", "Clerk", 2)]
    assert closed_after("2021-05-01", "2021-03-03", "2021-05-01") == first_quarter
    assert closed_after("2021-02-03", "2021-02-02") == first_quarter
    late_hire_times = sorted(
        values(warehouse.read(quarters.LATE_HIRES_TABLE), "DATETIME")
    )
    assert late_hire_times == ["2021-02-02T12:00:00Z", "2021-03-03T12:00:00Z"]


def test_far_future_event_time_closes_no_quarters_regardless_of_micro_batch_size(
    warehouse, closed_after
):
    assert closed_after("2021-01-20", *["2021-01-10"] * 9, "2201-01-10") == []
    assert closed_after("2021-01-21", "2201-01-10") == []
    assert warehouse.read(quarters.LATE_HIRES_TABLE).isEmpty()
