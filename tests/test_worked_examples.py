"""Test audits and breakdowns on small synthetic datasets against hand-calculated results."""

from datetime import date
from functools import partial

import pytest

from starload.plans import breakdowns, loading, source_audits, warehouse_audits
from starload.plans.model import DEPARTMENTS, HIRES, JOBS
from starload.streaming import reports
from starload.streaming.replay import replay_in_micro_batches
from starload.warehouse.loads import Load
from starload.warehouse.rejects import count_rejected_rows
from tests import golden
from tests.golden import make_hires
from tests.support import HIRES_DDL, WAREHOUSE_HIRES_DDL, to_multiset

MAY = "2021-05-05T12:00:00Z"
FILLED = "1910-01-01T00:00:00Z"
JOB_NAMES_DDL = "id long, job string"


@pytest.fixture
def stored(frame):
    """Return a star schema in which batch 2 reloads hire 1 and batches 3 and 4 are missing."""
    hires = [
        ("1", "a", MAY, 1, 1, 1),
        ("2", "b", FILLED, 1, 1, 1),
        ("3", "c", MAY, 0, 1, 1),
        ("1", "a", MAY, 1, 1, 2),
        ("4", "d", "soon", 1, 1, 2),
        ("TMP", "e", MAY, 7.5, 1.5, 2),
        ("20", "f", "2020-05-05T12:00:00Z", 1, 1, 5),
        ("21", "g", MAY, 7, float("nan"), 5),
    ]
    return golden.star(frame)._replace(hires=frame(WAREHOUSE_HIRES_DDL, hires))


def test_flags_source_hires_with_data_quality_problems(frame):
    hires = [
        ("1", "fine", MAY, "2.7", "1"),
        ("2", "twice", MAY, "1", "1"),
        ("2", "", "", "", "1.5"),
        ("x", "rejected", "soon", "tbd", "1"),
    ]
    problems_df = source_audits.flag_hire_problems(golden.star(frame, hires))
    assert to_multiset(
        problems_df.select("name", "problems", "rejected")
    ) == to_multiset(
        [
            ("twice", "repeated_id", False),
            (
                "",
                "repeated_id,missing_name,missing_time,missing_department,unknown_job",
                False,
            ),
            ("rejected", "bad_id,bad_time,bad_department", True),
        ]
    )


def test_dimension_audit_findings(frame):
    jobs_df = frame(
        JOB_NAMES_DDL,
        [(None, "n"), (1, "a"), (1, "a"), (2, "b"), (2, None), (3, "a"), (4, "z")],
    )
    assert to_multiset(
        source_audits.audit_dimensions({"jobs": jobs_df}).drop("table_name")
    ) == to_multiset(
        [
            ("null_id", None, None, 1),
            ("repeated_row", 1, None, 2),
            ("conflicting_id", 2, None, 2),
            ("shared_name", None, "a", 3),
        ]
    )


def test_upsert_preview(frame):
    target_df = frame(
        JOB_NAMES_DDL, [(1, "same"), (2, "old"), (3, "kept"), (4, "torn")]
    )
    source_df = frame(
        JOB_NAMES_DDL, [(1, "same"), (2, None), (4, "b"), (4, "a"), (5, "fresh")]
    )
    assert to_multiset(
        source_audits.preview_upsert(source_df, target_df, "job")
    ) == to_multiset(
        [
            (1, "unchanged", "same", "same"),
            (2, "update", "old", None),
            (3, "keep", "kept", None),
            (4, "conflict", "torn", "a"),
            (5, "insert", None, "fresh"),
        ]
    )


def test_exclusion_reasons(stored):
    single_row_reasons = (
        "missing_time",
        "malformed_time",
        "other_year",
        "missing_department",
    )
    assert to_multiset(warehouse_audits.count_exclusion_reasons(stored)) == to_multiset(
        [
            ("counted", 2, 0.25),
            ("unknown_department", 2, 0.25),
            *[(r, 1, 0.125) for r in single_row_reasons],
        ]
    )


def test_orphaned_keys(frame, stored):
    orphans_df = warehouse_audits.find_orphaned_keys(
        stored, frame("id long", [(7,)]), stored.jobs
    )
    assert to_multiset(orphans_df) == to_multiset(
        [("departments", 7.0, 2, 2, 5, True), ("jobs", 1.5, 1, 2, 2, False)]
    )


def test_reconciliation(frame, stored):
    source_rows = [
        ("1", "a", MAY, "1.0", "1"),
        ("2", "b", "", "1", "2"),
        ("9", "z", MAY, "1", "1"),
    ]
    target_df = stored.hires.filter("batch_id = 1 OR id = '1'")
    assert to_multiset(
        warehouse_audits.reconcile(frame(HIRES_DDL, source_rows), target_df)
    ) == to_multiset(
        [
            ("1", 1, 2, "same"),
            ("2", 1, 1, "differs"),
            ("3", 0, 1, "gone_from_source"),
            ("9", 1, 0, "not_loaded"),
        ]
    )


def test_batch_summaries_and_gaps(stored):
    assert to_multiset(warehouse_audits.summarize_batches(stored.hires)) == to_multiset(
        [(1, 3, 1, 3, 1, 1, 0), (2, 3, 1, 4, 0, 0, 1), (5, 2, 20, 21, 0, 1, 0)]
    )
    assert warehouse_audits.find_batch_gaps(stored.hires).collect() == [
        (3, 4, 2, 4, 20)
    ]


def test_report_drift(frame, stored):
    drift_df = warehouse_audits.find_report_drift(
        golden.star(frame, make_hires(1, 2)), stored
    )
    assert to_multiset(drift_df) == to_multiset(
        [("Audit", "Clerk", 1, 2, 1), ("Billing", "Clerk", 1, 0, -1)]
    )


def test_subtotals(frame):
    assert to_multiset(breakdowns.subtotals(golden.star(frame))) == to_multiset(
        [
            *[("detail", *row, sum(row[2:])) for row in golden.EXPECTED_QUARTERLY],
            ("department", "Audit", None, 2, 1, 0, 1, 4),
            ("department", "Billing", None, 0, 0, 2, 1, 3),
            ("department", "Cargo", None, 1, 1, 0, 0, 2),
            ("department", "Design", None, 0, 0, 1, 0, 1),
            ("job", None, "Clerk", 3, 1, 2, 0, 6),
            ("job", None, "Planner", 0, 1, 1, 2, 4),
            ("all", None, None, 3, 2, 3, 2, 10),
        ]
    )


def test_top_jobs_breaks_ties_by_name(frame):
    assert to_multiset(
        breakdowns.top_jobs(golden.star(frame), places=1)
    ) == to_multiset(
        [
            ("Audit", 1, "Clerk", 2, 0.5),
            ("Billing", 1, "Clerk", 2, 2 / 3),
            ("Cargo", 1, "Clerk", 2, 1.0),
            ("Design", 1, "Planner", 1, 1.0),
        ]
    )


def test_jobs_above_department_mean(frame):
    # Audit's mean of 2.5 rounds down to 2, and Billing's mean of 1.5 rounds up to 2.
    hires = make_hires(1, 1, 1, 2, 2) + make_hires(1, 1, 2, job="2")
    above_mean_df = breakdowns.above_mean_jobs(golden.star(frame, hires))
    assert above_mean_df.collect() == [("Audit", "Clerk", 3, 2)]


def test_monthly_trend_fills_missing_months(frame):
    hires = make_hires(1, 1, time="2020-12-31T23:59:59Z") + make_hires(1)
    hires += make_hires(1, time="2021-12-01T00:00:00Z")
    trend_df = breakdowns.monthly_trend(golden.star(frame, hires)).drop("department")
    assert to_multiset(trend_df) == to_multiset(
        [
            (date(2020, 12, 1), 2, 2, None),
            *[(date(2021, month, 1), 0, 0, None) for month in (1, 2, 3, 4)],
            (date(2021, 5, 1), 1, 1, None),
            *[(date(2021, month, 1), 0, 1, None) for month in range(6, 12)],
            (date(2021, 12, 1), 1, 2, 2),
        ]
    )


def test_rolling_windows_start_on_mondays(frame, warehouse):
    sunday = "2021-05-09T23:59:59Z"
    monday = "2021-05-10T00:00:00Z"
    star = golden.star(
        frame, make_hires(1, 99, time=sunday) + make_hires(1, 1, time=monday)
    )
    make_job = partial(
        reports.track_rolling_hires, warehouse, departments=star.departments, weeks=2
    )
    replay_in_micro_batches(star.hires, make_job, deliveries=2)
    assert to_multiset(warehouse.read(reports.ROLLING_HIRES_TABLE)) == to_multiset(
        [
            (1, date(2021, 4, 26), date(2021, 5, 10), 1),
            (1, date(2021, 5, 3), date(2021, 5, 17), 3),
            (1, date(2021, 5, 10), date(2021, 5, 24), 2),
        ]
    )


def test_rejected_rows_are_counted_by_reason(frame, warehouse):
    hires = make_hires("tbd", "7,0", 1) + make_hires(" ", job="?")
    source = golden.star(frame, hires, jobs=[(1, "a"), (1, "a"), (1, "b")])
    load = Load()
    loading.ingest(warehouse, source, load=load)
    assert to_multiset(
        count_rejected_rows(warehouse, (HIRES, DEPARTMENTS, JOBS), load)
    ) == to_multiset(
        [
            (HIRES, "bad_department", 2),
            (HIRES, "bad_department,bad_job", 1),
            (JOBS, "conflicting_id", 3),
        ]
    )
