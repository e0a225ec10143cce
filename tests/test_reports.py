from datetime import date

import pytest

from starload.plans import breakdowns, refresh, reports
from starload.plans.counts import count_with_names
from starload.plans.model import ABOVE_MEAN_REPORT, QUARTERLY_REPORT
from starload.runtime import override_session_conf
from tests import golden
from tests.golden import make_hires
from tests.support import WAREHOUSE_HIRES_DDL, to_multiset


def collect_above_mean_report(star):
    return to_multiset(
        reports.above_mean_report(count_with_names(star, 2021), star.departments)
    )


@pytest.mark.parametrize("zone", ["America/Los_Angeles", "Pacific/Kiritimati"])
def test_reports_are_independent_of_session_time_zone(spark, frame, warehouse, zone):
    star = golden.star(
        frame, golden.HIRES + make_hires(1, 99, time="2021-02-30T00:00:00Z")
    )
    with override_session_conf(spark, {"spark.sql.session.timeZone": zone}):
        assert reports.publish_reports(warehouse, star) == 2
    assert (
        reports.read_quarterly_report(warehouse).collect() == golden.EXPECTED_QUARTERLY
    )
    assert to_multiset(warehouse.read(ABOVE_MEAN_REPORT)) == to_multiset(
        golden.EXPECTED_ABOVE_MEAN
    )


def test_year_without_hires_overwrites_reports_with_empty_tables(frame, warehouse):
    reports.publish_quarterly_report(warehouse, golden.star(frame), 2022)
    assert warehouse.read(QUARTERLY_REPORT).collect() == [
        ("Export", "Clerk", 1, 0, 0, 0)
    ]
    reports.publish_reports(warehouse, golden.star(frame), 1999)
    assert warehouse.read(QUARTERLY_REPORT).isEmpty()
    assert warehouse.read(ABOVE_MEAN_REPORT).isEmpty()


def test_mean_of_three_and_a_half_rounds_to_threshold_of_four(frame):
    assert not collect_above_mean_report(
        golden.star(frame, make_hires(1, 1, 1, 2, 2, 2, 2))
    )


def test_departments_without_hires_do_not_lower_the_mean(frame):
    assert not collect_above_mean_report(golden.star(frame, make_hires(1, 1, 2, 2)))


def test_department_ids_with_same_name_each_get_combined_total(frame):
    departments = [(1, "Twin"), (2, "Twin"), (3, "Other")]
    star = golden.star(frame, make_hires(1, 1, 2, 2, 3), departments)
    assert collect_above_mean_report(star) == to_multiset(
        [(1, "Twin", 4), (2, "Twin", 4)]
    )


def test_job_with_null_name_counts_only_toward_department_totals(frame):
    star = golden.star(
        frame, make_hires(1, 1, 1, job="3") + make_hires(2), jobs=[(1, ""), (3, None)]
    )
    quarterly_df = reports.quarterly_report(count_with_names(star, 2021))
    assert quarterly_df.collect() == [("Billing", "", 0, 1, 0, 0)]
    assert collect_above_mean_report(star) == to_multiset([(1, "Audit", 3)])


def test_duplicate_dimension_keys_fan_out_hire_counts(frame):
    star = golden.star(
        frame, make_hires(1), [(1, "A"), (1, "A"), (1, "B")], [(1, "x")] * 3
    )
    quarterly_df = reports.quarterly_report(count_with_names(star, 2021))
    assert to_multiset(quarterly_df) == to_multiset(
        [("A", "x", 0, 6, 0, 0), ("B", "x", 0, 3, 0, 0)]
    )


def test_unusual_days_includes_leap_day(frame):
    star = golden.star(frame, make_hires(1, time="2020-02-29T00:00:00Z"))
    expected = [("Audit", date(2020, 2, 29), 1, 1 / 366, 365**0.5 / 366)]
    assert to_multiset(breakdowns.unusual_days(star, 2020)) == to_multiset(expected)


def test_refresh_reads_only_new_batches_and_rebuilds_after_a_rollback(frame, warehouse):
    def refresh_and_collect(*batch_ids):
        hires_df = frame(
            WAREHOUSE_HIRES_DDL,
            [("1", "p", "2021-01-01T0:0:0Z", 1, 1, n) for n in batch_ids],
        )
        refresh.refresh_quarterly_report(
            warehouse, golden.star(frame)._replace(hires=hires_df)
        )
        return warehouse.read(QUARTERLY_REPORT).select("Q1", "ADDED").collect()

    assert refresh_and_collect() == []
    assert refresh_and_collect(1, 2) == [(2, 0)]
    assert refresh_and_collect(3, 3, 5) == [(5, 3)]
    assert refresh_and_collect(1, 2, 3, 3, 5) == [(5, 3)]
    assert refresh_and_collect(1) == [(1, 0)]


def test_rebuild_year_leaves_other_partitions_untouched(frame, warehouse):
    def list_other_year_files():
        files = warehouse.read(refresh.YEARLY_REPORTS).inputFiles()
        return {path for path in files if "HIRE_YEAR=2021" not in path}

    refresh.backfill_years(warehouse, golden.star(frame))
    files_before = list_other_year_files()
    refresh.rebuild_year(warehouse, golden.star(frame, hires=[]), 2021)
    assert list_other_year_files() == files_before
    years_df = warehouse.read(refresh.YEARLY_REPORTS).select("HIRE_YEAR")
    assert to_multiset(years_df) == to_multiset([(2020,), (2022,)])
