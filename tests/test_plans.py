"""Check that physical plans scale to large tables."""

import re

import pytest

from starload.plans.counts import count_with_names
from starload.plans.maintenance import HIRES_BY_YEAR, store_by_year
from starload.plans.reports import quarterly_report
from starload.queries import audits, insights, reports, tables, upkeep
from starload.queries.inputs import read_source_star, read_stored_star
from starload.runtime import override_session_conf
from tests.support import get_executed_plan

SINGLE_SCAN_QUERIES = [
    reports.department_totals_and_threshold,
    reports.top_jobs_per_department,
    reports.unusual_hiring_days,
    insights.approx_distinct_hires,
    insights.forecast_department_hires,
    audits.orphan_keys,
    audits.profile_source_columns,
]
OTHER_QUERIES = [
    audits.batch_audit,
    audits.missing_batches,
    audits.reconcile_source_and_warehouse,
    audits.report_exclusion_reasons,
    insights.audit_sample_per_department,
    insights.impute_missing_department,
    reports.above_mean_departments_all_years,
    reports.above_mean_jobs_per_department,
    reports.monthly_hiring_trend,
    reports.quarterly_hires_counted_once,
    tables.chunk_rows,
    upkeep.hires_with_title_at_hire,
]


@pytest.fixture(autouse=True)
def whole_plan_text(spark):
    with override_session_conf(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield


@pytest.mark.parametrize("query", SINGLE_SCAN_QUERIES + OTHER_QUERIES)
def test_plan_has_no_python_udf_cross_join_or_unpartitioned_window(
    spark, snapshot, query
):
    plan = get_executed_plan(query(spark, snapshot))
    assert not re.search(r"Python|InPandas|Cartesian|NestedLoop", plan)
    assert not re.search(r"Window .*\n(.*Sort .*\n)?.*Exchange SinglePartition", plan)


def find_executed_scans(node):
    """Return the file scans executed under a plan node, including subqueries, keyed by node ID."""
    node_type = node.getClass().getSimpleName()
    if node_type == "AdaptiveSparkPlanExec":
        return find_executed_scans(node.executedPlan())
    if node_type.endswith("QueryStageExec"):
        return find_executed_scans(node.plan())
    if node_type == "FileSourceScanExec":
        return {node.id(): node.toString()}
    children = node.children().concat(node.subqueries())
    child_scans = [
        find_executed_scans(children.apply(n)) for n in range(children.size())
    ]
    return {
        node_id: description
        for scans in child_scans
        for node_id, description in scans.items()
    }


@pytest.mark.parametrize("query", SINGLE_SCAN_QUERIES)
def test_hires_are_scanned_once_when_counts_are_reused(spark, snapshot, query):
    df = query(spark, snapshot)
    df.collect()
    scans = find_executed_scans(df._jdf.queryExecution().executedPlan()).values()
    assert sum("department_id" in scan for scan in scans) == 1


def test_quarterly_report_pushes_down_year_filter_prunes_columns_and_parses_once(
    spark, snapshot
):
    plan = get_executed_plan(
        quarterly_report(count_with_names(read_source_star(spark, snapshot), 2021))
    )
    assert "StringStartsWith(datetime,2021-)" in plan
    assert (
        "ReadSchema: struct<datetime:string,department_id:string,job_id:string>" in plan
    )
    assert plan.count("RLIKE") == 3


def test_large_dimensions_are_not_broadcast(spark, snapshot, as_if_large):
    assert "Broadcast" not in get_executed_plan(
        reports.hiring_subtotals(spark, snapshot)
    )


@pytest.mark.parametrize(
    "query", [reports.top_jobs_per_department, insights.audit_sample_per_department]
)
def test_rank_limits_apply_before_the_shuffle(spark, snapshot, query):
    assert re.search(
        r"WindowGroupLimit .* Partial", get_executed_plan(query(spark, snapshot))
    )


def test_year_filter_prunes_hires_to_one_partition(spark, snapshot, warehouse):
    store_by_year(warehouse, read_stored_star(spark, snapshot).hires)
    plan = get_executed_plan(warehouse.read(HIRES_BY_YEAR).where("HIRE_YEAR = 2021"))
    assert re.search(r"\(1 paths\)\[\S*HIRE_YEAR=2021\]", plan)
