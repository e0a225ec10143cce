from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, get, lit

from starload.llm.curriculum import Curriculum, build_ordered_mix, plan_mix
from starload.llm.queries import source_curriculum, summarize_source_mix
from starload.runtime import override_session_conf
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, split_words
from tests.support import to_multiset, values


def make_fixed_length_documents(counts):
    """Generate the given number of ten-word documents for each source."""
    sources = [source for source, count in counts.items() for _ in range(count)]
    return [
        (doc_id, "word " * 10, None, source) for doc_id, source in enumerate(sources)
    ]


def test_excess_budget_is_redistributed_until_all_targets_are_feasible(spark):
    # Ranked by code point, the sources get weights B=5, a=2, b=1 and null=5. Redistributing the
    # excess from B and null also pushes the target for source a above its capacity.
    rows = make_fixed_length_documents({"B": 2, "a": 15, "b": 78, None: 5})
    targets, sampled_sizes = {}, defaultdict(int)
    for row in plan_mix(make_documents_df(spark, rows), source_curriculum()).collect():
        targets[rows[row.doc_id][3]] = row.target
        sampled_sizes[rows[row.doc_id][3]] += row.taken
        assert row.taken <= 3 * row.size
    assert targets == sampled_sizes == {"B": 60, "a": 450, "b": 340, None: 150}


def test_positions_follow_inverse_cdf_of_each_schedule(spark):
    rows = make_fixed_length_documents(
        {"falling": 100, "late": 100, "rising": 100, "unused": 100}
    )
    schedules = get(lit([[2, 0], [0, 0, 4], [0, 2]]), col("source_rank").cast("int"))
    positions = defaultdict(list)
    for row in plan_mix(
        make_documents_df(spark, rows), Curriculum(schedules, budget=1.5)
    ).collect():
        positions[rows[row.doc_id][3]] += row.positions
    quantiles = (np.arange(200) + 0.5) / 200
    assert sorted(positions["rising"]) == pytest.approx(np.sqrt(quantiles))
    assert sorted(positions["falling"]) == pytest.approx(1 - np.sqrt(1 - quantiles))
    assert sorted(positions["late"]) == pytest.approx((1 + np.sqrt(quantiles)) / 2)
    assert not positions["unused"]


def test_mix_matches_plan_regardless_of_partitioning(spark, as_if_large):
    rows = make_fixed_length_documents({"a": 30, "b": 50, "c": 200})
    plan = plan_mix(make_documents_df(spark, rows, 1), source_curriculum()).collect()
    expected_order = sorted(
        (position, row.doc_id) for row in plan for position in row.positions
    )
    mixed_df = build_ordered_mix(
        make_documents_df(spark, rows[::-1]).repartition(5), source_curriculum()
    )
    assert mixed_df.columns == make_documents_df(spark, []).columns
    assert values(mixed_df, "doc_id") == [doc_id for _, doc_id in expected_order]


def test_handles_edge_case_rows(spark):
    documents_df = make_documents_df(spark, EDGE_CASE_ROWS)
    plan = plan_mix(documents_df, source_curriculum()).collect()
    assert to_multiset(row[:2] for row in plan) == to_multiset(
        (row[0], len(split_words(row[1]))) for row in EDGE_CASE_ROWS
    )
    assert [row.taken for row in plan if row.doc_id in (-5, -6)] == [150] * 4
    assert not any(row.positions for row in plan if row.size == 0)
    expected_ids = [(row.doc_id,) for row in plan for _ in row.positions]
    assert to_multiset(
        build_ordered_mix(documents_df, source_curriculum()).select("doc_id")
    ) == to_multiset(expected_ids)


def test_source_mix_summary_reports_training_order(spark, as_if_large, tmp_path):
    documents_df = make_documents_df(
        spark,
        make_fixed_length_documents({"a": 30, "b": 50, "c": 200}) + EDGE_CASE_ROWS,
    )
    documents_df.write.parquet(f"{tmp_path}/documents.parquet")
    with override_session_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        summary_rows = summarize_source_mix(spark, str(tmp_path)).collect()
    expected_order = values(
        build_ordered_mix(documents_df, source_curriculum()), "doc_id"
    )
    reported_order = sorted(
        (index, row.doc_id) for row in summary_rows for index in row.places
    )
    assert reported_order == list(enumerate(expected_order))
    assert to_multiset(row[:6] for row in summary_rows) == to_multiset(
        plan_mix(documents_df, source_curriculum()).collect()
    )
