import pytest

import corpus_pipeline
from starload.llm import queries
from starload.llm.curriculum import plan_mix
from starload.llm.token_files import read_token_files
from starload.runtime import override_session_conf
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    replace_words,
    generate_text,
)
from tests.support import make_frame, values

BENCHMARK_ITEM = generate_text("benchmark item", 30)
CLEAN_ROWS = [(n, generate_text(n, 200), "xx", "abc"[n % 3]) for n in range(60)]
NO_LANGUAGE = 100
NEAR_COPY = 101
LEAK = 102
LOOSE_COPY = 103
DIRTY_ROWS = [
    (NO_LANGUAGE, "αβγ δεζ " * 100, None, "a"),
    (NEAR_COPY, replace_words(CLEAN_ROWS[7][1], 50), "xx", "a"),
    (LEAK, f"{generate_text('leak', 200)} {BENCHMARK_ITEM}", "xx", "a"),
    # Four edits give a 5-gram Jaccard similarity of 176/216, just above 0.8.
    (LOOSE_COPY, replace_words(CLEAN_ROWS[8][1], 20, 60, 100, 140), "xx", "a"),
]


def write_corpus(spark, data_dir, rows):
    make_documents_df(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = make_frame(spark, queries.TABLES["benchmark"], [(1, BENCHMARK_ITEM)])
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Return the pipeline input and each stage's output, read back from many small files."""
    data_dir = write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        CLEAN_ROWS + DIRTY_ROWS + EDGE_CASE_ROWS,
    )
    stage_dfs = [queries.read(spark, data_dir, "documents")]
    with override_session_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        for name, apply_stage in corpus_pipeline.STAGES:
            apply_stage(spark, stage_dfs[-1], data_dir).write.parquet(
                f"{data_dir}/{name}"
            )
            stage_dfs.append(spark.read.parquet(f"{data_dir}/{name}"))
    return stage_dfs


@pytest.mark.parametrize(
    "number, planted", [(0, NO_LANGUAGE), (1, NEAR_COPY), (1, LOOSE_COPY), (2, LEAK)]
)
def test_each_filter_drops_its_target_and_keeps_clean_documents(
    results, number, planted
):
    input_ids, output_ids = (
        set(values(df, "doc_id")) for df in results[number : number + 2]
    )
    assert planted in input_ids - output_ids and set(range(60)) <= output_ids


def test_all_stages_except_last_preserve_schema(results):
    assert [df.dtypes for df in results[1:-1]] == [results[0].dtypes] * 4


def test_tokens_are_written_in_curriculum_order(results):
    plan = plan_mix(results[3], queries.source_curriculum()).collect()
    doc_positions = [
        (position, row.doc_id) for row in plan for position in row.positions
    ]
    expected_ids = [
        doc_id for _, doc_id in sorted(doc_positions, key=lambda pair: pair[0])
    ]
    assert values(results[-1].orderBy("start"), "doc_id") == expected_ids
    assert len(expected_ids) > len(set(expected_ids))


@pytest.mark.parametrize("rows", [CLEAN_ROWS + DIRTY_ROWS, []], ids=["filled", "empty"])
def test_run_writes_token_files_to_configured_path(spark, tmp_path, rows):
    with override_session_conf(
        spark, {corpus_pipeline.OUTPUT_SETTING: f"{tmp_path}/tokens"}
    ):
        result_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, rows))
    ids = sorted(values(result_df, "doc_id"))
    assert ids == sorted(
        values(read_token_files(spark, f"{tmp_path}/tokens"), "doc_id")
    )
    assert set(ids) <= set(range(60)) and len(ids) == pytest.approx(
        60 * bool(rows), abs=2
    )
