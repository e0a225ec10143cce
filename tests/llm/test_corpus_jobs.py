"""Test the corpus jobs with production settings on the test dataset and on empty tables."""

import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from starload.llm import queries, queries_sql
from starload.llm.token_files import get_tokenizer_path
from tests.llm.corpora import open_corpus
from tests.support import assert_matches_sql, make_frame

EXACT_MATCH_QUERIES = {
    queries.summarize_span_removal: queries_sql.REPEATED_SPAN_REMOVAL,
    queries.find_jaccard_components: queries_sql.JACCARD_COMPONENTS,
    queries.find_embedding_components: queries_sql.EMBEDDING_COMPONENTS,
    queries.classify_page_urls: queries_sql.URL_RULE_MATCHES,
}
OTHER_JOBS = (
    queries.score_document_toxicity,
    queries.score_with_language_model,
    queries.flag_benchmark_leaks,
    queries.build_token_file_index,
    queries.summarize_source_mix,
    queries.identify_document_languages,
)


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def tables(folder):
    return open_corpus(folder)


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for table, schema in queries.TABLES.items():
        make_frame(spark, schema, []).write.parquet(f"{data_dir}/{table}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("job", EXACT_MATCH_QUERIES)
def test_job_matches_reference_sql(spark, folder, tables, job):
    reference_sql = EXACT_MATCH_QUERIES[job]
    assert_matches_sql(
        job(spark, folder).select(tables.sql(reference_sql).columns),
        tables,
        reference_sql,
    )


@pytest.mark.parametrize("job", [*EXACT_MATCH_QUERIES, *OTHER_JOBS])
def test_empty_input_returns_no_rows(spark, empty_folder, job):
    assert job(spark, empty_folder).collect() == []


def test_toxicity_f1_on_held_out_set(spark, folder, tables):
    labels = dict(tables.sql("SELECT doc_id, toxic FROM labels").fetchall())
    held_out = (
        queries.score_document_toxicity(spark, folder).filter("held_out").collect()
    )
    pairs = [
        (labels[row.doc_id], row.predicted) for row in held_out if row.doc_id in labels
    ]
    assert 2 * pairs.count((1, 1)) / sum(map(sum, pairs)) > 0.7


def test_language_id_accuracy_on_held_out_set(spark, folder, tables):
    languages = dict(tables.sql("SELECT doc_id, lang FROM documents").fetchall())
    held_out = (
        queries.identify_document_languages(spark, folder).filter("held_out").collect()
    )
    assert np.mean([row.lang_pred == languages[row.doc_id] for row in held_out]) > 0.98
    assert np.mean([row.rejected for row in held_out]) < 0.02


def test_baseline_matches_sql_and_model_outperforms_it_on_held_out_set(
    spark, folder, tables
):
    scored = sorted(queries.score_with_language_model(spark, folder).collect())
    expected = sorted(tables.sql(queries_sql.UNIGRAM_SCORES).fetchall())
    assert [row[:6] for row in scored] == [
        pytest.approx(row, rel=1e-9) for row in expected
    ]
    held_out = [row for row in scored if row.held_out]
    assert sum(row.score for row in held_out) > 0.98 * sum(
        row.base_score for row in held_out
    )


def test_source_totals_are_within_half_a_document_of_target(spark, folder, tables):
    plan_df = queries.summarize_source_mix(spark, folder)
    assert_matches_sql(
        plan_df.select(plan_df.columns[:3]), tables, queries_sql.SOURCE_SIZES
    )
    sources = dict(tables.sql("SELECT doc_id, source FROM documents").fetchall())
    rows = plan_df.collect()
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[sources[row.doc_id]].append(row)
    for source_rows in rows_by_source.values():
        sampled_size = sum(row.taken for row in source_rows)
        max_doc_size = max(row.size for row in source_rows)
        assert abs(sampled_size - source_rows[0].target) <= max_doc_size / 2
    targets = [source_rows[0].target for source_rows in rows_by_source.values()]
    assert sum(targets) == pytest.approx(sum(row.size for row in rows))


def test_token_checksums_match_tokenizer(spark, folder, tables):
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(queries.TOKENIZER)))
    expected, offset = [], 0
    for doc_id, text in tables.sql(
        "SELECT doc_id, text FROM documents ORDER BY 1"
    ).fetchall():
        token_ids = [
            *tokenizer.encode(text, add_special_tokens=False).ids,
            queries.END_ID,
        ]
        expected.append(
            (doc_id, offset, len(token_ids), zlib.crc32(np.array(token_ids, "<u4")))
        )
        offset += len(token_ids)
    assert sorted(queries.build_token_file_index(spark, folder).collect()) == expected
