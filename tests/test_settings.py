import json
import os
import subprocess
import sys
from datetime import datetime
from pathlib import Path

import pytest

import starload
from starload.cli import main
from starload.operators.schema import SchemaError
from starload.plans.model import ABOVE_MEAN_REPORT, HIRES, JOBS, SOURCE_SCHEMAS
from starload.plans.settings import (
    Settings,
    SettingsError,
    read_sources,
    run_with_settings,
)
from starload.queries import runs_sql
from starload.queries.inputs import read
from starload.runtime import unique_name
from starload.sources.specs import DatabaseSource, FileSource
from starload.warehouse.rejects import get_rejects_table_name
from starload.warehouse.tables import Warehouse
from tests import golden
from tests.support import assert_matches_sql, to_multiset, open_in_duckdb

# For a short-lived JVM, the optimising JIT compiler costs more time than it saves.
FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


def make_settings(source_dir, **overrides):
    sources = {
        table: {"format": "parquet", "path": f"{source_dir}/{table}.parquet"}
        for table in ("hired_employees", "departments", "jobs")
    }
    return {
        "sources": sources,
        "target": {"schema": "hiring"},
        "chunk_size": 1000,
        **overrides,
    }


def make_jobs_source_override(source):
    return {"sources": {**make_settings("in")["sources"], "jobs": source}}


@pytest.mark.parametrize(
    "changes",
    [
        *[{"chunk_size": size} for size in (0, -5, 2.5, "1000", True, None)],
        {"target": {}},
        {"target": {"schema": ""}},
        {"target": "hiring"},
        {"sources": {}},
        {"sources": {"format": "csv"}},
        {"sources": {"format": "jdbc"}},
        {"year": 0},
        {"run_id": "two words"},
        {"chunksize": 5},
        make_jobs_source_override({"format": "parquet"}),
        make_jobs_source_override({"format": "sheet", "path": "x"}),
        make_jobs_source_override({"format": "jdbc", "table": "jobs"}),
    ],
    ids=str,
)
def test_rejects_invalid_settings(changes):
    with pytest.raises(SettingsError):
        Settings.from_json(json.dumps(make_settings("in", **changes)))


def test_single_source_config_expands_to_all_tables():
    def parse_sources(**overrides):
        return Settings.from_json(json.dumps(make_settings("in", **overrides))).sources

    assert parse_sources(sources={"format": "parquet", "path": "in"}) == parse_sources()
    jdbc_sources = parse_sources(
        sources={"format": "jdbc", "url": "jdbc:x", "readers": 2}
    )
    assert jdbc_sources == {
        name: DatabaseSource("jdbc:x", name, readers=2) for name in SOURCE_SCHEMAS
    }


def test_settings_repr_omits_credentials():
    # The URL and password are dummy values.
    source = {
        "format": "jdbc",
        "url": "jdbc:x:hush",
        "table": "t",
        "options": {"password": "hush"},
    }
    settings = Settings.from_json(
        json.dumps(make_settings("in", **make_jobs_source_override(source)))
    )
    assert "hush" not in repr(settings)


def run_from_csv(spark, source_dir):
    schema = unique_name()
    overrides = {
        "sources": {"format": "csv", "path": str(source_dir)},
        "target": {"schema": schema},
    }
    run_with_settings(
        spark, Settings.from_json(json.dumps(make_settings(source_dir, **overrides)))
    )
    return Warehouse(spark, schema)


def test_invalid_csv_records_go_to_rejects_tables_without_failing_run(spark, tmp_path):
    # Synthetic records, some of them intentionally malformed.
    malformed_hires = ["2,cut short", '3,"closed"early,,1,1', '4,"left open,,1,1']
    lines_by_table = {
        "hired_employees": [
            *["id,name,datetime,department_id,job_id", '1,"two\nlines",,1,1'],
            *[*malformed_hires, "5,after,,1,1", '6,"a,b",,1,1'],
        ],
        "departments": ["id,department", "1,Audit"],
        "jobs": ["id,job", "1,Clerk", "tbd,Planner", "2"],
    }
    for table, lines in lines_by_table.items():
        (tmp_path / f"{table}.csv").write_text("\r\n".join(lines))
    warehouse = run_from_csv(spark, tmp_path)
    assert to_multiset(warehouse.read(HIRES).select("NAME")) == to_multiset(
        [("two\nlines",), ("after",), ("a,b",)]
    )
    assert to_multiset(
        warehouse.read(get_rejects_table_name(HIRES)).select("LINE", "REJECT_REASON")
    ) == to_multiset((line, "malformed") for line in malformed_hires)
    assert warehouse.read(JOBS).collect() == [(1, "Clerk")]
    assert to_multiset(
        warehouse.read(get_rejects_table_name(JOBS)).select(
            "ID", "LINE", "REJECT_REASON"
        )
    ) == to_multiset([("tbd", None, "bad_id"), (None, "2", "malformed")])


def test_read_sources_casts_hires_to_strings_and_rejects_schema_mismatch(
    spark, frame, tmp_path
):
    typed_schema = "id int, name string, datetime timestamp_ntz, department_id double, job_id double"
    hires_df = frame(
        typed_schema, [(1, "p", datetime(2021, 3, 14, 2, 30, 0, 5), 7.0, float("nan"))]
    )
    sources = {}
    for name, df in zip(SOURCE_SCHEMAS, golden.star(frame)._replace(hires=hires_df)):
        df.write.parquet(f"{tmp_path}/{name}")
        sources[name] = FileSource("parquet", f"{tmp_path}/{name}")
    expected = [("1", "p", "2021-03-14T02:30:00Z", "7.0", None)]
    assert read_sources(spark, sources).star.hires.collect() == expected
    with pytest.raises(SchemaError, match="DEPARTMENT"):
        read_sources(spark, {**sources, "jobs": sources["departments"]})


def test_cli_reports_invalid_json_settings(tmp_path, capsys):
    (tmp_path / "settings.json").write_text("{")
    with pytest.raises(SystemExit):
        main([str(tmp_path / "settings.json")])
    assert "not valid JSON" in capsys.readouterr().err


def test_rerun_with_same_run_id_is_idempotent_across_processes(
    spark, data_root, tmp_path
):
    target = {"schema": "hiring", "location": str(tmp_path / "tables")}
    settings = make_settings(data_root / "sf0.001", target=target)
    (tmp_path / "settings.json").write_text(json.dumps(settings))
    python_path = str(Path(starload.__file__).parents[1])

    def run_cli():
        result = subprocess.run(
            [sys.executable, "-m", "starload", "settings.json", "--run-id", "monday"],
            cwd=tmp_path,
            env={
                **os.environ,
                "PYTHONPATH": python_path,
                "JAVA_TOOL_OPTIONS": FAST_STARTUP_JVM_OPTIONS,
            },
            capture_output=True,
            text=True,
            timeout=600,
        )
        assert result.returncode == 0, result.stderr[-3000:]
        summary = json.loads(result.stdout.splitlines()[-1])
        row_count = spark.read.parquet(f"{target['location']}/hired_employees").count()
        return summary["first_batch"], summary["batches"], row_count

    first_batch, batch_count, row_count = run_cli()
    assert (first_batch, batch_count) == (1, -(-row_count // 1000))
    assert run_cli() == (first_batch, batch_count, row_count)
    report_df = spark.read.parquet(f"{target['location']}/{ABOVE_MEAN_REPORT.lower()}")
    duckdb_conn = open_in_duckdb(data_root / "sf0.001")
    assert_matches_sql(report_df, duckdb_conn, runs_sql.CONFIGURED_RUN_JOB)
