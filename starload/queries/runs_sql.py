"""DuckDB reference SQL for the end-to-end pipeline runs."""

from starload.queries import shared_sql as sql

_LOADED = sql.clean_for_load(sql.ACCEPTED_HIRES)
_APPENDED = sql.clean_for_load(sql.with_batch_id(sql.ACCEPTED_HIRES, sql.LAST_BATCH))
_MERGED_DEPARTMENTS = sql.upsert("warehouse_departments", "departments", ["department"])
_AFTER_RUN = sql.join_dimensions(
    sql.with_keys(f"(FROM warehouse_hires UNION ALL BY NAME FROM {_LOADED})"),
    _MERGED_DEPARTMENTS,
    sql.upsert("warehouse_jobs", "jobs", ["job"]),
)


def _in_new_warehouse(hires: str) -> str:
    return sql.join_dimensions(
        sql.with_keys(hires),
        sql.drop_conflicts("departments"),
        sql.drop_conflicts("jobs"),
    )


SEED_SOURCE_FROM_CSV = f"SELECT * FROM {sql.CSV_HIRES}"

LOAD_AND_REPORT_JOB = sql.quarterly_report(_AFTER_RUN)

CONFIGURED_RUN_JOB = sql.above_mean_report(
    _in_new_warehouse(_LOADED), sql.drop_conflicts("departments")
)

INGEST_JOB = f"SELECT {sql.STORED_COLUMNS} FROM (FROM warehouse_hires UNION ALL FROM {_APPENDED})"

REJECTED_ROWS_BY_REASON = f"""
SELECT table_name, reason, count(*) AS row_count
FROM (
    SELECT 'HIRED_EMPLOYEES' AS table_name,
           concat_ws(',', if({sql.text_key("department_id")} IS NULL, 'bad_department', NULL),
                          if({sql.text_key("job_id")} IS NULL, 'bad_job', NULL)) AS reason
    FROM hired_employees WHERE reason <> ''
    UNION ALL SELECT 'DEPARTMENTS', 'conflicting_id'
    FROM departments ANTI JOIN {sql.drop_conflicts("departments")} USING (id) WHERE id IS NOT NULL
    UNION ALL SELECT 'JOBS', 'conflicting_id'
    FROM jobs ANTI JOIN {sql.drop_conflicts("jobs")} USING (id) WHERE id IS NOT NULL)
GROUP BY ALL
"""

FIRST_LOAD_JOB = " UNION ALL ".join(
    f"""
    SELECT '{target}' AS target, batch_id, count(*) AS row_count,
           min({sql.SERIAL_ID}) AS min_id, max({sql.SERIAL_ID}) AS max_id
    FROM {sql.with_batch_id(sql.ACCEPTED_HIRES, last_batch_id)} GROUP BY ALL"""
    for target, last_batch_id in (("missing", "0"), ("empty", "1"))
)

REPEATED_RUN_JOB = sql.quarterly_report(
    _in_new_warehouse(f"(FROM {_LOADED} UNION ALL FROM {_LOADED})")
)

RESUME_STOPPED_LOAD = f"SELECT {sql.STORED_COLUMNS} FROM {_APPENDED}"

RESTART_STOPPED_RUN = sql.above_mean_report(_AFTER_RUN, _MERGED_DEPARTMENTS)
