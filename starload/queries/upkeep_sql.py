"""DuckDB reference SQL for idempotent loads, fact table maintenance and job title history."""

from starload.queries import shared_sql as sql

_NEW_HIRES = f"""(
    FROM {sql.clean_for_load(sql.ACCEPTED_HIRES)}
    EXCEPT
    SELECT id, name, datetime, nullif(department_id, 'NaN'), nullif(job_id, 'NaN')
    FROM warehouse_hires)"""
_HIRES_WITH_ID = f"(FROM {sql.clean_for_load(sql.ACCEPTED_HIRES)} WHERE id <> '')"

INCREMENTAL_LOAD = (
    f"SELECT {sql.STORED_COLUMNS} FROM {sql.with_batch_id(_NEW_HIRES, sql.LAST_BATCH)}"
)

UPSERT_HIRES_BY_ID = f"""
SELECT {sql.STORED_COLUMNS}
FROM (
    SELECT * REPLACE (coalesce(batch_id, {sql.LAST_BATCH} + 1) AS batch_id)
    FROM {sql.upsert("warehouse_hires", _HIRES_WITH_ID, sql.HIRE_COLUMNS.split(", "))})
"""

DEDUPLICATE_RELOADED_HIRES = f"""
SELECT {sql.STORED_COLUMNS} FROM warehouse_hires
QUALIFY {sql.is_blank("id")} OR 1 = row_number() OVER (
    PARTITION BY id
    ORDER BY batch_id DESC, datetime DESC NULLS LAST, name DESC NULLS LAST,
             department_id DESC NULLS LAST, job_id DESC NULLS LAST)
"""

ROLLBACK_TO_BATCH = f"""
SELECT {sql.STORED_COLUMNS} FROM warehouse_hires WHERE batch_id <= {sql.MIDDLE_BATCH}
"""

COMPACT_HIRES_TABLE = f"SELECT {sql.STORED_COLUMNS} FROM warehouse_hires"

YEAR_PARTITIONED_HIRES = f"""
SELECT {sql.STORED_COLUMNS},
       CASE WHEN datetime NOT IN ({sql.SENTINEL_TIMES}) THEN {sql.HIRED_AT} END AS HIRED_AT,
       year(HIRED_AT)::INT AS HIRE_YEAR
FROM warehouse_hires
"""

JOB_TITLE_HISTORY = """
WITH settled AS (
    FROM job_changes WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, changed_at ORDER BY change_id DESC) = 1
), opening AS (
    FROM settled WINDOW own AS (PARTITION BY id ORDER BY changed_at)
    QUALIFY row_number() OVER own = 1 OR lag(job) OVER own IS DISTINCT FROM job
)
SELECT id, row_number() OVER own AS version, job, changed_at AS valid_from,
       lead(changed_at) OVER own AS valid_to
FROM opening WINDOW own AS (PARTITION BY id ORDER BY changed_at)
"""

HIRES_WITH_TITLE_AT_HIRE = f"""
SELECT h.id, datetime, job_id, change_id, job AS job_at_hire
FROM (SELECT *, row_number() OVER () AS hire FROM {sql.SOURCE_HIRES}) h
LEFT JOIN job_changes c ON c.id = {sql.parse_number("job_id")} AND changed_at <= hired_at
QUALIFY row_number() OVER (PARTITION BY hire ORDER BY changed_at DESC, change_id DESC) = 1
"""
