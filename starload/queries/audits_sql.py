"""DuckDB reference queries for the audits."""

from starload.queries import shared_sql as sql


def _known(key: str, dimension: str) -> str:
    return f"EXISTS (FROM {dimension} known WHERE known.id = {key})"


def _key_problem(dimension: str) -> str:
    return f"""CASE WHEN {sql.is_blank(f"{dimension}_id")} THEN 'missing_{dimension}'
        WHEN {dimension}_key IS NULL THEN 'bad_{dimension}'
        WHEN NOT {_known(f"{dimension}_key", f"{dimension}s")} THEN 'unknown_{dimension}' END"""


def _hire_versions(hires_table: str, parse_key) -> str:
    return f"""
        SELECT id, name, {sql.LOAD_TIME}, {parse_key("department_id")}, {parse_key("job_id")}
        FROM {hires_table} WHERE id <> ''"""


_CHECKED_HIRES = f"""
SELECT {sql.HIRE_COLUMNS},
       concat_ws(',',
           CASE WHEN {sql.SERIAL_ID} IS NULL THEN 'bad_id' END,
           CASE WHEN id <> '' AND id_rows > 1 THEN 'repeated_id' END,
           CASE WHEN {sql.is_blank("name")} THEN 'missing_name' END,
           CASE WHEN {sql.is_blank("datetime")} THEN 'missing_time'
                WHEN hired_at IS NULL THEN 'bad_time' END,
           {_key_problem("department")}, {_key_problem("job")}) AS problems,
       department_key IS NULL OR job_key IS NULL AS rejected
FROM (SELECT *, count(*) OVER (PARTITION BY id) AS id_rows FROM {sql.SOURCE_HIRES})
"""

VALIDATE_SOURCE_HIRES = f"SELECT * FROM ({_CHECKED_HIRES}) WHERE problems <> ''"

PROFILE_SOURCE_COLUMNS = " UNION ALL ".join(f"""(
    WITH top AS (
        SELECT {name} AS text, count(*) AS n FROM hired_employees WHERE {name} <> ''
        GROUP BY ALL ORDER BY n DESC, text LIMIT 1)
    SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
           count(*) FILTER ({name} = '') AS empty_count, count({sql.parse_number(name)}) AS number_count,
           count(DISTINCT {name}) AS distinct_count, max(length({name}))::INT AS max_length,
           (SELECT text FROM top) AS top_value, coalesce((SELECT n FROM top), 0) AS top_count
    FROM hired_employees)""" for name in sql.HIRE_COLUMNS.split(", "))

DIMENSION_KEY_AUDIT = """
WITH dimensions(table_name, id, name) AS (
    SELECT 'departments', * FROM departments UNION ALL SELECT 'jobs', * FROM jobs
    UNION ALL SELECT 'warehouse_departments', * FROM warehouse_departments
    UNION ALL SELECT 'warehouse_jobs', * FROM warehouse_jobs
)
SELECT table_name,
       CASE WHEN id IS NULL THEN 'null_id' WHEN count(DISTINCT [name]) = 1 THEN 'repeated_row'
            ELSE 'conflicting_id' END AS finding,
       id, NULL::VARCHAR AS name, count(*) AS row_count
FROM dimensions GROUP BY table_name, id HAVING id IS NULL OR count(*) > 1
UNION ALL
SELECT table_name, 'shared_name', NULL, name, count(*)
FROM dimensions WHERE name IS NOT NULL GROUP BY table_name, name HAVING count(DISTINCT id) > 1
"""

DIMENSION_CHANGE_PREVIEW = """
WITH incoming AS (SELECT id, list(DISTINCT [job]) AS titles, min(job) AS job FROM jobs GROUP BY id),
stored AS (
    SELECT id, list(DISTINCT [job]) AS titles, min(job) AS job FROM warehouse_jobs GROUP BY id)
SELECT id,
       CASE WHEN incoming.titles IS NULL THEN 'keep' WHEN len(incoming.titles) > 1 THEN 'conflict'
            WHEN stored.titles IS NULL THEN 'insert'
            WHEN stored.titles IS NOT DISTINCT FROM incoming.titles THEN 'unchanged'
            ELSE 'update' END AS action,
       stored.job AS old_job, incoming.job AS new_job
FROM incoming FULL JOIN stored USING (id) WHERE id IS NOT NULL
"""

REPORT_EXCLUSION_REASONS = f"""
SELECT reason, count(*) AS hires, count(*) / sum(count(*)) OVER () AS share
FROM (
    SELECT CASE
        WHEN NOT {_known("department_key", "warehouse_departments")}
            THEN if(department_key = 0, 'missing_department', 'unknown_department')
        WHEN NOT {_known("job_key", "warehouse_jobs")}
            THEN if(job_key = 0, 'missing_job', 'unknown_job')
        WHEN coalesce(datetime, '') IN ('', {sql.SENTINEL_TIMES}) THEN 'missing_time'
        WHEN hired_at IS NULL THEN 'malformed_time'
        WHEN year(hired_at) <> 2021 THEN 'other_year' ELSE 'counted' END AS reason
    FROM {sql.STORED_HIRES})
GROUP BY reason
"""

ORPHAN_KEYS = " UNION ALL ".join(
    f"""
    SELECT '{name}s' AS dimension, *, {_known("key_value", f"{name}s")} AS in_source
    FROM (SELECT {name}_key AS key_value, count(*) AS hires, min(batch_id) AS first_batch_id,
                 max(batch_id) AS last_batch_id
          FROM {sql.STORED_HIRES} GROUP BY ALL)
    WHERE key_value <> 0 AND NOT {_known("key_value", f"warehouse_{name}s")}"""
    for name in ("department", "job")
)

RECONCILE_SOURCE_AND_WAREHOUSE = f"""
WITH incoming AS ({_hire_versions("hired_employees", sql.text_key)}),
stored AS ({_hire_versions("warehouse_hires", sql.stored_key)}),
unmatched AS ((FROM incoming EXCEPT FROM stored) UNION (FROM stored EXCEPT FROM incoming))
SELECT id, coalesce(s.n, 0) AS source_rows, coalesce(w.n, 0) AS warehouse_rows,
       CASE WHEN w.n IS NULL THEN 'not_loaded' WHEN s.n IS NULL THEN 'gone_from_source'
            WHEN id IN (SELECT id FROM unmatched) THEN 'differs' ELSE 'same' END AS status
FROM (SELECT id, count(*) AS n FROM incoming GROUP BY id) s
FULL JOIN (SELECT id, count(*) AS n FROM stored GROUP BY id) w USING (id)
"""

BATCH_AUDIT = f"""
SELECT batch_id, count(*) AS row_count,
       min({sql.SERIAL_ID}) AS min_id, max({sql.SERIAL_ID}) AS max_id,
       count(*) FILTER ({sql.LOAD_TIME} = '1910-01-01T00:00:00Z') AS missing_times,
       count(*) FILTER (0 IN ({sql.stored_key("department_id")}, {sql.stored_key("job_id")}))
           AS missing_keys,
       count(*) FILTER (id <> '' AND batch_id > first_batch) AS reloaded_rows
FROM (SELECT *, min(batch_id) OVER (PARTITION BY id) AS first_batch FROM warehouse_hires)
GROUP BY batch_id
"""

MISSING_BATCHES = f"""
SELECT batch_id + 1 AS first_missing, lead(batch_id) OVER rising - 1 AS last_missing,
       last_missing - batch_id AS batches, max({sql.SERIAL_ID}) AS id_before,
       lead(min({sql.SERIAL_ID})) OVER rising AS id_after
FROM warehouse_hires GROUP BY batch_id WINDOW rising AS (ORDER BY batch_id) QUALIFY batches > 0
"""

REPORT_DRIFT_FROM_SOURCE = f"""
SELECT department, job, count(*) FILTER (in_source) AS source_count,
       count(*) FILTER (NOT in_source) AS warehouse_count,
       warehouse_count - source_count AS difference
FROM (SELECT department, job, true AS in_source FROM {sql.SOURCE_YEAR}
      UNION ALL SELECT department, job, false FROM {sql.STORED_YEAR})
WHERE department IS NOT NULL AND job IS NOT NULL GROUP BY department, job HAVING difference <> 0
"""
