"""DuckDB reference SQL for the table maintenance jobs."""

from starload.queries import shared_sql as sql

_ACTIVE_TEXT = "CASE WHEN active THEN 'True' WHEN NOT active THEN 'False' END"
_PROFILE_COLUMNS = """employee_id AS EMPLOYEE_ID, grade AS GRADE, score AS SCORE, remark AS REMARK,
    active AS ACTIVE, seen_at AS SEEN_AT, start_date AS START_DATE, salary AS SALARY,
    tags AS TAGS, desk AS DESK"""
_UPDATED_COLUMNS = ["grade", "active", "salary"]
_CONVERTED_UPDATES = f"""(
    SELECT employee_id, new_grade AS grade, new_active AS active, new_salary AS salary
    FROM (
        SELECT *,
               CASE WHEN regexp_full_match(grade, ' *[+-]?[0-9]+ *')
                    THEN TRY_CAST(grade AS INT) END AS new_grade,
               CASE lower(trim(active, ' ')) WHEN 'true' THEN true WHEN 'false' THEN false
                    END AS new_active,
               CASE WHEN {sql.parse_number("salary")} IS NOT NULL
                    THEN TRY_CAST(round(TRY_CAST(salary AS DECIMAL(38, 25)), 2) AS DECIMAL(10, 2))
                    END AS new_salary
        FROM profile_updates)
    WHERE ({sql.is_blank("grade")} OR new_grade IS NOT NULL)
      AND ({sql.is_blank("active")} OR new_active IS NOT NULL)
      AND ({sql.is_blank("salary")} OR new_salary IS NOT NULL))"""

ENSURE_TABLE_TYPES = """
SELECT employee_id AS EMPLOYEE_ID, grade::BIGINT AS GRADE, score::DOUBLE AS SCORE, remark AS REMARK,
       active AS ACTIVE, seen_at AS SEEN_AT, start_date::VARCHAR AS START_DATE,
       salary::VARCHAR AS SALARY, to_json(tags)::VARCHAR AS TAGS,
       CASE WHEN desk IS NOT NULL THEN json_merge_patch('{}', to_json(desk))::VARCHAR END AS DESK
FROM employee_profiles
"""

APPEND_SINGLE_BATCH = """
SELECT id AS ID, job AS JOB, 1::BIGINT AS BATCH_ID FROM warehouse_jobs
UNION ALL SELECT id, job, 2 FROM jobs
"""

CONFORM_TO_TARGET = f"""
SELECT {_PROFILE_COLUMNS}
FROM (FROM employee_profiles WHERE false UNION ALL BY NAME FROM {_CONVERTED_UPDATES})
"""

UPSERT_DIMENSIONS = f"""
SELECT 'departments' AS DIMENSION, id AS ID, department AS NAME
FROM {sql.upsert("warehouse_departments", "departments", ["department"])}
UNION ALL SELECT 'jobs', id, job FROM {sql.upsert("warehouse_jobs", "jobs", ["job"])}
"""

UPSERT_PARTIAL_COLUMNS = f"""
SELECT {_PROFILE_COLUMNS}
FROM {sql.upsert("employee_profiles", _CONVERTED_UPDATES, _UPDATED_COLUMNS, "employee_id")}
"""

DROP_AND_REPLACE_TABLE = """
SELECT id AS ID, name AS NAME, datetime AS DATETIME, department_id AS DEPARTMENT_ID,
       job_id AS JOB_ID
FROM hired_employees
"""

LAST_BATCH_ID = f"""
SELECT 'filled' AS target, {sql.LAST_BATCH} AS last_batch_id
UNION ALL SELECT 'empty', 1 UNION ALL SELECT 'missing', 0
"""

CHUNK_ROWS = """
SELECT employee_id, start_date,
       row_number() OVER (ORDER BY start_date NULLS LAST, employee_id) - 1 AS row_position,
       row_position // 500 AS chunk
FROM employee_profiles
"""

COERCE_FOR_SINK = f"""
SELECT * REPLACE (grade::BIGINT AS grade, score::DOUBLE AS score, {_ACTIVE_TEXT} AS active,
                  strftime(seen_at, '%Y-%m-%d %H:%M:%S.%f') AS seen_at)
FROM employee_profiles
"""

FILL_BLANK = f"""
SELECT employee_id::VARCHAR AS employee_id, coalesce(grade::VARCHAR, '') AS grade,
       CASE WHEN NOT isnan(score) THEN score::VARCHAR ELSE '' END AS score,
       coalesce(remark, '') AS remark, coalesce({_ACTIVE_TEXT}, '') AS active,
       coalesce(start_date::VARCHAR, '') AS start_date, coalesce(salary::VARCHAR, '') AS salary
FROM employee_profiles
"""
