"""DuckDB reference SQL for the final output of the streaming jobs."""

from starload.queries import shared_sql as sql

_LATEST_TITLES = """(
    SELECT id, job FROM job_changes WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1)"""

# Batch IDs are omitted because they depend on micro-batch boundaries.
STREAM_INGESTED_VALUES = f"SELECT * FROM {sql.clean_for_load(sql.ACCEPTED_HIRES)}"

STREAM_CSV_FILES = f"""
SELECT file_name, count(*) AS line_count, count(*) FILTER (class = 1) AS skipped,
       count(*) FILTER (class = 2) AS malformed, count(*) FILTER (class = 3) AS bad_key,
       count(*) FILTER (class = 4) AS accepted
FROM (
    SELECT file_name,
           CASE WHEN is_skipped THEN 1 WHEN NOT is_whole THEN 2
                WHEN {sql.text_key("department_id")} IS NULL OR {sql.text_key("job_id")} IS NULL
                THEN 3 ELSE 4 END AS class
    FROM {sql.CSV_LINES})
GROUP BY file_name
"""

STREAM_UPSERT_JOBS = f"""
SELECT id AS ID, job AS JOB FROM {sql.upsert("warehouse_jobs", _LATEST_TITLES, ["job"])}
"""

STREAM_DROP_REPEATED_HIRES = "SELECT DISTINCT * FROM hired_employees"

STREAM_QUARTERLY_HIRES = sql.quarterly_report(sql.SOURCE_YEAR)

STREAM_ABOVE_MEAN_DEPARTMENTS = sql.above_mean_report(sql.SOURCE_YEAR, "departments")

STREAM_ROLLING_HIRES = f"""
SELECT department_key::BIGINT AS department_id, window_start, window_start + 28 AS window_end,
       count(*) AS hires
FROM (
    SELECT department_key, hired_at::DATE - unnest(range(28))::INT AS window_start
    FROM {sql.SOURCE_HIRES}
    WHERE department_id <> '' AND department_key IN (SELECT id FROM departments))
WHERE isodow(window_start) = 1 GROUP BY department_key, window_start
"""

STREAM_CLOSE_QUARTERS = f"""
SELECT year(hired_at)::INT AS HIRE_YEAR, quarter(hired_at)::INT AS HIRE_QUARTER,
       department AS DEPARTMENT, job AS JOB, count(*) AS TOTAL_HIRED
FROM (
    SELECT *, date_trunc('quarter', hired_at) + INTERVAL 3 MONTH + INTERVAL 30 DAY AS closes_at
    FROM {sql.join_dimensions(sql.with_keys("hire_arrivals", sql.text_key), "departments", "jobs", year=None)})
WHERE arrived_at < closes_at AND closes_at <= (SELECT max(arrived_at) FROM hire_arrivals)
    AND department IS NOT NULL AND job IS NOT NULL
GROUP BY ALL
"""
