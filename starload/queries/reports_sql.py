"""DuckDB reference SQL for the report queries."""

from starload.queries import shared_sql as sql

_NAMES_NOT_NULL = "department IS NOT NULL AND job IS NOT NULL"
_JOB_TOTALS = f"""(
    SELECT department, job, count(*) AS total_hired
    FROM {sql.SOURCE_YEAR} WHERE {_NAMES_NOT_NULL} GROUP BY ALL)"""

QUARTERLY_HIRES = sql.quarterly_report(sql.STORED_YEAR)

ABOVE_MEAN_DEPARTMENTS = sql.above_mean_report(sql.STORED_YEAR, "warehouse_departments")

DEPARTMENT_TOTALS_AND_THRESHOLD = f"""
SELECT id, department, total_hired, mean_hired, threshold, total_hired > threshold AS above
FROM {sql.department_totals(sql.STORED_YEAR, "warehouse_departments")}
"""

CLEAN_REPORT_INPUT = f"""
SELECT id AS ID, name AS NAME, coalesce(datetime, '1920-01-01T00:00:00Z') AS DATETIME,
       TRY_CAST(department_key AS BIGINT) AS DEPARTMENT_ID, job_key AS JOB_ID, batch_id AS BATCH_ID
FROM {sql.STORED_HIRES}
"""

PARSE_HIRE_TIMES = f"""
SELECT id, datetime,
       CASE WHEN {sql.is_blank("datetime")} THEN 'missing'
            WHEN hired_at IS NULL THEN 'malformed' ELSE 'valid' END AS status,
       hired_at, year(hired_at)::INT AS hire_year, quarter(hired_at)::INT AS hire_quarter,
       if(hire_quarter = 1, 1, 0)::BIGINT AS q1, if(hire_quarter = 2, 1, 0)::BIGINT AS q2,
       if(hire_quarter = 3, 1, 0)::BIGINT AS q3, if(hire_quarter = 4, 1, 0)::BIGINT AS q4,
       q1 + q2 + q3 + q4 AS total_hired
FROM {sql.SOURCE_HIRES}
"""

HIRE_DETAILS_JOIN = f"""
SELECT job AS JOB, department AS DEPARTMENT, name AS NAME,
       coalesce(datetime, '1920-01-01T00:00:00Z') AS DATETIME
FROM {sql.STORED_HIRES}
JOIN warehouse_departments d ON d.id = department_key JOIN warehouse_jobs j ON j.id = job_key
"""

SORTED_YEAR_ROSTER = f"""
SELECT row_number() OVER (ORDER BY department, job, hired_at, name) AS row_position,
       department, job, hired_at, name
FROM {sql.STORED_YEAR}
"""

QUARTERLY_HIRES_COUNTED_ONCE = f"""
SELECT department AS DEPARTMENT, job AS JOB, {sql.QUARTER_COUNTS.replace("*", "DISTINCT id")},
       count(DISTINCT id) AS TOTAL_HIRED
FROM {sql.STORED_YEAR} WHERE id <> '' AND {_NAMES_NOT_NULL} GROUP BY ALL
"""

INCREMENTAL_REPORT_REFRESH = f"""
SELECT department AS DEPARTMENT, job AS JOB, {sql.QUARTER_COUNTS},
       count(*) FILTER (batch_id > {sql.MIDDLE_BATCH}) AS ADDED
FROM {sql.STORED_YEAR} WHERE {_NAMES_NOT_NULL} GROUP BY department, job
"""

QUARTERLY_HIRES_ALL_YEARS = f"""
SELECT year(hired_at)::INT AS HIRE_YEAR, department AS DEPARTMENT, job AS JOB, {sql.QUARTER_COUNTS}
FROM {sql.SOURCE_ALL_YEARS} WHERE {_NAMES_NOT_NULL} GROUP BY ALL
"""

ABOVE_MEAN_DEPARTMENTS_ALL_YEARS = f"""
SELECT hire_year::INT AS HIRE_YEAR, id AS ID, department AS DEPARTMENT,
       total_hired AS TOTAL_HIRED, threshold AS THRESHOLD
FROM {sql.department_totals(sql.SOURCE_ALL_YEARS, "departments")} WHERE total_hired > threshold
"""

ABOVE_MEAN_JOBS_PER_DEPARTMENT = f"""
SELECT department, job, total_hired, round_even(mean, 0)::BIGINT AS threshold
FROM (SELECT *, avg(total_hired) OVER (PARTITION BY department) AS mean FROM {_JOB_TOTALS})
WHERE total_hired > threshold
"""

HIRING_SUBTOTALS = f"""
SELECT CASE WHEN department IS NULL AND job IS NULL THEN 'all' WHEN department IS NULL THEN 'job'
            WHEN job IS NULL THEN 'department' ELSE 'detail' END AS level,
       department, job, {sql.QUARTER_COUNTS.replace("AS Q", "AS q")}, count(*) AS total_hired
FROM {sql.SOURCE_YEAR} WHERE {_NAMES_NOT_NULL}
GROUP BY CUBE (department, job) HAVING count(*) > 0
"""

TOP_JOBS_PER_DEPARTMENT = f"""
SELECT department,
       (row_number() OVER (PARTITION BY department ORDER BY total_hired DESC, job))::INT AS place,
       job, total_hired, total_hired / sum(total_hired) OVER (PARTITION BY department) AS share
FROM {_JOB_TOTALS} QUALIFY place <= 5
"""

MONTHLY_HIRING_TREND = f"""
WITH counts AS (
    SELECT department, date_trunc('month', hired_at)::DATE AS month_start, count(*) AS hires
    FROM {sql.SOURCE_ALL_YEARS} WHERE department IS NOT NULL GROUP BY ALL
), grid AS (
    SELECT department, unnest((
        SELECT generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH) FROM counts
    ))::DATE AS month_start
    FROM (SELECT DISTINCT department FROM counts)
), filled AS (
    SELECT department, month_start, coalesce(hires, 0) AS hires
    FROM grid LEFT JOIN counts USING (department, month_start)
)
SELECT a.*,
       (sum(a.hires) OVER (
           PARTITION BY a.department, year(a.month_start) ORDER BY a.month_start
       ))::BIGINT AS year_to_date,
       b.hires AS year_before
FROM filled a LEFT JOIN filled b
    ON a.department = b.department AND a.month_start = b.month_start + INTERVAL 1 YEAR
"""

UNUSUAL_HIRING_DAYS = f"""
WITH counts AS (
    SELECT department, hired_at::DATE AS hire_date, count(*) AS hires
    FROM {sql.SOURCE_YEAR} WHERE department IS NOT NULL GROUP BY ALL
), grid AS (
    SELECT department, DATE '2021-01-01' + unnest(range(365))::INT AS hire_date
    FROM (SELECT DISTINCT department FROM counts)
), filled AS (
    SELECT department, hire_date, coalesce(hires, 0) AS hires
    FROM grid LEFT JOIN counts USING (department, hire_date)
)
SELECT *, avg(hires) OVER own AS daily_mean, stddev_pop(hires) OVER own AS daily_stddev
FROM filled WINDOW own AS (PARTITION BY department)
QUALIFY hires > daily_mean + 3 * daily_stddev
"""
