"""DuckDB reference queries for record linkage, and exact baselines for the estimates and models."""

from starload.queries import shared_sql as sql


def _normalize_text(text: str) -> str:
    return f"lower(trim(regexp_replace({text}, ' +', ' ', 'g'), ' '))"


LINK_DUPLICATE_HIRES = f"""
WITH RECURSIVE entries AS (
    SELECT DISTINCT id, {_normalize_text("name")} AS person, {sql.HIRED_AT} AS hired_at
    FROM hired_employees WHERE id <> ''
), links AS (
    SELECT a.id, b.id AS other FROM entries a JOIN entries b USING (person, hired_at)
    WHERE person <> '' AND a.id <> b.id
), reach(id, other) AS (
    SELECT id, id FROM entries
    UNION SELECT reach.id, links.other FROM reach JOIN links ON links.id = reach.other
)
SELECT id, min(other) AS group_id, count(DISTINCT other) AS group_size FROM reach GROUP BY id
"""

# Two normalized titles are within edit distance 1 if their prefixes and suffixes match around a
# gap of at most one code point.
GROUP_JOB_TITLE_VARIANTS = f"""
WITH RECURSIVE titles AS (
    SELECT job, {_normalize_text("job")} AS form, count(*) AS n FROM jobs WHERE form <> '' GROUP BY job
), places AS (
    SELECT form, unnest(range(length(form) + 1)) AS place FROM (SELECT DISTINCT form FROM titles)
), gaps AS (
    SELECT form, left(form, place) AS head,
           unnest([substr(form, place + 1), substr(form, place + 2)]) AS tail
    FROM places
), links AS (
    SELECT DISTINCT a.form, b.form AS other FROM gaps a JOIN gaps b USING (head, tail)
), reach(form, other) AS (
    FROM links
    UNION SELECT reach.form, links.other FROM reach JOIN links ON links.form = reach.other
)
SELECT a.job, first(b.job ORDER BY b.n DESC, b.job) AS standard_job, count(*) AS group_size
FROM titles a JOIN reach USING (form) JOIN titles b ON b.form = reach.other GROUP BY a.job
"""

EXACT_DISTINCT_HIRES = f"""
SELECT department_key::BIGINT, count(*), count(DISTINCT id) FROM {sql.STORED_HIRES}
WHERE id <> '' AND department_key IN (SELECT id FROM warehouse_departments)
GROUP BY ROLLUP (department_key)
"""

SORTED_NUMERIC_IDS = f"""
SELECT {sql.SERIAL_ID} AS n FROM hired_employees WHERE n IS NOT NULL ORDER BY n
"""

EXACT_JOB_COUNTS = f"""
SELECT job_key::BIGINT, count(*) FROM {sql.SOURCE_HIRES}
WHERE job_key = trunc(job_key) AND job_key BETWEEN 1 AND 2 ** 53 GROUP BY job_key
"""

SAMPLED_POPULATION = f"""
SELECT CASE WHEN department_key IN (SELECT id FROM warehouse_departments)
            THEN department_key::BIGINT END,
       id, name, datetime, batch_id
FROM {sql.STORED_HIRES}
"""

LABELLED_HIRES = f"""
SELECT id, datetime, job_id, {sql.is_blank("department_id")} AS unlabelled,
       CASE WHEN NOT unlabelled AND department_key IN (SELECT id FROM departments)
            THEN department_key::BIGINT END AS label,
       year(hired_at) AS hire_year, quarter(hired_at) AS hire_quarter
FROM {sql.SOURCE_HIRES}
"""

JOB_SEASONS = f"""
SELECT job_key::BIGINT, count(*),
       {", ".join(f"avg((quarter(hired_at) = {n})::INT)" for n in (1, 2, 3, 4))}
FROM {sql.SOURCE_HIRES}
WHERE hired_at IS NOT NULL AND job_id <> '' AND job_key IN (SELECT id FROM jobs)
GROUP BY job_key HAVING count(*) >= 10
"""
