"""DuckDB SQL fragments shared by the reference queries."""

HIRE_COLUMNS = "id, name, datetime, department_id, job_id"
STORED_COLUMNS = """id AS ID, name AS NAME, datetime AS DATETIME,
    department_id AS DEPARTMENT_ID, job_id AS JOB_ID, batch_id AS BATCH_ID"""
QUARTER_COUNTS = ", ".join(
    f"count(*) FILTER (quarter(hired_at) = {n}) AS Q{n}" for n in (1, 2, 3, 4)
)
LAST_BATCH = "(SELECT coalesce(max(batch_id), 1) FROM warehouse_hires)"
MIDDLE_BATCH = (
    "(SELECT min(batch_id) + (max(batch_id) - min(batch_id)) // 2 FROM warehouse_hires)"
)
SENTINEL_TIMES = "'1910-01-01T00:00:00Z', '1920-01-01T00:00:00Z'"
LOAD_TIME = "coalesce(nullif(datetime, ''), '1910-01-01T00:00:00Z')"
SERIAL_ID = (
    "CASE WHEN regexp_full_match(id, '[0-9]{1,18}') THEN TRY_CAST(id AS BIGINT) END"
)
HIRED_AT = r"""CASE
    WHEN regexp_full_match(datetime, '\d{4}-\d\d?-\d\d?T([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\dZ')
        AND datetime NOT LIKE '0000%'
    THEN try_strptime(datetime, '%Y-%m-%dT%H:%M:%SZ') END"""


def is_blank(text: str) -> str:
    """Return a predicate that checks whether ``text`` is null or empty."""
    return f"(coalesce({text}, '') = '')"


def parse_number(text: str) -> str:
    """Return SQL that parses ``text`` as a finite double, or null if invalid."""
    value = f"TRY_CAST(trim({text}, ' ') AS DOUBLE)"
    pattern = r"' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'"
    return (
        f"if(regexp_full_match({text}, {pattern}) AND isfinite({value}), {value}, NULL)"
    )


def text_key(text: str) -> str:
    """Return SQL that parses a source key as a double: 0 if blank, null if non-numeric."""
    return f"(CASE WHEN {is_blank(text)} THEN 0 ELSE {parse_number(text)} END)"


def stored_key(key: str) -> str:
    """Return SQL that replaces a null or NaN warehouse key with 0."""
    return f"(CASE WHEN {key} IS NULL OR isnan({key}) THEN 0 ELSE {key} END)"


def with_keys(hires: str, key=stored_key) -> str:
    """Return SQL that adds ``department_key``, ``job_key`` and ``hired_at`` to ``hires``."""
    return f"""(
        SELECT *, trunc({key("department_id")}) AS department_key, {key("job_id")} AS job_key,
               {HIRED_AT} AS hired_at
        FROM {hires})"""


def join_dimensions(
    hires: str, departments: str, jobs: str, year: int | None = 2021
) -> str:
    """Return SQL that inner joins hires in ``year`` (any valid year if None) to both dimensions."""
    return f"""(
        SELECT h.*, d.department, j.job
        FROM {hires} h JOIN {departments} d ON d.id = department_key JOIN {jobs} j ON j.id = job_key
        WHERE {f"year(hired_at) = {year}" if year else "hired_at IS NOT NULL"})"""


def quarterly_report(hires: str) -> str:
    """Return SQL for the quarterly report, given hires joined to their dimensions."""
    return f"""
        SELECT department AS DEPARTMENT, job AS JOB, {QUARTER_COUNTS}
        FROM {hires} WHERE department IS NOT NULL AND job IS NOT NULL GROUP BY ALL"""


def department_totals(hires: str, departments: str) -> str:
    """Return SQL that joins yearly totals to departments by name and adds the mean and threshold."""
    return f"""(
        SELECT *, avg(total_hired) OVER (PARTITION BY hire_year) AS mean_hired,
               CAST(round_even(mean_hired, 0) AS BIGINT) AS threshold
        FROM (SELECT year(hired_at) AS hire_year, department, count(*) AS total_hired
              FROM {hires} GROUP BY ALL)
        JOIN {departments} USING (department))"""


def above_mean_report(hires: str, departments: str) -> str:
    """Return SQL for the above-mean departments report, given hires joined to their dimensions."""
    return f"""
        SELECT id AS ID, department AS DEPARTMENT, total_hired AS TOTAL_HIRED
        FROM {department_totals(hires, departments)} WHERE total_hired > threshold"""


def drop_conflicts(relation: str, key: str = "id") -> str:
    """Return SQL that deduplicates rows and drops all conflicting rows sharing a non-null key."""
    return f"""(
        SELECT * FROM (SELECT DISTINCT * FROM {relation})
        QUALIFY {key} IS NULL OR count(*) OVER (PARTITION BY {key}) = 1)"""


def upsert(target: str, source: str, update_columns: list[str], key: str = "id") -> str:
    """Return SQL for ``target`` after upserting ``source``, setting ``update_columns`` on a match."""
    updates = ", ".join(
        f"if(s.{key} IS NULL, t.{name}, s.{name}) AS {name}" for name in update_columns
    )
    return f"""(
        SELECT t.* REPLACE ({updates})
        FROM {target} t LEFT JOIN {drop_conflicts(source, key)} s ON s.{key} = t.{key}
        UNION ALL BY NAME
        SELECT * FROM {drop_conflicts(source, key)} s ANTI JOIN {target} t ON s.{key} = t.{key})"""


def clean_for_load(hires: str) -> str:
    """Return SQL that normalizes accepted source hires to the warehouse format."""
    return f"""(
        SELECT * REPLACE (
            {LOAD_TIME} AS datetime,
            if(department_id = '', 0, {parse_number("department_id")}) AS department_id,
            if(job_id = '', 0, {parse_number("job_id")}) AS job_id)
        FROM {hires})"""


def with_batch_id(hires: str, last_batch_id: str) -> str:
    """Return SQL that assigns ``batch_id`` in batches of 500, starting after ``last_batch_id``."""
    return f"""(
        SELECT *, {last_batch_id} + 1
            + (row_number() OVER (ORDER BY {SERIAL_ID}, {HIRE_COLUMNS}) - 1) // 500 AS batch_id
        FROM {hires})"""


ACCEPTED_HIRES = f"""(
    FROM hired_employees
    WHERE {text_key("department_id")} IS NOT NULL AND {text_key("job_id")} IS NOT NULL)"""
SOURCE_HIRES = with_keys("hired_employees", text_key)
STORED_HIRES = with_keys("warehouse_hires")
SOURCE_YEAR = join_dimensions(SOURCE_HIRES, "departments", "jobs")
SOURCE_ALL_YEARS = join_dimensions(SOURCE_HIRES, "departments", "jobs", year=None)
STORED_YEAR = join_dimensions(STORED_HIRES, "warehouse_departments", "warehouse_jobs")

# Each field is matched with its leading comma; a line is well-formed if the matches reconstruct it.
CSV_LINES = """(
    SELECT file_name,
           line IN ('', 'id,name,datetime,department_id,job_id') AS is_skipped,
           regexp_extract_all(',' || line, ',("([^"]|"")*"|[^",][^,]*|)') AS parts,
           len(parts) = 5 AND array_to_string(parts, '') = ',' || line AS is_whole,
           [if(p[2] = '"', replace(p[3:-2], '""', '"'), p[2:]) FOR p IN parts] AS fields,
           fields[1] AS id, fields[2] AS name, fields[3] AS datetime,
           fields[4] AS department_id, fields[5] AS job_id
    FROM hire_csv_lines)"""
CSV_HIRES = (
    f"(SELECT {HIRE_COLUMNS} FROM {CSV_LINES} WHERE is_whole AND NOT is_skipped)"
)
