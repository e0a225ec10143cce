"""Table names, schemas and missing-value sentinels for the hiring star schema."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType, StructField, StructType

from starload.warehouse.tables import Warehouse

# Warehouse tables: the fact table, the two dimensions and the two published reports.
HIRES = "HIRED_EMPLOYEES"
DEPARTMENTS = "DEPARTMENTS"
JOBS = "JOBS"
QUARTERLY_REPORT = "SECTION2A"
ABOVE_MEAN_REPORT = "SECTION2B"

# Raw hires ingested from CSV lines.
CSV_HIRES = "CSV_HIRES"

# Sentinels for a missing key, a timestamp missing at load time and one missing at report time.
MISSING_KEY = 0
LOAD_TIME_SENTINEL = "1910-01-01T00:00:00Z"
REPORT_TIME_SENTINEL = "1920-01-01T00:00:00Z"

REPORT_YEAR = 2021

HIRE_COLUMNS = ("id", "name", "datetime", "department_id", "job_id")
KEY_COLUMNS = ("department_id", "job_id")

# Expected schemas of the three sources.
HIRE_SCHEMA = StructType([StructField(name, StringType()) for name in HIRE_COLUMNS])
DEPARTMENT_SCHEMA = StructType().add("id", LongType()).add("department", StringType())
JOB_SCHEMA = StructType().add("id", LongType()).add("job", StringType())
SOURCE_SCHEMAS = {
    "hired_employees": HIRE_SCHEMA,
    "departments": DEPARTMENT_SCHEMA,
    "jobs": JOB_SCHEMA,
}


class Star(NamedTuple):
    """Hires and their two dimensions, from a source (string keys) or a warehouse (numeric keys)."""

    hires: DataFrame
    departments: DataFrame
    jobs: DataFrame

    @classmethod
    def stored_in(cls, warehouse: Warehouse) -> "Star":
        """Read the current fact and dimension tables from the warehouse."""
        return cls(*map(warehouse.read, (HIRES, DEPARTMENTS, JOBS)))
