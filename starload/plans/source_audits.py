"""Pre-load data quality checks that show what a load would reject, fill with defaults or update."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from starload.functions.evaluation import evaluate_once
from starload.functions.numbers import parse_numeric_id
from starload.functions.text import is_blank, concat_reason_codes
from starload.operators.skew import Lookup, skew_join_many
from starload.plans.cleaning import (
    is_invalid_key,
    is_malformed_time,
    distinct_ids,
    with_keys,
)
from starload.plans.model import HIRE_COLUMNS, Star
from starload.runtime import stage
from starload.warehouse.tables import Warehouse

HIRE_PROBLEMS = "HIRED_EMPLOYEES_PROBLEMS"


def flag_hire_problems(source: Star) -> DataFrame:
    """Return source hires that fail a check, with ``problems`` codes and a ``rejected`` flag."""
    id_counts = source.hires.filter(col("id") != "").groupBy("id").count()
    # Duplicate ids are usually few. Staging lets the planner see that and avoid shuffling the hires.
    flag_lookups = [
        _build_flag_lookup(
            stage(id_counts.filter(col("count") > 1).select("id")), "repeated"
        ),
        _build_flag_lookup(
            distinct_ids(source.departments, "department_key"), "department_known"
        ),
        _build_flag_lookup(distinct_ids(source.jobs, "job_key"), "job_known"),
    ]
    hires = skew_join_many(with_keys(source.hires), flag_lookups)

    problem_conditions = {
        "bad_id": parse_numeric_id(col("id")).isNull(),
        "repeated_id": col("repeated"),
        "missing_name": is_blank(col("name")),
        "missing_time": is_blank(col("datetime")),
        "bad_time": is_malformed_time(col("datetime")),
        **_key_problem_conditions("department"),
        **_key_problem_conditions("job"),
    }
    is_rejected = problem_conditions["bad_department"] | problem_conditions["bad_job"]
    flagged_hires = hires.withColumn(
        "problems", evaluate_once(concat_reason_codes(problem_conditions))
    )
    problem_hires = flagged_hires.filter(col("problems") != "")
    return problem_hires.select(
        *HIRE_COLUMNS, "problems", is_rejected.alias("rejected")
    )


def store_hire_problems(warehouse: Warehouse, source: Star) -> None:
    """Overwrite the audit table of source hires that fail a data quality check."""
    warehouse.replace(HIRE_PROBLEMS, flag_hire_problems(source))


def audit_dimensions(dimensions: dict[str, DataFrame]) -> DataFrame:
    """Find null, duplicate and conflicting ids, and names shared by ids, in (id, name) tables."""
    labelled_dfs = [
        df.toDF("id", "name").withColumn("table_name", lit(table))
        for table, df in dimensions.items()
    ]
    variant_counts = (
        reduce(DataFrame.unionByName, labelled_dfs)
        .groupBy("table_name", "id", "name")
        .count()
    )
    aggs = F.sum("count").alias("row_count"), count("id").alias("variants")

    id_finding = (
        when(col("id").isNull(), "null_id")
        .when(col("variants") > 1, "conflicting_id")
        .when(col("row_count") > 1, "repeated_row")
    )
    by_id = (
        variant_counts.groupBy("table_name", "id")
        .agg(*aggs)
        .withColumn("finding", id_finding)
    )
    name_finding = when(col("name").isNotNull() & (col("variants") > 1), "shared_name")
    by_name = (
        variant_counts.groupBy("table_name", "name")
        .agg(*aggs)
        .withColumn("finding", name_finding)
    )

    findings = by_id.unionByName(by_name, allowMissingColumns=True).dropna(
        subset="finding"
    )
    return findings.select("table_name", "finding", "id", "name", "row_count")


def preview_upsert(incoming: DataFrame, stored: DataFrame, name_col: str) -> DataFrame:
    """Return the upsert action for each dimension id, with its old and new ``name_col`` values."""
    combined = stored.select("id", name_col, lit("old").alias("side")).unionByName(
        incoming.select("id", name_col, lit("new").alias("side"))
    )

    def summarize_side(side: str) -> Column:
        # The struct makes min/max include null names; the bounds are null only if a side has no rows.
        is_side = col("side") == side
        variant = when(is_side, struct(name_col))
        min_name = F.min(when(is_side, col(name_col)))
        bounds = F.min(variant).alias("low"), F.max(variant).alias("high")
        return struct(*bounds, min_name.alias("name")).alias(side)

    by_id = (
        combined.dropna(subset="id")
        .groupBy("id")
        .agg(summarize_side("old"), summarize_side("new"))
    )
    action = (
        when(col("new.low").isNull(), "keep")
        .when(col("new.low") != col("new.high"), "conflict")
        .when(col("old.low").isNull(), "insert")
        .when(col("old") == col("new"), "unchanged")
        .otherwise("update")
    )
    names = [col(f"{side}.name").alias(f"{side}_{name_col}") for side in ("old", "new")]
    return by_id.select("id", action.alias("action"), *names)


def _build_flag_lookup(keys: DataFrame, flag_col: str) -> Lookup:
    """Build a lookup on distinct keys that adds a flag: true for matching hires, otherwise null."""
    return Lookup(keys.withColumn(flag_col, lit(True)), keys.columns, "left")


def _key_problem_conditions(dimension: str) -> dict[str, Column]:
    raw_key = col(f"{dimension}_id")
    # Matched keys are always numeric, so only the few unmatched keys are parsed again.
    is_unmatched = col(f"{dimension}_known").isNull() & ~is_blank(raw_key)
    return {
        f"missing_{dimension}": is_blank(raw_key),
        f"bad_{dimension}": is_unmatched & is_invalid_key(raw_key),
        f"unknown_{dimension}": is_unmatched & ~is_invalid_key(raw_key),
    }
