"""Additional breakdowns of hire counts: by year, within departments, with subtotals, and over time."""

import calendar

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    grouping_id,
    lag,
    lit,
    row_number,
    sequence,
    sqrt,
)

from starload.functions.times import month_index, month_start
from starload.operators.schema import uppercase_column_names
from starload.operators.thresholds import with_threshold
from starload.plans.counts import MEASURES, count_with_names, sum_by
from starload.plans.model import REPORT_YEAR, Star
from starload.plans.reports import department_totals
from starload.runtime import stage


def above_mean_by_year(star: Star) -> DataFrame:
    """For each year, return the departments whose hires exceed that year's rounded mean."""
    counts_df = count_with_names(star, hire_year=F.year("hired_at"))
    above_mean_df = department_totals(counts_df, star.departments, "hire_year").filter(
        "above"
    )
    return uppercase_column_names(
        above_mean_df.select(
            "hire_year", "id", "department", "total_hired", "threshold"
        )
    )


def above_mean_jobs(star: Star, year: int = REPORT_YEAR) -> DataFrame:
    """Return the jobs with more hires than their department's rounded mean per job."""
    flagged_df = with_threshold(_job_totals(star, year), "total_hired", ["department"])
    return flagged_df.filter("above").select(
        "department", "job", "total_hired", "threshold"
    )


def top_jobs(star: Star, year: int = REPORT_YEAR, places: int = 5) -> DataFrame:
    """Return each department's top jobs by hires, with their share of the department total.

    Ties are broken by job name. Spark also applies the rank limit before the shuffle, so a
    department with many jobs never sends all of them to a single task.
    """
    job_totals_df = _job_totals(star, year)
    rank_window = Window.partitionBy("department").orderBy(desc("total_hired"), "job")
    top_df = job_totals_df.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= places
    )
    department_totals_df = job_totals_df.groupBy("department").agg(
        F.sum("total_hired").alias("overall")
    )
    share = (col("total_hired") / col("overall")).alias("share")
    top_df = top_df.join(department_totals_df, "department")
    return top_df.select("department", "place", "job", "total_hired", share)


def subtotals(star: Star, year: int = REPORT_YEAR) -> DataFrame:
    """Return quarterly counts by department and job, with subtotals for each and a grand total."""
    counts_df = count_with_names(star, year).dropna(subset=["department", "job"])
    level = lit(["detail", "department", "job", "all"])[grouping_id()]
    cube_df = counts_df.cube("department", "job").agg(
        level.alias("level"), *[F.sum(name).alias(name) for name in MEASURES]
    )
    return cube_df.select("level", "department", "job", *MEASURES)


def monthly_trend(star: Star) -> DataFrame:
    """Return monthly hires per department, with year-to-date and same-month-last-year counts.

    Each department with hires is zero-filled from the first to the last hire month across all
    departments, so a window holds one row per calendar month regardless of hire volume.
    """
    counts_df = sum_by(
        count_with_names(star, month=month_index(col("hired_at"))),
        "department",
        "month",
    )
    counts_df = stage(
        counts_df.select("department", "month", col("total_hired").alias("hires"))
    )
    month_bounds = counts_df.agg(F.min("month"), F.max("month")).first()
    first_month, last_month = (lit(bound).cast("int") for bound in month_bounds)
    all_months = explode(sequence(first_month, last_month)).alias("month")
    month_spine_df = (
        counts_df.select("department")
        .distinct()
        .select("*", all_months, lit(0).alias("hires"))
    )
    zero_filled = counts_df.unionByName(month_spine_df).groupBy("department", "month")
    zero_filled = zero_filled.agg(F.sum("hires").alias("hires"))

    department_window = Window.partitionBy("department").orderBy("month")
    ytd_window = Window.partitionBy("department", F.year("month_start")).orderBy(
        "month"
    )
    return (
        zero_filled.withColumn("month_start", month_start(col("month")))
        .withColumn("year_before", lag("hires", 12).over(department_window))
        .withColumn("year_to_date", F.sum("hires").over(ytd_window))
        .select("department", "month_start", "hires", "year_to_date", "year_before")
    )


def unusual_days(
    star: Star, year: int = REPORT_YEAR, z_threshold: int = 3
) -> DataFrame:
    """Return the days on which a department's hire count has a z-score above ``z_threshold``.

    The mean and standard deviation cover every day of the year, counting days without hires as 0.
    The comparison uses integer arithmetic, so rounding never flags a day exactly at the threshold.
    """
    num_days = 366 if calendar.isleap(year) else 365
    counts_df = count_with_names(star, year, hire_date=col("hired_at").cast("date"))
    daily_df = sum_by(counts_df, "department", "hire_date")

    department_window = Window.partitionBy("department")
    hires = col("total_hired").cast("decimal(18,0)")
    total = F.sum(hires).over(department_window)
    sum_squares = F.sum(hires * hires).over(department_window)
    # For n days, "excess" is n times the deviation from the mean and "spread" is n^2 times the variance.
    scored_df = daily_df.withColumns(
        {
            "total": total,
            "excess": num_days * hires - total,
            "spread": num_days * sum_squares - total * total,
        }
    )
    scaled_deviation = col("excess")
    scaled_variance = col("spread")
    return scored_df.filter(
        (scaled_deviation > 0)
        & (scaled_deviation * scaled_deviation > z_threshold**2 * scaled_variance)
    ).select(
        "department",
        "hire_date",
        col("total_hired").alias("hires"),
        (col("total").cast("double") / num_days).alias("daily_mean"),
        (sqrt(scaled_variance) / num_days).alias("daily_stddev"),
    )


def _job_totals(star: Star, year: int) -> DataFrame:
    totals_df = sum_by(count_with_names(star, year), "department", "job")
    return totals_df.select("department", "job", "total_hired")
