"""Forecast each department's quarterly hires from its trend and seasonality.

Log quarterly hires are modelled as a seasonal intercept plus a linear trend, fitted by weighted
least squares over every quarter since the department's first hire. No count is clipped or
dropped. Instead, three smooth factors downweight quarters that are old, that precede the
department's hiring ramp-up, or that have large residuals.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    exp,
    explode,
    expm1,
    greatest,
    lit,
    log1p,
    map_from_entries,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
)

from starload.functions.times import quarter_index
from starload.plans.cleaning import distinct_ids, with_key, with_hired_at

_MIN_WEIGHT = 1e-12


@dataclass(frozen=True)
class ForecastConfig:
    """Hyperparameters for the forecast model.

    ``memory`` is the yearly decay factor of a quarter's weight. ``noise`` is the expected relative
    deviation from the fit beyond sampling noise. ``growth`` is the prior standard deviation of
    yearly growth around zero, which matters only while there are few hires. A quarter ``outlier``
    standard deviations from the fit keeps about a third of its weight. Outlier weights are
    recomputed in each of the ``refits`` iterations.
    """

    memory: float = 0.7
    noise: float = 0.1
    growth: float = 0.3
    outlier: float = 3.0
    refits: int = 3


def forecast_hires(
    hires: DataFrame,
    departments: DataFrame,
    year: int,
    config: ForecastConfig = ForecastConfig(),
) -> DataFrame:
    """Return each department's predicted and actual hires for the four quarters of ``year``.

    The model is trained only on earlier hires. If a new department has no history for a quarter
    of the year, the mean intercept of its observed quarters is used.
    """
    count = col("hires")
    age = year - col("period") / 4
    train_count = when(age > 0, count.cast("double"))
    cumulative = F.sum(train_count).over(
        Window.partitionBy("department_key").orderBy("period")
    )
    quarters = _build_quarterly_series(hires, departments, year).withColumns(
        {
            "time": -age,
            "size": log1p(train_count),
            "begun": cumulative
            / (
                cumulative
                + _sum_over_department(train_count * train_count)
                / _sum_over_department(train_count)
            ),
            "recent": when(age > 0, F.pow(config.memory, age)),
        }
    )
    mean_count = _sum_over_department(col("recent") * count) / _sum_over_department(
        col("recent")
    )
    quarters = quarters.withColumn("variance", config.noise**2 + 1 / (mean_count + 1))

    fitted = _fit(quarters, lit(1.0), config)
    for _ in range(config.refits):
        variance = config.noise**2 + exp(-greatest("fitted", lit(0.0)))
        outlier_score = (col("size") - col("fitted")) ** 2 / (
            variance * config.outlier**2
        )
        fitted = _fit(fitted, exp(-outlier_score) + _MIN_WEIGHT, config)
    return fitted.filter(age <= 0).select(
        col("department_key").alias("department_id"),
        "hire_quarter",
        count.alias("actual_hires"),
        F.round(expm1(greatest("fitted", lit(0.0))), 6).alias("predicted_hires"),
    )


def _build_quarterly_series(
    hires: DataFrame, departments: DataFrame, year: int
) -> DataFrame:
    """Count hires per quarter from each department's first hire to the end of ``year``.

    Gaps are filled with 0, so a department has one row per calendar quarter regardless of volume.
    """
    period = col("period")
    first_period = col("opened")
    hires_df = with_key(with_hired_at(hires), "department", missing=None)
    hires_df = hires_df.withColumn("period", quarter_index(col("hired_at"))).filter(
        period.isNotNull()
    )
    counts = hires_df.groupBy("department_key", period).count()
    counts = counts.join(distinct_ids(departments, "department_key"), "department_key")
    histories = counts.groupBy("department_key").agg(
        F.min(period).alias("opened"),
        map_from_entries(collect_list(struct(period, "count"))).alias("counts"),
    )
    periods = explode(sequence(first_period, lit(year * 4 + 3)))
    quarters = histories.filter(first_period < year * 4).withColumn("period", periods)
    count = coalesce(try_element_at("counts", period), lit(0)).alias("hires")
    return quarters.select(
        "department_key", period, (period % 4 + 1).alias("hire_quarter"), count
    )


def _fit(
    quarters: DataFrame, robust_weight: Column, config: ForecastConfig
) -> DataFrame:
    """Fit the weighted regression and set ``fitted`` for all training and forecast quarters."""
    weight, time, log_count = map(col, ("weight", "time", "size"))

    def weighted_mean(value: Column, *partition_cols: str) -> Column:
        return try_divide(
            _sum_over_department(weight * value, *partition_cols),
            _sum_over_department(weight, *partition_cols),
        )

    weighted = quarters.withColumn(
        "weight", col("recent") * col("begun") * robust_weight
    )
    centred = weighted.withColumn("since", time - weighted_mean(time, "hire_quarter"))
    centred_time = col("since")
    ridge_penalty = col("variance") / config.growth**2
    trend = _sum_over_department(weight * centred_time * log_count) / (
        _sum_over_department(weight * centred_time * centred_time) + ridge_penalty
    )
    detrended = log_count - col("trend") * time
    fitted = (
        coalesce(weighted_mean(detrended, "hire_quarter"), weighted_mean(detrended))
        + col("trend") * time
    )
    return centred.withColumn("trend", trend).withColumn("fitted", fitted)


def _sum_over_department(value: Column, *partition_cols: str) -> Column:
    """Sum over the department's quarters, in a fixed order so the result is deterministic."""
    window = Window.partitionBy("department_key", *partition_cols).orderBy("period")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return F.sum(value).over(unbounded_window)
