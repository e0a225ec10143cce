"""Compare rows against the global or per-group mean."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, bround, col

from starload.operators.skew import skew_join
from starload.runtime import stage


def with_threshold(
    df: DataFrame, measure_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add the ``mean`` of a measure, the ``threshold`` and whether a row is ``above`` it.

    The threshold is the mean rounded half to even to an integer, and the comparison is strict.
    With ``group_cols``, the mean is per group and rows with a null group key are dropped. Means are
    aggregated and joined back, since a window would shuffle an entire group to a single task.
    """
    mean = avg(measure_col).alias("mean")
    if group_cols:
        df = stage(df)
        df = skew_join(df, df.groupBy(*group_cols).agg(mean), list(group_cols), "inner")
    else:
        df = df.withColumn("mean", df.agg(mean).scalar())
    df = df.withColumn("threshold", bround("mean").cast("long"))
    return df.withColumn("above", col(measure_col) > col("threshold"))
