"""Lightweight models trained on hires: department imputation and job clustering by seasonality.

Each is fitted on hire counts, partially aggregated before the shuffle, not on individual hires.
"""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    lit,
    min_by,
    struct,
    try_divide,
    when,
    year,
)

from starload.functions.text import is_blank
from starload.functions.times import QUARTERS
from starload.operators.skew import skew_join
from starload.plans.cleaning import distinct_ids, with_key, with_hired_at
from starload.runtime import stage


def suggest_departments(
    hires: DataFrame, departments: DataFrame, test_year: int
) -> DataFrame:
    """Predict a department for source hires without one, and for held-out hires that have one.

    Trains on hires before ``test_year``. The prediction is the most frequent department for the
    hire's job; a missing or unseen job falls back to the most frequent in that quarter of the
    year, then overall. Hires from ``test_year`` on, with the role ``test``, measure accuracy.
    """
    is_unlabelled = is_blank(col("department_id"))
    hires_df = with_hired_at(hires)
    is_holdout = year("hired_at") >= test_year
    labels = distinct_ids(departments, "department_key").withColumn(
        "label", col("department_key")
    )

    train_counts = (
        _features(hires_df.filter(~is_holdout))
        .groupBy("department_key", "job", "quarter")
        .count()
    )
    train_counts = stage(train_counts.join(labels, "department_key"))

    scoring_df = _features(hires_df.filter(is_unlabelled | is_holdout))
    scoring_df = skew_join(scoring_df, labels, ["department_key"], "left")
    scoring_df = scoring_df.filter(is_unlabelled | col("label").isNotNull())
    quarter_lookup = broadcast(
        _most_frequent_label(train_counts, "by_quarter", "quarter")
    )
    scoring_df = scoring_df.join(quarter_lookup, "quarter", "left")
    scoring_df = skew_join(
        scoring_df, _most_frequent_label(train_counts, "by_job", "job"), ["job"], "left"
    )
    prediction = coalesce(
        "by_job", "by_quarter", _most_frequent_label(train_counts, "overall").scalar()
    )
    return scoring_df.select(
        "id",
        "datetime",
        "job_id",
        when(is_unlabelled, "impute").otherwise("test").alias("role"),
        col("label").alias("actual_department_id"),
        prediction.alias("predicted_department_id"),
    )


def _features(hires: DataFrame) -> DataFrame:
    keyed = with_key(with_key(hires, "department", missing=None), "job")
    # Fall back to the raw job_id, since a non-integer value can still identify a job.
    job = coalesce(col("job_key").cast("string"), "job_id")
    return keyed.withColumns({"job": job, "quarter": F.quarter("hired_at")})


def _most_frequent_label(
    train_counts: DataFrame, output_col: str, *feature_cols: str
) -> DataFrame:
    label_counts = train_counts.groupBy(*feature_cols, "label").agg(
        F.sum("count").alias("votes")
    )
    top_label = min_by("label", struct(-col("votes"), "label"))
    return label_counts.groupBy(*feature_cols).agg(top_label.alias(output_col))


def cluster_jobs_by_seasonality(
    hires: DataFrame,
    jobs: DataFrame,
    num_clusters: int = 4,
    min_hires: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Cluster jobs with at least ``min_hires`` hires by quarterly hire share, using k-means."""
    hires_df = with_key(with_hired_at(hires), "job", missing=None)
    quarter = col("quarter")
    total = count(quarter)
    shares = {
        f"share_q{n}": try_divide(count_if(quarter == n), total) for n in QUARTERS
    }
    job_profiles = (
        hires_df.select(
            col("job_key").alias("job_id"), F.quarter("hired_at").alias("quarter")
        )
        .groupBy("job_id")
        .agg(
            total.alias("hires"), *[share.alias(name) for name, share in shares.items()]
        )
        .filter(col("hires") >= min_hires)
    )
    job_profiles = stage(job_profiles.join(distinct_ids(jobs, "job_id"), "job_id"))
    if job_profiles.isEmpty():
        return job_profiles.withColumn("cluster", lit(0))

    features_df = VectorAssembler(
        inputCols=list(shares), outputCol="features"
    ).transform(job_profiles)
    # The row solver also handles fewer distinct points than clusters.
    kmeans = KMeans(
        k=num_clusters, seed=seed, maxIter=50, solver="row", predictionCol="cluster"
    )
    return kmeans.fit(features_df).transform(features_df).drop("features")
