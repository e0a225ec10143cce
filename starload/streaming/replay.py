"""Replay a stored table through a streaming job in micro-batches, for backfills and testing."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import floor, lit, rand, when

from starload.runtime import resolve_hadoop_path, create_scratch_dir
from starload.streaming.jobs import StreamJob


def replay_in_micro_batches(
    df: DataFrame,
    job_factory: Callable[[DataFrame], StreamJob],
    deliveries: int = 3,
    arrival: Column | None = None,
) -> None:
    """Replay all rows as a file stream, restarting the job from its checkpoint per micro-batch.

    Rows are split into ``deliveries`` consecutive ranges of the numeric ``arrival`` column, nulls
    first. By default they are assigned at random, which spreads out-of-order rows and duplicates
    across micro-batches.
    """
    spark = df.sparkSession
    scratch_dir = create_scratch_dir(spark)
    batched_df = df.withColumn(
        "starload_delivery", _assign_micro_batch(df, deliveries, arrival)
    )
    batched_df.write.partitionBy("starload_delivery").parquet(f"{scratch_dir}/waiting")
    # Write an empty file so that the job runs and creates its tables even for empty input.
    df.limit(0).write.parquet(f"{scratch_dir}/arrived/start")

    for batch_index in range(deliveries):
        fs, src_path = resolve_hadoop_path(
            spark, f"{scratch_dir}/waiting/starload_delivery={batch_index}"
        )
        _, dst_path = resolve_hadoop_path(spark, f"{scratch_dir}/arrived/{batch_index}")
        if fs.exists(src_path) and not fs.rename(src_path, dst_path):
            raise OSError(
                f"could not move delivery {batch_index} into {scratch_dir}/arrived"
            )
        stream_df = spark.readStream.schema(df.schema).parquet(
            f"{scratch_dir}/arrived/*"
        )
        job_factory(stream_df).catch_up(f"{scratch_dir}/checkpoint")


def _assign_micro_batch(
    df: DataFrame, deliveries: int, arrival: Column | None
) -> Column:
    if arrival is None:
        return floor(rand(seed=0) * deliveries)
    probabilities = [i / deliveries for i in range(1, deliveries)]
    boundaries = df.select(arrival.alias("arrival")).approxQuantile(
        "arrival", probabilities, 0.001
    )
    return sum(
        (when(arrival > boundary, 1).otherwise(0) for boundary in boundaries), lit(0)
    )
