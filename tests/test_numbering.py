import random

import pytest
from pyspark.sql.functions import asc_nulls_last, lit

from starload.operators.numbering import SortedRuns, sort_into_runs, with_chunks
from starload.runtime import override_session_conf, stage
from tests.support import get_max_partition_fraction, get_executed_plan, values


@pytest.fixture(autouse=True)
def many_runs(spark):
    with override_session_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.mark.parametrize("partitions", [1, 13])
def test_row_positions_follow_sort_order_regardless_of_partitioning(frame, partitions):
    numbers = random.Random(0).choices([None, *range(40)], k=1000)
    df = frame("n int", [(n,) for n in numbers]).repartition(partitions)
    chunked_df = with_chunks(df, [asc_nulls_last("n")], 7).orderBy("row_position")
    sorted_numbers = sorted(numbers, key=lambda n: (n is None, n))
    assert chunked_df.collect() == [
        (n, position, position // 7) for position, n in enumerate(sorted_numbers)
    ]


def test_identical_rows_are_distributed_across_runs(spark):
    duplicates_df = spark.range(0, 16_000, numPartitions=16).select(
        lit("same").alias("text")
    )
    assert get_max_partition_fraction(sort_into_runs(duplicates_df, ["text"])) < 0.3


def test_between_returns_rows_in_position_range(spark):
    runs = SortedRuns(stage(sort_into_runs(spark.range(100).repartition(5), ["id"])))
    for start, stop in [(0, 0), (0, 1), (12, 13), (37, 88), (99, 500)]:
        assert (
            sorted(values(runs.between(start, stop), "id"))
            == list(range(100))[start:stop]
        )


def test_numbering_without_sort_keys_avoids_shuffle(spark):
    df = spark.range(0, 100, numPartitions=10).filter("id NOT BETWEEN 5 AND 44")
    assert "Exchange" not in get_executed_plan(sort_into_runs(df, []))
    numbered_df = with_chunks(df, [], 7).orderBy("id")
    assert values(numbered_df, "row_position") == list(range(60))


def test_empty_input_has_no_chunks(spark):
    assert with_chunks(spark.range(0), ["id"], 5).collect() == []


@pytest.mark.parametrize("size", [0, -1, 2.0, "500", True, None])
def test_chunk_size_must_be_a_positive_integer(spark, size):
    with pytest.raises(ValueError, match="positive integer"):
        with_chunks(spark.range(1), ["id"], size)
