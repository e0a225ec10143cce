"""Mix sources with weights that change during training, using only DataFrame functions.

A source's *schedule* defines its weight at evenly spaced points in training, with linear
interpolation in between. Its integral is the source's cumulative demand for words. Each source's
documents form a shuffled stream, repeated up to the copy limit, and each document is positioned
where the cumulative demand reaches its midpoint. Sorting by position interleaves the sources.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    element_at,
    explode,
    floor,
    greatest,
    least,
    lit,
    raise_error,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from starload.llm.documents import (
    hash_uniform,
    to_keyed_rows,
    deduplicate_by_key,
    row_key,
    text,
    word_count,
)
from starload.operators.numbering import POSITION, with_position
from starload.runtime import Scratch, get_shuffle_partitions

_BUCKETS_PER_PARTITION = 4


@dataclass(frozen=True)
class Curriculum:
    """Configuration for source mixing.

    The mix targets ``budget`` times the corpus word count, with at most ``max_copies`` copies of
    any document.

    ``schedule`` is an array of two or more weights, from the start of training to the end. It may
    reference the columns ``source`` and ``source_rank`` (zero-based, in code point order, nulls
    last). A null schedule excludes the source, and null or negative weights are treated as 0.
    """

    schedule: Column
    budget: float = 1.0
    max_copies: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if self.budget < 0 or self.max_copies < 1:
            raise ValueError(
                "budget must not be negative, and max_copies must be positive"
            )


def plan_mix(documents: DataFrame, curriculum: Curriculum) -> DataFrame:
    """Return the sampling plan, with one row per input row.

    The columns are ``doc_id``, ``size`` (word count), the source's ``source_size`` and ``target``,
    ``taken`` (words sampled) and ``positions`` (the position of each copy, from 0 to 1).

    The budget is allocated in proportion to the integrals of the schedules. Each target is capped
    at the source's capacity and the excess is redistributed. Documents are never split, so each
    source ends within half a document of its target. Null is treated as its own source, documents
    without words are never sampled, and rows with duplicate or null ids count separately. A hash
    of id and text sets the order and breaks ties, so results are deterministic under any
    partitioning. Other columns are ignored, and empty input returns no rows.
    """
    plan_df = _build_plan(documents, curriculum).withColumn(
        "taken", F.size("positions") * col("size")
    )
    return plan_df.select(
        "key.doc_id", "size", "source_size", "target", "taken", "positions"
    )


def build_ordered_mix(documents: DataFrame, curriculum: Curriculum) -> DataFrame:
    """Return each copy :func:`plan_mix` samples, with input columns, range-sorted by position."""
    return _interleave(documents, _build_plan(documents, curriculum)).select("row.*")


def trace_mix(documents: DataFrame, curriculum: Curriculum) -> DataFrame:
    """Build the mix as :func:`build_ordered_mix` does, and report how each input row was sampled.

    Returns the columns of :func:`plan_mix`, with ``taken`` counted from the actual mixed text,
    followed by ``places``: the zero-based indices of the row's copies in training order.
    """
    plan_df = _build_plan(documents, curriculum)
    join_keys = ["key", "before"]
    mixed_df = _interleave(documents.select("doc_id", text(), "source"), plan_df)
    counts_df = mixed_df.select(
        *join_keys, "position", word_count(col("row.text")).alias("words")
    )
    usage_df = (
        with_position(counts_df, [])
        .groupBy(*join_keys)
        .agg(
            F.sum("words").alias("taken"),
            sort_array(collect_list("position")).alias("positions"),
            sort_array(collect_list(POSITION)).alias("places"),
        )
    )
    trace_df = (
        plan_df.drop("positions").join(usage_df, join_keys, "left").fillna({"taken": 0})
    )
    array_cols = (
        coalesce(name, array()).alias(name) for name in ("positions", "places")
    )
    return trace_df.select(
        "key.doc_id", "size", "source_size", "target", "taken", *array_cols
    )


def _interleave(documents: DataFrame, plan_df: DataFrame) -> DataFrame:
    """Join each planned copy to its ``row`` and sort. ``before`` distinguishes duplicate rows."""
    copies_df = plan_df.select("key", "before", explode("positions").alias("position"))
    joined_df = deduplicate_by_key(to_keyed_rows(documents, "source")).join(
        copies_df, "key"
    )
    return joined_df.orderBy("position", "key")


def _build_plan(documents: DataFrame, curriculum: Curriculum) -> DataFrame:
    # Wrap the source in a struct to make the join key null-safe.
    source_key = struct(col("source").cast("string").alias("source")).alias("stream")
    sizes_df = documents.select(
        row_key("source"), source_key, word_count(text()).alias("size")
    )
    with Scratch(documents.sparkSession) as scratch:
        sizes_df = scratch.stage(sizes_df)
        sources_df = _with_targets(
            scratch.stage(_aggregate_sources(sizes_df, curriculum)), curriculum
        )
        offsets_df = _with_word_offsets(sizes_df, sources_df, curriculum.seed, scratch)

        size, target = col("size"), col("target")
        midpoints = transform(
            sequence(lit(0), lit(curriculum.max_copies - 1)),
            lambda copy_index: copy_index * col("source_size")
            + col("before")
            + size / 2,
        )
        selected = F.filter(midpoints, lambda mid: (size > 0) & (mid < target))
        positions = transform(
            selected, lambda mid: _inverse_schedule_cdf(mid / target)
        ).alias("positions")
        plan_df = offsets_df.select(
            "key", "before", "size", "source_size", "target", positions
        )
        return scratch.keep(scratch.stage(plan_df))


def _aggregate_sources(sizes_df: DataFrame, curriculum: Curriculum) -> DataFrame:
    """Compute each source's size, ``schedule`` and ``demand`` (its cumulative integral)."""
    totals_df = sizes_df.groupBy("stream").agg(F.sum("size").alias("source_size"))
    ranked_df = with_position(
        totals_df.select("*", "stream.source"), [asc_nulls_last("source")]
    )
    weights = coalesce(curriculum.schedule.cast("array<double>"), lit([0.0, 0.0]))
    size_check = when(
        F.size(weights) < 2, raise_error("a schedule needs two weights or more")
    )
    schedule = transform(
        size_check.otherwise(weights), lambda weight: greatest(weight, lit(0.0))
    )
    sources_df = ranked_df.withColumnRenamed(POSITION, "source_rank").withColumn(
        "schedule", schedule
    )

    def integrate_schedule(weight: Column, index: Column) -> Column:
        total = aggregate(
            F.slice("schedule", 1, index + 1), lit(0.0), lambda acc, x: acc + x
        )
        return (total - (col("schedule")[0] + weight) / 2) / (F.size("schedule") - 1)

    demand = transform("schedule", integrate_schedule).alias("demand")
    return sources_df.select("stream", "source_size", "schedule", demand)


def _with_targets(sources_df: DataFrame, curriculum: Curriculum) -> DataFrame:
    """Add each source's ``target`` word count by water-filling.

    Words per unit of weight increase until the uncapped sources absorb the remaining budget.
    """
    weight = element_at("demand", -1)
    capacity = col("source_size") * curriculum.max_copies
    level = 0.0
    while True:
        is_capped = capacity <= weight * level
        remaining = F.sum(
            col("source_size") * curriculum.budget - capacity * is_capped.cast("int")
        )
        next_level = sources_df.agg(
            try_divide(remaining, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources_df.withColumn(
                "target", least(capacity.cast("double"), weight * level)
            )
        level = next_level


def _with_word_offsets(
    sizes_df: DataFrame, sources_df: DataFrame, seed: int, scratch: Scratch
) -> DataFrame:
    """Add the source columns and ``before``, each document's word offset in its shuffled source.

    Sources are bucketed so that each running sum covers only one bucket or the per-bucket totals.
    """
    sort_key = hash_uniform("key", lit(seed))
    bucket_keys = ["stream", "bucket"]
    num_buckets = _BUCKETS_PER_PARTITION * get_shuffle_partitions(sizes_df.sparkSession)
    bucketed_df = sizes_df.withColumn("bucket", floor(sort_key * num_buckets))
    totals_df = bucketed_df.groupBy(*bucket_keys).agg(F.sum("size").alias("words"))
    bucket_offset = F.sum("words").over(
        Window.partitionBy("stream").orderBy("bucket")
    ) - col("words")
    buckets_df = scratch.stage(
        totals_df.select(*bucket_keys, bucket_offset.alias("earlier")).join(
            sources_df, "stream"
        )
    )
    window = (
        Window.partitionBy(*bucket_keys)
        .orderBy(sort_key, "key")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    word_offset = col("earlier") + F.sum("size").over(window) - col("size")
    return bucketed_df.join(buckets_df, bucket_keys).withColumn("before", word_offset)


def _inverse_schedule_cdf(fraction: Column) -> Column:
    """Return the position, from 0 to 1, where a source reaches ``fraction`` of its total demand."""
    schedule = col("schedule")
    demand = col("demand")
    num_steps = F.size("schedule") - 1
    target_demand = fraction * element_at(demand, -1)
    step = greatest(F.size(F.filter(demand, lambda x: x < target_demand)) - 1, lit(0))
    residual = (target_demand - demand[step]) * num_steps
    weight = schedule[step]
    discriminant = greatest(
        weight * weight + 2 * (schedule[step + 1] - weight) * residual, lit(0.0)
    )
    return (step + 2 * residual / (weight + sqrt(discriminant))) / num_steps
