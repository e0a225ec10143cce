"""Reassemble multiline CSV records without requiring one task to read a whole file.

Files are read as splittable text. Only a line that cannot lie entirely inside a quoted field
can start or end a multiline record, so only these boundary candidates are compared with their
neighbours by line number. Single-line records are never sorted.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    explode,
    monotonically_increasing_id,
    sequence,
    sort_array,
    struct,
    when,
)

from starload.functions.csv import closes_quote, continues_quote, opens_quote
from starload.operators.timeline import with_slice, with_previous, with_row_number
from starload.runtime import Scratch, stage

_LINE_KEY = ["file", "number"]


def scan_lines(text_df: DataFrame) -> DataFrame:
    """Select each ``line`` with its ``file``, input ``split`` and order in the split (``place``)."""
    return text_df.select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("place"),
        "_metadata.file_name",
        col("value").alias("line"),
    )


def join_quoted_lines(lines: DataFrame) -> DataFrame:
    """Reassemble :func:`scan_lines` output into one (``file_name``, ``line``) row per record.

    An unterminated quote corrupts only its own line.
    """
    with Scratch(lines.sparkSession) as scratch:
        numbered = _with_line_numbers(scratch.keep(scratch.stage(lines)))
        multiline_index = scratch.keep(
            scratch.stage(_find_multiline_records(numbered, scratch))
        )
    sorted_lines = sort_array(collect_list(struct("number", "line")))
    multiline = numbered.join(multiline_index, _LINE_KEY).groupBy(
        "file", "file_name", "first"
    )
    multiline = multiline.agg(array_join(sorted_lines["line"], "\n").alias("line"))
    single_line = numbered.join(multiline_index, _LINE_KEY, "left_anti")
    return single_line.select("file_name", "line").unionByName(
        multiline.select("file_name", "line")
    )


def _with_line_numbers(lines: DataFrame) -> DataFrame:
    """Add per-file line numbers using offsets derived from each split's line count."""
    aggregations = count("*").alias("size"), F.max("place").alias("last")
    split_stats = lines.groupBy("file", "split").agg(*aggregations)
    cumulative_count = F.sum("size").over(Window.partitionBy("file").orderBy("split"))
    offsets = stage(
        split_stats.select(
            "file", "split", (cumulative_count - col("last")).alias("shift")
        )
    )
    line_number = col("place") + col("shift")
    return lines.join(offsets, ["file", "split"]).withColumn("number", line_number)


def _find_multiline_records(lines: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each line of a multiline record to the record's ``first`` line number."""
    line, order_by = col("line"), ["number"]
    quote_flags = opens_quote(line).alias("opens"), closes_quote(line).alias("closes")
    candidates = scratch.stage(
        lines.filter(~continues_quote(line)).select(*_LINE_KEY, *quote_flags)
    )
    candidates = with_row_number(
        with_slice(candidates, "file", order_by), "file", order_by, "rank"
    )
    candidates = with_previous(
        candidates, "file", order_by, "before", struct("number", "opens")
    )
    candidates = scratch.stage(candidates)

    # A line can match as both an end and a start. In a run of these, every other line ends a record.
    is_possible_end = (col("before.opens") & col("closes")).eqNullSafe(True)
    candidates = with_previous(
        candidates, "file", order_by, "chain", when(~is_possible_end, col("rank"))
    )
    record_ends = candidates.filter(
        is_possible_end & ((col("rank") - col("chain")) % 2 == 1)
    )
    first_line_number = col("before.number")
    line_numbers = explode(sequence(first_line_number, "number")).alias("number")
    return record_ends.select("file", first_line_number.alias("first"), line_numbers)
