"""Write a corpus as entropy-coded token ids, and read it back in parallel.

A corpus is a directory with two datasets. ``frequencies`` is the global token frequency table
used to encode every block. ``blocks`` has one row per independent block of whole documents: its
``start`` token offset in the corpus, its ``doc_ids`` and their ``lengths``, and the ``payload``
described in :mod:`starload.llm.rans`. Parquet is only a container, which lets Spark's own writer
commit the rows exactly once on any file system, even if executors are lost.
"""

import json
import os
from collections.abc import Iterator, Sequence
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, from_json, inline, lit, struct, xxhash64

from starload.llm.arrays import to_list_array, lengths_to_offsets
from starload.llm.documents import doc_id, text
from starload.llm.rans import RansCoder, scale_counts
from starload.llm.tasks import (
    WIDE_ROW_PARQUET_OPTIONS,
    Columns,
    Workspace,
    map_partitions,
    map_slices,
)
from starload.llm.tokenizing import WordCachingTokenizer
from starload.operators.skew import skew_sort

_DOCUMENTS_SCHEMA = "start long, doc_ids array<long>, lengths array<long>"
_TOKENIZED_SCHEMA = f"run int, {_DOCUMENTS_SCHEMA}, ids binary, counts array<struct<id: int, count: long>>"
_BLOCKS_SCHEMA = f"{_DOCUMENTS_SCHEMA}, payload binary"
_FREQUENCIES_SCHEMA = "id int, frequency int"


def get_tokenizer_path(name: str) -> Path:
    """Return the path of the named tokenizer file under ``TOKENIZER_DIR``."""
    return Path(os.environ["TOKENIZER_DIR"], name)


def write_token_files(
    documents_df: DataFrame,
    corpus_dir: str,
    tokenizer_file: str | Path,
    eos_id: int,
    order_by: Sequence[Column | str] = ("doc_id",),
    block_bytes: int = 4 << 20,
) -> None:
    """Write each text's token ids, followed by ``eos_id``, to a new directory in sorted order.

    A block holds about ``block_bytes`` of text, or a single longer text unsplit. A null or empty
    text produces only ``eos_id``. Nulls sort first, ties are broken by a hash of the text, and
    duplicate rows are preserved. Columns other than ``doc_id``, ``text`` and the sort keys are
    ignored. Empty input produces a corpus with no blocks.
    """
    spark = documents_df.sparkSession
    tokenizer = WordCachingTokenizer(Path(tokenizer_file).read_text(encoding="utf-8"))
    if not 0 <= eos_id <= np.iinfo(tokenizer.id_type).max:
        raise ValueError(f"the end id {eos_id} is out of range for this tokenizer")
    df = documents_df.select(struct(*order_by).alias("order"), doc_id(), text())
    df = skew_sort(df.withColumn("digest", xxhash64("text")), ["order", "digest"])
    map_fn = partial(_tokenize, spark.sparkContext.broadcast(tokenizer), eos_id)
    with Workspace(spark) as scratch:
        tokenized_df = map_partitions(
            df.select("doc_id", "text"), map_fn, _TOKENIZED_SCHEMA, block_bytes
        )
        tokenized_df = scratch.stage(tokenized_df)
        frequencies = _frequencies(tokenized_df)
        start = (
            _compute_partition_offsets(tokenized_df)[col("run")] + col("start")
        ).alias("start")
        map_fn = partial(
            _encode_blocks,
            spark.sparkContext.broadcast(RansCoder(frequencies)),
            tokenizer.id_type,
        )
        blocks_df = map_slices(
            tokenized_df.select(start, "doc_ids", "lengths", "ids"),
            map_fn,
            _BLOCKS_SCHEMA,
        )
        blocks_df.write.options(compression="none", **WIDE_ROW_PARQUET_OPTIONS).parquet(
            f"{corpus_dir}/blocks"
        )
    # Write the frequency table last so that its presence marks the corpus as complete.
    table = pa.table({"id": np.arange(len(frequencies)), "frequency": frequencies})
    spark.createDataFrame(table, _FREQUENCIES_SCHEMA).coalesce(1).write.parquet(
        f"{corpus_dir}/frequencies"
    )


def read_token_files(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset in the corpus, ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers. A corrupt block fails the read.
    """
    table = (
        spark.read.schema(_FREQUENCIES_SCHEMA)
        .parquet(f"{corpus_dir}/frequencies")
        .toArrow()
    )
    coder = spark.sparkContext.broadcast(
        RansCoder(table.sort_by("id")["frequency"].to_numpy())
    )
    blocks_df = spark.read.schema(_BLOCKS_SCHEMA).parquet(f"{corpus_dir}/blocks")
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return map_partitions(blocks_df, partial(_decode_blocks, coder), schema)


def _tokenize(
    tokenizer: Broadcast, eos_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield one row per tokenized block, with a start offset relative to its sorted partition."""
    partition_id = TaskContext.get().partitionId()
    start = 0
    for batch in batches:
        ids, offsets = tokenizer.value.encode(batch["text"])
        ids = np.insert(ids, offsets[1:], eos_id)
        counts = np.bincount(ids)
        distinct_ids = np.flatnonzero(counts).astype(np.int32)
        token_counts = pa.StructArray.from_arrays(
            [distinct_ids, counts[distinct_ids]], ["id", "count"]
        )
        doc_ids, lengths, token_counts = (
            to_list_array(values, np.array([0, len(values)]))
            for values in (batch["doc_id"], np.diff(offsets) + 1, token_counts)
        )
        yield [partition_id], [start], doc_ids, lengths, [ids.tobytes()], token_counts
        start += len(ids)


def _frequencies(tokenized_df: DataFrame) -> np.ndarray:
    totals = tokenized_df.select(inline("counts")).groupBy("id").sum("count").toArrow()
    ids, counts = (column.to_numpy() for column in totals.columns)
    return scale_counts(np.bincount(ids, counts, minlength=1))


def _compute_partition_offsets(tokenized_df: DataFrame) -> Column:
    """Return an array column with the global token offset of each sorted partition."""
    lengths_df = tokenized_df.select("run", explode("lengths").alias("length"))
    sizes = dict(lengths_df.groupBy("run").sum("length").collect())
    offsets = lengths_to_offsets(
        [sizes.get(partition_id, 0) for partition_id in range(max(sizes, default=0))]
    )
    return from_json(lit(json.dumps(offsets.tolist())), "array<long>")


def _encode_blocks(
    coder: Broadcast, id_type: np.dtype, blocks: pa.RecordBatch
) -> Columns:
    ids = (np.frombuffer(block_ids.as_buffer(), id_type) for block_ids in blocks["ids"])
    return (
        blocks["start"],
        blocks["doc_ids"],
        blocks["lengths"],
        list(map(coder.value.encode, ids)),
    )


def _decode_blocks(
    coder: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for blocks in batches:
        for start, doc_ids, lengths, payload in zip(*blocks.columns):
            ids, offsets = coder.value.decode(payload.as_py()), lengths_to_offsets(
                lengths.values.to_numpy()
            )
            documents = [
                token_ids.tobytes() for token_ids in np.split(ids, offsets[1:-1])
            ]
            yield doc_ids.values, start.as_py() + offsets[
                :-1
            ], lengths.values, documents
