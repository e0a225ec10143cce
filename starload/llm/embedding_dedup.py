"""Cluster near-duplicate embeddings: retrieve by binary code, then rerank by exact cosine.

Each distinct vector is indexed in every Hamming table of a :class:`BinaryCoder`. Vectors in the
same bucket whose full codes are within the Hamming radius become candidates, which are verified
using the original vectors. To avoid double counting, a pair is only counted in the first table
where it collides.
"""

from dataclasses import dataclass
from functools import partial
from math import ceil, log2

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    forall,
    lit,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from starload.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from starload.llm.binary_codes import BinaryCoder, fit_coder
from starload.llm.documents import hash_uniform, sample_prefilter
from starload.llm.similarity import (
    group_exact_duplicates,
    compare_in_tiles,
    with_node_ids,
    with_components,
)
from starload.llm.tasks import Columns, Workspace, map_slices

_KEY_BITS = (8, 40)


@dataclass(frozen=True)
class EmbeddingDedupConfig:
    """Settings for embedding deduplication.

    Vectors match if their cosine similarity is at least ``cosine``. A pair exactly at the
    threshold is found with probability ``recall``.

    The coder is fitted on at most ``sample_rows`` vectors. LSH keys are sized for about
    ``bucket_rows`` vectors per bucket in the largest label group. Oversized buckets are compared
    in blocks of about ``block_rows``, so no bucket is truncated.
    """

    cosine: float = 0.98
    recall: float = 0.999
    sample_rows: int = 4096
    bucket_rows: int = 32
    block_rows: int = 1024

    def __post_init__(self) -> None:
        if not (0 < self.cosine <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "cosine must be above 0 and at most 1, and recall between 0 and 1"
            )


def cluster_similar_embeddings(
    embeddings: DataFrame, config: EmbeddingDedupConfig = EmbeddingDedupConfig()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    ``embeddings`` must have ``vec_id``, ``embedding`` and ``label``. Only vectors with the same
    dimension and non-null label are compared, in double precision, and the threshold is inclusive.
    Vectors that are null, empty or zero, or contain null or non-finite values, never match.
    ``component_id`` is the minimum ID in the connected component, and rows with that ID are marked
    ``kept``. IDs may be null or non-unique, and duplicate rows match each other. Other columns are
    ignored, and empty input returns no rows.
    """
    with Workspace(embeddings.sparkSession) as workspace:
        rows = workspace.stage(with_node_ids(_with_fingerprint(embeddings)))
        duplicate_groups = workspace.stage(group_exact_duplicates(rows))
        distinct_vectors = rows.join(duplicate_groups.select("node", "copies"), "node")
        distinct_vectors = workspace.stage(
            distinct_vectors.select("node", "copies", "label", "length", "vector")
        )
        coder = _fit_binary_coder(distinct_vectors, config)

        schema = f"{distinct_vectors.schema.toNullable().toDDL()}, keys array<long>"
        encoded = workspace.stage(
            map_slices(distinct_vectors, partial(_with_lsh_keys, coder), schema)
        )
        bucketed = encoded.select("*", posexplode("keys").alias("table", "bucket"))
        bucket_cols = ["label", "length", "table", "bucket"]
        row_weight = lit(1 / config.block_rows)
        match_fn = partial(_match_pairs, coder.radius, config.cosine)
        forests = compare_in_tiles(
            bucketed, bucket_cols, row_weight, match_fn, workspace
        )
        ids = rows.select("id", "fingerprint")
        clustered = with_components(
            ids, duplicate_groups, workspace.stage(forests), workspace
        )
        clustered = clustered.withColumn(
            "kept", col("id").eqNullSafe(col("component_id"))
        )
        result = clustered.select(
            col("id").alias("vec_id"), "n_links", "component_id", "kept"
        )
        return workspace.result(result)


def _with_fingerprint(embeddings: DataFrame) -> DataFrame:
    """Fingerprint each valid vector with two 64-bit hashes to identify exact duplicates."""
    vector = col("embedding")
    label = col("label").cast("string")
    # Floats are only widened to double inside tasks, which halves the vector data shuffled.
    if embeddings.select(vector).dtypes[0][1] != "array<float>":
        vector = vector.cast("array<double>")
    is_finite = forall(
        vector, lambda value: (F.abs(value) < float("inf")).eqNullSafe(True)
    )
    is_valid = label.isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    hashes = xxhash64(label, vector).alias("high"), xxhash64(vector, label).alias("low")
    return embeddings.select(
        col("vec_id").cast("long").alias("id"),
        when(is_valid, struct(*hashes)).alias("fingerprint"),
        label.alias("label"),
        size(vector).alias("length"),
        vector.alias("vector"),
    )


def _fit_binary_coder(
    distinct_vectors: DataFrame, config: EmbeddingDedupConfig
) -> BinaryCoder:
    """Fit a coder on vectors with the largest group's dimension, sizing keys for that group."""
    group_counts = distinct_vectors.groupBy("label", "length").count()
    dim_stats = group_counts.groupBy("length").agg(
        F.max("count").alias("largest"), F.sum("count")
    )
    dim, max_group_size, row_count = dim_stats.orderBy(
        desc("largest"), "length"
    ).first() or (1, 1, 0)
    keyed_vectors = distinct_vectors.filter(col("length") == dim).select(
        hash_uniform("vector").alias("lot"), "vector"
    )
    prefiltered = keyed_vectors.filter(
        sample_prefilter(col("lot"), config.sample_rows, row_count)
    )
    sample = (
        prefiltered.orderBy("lot").limit(config.sample_rows).toArrow().sort_by("lot")
    )
    key_bits = int(np.clip(ceil(log2(max_group_size / config.bucket_rows)), *_KEY_BITS))
    unit_vectors = _to_unit_vectors(sample["vector"].combine_chunks(), dim)
    return fit_coder(unit_vectors, config.cosine, config.recall, key_bits)


def _to_unit_vectors(vectors: pa.ListArray, dim: int) -> np.ndarray:
    """L2-normalize vectors, then zero-pad or wrap them (summing overlaps) to ``dim`` dimensions."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = vectors.flatten().to_numpy().astype(np.float64)
    offsets = lengths_to_offsets(lengths)
    row_indices = offsets_to_segment_ids(offsets)
    values = values / np.maximum.reduceat(np.abs(values), offsets[:-1])[row_indices]
    values /= np.sqrt(np.add.reduceat(values * values, offsets[:-1]))[row_indices]
    flat_indices = row_indices * dim + concat_ranges(0, lengths) % dim
    return np.bincount(flat_indices, values, len(vectors) * dim).reshape(-1, dim)


def _with_lsh_keys(coder: BinaryCoder, rows: pa.RecordBatch) -> Columns:
    keys = coder.keys(_to_unit_vectors(rows["vector"], len(coder.mean)))
    return *rows.columns, to_list_array(
        keys.ravel(), coder.tables * np.arange(len(rows) + 1)
    )


def _match_pairs(
    radius: int, min_cosine: float, left: pa.RecordBatch, right: pa.RecordBatch
) -> np.ndarray:
    """Flag pairs that first collide in this table and pass the Hamming and cosine thresholds."""
    current_table = left["table"][0].as_py()
    distances = np.zeros((len(left), len(right)), np.uint16)
    is_first_collision = np.ones(distances.shape, bool)
    for table_index, keys in enumerate(
        zip(_to_matrix(left["keys"]).T, _to_matrix(right["keys"]).T)
    ):
        differing_bits = np.bitwise_xor.outer(*keys)
        distances += np.bitwise_count(differing_bits)
        if table_index < current_table:
            is_first_collision &= differing_bits != 0
    matches = is_first_collision & (distances <= radius)

    rows = np.flatnonzero(matches.any(axis=1))
    columns = np.flatnonzero(matches.any(axis=0))
    left_vectors = _rescale_vectors(_to_matrix(left["vector"])[rows])
    right_vectors = _rescale_vectors(_to_matrix(right["vector"])[columns])
    norms = np.sqrt(
        np.multiply.outer(
            (left_vectors * left_vectors).sum(axis=1),
            (right_vectors * right_vectors).sum(axis=1),
        )
    )
    matches[np.ix_(rows, columns)] &= (
        left_vectors @ right_vectors.T / norms >= min_cosine
    )
    return matches


def _to_matrix(lists: pa.ListArray) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale exactly by powers of two so squares don't overflow or underflow."""
    exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    return np.ldexp(vectors.astype(np.float64), -exponents)
