"""Exact Jaccard self-join on word n-grams, computed as a blocked sparse matrix product.

Given the document-by-n-gram incidence matrix A, ``A @ A.T`` contains all pairwise overlaps. A pair
matches if its overlap reaches a bound determined by the two set sizes. Nearly all pairs fall far
below that bound, so rows are first partitioned into candidate groups (the ``family`` column) such
that no match spans two groups, and only blocks within a group are multiplied.

Candidate groups also rely on set sizes. At threshold t, matching sets differ in at most
d = size * (1 - t) / t n-grams, so when the n-grams are hashed into more than d parts, at most d
parts differ. Under any fixed ordering of parts, the two sets' prefixes of d + 1 parts must then
share a part (Deng et al., "An Efficient Partition Based Method for Exact Set Similarity Joins",
2015). Parts with many rare n-grams sort first, so boilerplate does not merge unrelated documents
into one group.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_min,
    col,
    collect_set,
    count,
    explode,
    greatest,
    lit,
)
from xxhash import xxh3_128_digest

from starload.llm.arrays import (
    GOLDEN_RATIO_64,
    to_list_array,
    lengths_to_offsets,
    mix64,
    offsets_to_segment_ids,
    concat_ranges,
    find_run_starts,
)
from starload.llm.documents import (
    KEY_TYPE,
    to_keyed_rows,
    deduplicate_by_key,
    row_key,
    text,
)
from starload.llm.similarity import (
    group_exact_duplicates,
    compare_in_tiles,
    with_node_ids,
    with_components,
)
from starload.llm.tasks import Columns, Workspace, map_slices, aggregate_array
from starload.llm.words import Words
from starload.operators.components import connected_components
from starload.operators.skew import skew_join

_COUNTER_BITS = 20
_SPARE_PARTS = 1.25
_DEALS = 6
_RARE_WEIGHT = 16
_DENSE_SPEEDUP = 128
_CELLS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class JaccardJoinConfig:
    """Settings for the Jaccard self-join.

    Documents match if their sets of ``ngram``-word shingles have a Jaccard similarity of at least
    ``threshold``.

    A block holds about ``block_rows`` documents or ``block_entries`` n-grams, whichever is reached
    first. Both settings limit task memory and do not affect results.
    """

    ngram: int = 5
    threshold: float = 0.8
    block_rows: int = 1024
    block_entries: int = 400_000

    def __post_init__(self) -> None:
        if self.ngram < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "ngram must be positive, and threshold above 0 and at most 1"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as ``(numerator, denominator)``, for exact integer comparisons."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def incidence(self, rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the incidence matrix in CSR form, as n-gram hashes and row offsets."""
        return Words.lowered(rows["text"]).ngram_sets(self.ngram, keep_short=True)


def cluster_similar_documents(
    documents: DataFrame, config: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each input row.

    ASCII letters are lowercased. A text shorter than one n-gram counts as a single n-gram, while
    null or empty texts have none and never match. Long texts are not truncated, and the threshold
    is inclusive. ``component_id`` is the minimum ID in the connected component, and is null only
    if all its IDs are null. Rows with null or non-unique IDs are treated as separate documents, so
    duplicate rows match each other. Other columns are ignored, and empty input returns no rows.
    """
    clustered = _cluster_rows(documents, config)
    return clustered.select("key.doc_id", "n_shingles", "component_id", "n_links")


def drop_near_duplicates(
    documents: DataFrame, config: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Keep the lowest-ID document in each :func:`cluster_similar_documents` component, unchanged.

    Duplicate rows are kept once. Different texts that tie for the lowest ID, or whose IDs are all
    null, cannot be ranked by ID and are all kept. Texts with no words are also kept.
    """
    clustered = _cluster_rows(documents, config)
    canonical_keys = clustered.filter(
        col("key.doc_id").eqNullSafe(col("component_id"))
    ).select("key")
    return deduplicate_by_key(
        to_keyed_rows(documents).join(canonical_keys, "key", "left_semi")
    ).select("row.*")


def compute_blocking_keys(
    config: JaccardJoinConfig,
    ngrams: np.ndarray,
    weights: np.ndarray,
    offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return blocking keys (part hashes) and per-set offsets. Matching sets always share a key.

    An empty prefix part would merge a fixed fraction of all short texts into one candidate group.
    If two sets collide only on an empty part, both have one, so both are rehashed and collide in
    a later round instead. The final round keeps its empty parts so that no match is missed.
    """
    num_sets = len(offsets) - 1
    active_sets = np.arange(num_sets)
    key_set_indices = []
    keys = []
    for hash_round in range(1, _DEALS + 1):
        set_indices, hashes, rarity = _compute_prefix_parts(
            config, ngrams, weights, offsets
        )
        keep_mask = (rarity > 0) | (hash_round == _DEALS)
        key_set_indices.append(active_sets[set_indices[keep_mask]])
        keys.append(hashes[keep_mask])
        if keep_mask.all():
            break
        rehash_indices = np.unique(set_indices[~keep_mask])
        active_sets = active_sets[rehash_indices]
        sizes = np.diff(offsets)[rehash_indices]
        ngram_indices = concat_ranges(offsets[rehash_indices], sizes)
        ngrams = mix64(ngrams[ngram_indices])
        weights = weights[ngram_indices]
        offsets = lengths_to_offsets(sizes)
    key_set_indices = np.concatenate(key_set_indices)
    order = np.argsort(key_set_indices, kind="stable")
    return np.concatenate(keys)[order], lengths_to_offsets(
        np.bincount(key_set_indices, minlength=num_sets)
    )


def overlap_counts(
    left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    """Compute pairwise overlaps between two incidence matrix blocks as ``left @ right.T``.

    Columns shared by many rows are multiplied as dense panels. Each remaining column increments
    the counts of the few row pairs that share it.
    """
    vocabulary, columns = np.unique(
        np.concatenate([left[0], right[0]]), return_inverse=True
    )
    left_block = _CscBlock(columns[: len(left[0])], left[1], len(vocabulary))
    right_block = _CscBlock(columns[len(left[0]) :], right[1], len(vocabulary))
    overlaps = np.zeros((left_block.height, right_block.height), np.int64)
    pair_counts = left_block.counts * right_block.counts
    is_dense = pair_counts * _DENSE_SPEEDUP > overlaps.size

    dense_cols = np.flatnonzero(is_dense)
    panel_width = _CELLS_PER_BATCH // max(overlaps.shape) + 1
    for panel_cols in np.split(
        dense_cols, range(panel_width, len(dense_cols), panel_width)
    ):
        overlaps += (
            left_block.panel(panel_cols) @ right_block.panel(panel_cols).T
        ).astype(np.int64)

    sparse_cols = np.flatnonzero(~is_dense & (pair_counts > 0))
    for batch_cols in np.split(
        sparse_cols,
        find_run_starts(np.cumsum(pair_counts[sparse_cols]) // _CELLS_PER_BATCH)[1:],
    ):
        entry_cols = np.repeat(batch_cols, left_block.counts[batch_cols])
        row_starts = np.repeat(
            left_block.rows(batch_cols) * right_block.height,
            right_block.counts[entry_cols],
        )
        np.add.at(overlaps.ravel(), row_starts + right_block.rows(entry_cols), 1)
    return overlaps


class _CscBlock:
    """A block of the incidence matrix in compressed sparse column (CSC) format."""

    def __init__(self, columns: np.ndarray, offsets: np.ndarray, width: int):
        self.height = len(offsets) - 1
        self.counts = np.bincount(columns, minlength=width)
        self._starts = lengths_to_offsets(self.counts)
        self._rows = offsets_to_segment_ids(offsets)[np.argsort(columns, kind="stable")]

    def rows(self, columns: np.ndarray) -> np.ndarray:
        return self._rows[concat_ranges(self._starts[columns], self.counts[columns])]

    def panel(self, columns: np.ndarray) -> np.ndarray:
        panel = np.zeros((self.height, len(columns)), np.float32)
        panel[
            self.rows(columns), np.repeat(np.arange(len(columns)), self.counts[columns])
        ] = 1
        return panel


def _cluster_rows(documents: DataFrame, config: JaccardJoinConfig) -> DataFrame:
    spark = documents.sparkSession
    texts = documents.select(row_key(), text())
    is_rare = spark.sparkContext.broadcast(_find_rare_counters(texts, config))
    schema = f"key {KEY_TYPE}, n_shingles long, fingerprint binary, parts array<long>"
    signatures = map_slices(
        texts, partial(_compute_set_signatures, config, is_rare), schema
    )
    with Workspace(spark) as workspace:
        rows = workspace.stage(
            with_node_ids(signatures).withColumn("id", col("key.doc_id"))
        )
        duplicate_groups = workspace.stage(group_exact_duplicates(rows))
        distinct_sets = rows.join(duplicate_groups.select("node", "copies"), "node")
        candidates = distinct_sets.join(
            _build_candidate_groups(distinct_sets, workspace), "node"
        ).join(texts, "key")
        candidates = workspace.stage(
            candidates.select("family", "node", "copies", "n_shingles", "text")
        )
        row_weight = greatest(
            col("n_shingles") / config.block_entries, lit(1 / config.block_rows)
        )
        forests = compare_in_tiles(
            candidates, ["family"], row_weight, partial(_match_pairs, config), workspace
        )
        forests = workspace.stage(forests)
        workspace.release(candidates)
        clustered = with_components(
            rows.drop("parts"), duplicate_groups, forests, workspace
        )
        return workspace.result(
            clustered.select("key", "n_shingles", "component_id", "n_links")
        )


def _counter_indices(ngrams: np.ndarray) -> np.ndarray:
    return (ngrams & ((1 << _COUNTER_BITS) - 1)).view(np.int64)


def _find_rare_counters(texts: DataFrame, config: JaccardJoinConfig) -> np.ndarray:
    """Count n-grams in a fixed number of hash buckets and flag those that aren't heavy hitters."""

    def update_counts(counts: np.ndarray, rows: pa.RecordBatch) -> None:
        np.add.at(
            counts,
            _counter_indices(Words.lowered(rows["text"]).ngrams(config.ngram)[0]),
            1,
        )

    counts = aggregate_array(texts.select("text"), update_counts, 1 << _COUNTER_BITS)
    return counts <= 2 * counts.mean() + 8


def _compute_set_signatures(
    config: JaccardJoinConfig, is_rare: Broadcast, rows: pa.RecordBatch
) -> Columns:
    """Return the row key, size, fingerprint and blocking keys of each n-gram set."""
    ngrams, offsets = config.incidence(rows)
    sizes = np.diff(offsets)
    fingerprints = [
        xxh3_128_digest(ngram_set) if len(ngram_set) else None
        for ngram_set in np.split(ngrams, offsets[1:-1])
    ]
    weights = np.where(is_rare.value[_counter_indices(ngrams)], _RARE_WEIGHT, 1)
    return (
        rows["key"],
        sizes,
        fingerprints,
        to_list_array(*compute_blocking_keys(config, ngrams, weights, offsets)),
    )


def _compute_prefix_parts(
    config: JaccardJoinConfig,
    ngrams: np.ndarray,
    weights: np.ndarray,
    offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the set index, hash and rarity weight of each prefix part.

    Each set is split into a power-of-two number of parts, once for its own size and once for each
    higher part count that a larger matching set could use.
    """
    (numerator, denominator), sizes = config.ratio, np.diff(offsets)

    def max_differences(size: np.ndarray) -> np.ndarray:
        return size * (denominator - numerator) // numerator

    def part_bits(size: np.ndarray) -> np.ndarray:
        return np.frexp(_SPARE_PARTS * (max_differences(size) + 1))[1].astype(np.int64)

    # A set that allows no differences only matches exact duplicates, which are merged separately.
    split_counts = (
        part_bits(sizes * denominator // numerator) - part_bits(sizes) + 1
    ) * (max_differences(sizes) > 0)
    split_sets = offsets_to_segment_ids(lengths_to_offsets(split_counts))
    bits = concat_ranges(part_bits(sizes), split_counts)
    split_sizes = sizes[split_sets]
    part_offsets = lengths_to_offsets(1 << bits)

    ngram_indices = concat_ranges(offsets[split_sets], split_sizes)
    part_indices = (
        ngrams[ngram_indices] >> np.repeat(64 - bits, split_sizes).view(np.uint64)
    ).view(np.int64)
    part_indices += np.repeat(part_offsets[:-1], split_sizes)
    hashes = mix64(
        concat_ranges(1 << bits, 1 << bits).view(np.uint64) * GOLDEN_RATIO_64
    )
    np.add.at(hashes, part_indices, ngrams[ngram_indices])
    rarity = np.bincount(part_indices, weights[ngram_indices], len(hashes)).astype(
        np.int64
    )

    order = np.argsort(
        (offsets_to_segment_ids(part_offsets) << 32) - rarity, kind="stable"
    )
    prefix_indices = order[
        concat_ranges(part_offsets[:-1], max_differences(split_sizes) + 1)
    ]
    set_indices = np.repeat(split_sets, max_differences(split_sizes) + 1)
    return set_indices, hashes[prefix_indices].view(np.int64), rarity[prefix_indices]


def _build_candidate_groups(
    distinct_sets: DataFrame, workspace: Workspace
) -> DataFrame:
    """Group sets into connected components by linking each to the lowest node per blocking key."""
    sets = workspace.stage(distinct_sets.select("node", "parts"))
    parts = sets.select("node", explode("parts").alias("part"))
    part_stats = parts.groupBy("part").agg(
        F.min("node").alias("first"), count("*").alias("sets")
    )
    shared_parts = workspace.stage(part_stats.filter("sets > 1").drop("sets"))
    neighbors = (
        skew_join(parts, shared_parts, ["part"], "inner")
        .filter("node != first")
        .groupBy("node")
    )
    # Linking each neighborhood to its minimum node does one connected-components step up front.
    neighbors = neighbors.agg(
        array_append(collect_set("first"), col("node")).alias("nodes")
    )
    neighbors = neighbors.select("nodes", array_min("nodes").alias("least"))
    edges = workspace.stage(neighbors.select(explode("nodes").alias("node"), "least"))
    workspace.release(sets, shared_parts)
    return connected_components(edges).toDF("node", "family")


def _match_pairs(
    config: JaccardJoinConfig, left: pa.RecordBatch, right: pa.RecordBatch
) -> np.ndarray:
    left_sets = config.incidence(left)
    right_sets = left_sets if right is left else config.incidence(right)
    numerator, denominator = config.ratio
    size_sums = np.add.outer(np.diff(left_sets[1]), np.diff(right_sets[1]))
    return (
        overlap_counts(left_sets, right_sets) * (numerator + denominator)
        >= size_sums * numerator
    )
