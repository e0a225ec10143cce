"""Find benchmark items inside documents by size-partitioned MinHash containment search.

A short item and a long document that holds all of it have a Jaccard similarity near zero, so
their MinHash signatures would not meet. As in LSH Ensemble (Zhu et al., 2016), the items are
therefore partitioned by size. For each partition a document is cut into windows as long as that
partition's largest items, and each window gets a signature. That turns the containment threshold
into a floor under the chance that one hash function agrees, from which the partition's number
of hash functions follows. Candidates are then verified against the whole document.

A small benchmark is broadcast as one index. A larger one stays on the executors, where the
signatures of items and windows meet in a join.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    octet_length,
    pmod,
    shiftright,
    struct,
    when,
    xxhash64,
)

from starload.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    mix64,
    offsets_to_segment_ids,
    concat_ranges,
    find_run_starts,
)
from starload.llm.documents import KEY_TYPE, row_key, text, exclude_by_key
from starload.llm.tasks import Columns, Workspace, map_partitions, map_slices
from starload.llm.words import Words
from starload.operators.skew import skew_join
from starload.runtime import stage

_LEAKS_SCHEMA = f"key {KEY_TYPE}, item_id long, containment double"
_ITEM_TYPE = "struct<item_id: long, digest: long>"
_SIGNATURE_SCHEMA = "window long, function long, value long"
_MIN_WINDOW_BITS = 4
_FILTER_WORDS = 1 << 21
# An item's signature takes about as much memory as the n-grams of this many bytes of text.
_SIGNATURE_LOAD = 400


@dataclass(frozen=True)
class DecontaminationConfig:
    """Settings for benchmark contamination detection.

    A leak is a document containing at least ``threshold`` of an item's n-grams of ``ngram`` words.
    A leak exactly at the threshold is missed with probability at most ``miss_rate``. Benchmarks up
    to ``shard_bytes`` are broadcast. Larger ones are joined and verified in shards of that size,
    so the broadcast size and the number of passes over the documents stay bounded.
    """

    ngram: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-6
    shard_bytes: int = 16 << 20

    def __post_init__(self) -> None:
        if self.ngram < 1 or not (0 < self.threshold <= 1 and 0 < self.miss_rate < 1):
            raise ValueError(
                "ngram must be positive, and threshold and miss_rate be shares"
            )


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``item_id`` and exact ``containment`` for each document-item match.

    ``benchmark`` must have ``item_id`` and ``text``. Case and ASCII punctuation are ignored. On
    either side, texts that are null or shorter than one n-gram never match, and long texts are
    not truncated. IDs may be null or non-unique. Duplicate documents are reported once per row,
    while items are deduplicated. Other columns are ignored. If either input is empty, so is the
    result.
    """
    return _find_leaks_by_key(documents, benchmark, config).select(
        "key.doc_id", "item_id", "containment"
    )


def flag_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and the match count ``n_items`` per input row.

    ``item_id`` and ``containment`` describe the :func:`find_leaks` match with the highest
    containment, with ties broken by lowest ID. Both are null for uncontaminated documents.
    """
    top_match = F.min(
        struct((-col("containment")).alias("rank"), "item_id", "containment")
    )
    leaks = _find_leaks_by_key(documents, benchmark, config).distinct().groupBy("key")
    summary = leaks.agg(count("*").alias("n_items"), top_match.alias("worst"))
    joined = documents.select(row_key()).join(summary, "key", "left")
    return joined.select(
        "key.doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        "worst.item_id",
        "worst.containment",
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return the documents with no :func:`find_leaks` matches, preserving all columns."""
    return exclude_by_key(documents, _find_leaks_by_key(documents, benchmark, config))


def _find_leaks_by_key(
    documents: DataFrame, benchmark: DataFrame, config: DecontaminationConfig
) -> DataFrame:
    texts = documents.select(row_key(), text())
    items = benchmark.select(col("item_id").cast("long"), text()).distinct()
    num_shards = _shard_count(items, config.shard_bytes)
    if num_shards > 1:
        return _find_leaks_with_join(texts, items, num_shards, config)
    index = documents.sparkSession.sparkContext.broadcast(
        _BenchmarkIndex(items.toArrow(), config)
    )
    leaks = stage(map_slices(texts, partial(_search, index), _LEAKS_SCHEMA))
    index.destroy()
    return leaks


def _shard_count(items: DataFrame, shard_bytes: int) -> int:
    """Return a shard count that keeps all but single-item shards within ``shard_bytes``."""
    estimated_bytes = F.sum(coalesce(octet_length("text"), lit(0)) + _SIGNATURE_LOAD)
    item_hash = xxhash64("item_id", "text")
    num_shards = 1
    while True:
        shard = pmod(item_hash, lit(num_shards))
        splittable_bytes = when(
            F.min(item_hash) < F.max(item_hash), estimated_bytes
        ).alias("load")
        max_bytes = (
            items.groupBy(shard).agg(splittable_bytes).agg(F.max("load")).first()[0]
            or 0
        )
        if max_bytes <= shard_bytes:
            return num_shards
        num_shards = ceil(num_shards * max_bytes / shard_bytes)


def _search(index: Broadcast, documents: pa.RecordBatch) -> Columns:
    doc_indices, item_indices, containment = index.value.leaks(documents["text"])
    return (
        documents["key"].take(doc_indices),
        index.value.item_ids.take(item_indices),
        containment,
    )


def _find_leaks_with_join(
    texts: DataFrame, items: DataFrame, num_shards: int, config: DecontaminationConfig
) -> DataFrame:
    """Find leaks in two passes: compute window signatures, then verify the candidates."""
    item_key = (
        struct("item_id", xxhash64("item_id", "text")).cast(_ITEM_TYPE).alias("item")
    )
    with Workspace(texts.sparkSession) as workspace:
        items = workspace.stage(items.select(item_key, "text"))
        sizes = map_slices(
            items, partial(_compute_item_sizes, config), "window long, size long"
        )
        min_sizes = (
            sizes.filter(col("size") > 0).groupBy("window").min("size").collect()
        )
        multipliers_by_window = {
            window_size: _multipliers(window_size, size, config)
            for window_size, size in min_sizes
        }
        minhash_fn = partial(_minhash_items, multipliers_by_window, config)
        item_signatures = workspace.stage(
            map_partitions(items, minhash_fn, f"item {_ITEM_TYPE}, {_SIGNATURE_SCHEMA}")
        )

        signature_filter = texts.sparkSession.sparkContext.broadcast(
            _build_signature_filter(item_signatures)
        )
        minhash_fn = partial(
            _minhash_windows, multipliers_by_window, config, signature_filter
        )
        window_signatures = workspace.stage(
            map_partitions(texts, minhash_fn, f"key {KEY_TYPE}, {_SIGNATURE_SCHEMA}")
        )
        signature_filter.destroy()

        collisions = skew_join(
            window_signatures, item_signatures, ["window", "function", "value"], "inner"
        )
        pairs = workspace.stage(collisions.select("key", "item").distinct())
        workspace.release(window_signatures, item_signatures)
        shard = pmod("item.digest", lit(num_shards))
        candidate_items = skew_join(pairs, items, ["item"], "inner").groupBy(
            "key", shard
        )
        candidate_items = candidate_items.agg(
            collect_list(struct("item.item_id", "text")).alias("items")
        )
        candidates = texts.join(candidate_items.select("key", "items"), "key")
        return workspace.result(
            map_partitions(
                candidates, partial(_verify_candidates, config), _LEAKS_SCHEMA
            )
        )


def _compute_item_sizes(
    config: DecontaminationConfig, items: pa.RecordBatch
) -> Columns:
    sizes = np.diff(Words.normalized(items["text"]).ngram_sets(config.ngram)[1])
    return _window_sizes(sizes), sizes


def _minhash_items(
    multipliers_by_window: dict[int, np.ndarray],
    config: DecontaminationConfig,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    for items in batches:
        ngrams, offsets = Words.normalized(items["text"]).ngram_sets(config.ngram)
        sizes = np.diff(offsets)
        for window_size, item_indices in _group_by_window_size(sizes).items():
            item_ngrams = ngrams[
                concat_ranges(offsets[item_indices], sizes[item_indices])
            ]
            minhashes = _compute_minhash_signatures(
                item_ngrams,
                lengths_to_offsets(sizes[item_indices])[:-1],
                multipliers_by_window[window_size],
            ).ravel()
            hash_indices, positions = np.divmod(
                np.arange(len(minhashes)), len(item_indices)
            )
            signature = (
                np.full(len(minhashes), window_size),
                hash_indices,
                minhashes.astype(np.int64),
            )
            yield items["item"].take(item_indices[positions]), *signature


def _build_signature_filter(item_signatures: DataFrame) -> np.ndarray:
    """Build a fixed-size bitset of item MinHash values to prune non-matches before the join."""
    word_index = shiftright("value", 6) % _FILTER_WORDS
    bits = (
        item_signatures.groupBy(word_index)
        .agg(expr("bit_or(shiftleft(1L, int(value % 64)))"))
        .toArrow()
    )
    bitset = np.zeros(_FILTER_WORDS, np.int64)
    bitset[bits[0].to_numpy()] = bits[1].to_numpy()
    return bitset


def _minhash_windows(
    multipliers_by_window: dict[int, np.ndarray],
    config: DecontaminationConfig,
    known: Broadcast,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    for documents in batches:
        ngrams, offsets = Words.normalized(documents["text"]).ngrams(config.ngram)
        for window_size, multipliers in multipliers_by_window.items():
            doc_indices, starts = _windows(offsets, window_size)
            minhashes = _compute_minhash_signatures(ngrams, starts, multipliers).astype(
                np.int64
            )
            filter_hits = (
                known.value[(minhashes >> 6) % _FILTER_WORDS] >> (minhashes & 63) & 1
            )
            hash_indices, window_indices = np.nonzero(filter_hits)
            signature = (
                np.full(len(window_indices), window_size),
                hash_indices,
                minhashes[hash_indices, window_indices],
            )
            yield documents["key"].take(doc_indices[window_indices]), *signature


def _verify_candidates(
    config: DecontaminationConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for documents in batches:
        ngrams, offsets = Words.normalized(documents["text"]).ngrams(config.ngram)
        items = documents["items"].flatten()
        list_offsets = lengths_to_offsets(documents["items"].value_lengths().to_numpy())
        item_ngrams, item_offsets = Words.normalized(items.field("text")).ngram_sets(
            config.ngram
        )
        ngrams_by_doc = np.split(
            item_ngrams, item_offsets[list_offsets[1:-1]]
        ), np.split(ngrams, offsets[1:-1])
        is_contained = np.concatenate(list(map(np.isin, *ngrams_by_doc)))
        containment = np.add.reduceat(is_contained, item_offsets[:-1]) / np.diff(
            item_offsets
        )
        verified = np.flatnonzero(containment >= config.threshold)
        keys = documents["key"].take(offsets_to_segment_ids(list_offsets)[verified])
        yield keys, items.field("item_id").take(verified), containment[verified]


def _window_sizes(sizes: np.ndarray) -> np.ndarray:
    return 1 << np.maximum(np.frexp(sizes - 1)[1], _MIN_WINDOW_BITS).astype(np.int64)


def _group_by_window_size(sizes: np.ndarray) -> dict[int, np.ndarray]:
    """Group item indices by window size, skipping items with no n-grams."""
    nonempty = np.flatnonzero(sizes)
    window_sizes = _window_sizes(sizes[nonempty])
    return {size: nonempty[window_sizes == size] for size in set(window_sizes.tolist())}


def _windows(offsets: np.ndarray, window_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and starting n-gram offset of each window."""
    window_counts = -(-np.diff(offsets) // window_size)
    doc_indices = offsets_to_segment_ids(lengths_to_offsets(window_counts))
    return doc_indices, offsets[doc_indices] + window_size * concat_ranges(
        0, window_counts
    )


def _multipliers(
    window_size: int, min_size: int, config: DecontaminationConfig
) -> np.ndarray:
    """Return hash multipliers for a partition whose items have at least ``min_size`` n-grams."""
    # Lower bound on the probability that a shared n-gram has the minimum hash in both its window
    # and the item, regardless of where the shared n-grams occur in the document.
    collision_prob = config.threshold * min_size / (window_size + min_size)
    hash_indices = np.arange(
        ceil(log(config.miss_rate) / log(1 - collision_prob)), dtype=np.uint64
    )
    return mix64((hash_indices + 1) * GOLDEN_RATIO_64).astype(np.uint32) | 1


def _compute_minhash_signatures(
    ngrams: np.ndarray, starts: np.ndarray, multipliers: np.ndarray
) -> np.ndarray:
    hashes = ngrams.astype(np.uint32)
    return np.stack(
        [np.minimum.reduceat(hashes * multiplier, starts) for multiplier in multipliers]
    )


class _BenchmarkIndex:
    """In-memory index of a small benchmark's n-gram sets and size-partitioned signatures."""

    def __init__(self, items: pa.Table, config: DecontaminationConfig):
        self.item_ids = items["item_id"].combine_chunks()
        self._search = config
        words = Words.normalized(items["text"].combine_chunks())
        self._ngrams, self._bounds = words.ngram_sets(config.ngram)
        self._sizes = np.diff(self._bounds)
        self._partitions = [
            _MinHashPartition(
                window_size, item_indices, *self._sets(item_indices), config
            )
            for window_size, item_indices in _group_by_window_size(self._sizes).items()
        ]

    def leaks(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the document index, item index and containment of each verified candidate."""
        ngrams, offsets = Words.normalized(texts).ngrams(self._search.ngram)
        pairs = [
            partition.candidates(ngrams, offsets) for partition in self._partitions
        ]
        doc_indices, item_indices = np.divmod(
            np.unique(np.concatenate([np.empty(0, int), *pairs])), 1 << 32
        )
        containment = np.empty(len(item_indices))
        run_offsets = [*find_run_starts(doc_indices), len(doc_indices)]
        for start, stop in zip(run_offsets, run_offsets[1:]):
            item_ngrams, item_offsets = self._sets(item_indices[start:stop])
            is_contained = np.isin(
                item_ngrams,
                ngrams[offsets[doc_indices[start]] : offsets[doc_indices[start] + 1]],
            )
            containment[start:stop] = np.add.reduceat(
                is_contained, item_offsets[:-1]
            ) / np.diff(item_offsets)
        verified = containment >= self._search.threshold
        return doc_indices[verified], item_indices[verified], containment[verified]

    def _sets(self, items: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sizes = self._sizes[items]
        return self._ngrams[
            concat_ranges(self._bounds[items], sizes)
        ], lengths_to_offsets(sizes)


class _MinHashPartition:
    """MinHash index of items with at most ``window_size`` n-grams, one table per hash function."""

    def __init__(
        self,
        window_size: int,
        items: np.ndarray,
        ngrams: np.ndarray,
        offsets: np.ndarray,
        config: DecontaminationConfig,
    ):
        self._window = window_size
        self._multipliers = _multipliers(window_size, min(np.diff(offsets)), config)
        hash_indices = np.arange(len(self._multipliers), dtype=np.uint64)

        signatures = _compute_minhash_signatures(
            ngrams, offsets[:-1], self._multipliers
        )
        keys = ((hash_indices[:, None] << 32) | signatures).ravel().view(np.int64)
        order = np.argsort(keys)
        self._keys = keys[order]
        self._items = items[order % len(items)].astype(np.int32)
        # Most window hashes match no item, so prefilter with a lookup table to skip binary search.
        self._known = np.zeros(1 << min(len(keys).bit_length() + 7, 24), bool)
        self._known[signatures & (len(self._known) - 1)] = True

    def candidates(self, ngrams: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return ``doc_index << 32 | item_index`` for each window-item MinHash collision."""
        doc_indices, starts = _windows(offsets, self._window)
        minhashes = _compute_minhash_signatures(
            ngrams, starts, self._multipliers
        ).ravel()
        filter_hits = np.flatnonzero(
            self._known.take(minhashes & (len(self._known) - 1))
        )
        hash_indices, window_indices = np.divmod(filter_hits, max(len(doc_indices), 1))
        keys = (hash_indices << 32) | minhashes[filter_hits]
        match_starts = np.searchsorted(self._keys, keys)
        match_counts = np.searchsorted(self._keys, keys, "right") - match_starts
        return (
            np.repeat(doc_indices[window_indices] << 32, match_counts)
            | self._items[concat_ranges(match_starts, match_counts)]
        )
