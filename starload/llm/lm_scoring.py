"""Train a hashed maximum-entropy language model on a corpus, and score every text with it.

Training token counts are exact. The class weights are broadcast and fitted with synchronous
gradient steps: tasks accumulate observed and expected feature counts, whose difference is the
log-likelihood gradient, and a shuffle sums them. The far more numerous within-class word weights
stay local to a task: tokens and their contexts are partitioned by class, and each class is fitted
and scored within its partition.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import chain, groupby
from math import ceil, log, log10
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    lit,
    log2,
    pmod,
    try_divide,
    when,
    xxhash64,
)

from starload.llm.arrays import (
    AlignedTable,
    aligned_zeros,
    offsets_to_segment_ids,
    find_run_starts,
)
from starload.llm.documents import doc_id, text
from starload.llm.maxent import (
    MaxEntConfig,
    Vocabulary,
    WordModel,
    hash_contexts,
    update_weights,
    hash_tokens,
)
from starload.llm.tasks import (
    Columns,
    Workspace,
    map_groups,
    map_partitions,
    map_slices,
)
from starload.llm.words import flatten_bytes
from starload.runtime import get_shuffle_partitions

_SMOOTHING = 0.1
_TOKENS_PER_COUNT = 1 << 22
_TOKENS_PER_CARRY = 1 << 20
_LARGE_TOTAL = 1 << 12
_TOKENS_PER_TASK = 1 << 22
_ROWS_PER_CHUNK = 1024
# Tokens with contexts are larger than the texts, so shuffle classes in passes to limit disk usage.
_NUM_PASSES = 2
_LEVELS_PER_DOUBLING = 16
_STATISTICS_SCHEMA = "start long, observed binary, expected binary"
_CHUNKS_SCHEMA = "start long, cells binary"
_CLASS_SCORES_SCHEMA = (
    "row long, doc_id long, n_tokens long, n_sent long, base_score double, score double"
)
_PACKED_TOKENS_SCHEMA = (
    "class int, held boolean, hashes binary, contexts binary, steps binary, rows binary"
)
_WORD_SCORES_SCHEMA = (
    "row long, tokens long, unknown long, word_base double, word_score double"
)


class _CorpusStats(NamedTuple):
    """Total and distinct training token counts, and the minimum count for the head vocabulary."""

    tokens: int
    distinct: int
    head_count: int


def score_texts(
    documents: DataFrame, is_training: Column, config: MaxEntConfig = MaxEntConfig()
) -> DataFrame:
    """Score each input row with a model trained on all rows where ``is_training`` is true.

    Tokens are ASCII-lowercased words plus an end-of-text token. Returns ``doc_id``, ``n_tokens``,
    ``n_known`` (in-vocabulary tokens), ``train_tokens``, ``base_score`` (unigram log10 probability
    with add-0.1 smoothing) and ``score`` (model log10 probability). A null or empty text has only
    the end token, and texts are never truncated. Without training data, both scores are 0. Ties in
    word frequency are broken by hash. IDs may be null or duplicated, duplicate rows count
    separately, other columns are ignored, and empty input returns no rows.
    """
    spark = documents.sparkSession
    step = when(is_training, pmod(xxhash64(doc_id()), lit(config.rounds)))
    step = step.otherwise(config.rounds).alias("step")
    row_hash = xxhash64(doc_id(), text().isNull(), text()).alias("row")
    texts = documents.select(row_hash, doc_id(), text(), step)
    training = documents.filter(is_training).select(doc_id(), text())
    with Workspace(spark) as workspace:
        counts = map_partitions(
            training.select("text"), _count_tokens, "token long, count long"
        )
        counts = workspace.stage(
            counts.groupBy("token").agg(F.sum("count").alias("count"))
        )
        stats = _compute_corpus_stats(counts, config.head_words)
        is_head = col("count") >= stats.head_count
        hashes, head_counts = (
            column.to_numpy() for column in counts.filter(is_head).toArrow().columns
        )
        workspace.release(counts)
        vocab_bc = spark.sparkContext.broadcast(
            Vocabulary(
                hashes.view(np.uint64),
                head_counts,
                stats.tokens,
                stats.distinct,
                config,
            )
        )

        weights_bc = spark.sparkContext.broadcast(
            AlignedTable(_train(training, vocab_bc, workspace))
        )
        score_fn = partial(_score_classes, vocab_bc, weights_bc)
        class_scores = workspace.stage(
            map_slices(texts, score_fn, _CLASS_SCORES_SCHEMA)
        )
        weights_bc.destroy()

        num_partitions = max(
            get_shuffle_partitions(spark),
            ceil(stats.tokens / _NUM_PASSES / _TOKENS_PER_TASK),
        )
        passes = [
            workspace.stage(_compute_word_scores(texts, vocab_bc, i, num_partitions))
            for i in range(_NUM_PASSES)
        ]
        word_scores = _sum_by_row(reduce(DataFrame.unionByName, passes))
        return workspace.result(_with_word_scores(class_scores, word_scores, stats))


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    buffered = []
    for batch in batches:
        buffered.append(hash_tokens(batch["text"])[0].view(np.int64))
        if sum(map(len, buffered)) >= _TOKENS_PER_COUNT:
            yield np.unique(np.concatenate(buffered), return_counts=True)
            buffered = []
    if buffered:
        yield np.unique(np.concatenate(buffered), return_counts=True)


def _compute_corpus_stats(counts: DataFrame, max_head_words: int) -> _CorpusStats:
    """Compute corpus statistics from a log-scale count histogram of at most a few hundred bins."""
    bins = counts.groupBy(floor(log2("count") * _LEVELS_PER_DOUBLING))
    histogram = bins.agg(F.max("count"), count("*"), F.sum("count")).collect()
    num_tokens, vocab_size, min_head_count = 0, 0, 1
    for _, max_count, num_words, occurrences in sorted(histogram, reverse=True):
        num_tokens = num_tokens + occurrences
        vocab_size = vocab_size + num_words
        if vocab_size > max_head_words:
            min_head_count = max(min_head_count, max_count + 1)
    return _CorpusStats(num_tokens, vocab_size, min_head_count)


def _train(
    training: DataFrame, vocab_bc: Broadcast, workspace: Workspace
) -> np.ndarray:
    """Fit the class weights in one epoch over the training texts."""
    config = vocab_bc.value.design
    sc = training.sparkSession.sparkContext
    weights = vocab_bc.value.tree.new_weights(vocab_bc.value.rows)
    curvature = np.full_like(weights, config.damping)
    for step in range(config.rounds):
        minibatch = training.filter(
            pmod(xxhash64("doc_id"), lit(config.rounds)) == step
        )
        weights_bc = sc.broadcast(AlignedTable(weights) if step else None)
        gradient_fn = partial(_compute_gradient_stats, vocab_bc, weights_bc)
        # Each task shuffles a full table of counts, so use at most one partition per core.
        minibatch = minibatch.select("text").coalesce(sc.defaultParallelism)
        chunks = map_partitions(minibatch, gradient_fn, _STATISTICS_SCHEMA)
        chunks = workspace.stage(
            map_groups(chunks, ["start"], _sum_chunks, _CHUNKS_SCHEMA)
        )
        weights_bc.destroy()
        for start, cells in chunks.toLocalIterator():
            chunk = slice(start, start + _ROWS_PER_CHUNK)
            totals = np.frombuffer(cells, np.float32).reshape(2, *weights[chunk].shape)
            update_weights(weights[chunk], curvature[chunk], totals)
        workspace.release(chunks)
    return weights


def _compute_gradient_stats(
    vocab_bc: Broadcast, weights_bc: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    vocab: Vocabulary = vocab_bc.value
    weights = weights_bc.value.cells if weights_bc.value else None
    totals = aligned_zeros((2, *vocab.tree.table_shape(vocab.rows)))
    flat_totals = totals.ravel()
    tokens_since_flush = 0
    flushed = []
    for batch in batches:
        hashes, offsets = hash_tokens(batch["text"])
        examples = vocab.classes(hashes), hash_contexts(hashes, offsets, vocab.design)
        vocab.tree.add_statistics(totals, weights, *examples)
        tokens_since_flush += len(hashes)
        if tokens_since_flush >= _TOKENS_PER_CARRY:
            # Flush large totals so that small increments are not lost to float32 rounding.
            large_indices = np.flatnonzero(flat_totals > _LARGE_TOTAL)
            flushed.append((large_indices, flat_totals[large_indices]))
            flat_totals[large_indices], tokens_since_flush = 0, 0
    for large_indices, counts in flushed:
        flat_totals[large_indices] += counts
    for start in range(0, totals.shape[1], _ROWS_PER_CHUNK):
        observed, expected = totals[:, start : start + _ROWS_PER_CHUNK]
        if max_count := int(observed.max()):
            # Observed counts are integers and mostly small, so downcast to reduce shuffle size.
            downcast = observed.astype(np.min_scalar_type(max_count))
            yield [start], [downcast.tobytes()], [expected.tobytes()]


def _sum_chunks(chunks: pa.RecordBatch) -> Columns:
    expected = (
        flatten_bytes(chunks["expected"])[0].view(np.float32).reshape(len(chunks), -1)
    )
    totals = np.zeros((2, expected.shape[1]))
    for observed in chunks["observed"].to_pylist():
        totals[0] += np.frombuffer(observed, f"u{len(observed) // expected.shape[1]}")
    expected.sum(axis=0, dtype=np.float64, out=totals[1])
    return chunks["start"][:1], [totals.astype(np.float32).tobytes()]


def _score_classes(
    vocab_bc: Broadcast, weights_bc: Broadcast, rows: pa.RecordBatch
) -> Columns:
    """Compute unigram and model scores, excluding the word-level terms of multi-word classes."""
    vocab: Vocabulary = vocab_bc.value
    hashes, offsets = hash_tokens(rows["text"])
    classes = vocab.classes(hashes)
    contexts = hash_contexts(hashes, offsets, vocab.design)
    needs_word_score = classes >= len(vocab.counts)
    base_scores = np.append(np.log10(vocab.counts + _SMOOTHING), 0).take(
        classes, mode="clip"
    )
    model_scores = vocab.tree.log_probabilities(
        weights_bc.value.cells, classes, contexts
    ) / log(10)
    sums = (
        np.add.reduceat(values, offsets[:-1])
        for values in (needs_word_score, base_scores, model_scores)
    )
    return rows["row"], rows["doc_id"], np.diff(offsets), *sums


def _compute_word_scores(
    texts: DataFrame, vocab_bc: Broadcast, pass_index: int, num_partitions: int
) -> DataFrame:
    """Compute each row's within-class word scores for the classes in one pass."""
    packed = map_slices(
        texts, partial(_pack_tokens, vocab_bc, pass_index), _PACKED_TOKENS_SCHEMA
    )
    packed = packed.repartition(num_partitions, "class").sortWithinPartitions(
        "class", "held"
    )
    return _sum_by_row(
        map_partitions(packed, partial(_score_words, vocab_bc), _WORD_SCORES_SCHEMA)
    )


def _sum_by_row(word_scores: DataFrame) -> DataFrame:
    return word_scores.groupBy("row").agg(
        *(F.sum(name).alias(name) for name in word_scores.columns[1:])
    )


def _pack_tokens(vocab_bc: Broadcast, pass_index: int, rows: pa.RecordBatch) -> Columns:
    """Pack this pass's tokens into one row per multi-word class and split (training or held-out)."""
    vocab: Vocabulary = vocab_bc.value
    config, (hashes, offsets) = vocab.design, hash_tokens(rows["text"])
    classes = vocab.classes(hashes)
    row_indices = offsets_to_segment_ids(offsets)
    steps = (
        rows["step"].to_numpy().astype(np.min_scalar_type(config.rounds))[row_indices]
    )
    selected = np.flatnonzero(
        (classes >= len(vocab.counts)) & (classes % _NUM_PASSES == pass_index)
    )
    group_keys = 2 * classes[selected].astype(np.int64) + (
        steps[selected] == config.rounds
    )
    sorted_keys = np.sort(group_keys << 32 | selected)
    group_keys, selected = sorted_keys >> 32, sorted_keys & 0xFFFFFFFF
    starts = find_run_starts(group_keys)
    contexts = hash_contexts(hashes, offsets, config).take(selected, axis=0)
    columns = (
        hashes[selected],
        contexts,
        steps[selected],
        rows["row"].to_numpy()[row_indices[selected]],
    )
    packed = (
        _to_binary_array(values, np.append(starts, len(selected))) for values in columns
    )
    return (
        (group_keys[starts] // 2).astype(np.int32),
        group_keys[starts] % 2 == 1,
        *packed,
    )


def _to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    byte_offsets = (offsets * values[:1].nbytes).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _unpack_tokens(
    batch: pa.RecordBatch, config: MaxEntConfig
) -> tuple[np.ndarray, ...]:
    """Decode each token's hash, context, training step and row hash."""
    hashes, contexts, steps, row_hashes = (
        flatten_bytes(values)[0] for values in batch.columns[2:]
    )
    contexts = contexts.view(np.uint32).reshape(-1, config.reach)
    steps = steps.view(np.min_scalar_type(config.rounds))
    return hashes.view(np.uint64), contexts, steps, row_hashes.view(np.int64)


def _split_into_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = (
            batch[name].to_numpy(zero_copy_only=False) for name in ("class", "held")
        )
        offsets = [*find_run_starts(*keys), len(batch)]
        yield from (
            batch.slice(start, stop - start)
            for start, stop in zip(offsets, offsets[1:])
        )


def _score_words(
    vocab_bc: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Fit a word model for each class and score its tokens.

    A class's training tokens must come first and are buffered in memory. Held-out tokens are then
    streamed, so there can be any number of them.
    """
    vocab: Vocabulary = vocab_bc.value
    config = vocab.design
    for class_id, runs in groupby(
        _split_into_runs(batches), lambda batch: batch["class"][0].as_py()
    ):
        buffered = []
        for batch in runs:
            buffered.append(batch)
            if batch["held"][0].as_py():
                break
        training = [
            batch[:0] if batch["held"][0].as_py() else batch for batch in buffered
        ]
        hashes, contexts, steps, _ = _unpack_tokens(pa.concat_batches(training), config)
        model = WordModel(hashes, contexts, steps, vocab.unseen_mass(class_id), config)
        for batch in chain(buffered, runs):
            hashes, contexts, _, row_hashes = _unpack_tokens(batch, config)
            (counts, log_probs), starts = model.score(
                hashes, contexts
            ), find_run_starts(row_hashes)
            metrics = (
                np.ones_like(counts),
                counts == 0,
                np.log10(counts + _SMOOTHING),
                log_probs / log(10),
            )
            yield row_hashes[starts], *(
                np.add.reduceat(values, starts) for values in metrics
            )


def _with_word_scores(
    class_scores: DataFrame, word_scores: DataFrame, stats: _CorpusStats
) -> DataFrame:
    # Duplicate rows share a join key and each contributes tokens, so divide by the number of copies.
    num_copies = try_divide("tokens", "n_sent")
    num_unknown, word_base, word_score = (
        coalesce(col(name) / num_copies, lit(0.0)) for name in word_scores.columns[2:]
    )
    log_normalizer = log10(stats.tokens + _SMOOTHING * (stats.distinct + 1))
    return class_scores.join(word_scores, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_tokens") - num_unknown.cast("long")).alias("n_known"),
        lit(stats.tokens).cast("long").alias("train_tokens"),
        (col("base_score") + word_base - col("n_tokens") * log_normalizer).alias(
            "base_score"
        ),
        (col("score") + word_score).alias("score"),
    )
