"""Remove every span of words that occurs more than once, using sharded suffix automata.

The corpus is matched against itself. It is split into shards of bounded size, each indexed by a
suffix automaton, and documents are streamed through the automata to compute matching statistics.

Streaming every document through every shard would take quadratic time, so passages are routed by
*anchor*: a window's minimizer, i.e. its n-gram with the smallest hash. Identical windows have the
same anchor, and all windows with that anchor go to the same shard, whose automaton therefore finds
all their repeats. A window with a unique anchor cannot repeat and is filtered out.

Windows with a hot anchor, such as one in boilerplate, may span any number of shards. Each shard's
automaton finds the local repeats, and the shard emits one occurrence of each distinct window. Only
these are rerouted, using the whole window as the anchor, to find repeats across those shards. Two
occurrences are then enough to build the reference index, and the rest are only streamed through it.
"""

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial
from itertools import groupby
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    explode,
    inline,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from starload.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    find_run_starts,
)
from starload.llm.documents import KEY_TYPE, row_key, text
from starload.llm.phrases import Phrases
from starload.llm.suffix_automaton import SuffixAutomaton
from starload.llm.tasks import (
    Columns,
    Workspace,
    map_groups,
    map_partitions,
    map_slices,
)
from starload.llm.words import Words, flatten_bytes
from starload.operators.skew import skew_join

_BLOCK_BITS = 10
_LANE_SHARDS = 4
_BYTES_PER_WORD = 8
_CHUNK_SCHEMA = f"key {KEY_TYPE}, offset int"
_ANCHORED_SCHEMA = (
    "piece long, stretches array<struct<anchor: long, first: int, stop: int>>"
)
_PASSAGES_SCHEMA = (
    f"{_CHUNK_SCHEMA}, text binary, words int, home long, reference boolean"
)
_SPANS_SCHEMA = f"key {KEY_TYPE}, first int, stop int"
_DEDUPLICATED_SCHEMA = f"{_SPANS_SCHEMA}, text binary"
_CLEANED_SCHEMA = (
    "doc_id long, text string, n_words long, n_removed long,"
    " spans array<struct<first: int, stop: int>>"
)


@dataclass(frozen=True)
class SpanDedupConfig:
    """Span deduplication settings. Only ``min_words``, the minimum repeat length, affects results.

    An anchor has ``anchor_words`` words and is treated as a hot key above ``crowd`` occurrences.
    A shard has about ``shard_words`` words. The automata are broadcast if the shards total at most
    ``broadcast_words``; otherwise each shard is sent only to the tasks that match against it.
    An automaton uses up to about 400 bytes per word.
    """

    min_words: int = 35
    anchor_words: int = 10
    crowd: int = 16
    shard_words: int = 100_000
    broadcast_words: int = 300_000

    def __post_init__(self) -> None:
        if min(self.min_words, self.anchor_words, self.shard_words) < 1:
            raise ValueError("min_words, anchor_words and shard_words must be positive")

    @property
    def gram_words(self) -> int:
        """The anchor length in words, capped at the window size."""
        return min(self.anchor_words, self.min_words)


def remove_repeated_spans(
    documents: DataFrame, config: SpanDedupConfig = SpanDedupConfig()
) -> DataFrame:
    """Return one row per input row: ``doc_id``, the cleaned ``text``, ``n_words``, ``n_removed``
    and the removed ``spans`` as zero-based word ranges ``[first, stop)``.

    Words are compared exactly. Every occurrence of a repeated span is removed, even within one
    document, so no tie-breaking is needed, and all spans of a duplicated row count as repeats.
    Whitespace is preserved unless it follows a removed word. Null text stays null, texts are never
    truncated, and ids may be null or duplicated. Other columns are ignored, and empty input
    returns no rows.
    """
    texts = documents.select(row_key(), text())
    with Workspace(documents.sparkSession) as scratch:
        chunks = texts.withColumn("offset", lit(0))
        routed = _route(chunks, config, scratch, whole_windows=False)
        hot_passages = routed.filter(~col("reference")).orderBy("home", "key", "offset")
        shard_bytes = _BYTES_PER_WORD * config.shard_words
        deduped = map_partitions(
            hot_passages,
            partial(_deduplicate_within_shards, config),
            _DEDUPLICATED_SCHEMA,
            shard_bytes,
        )
        deduped, is_span = scratch.stage(deduped), col("text").isNull()
        distinct = deduped.filter(~is_span).select(
            "key", "text", col("first").alias("offset")
        )
        rerouted = _route(distinct, config, scratch, whole_windows=True)
        matched = _match(
            routed.filter("reference").unionByName(rerouted), config, scratch
        )
        by_doc = matched.unionByName(deduped.filter(is_span).drop("text")).groupBy(
            "key"
        )
        spans = scratch.result(
            by_doc.agg(collect_set(struct("first", "stop")).alias("spans"))
        )
    return map_slices(texts.join(spans, "key", "left"), _remove, _CLEANED_SCHEMA)


def _route(
    chunks: DataFrame, config: SpanDedupConfig, scratch: Workspace, whole_windows: bool
) -> DataFrame:
    """Extract candidate duplicate passages from the chunks, with ``home`` as their shard key.

    An anchor's ``home`` is a block of words in which it occurs. Adjacent anchors of a duplicated
    passage map to the same block, so the passage is not fragmented.
    """
    size = config.min_words if whole_windows else config.gram_words
    chunk_id = xxhash64(
        col("key.doc_id").isNull(), "key", "offset", octet_length("text")
    )
    chunks = chunks.withColumn("piece", chunk_id)
    func = partial(_assign_anchors, size, config.min_words)
    anchored = scratch.stage(
        map_slices(chunks.select("piece", "text"), func, _ANCHORED_SCHEMA)
    )

    block = shiftleft(xxhash64("piece", shiftright("first", _BLOCK_BITS)), _BLOCK_BITS)
    position = block + col("first") % (1 << _BLOCK_BITS)
    runs = anchored.select("piece", inline("stretches"))
    anchors = runs.groupBy("anchor").agg(
        count("*").alias("count"),
        F.min(position).alias("least"),
        F.max(position).alias("greatest"),
    )
    if whole_windows:
        is_reference = (position == col("least")) | (position == col("greatest"))
    else:
        is_reference = col("count") <= config.crowd
        anchors = anchors.drop("greatest")
    repeated = scratch.stage(anchors.filter(col("count") > 1))

    shard_key = shiftright("least", _BLOCK_BITS)
    route = struct(
        "first", "stop", shard_key.alias("home"), is_reference.alias("reference")
    )
    routes = skew_join(runs, repeated, ["anchor"], "inner").select(
        "piece", route.alias("own")
    )
    # The join spreads each chunk across all tasks, so map-side aggregation would save nothing.
    routes = routes.repartition("piece").groupBy("piece")
    routes = scratch.stage(routes.agg(sort_array(collect_set("own")).alias("routes")))
    scratch.release(anchored, repeated)
    func = partial(_extract_passages, config.min_words)
    passages = scratch.stage(
        map_slices(chunks.join(routes, "piece"), func, _PASSAGES_SCHEMA)
    )
    scratch.release(routes)
    return passages


def _assign_anchors(size: int, window: int, chunks: pa.RecordBatch) -> Columns:
    """Group consecutive windows into runs that share an anchor (the leftmost min-hash n-gram)."""
    hashes, bounds = Words.of(chunks["text"]).ngrams(size)
    n_candidates = window - size + 1
    minima = (hashes << 32) | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < n_candidates:
        step = min(width, n_candidates - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    windows = concat_ranges(
        bounds[:-1], np.maximum(np.diff(bounds) - n_candidates + 1, 0)
    )
    anchor_idx = minima[windows].astype(np.uint32)

    starts = find_run_starts(anchor_idx)
    run_bounds = np.searchsorted(windows[starts], bounds)
    firsts = (windows[starts] - bounds[offsets_to_segment_ids(run_bounds)]).astype(
        np.int32
    )
    stops = firsts + np.diff(starts, append=len(windows)).astype(np.int32)
    fields = {
        "anchor": hashes[anchor_idx[starts]].view(np.int64),
        "first": firsts,
        "stop": stops,
    }
    return chunks["piece"], to_list_array(_to_struct_array(fields), run_bounds)


def _extract_passages(window: int, chunks: pa.RecordBatch) -> Columns:
    """Merge adjacent runs with the same route and extract their text."""
    words = Words.of(chunks["text"])
    routes = chunks["routes"].flatten()
    row_idx = pc.list_parent_indices(chunks["routes"]).to_numpy()
    firsts, stops, shard_keys, is_reference = routes.flatten()
    firsts = firsts.to_numpy()
    stops = stops.to_numpy()
    skipped = firsts - lengths_to_offsets(stops - firsts)[:-1]
    route_cols = shard_keys.to_numpy(), is_reference.to_numpy(zero_copy_only=False)
    starts = find_run_starts(row_idx, skipped, *route_cols)

    row_idx, firsts = row_idx[starts], firsts[starts]
    lengths = np.maximum.reduceat(stops, starts) + window - 1 - firsts
    positions = words.bounds[row_idx] + firsts
    texts = [
        words.passage(pos, pos + length) for pos, length in zip(positions, lengths)
    ]
    offsets = chunks["offset"].to_numpy()[row_idx] + firsts
    route_cols = shard_keys.take(starts), is_reference.take(starts)
    return chunks["key"].take(row_idx), offsets, texts, lengths, *route_cols


def _deduplicate_within_shards(
    config: SpanDedupConfig, shards: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield each shard's repeated spans (with null text) and its distinct windows (with text)."""
    for passages in shards:
        all_rows = np.ones(len(passages), bool)
        spans = _find_shard_repeats(config, passages, all_rows, all_rows)
        yield *spans, pa.nulls(len(spans[0]), pa.binary())
        yield _distinct_windows(config.min_words, passages)


def _distinct_windows(window: int, passages: pa.RecordBatch) -> Columns:
    """Return the passage segments that contain only the first occurrence of each window."""
    words, text_ids = _distinct_texts(passages)
    hashes, bounds = words.ngrams(window)
    # Dictionary codes are assigned in order, so the running max increases at each first occurrence.
    codes = pa.array(hashes).dictionary_encode().indices.to_numpy()
    first_seen = find_run_starts(np.maximum.accumulate(codes))
    text_idx = np.searchsorted(bounds, first_seen, "right") - 1
    starts = find_run_starts(text_idx, first_seen - np.arange(len(first_seen)))

    text_idx = text_idx[starts]
    lengths = np.diff(starts, append=len(first_seen)) + window - 1
    firsts = first_seen[starts] - bounds[text_idx]
    positions = words.bounds[text_idx] + firsts
    texts = [
        words.passage(pos, pos + length) for pos, length in zip(positions, lengths)
    ]
    row_idx = np.unique(text_ids, return_index=True)[1][text_idx]
    firsts += passages["offset"].to_numpy()[row_idx]
    return passages["key"].take(row_idx), firsts, firsts + lengths, texts


def _match(
    passages: DataFrame, config: SpanDedupConfig, scratch: Workspace
) -> DataFrame:
    """Find repeated spans by streaming each passage through its shard's automaton."""
    total_words = passages.filter("reference").agg(F.sum("words")).first()[0] or 0
    shard = pmod(xxhash64("home"), lit(max(1, ceil(total_words / config.shard_words))))
    passages = passages.withColumn("shard", shard).drop("home")
    if total_words <= config.broadcast_words:
        schema = "shard long, automaton binary"
        automata_df = map_groups(
            passages.filter("reference"), ["shard"], _build_pickled_automaton, schema
        )
        automata = passages.sparkSession.sparkContext.broadcast(
            dict(automata_df.collect())
        )
        func = partial(_match_against_automata, config.min_words, automata)
        return map_partitions(passages, func, _SPANS_SCHEMA)

    # Salt skewed shards into several lanes, replicating the reference passages to each lane.
    n_lanes = F.ceil(F.sum("words") / (_LANE_SHARDS * config.shard_words)).alias(
        "lanes"
    )
    skewed_shards = scratch.stage(
        passages.groupBy("shard").agg(n_lanes).filter(col("lanes") > 1)
    )
    with_lanes = skew_join(passages, skewed_shards, ["shard"], "left").fillna(
        {"lanes": 1}
    )
    salt = pmod(xxhash64("key", "offset"), col("lanes"))
    replica_lanes = when(col("reference"), sequence(lit(0), col("lanes") - 1))
    salted = with_lanes.withColumn(
        "lane", explode(replica_lanes.otherwise(array(salt)))
    )
    salted = salted.withColumn("streamed", col("lane") == salt).repartition(
        "shard", "lane"
    )
    return map_groups(
        salted,
        ["shard", "lane"],
        partial(_match_against_local_automaton, config),
        _SPANS_SCHEMA,
    )


def _distinct_texts(passages: pa.RecordBatch) -> tuple[Words, np.ndarray]:
    """Return the tokenized distinct texts and each passage's index into them."""
    texts = passages["text"].dictionary_encode()
    return Words.of(texts.dictionary), texts.indices.to_numpy()


def _build_automaton(phrases: Phrases, text_ids: np.ndarray) -> SuffixAutomaton:
    distinct_ids, counts = np.unique(text_ids, return_counts=True)
    return SuffixAutomaton(zip(map(phrases.of_text, distinct_ids), counts))


def _build_pickled_automaton(passages: pa.RecordBatch) -> Columns:
    words, text_ids = _distinct_texts(passages)
    return passages["shard"][:1], [
        pickle.dumps(_build_automaton(Phrases.single(words), text_ids))
    ]


def _match_against_automata(
    min_words: int, automata: Broadcast, slices: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    load_automaton = cache(lambda shard: pickle.loads(automata.value[shard]))
    for passages in slices:
        for shard in passages["shard"].unique().to_pylist():
            shard_passages = passages.filter(pc.equal(passages["shard"], shard))
            words, text_ids = _distinct_texts(shard_passages)
            yield _find_maximal_repeats(
                min_words,
                load_automaton(shard),
                Phrases.single(words),
                text_ids,
                shard_passages,
            )


def _match_against_local_automaton(
    config: SpanDedupConfig, lane: pa.RecordBatch
) -> Columns:
    masks = (
        lane[name].to_numpy(zero_copy_only=False) for name in ("reference", "streamed")
    )
    return _find_shard_repeats(config, lane, *masks)


def _find_shard_repeats(
    config: SpanDedupConfig,
    passages: pa.RecordBatch,
    is_reference: np.ndarray,
    is_streamed: np.ndarray,
) -> Columns:
    """Find repeats in a shard. All passages are local, so each step can match a whole phrase."""
    words, text_ids = _distinct_texts(passages)
    phrases = Phrases.longest(words, config.gram_words)
    automaton = _build_automaton(phrases, text_ids[is_reference])
    streamed = passages.filter(is_streamed)
    return _find_maximal_repeats(
        config.min_words, automaton, phrases, text_ids[is_streamed], streamed
    )


def _find_maximal_repeats(
    min_words: int,
    automaton: SuffixAutomaton,
    phrases: Phrases,
    text_ids: np.ndarray,
    passages: pa.RecordBatch,
) -> Columns:
    """Return each passage's maximal repeats as document offsets, matching duplicate texts once."""
    lengths = np.zeros(len(phrases.symbols) + 1, np.int64)
    for text_id in np.unique(text_ids).tolist():
        start, stop = phrases.bounds[text_id : text_id + 2]
        lengths[start:stop] = automaton.matching_statistics(phrases.of_text(text_id))
    end_idx = np.flatnonzero((lengths[:-1] > 0) & (lengths[1:] <= lengths[:-1]))
    spans = np.stack(
        [phrases.firsts[end_idx + 1 - lengths[end_idx]], phrases.stops[end_idx]]
    )
    valid_idx = np.flatnonzero(spans[1] - spans[0] >= min_words)

    bounds = np.searchsorted(end_idx[valid_idx], phrases.bounds)
    counts = np.diff(bounds)[text_ids]
    row_idx = offsets_to_segment_ids(lengths_to_offsets(counts))
    spans = (
        spans[:, valid_idx[concat_ranges(bounds[text_ids], counts)]]
        + passages["offset"].to_numpy()[row_idx]
    )
    return passages["key"].take(row_idx), *spans


def _remove(documents: pa.RecordBatch) -> Columns:
    words = Words.of(documents["text"])
    matches = documents["spans"]
    doc_offsets = words.bounds[pc.list_parent_indices(matches).to_numpy()]
    coverage_deltas = np.zeros(len(words.starts) + 1, np.int64)
    for endpoints, delta in zip(matches.flatten().flatten(), (1, -1)):
        np.add.at(coverage_deltas, doc_offsets + endpoints.to_numpy(), delta)
    removed = np.flatnonzero(np.cumsum(coverage_deltas))

    row_idx = np.searchsorted(words.bounds, removed, "right") - 1
    starts = find_run_starts(row_idx, removed - np.arange(len(removed)))
    firsts = removed[starts]
    lengths = np.diff(starts, append=len(removed))
    positions = (firsts - words.bounds[row_idx[starts]]).astype(np.int32)
    spans = _to_struct_array(
        {"first": positions, "stop": positions + lengths.astype(np.int32)}
    )
    return (
        documents["key"].field("doc_id"),
        _remove_spans(
            documents["text"], words, row_idx[starts], firsts, firsts + lengths
        ),
        np.diff(words.bounds),
        np.bincount(row_idx, minlength=len(documents)),
        to_list_array(spans, np.searchsorted(firsts, words.bounds)),
    )


def _remove_spans(
    texts: pa.Array,
    words: Words,
    row_idx: np.ndarray,
    firsts: np.ndarray,
    stops: np.ndarray,
) -> list[bytes | None]:
    """Remove the given word spans from the texts. Spans must be sorted and non-overlapping."""
    cleaned = texts.cast(pa.large_binary()).to_pylist()
    # Account for the space that precedes each text in ``words.data``.
    byte_offsets = flatten_bytes(texts)[1][row_idx] + row_idx + 1
    starts = np.append(words.starts, len(words.data))
    byte_ranges = zip(
        row_idx, starts[firsts] - byte_offsets, starts[stops] - byte_offsets
    )
    for row, row_ranges in groupby(byte_ranges, itemgetter(0)):
        _, span_starts, span_stops = zip(*row_ranges)
        retained_ranges = zip([0, *span_stops], [*span_starts, None])
        cleaned[row] = b"".join(
            cleaned[row][start:stop] for start, stop in retained_ranges
        )
    return cleaned


def _to_struct_array(fields: dict[str, np.ndarray]) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
