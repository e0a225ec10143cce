"""Language identification with a nearest-centroid classifier over TF-IDF vectors.

Each text is an L2-normalized vector of hashed byte n-grams of its lowercased letters, weighted by
sublinear term frequency and inverse document frequency. Spherical k-means fits several centroids
per language to cover short, long and unusually formatted texts. A text is assigned the language of
the centroid with the highest cosine similarity, and is rejected if that similarity is much lower
than is typical for labelled texts of the same language and similar length.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    min_by,
    row_number,
    sequence,
    when,
)

from starload.llm.arrays import offsets_to_segment_ids, find_run_starts
from starload.llm.documents import (
    KEY_TYPE,
    hash_uniform,
    sample_prefilter,
    row_key,
    text,
    exclude_by_key,
)
from starload.llm.tasks import Columns, map_groups, map_slices, aggregate_array
from starload.llm.words import SPACE, flatten_padded_bytes
from starload.runtime import stage

UNDETERMINED = "und"

_SCORED_SCHEMA = f"key {KEY_TYPE}, known string, has_letter boolean, lang string, score double, band int"
_NUM_FEATURES = 1 << 16
# At four bytes per feature, this caps the broadcast at 256 MB.
_MAX_CENTROIDS = 1024
_KMEANS_ITERATIONS = 8
# Pseudo-count that shrinks the mean similarity towards 0, as centroids overfit small samples.
_DOUBTING_TEXTS = 2
_LETTERS = bytes(
    byte if byte > 127 or chr(byte).isalpha() else SPACE for byte in range(256)
)
# Odd hash multiplier for each n-gram length.
_MULTIPLIERS = {2: 0x9E3779B1, 3: 0x85EBCA77, 4: 0xC2B2AE3D}

_SparseVector = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageIdConfig:
    """Training and rejection settings for language identification.

    Up to ``centroids`` centroids are fitted per language, on at most ``sample_rows`` of its texts.
    Document frequencies and rejection thresholds use all labelled texts. A text is rejected if its
    cosine similarity is at most ``least_closeness`` times the mean for labelled texts of the same
    language and similar length.
    """

    centroids: int = 4
    sample_rows: int = 1000
    least_closeness: float = 0.4


def identify_languages(
    documents: DataFrame,
    label_col: Column,
    config: LanguageIdConfig = LanguageIdConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` (cosine similarity) and ``rejected`` for each row.

    ``label_col`` is the language for training rows and null otherwise. Predictions use only the
    text, which is never truncated, and ties go to the language that sorts first. A text that is
    null or has no letters is ``und``, scores 0 and is rejected. Without training data, all other
    texts are also ``und`` but are not rejected. IDs may be null or duplicated, duplicate rows count
    separately, other columns are ignored, and empty input returns no rows.
    """
    predictions = _predict_languages(documents, label_col, config)
    return predictions.select("key.doc_id", "lang_pred", "score", "rejected")


def drop_unidentified(
    documents: DataFrame,
    label_col: Column,
    config: LanguageIdConfig = LanguageIdConfig(),
) -> DataFrame:
    """Drop the documents rejected by :func:`identify_languages`, preserving all columns."""
    rejected = _predict_languages(documents, label_col, config).filter("rejected")
    return exclude_by_key(documents, stage(rejected.select("key")))


def _predict_languages(
    documents: DataFrame, label_col: Column, config: LanguageIdConfig
) -> DataFrame:
    has_letter = text().rlike(r"\p{L}").eqNullSafe(True)
    label = when(has_letter, label_col.cast("string")).alias("known")
    inputs = documents.select(row_key(), label, has_letter.alias("has_letter"), text())
    model = _fit_centroid_model(
        inputs.filter(col("known").isNotNull()).select("known", "text"), config
    )

    classify_fn = partial(
        _classify, documents.sparkSession.sparkContext.broadcast(model)
    )
    scored = stage(map_slices(inputs, classify_fn, _SCORED_SCHEMA))
    smoothed_mean = F.round(F.sum("score") / (F.count("*") + _DOUBTING_TEXTS), 6)
    baselines = (
        scored.filter("known = lang")
        .groupBy("lang", "band")
        .agg(smoothed_mean.alias("typical"))
    )
    is_outlier = col("score") <= coalesce("typical", lit(0)) * config.least_closeness
    is_rejected = ~col("has_letter") | (col("lang").isNotNull() & is_outlier)
    # Safe to broadcast: the centroid limit caps the languages, each with at most 32 length bands.
    with_baselines = scored.join(
        broadcast(_fill_missing_length_bands(baselines)), ["lang", "band"], "left"
    )
    predicted = coalesce("lang", lit(UNDETERMINED)).alias("lang_pred")
    return with_baselines.select(
        "key", predicted, "score", is_rejected.alias("rejected")
    )


def _fill_missing_length_bands(baselines: DataFrame) -> DataFrame:
    """Impute the baseline of each length band without labelled texts from the nearest band with some.

    Baselines are scaled down for shorter bands, since cosine similarity falls at most with the
    square root of text length.
    """
    candidates = baselines.withColumn("wanted", explode(sequence(lit(0), lit(31))))
    band_diff = col("band") - col("wanted")
    scaled = col("typical") / F.pow(2.0, greatest(band_diff, lit(0)) / 2)
    nearest = min_by(scaled, F.abs(band_diff + 0.25)).alias("typical")
    return (
        candidates.groupBy("lang", "wanted")
        .agg(nearest)
        .withColumnRenamed("wanted", "band")
    )


@dataclass(frozen=True)
class _CentroidModel:
    """Fitted model. Column ``c`` of ``centroids`` is a unit vector for language ``languages[c]``."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: pa.Array


def _fit_centroid_model(
    training: DataFrame, config: LanguageIdConfig
) -> _CentroidModel:
    counts = stage(training.groupBy("known").count())
    num_languages, num_docs = counts.agg(F.count("*"), F.sum("count")).first()
    if num_languages * config.centroids > _MAX_CENTROIDS:
        raise ValueError(
            f"{num_languages} languages would need over {_MAX_CENTROIDS} centroids"
        )
    doc_freqs = aggregate_array(
        training.select("text"), _update_document_frequencies, _NUM_FEATURES
    )
    idf = (1 + np.log(((num_docs or 0) + 1) / (doc_freqs + 1))).astype(np.float32)

    with_counts = training.join(broadcast(counts), "known").withColumn(
        "lot", hash_uniform("text")
    )
    candidates = with_counts.filter(
        sample_prefilter(col("lot"), config.sample_rows, col("count"))
    )
    rank = row_number().over(Window.partitionBy("known").orderBy("lot"))
    sample = candidates.withColumn("rank", rank).filter(
        col("rank") <= config.sample_rows
    )
    fit_fn = partial(_fit_spherical_kmeans, idf, config.centroids)
    fitted = map_groups(
        sample, ["known"], fit_fn, "lang string, number int, centroid array<float>"
    )
    table = fitted.toArrow().sort_by([("lang", "ascending"), ("number", "ascending")])
    centroids = pc.list_flatten(table["centroid"]).to_numpy().reshape(-1, _NUM_FEATURES)
    return _CentroidModel(
        idf, np.ascontiguousarray(centroids.T), table["lang"].combine_chunks()
    )


def _ngram_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return hashed n-gram counts per text in CSR form: feature indices, counts and offsets."""
    data, offsets = flatten_padded_bytes(pc.utf8_lower(texts), _LETTERS)
    keep_mask = np.ones(len(data), bool)
    keep_mask[1 : offsets[-1]] = (data[1 : offsets[-1]] != SPACE) | (
        data[2 : offsets[-1] + 1] != SPACE
    )
    keep_mask[offsets] = True
    # Collapse each run of non-letters to a single space.
    data = data[keep_mask]
    offsets = offsets - np.searchsorted(np.flatnonzero(~keep_mask), offsets)

    byte_windows = np.ndarray(offsets[-1], "<u4", data, strides=(1,)).copy()
    hashes_by_size = {
        size: ((byte_windows & (256**size - 1)) * multiplier >> 16).astype(np.uint16)
        for size, multiplier in _MULTIPLIERS.items()
    }
    features = [np.empty(0, np.uint16)]
    counts = [np.empty(0, np.int64)]
    for start, stop in zip(offsets.tolist(), offsets[1:].tolist()):
        text_hashes = [
            hashes[start : max(start, stop + 2 - size)]
            for size, hashes in hashes_by_size.items()
        ]
        # A stable sort of 16-bit values uses radix sort. The default is only fast on some CPUs.
        ngrams = np.sort(np.concatenate(text_hashes), kind="stable")
        run_starts = find_run_starts(ngrams)
        features.append(ngrams[run_starts])
        counts.append(np.append(run_starts[1:], len(ngrams)) - run_starts)
    return (
        np.concatenate(features),
        np.concatenate(counts),
        np.cumsum(list(map(len, features))),
    )


def _update_document_frequencies(doc_freqs: np.ndarray, rows: pa.RecordBatch) -> None:
    doc_freqs += np.bincount(_ngram_counts(rows["text"])[0], minlength=_NUM_FEATURES)


def _compute_tfidf_vectors(
    texts: pa.Array, idf: np.ndarray
) -> tuple[list[_SparseVector], np.ndarray]:
    """Return the L2-normalized sparse TF-IDF vector and the n-gram count of each text."""
    features, counts, offsets = _ngram_counts(texts)
    weights = (1 + np.log(counts, dtype=np.float32)) * idf.take(features)
    weights /= np.sqrt(np.add.reduceat(weights * weights, offsets[:-1]))[
        offsets_to_segment_ids(offsets)
    ]
    vectors = zip(np.split(features, offsets[1:-1]), np.split(weights, offsets[1:-1]))
    return list(vectors), np.add.reduceat(counts, offsets[:-1])


def _cosine_similarities(
    vectors: list[_SparseVector], centroids: np.ndarray
) -> np.ndarray:
    return np.stack(
        [weights @ centroids.take(features, axis=0) for features, weights in vectors]
    )


def _fit_spherical_kmeans(
    idf: np.ndarray, count: int, sample: pa.RecordBatch
) -> Columns:
    """Fit spherical k-means for one language, initializing the clusters by text length quantile."""
    vectors, lengths = [], []
    for sample_text in sample.sort_by("lot")["text"]:
        vector, length = _compute_tfidf_vectors(pa.array([sample_text]), idf)
        vectors += vector
        lengths += list(length)
    assignments = np.argsort(np.argsort(lengths, kind="stable")) * count // len(vectors)
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros((count, _NUM_FEATURES), np.float32)
        for cluster, (features, weights) in zip(assignments, vectors):
            np.add.at(sums[cluster], features, weights)
        sums = sums[sums.any(axis=1)]
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
        assignments = _cosine_similarities(
            vectors, np.ascontiguousarray(centroids.T)
        ).argmax(axis=1)
    return sample["known"][: len(centroids)], np.arange(len(centroids)), list(centroids)


def _classify(model_bc: Broadcast, rows: pa.RecordBatch) -> Columns:
    model: _CentroidModel = model_bc.value
    vectors, lengths = _compute_tfidf_vectors(rows["text"], model.idf)
    similarities = _cosine_similarities(vectors, model.centroids)
    has_prediction = rows["has_letter"].to_numpy(zero_copy_only=False) & bool(
        similarities.size
    )
    nearest = (
        similarities.argmax(axis=1) if similarities.size else np.zeros(len(rows), int)
    )
    languages = model.languages.take(pa.array(nearest, mask=~has_prediction))
    scores = (
        np.minimum(similarities.max(axis=1, initial=0), 1).astype(np.float64)
        * has_prediction
    )
    return (
        rows["key"],
        rows["known"],
        rows["has_letter"],
        languages,
        scores,
        np.frexp(lengths)[1],
    )
