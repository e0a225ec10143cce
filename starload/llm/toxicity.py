"""Score toxicity with a convolutional classifier and calibrate per-language thresholds."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    least,
    lit,
    max_by,
    octet_length,
    sequence,
    struct,
)

from starload.llm.documents import doc_id, hash_uniform, sample_prefilter, text
from starload.llm.tasks import Columns, map_slices
from starload.llm.text_cnn import (
    HASHES_PER_WORD,
    TextCnnConfig,
    TextCnn,
    hash_words_to_buckets,
)
from starload.llm.words import Words
from starload.operators.skew import skew_join
from starload.runtime import Scratch, stage

DEFAULT_THRESHOLD = 0.5

_THRESHOLD_STEPS = 100
_SKETCH_NGRAM, _SKETCH_SIZE = 5, 8


@dataclass(frozen=True)
class ToxicityConfig:
    """Training and threshold calibration settings.

    The training sample is capped at ``sample_rows`` untruncated texts and ``sample_bytes`` in
    total. A language needs ``least_examples`` labelled texts per class to get its own threshold.
    """

    sample_rows: int = 12_000
    sample_bytes: int = 32 << 20
    least_examples: int = 20
    architecture: TextCnnConfig = TextCnnConfig()


def score_toxicity(
    documents_df: DataFrame,
    labels_df: DataFrame,
    config: ToxicityConfig = ToxicityConfig(),
) -> DataFrame:
    """Train a toxicity classifier and score every document.

    Returns one row per document: ``doc_id``, a ``score`` from 0 to 1, the ``threshold`` for its
    ``lang``, and ``flagged`` (``score >= threshold``).

    ``labels_df`` has ``doc_id`` and ``toxic`` (0 or 1) for the training documents. Labels with
    nulls are ignored, and an id with multiple labels is toxic if any of them is. Scores depend
    only on the text, which is never truncated, and null text is treated as empty. Without labels,
    all texts get the same score and none is flagged.

    Each threshold maximises F1 over all labelled texts in its language, defaulting to 0.5 if the
    language is null or has too few labels. Ids may be null or duplicated, duplicate rows get the
    same score, other columns are ignored, and empty input returns no rows.
    """
    spark = documents_df.sparkSession
    doc_labels_df = labels_df.select(
        doc_id(), (col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    with Scratch(spark) as scratch:
        doc_labels_df = scratch.stage(
            doc_labels_df.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        )
        sample_df = _sample_labelled_texts(
            documents_df.select(doc_id(), text()), doc_labels_df, config, scratch
        )
        model = spark.sparkContext.broadcast(
            _fit_classifier(sample_df, config.architecture)
        )
        texts_df = documents_df.select(doc_id(), col("lang").cast("string"), text())
        schema = "doc_id long, lang string, score double"
        scored_df = stage(map_slices(texts_df, partial(_score_batch, model), schema))
        thresholds_df = stage(
            calibrate_thresholds(
                scored_df.join(doc_labels_df, "doc_id"), config.least_examples
            )
        )
    joined_df = skew_join(scored_df, thresholds_df, ["lang"], "left")
    threshold = coalesce("threshold", lit(DEFAULT_THRESHOLD))
    flagged = (col("score") >= threshold).alias("flagged")
    return joined_df.select("doc_id", "score", threshold.alias("threshold"), flagged)


def calibrate_thresholds(labelled_df: DataFrame, min_examples: int) -> DataFrame:
    """Return the ``threshold`` with the best F1 per ``lang``, from ``score`` and boolean ``toxic``.

    Thresholds are searched in steps of 0.01, and ties go to the one closest to 0.5.
    """
    score_bin = least(floor(col("score") * _THRESHOLD_STEPS), lit(_THRESHOLD_STEPS - 1))
    histogram_df = labelled_df.groupBy("lang", score_bin.alias("reached")).agg(
        count_if("toxic").alias("toxic"), count_if(~col("toxic")).alias("clean")
    )
    exploded_df = histogram_df.withColumn("step", explode(sequence(lit(0), "reached")))
    curve_df = exploded_df.groupBy("lang", "step").agg(
        F.sum("toxic").alias("hits"), F.sum("clean").alias("alarms")
    )
    num_toxic, num_clean = (
        F.max(name).over(Window.partitionBy("lang")) for name in ("hits", "alarms")
    )
    metrics_df = curve_df.select(
        "lang",
        (col("step") / _THRESHOLD_STEPS).alias("threshold"),
        (2 * col("hits") / (col("hits") + col("alarms") + num_toxic)).alias("f1"),
        least(num_toxic, num_clean).alias("examples"),
    )
    rank_key = struct("f1", -F.abs(col("threshold") - DEFAULT_THRESHOLD), "threshold")
    eligible_by_lang = metrics_df.filter(col("examples") >= min_examples).groupBy(
        "lang"
    )
    return eligible_by_lang.agg(max_by("threshold", rank_key).alias("threshold"))


def _sample_labelled_texts(
    texts_df: DataFrame, labels_df: DataFrame, config: ToxicityConfig, scratch: Scratch
) -> DataFrame:
    """Sample the distinct labelled texts with the lowest hashes, without shuffling other texts."""
    hashed_df = texts_df.withColumn("lot", hash_uniform("text"))
    size = coalesce(octet_length("text"), lit(0)).alias("size")
    labelled_df = hashed_df.select("doc_id", "lot", size).join(labels_df, "doc_id")
    duplicate_groups = labelled_df.groupBy("lot", "toxic", "size")
    labelled_df = scratch.stage(duplicate_groups.agg(F.min("doc_id").alias("doc_id")))
    eligible_df = labelled_df.filter(col("size") <= config.sample_bytes)
    candidates_df = eligible_df.filter(
        sample_prefilter(col("lot"), config.sample_rows, eligible_df.count())
    )
    top_rows = candidates_df.orderBy("lot", "toxic").limit(config.sample_rows).toArrow()
    within_budget = top_rows.filter(
        np.cumsum(top_rows["size"].to_numpy()) <= config.sample_bytes
    )
    sample_keys_df = broadcast(
        texts_df.sparkSession.createDataFrame(within_budget, candidates_df.schema)
    )
    return (
        hashed_df.join(sample_keys_df, ["doc_id", "lot"])
        .select("lot", "toxic", "text")
        .distinct()
    )


def _fit_classifier(sample_df: DataFrame, config: TextCnnConfig) -> TextCnn:
    """Drop near-duplicates from the sample and fit the classifier.

    Without deduplication, every rare word in a heavily duplicated text would look toxic.
    """
    schema = "lot double, toxic boolean, sketch array<long>, buckets binary"
    examples = map_slices(sample_df, _sketch_texts, schema).collect()
    seen, texts, labels = set(), [], []
    for example in sorted(examples, key=lambda example: (example.lot, example.toxic)):
        sketch = {(example.toxic, value) for value in example.sketch}
        if 2 * len(sketch & seen) <= len(sketch):
            texts.append(
                np.frombuffer(example.buckets, np.uint32).reshape(-1, HASHES_PER_WORD)
            )
            labels.append(example.toxic)
        seen |= sketch
    return TextCnn(texts, np.array(labels, int), config)


def _sketch_texts(rows: pa.RecordBatch) -> Columns:
    ngrams, offsets = Words.normalized(rows["text"]).ngram_sets(
        _SKETCH_NGRAM, keep_short=True
    )
    sketches = [
        hashes[:_SKETCH_SIZE]
        for hashes in np.split(ngrams.view(np.int64), offsets[1:-1])
    ]
    buckets, offsets = hash_words_to_buckets(rows["text"])
    serialized_buckets = [
        text_buckets.tobytes() for text_buckets in np.split(buckets, offsets[1:-1])
    ]
    return rows["lot"], rows["toxic"], sketches, serialized_buckets


def _score_batch(model: Broadcast, rows: pa.RecordBatch) -> Columns:
    return rows["doc_id"], rows["lang"], model.value.probabilities(rows["text"])
