"""Tests for toxicity scoring, using nonsense words in place of toxic terms."""

import numpy as np
import pyarrow as pa
import pytest

from starload.llm.text_cnn import TextCnnConfig, TextCnn, hash_words_to_buckets
from starload.llm.toxicity import ToxicityConfig, calibrate_thresholds, score_toxicity
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
)
from tests.support import to_multiset, values

LABELS_DDL = "doc_id long, toxic int"


def make_example_text(n):
    toxic_word = f"grumble{'abc'[n % 3]}" if n % 4 == 0 else ""
    return f"{generate_text(n, 20, 300)} {toxic_word} {generate_text(-n - 1, 20, 300)}"


def test_wide_conv_filters_learn_word_order():
    labels = np.arange(1200) % 2
    bigrams = ["blorp snarf", "snarf blorp"]
    texts = [
        f"{generate_text(n, 4, 9)} {bigrams[n % 2]} {generate_text(n + 0.5, 4, 9)}"
        for n in range(1200)
    ]
    buckets, offsets = hash_words_to_buckets(pa.array(texts[:1000]))
    model = TextCnn(np.split(buckets, offsets[1:-1]), labels[:1000], TextCnnConfig())
    assert (
        (model.probabilities(pa.array(texts[1000:])) >= 0.5) == labels[1000:]
    ).mean() > 0.95


def test_scores_held_out_and_edge_case_rows(spark, frame):
    rows = [(n, make_example_text(n), "xx") for n in range(400)] + EDGE_CASE_ROWS
    rows += [(1000, f"{LONG_TEXT} GRUMBLEA!", "yy"), (1001, make_example_text(0), "yy")]
    labels = [(n, int(n % 4 == 0)) for n in range(300)] + [
        (0, 0),
        (None, 1),
        (301, None),
        (-1, 0),
    ]
    scored = score_toxicity(
        make_documents_df(spark, rows), frame(LABELS_DDL, labels)
    ).collect()
    assert to_multiset(row[:1] for row in scored) == to_multiset(
        row[:1] for row in rows
    )
    assert all(0 < row.score < 1 for row in scored)
    assert {row.doc_id for row in scored if row.flagged} == {
        *range(0, 400, 4),
        1000,
        1001,
    }
    scores = {row.doc_id: row.score for row in scored}
    assert (scores[-1], scores[0]) == pytest.approx((scores[-2], scores[1001]))


@pytest.mark.parametrize(
    "settings", [ToxicityConfig(sample_rows=0), ToxicityConfig(sample_bytes=10)]
)
def test_empty_training_sample_gives_constant_score(spark, frame, settings):
    df = make_documents_df(spark, [(n, make_example_text(n)) for n in range(8)])
    scored_df = score_toxicity(
        df, frame(LABELS_DDL, [(0, 1), (4, 1), (5, 0)]), settings
    )
    assert len(set(values(scored_df, "score"))) == 1 and not any(
        values(scored_df, "flagged")
    )


def test_calibrates_threshold_per_language(frame):
    scores = {"loud": (0.75, 0.9), "quiet": (0.05, 0.2), "plain": (0.0, 1.0)}
    rows = [
        (lang, lang_scores[toxic], bool(toxic))
        for lang, lang_scores in scores.items()
        for toxic in (0, 1)
    ] * 3
    rows += [("rare", 0.1, True), ("rare", 0.0, False)]
    thresholds_df = calibrate_thresholds(
        frame("lang string, score double, toxic boolean", rows), 3
    )
    assert dict(thresholds_df.collect()) == {"loud": 0.76, "quiet": 0.2, "plain": 0.5}
