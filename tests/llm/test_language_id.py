"""Tests for language identification, using synthetic languages."""

import random

import pytest
from pyspark.sql.functions import col, when

from starload.llm.language_id import (
    LanguageIdConfig,
    drop_unidentified,
    identify_languages,
)
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df
from tests.support import to_multiset

# Language "bb" uses two scripts, so a single centroid cannot represent it.
SYLLABLES = [
    ("aa", "ka lo mi nu pa te ri so".split()),
    ("bb", "sch ung ver eit ach ber te ri".split()),
    ("bb", "да ли мо ра ко ше ну ви".split()),
]
UNKNOWN_LANGUAGE_SYLLABLES = "αβ γο δε ζη θι κλ".split()


def generate_syllable_text(syllables, seed, num_words):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(num_words))


def generate_corpus(count):
    languages = [SYLLABLES[n % 3] for n in range(count)]
    return [
        (n, generate_syllable_text(syllables, n, 3 + n % 70), lang)
        for n, (lang, syllables) in enumerate(languages)
    ]


def test_classifies_held_out_unknown_language_and_edge_case_rows(spark):
    labeled = generate_corpus(400)
    held_out = [(n, text.upper(), "wrong") for n, text, _ in labeled[300:]]
    unknown = [
        (1000, generate_syllable_text(UNKNOWN_LANGUAGE_SYLLABLES, 0, 50)),
        (1001, "12 + 34 = 46 😀"),
    ]
    rows = (
        labeled[:300]
        + held_out
        + unknown
        + [(1002, generate_syllable_text(SYLLABLES[0][1], 0, 90_000))]
        + EDGE_CASE_ROWS
    )
    label_col = when(col("doc_id").between(0, 299), col("lang"))
    predictions = identify_languages(
        make_documents_df(spark, rows), label_col, LanguageIdConfig(sample_rows=80)
    )
    predictions = predictions.collect()
    assert to_multiset(row[:1] for row in predictions) == to_multiset(
        row[:1] for row in rows
    )
    assert all(0 <= row.score <= 1 for row in predictions)

    by_id = {row.doc_id: row for row in predictions}
    assert [by_id[n][1::2] for n, *_ in labeled] == [
        (lang, False) for *_, lang in labeled
    ]
    assert by_id[1002][1::2] == ("aa", False)
    assert by_id[1000].rejected and by_id[1000].lang_pred in ("aa", "bb")
    assert {by_id[n][1:] for n in (1001, -1, -2, -3)} == {("und", 0.0, True)}


def test_accepts_language_with_one_example_and_breaks_ties_alphabetically(spark):
    train_text, held_out_text = (
        generate_syllable_text(SYLLABLES[0][1], seed, 8) for seed in (1, 2)
    )
    df = make_documents_df(
        spark, [(1, train_text, "bb"), (2, train_text, "aa"), (3, held_out_text)]
    )
    predictions_df = identify_languages(df, col("lang"))
    assert to_multiset(predictions_df.select("lang_pred", "rejected")) == to_multiset(
        [("aa", False)] * 3
    )


def test_unlabeled_corpus_drops_only_texts_without_letters(spark):
    df = make_documents_df(
        spark, [(1, "some words"), (1, "some words"), (1, "..."), (None, None)]
    )
    assert to_multiset(drop_unidentified(df, col("lang"))) == to_multiset(
        df.filter("text = 'some words'")
    )


def test_raises_when_model_is_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="centroids"):
        identify_languages(
            make_documents_df(spark, generate_corpus(300)), col("doc_id")
        )
