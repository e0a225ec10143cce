import pickle
import random
from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from starload.llm.arrays import AlignedTable, mix64
from starload.llm.lm_scoring import score_texts
from starload.llm.maxent import (
    DISCOUNT,
    MaxEntConfig,
    SoftmaxTree,
    Vocabulary,
    WordModel,
    hash_contexts,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    ascii_lower,
    make_documents_df,
    generate_text,
    split_words,
)

SMALL_MODEL = MaxEntConfig(width=4, table_bits=8)
HASHES = mix64(np.arange(41, dtype=np.uint64))
COUNTS = 1 + 300 // np.arange(1, 41)


@pytest.fixture
def vocabulary():
    return Vocabulary(HASHES[:40], COUNTS, COUNTS.sum(), 40, SMALL_MODEL)


@pytest.fixture
def weights():
    return np.random.default_rng(0).normal(size=(256, 4)).astype(np.float32)


def generate_markov_text(seed):
    """Generate words from a Markov chain in which each word has two possible successors."""
    rng, word_ids = random.Random(seed), [0]
    for _ in range(80):
        word_ids.append((word_ids[-1] * 7 + rng.choice([1, 2])) % 60)
    return [f"w{word_id}" for word_id in word_ids]


def test_next_word_probabilities_sum_to_one(vocabulary, weights):
    ranks = np.array([[3, 20, 7, last] for last in range(41)]).ravel()
    contexts = hash_contexts(HASHES[ranks], 4 * np.arange(42), SMALL_MODEL)[3::4]
    classes = vocabulary.classes(HASHES)
    probs = np.exp(vocabulary.tree.log_probabilities(weights, classes, contexts))
    train_hashes = np.random.default_rng(0).permutation(np.repeat(HASHES[:40], COUNTS))
    train_data = (
        train_hashes,
        hash_contexts(train_hashes, np.array([0, len(train_hashes)]), SMALL_MODEL),
        np.arange(len(train_hashes)) % 5,
    )
    for class_id in set(classes):
        train_mask, vocab_mask = (
            vocabulary.classes(train_hashes) == class_id,
            classes == class_id,
        )
        model = WordModel(
            *(array[train_mask] for array in train_data),
            vocabulary.unseen_mass(class_id),
            SMALL_MODEL,
        )
        probs[vocab_mask] *= np.exp(
            model.score(HASHES[vocab_mask], contexts[vocab_mask])[1]
        )
    num_unseen_words = 40 * DISCOUNT / (1 - DISCOUNT)
    assert probs[:40].sum() + num_unseen_words * probs[40] == pytest.approx(1)


def test_observed_minus_expected_counts_match_numerical_gradient(vocabulary, weights):
    rng = np.random.default_rng(1)
    hashes = HASHES[rng.integers(41, size=200)]
    tokens = vocabulary.classes(hashes), hash_contexts(
        hashes, np.array([0, 50, 200]), SMALL_MODEL
    )
    totals = np.zeros((2, 256, 4), np.float32)
    step = rng.normal(0, 0.003, (256, 4))
    vocabulary.tree.add_statistics(totals, weights, *tokens)
    log_prob_plus, log_prob_minus = (
        vocabulary.tree.log_probabilities(np.float32(weights + delta), *tokens).sum()
        for delta in (step, -step)
    )
    assert (log_prob_plus - log_prob_minus) / 2 == pytest.approx(
        ((totals[0] - totals[1]) * step).sum(), rel=0.01
    )


def test_model_learns_word_order_from_training_rows_only(spark):
    held_out = [
        (-1, generate_markov_text(-1)),
        (-2, sorted(generate_markov_text(-1))),
        (-3, ["unseen"] * 81),
    ]
    rows = [
        (n, " ".join(words))
        for n, words in held_out + [(n, generate_markov_text(n)) for n in range(400)]
    ]
    scored_df = score_texts(make_documents_df(spark, rows), col("doc_id") >= 0).filter(
        "doc_id < 0"
    )
    unseen, reordered, fluent = sorted(scored_df.collect())
    assert fluent.base_score == pytest.approx(reordered.base_score)
    assert max(unseen.score, reordered.score) < fluent.base_score < 2 * fluent.score < 0
    assert (unseen.n_known, fluent.train_tokens) == (1, 400 * 82)


@pytest.mark.parametrize("head_words", [1 << 19, 50])
def test_model_learns_rare_word_bigrams(spark, head_words):
    # Synthetic corpus: 5,000 more frequent words outrank 100 word pairs that always co-occur.
    common_text = " ".join(f"w{n}" for n in range(5000))
    train_texts = [common_text] * 25 + [f"a{n} b{n}" for n in range(100)] * 20
    eval_texts = [f"a{n} b{(n + shift) % 100}" for shift in (0, 1) for n in range(100)]
    df = make_documents_df(spark, list(enumerate(eval_texts + train_texts, -200)))
    scored_df = score_texts(df, col("doc_id") >= 0, MaxEntConfig(head_words=head_words))
    scores = np.array(
        [row.score for row in sorted(scored_df.filter("doc_id < 0").collect())]
    )
    assert (scores[:100] > scores[100:] + 0.5).all()


def test_deep_tree_leaves_are_distinct_outcomes():
    masses = 1 / np.arange(1, 5001)
    rng = np.random.default_rng(2)
    tree = SoftmaxTree(masses, SMALL_MODEL)
    leaves = np.arange(5000)
    zero_weights = tree.new_weights(256)
    contexts = np.full((5000, 3), 7, np.uint32)
    prior_probs, weighted_probs = (
        np.exp(tree.log_probabilities(tree_weights, leaves, contexts))
        for tree_weights in (
            zero_weights,
            np.float32(rng.normal(size=zero_weights.shape)),
        )
    )
    assert prior_probs == pytest.approx(masses / masses.sum(), rel=1e-4)
    assert (
        weighted_probs.sum() == pytest.approx(1)
        and len(set(np.log(weighted_probs / prior_probs).round(5))) > 4900
    )


def test_node_skips_unused_outcome_slots():
    tree = SoftmaxTree(np.array([3.0, 1.0]), MaxEntConfig())
    contexts = np.ones((4, 3), np.uint32)
    totals = np.zeros((2, 50, 16), np.float32)
    weights = np.zeros((50, 16), np.float32)
    tree.add_statistics(totals, weights, np.array([0, 1, 0, 1]), contexts)
    assert totals.sum(axis=1)[:, :2] == pytest.approx(np.array([[8, 8], [12, 4]]))
    assert not totals[:, :, 2:].any() and tree.new_weights(49).shape == (50, 2)


@pytest.mark.parametrize("width", [6, 12, 16])
def test_none_and_zero_weights_give_same_statistics(width):
    tree = SoftmaxTree(1 / np.arange(1, 301), MaxEntConfig(width=width))
    leaves = np.arange(300)
    zero_weights = tree.new_weights(64)
    contexts = np.ones((300, 3), np.uint32)
    totals = np.zeros((2, 2, *zero_weights.shape), np.float32)
    for case_totals, weights in zip(totals, (zero_weights, None)):
        tree.add_statistics(case_totals, weights, leaves, contexts)
    assert (totals[0] == totals[1]).all()
    weights = np.float32(np.random.default_rng(3).normal(size=zero_weights.shape))
    assert np.exp(
        tree.log_probabilities(weights, leaves, contexts)
    ).sum() == pytest.approx(1)


def test_pickled_table_preserves_values_and_cache_line_alignment(weights):
    cells = pickle.loads(pickle.dumps(AlignedTable(weights))).cells
    assert (cells == weights).all() and cells.ctypes.data % 64 == 0


def test_weights_and_classes_scale_with_corpus_size():
    small_vocab, large_vocab = (
        Vocabulary(HASHES[:40], COUNTS, 100 * n, n, SMALL_MODEL) for n in (10**6, 10**8)
    )
    word_hashes = mix64(np.arange(10**6, dtype=np.uint64))
    assert large_vocab.rows == 100 * small_vocab.rows
    assert (
        large_vocab.classes(word_hashes).max()
        > 90 * small_vocab.classes(word_hashes).max()
    )


def test_counts_are_exact_beyond_broadcast_vocabulary_and_for_edge_cases(
    spark, as_if_large
):
    rows = [
        (n, f"{generate_text(n, 40, 30).upper()} {generate_text(n, 20)}", "xx")
        for n in range(60)
    ] + EDGE_CASE_ROWS
    rows += [(100, "only held out", None)]
    tokenized = [[*split_words(ascii_lower(row[1])), None] for row in rows]
    counts = Counter(
        token for row, tokens in zip(rows, tokenized) if row[2] for token in tokens
    )
    denominator = counts.total() + 0.1 * (len(counts) + 1)
    expected = [
        (
            (
                str(row[0]),
                len(tokens),
                sum(token in counts for token in tokens),
                counts.total(),
            ),
            sum(log10((counts[token] + 0.1) / denominator) for token in tokens),
        )
        for row, tokens in zip(rows, tokenized)
    ]
    config = MaxEntConfig(head_words=50, rounds=2)
    scored = score_texts(
        make_documents_df(spark, rows), col("lang") == "xx", config
    ).collect()
    actual = sorted(((str(row.doc_id), *row[1:4]), row.base_score) for row in scored)
    assert actual == [
        (doc_counts, pytest.approx(base_score))
        for doc_counts, base_score in sorted(expected)
    ]
    assert all(-np.inf < row.score < 0 for row in scored)


def test_scores_are_zero_without_training_data(spark):
    scored_df = score_texts(
        make_documents_df(spark, [(1, "a b")]), lit(False), MaxEntConfig(rounds=1)
    )
    assert tuple(scored_df.first()) == pytest.approx((1, 3, 0, 0, 0, 0))
