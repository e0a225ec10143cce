import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from starload.llm.arrays import lengths_to_offsets
from starload.llm.jaccard_join import (
    JaccardJoinConfig,
    drop_near_duplicates,
    cluster_similar_documents,
    overlap_counts,
    compute_blocking_keys,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    ascii_lower,
    make_documents_df,
    replace_words,
    ngram_set,
    generate_text,
    split_words,
)
from tests.support import to_multiset, find_connected_components, get_executed_plan

BASE_TEXT = generate_text("base", 200)
NEAR_DUPLICATE_ROWS = [
    *[(n, BASE_TEXT) for n in range(20, 25)],
    (10, BASE_TEXT.upper().replace(" ", "\n")),
    *[(30 + n, replace_words(BASE_TEXT, *range(5, 10 * n, 5))) for n in range(1, 12)],
    *[(50 + n, generate_text("ladder", size)) for n, size in enumerate([92, 102, 114])],
    *[(60, "two words"), (61, "Two  words"), (62, "two"), (63, "É a"), (64, "é a")],
]


def cluster_brute_force(rows, ngram_size, threshold_pct):
    tokenized = [split_words(ascii_lower(row[1])) for row in rows]
    ngrams = [
        ngram_set(words, min(ngram_size, len(words))) - {()} for words in tokenized
    ]
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if (overlap := len(ngrams[a] & ngrams[b]))
        and 100 * overlap >= threshold_pct * (len(ngrams[a]) + len(ngrams[b]) - overlap)
    ]
    component = find_connected_components(range(len(rows)), edges)
    degree = Counter(sum(edges, ()))
    for i, row in enumerate(rows):
        member_ids = [
            other[0] for j, other in enumerate(rows) if component[j] == component[i]
        ]
        yield row[0], len(ngrams[i]), min(
            set(member_ids) - {None}, default=None
        ), degree[i]


def test_overlap_counts_match_dense_matrix_product():
    rng = np.random.default_rng(0)
    density = np.repeat([0.002, 0.02, 0.7], [3000, 300, 30])
    left, right = (
        rng.random((num_rows, len(density))) < density for num_rows in (300, 200)
    )
    blocks = [
        (np.nonzero(matrix)[1], lengths_to_offsets(matrix.sum(axis=1)))
        for matrix in (left, right)
    ]
    assert (overlap_counts(*blocks) == left.astype(float) @ right.T).all()


def generate_random_sets(count, size):
    return np.random.default_rng(size).integers(0, 2**64, (count, size), np.uint64)


def partition_sets(sets, threshold):
    offsets = sets.shape[1] * np.arange(len(sets) + 1)
    config = JaccardJoinConfig(threshold=threshold)
    keys, offsets = compute_blocking_keys(
        config, sets.ravel(), np.ones(sets.size), offsets
    )
    return [set(set_keys.tolist()) for set_keys in np.split(keys, offsets[1:-1])]


@pytest.mark.parametrize("size", [4, 8, 11, 20, 44])
def test_unrelated_small_sets_share_no_blocking_key(size):
    blocking_keys = partition_sets(generate_random_sets(20_000, size), 0.8)
    assert len(set().union(*blocking_keys)) == sum(map(len, blocking_keys))


@pytest.mark.parametrize(
    "shared, size", [(4, 5), (8, 10), (20, 25), (9, 10), (6, 10), (2, 4)]
)
def test_small_sets_at_threshold_always_share_blocking_key(shared, size):
    sets = generate_random_sets(20_000, size)
    superset_keys, subset_keys = (
        partition_sets(batch, shared / size) for batch in (sets, sets[:, :shared])
    )
    assert all(left & right for left, right in zip(superset_keys, subset_keys))


def test_clusters_match_brute_force_on_near_duplicates_and_edge_cases(spark):
    rows = NEAR_DUPLICATE_ROWS + EDGE_CASE_ROWS
    clustered = cluster_similar_documents(
        make_documents_df(spark, rows), JaccardJoinConfig(3, 0.9)
    ).collect()
    assert to_multiset(clustered) == to_multiset(cluster_brute_force(rows, 3, 90))
    # A Jaccard similarity of 90/100 is exactly at the threshold; 100/112 is just below it.
    assert {(51, 100, 50, 1), (52, 112, 52, 0)} <= set(map(tuple, clustered))


@pytest.mark.parametrize("size, percent", [(1, 50), (5, 80)])
def test_finds_all_similar_pairs_across_set_sizes_and_blocks(
    spark, as_if_large, size, percent
):
    rng, rows = random.Random(size), []
    for n in range(240):
        words = generate_text(n % 4, 150).split()[
            rng.randrange(8) : rng.randrange(10, 150)
        ]
        rows.append(
            (n, replace_words(" ".join(words), *rng.sample(range(len(words)), n % 3)))
        )
    config = JaccardJoinConfig(size, percent / 100, block_rows=16)
    assert to_multiset(
        cluster_similar_documents(make_documents_df(spark, rows), config)
    ) == to_multiset(cluster_brute_force(rows, size, percent))


def test_dedup_keeps_one_full_row_per_cluster_and_shuffles_documents_once(
    spark, as_if_large
):
    df = make_documents_df(
        spark,
        [(3, BASE_TEXT), *[(2, replace_words(BASE_TEXT, 7))] * 2, (5, ""), (6, "")],
    )
    deduped_df = drop_near_duplicates(df)
    assert deduped_df.columns == df.columns
    # One exchange shuffles the documents; the other is for the keys to keep.
    assert get_executed_plan(deduped_df).count("Exchange") == 2
    assert to_multiset(deduped_df) == to_multiset(df.filter("doc_id != 3").distinct())
