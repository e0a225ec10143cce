import numpy as np
import pytest

from starload.llm.binary_codes import fit_coder, learn_rotation
from starload.llm.embedding_dedup import (
    EmbeddingDedupConfig,
    cluster_similar_embeddings,
)
from tests.llm.corpora import with_conflicting_columns
from tests.support import to_multiset, find_connected_components

EMBEDDINGS_DDL = "vec_id long, embedding array<double>, label int"


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_learned_rotation_is_orthogonal_and_reduces_quantization_error():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(500, 8)) * np.geomspace(0.1, 3, 8)
    rotation = learn_rotation(points, rng)
    assert np.allclose(rotation @ rotation.T, np.eye(8))
    errors = [
        ((np.sign(vectors) - vectors) ** 2).sum()
        for vectors in (points @ rotation, points)
    ]
    assert errors[0] < 0.7 * errors[1]


def test_bits_are_balanced_for_uncentered_vectors():
    vectors = normalize_vectors(np.random.default_rng(0).normal(size=(3000, 32)) + 1)
    coder = fit_coder(vectors, 0.98, 0.99, 12)
    bits = coder.keys(vectors)[:, :, None] >> np.arange(coder.bits) & 1
    assert coder.bits > 8 and np.abs(bits.mean(axis=0) - 0.5).max() < 0.1


@pytest.mark.parametrize("bits", [8, 16])
def test_recall_for_high_dimensional_vectors_with_decaying_spectrum(bits):
    rng = np.random.default_rng(2)
    spectrum = np.arange(1, 769) ** -0.5
    sample, anchors, noise = (
        normalize_vectors(rng.normal(size=(n, 768)) * spectrum)
        for n in (4096, 9000, 9000)
    )
    noise = normalize_vectors(
        noise - (noise * anchors).sum(axis=1, keepdims=True) * anchors
    )
    coder = fit_coder(sample, 0.98, 0.999, bits)
    differing_bits = coder.keys(anchors) ^ coder.keys(
        0.98 * anchors + np.sqrt(1 - 0.98**2) * noise
    )
    within_radius = np.bitwise_count(differing_bits).sum(axis=1) <= coder.radius
    assert (
        (differing_bits == 0).any(axis=1) & within_radius
    ).mean() >= 0.998 and coder.bits == bits


@pytest.mark.parametrize("offset", [0, 1])
def test_high_recall_and_no_false_positives_against_brute_force(
    frame, as_if_large, offset
):
    rng = np.random.default_rng(1)
    centroids = normalize_vectors(rng.normal(size=(200, 48)) + offset)
    cluster_ids = np.concatenate([np.zeros(300, int), rng.integers(200, size=600)])
    # The noise spreads within-cluster cosine similarities across both sides of the threshold.
    vectors = normalize_vectors(centroids[cluster_ids] + rng.normal(0, 0.02, (900, 48)))
    labels = cluster_ids % 3
    adjacency = (
        (vectors @ vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(900, dtype=bool)
    )

    embeddings_df = frame(
        EMBEDDINGS_DDL, zip(range(900), vectors.tolist(), labels.tolist())
    )
    result_rows = sorted(
        cluster_similar_embeddings(
            embeddings_df, EmbeddingDedupConfig(block_rows=64)
        ).collect()
    )
    degrees = np.array([row.n_links for row in result_rows])
    assert (
        degrees <= adjacency.sum(axis=1)
    ).all() and degrees.sum() >= 0.99 * adjacency.sum() > 20_000
    components = find_connected_components(range(900), np.argwhere(adjacency).tolist())
    assert all(
        components[row.component_id] == components[row.vec_id] for row in result_rows
    )
    assert (
        np.mean([row.component_id == components[row.vec_id] for row in result_rows])
        >= 0.99
    )


def test_handles_edge_case_rows(frame):
    invalid_vectors = [
        None,
        [],
        [0, 0, 0],
        [1, None, 3],
        [1, float("nan"), 3],
        [1, float("inf"), 3],
    ]
    singletons = [(vector, 1) for vector in invalid_vectors * 2] + [
        ([1, 2, 3], None)
    ] * 2
    singletons += [([1, 2, 3], 2), ([-1, -2, -3], 1), ([1, 2, 3, 0], 1)]
    near_duplicates = [
        (-1, [1, 2, 3]),
        (-1, [1, 2, 3]),
        (None, [1e300, 2e300, 3e300]),
        (99, [1, 2, 3.1]),
    ]
    rows = [(n, *row) for n, row in enumerate(singletons)] + [
        (*row, 1) for row in near_duplicates
    ]
    rows += [(70, [1] * 5000, 1), (71, [2] * 5000, 1)]
    assert to_multiset(
        cluster_similar_embeddings(
            with_conflicting_columns(frame(EMBEDDINGS_DDL, rows))
        )
    ) == to_multiset(
        [(n, 0, n, True) for n in range(len(singletons))]
        + [(vec_id, 3, -1, vec_id == -1) for vec_id, _ in near_duplicates]
        + [(70, 1, 70, True), (71, 1, 70, False)]
    )
