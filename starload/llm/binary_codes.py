"""Encode vectors as binary codes with iterative quantization (ITQ) for multi-index hashing.

ITQ (Gong and Lazebnik, 2011) centers the vectors, projects them onto their principal components,
and learns the rotation that minimizes sign quantization error. Each bit is then set for about
half of the vectors. Longer codes use several rotations; for high-dimensional vectors, each one
rotates its own random projection of all components, so no direction is discarded. The code is
split into substrings, one key per hash table (Norouzi et al., 2012), so that similar codes
collide in at least one table.
"""

from dataclasses import dataclass
from math import acos, ceil, log, pi

import numpy as np

_BITS_PER_ROTATION = 64
_ITERATIONS = 30
_TRIALS = 8192
_SPARE_TABLES = 2


@dataclass(frozen=True)
class BinaryCoder:
    """Encodes each vector as ``tables`` hash keys of ``bits`` bits each.

    ``radius`` is the maximum Hamming distance between neighbors.
    """

    mean: np.ndarray
    projection: np.ndarray
    tables: int
    bits: int
    radius: int = 0

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return one row of hash keys per unit vector."""
        signs = (vectors - self.mean) @ self.projection[
            :, : self.tables * self.bits
        ] > 0
        return signs.reshape(len(vectors), self.tables, self.bits) @ (
            1 << np.arange(self.bits)
        )


def fit_coder(
    sample: np.ndarray, cosine: float, recall: float, bits: int
) -> BinaryCoder:
    """Fit a coder where unit vectors at similarity ``cosine`` collide with probability ``recall``.

    Half of the sample is used to fit the rotations. The held-out half is paired with synthetic
    neighbors at exactly that similarity to estimate how many tables are needed. The recall target
    must be met for both isotropic noise and noise with the sample's covariance. If the maximum
    table count falls short, keys are shortened, down to zero bits, where every pair is compared.
    """
    rng = np.random.default_rng(0)
    dimension = sample.shape[1]
    if len(sample) < 2 or dimension < 2:
        return BinaryCoder(
            np.zeros(dimension), np.zeros((dimension, 0)), tables=1, bits=0
        )
    miss_probability = min(max(1 - (1 - acos(cosine) / pi) ** bits, 0.01), 0.95)
    max_tables = _SPARE_TABLES * ceil(log(1 - recall) / log(miss_probability))
    mean = sample[::2].mean(axis=0)
    centered = sample[::2] - mean
    variances, components = np.linalg.eigh(centered.T @ centered)
    projection = _fit_projection(centered, components, max_tables * bits, rng)

    anchors = rng.choice(sample[1::2], _TRIALS)
    isotropic = rng.normal(size=anchors.shape)
    correlated = isotropic * np.sqrt(np.maximum(variances, 1e-12)) @ components.T
    neighbors = [
        _synthesize_neighbours(anchors, noise, cosine)
        for noise in (isotropic, correlated)
    ]
    while True:
        coder = BinaryCoder(mean, projection, max_tables, bits)
        bit_diffs = coder.keys(anchors) ^ np.stack(
            [coder.keys(vectors) for vectors in neighbors]
        )
        recall_curve = (
            np.logical_or.accumulate(bit_diffs == 0, axis=2).mean(axis=1).min(axis=0)
        )
        if recall_curve[-1] >= recall:
            num_tables = int(np.argmax(recall_curve >= recall)) + 1
            radius = int(
                np.bitwise_count(bit_diffs[:, :, :num_tables]).sum(axis=2).max()
            )
            return BinaryCoder(mean, projection, num_tables, bits, radius)
        bits -= 1


def learn_rotation(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Learn the ITQ rotation by alternating sign quantization and orthogonal Procrustes steps."""
    rotation = np.linalg.qr(rng.normal(size=(points.shape[1],) * 2))[0]
    for _ in range(_ITERATIONS):
        u, _, vt = np.linalg.svd(points.T @ np.where(points @ rotation > 0, 1.0, -1.0))
        rotation = u @ vt
    return rotation


def _fit_projection(
    centered: np.ndarray, components: np.ndarray, bits: int, rng: np.random.Generator
) -> np.ndarray:
    dimension, blocks = len(components), []
    for _ in range(max(1, ceil(bits / min(dimension, _BITS_PER_ROTATION)))):
        basis = components
        if dimension > _BITS_PER_ROTATION:
            basis = (
                components
                @ np.linalg.qr(rng.normal(size=(dimension, _BITS_PER_ROTATION)))[0]
            )
        blocks.append(basis @ learn_rotation(centered @ basis, rng))
    return np.hstack(blocks)


def _synthesize_neighbours(
    vectors: np.ndarray, noise: np.ndarray, cosine: float
) -> np.ndarray:
    orthogonal = noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal
