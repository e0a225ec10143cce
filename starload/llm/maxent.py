"""A maximum-entropy language model with hashed features and a class-factored softmax.

Tokens are ranked by frequency and binned into classes (Goodman, 2001), so that
P(token | context) = P(class | context) * P(token | class, context). Both factors use a
hierarchical softmax, so every training word is a distinct outcome. Each n-gram and skip-gram
feature of the context is hashed to a row of a weight table, as in Mikolov et al. (2011). Each tree
has its own table, sized from its training data, so classes can be fitted independently. With
all-zero weights, the model reduces to a discounted unigram model.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, lcm, log

import numpy as np
import pyarrow as pa

from starload.llm.arrays import (
    GOLDEN_RATIO_64,
    HashIndex,
    aligned_zeros,
    lengths_to_offsets,
    mix64,
    concat_ranges,
)
from starload.llm.words import Words

# Absolute discount subtracted from every count. It reserves mass for three unseen words per seen
# word, each as likely as a word that was seen once.
DISCOUNT = 0.75

_END_TOKEN = 0
_TOKENS_PER_BATCH = 1 << 15
_VISITS_PER_BATCH = 1 << 13
_CELLS_PER_STEP = 1 << 15


@dataclass(frozen=True)
class MaxEntConfig:
    """Model and training hyperparameters.

    Each template in ``features`` combines the preceding tokens at the given distances. Each softmax
    has ``width`` outcomes. The class weight table starts at 2 ** ``table_bits`` rows and grows with
    the vocabulary. At most ``head_words`` of the most frequent tokens are broadcast, and the rest
    are assigned to classes by hash. The number of classes is chosen so that a multi-word class has
    at most about ``class_tokens`` training tokens. Training runs ``rounds`` steps on disjoint
    minibatches of documents, and ``damping`` limits the weight updates of rare features.
    """

    features: tuple[tuple[int, ...], ...] = ((1,), (1, 2), (2,), (3,))
    width: int = 16
    table_bits: int = 16
    head_words: int = 1 << 19
    class_tokens: int = 1 << 18
    rounds: int = 5
    damping: float = 8.0

    def __post_init__(self) -> None:
        if (
            self.width < 2
            or self.width % 2
            or self.damping <= 0
            or self.class_tokens < 1
        ):
            raise ValueError(
                "width must be even, and width, damping and class_tokens positive"
            )

    @property
    def reach(self) -> int:
        """The context window size, in tokens."""
        return max(
            (distance for template in self.features for distance in template), default=1
        )


def hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased word hashes with an end token after each text, and the text offsets."""
    words = Words.lowered(texts)
    hashes = np.insert(words.hashes(), words.bounds[1:], _END_TOKEN)
    return hashes, words.bounds + np.arange(len(words.bounds))


def hash_contexts(
    hashes: np.ndarray, offsets: np.ndarray, config: MaxEntConfig
) -> np.ndarray:
    """Return each token's preceding word hashes, nearest first, zero-padded at the start of a text."""
    short_hashes = (hashes >> 32).astype(np.uint32)
    positions = concat_ranges(0, np.diff(offsets))
    distances = range(1, config.reach + 1)
    return np.stack(
        [np.roll(short_hashes, lag) * (positions >= lag) for lag in distances], axis=1
    )


def update_weights(
    weights: np.ndarray, curvature: np.ndarray, totals: np.ndarray
) -> None:
    """Update the weights in place by the gradient divided by the accumulated curvature."""
    observed, expected = totals
    curvature += observed
    curvature += expected
    weights += (observed - expected) / curvature


class SoftmaxTree:
    """Hierarchical softmax in which each node splits its leaves into ranges of similar mass."""

    def __init__(self, masses: np.ndarray, config: MaxEntConfig):
        self._design, width = config, config.width
        cum_mass = np.concatenate([[0], np.cumsum(masses)])
        starts = np.array([0])
        stops = np.array([len(masses)])
        # A node with few outcomes stores them first and evaluates only that span of a row.
        spans = np.array([span for span in range(2, width + 1, 2) if width % span == 0])
        # For each level and span, _branches maps a leaf to node * width + outcome,
        # or to -1 if the leaf is not under any of those nodes.
        self._branches = []
        self._nodes = 0
        priors = [np.empty((0, width))]
        while (is_internal := stops - starts > 1).any():
            splits = [starts[is_internal]]
            stops = stops[is_internal]
            for remaining in range(width, 1, -1):
                start_mass = cum_mass[splits[-1]]
                even_split = np.searchsorted(
                    cum_mass, start_mass + (cum_mass[stops] - start_mass) / remaining
                )
                splits.append(
                    np.clip(
                        np.minimum(even_split, stops - remaining + 1),
                        splits[-1] + 1,
                        stops,
                    )
                )
            splits = np.stack([*splits, stops], axis=1)
            child_masses = np.diff(cum_mass[splits])
            priors.append(child_masses / child_masses.sum(axis=1, keepdims=True))

            starts = splits[:, :-1].ravel()
            stops = splits[:, 1:].ravel()
            branch_ids = self._nodes * width + np.arange(len(starts))
            leaves = concat_ranges(starts, stops - starts)
            branch_ids = np.repeat(branch_ids, stops - starts)
            node_spans = spans[
                np.searchsorted(spans, np.count_nonzero(np.diff(splits), axis=1))
            ]
            for span in np.unique(node_spans).tolist():
                leaf_mask = np.repeat(node_spans == span, splits[:, -1] - splits[:, 0])
                leaf_to_branch = np.full(len(masses), -1)
                leaf_to_branch[leaves[leaf_mask]] = branch_ids[leaf_mask]
                self._branches.append((span, leaf_to_branch))
            self._nodes += len(splits)
        self._log_priors = np.log(np.maximum(np.vstack(priors), 1e-25)).astype(
            np.float32
        )

    def table_shape(self, num_buckets: int) -> tuple[int, int]:
        """Return the weight table shape that lets each node address ``num_buckets`` hash buckets."""
        return num_buckets + self._nodes, lcm(2, *(span for span, _ in self._branches))

    def new_weights(self, num_buckets: int) -> np.ndarray:
        """Allocate a zero-initialized weight table."""
        return aligned_zeros(self.table_shape(num_buckets))

    def log_probabilities(
        self, weights: np.ndarray, leaves: np.ndarray, contexts: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each leaf given its context."""
        log_probs = np.zeros(len(leaves))
        for span, positions, nodes, outcomes, blocks in self._visits(
            weights.shape, leaves, contexts
        ):
            exp_logits, normalizers = self._odds(weights, span, nodes, blocks)
            numerators = exp_logits.take(np.arange(0, exp_logits.size, span) + outcomes)
            log_probs[positions] += np.log(numerators / normalizers)
        return log_probs

    def add_statistics(
        self,
        totals: np.ndarray,
        weights: np.ndarray | None,
        leaves: np.ndarray,
        contexts: np.ndarray,
    ) -> None:
        """Accumulate observed feature counts in ``totals[0]`` and expected counts in ``totals[1]``.

        Passing ``None`` for ``weights`` is equivalent to all-zero weights.
        """
        # The complex64 view lets each scatter-add update two counts at once.
        observed = totals[0].ravel()
        expected = totals[1].view(np.complex64).ravel()
        for span, _, nodes, outcomes, blocks in self._visits(
            totals.shape[1:], leaves, contexts
        ):
            probs, normalizers = self._odds(weights, span, nodes, blocks)
            probs /= normalizers.repeat(span)
            prob_pairs = probs.view(np.complex64).reshape(len(nodes), -1).T.ravel()
            columns = np.arange(span // 2)[:, None]
            np.add.at(observed, (blocks * span + outcomes).ravel(), np.float32(1))
            for block_offsets in blocks * len(columns):
                np.add.at(expected, (columns + block_offsets).ravel(), prob_pairs)

    def _visits(
        self, shape: tuple[int, ...], leaves: np.ndarray, contexts: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of node visits: the span, token positions, nodes, outcomes, and each
        feature's block index in a table of this ``shape`` split into span-sized blocks.
        """
        width = self._design.width
        for start in range(0, len(leaves), _TOKENS_PER_BATCH):
            batch = slice(start, start + _TOKENS_PER_BATCH)
            features = self._features(contexts[batch], shape[0] - self._nodes)
            batch_leaves = leaves[batch].astype(np.int64)
            for span, leaf_to_branch in self._branches:
                branches = leaf_to_branch.take(batch_leaves)
                active = np.flatnonzero(branches >= 0)
                for offset in range(0, len(active), _VISITS_PER_BATCH):
                    positions = active[offset : offset + _VISITS_PER_BATCH]
                    branch_ids = branches.take(positions)
                    nodes = branch_ids // width
                    blocks = features.take(positions, axis=1)
                    blocks += nodes
                    blocks *= shape[1] // span
                    yield span, start + positions, nodes, branch_ids - nodes * width, blocks

    def _odds(
        self,
        weights: np.ndarray | None,
        span: int,
        nodes: np.ndarray,
        blocks: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the softmax numerators, flattened in token order, and each token's normalizer."""
        logits = self._log_priors.reshape(-1, span).take(
            nodes * (self._design.width // span), 0
        )
        if weights is not None:
            for feature_blocks in blocks:
                logits += weights.reshape(-1, span).take(feature_blocks, axis=0)
        exp_logits = np.exp(logits.clip(-60, 20, out=logits), out=logits)
        return exp_logits.ravel(), exp_logits @ np.ones(span, np.float32)

    def _features(self, contexts: np.ndarray, num_buckets: int) -> np.ndarray:
        """Hash each feature of each token to one of ``num_buckets`` buckets."""
        context_hashes = contexts.T.astype(np.uint64, order="C")
        features = []
        for template_id, distances in enumerate(self._design.features, 1):
            hashes = np.full(len(contexts), template_id, np.uint64)
            for distance in distances:
                hashes = hashes * GOLDEN_RATIO_64 + context_hashes[distance - 1]
            features.append((mix64(hashes) >> 32) * np.uint64(num_buckets) >> 32)
        return np.stack(features).view(np.int64)


class Vocabulary:
    """Token-to-class mapping, and the ``tree`` that predicts classes using ``rows`` hash buckets.

    The first classes contain one word each, with frequencies stored in ``counts``. The other head
    words are binned by frequency, and tail words are hash-partitioned across the last classes.
    """

    def __init__(
        self,
        hashes: np.ndarray,
        counts: np.ndarray,
        total: int,
        vocab_size: int,
        config: MaxEntConfig,
    ):
        """``total`` and ``vocab_size`` cover all training tokens, including those not in ``hashes``."""
        order = np.lexsort([hashes, -counts])
        self._index = HashIndex(hashes[order])
        counts = counts[order]
        num_bins = config.width**2 // 2
        bin_size = int(np.clip(total // num_bins, 1, config.class_tokens))
        self.design = config
        self.counts = counts[: max(num_bins, np.count_nonzero(counts >= bin_size))]
        top_k = len(self.counts)
        classes = np.concatenate(
            [
                np.arange(top_k),
                top_k + lengths_to_offsets(counts[top_k:])[:-1] // bin_size,
            ]
        )
        masses = np.bincount(classes, counts - DISCOUNT)

        self._classes = np.append(classes, len(masses)).astype(np.int32)
        self._dealt = max(1, ceil((total - counts.sum()) / bin_size))
        self._unseen = max(DISCOUNT * vocab_size / self._dealt, 1 - DISCOUNT)
        tail_masses = np.full(
            self._dealt, max(total - masses.sum(), 1 - DISCOUNT) / self._dealt
        )
        self.tree = SoftmaxTree(np.append(masses, tail_masses), config)
        num_weights = len(config.features) * vocab_size
        self.rows = max(1 << config.table_bits, ceil(num_weights / config.width))

    def classes(self, hashes: np.ndarray) -> np.ndarray:
        """Return the class of each token, including out-of-vocabulary tokens."""
        classes = self._classes[self._index.find(hashes)]
        tail_indices = np.flatnonzero(classes == self._classes[-1])
        classes[tail_indices] += (hashes[tail_indices] % self._dealt).astype(np.int32)
        return classes

    def unseen_mass(self, class_id: int) -> float:
        """Return the count mass that a class reserves for out-of-vocabulary words."""
        return self._unseen if class_id >= self._classes[-1] else 0.0


class WordModel:
    """Predicts the word within one class, using one row of weights per training token."""

    def __init__(
        self,
        hashes: np.ndarray,
        contexts: np.ndarray,
        steps: np.ndarray,
        unseen_mass: float,
        config: MaxEntConfig,
    ):
        """Fit on all training tokens of the class. ``steps`` assigns each token to a minibatch."""
        words, counts = np.unique(hashes, return_counts=True)
        order = np.argsort(-counts, kind="stable")
        self._index = HashIndex(words[order])
        self._counts = np.append(counts[order], 0)
        masses = counts[order] - DISCOUNT
        self._tree = SoftmaxTree(
            np.append(masses, unseen_mass) if unseen_mass else masses, config
        )
        self._log_unseen = log((1 - DISCOUNT) / unseen_mass) if unseen_mass else 0.0

        self._weights, leaves = self._tree.new_weights(len(hashes)), self._index.find(
            hashes
        )
        curvature = np.full_like(self._weights, config.damping)
        totals = aligned_zeros((2, *curvature.shape))
        chunk_size = ceil(_CELLS_PER_STEP / config.width)
        for step in range(config.rounds):
            minibatch = np.flatnonzero(steps == step)
            weights = self._weights if step else None
            self._tree.add_statistics(
                totals, weights, leaves[minibatch], contexts.take(minibatch, axis=0)
            )
            # Update in chunks so that all four arrays stay in the CPU cache.
            for start in range(0, len(curvature), chunk_size):
                chunk = slice(start, start + chunk_size)
                update_weights(self._weights[chunk], curvature[chunk], totals[:, chunk])
                totals[:, chunk].view(np.uint8).fill(0)

    def score(
        self, hashes: np.ndarray, contexts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's training count and within-class log probability."""
        leaves = self._index.find(hashes)
        log_probs = self._tree.log_probabilities(self._weights, leaves, contexts)
        return self._counts[leaves], log_probs + self._log_unseen * (
            leaves == self._index.missing
        )
