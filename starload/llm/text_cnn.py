"""A convolutional text classifier in NumPy, based on Kim (2014).

Each word is hashed three times (the full word and two prefixes) so that inflected forms share
features. A word vector has learned channels, which are the sum of its bucket embeddings, and one
fixed channel per hash holding the bucket's log odds for the positive class. The fixed channels
make a few hundred training examples sufficient. Convolutions of several widths are followed by
global max pooling, a ReLU and a sigmoid output.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from starload.llm.arrays import HashIndex, lengths_to_offsets, mix64, concat_ranges
from starload.llm.words import Words

HASHES_PER_WORD = 3

_PREFIX_BYTES = (4, 6)
_MIN_DOC_FREQUENCY = 2
_PRIOR_TEXTS = 8.0
_WORDS_PER_BATCH = 8192


@dataclass(frozen=True)
class TextCnnConfig:
    """Model and training hyperparameters.

    The model has ``filters`` filters for each of ``widths`` and an embedding size of ``channels``.
    Training runs for ``epochs`` epochs with batch size ``batch_texts``, or for more epochs if
    needed to reach ``least_steps`` steps.
    """

    widths: tuple[int, ...] = (1, 2, 3)
    filters: int = 8
    channels: int = 8
    epochs: int = 3
    least_steps: int = 300
    batch_texts: int = 32
    learning_rate: float = 0.02
    embedding_rate: float = 0.02
    seed: int = 0


def hash_words_to_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a row of 32-bit hash buckets per word, and the word offsets of each text."""
    words = Words.normalized(texts)
    hashes = [
        words.hashes(),
        *(words.prefix_hashes(size) >> size for size in _PREFIX_BYTES),
    ]
    return np.stack(hashes, axis=1).astype(np.uint32), words.bounds


class TextCnn:
    """A binary text classifier. Only buckets that occur in multiple examples are stored."""

    def __init__(
        self, texts: Sequence[np.ndarray], labels: np.ndarray, config: TextCnnConfig
    ):
        """Fit on ``texts`` (buckets from :func:`hash_words_to_buckets`) and 0/1 ``labels``."""
        rng = np.random.default_rng(config.seed)
        self._base_rate = (labels.sum() + 0.5) / (len(labels) + 2)
        self._count_buckets(texts, labels)
        self._embeddings = np.zeros((len(self._holders), config.channels), np.float32)

        self._width = max(config.widths)
        in_channels = HASHES_PER_WORD + config.channels
        widths = np.repeat(config.widths, config.filters)
        # Zero-pad every filter to the maximum width.
        self._mask = (
            np.arange(self._width * in_channels) < widths[:, None] * in_channels
        )
        filters = rng.normal(0, 0.1, (len(widths), self._width, in_channels))
        filters[:, :, :HASHES_PER_WORD] += 0.3 / widths[:, None, None]
        self._filters = (filters.reshape(self._mask.shape) * self._mask).astype(
            np.float32
        )
        self._biases = np.zeros(len(widths), np.float32)
        self._output = np.full(len(widths), 1 / len(widths), np.float32)
        self._intercept = np.array([_logit(self._base_rate)], np.float32)
        if len(labels):
            self._train([self._rows(text) for text in texts], labels, config, rng)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each full text. Nulls are treated as empty."""
        buckets, offsets = hash_words_to_buckets(texts)
        rows, starts = self._padded(self._rows(buckets), np.diff(offsets))
        log_odds = self._odds(self._positives, self._holders)
        pooled = np.full((len(self._biases), len(texts)), -np.inf, np.float32)
        for start in range(0, starts[-1], _WORDS_PER_BATCH):
            stop = min(start + _WORDS_PER_BATCH, starts[-1])
            batch_rows = rows[start : stop + self._width - 1]
            feature_maps = (
                self._filters @ self._windows(batch_rows, log_odds.take(batch_rows)).T
            )
            text_slice = slice(
                np.searchsorted(starts, start, "right") - 1,
                np.searchsorted(starts, stop),
            )
            batch_max = np.maximum.reduceat(
                feature_maps, np.maximum(starts[text_slice] - start, 0), axis=1
            )
            np.maximum(pooled[:, text_slice], batch_max, out=pooled[:, text_slice])
        return self._head(pooled.T)[1]

    def _count_buckets(self, texts: Sequence[np.ndarray], labels: np.ndarray) -> None:
        """Count total and positive examples per bucket. The last entry is for unstored buckets."""
        bucket_sets = [np.unique(text) for text in texts]
        buckets, doc_counts = np.unique(_concat_arrays(bucket_sets), return_counts=True)
        is_stored = doc_counts >= _MIN_DOC_FREQUENCY
        self._index = HashIndex(mix64(buckets[is_stored].astype(np.uint64)))
        self._holders = np.append(doc_counts[is_stored], 0).astype(np.float32)
        positive_rows = self._rows(
            _concat_arrays([ids for ids, label in zip(bucket_sets, labels) if label])
        )
        self._positives = np.bincount(
            positive_rows, minlength=len(self._holders)
        ).astype(np.float32)

    def _rows(self, buckets: np.ndarray) -> np.ndarray:
        return self._index.find(mix64(buckets.ravel().astype(np.uint64))).reshape(
            buckets.shape
        )

    def _odds(self, positive_counts: np.ndarray, doc_counts: np.ndarray) -> np.ndarray:
        base_rate = np.float32(self._base_rate)
        smoothed_rate = (positive_counts + _PRIOR_TEXTS * base_rate) / (
            doc_counts + _PRIOR_TEXTS
        )
        return _logit(
            np.where(doc_counts >= _MIN_DOC_FREQUENCY, smoothed_rate, base_rate)
        ) - _logit(base_rate)

    def _padded(
        self, rows: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pad between texts so no filter spans two, and return the padded rows and text offsets."""
        starts = lengths_to_offsets(lengths + self._width)
        padded = np.full(
            (starts[-1] + self._width - 1, HASHES_PER_WORD), self._index.missing
        )
        padded[concat_ranges(starts[:-1] + self._width - 1, lengths)] = rows
        return padded, starts

    def _windows(self, rows: np.ndarray, log_odds: np.ndarray) -> np.ndarray:
        vectors = np.hstack(
            [
                log_odds,
                sum(self._embeddings.take(indices, axis=0) for indices in rows.T),
            ]
        )
        in_channels = vectors.shape[1]
        return sliding_window_view(vectors.ravel(), self._width * in_channels)[
            ::in_channels
        ].copy()

    def _head(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self._biases, 0)
        logits = hidden.astype(np.float64) @ self._output + self._intercept
        return hidden, np.exp(-np.logaddexp(0, -logits))

    def _train(
        self,
        texts: list[np.ndarray],
        labels: np.ndarray,
        config: TextCnnConfig,
        rng: np.random.Generator,
    ) -> None:
        """Train the filters and output layer with Adam, and the embeddings with plain SGD."""
        num_batches = -(-len(texts) // config.batch_texts)
        epochs = max(config.epochs, -(-config.least_steps // num_batches))
        epoch_batches = (
            np.array_split(rng.permutation(len(texts)), num_batches)
            for _ in range(epochs)
        )
        params = [self._filters, self._biases, self._output, self._intercept]
        moments = [np.zeros((2, *param.shape)) for param in params]
        for step, batch in enumerate(
            (batch for batches in epoch_batches for batch in batches), 1
        ):
            decay = 1 - (step - 1) / (epochs * num_batches)
            dense_grads, rows, embedding_grads = self._gradients(
                [texts[i] for i in batch], labels[batch]
            )
            np.add.at(
                self._embeddings, rows, -config.embedding_rate * decay * embedding_grads
            )
            self._embeddings[self._index.missing] = 0
            for param, grad, (mean, mean_sq) in zip(params, dense_grads, moments):
                mean += 0.1 * (grad - mean)
                mean_sq += 0.01 * (grad**2 - mean_sq)
                direction = (
                    mean
                    / (1 - 0.9**step)
                    / (np.sqrt(mean_sq / (1 - 0.99**step)) + 1e-8)
                )
                param -= config.learning_rate * decay * direction

    def _gradients(
        self, texts: list[np.ndarray], labels: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Compute mean log loss gradients for the dense weights and max-pooled embedding rows."""
        rows, starts = self._padded(
            np.concatenate(texts), np.array(list(map(len, texts)))
        )
        # Use leave-one-out log odds so an example's label does not leak into its own features.
        word_labels = np.pad(
            np.repeat(labels, np.diff(starts)), (0, self._width - 1)
        ).astype(np.float32)
        log_odds = self._odds(
            self._positives[rows] - word_labels[:, None], self._holders[rows] - 1
        )
        windows = self._windows(rows, log_odds)
        feature_maps = np.split(self._filters @ windows.T, starts[1:-1], axis=1)
        max_indices = (
            np.stack([part.argmax(axis=1) for part in feature_maps]) + starts[:-1, None]
        )
        hidden, predicted = self._head(
            np.einsum("tfi,fi->tf", windows[max_indices], self._filters)
        )

        logit_grads = (predicted - labels) / len(labels)
        pooled_grads = logit_grads[:, None] * self._output * (hidden > 0)
        filter_grads = (
            np.einsum("tf,tfi->fi", pooled_grads, windows[max_indices]) * self._mask
        )
        word_grads = (pooled_grads[:, :, None] * self._filters).reshape(
            *max_indices.shape, self._width, 1, -1
        )
        dense_grads = [
            filter_grads,
            pooled_grads.sum(axis=0),
            logit_grads @ hidden,
            logit_grads.sum(keepdims=True),
        ]
        embedding_rows = rows[max_indices[:, :, None] + np.arange(self._width)]
        return dense_grads, embedding_rows, word_grads[..., HASHES_PER_WORD:]


def _concat_arrays(arrays: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([np.empty(0, np.uint32), *arrays])


def _logit(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))
