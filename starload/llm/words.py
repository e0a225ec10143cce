"""Vectorized 64-bit hashing of words and word n-grams for batches of texts.

Words are delimited by ASCII whitespace: the space and character codes 9 to 13.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starload.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    mix64,
    concat_ranges,
)

SPACE = ord(" ")

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_ASCII_LOWER = bytes(range(256)).lower()
_ALPHANUMERIC = bytes(
    byte if byte > 127 or chr(byte).isalnum() else SPACE for byte in range(256)
)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def flatten_padded_bytes(
    texts: pa.Array, table: bytes | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`flatten_bytes`, with a space before each text and eight after the last.

    ``table`` is an optional translation table for ``bytes.translate``.
    """
    empty, space = (pa.scalar(value, pa.large_binary()) for value in (b"", b" "))
    filled = texts.cast(pa.large_binary()).fill_null(empty)
    data, offsets = flatten_bytes(pc.binary_join_element_wise(empty, filled, space))
    return np.frombuffer(data.tobytes().translate(table) + b" " * 8, np.uint8), offsets


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == SPACE) | (data - np.uint8(9) <= 4)


@dataclass(frozen=True)
class Words:
    """Word spans for a batch of texts.

    Word ``w`` is ``data[starts[w]:stops[w]]``. Text ``t`` starts at word index ``bounds[t]``.
    """

    data: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, table: bytes | None = None) -> "Words":
        """Split texts into words, first applying the byte translation ``table`` if given."""
        data, text_starts = flatten_padded_bytes(texts, table)
        space_mask = is_space(data)
        boundaries = np.flatnonzero(space_mask[1:] != space_mask[:-1])
        starts = boundaries[::2] + 1
        stops = boundaries[1::2] + 1
        return cls(data, starts, stops, np.searchsorted(starts, text_starts))

    @classmethod
    def lowered(cls, texts: pa.Array) -> "Words":
        """Split texts into words, lowercasing ASCII letters only."""
        return cls.of(texts, _ASCII_LOWER)

    @classmethod
    def normalized(cls, texts: pa.Array) -> "Words":
        """Lowercase all letters and split into words, treating ASCII punctuation as whitespace."""
        return cls.of(pc.utf8_lower(texts), _ALPHANUMERIC)

    def hashes(self) -> np.ndarray:
        """Hash each word in full, regardless of length."""
        hashes = self.prefix_hashes(8)
        long_words = np.flatnonzero(self.stops - self.starts > 8)
        starts = self.starts[long_words]
        lengths = self.stops[long_words] - self.starts[long_words]
        num_extra_chunks = (lengths - 1) // 8
        chunk_offsets = 8 * concat_ranges(1, num_extra_chunks)
        chunk_lengths = np.minimum(
            np.repeat(lengths, num_extra_chunks) - chunk_offsets, 8
        )
        chunks = self._load(
            np.repeat(starts, num_extra_chunks) + chunk_offsets, chunk_lengths
        )
        chunks = mix64(
            chunks + (chunk_offsets + chunk_lengths).view(np.uint64) * GOLDEN_RATIO_64
        )
        hashes[long_words] = mix64(
            hashes[long_words]
            + np.add.reduceat(chunks, lengths_to_offsets(num_extra_chunks)[:-1])
        )
        return hashes

    def prefix_hashes(self, size: int) -> np.ndarray:
        """Hash the first ``size`` bytes of each word. ``size`` must be at most 8."""
        lengths = np.minimum(self.stops - self.starts, size)
        return mix64(
            self._load(self.starts, lengths) + lengths.view(np.uint64) * GOLDEN_RATIO_64
        )

    def ngrams(
        self, size: int, keep_short: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of each text's ``size``-word n-grams in order, and per-text offsets.

        With ``keep_short``, a text with 1 to ``size - 1`` words yields one hash of all its words.
        """
        hashes = self.hashes()
        lengths = np.diff(self.bounds)
        text_starts = self.bounds[:-1] + (size - 1) * np.arange(len(lengths))
        padded = np.zeros(len(hashes) + (size - 1) * (len(lengths) + 1), np.uint64)
        padded[concat_ranges(text_starts, lengths)] = hashes
        ngrams = padded[: len(padded) - size + 1].copy()
        for shift in range(1, size):
            ngrams *= GOLDEN_RATIO_64
            ngrams += padded[shift : shift + len(ngrams)]
        counts = np.maximum(lengths - size + 1, keep_short & (lengths > 0))
        return mix64(ngrams[concat_ranges(text_starts, counts)]), lengths_to_offsets(
            counts
        )

    def ngram_sets(
        self, size: int, keep_short: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Like :meth:`ngrams`, with each text's hashes deduplicated and sorted ascending."""
        ngrams, offsets = self.ngrams(size, keep_short)
        for start, stop in zip(offsets.tolist(), offsets[1:].tolist()):
            ngrams[start:stop].sort()
        is_first = np.ones(len(ngrams) + 1, bool)
        is_first[1:-1] = ngrams[1:] != ngrams[:-1]
        is_first[offsets] = True
        unique_indices = np.flatnonzero(is_first[:-1])
        return ngrams[unique_indices], np.searchsorted(unique_indices, offsets)

    def passage(self, start: int, stop: int) -> bytes:
        """Return the text from word ``start`` (inclusive) to word ``stop`` (exclusive)."""
        return self.data[self.starts[start] : self.stops[stop - 1]].tobytes()

    def _load(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return uint64_view[starts] & _LOW_BYTE_MASKS[lengths]
