"""Encode texts as sequences of symbols, each representing a single word or a whole phrase."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from starload.llm.arrays import offsets_to_segment_ids, concat_ranges
from starload.llm.words import Words


@dataclass(frozen=True)
class Phrases:
    """A batch of texts segmented into phrases.

    Phrase ``p`` covers the word range ``[firsts[p], stops[p])`` of its text. Identical phrases have
    the same value in ``symbols``. The phrases of text ``t`` start at offset ``bounds[t]``.
    """

    symbols: np.ndarray
    firsts: np.ndarray
    stops: np.ndarray
    bounds: np.ndarray

    @classmethod
    def single(cls, words: Words) -> "Phrases":
        """Create one phrase per word. Symbols are stable across batches."""
        word_starts = concat_ranges(0, np.diff(words.bounds))
        return cls(words.hashes(), word_starts, word_starts + 1, words.bounds)

    @classmethod
    def longest(cls, words: Words, ngram_size: int) -> "Phrases":
        """Create one phrase per chain of n-grams that always occur together in this batch.

        Every maximal repeat of at least ``ngram_size`` words consists of whole phrases.
        Symbols are only comparable within this batch.
        """
        hashes, offsets = words.ngrams(ngram_size)
        ngram_ids = (
            pa.array(hashes).dictionary_encode().indices.to_numpy().astype(np.int64)
        )
        has_ngrams = np.diff(offsets) > 0
        is_start = _has_varying_context(
            ngram_ids, np.roll(ngram_ids, 1), offsets[:-1][has_ngrams]
        )
        is_end = _has_varying_context(
            ngram_ids, np.roll(ngram_ids, -1), offsets[1:][has_ngrams] - 1
        )
        starts = np.flatnonzero(is_start | np.roll(is_end, 1))

        phrase_offsets = np.searchsorted(starts, offsets)
        word_starts = starts - offsets[offsets_to_segment_ids(phrase_offsets)]
        word_stops = (
            word_starts + np.diff(starts, append=len(ngram_ids)) + ngram_size - 1
        )
        return cls(ngram_ids[starts], word_starts, word_stops, phrase_offsets)

    def of_text(self, text_index: int) -> list[int]:
        """Return the symbols of one text."""
        return self.symbols[
            self.bounds[text_index] : self.bounds[text_index + 1]
        ].tolist()


def _has_varying_context(
    ngram_ids: np.ndarray, neighbours: np.ndarray, boundaries: np.ndarray
) -> np.ndarray:
    """Flag n-grams that have more than one distinct neighbour or ever occur at a text boundary."""
    reference_neighbour = np.empty_like(ngram_ids)
    is_varying = np.zeros(len(ngram_ids), bool)
    reference_neighbour[ngram_ids] = neighbours
    is_varying[ngram_ids[reference_neighbour[ngram_ids] != neighbours]] = True
    is_varying[ngram_ids[boundaries]] = True
    return is_varying[ngram_ids]
