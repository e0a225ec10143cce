"""Tokenize text with the tokenizers library, caching the token ids of each distinct word.

A byte-level BPE tokenizer never merges across the start of a word, so splitting texts there and
caching the ids of each segment gives identical output many times faster. Other tokenizer types
receive whole texts.
"""

import json
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from starload.llm.arrays import lengths_to_offsets
from starload.llm.words import SPACE, flatten_bytes, is_space

# In UTF-8, every non-ASCII whitespace character starts with one of these bytes.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_IS_WORD_START = np.array(
    [byte > SPACE and byte not in _UNICODE_SPACE_LEAD_BYTES for byte in range(256)]
)
_WORDS_PER_CALL = 64


class WordCachingTokenizer:
    """Encodes batches of texts without adding special tokens, padding or truncation."""

    def __init__(self, tokenizer_json: str, cache_bytes: int = 48 << 20):
        """Initialize from the contents of a tokenizer JSON file."""
        self._definition = tokenizer_json
        self._cache_bytes = cache_bytes
        config = json.loads(tokenizer_json)
        self._added = [token["content"] for token in config["added_tokens"]]
        self._cuts_at_words = _is_plain_byte_level(config)
        max_id = max(Tokenizer.from_str(tokenizer_json).get_vocab().values())
        self.id_type = np.dtype("<u2" if max_id < 1 << 16 else "<u4")
        self._pieces = self._ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. A null text has no tokens."""
        data, offsets = flatten_bytes(texts)
        split_offsets = self._cuts(texts, data, offsets)
        segments = _to_binary_array(data, split_offsets).dictionary_encode()
        ids, id_offsets = flatten_bytes(
            self._recall(segments.dictionary).take(segments.indices)
        )
        text_offsets = id_offsets[np.searchsorted(split_offsets, offsets)]
        return ids.view(self.id_type), text_offsets // self.id_type.itemsize

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Byte length of each token. A byte-level vocabulary uses one character per byte."""
        vocabulary = self._tokenizer.get_vocab()
        sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        sizes[list(vocabulary.values())] = list(map(len, vocabulary))
        return sizes

    def _cuts(
        self, texts: pa.Array, data: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return split offsets. A word keeps its leading space; other whitespace is split off."""
        is_split = np.zeros(len(data) + 1, bool)
        if self._cuts_at_words:
            spaces = np.flatnonzero(is_space(data[:-1]))
            spaces = spaces[_IS_WORD_START.take(data[1:][spaces])]
            is_split[spaces] = True
            is_split[spaces[data[spaces] != SPACE] + 1] = True
            is_split[offsets - 1] = False
            for token in self._added:
                match_indices = pc.indices_nonzero(
                    pc.match_substring_regex(texts, rf"\Q{token}\E")
                )
                for i in match_indices.to_pylist():
                    is_split[offsets[i] : offsets[i + 1]] = False
        is_split[offsets] = True
        return np.flatnonzero(is_split)

    def _recall(self, segments: pa.Array) -> pa.Array:
        """Look up the token ids of distinct segments, tokenizing any cache misses.

        When the cache exceeds its size limit, entries not in this batch are evicted.
        """
        batch_indices = pc.index_in(self._pieces, segments).fill_null(-1).to_numpy()
        hits = np.flatnonzero(batch_indices >= 0)
        cache_indices = np.full(len(segments), -1)
        cache_indices[batch_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._pieces) + np.arange(len(misses))
        self._pieces = pa.concat_arrays([self._pieces, segments.take(misses)])
        self._ids = pa.concat_arrays([self._ids, self._tokenize(segments.take(misses))])
        ids = self._ids.take(cache_indices)
        if self._pieces.nbytes + self._ids.nbytes > self._cache_bytes:
            self._pieces, self._ids = segments, ids
        return ids

    def _tokenize(self, segments: pa.Array) -> pa.Array:
        texts = segments.cast(pa.large_string())
        is_word = pc.match_substring_regex(texts, r"^ ?[^\pZ\pC]+$").to_numpy(
            zero_copy_only=False
        )
        is_word = is_word & self._cuts_at_words
        non_word_ids = [
            self._ids_of([text]).tobytes()
            for text in texts.filter(~is_word).to_pylist()
        ]
        ids = [
            pa.array(non_word_ids, pa.large_binary()),
            self._tokenize_words(segments.filter(is_word)),
        ]
        return pa.concat_arrays(ids).take(
            np.argsort(np.argsort(is_word, kind="stable"))
        )

    def _tokenize_words(self, words: pa.Array) -> pa.Array:
        """Tokenize many words per call, then recover word boundaries from token byte lengths.

        A word with no leading space gets a newline separator, whose token is dropped afterwards.
        """
        data, offsets = flatten_bytes(words)
        needs_separator = data[offsets[:-1]] != SPACE
        shifts = lengths_to_offsets(needs_separator)
        data = np.insert(data, offsets[:-1][needs_separator], ord("\n"))
        offsets = offsets + shifts
        chunks = np.split(data, offsets[_WORDS_PER_CALL::_WORDS_PER_CALL])
        ids = self._ids_of([chunk.tobytes().decode() for chunk in chunks])
        id_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), offsets
        )
        return _to_binary_array(
            np.delete(ids, id_offsets[:-1][needs_separator]),
            (id_offsets - shifts) * ids.itemsize,
        )

    def _ids_of(self, texts: list[str]) -> np.ndarray:
        ids = []
        for text in texts:
            # A single-item batch runs on the task's thread and still skips offset tracking.
            ids += self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
                0
            ].ids
        return np.array(ids, self.id_type)


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and "merges" in model
        and not any(map(model.get, unsupported_options))
    )


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
