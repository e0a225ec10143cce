import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from starload.llm.arrays import HashIndex, mix64
from starload.llm.words import Words
from tests.llm.corpora import ascii_lower, ngram_set, split_words

FRAGMENT_STRATEGY = st.sampled_from(
    ["a", "A", "É", "é", " ", "\n", "\x0b", "\x00", " ", "long" * 4]
)
TEXTS_STRATEGY = st.lists(
    st.none() | st.lists(FRAGMENT_STRATEGY, max_size=30).map("".join), max_size=6
)


@settings(deadline=None, database=None, derandomize=True)
@given(TEXTS_STRATEGY)
def test_hashes_are_equal_iff_words_are_equal(texts):
    words = Words.of(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word for text in texts for word in split_words(text)]
    assert np.diff(words.bounds).tolist() == [len(split_words(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert len(set(zip(hashes, expected))) == len(set(hashes)) == len(set(expected))


@settings(deadline=None, database=None, derandomize=True)
@given(TEXTS_STRATEGY)
def test_hashed_ngram_sets_preserve_overlap_counts(texts):
    hashes, offsets = Words.lowered(pa.array(texts, pa.string())).ngram_sets(
        3, keep_short=True
    )
    actual = [
        set(hashes[start:stop].tolist()) for start, stop in zip(offsets, offsets[1:])
    ]
    tokenized = [split_words(ascii_lower(text)) for text in texts]
    expected = [ngram_set(words, min(3, len(words))) - {()} for words in tokenized]
    assert np.diff(offsets).tolist() == list(map(len, expected))
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


def test_hash_index_finds_only_indexed_keys():
    hashes = mix64(np.arange(2000, dtype=np.uint64))
    assert HashIndex(hashes[:1000]).find(hashes).tolist() == [
        *range(1000),
        *[1000] * 1000,
    ]
    assert HashIndex(hashes[:0]).find(
        np.array([0, 2**64 - 1], np.uint64)
    ).tolist() == [0, 0]
