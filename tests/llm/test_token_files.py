from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starload.llm.rans import RansCoder, CorruptBlockError, scale_counts
from starload.llm.token_files import (
    get_tokenizer_path,
    read_token_files,
    write_token_files,
)
from starload.llm.tokenizing import WordCachingTokenizer
from starload.runtime import override_session_conf
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import to_multiset

TEXT_FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\t",
    "\r",
    "\x1c",
    "\x85",
    " ",
    " ",
    "　",
    "\x00",
    "\x7f",
]
TEXT_FRAGMENTS += [
    "the",
    "É",
    "'s",
    "'",
    "12",
    ".",
    "€",
    "😀",
    "ヌ",
    "́",
    "<|endoftext|>",
]
TEXTS_STRATEGY = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join)
)
SKEWED_TOKEN_IDS = np.random.default_rng(0).zipf(1.3, 300_000) % 50_000


def make_coder(ids):
    return RansCoder(scale_counts(np.bincount(ids, minlength=1)))


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def tokenizers(request):
    tokenizer_json = get_tokenizer_path(request.param).read_text(encoding="utf-8")
    return WordCachingTokenizer(tokenizer_json, cache_bytes=4000), Tokenizer.from_str(
        tokenizer_json
    )


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(TEXTS_STRATEGY)
def test_caching_tokenizer_matches_reference(tokenizers, texts):
    caching_tokenizer, reference_tokenizer = tokenizers
    ids, offsets = caching_tokenizer.encode(pa.array(texts, pa.string()))
    assert [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])] == [
        reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]


@pytest.mark.parametrize(
    "ids",
    [
        SKEWED_TOKEN_IDS[:0],
        SKEWED_TOKEN_IDS[:1],
        SKEWED_TOKEN_IDS[:1025],
        SKEWED_TOKEN_IDS,
        np.full(9, 70_000),
    ],
)
def test_blocks_round_trip(ids):
    coder = make_coder(ids)
    assert np.array_equal(coder.decode(coder.encode(ids, segment_steps=100)), ids)


def test_encoded_size_is_close_to_entropy():
    entropy_bits = -np.log2(
        np.bincount(SKEWED_TOKEN_IDS)[SKEWED_TOKEN_IDS] / len(SKEWED_TOKEN_IDS)
    ).sum()
    assert (
        len(make_coder(SKEWED_TOKEN_IDS).encode(SKEWED_TOKEN_IDS))
        < 1.05 * entropy_bits / 8
    )


def test_segment_decodes_when_another_is_corrupt():
    coder = make_coder(SKEWED_TOKEN_IDS)
    block = bytearray(coder.encode(SKEWED_TOKEN_IDS, lanes=100, segment_steps=1000))
    block[len(block) // 6] ^= 1
    assert np.array_equal(
        coder.decode(block, slice(1, 2)), SKEWED_TOKEN_IDS[100_000:200_000]
    )
    with pytest.raises(CorruptBlockError, match="segment 0"):
        coder.decode(block)


def test_rejects_truncated_blocks_mismatched_frequency_tables_and_unknown_ids():
    coder = make_coder(SKEWED_TOKEN_IDS)
    mismatched_coder = make_coder(SKEWED_TOKEN_IDS[:9])
    block = coder.encode(SKEWED_TOKEN_IDS)
    for decoder, input_block in (
        (coder, block[:10]),
        (coder, block[:-400]),
        (mismatched_coder, block),
    ):
        with pytest.raises(CorruptBlockError):
            decoder.decode(input_block)
    with pytest.raises(ValueError, match="no frequency"):
        mismatched_coder.encode(SKEWED_TOKEN_IDS)


def test_token_files_contain_all_documents_in_order(spark, tmp_path):
    rows = [(n * 37 % 200, generate_text(n, n)) for n in range(200)] + EDGE_CASE_ROWS[
        :-1
    ]
    tokenizer_path = get_tokenizer_path("byte_bpe_50k.json")
    with override_session_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(
            make_documents_df(spark, rows),
            str(tmp_path),
            tokenizer_path,
            2,
            block_bytes=5000,
        )
    stored = sorted(
        read_token_files(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )

    reference_tokenizer = Tokenizer.from_file(str(tokenizer_path))
    assert to_multiset(
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in stored
    ) == to_multiset(
        (
            row[0],
            [
                *reference_tokenizer.encode(row[1] or "", add_special_tokens=False).ids,
                2,
            ],
        )
        for row in rows
    )
    doc_ids = sorted(row[0] for row in rows if row[0] is not None)
    assert [row.doc_id for row in stored] == [None, None, *doc_ids]
    assert [row.start for row in stored] == [
        0,
        *accumulate(row.n_tokens for row in stored[:-1]),
    ]
    with pytest.raises(Exception, match="already exists"):
        write_token_files(
            make_documents_df(spark, []), str(tmp_path), tokenizer_path, 2
        )
