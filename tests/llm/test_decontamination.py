import re

import pytest

from starload.llm.decontamination import (
    DecontaminationConfig,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    replace_words,
    ngram_set,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset

BENCHMARK_ITEMS = [
    (n, generate_text(f"item {n}", size))
    for n, size in enumerate([5, 14, 24, 37, 60, 130, 900])
]
EDGE_CASE_ITEMS = [
    (20, None),
    (21, ""),
    (22, "w1 w2"),
    (None, generate_text("no id", 30)),
    (23, BENCHMARK_ITEMS[3][1]),
]
CONTAMINATION_ROWS = [
    *[
        (n, f"{generate_text(n, 500)} {text} {generate_text(-n, 3)}")
        for n, text in BENCHMARK_ITEMS
    ],
    (10, f"{LONG_TEXT} {BENCHMARK_ITEMS[1][1]}"),
    (11, BENCHMARK_ITEMS[2][1].upper().replace(" ", ",\n")),
    (12, replace_words(BENCHMARK_ITEMS[4][1], 30)),
    (13, " ".join(BENCHMARK_ITEMS[2][1].split()[:20])),
    (14, " ".join(BENCHMARK_ITEMS[2][1].split()[:19])),
    (
        15,
        BENCHMARK_ITEMS[5][1].replace(
            f" {BENCHMARK_ITEMS[5][1].split()[60]} ", f" {generate_text(15, 2000)} "
        ),
    ),
    (16, generate_text("clean", 400)),
]


@pytest.fixture
def benchmark(frame):
    return with_conflicting_columns(
        frame("item_id long, text string", BENCHMARK_ITEMS + EDGE_CASE_ITEMS)
    )


def find_leaks_brute_force(rows):
    def extract_ngrams(text):
        return ngram_set(
            re.findall("[a-z0-9\x80-\U0010ffff]+", (text or "").lower()), 5
        )

    items = [
        (item_id, extract_ngrams(text))
        for item_id, text in BENCHMARK_ITEMS + EDGE_CASE_ITEMS
    ]
    for doc_id, doc_ngrams in ((row[0], extract_ngrams(row[1])) for row in rows):
        for item_id, item_ngrams in items:
            if item_ngrams and 5 * len(item_ngrams & doc_ngrams) >= 4 * len(
                item_ngrams
            ):
                yield doc_id, item_id, len(item_ngrams & doc_ngrams) / len(item_ngrams)


@pytest.mark.parametrize("shard_bytes", [1 << 20, 7000])
def test_leaks_match_brute_force_on_contaminated_and_edge_case_rows(
    spark, benchmark, shard_bytes
):
    rows = CONTAMINATION_ROWS + EDGE_CASE_ROWS
    leaks_df = find_leaks(
        make_documents_df(spark, rows),
        benchmark,
        DecontaminationConfig(shard_bytes=shard_bytes),
    )
    assert to_multiset(leaks_df) == to_multiset(find_leaks_brute_force(rows))
    assert {row[0] for row in find_leaks_brute_force(CONTAMINATION_ROWS)} == {
        *range(7),
        10,
        11,
        12,
        13,
        15,
    }


def test_multi_shard_benchmark_is_not_collected_to_driver(
    spark, benchmark, as_if_large, monkeypatch
):
    collected_columns = []
    original_to_arrow = type(benchmark).toArrow

    def spy_to_arrow(df):
        collected_columns.extend(df.columns)
        return original_to_arrow(df)

    monkeypatch.setattr(type(benchmark), "toArrow", spy_to_arrow)
    rows = [
        *CONTAMINATION_ROWS[:7],
        CONTAMINATION_ROWS[3],
        (None, EDGE_CASE_ITEMS[3][1]),
    ]
    leaks_df = find_leaks(
        make_documents_df(spark, rows),
        benchmark,
        DecontaminationConfig(shard_bytes=2000),
    )
    assert "text" not in collected_columns
    assert to_multiset(leaks_df) == to_multiset(find_leaks_brute_force(rows))


def test_contaminated_documents_are_flagged_or_dropped(spark, benchmark):
    documents_df = make_documents_df(
        spark,
        [
            CONTAMINATION_ROWS[3],
            CONTAMINATION_ROWS[3],
            CONTAMINATION_ROWS[-1],
            (None, None),
        ],
    )
    assert to_multiset(flag_contaminated(documents_df, benchmark)) == to_multiset(
        [
            *[(3, True, 2, 3, 1.0)] * 2,
            (16, False, 0, None, None),
            (None, False, 0, None, None),
        ]
    )
    assert to_multiset(drop_contaminated(documents_df, benchmark)) == to_multiset(
        documents_df.filter("NOT doc_id <=> 3")
    )
    assert to_multiset(
        drop_contaminated(documents_df, benchmark.limit(0))
    ) == to_multiset(documents_df)
