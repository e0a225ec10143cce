from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starload.llm import repeated_spans
from starload.llm.phrases import Phrases
from starload.llm.repeated_spans import SpanDedupConfig, remove_repeated_spans
from starload.llm.suffix_automaton import SuffixAutomaton
from starload.llm.words import Words
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    replace_words,
    generate_text,
    split_words,
)
from tests.support import to_multiset

REPEATED_PASSAGE = generate_text("passage", 60)
REPEATED_SPAN_ROWS = [
    *[
        (
            n,
            f"{generate_text(n, n % 50)}\n{REPEATED_PASSAGE}  {generate_text(-n, n % 7)}",
        )
        for n in range(1, 60)
    ],
    *[
        (100 + n, replace_words(generate_text("near", 300), 40 * n, 40 * n + 35))
        for n in range(4)
    ],
    (200, f"{generate_text('twice', 35)} between {generate_text('twice', 35)}"),
    (201, f"{generate_text('too short', 34)} between {generate_text('too short', 34)}"),
    (202, "la " * 36),
    (203, "do " * 35),
    (204, REPEATED_PASSAGE.upper()),
]


def remove_spans_brute_force(rows, window_size):
    tokenized = [split_words(row[1]) for row in rows]
    windows = [
        [
            " ".join(tokens[n : n + window_size])
            for n in range(len(tokens) - window_size + 1)
        ]
        for tokens in tokenized
    ]
    window_counts = Counter(window for doc_windows in windows for window in doc_windows)
    for row, words, doc_windows in zip(rows, tokenized, windows):
        repeat_starts = [
            n for n, window in enumerate(doc_windows) if window_counts[window] > 1
        ]
        removed_positions = {
            pos for n in repeat_starts for pos in range(n, n + window_size)
        }
        remaining_words = [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
        yield row[0], len(words), len(removed_positions), remaining_words, sorted(
            removed_positions
        )


def collect_results(cleaned_df):
    for row in cleaned_df.collect():
        removed_positions = [pos for span in row.spans for pos in range(*span)]
        yield row.doc_id, row.n_words, row.n_removed, split_words(
            row.text
        ), removed_positions


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.tuples(st.text("abc", max_size=12), st.integers(1, 2)), max_size=4),
    st.text("abcd", max_size=15),
)
def test_matching_statistics_match_brute_force(passages, query):
    substring_counts = Counter()
    for text, copies in passages:
        for stop in range(len(text) + 1):
            substring_counts.update(
                [text[start:stop] for start in range(stop)] * copies
            )
    expected = [
        max(
            (
                stop - start
                for start in range(stop)
                if substring_counts[query[start:stop]] > 1
            ),
            default=0,
        )
        for stop in range(1, len(query) + 1)
    ]
    automaton = SuffixAutomaton((text.encode(), copies) for text, copies in passages)
    assert automaton.matching_statistics(query.encode()) == expected


def test_span_removal_matches_brute_force_on_repeats_and_edge_cases(spark):
    rows = REPEATED_SPAN_ROWS + EDGE_CASE_ROWS
    assert to_multiset(
        collect_results(remove_repeated_spans(make_documents_df(spark, rows)))
    ) == to_multiset(remove_spans_brute_force(rows, 35))


@pytest.mark.parametrize("broadcast_words", [0, 10**6])
def test_small_shards_do_not_change_results(spark, as_if_large, broadcast_words):
    rows = REPEATED_SPAN_ROWS + [
        (300 + n, generate_text(n, 80, vocabulary=3)) for n in range(30)
    ]
    config = SpanDedupConfig(
        8, 3, crowd=4, shard_words=40, broadcast_words=broadcast_words
    )
    cleaned_df = remove_repeated_spans(make_documents_df(spark, rows), config)
    assert to_multiset(collect_results(cleaned_df)) == to_multiset(
        remove_spans_brute_force(rows, 8)
    )


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [(1, " one\ttwo a b c\nthree\n"), (2, "a  b c "), (3, None)]
    cleaned_df = remove_repeated_spans(
        make_documents_df(spark, rows), SpanDedupConfig(min_words=3)
    )
    assert dict(cleaned_df.select("doc_id", "text").collect()) == {
        1: " one\ttwo three\n",
        2: "",
        3: None,
    }


def test_frequent_passage_duplicates_are_not_routed_per_window(spark, monkeypatch):
    original_route = repeated_spans._route
    window_counts = []

    def route_spy(segments_df, config, scratch, whole_windows):
        if whole_windows:
            window_counts.extend(
                len(row.text.split()) - 34 for row in segments_df.collect()
            )
        return original_route(segments_df, config, scratch, whole_windows)

    monkeypatch.setattr(repeated_spans, "_route", route_spy)
    rows = [(n, f"{generate_text('boilerplate', 300)} page{n}") for n in range(200)]
    assert to_multiset(
        collect_results(remove_repeated_spans(make_documents_df(spark, rows)))
    ) == to_multiset(remove_spans_brute_force(rows, 35))
    assert sum(window_counts) < 3000


def test_finds_hot_key_windows_across_shards_and_duplicate_rows(spark, as_if_large):
    rows = [(n % 7 or None, generate_text(n, 60, vocabulary=3)) for n in range(40)]
    rows += rows[:5]
    config = SpanDedupConfig(7, 2, crowd=1, shard_words=15, broadcast_words=0)
    cleaned_df = remove_repeated_spans(make_documents_df(spark, rows), config)
    assert to_multiset(collect_results(cleaned_df)) == to_multiset(
        remove_spans_brute_force(rows, 7)
    )


def test_always_adjacent_words_form_one_phrase():
    text = " ".join(f"w{n}" for n in range(100))
    phrases = Phrases.longest(
        Words.of(pa.array([text, "", text.replace("w50", "other")])), 3
    )
    assert (
        list(zip(phrases.firsts, phrases.stops)) == [(0, 50), (48, 53), (51, 100)] * 2
    )
    original, empty, edited = map(phrases.of_text, range(3))
    assert [a == b for a, b in zip(original, edited)] == [
        True,
        False,
        True,
    ] and not empty
