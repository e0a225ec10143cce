"""Tests for URL filtering. All URLs are fictitious."""

import re

import numpy as np
import pytest

from starload.llm.queries import URL_RULES
from starload.llm.url_filter import Rule, UrlFilterConfig, classify_urls
from tests.llm.corpora import with_conflicting_columns
from tests.support import to_multiset, get_executed_plan

PAGES = "page_id long, url string"
OUTCOMES = "url string, bad boolean"


def make_labelled_urls(host, num_bad, num_good):
    return [(f"http://{host}/", True)] * num_bad + [
        (f"http://{host}/", False)
    ] * num_good


def test_applies_rules_and_parses_edge_case_urls(frame):
    long_path = "/" + "x" * 200_000
    cases = {
        "HTTP://A.Example.NET/en/X?q#f": (
            "a.example.net",
            "/en/X",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.com/de/?ftp://b.org/": (
            "example.com",
            "/de/",
            "example.com/de/",
            "block",
        ),
        "http://example.com/de": ("example.com", "/de", None, "allow"),
        "http://example.net#/en/": ("example.net", "", None, "allow"),
        "://Ä.org/fr/\n": ("Ä.org", "/fr/\n", "org/fr/", "allow"),
        f"http://net{long_path}": ("net", long_path, "net/", "block"),
        **dict.fromkeys([None, "", "example.net/"], ("", "", None, "allow")),
    }
    pages_df = with_conflicting_columns(
        frame(PAGES, [(None, url) for url in cases] * 2)
    )
    classified_df = classify_urls(
        pages_df,
        with_conflicting_columns(frame(OUTCOMES, [(None, None)])),
        UrlFilterConfig(URL_RULES),
    )
    assert to_multiset(
        classified_df.select("host", "path", "rule", "verdict")
    ) == to_multiset([*cases.values()] * 2)
    assert not re.search("Python|Pandas|Arrow|RDD", get_executed_plan(classified_df))


def test_hosts_inherit_prior_from_registered_domain(frame, as_if_large):
    outcomes = make_labelled_urls("once.test", 1, 0) + make_labelled_urls(
        "good0.co.uk", 0, 30
    )
    for n in range(8):
        outcomes += make_labelled_urls(f"s{n}.spam.co.uk", 9, 1) + make_labelled_urls(
            f"www.good{n}.test", n, 30
        )
    expected_verdicts = {
        "s1.spam.co.uk": "block",
        "user@new.spam.co.uk.:8080": "block",
        "other.co.uk": "allow",
        "once.test": "allow",
        "www.good7.test": "allow",
        "192.0.2.1": "allow",
    }
    pages_df = frame(PAGES, [(1, f"http://{host}/") for host in expected_verdicts])
    classified = classify_urls(pages_df, frame(OUTCOMES, outcomes)).collect()
    assert {row.host: row.verdict for row in classified} == expected_verdicts
    assert all(0 < row.lower_bound < row.bad_share < 1 for row in classified)


def test_shrinkage_estimates_match_posterior_under_true_prior(frame):
    rng = np.random.default_rng(0)
    true_rates = rng.beta(3, 7, 400)
    bad_counts = rng.binomial(8, true_rates)
    outcomes = [
        row
        for n, k in enumerate(bad_counts)
        for row in make_labelled_urls(f"h{n}.one.test", k, 8 - k)
    ]
    pages_df = frame(PAGES, [(n, f"http://h{n}.one.test/") for n in range(400)])
    classified = sorted(classify_urls(pages_df, frame(OUTCOMES, outcomes)).collect())
    estimated_rates, lower_bounds = np.array(
        [(row.bad_share, row.lower_bound) for row in classified]
    ).T
    assert estimated_rates == pytest.approx((bad_counts + 3) / 18, abs=0.05)
    assert ((estimated_rates - true_rates) ** 2).sum() < 0.6 * (
        (bad_counts / 8 - true_rates) ** 2
    ).sum()
    assert 0.9 < (lower_bounds < true_rates).mean() < 0.99


def test_rule_rejects_unknown_verdict():
    with pytest.raises(ValueError, match="verdict"):
        Rule("deny", "net/")
