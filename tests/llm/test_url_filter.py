"""Test the glob automaton against regexes, and URL filtering against plain string matching."""

import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reviewrec.llm import jobs
from reviewrec.llm.url_filter import GlobRule, classify_urls
from reviewrec.llm.wildcards import GlobAutomaton
from tests.comparison import assert_same_rows
from tests.llm import corpus

GLOB_TO_REGEX = {
    "a": "a",
    "/": "/",
    "é": "é",
    "a*": "a[^/]*",
    "/**": "/.*",
    "?": "[^/]",
    "[a-c]": "[a-c]",
    "[!b]": "[^b]",
    r"\*": r"\*",
    "b" * 40: "b" * 40,
}
# Synthetic URLs.
EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/no-scheme",
    "://",
    "http://example.com",
    "http://example.com?/en/",
    "http://com/",
    "HTTP://WWW.Example.COM/en/a?b#c",
    "http://a.www.example.com/en/",
    "http://awww.example.com/en/",
    "http://notexample.com/en/",
    "http://example.com/EN/",
    "http://example.com:80/en/",
    "http://example.org/x.net/es/",
    "http://İ.example.net/es/\nline?u=http://example.com/en/",
    "http://example.net/fr",
    "http://example.net/fr/" + "long/" * 4000,
    "http://com/",
]


def create_pages_df(spark, urls):
    rows = [(i or None, url, "x", "x") for i, url in enumerate(urls)]
    return spark.createDataFrame(
        rows, "page_id bigint, url string, host string, verdict string"
    )


def get_expected_verdict(page_id, url):
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = corpus.ascii_lower(host)
    matching_rules = [
        rule
        for rule in jobs.SITE_RULES
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    longest_match = max(matching_rules, key=lambda rule: len(rule.name), default=None)
    if longest_match:
        return page_id, host, path, longest_match.name, longest_match.verdict
    return page_id, host, path, None, "block" if "casino" in host else "allow"


@settings(deadline=None, max_examples=400)
@given(
    st.lists(st.lists(st.sampled_from(list(GLOB_TO_REGEX)), max_size=4), max_size=30),
    st.lists(
        st.lists(st.sampled_from([*"abc/é*\n", "b" * 40]), max_size=5).map("".join)
    ),
)
def test_glob_automaton_matches_regex_reference(patterns, texts):
    regexes = [
        re.compile("".join(map(GLOB_TO_REGEX.get, p)).encode(), re.DOTALL)
        for p in patterns
    ]
    expected = [
        next(
            (i for i, regex in enumerate(regexes) if regex.fullmatch(text.encode())), -1
        )
        for text in texts
    ]
    automaton = GlobAutomaton(["".join(pattern) for pattern in patterns])
    assert automaton.first_matches(pa.array(texts, pa.string())).tolist() == expected


@pytest.mark.parametrize("pattern", ["a[bc", "a\\", "[é]"])
def test_rejects_malformed_patterns(pattern):
    with pytest.raises(ValueError):
        GlobAutomaton([pattern])


def test_site_rules_on_sample_pages(spark, medium_dir):
    rows = pq.read_table(
        f"{medium_dir}/pages.parquet", columns=["page_id", "url"]
    ).to_pylist()
    actual = jobs.filter_urls(spark, medium_dir).toArrow().select(range(5))
    assert_same_rows(actual, [get_expected_verdict(**row) for row in rows])


@pytest.mark.parametrize("urls", [EDGE_CASE_URLS, []])
def test_site_rules_on_edge_case_urls(spark, urls):
    actual = (
        classify_urls(create_pages_df(spark, urls), jobs.SITE_RULES)
        .toArrow()
        .select(range(5))
    )
    assert_same_rows(
        actual, [get_expected_verdict(i or None, url) for i, url in enumerate(urls)]
    )


def test_urls_are_canonicalized_before_pattern_matching(spark):
    expected = {
        "https://me@CASINO.example.org.:8080": ("casino.example.org/", "block"),
        "http://example.org/a/..//./%77p-admin/#x": ("example.org/wp-admin/", "block"),
        "http://example.org/a+b?x=1&PHPSESSID=2": (
            "example.org/a+b?x=1&phpsessid=2",
            "block",
        ),
        "http://example.org/../casino/100%": ("example.org/casino/100%", "allow"),
        "http://example.org/login/..": ("example.org/", "allow"),
        "http://casino.example.com/": ("casino.example.com/", "allow"),
    }
    actual_df = classify_urls(create_pages_df(spark, expected), jobs.SITE_RULES).select(
        "canonical_url", "verdict"
    )
    assert_same_rows(actual_df, list(expected.values()))


def test_uses_first_matching_pattern_or_falls_back_to_default(spark):
    rules = [GlobRule("block", "*.org/private/**"), GlobRule("allow", "*.org/**")]
    urls = [
        "http://example.org/private/a",
        "http://example.org/a",
        "http://example.net/a",
    ]
    actual_df = classify_urls(
        create_pages_df(spark, urls), glob_rules=rules, default="block"
    )
    assert_same_rows(
        actual_df.select("pattern", "verdict"),
        [("*.org/private/**", "block"), ("*.org/**", "allow"), (None, "block")],
    )
