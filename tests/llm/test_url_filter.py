from __future__ import annotations

import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from farfield.functions.frames import create_local_df
from farfield.llm import queries
from farfield.llm.url_filter import (
    SOFT_TERMS,
    STRICT_TERMS,
    Rule,
    UrlClassifier,
    TermBlocklist,
    classify_urls,
)
from tests.compare import assert_same_rows, run_sql
from tests.llm.made_up import collect_sorted_by_id, with_conflicting_columns

CASES = [
    (None, "", "", None, "allow"),
    ("", "", "", None, "allow"),
    ("example.net/casino", "", "", None, "block"),
    (
        "http://WWW.Example.NET/en/casino?x#y",
        "www.example.net",
        "/en/casino",
        "example.net/en/",
        "allow",
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
    ("http://example.net?to=http://a.net/", "example.net", "", None, "allow"),
    ("http://É.internet/a\nb", "É.internet", "/a\nb", None, "allow"),
    ("://net/", "net", "/", "net/", "block"),
    ("http://a.com/C%41sino24", "a.com", "/C%41sino24", None, "block"),
    (
        "http://essex.com/specialist-alphabet",
        "essex.com",
        "/specialist-alphabet",
        None,
        "allow",
    ),
    ("http://poker.com/poker/poker", "poker.com", "/poker/poker", None, "allow"),
    ("http://poker.com/bonus", "poker.com", "/bonus", None, "block"),
    ("http://free.com/cheap", "free.com", "/cheap", None, "allow"),
    ("http://a.com?" + "q" * 100_000 + "&xxx", "a.com", "", None, "block"),
]


def test_classifies_known_urls_with_duplicates_and_conflicting_columns(spark):
    pages = create_local_df(
        spark,
        [(i, case[0]) for i, case in enumerate(CASES)],
        "page_id BIGINT, url STRING",
    )
    classified_df = classify_urls(
        with_conflicting_columns(pages.union(pages), "HOST", "verdict"),
        queries.URL_RULES,
    )
    rows = collect_sorted_by_id(
        classified_df.select("page_id", "url", "host", "path", "rule", "verdict", "key")
    )
    assert [row[1:] for row in rows] == [
        (*case, "extra") for case in CASES for _ in range(2)
    ]
    assert classify_urls(pages.limit(0)).collect() == []


@given(
    st.lists(
        st.sampled_from([*STRICT_TERMS, *SOFT_TERMS, *"-./7sx" * 8]), max_size=10
    ).map("".join)
)
def test_automaton_matches_per_term_regex_search(url):
    expected = {
        term
        for term in (*STRICT_TERMS, *SOFT_TERMS)
        if re.search(f"(?<![a-z]){term}(?![a-z])", url)
    }
    assert UrlClassifier((), TermBlocklist()).terms(url).keys() == expected


def test_rule_precedence_prefers_longer_host_then_block():
    rules = [
        Rule("block", "b", "/xy"),
        Rule("allow", "a.b"),
        Rule("block", "c"),
        Rule("allow", "c"),
    ]
    classifier = UrlClassifier(rules, TermBlocklist(strict=(), soft={}))
    assert [classifier(url)[2:4] for url in ("x://a.b/xy", "x://c/")] == [
        ("a.b/", "allow"),
        ("c/", "block"),
    ]
    with pytest.raises(ValueError, match="verdict"):
        Rule("maybe", "c")


def test_rule_verdicts_match_sql_on_sample_pages(spark, sample_dir):
    classified_df = queries.url_verdicts(spark, sample_dir)
    rule_verdicts_df = classified_df.selectExpr(
        "page_id", "host", "path", "rule", "IF(rule IS NULL, NULL, verdict) AS verdict"
    )
    assert_same_rows(rule_verdicts_df, run_sql(queries.URL_VERDICTS_SQL, sample_dir))
    assert {row.verdict for row in classified_df.filter("rule IS NULL").collect()} == {
        "allow",
        "block",
    }
