import re

import pytest

from starsieve.llm import queries
from starsieve.llm.queries import URL_RULES
from starsieve.llm.url_filter import ALLOW, BLOCK, UrlRule, evaluate_urls
from tests.llm.support import make_dataframe, sort_rows, collect_tuples

COLUMNS = "page_id bigint, url string, html string"


def make_canonical_link_html(target: str) -> str:
    return f'<head><LINK href="{target}" rel="canonical"/></head>'


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = {
        None: ("", "", None, ALLOW),
        "example.org/es/": ("", "", None, ALLOW),
        "HTTP://WWW.Éxample.ORG/Es/?a#b": ("www.Éxample.org", "/Es/", "org/", ALLOW),
        "https://a.b.Example.org/es/1": (
            "a.b.example.org",
            "/es/1",
            "example.org/es/",
            BLOCK,
        ),
        "https://example.org/en/17#x/y": (
            "example.org",
            "/en/17",
            "example.org/en/1",
            BLOCK,
        ),
        "https://notexample.org/es/": ("notexample.org", "/es/", "org/", ALLOW),
        "https://example.org?to=/es/": ("example.org", "", None, ALLOW),
        "x://com/de/\nz://org/": ("com", "/de/\nz://org/", "com/de/", BLOCK),
        "http://shop.com:80/de/": ("shop.com:80", "/de/", None, ALLOW),
        "http://telecom/de/": ("telecom", "/de/", None, ALLOW),
    }
    pages = [(None, url, "<p>" * 100_000) for url in cases] * 2
    result = evaluate_urls(make_dataframe(spark, pages, COLUMNS), URL_RULES)
    assert collect_tuples(result, "host", "path", "rule", "verdict") == sort_rows(
        [*cases.values()] * 2
    )


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(spark):
    pages = [
        (
            1,
            "http://a.net/1",
            make_canonical_link_html("https://never-crawled.com/de/x#top"),
        ),
        (
            2,
            "http://a.net/sub/2",
            "<meta http-equiv=Refresh content=\"0; URL='../1'\">",
        ),
        (3, "http://a.org/3", make_canonical_link_html("//a.net/sub/2")),
        (4, "https://A.net/4?x=1&y=2#frag", None),
        (5, "http://a.net/5", make_canonical_link_html("/4?x=1&amp;y=2")),
        (6, "http://a.net/4", None),
        (
            7,
            "http://a.net/7",
            f"<!-- {make_canonical_link_html('/1')} --><script>{make_canonical_link_html('/1')}</script>",
        ),
        (
            8,
            "http://a.net/8",
            make_canonical_link_html("/9") + make_canonical_link_html("http://[broken"),
        ),
        (9, "http://a.net/9", make_canonical_link_html("/8")),
        (10, None, make_canonical_link_html("http://a.net/1")),
        (11, "http://a.net/11", '<link rel="stylesheet" href="/1" title="canonical">'),
    ]
    redirect_rows = [
        ("http://a.net/4?x=1&y=2", "http://a.org/3"),
        (None, "http://a.net/1"),
    ]
    redirects = make_dataframe(spark, redirect_rows, "url string, target string")
    result = evaluate_urls(make_dataframe(spark, pages, COLUMNS), URL_RULES, redirects)
    assert sorted(collect_tuples(result, "page_id", "verdict", "blocked_alias")) == [
        (i, BLOCK, "never-crawled.com/de/x") if i in (1, 2, 4, 5) else (i, ALLOW, None)
        for i in range(1, 12)
    ]


def test_allow_rule_takes_precedence_on_tie(spark):
    rules = [UrlRule(BLOCK, "a.net"), UrlRule(ALLOW, "a.net")]
    result = evaluate_urls(
        make_dataframe(spark, [(1, "http://a.net/", "")], COLUMNS), rules
    )
    assert collect_tuples(result, "rule", "verdict") == [("a.net/", ALLOW)]
    with pytest.raises(ValueError):
        UrlRule("deny", "a.net")


def test_empty_input_and_rules_yield_no_rows(spark):
    assert evaluate_urls(make_dataframe(spark, [], COLUMNS), []).collect() == []
