"""Tests for URL filtering, including a comparison with a linear scan of the rules."""

from __future__ import annotations

from itertools import product
from random import Random

import pytest

from ratewright.llm import queries, url_filter
from ratewright.llm.url_filter import ALLOW, BLOCK, UrlRule, RuleTrie, apply_url_rules
from tests.builders import table
from tests.llm.corpora import with_conflicting_columns

CASES = {
    "https://WWW.Example.com/en/a?x=/b#c": (
        "www.example.com",
        "/en/a",
        "www.example.com/en/",
        ALLOW,
    ),
    "https://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/", BLOCK),
    "https://badexample.com/en/": ("badexample.com", "/en/", "com/", ALLOW),
    "https://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
    "https://example.com/en": ("example.com", "/en", "com/", ALLOW),
    "https://example.com?/en/": ("example.com", "", None, ALLOW),
    "http://É.NET/es/x\ny://z": ("É.net", "/es/x\ny://z", "net/es/", BLOCK),
    "http://a.net:80/es/": ("a.net:80", "/es/", None, ALLOW),
    f"://{'a.' * 50_000}net/fr/{'/' * 50_000}": (
        f"{'a.' * 50_000}net",
        f"/fr/{'/' * 50_000}",
        "net/fr/",
        BLOCK,
    ),
    **dict.fromkeys([None, "", "example.com/en/", "://"], ("", "", None, ALLOW)),
}


def test_parses_urls_and_applies_longest_matching_rule(spark):
    pages_df = table(spark, "url string", [(url,) for url in CASES] * 2)
    rows = apply_url_rules(
        with_conflicting_columns(pages_df, "Host", "rule", "decision"),
        queries.URL_RULES,
    ).collect()
    assert len(rows) == 2 * len(CASES)
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in rows
    } == CASES
    assert {row.decision for row in rows} == {"mine"}


def test_trie_matches_linear_scan():
    hosts = [
        ".".join(labels)
        for size in (1, 2, 3)
        for labels in product(("a", "ab", "b"), repeat=size)
    ]
    paths = [
        "",
        *(
            "/" + "".join(chars)
            for size in range(4)
            for chars in product("ab/", repeat=size)
        ),
    ]
    rng = Random(0)
    rules = [
        UrlRule(rng.choice((ALLOW, BLOCK)), rng.choice(hosts), rng.choice(paths))
        for _ in range(250)
    ]
    trie = RuleTrie(rules)
    for host, path in product(hosts, paths):
        matching_rules = (
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        )
        assert trie.longest_match(host, path) == max(
            matching_rules, key=UrlRule.precedence, default=None
        )


def test_block_takes_precedence_on_ties_and_default_is_configurable(spark):
    pages_df = table(spark, "url string", [("x://a/",), ("x://b/",)])
    verdicts_df = apply_url_rules(
        pages_df, [UrlRule(BLOCK, "a"), UrlRule(ALLOW, "a")], default=BLOCK
    )
    assert verdicts_df.select("rule", "verdict").collect() == [
        ("a", BLOCK),
        (None, BLOCK),
    ]
    assert apply_url_rules(pages_df.filter("url = ''"), []).isEmpty()


def test_rejects_invalid_rules_and_oversized_rule_sets(monkeypatch):
    with pytest.raises(ValueError, match="starts with /"):
        UrlRule(ALLOW, "a", "en/")
    monkeypatch.setattr(url_filter, "MAX_RULE_CHARACTERS", 20)
    with pytest.raises(ValueError, match="too large to broadcast"):
        RuleTrie(queries.URL_RULES)
