"""Tests for URL filtering. All URLs are synthetic."""

import random
import re

import pytest

from slotledger.llm.queries import url_verdicts
from slotledger.llm.url_filter import (
    index_rules,
    classify_urls,
    pattern_rule,
    site_rule,
)
from slotledger.llm.url_rules import URL_RULES
from slotledger.sources.tables import create_small_df
from tests.llm.corpus import SCHEMAS, write_corpus
from tests.support import assert_rows_equal

EXPECTED_URL_RESULTS = {
    None: ("", "", None, "allow"),
    "example.org/es/": ("", "", None, "allow"),
    "http://M.EXAMPLE.org/es/1?a=/b#c": (
        "m.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    "http://example.org/ES/1": ("example.org", "/ES/1", "org/", "allow"),
    "http://example.org/en/17": ("example.org", "/en/17", "example.org/en/1", "block"),
    "http://myexample.org/en/17": ("myexample.org", "/en/17", "org/", "allow"),
    "http://example.org?x=/es/": ("example.org", "", None, "allow"),
    "://org/\n": ("org", "/\n", "org/", "allow"),
    "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
    "a#b://É.com/de/x://y": ("É.com", "/de/x://y", "com/de/", "block"),
    "http://x.net/a.com/de/": ("x.net", "/a.com/de/", None, "allow"),
    "http://casino.example.com/fr/": ("casino.example.com", "/fr/", "com/fr/", "allow"),
    "http://best-casino.example.net/": ("best-casino.example.net", "/", None, "block"),
    "http://essex.example.net/casino": ("essex.example.net", "/casino", None, "allow"),
    "http://adult-education.example.net": (
        "adult-education.example.net",
        "",
        None,
        "allow",
    ),
    "http://example.net/a?Add-To-Cart=1": ("example.net", "/a", None, "block"),
}


def test_parses_and_classifies_urls(spark, tmp_path):
    verdicts_df = url_verdicts(
        spark, write_corpus(tmp_path, pages=enumerate(EXPECTED_URL_RESULTS))
    )
    expected = [
        (page_id, *row) for page_id, row in enumerate(EXPECTED_URL_RESULTS.values())
    ]
    assert_rows_equal(
        verdicts_df.select("page_id", "host", "path", "rule", "verdict"), expected
    )


def test_indexed_rule_lookup_matches_linear_scan(spark):
    rng = random.Random(0)
    rules = [*URL_RULES, pattern_rule("block", "tokenless", "host", "*zz*")]
    tokens = [
        *sorted({token for rule in rules for token in rule.tokens}),
        "1",
        "17",
        "buzz",
    ]
    tokens += ["example", "org", "com", "es", "en", "de"] * 12

    def generate_url_part(separators: str) -> str:
        return "".join(rng.choice(separators) + rng.choice(tokens) for _ in range(3))[
            1:
        ]

    urls = [
        f"{generate_url_part('..-x')}/{generate_url_part('///-.=?')}"
        for _ in range(3000)
    ]
    pages = create_small_df(
        spark, enumerate(f"http://{url}" for url in urls), SCHEMAS["pages"]
    )
    matches_per_url = (
        [rule for rule in rules if re.match(rule.regex, url)] for url in urls
    )
    expected = [
        max(matches, key=lambda rule: rule.rank).name if matches else None
        for matches in matches_per_url
    ]
    assert len(set(expected)) > 40
    assert_rows_equal(
        classify_urls(pages, rules).select("page_id", "rule"), enumerate(expected)
    )


def test_indexes_rule_by_rarest_complete_token():
    rules = [
        site_rule("block", "example.org", "/en/1"),
        pattern_rule("block", "", "host", "a*b"),
    ]
    assert index_rules(rules, {"example": 9, "org": 2, "en": 5}) == {
        "org": [0],
        "": [1],
    }


@pytest.mark.parametrize(("ending", "fits"), [("", False), ("b-c", True)])
def test_long_url_does_not_cause_catastrophic_backtracking(ending, fits):
    rule = pattern_rule("block", "", "path", "a-*-b*-c")
    assert bool(re.match(rule.regex, "host/" + "a--b-" * 50_000 + ending)) == fits


def test_uses_default_verdict_without_rules(spark):
    pages = create_small_df(spark, [(None, "http://a/")] * 2, SCHEMAS["pages"])
    assert_rows_equal(
        classify_urls(pages, [], "block"), [(None, "a", "/", None, None, "block")] * 2
    )
