"""Classify URLs with allow and block rules, using an inverted index to select candidate rules.

A rule consists of a regular expression and the tokens that any matching URL must contain. Each rule
is indexed by whichever of its tokens occurs in the fewest URLs. Candidate rules are looked up by a
URL's tokens, so the cost per URL is largely independent of the number of rules.
"""

import re
import string
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cache
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    concat,
    explode,
    lit,
    regexp_extract,
    regexp_extract_all,
)

from slotledger.llm.tables import literal_table
from slotledger.llm.tasks import TextAnnotator, annotate
from slotledger.llm.text import lower_ascii, null_to_empty

Verdict = Literal["allow", "block"]

_TOKEN = f"[{string.ascii_lowercase}{string.digits}]+"
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(\?[^#]*)?"


@dataclass(frozen=True)
class UrlRule:
    """A rule whose ``regex`` is matched at the start of the concatenated host, path and query.

    The matching rule with the highest ``rank`` takes precedence; ties go to the first rule listed.
    """

    name: str
    verdict: Verdict
    category: str
    regex: str
    tokens: frozenset[str]
    rank: tuple[int, int]


def _whole_tokens(glob: str) -> frozenset[str]:
    """Return the tokens of a glob, excluding partial tokens adjacent to a ``*`` wildcard."""
    tokens = re.findall("[a-z0-9*]+", glob.translate(_LOWER))
    return frozenset(token for token in tokens if "*" not in token)


def site_rule(verdict: Verdict, host: str, path: str) -> UrlRule:
    """Build a rule matching ``host`` and its subdomains when the URL path starts with ``path``.

    The longest matching site rule takes precedence, and any site rule overrides a `pattern_rule`.
    """
    name = host.translate(_LOWER) + path
    regex = (
        rf"(?:[^/?]*\.)?{re.escape(host.translate(_LOWER))}(?![^/?]){re.escape(path)}"
    )
    tokens = _whole_tokens(host) | _whole_tokens(f"{path}*")
    return UrlRule(name, verdict, "site", regex, tokens, (1, len(name)))


def pattern_rule(
    verdict: Verdict, category: str, part: Literal["host", "path"], glob: str
) -> UrlRule:
    """Build a rule matching ``glob`` case-insensitively within the host, or the path and query.

    ``*`` matches any characters within that part; otherwise a match cannot start or end inside a
    token. Allow rules are exceptions to block rules, so they take precedence.
    """
    prefix, wildcard = ("", "[^/?]*?") if part == "host" else ("[^/?]*+", ".*?")
    segments = [re.escape(segment) for segment in glob.split("*")]
    if glob[0].isalnum():
        segments[0] = f"(?<![a-z0-9]){segments[0]}"
    if glob[-1].isalnum():
        segments[-1] = f"{segments[-1]}(?![a-z0-9])"
    # The first match of each segment is sufficient, so use atomic groups to avoid backtracking.
    regex = f"(?ais){prefix}" + "".join(
        f"(?>{wildcard}{segment})" for segment in segments
    )
    rank = (0, int(verdict == "allow"))
    return UrlRule(
        f"{part}:{glob}", verdict, category, regex, _whole_tokens(glob), rank
    )


def index_rules(
    rules: Sequence[UrlRule], counts: Mapping[str, int]
) -> dict[str, list[int]]:
    """Group rule indices by rarest token (longest on ties), using "" for rules with no tokens."""
    index = defaultdict(list)
    for rule_idx, rule in enumerate(rules):
        rarest_token = min(
            rule.tokens, key=lambda t: (counts.get(t, 0), -len(t), t), default=""
        )
        index[rarest_token].append(rule_idx)
    return dict(index)


def _token_counts(urls: DataFrame, rules: Sequence[UrlRule]) -> dict[str, int]:
    """Count the URLs containing each rule token. The result size is bounded by the rule set."""
    rule_tokens = sorted({(token,) for rule in rules for token in rule.tokens})
    url_tokens = array_distinct(
        regexp_extract_all(lower_ascii("subject"), lit(_TOKEN), 0)
    )
    tokens = urls.select(explode(url_tokens).alias("token"))
    matched_df = tokens.join(
        literal_table(urls.sparkSession, rule_tokens, "token string"), "token"
    )
    return dict(matched_df.groupBy("token").count().collect())


def classify_urls(
    pages: DataFrame, rules: Sequence[UrlRule], default: Verdict = "allow"
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path`` and the applied ``rule``, ``category``, ``verdict``.

    The host runs from the first ``://`` in ``url`` to the next ``/``, ``?`` or ``#``, with ASCII
    letters lowercased. The path follows, up to ``?`` or ``#``. Both are empty if the URL is null or
    has no ``://``. If no rule matches, rule and category are null and the verdict is ``default``.
    See `UrlRule` for tie-breaking. Each input row produces one output row, including duplicates and
    rows with null IDs. Empty input produces empty output. Only ``page_id`` and ``url`` are read.
    """

    def extract_part(group: int) -> Column:
        return regexp_extract(null_to_empty("url"), _URL_PARTS_PATTERN, group)

    host = lower_ascii(extract_part(1))
    path = extract_part(2)
    normalized_url = concat(host, path, extract_part(3)).alias("subject")
    urls = pages.select(
        "page_id", host.alias("host"), path.alias("path"), normalized_url
    )
    ranked_rules = sorted(rules, key=lambda rule: rule.rank, reverse=True)
    index = index_rules(ranked_rules, _token_counts(urls, ranked_rules))

    def make_annotator() -> TextAnnotator:
        compile_regex = cache(re.compile)

        def classify(url: str) -> tuple:
            tokens = ["", *compile_regex(_TOKEN).findall(url.translate(_LOWER))]
            for rule_idx in sorted(
                {idx for token in tokens for idx in index.get(token, ())}
            ):
                rule = ranked_rules[rule_idx]
                if compile_regex(rule.regex).match(url):
                    return rule.name, rule.category, rule.verdict
            return None, None, default

        return classify

    return annotate(
        urls, "subject", make_annotator, "rule string, category string, verdict string"
    )
