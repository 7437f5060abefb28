"""Detect licence statements with an ordered list of regex rules.

Rules are matched against a text's `normalized_words` joined by single spaces, so case, punctuation,
comment markers and line breaks are ignored. A rule runs only on texts that contain all its
keywords, so most texts skip matching. Overlaps are then resolved by priority and containment.
"""

import re
import string
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame

from slotledger.llm.tasks import annotate
from slotledger.llm.text import SEPARATORS

_NORMALIZATION_TABLE = bytes.maketrans(
    (string.ascii_uppercase + SEPARATORS).encode(),
    (string.ascii_lowercase + " " * len(SEPARATORS)).encode(),
)
_SCAN_SCHEMA = """
    n_words long,
    detections array<struct<
        start: long, end: long, label: string, evidence: string, priority: int, suppressed: boolean
    >>"""


@dataclass(frozen=True)
class LicenseRule:
    """A whole-word regex with its licence label, evidence type and priority (up to 100).

    A rule without a label matches text that grants no licence, and only suppresses other matches.
    """

    label: str | None
    evidence: str
    priority: int
    pattern: str

    @property
    def keywords(self) -> frozenset[str]:
        """Return the words every match contains: those outside groups, between required spaces."""
        masked, n_replaced = re.sub(r"\\.|\[[^]]*]| [?*{]", "#", self.pattern), 1
        while n_replaced:
            masked, n_replaced = re.subn(r"\([^()]*\)", "#", masked)
        words = frozenset(word for word in masked.split() if word.isalnum())
        if "|" in masked or not words:
            raise ValueError(
                f"a licence rule needs a word that every match has: {self.pattern}"
            )
        return words


class _Match(NamedTuple):
    start: int
    end: int
    priority: int
    rule: int

    def suppresses(self, other: "_Match") -> bool:
        """Return whether this match has higher priority than ``other`` or contains it.

        Assumes the matches overlap and this one has equal or higher priority.
        """
        return (
            self.priority > other.priority
            or self.start <= other.start
            and other.end <= self.end
        )


def _resolve_matches(matches: Sequence[_Match]) -> set[_Match]:
    """Accept matches by priority, length and rule order, unless an accepted one suppresses them."""
    accepted, by_position = set(), defaultdict(list)
    for match in sorted(matches, key=lambda m: (-m.priority, m.start - m.end, m.rule)):
        buckets = [by_position[position] for position in range(match.start, match.end)]
        if not any(other.suppresses(match) for bucket in buckets for other in bucket):
            accepted.add(match)
            for bucket in buckets:
                bucket.append(match)
    return accepted


class LicenseScanner:
    """Scans text with compiled licence rules, each indexed by its longest keyword."""

    def __init__(self, rules: Sequence[LicenseRule]) -> None:
        self._rules = rules
        self._regexes = [re.compile(f" {rule.pattern}(?= )".encode()) for rule in rules]
        self._needs = [{word.encode() for word in rule.keywords} for rule in rules]
        self._keywords = set().union(*self._needs)
        self._filed = defaultdict(list)
        for rule_id, required_keywords in enumerate(self._needs):
            self._filed[max(required_keywords, key=len)].append(rule_id)

    def __call__(self, text: str | None) -> tuple[int, list[tuple]]:
        words = (text or "").encode().translate(_NORMALIZATION_TABLE).split()
        found_keywords = self._keywords.intersection(words)
        candidate_ids = (
            rule_id for word in found_keywords for rule_id in self._filed.get(word, ())
        )
        rule_ids = [
            rule_id
            for rule_id in candidate_ids
            if self._needs[rule_id] <= found_keywords
        ]
        return len(words), self._detections(words, rule_ids) if rule_ids else []

    def _detections(self, words: list[bytes], rule_ids: list[int]) -> list[tuple]:
        normalized_text = b" ".join([b"", *words, b""])
        offsets = [0, *accumulate(len(word) + 1 for word in words)]
        matches = sorted(
            _Match(
                *(bisect_left(offsets, pos) for pos in match.span()),
                self._rules[i].priority,
                i,
            )
            for i in rule_ids
            for match in self._regexes[i].finditer(normalized_text)
        )
        accepted = _resolve_matches(matches)
        rules = (self._rules[match.rule] for match in matches)
        return [
            (
                m.start,
                m.end,
                rule.label,
                rule.evidence,
                rule.priority,
                m not in accepted,
            )
            for m, rule in zip(matches, rules)
        ]


def scan_licenses(docs: DataFrame, rules: Sequence[LicenseRule]) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and all ``detections`` in the full text, sorted by start.

    Each detection has a word span (zero-based ``start``, exclusive ``end``) and its rule's
    ``label``, ``evidence`` and ``priority``. It is ``suppressed`` if it overlaps an accepted
    detection of higher priority, or is contained in one of equal priority. For identical spans of
    equal priority, the earlier rule takes precedence.

    Null text has no words. Each input row produces one output row, including duplicates and rows
    with null ids, and empty input returns no rows. No other columns are read.
    """
    scanner = LicenseScanner(rules)
    return annotate(
        docs.select("doc_id", "text"), "text", lambda: scanner, _SCAN_SCHEMA
    )
