import re

import pytest
from hypothesis import Phase, find, settings
from hypothesis import strategies as st

from slotledger.llm.license_rules import LICENSE_RULES
from slotledger.llm.licenses import LicenseRule, LicenseScanner
from slotledger.llm.queries import license_labels
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    tokenize_normalized,
    sample_texts,
    write_corpus,
)
from tests.support import assert_rows_equal

SCANNER = LicenseScanner(LICENSE_RULES)
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}


def get_unsuppressed_labels(text: str, scanner: LicenseScanner = SCANNER) -> list[str]:
    return [
        label
        for _, _, label, _, _, suppressed in scanner(text)[1]
        if label and not suppressed
    ]


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        ("Released under the MIT License.", ["mit"]),
        ("# Licensed under the Apache\n# License, Version 2.0", ["apache-2.0"]),
        ("the GNU Lesser General Public License, version 2.1", ["lgpl-2.1"]),
        ("GNU Affero General Public License", ["agpl"]),
        ("GPLv2 or the 3-clause BSD license", ["gpl-2.0", "bsd-3-clause"]),
        ("// SPDX-License-Identifier: MIT-0", ["mit-0"]),
        ("SPDX-License-Identifier: EPL-2.0", ["epl-2.0"]),
        ("https://creativecommons.org/licenses/by-nc-sa/4.0/", ["cc-by-nc-sa"]),
        ("Creative Commons Attribution-NonCommercial-NoDerivatives", ["cc-by-nc-nd"]),
        (
            "Copyright (c) 2019 Nobody. All rights reserved.",
            ["copyright", "all-rights-reserved"],
        ),
        ("Tous droits réservés", ["all-rights-reserved"]),
        ("Licensed under the Made Up Community License", ["unknown-license"]),
        ("This is not licensed under the MIT License.", []),
        ("Er kommt mit dem Zug und hat eine license plate", []),
    ],
)
def test_overlapping_detections_are_resolved(text, labels):
    assert get_unsuppressed_labels(text) == labels


def test_priority_takes_precedence_over_length_and_ties_may_overlap():
    patterns = {
        "long": (1, "a b c"),
        "high": (2, "c d"),
        "same": (2, "c d"),
        "next": (2, "d e"),
    }
    scanner = LicenseScanner(
        [LicenseRule(name, "name", *rule) for name, rule in patterns.items()]
    )
    assert get_unsuppressed_labels("a b c d e", scanner) == ["high", "next"]
    assert get_unsuppressed_labels("a b c", scanner) == ["long"]


def test_keyword_prefilter_does_not_skip_matching_rules():
    assert len(LICENSE_RULES) > 300
    fast_settings = settings(phases=[Phase.generate], database=None, derandomize=True)
    for rule in LICENSE_RULES:
        pattern = rule.pattern.replace("[^ ]+", "[a-z]+")
        text = find(
            st.from_regex(pattern, fullmatch=True), bool, settings=fast_settings
        )
        assert rule.keywords <= set(text.split())
        detections = {
            (label, evidence) for _, _, label, evidence, _, _ in SCANNER(text)[1]
        }
        assert (rule.label, rule.evidence) in detections, text


@pytest.mark.parametrize(
    "pattern", ["mit|bsd license", "(mit|bsd)", "gpl ?v2", "gplv?"]
)
def test_rejects_rule_without_required_keyword(pattern):
    with pytest.raises(ValueError, match=re.escape(pattern)):
        LicenseScanner([LicenseRule("any", "name", 1, pattern)])


def test_reports_every_occurrence_of_base_phrases(spark, data_root, tmp_path):
    texts = [
        *sample_texts(data_root),
        *EDGE_CASE_TEXTS,
        "admit license, MIT licenses, mit licenseé",
    ]
    texts += [
        "not licensed under the MIT_license; lesser general\npublic LICENSE " * 2000
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        tokens = tokenize_normalized(text)
        labels_by_offset = {
            start: label
            for phrase, label in PHRASES.items()
            for start in range(len(tokens))
            if tokens[start : start + phrase.count(" ") + 1] == phrase.split()
        }
        offset_bounds = min(labels_by_offset, default=None), max(
            labels_by_offset, default=None
        )
        labels = ",".join(sorted(set(labels_by_offset.values())))
        expected.append(
            (doc_id, len(tokens), len(labels_by_offset), *offset_bounds, labels)
        )

    rows = license_labels(
        spark, write_corpus(tmp_path, documents=enumerate(texts))
    ).collect()
    assert_rows_equal([row[:6] for row in rows], expected)
    for row in rows:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0 < row.score <= 1 if row.labels else row.score == 0
