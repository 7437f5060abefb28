"""Tests for secret scanning. All credentials are fake."""

import hashlib
import random
import re

from slotledger.llm.queries import secret_findings
from slotledger.llm.secret_scan import FORMAT_DETECTORS, scan_secrets
from slotledger.sources.tables import create_small_df
from tests.llm.corpus import EDGE_CASE_TEXTS, sample_texts, write_corpus
from tests.support import assert_rows_equal

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
GENERIC_RULES = [
    ("assign", f"(?ai){ASSIGNMENT_PATTERN}", 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
]
GENERIC_RULES += [("hex", "[0-9a-f]+", 0, 24)]
TEXT_FRAGMENTS = [
    "token",
    "PassWord",
    "api_key",
    "ſecret",
    "=",
    ": ",
    '"',
    " ",
    "😀",
    "\n",
    "AKIA",
    "abc",
]
TEXT_FRAGMENTS += ["0123456789ab", "Q7Q7Q7Q7"]
HIGH_ENTROPY_TOKEN = "q3Zr8LmX0vTb6NcYw1KdJ5sHf9GaP2eUo7Ri"
DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def test_generic_detectors_match_reference_regexes(spark, data_root, tmp_path):
    rng = random.Random(0)
    texts = [
        *sample_texts(data_root),
        *EDGE_CASE_TEXTS,
        "token: token: abcdefgh",
        "f" * 24,
        "f" * 23,
    ]
    texts += ["".join(rng.choices(TEXT_FRAGMENTS, k=60)) for _ in range(200)]
    texts += [" ".join(f"{rng.getrandbits(128):032x}" for _ in range(3000))]
    data_dir = write_corpus(tmp_path, documents=enumerate(texts))
    rows = sorted(secret_findings(spark, data_dir).collect())

    for text, row in zip(texts, rows, strict=True):
        matches = sorted(
            (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, pattern, group, min_length) in enumerate(
                GENERIC_RULES
            )
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        )
        spans = [span for _, _, span in matches]
        assert row[1:4] == tuple(
            sum(rule_index == n for _, rule_index, _ in matches) for n in range(3)
        )
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert re.findall(r"(?:assign|access|hex):\d+:\d+", row.spans) == spans
        assert ("live:" in row.spans) == (row.n_live > 0)


def test_ownership_distinguishes_examples_from_live_credentials(spark):
    owners_by_case = {
        ("example", 5, 3, HIGH_ENTROPY_TOKEN[:12]): "aabbc",
        ("live", 40, 1, HIGH_ENTROPY_TOKEN[1:13]): "a" * 40,
        ("live", 2, 1, HIGH_ENTROPY_TOKEN[2:14]): [None, None],
        ("shared", 4, 4, HIGH_ENTROPY_TOKEN[3:15]): "abcd",
        ("placeholder", 1, 1, "YOUR_TOKEN_HERE"): "a",
        ("placeholder", 1, 1, "aaaabbbb"): "a",
    }
    occurrences = [
        (case, owner) for case, owners in owners_by_case.items() for owner in owners
    ]
    rows = [
        (doc_id, f"é token={case[3]}", owner)
        for doc_id, (case, owner) in enumerate(occurrences)
    ]
    docs = create_small_df(spark, rows * 2, DOCUMENT_SCHEMA)
    findings_df = scan_secrets(docs).selectExpr("doc_id", "inline(findings)")
    assert_rows_equal(
        findings_df.select(
            "doc_id", "verdict", "n_repositories", "n_owners", "start", "value_start"
        ),
        [(doc_id, *case[:3], 2, 8) for doc_id, (case, _) in enumerate(occurrences)] * 2,
    )


def test_detects_each_known_format_with_value_offsets(spark):
    cases = {
        "github": ("", f"ghp_{HIGH_ENTROPY_TOKEN}", ""),
        "slack": ("", f"xoxb-{HIGH_ENTROPY_TOKEN}", ""),
        "stripe": ("", f"sk_live_{HIGH_ENTROPY_TOKEN}", ""),
        "google": ("", f"AIza{HIGH_ENTROPY_TOKEN[:35]}", ""),
        "jwt": (
            "",
            f"eyJ{HIGH_ENTROPY_TOKEN}.eyJ{HIGH_ENTROPY_TOKEN}.{HIGH_ENTROPY_TOKEN}",
            "",
        ),
        "bearer": ("Authorization: Bearer ", HIGH_ENTROPY_TOKEN, "\n"),
        "url": ("db://me:", HIGH_ENTROPY_TOKEN, "@example.org"),
        "pem": (
            "-----BEGIN PRIVATE KEY-----\n",
            f"{HIGH_ENTROPY_TOKEN}\n{HIGH_ENTROPY_TOKEN}\n",
            "-----END",
        ),
    }
    assert set(cases) == {detector.kind for detector in FORMAT_DETECTORS}
    docs = create_small_df(
        spark,
        [(None, "".join(parts), "a") for parts in cases.values()],
        DOCUMENT_SCHEMA,
    )
    findings_df = scan_secrets(docs).selectExpr("inline(findings)")
    assert_rows_equal(
        findings_df.select("kind", "value_start", "end", "verdict"),
        [
            (kind, len(prefix), len(prefix + value), "live")
            for kind, (prefix, value, _) in cases.items()
        ],
    )
