import math
import random
import re
from collections import Counter

import pytest
from xxhash import xxh64_intdigest

from slotledger.llm.quality import drop_low_quality, fit_likelihood_ratio, judge_quality
from slotledger.llm.queries import quality_verdicts, read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    sample_texts,
    split_on_whitespace,
    write_corpus,
)
from tests.support import assert_rows_equal


def compute_expected_metrics(text: str) -> tuple:
    words = split_on_whitespace(text)
    lines = [line for line in text.split("\n") if split_on_whitespace(line)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    window_counts = Counter(windows)
    repeated_positions = {
        i + n
        for i, window in enumerate(windows)
        if window_counts[window] > 1
        for n in range(5)
    }
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    symbol_count, repeated_lines = sum(map(text.count, "#*$%&|<>")), len(lines) - len(
        set(lines)
    )
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        repeated_lines,
        len(repeated_positions),
        failed,
    )


def test_metrics_match_reference_and_determine_verdict_without_trusted_text(
    spark, data_root
):
    rng = random.Random(0)
    texts = [
        *sample_texts(data_root),
        *EDGE_CASE_TEXTS,
        "a b c d e " * 2,
        "a\n\n \na\na \n \na\r\na",
    ]
    texts += [f"a b c d e {' '.join(map(str, range(n)))} a b c d e" for n in (39, 40)]
    texts += ["".join(rng.choices("ab# \n", [3, 1, 1, 9, 1], k=n)) for n in range(300)]
    docs = documents(spark, texts)
    metrics = (compute_expected_metrics(text or "") for text in texts)
    expected = [(doc_id, *row, not row[-1], 0.0) for doc_id, row in enumerate(metrics)]
    assert_rows_equal(
        judge_quality(docs, fit_likelihood_ratio(docs, docs.limit(0))), expected
    )


def ngrams(text: str) -> list[int]:
    """Return the hash bucket of each unigram and bigram, matching Spark's xxhash64."""
    tokens = re.findall(rb"[a-z]+|[|$]+", text.lower().encode())
    unigram_hashes = [xxh64_intdigest(token, 42) for token in tokens]
    bigram_hashes = [
        xxh64_intdigest(first.to_bytes(8, "little"), 42) for first in unigram_hashes
    ]
    bigram_hashes[:-1] = [
        xxh64_intdigest(b.to_bytes(8, "little"), a)
        for a, b in zip(bigram_hashes, unigram_hashes[1:])
    ]
    return [value % 16_384 for value in unigram_hashes + bigram_hashes]


def test_scores_and_filters_by_mean_log_likelihood_ratio(spark):
    rng = random.Random(1)
    clean_texts = [generate_text(rng, 12) for _ in range(6)]
    noisy_texts = [
        text.upper().replace(" ", separator)
        for text in clean_texts
        for separator in (" | ", "$$ ")
    ]
    texts = clean_texts * 10 + noisy_texts
    raw_counts, trusted_counts = (
        Counter(g for text in corpus for g in ngrams(text))
        for corpus in (texts, clean_texts * 8)
    )
    size_ratio = trusted_counts.total() / raw_counts.total()
    log_ratios = {
        g: math.log((trusted_counts[g] + 10) / (size_ratio * count + 10))
        for g, count in raw_counts.items()
    }

    docs = documents(spark, texts)
    model = fit_likelihood_ratio(docs, documents(spark, clean_texts * 8))
    rows = sorted(judge_quality(docs, model).collect())
    expected = [
        sum(map(log_ratios.get, ngrams(text))) / len(ngrams(text)) for text in texts
    ]
    assert [row.log_ratio for row in rows] == pytest.approx(expected, abs=1e-4)
    assert [row.doc_id for row in rows if row.kept] == list(range(60))
    assert_rows_equal(drop_low_quality(docs, model), enumerate(texts[:60]))


def test_keeps_heavily_duplicated_clean_text(spark, tmp_path):
    rng = random.Random(2)
    clean_texts = [generate_text(rng, 100) for _ in range(200)]
    noisy_texts = [generate_text(rng, 100).replace(" ", " | ") for _ in range(10)]
    texts = [*clean_texts, *clean_texts[-1:] * 100, *noisy_texts]
    labels = [(n, 1, 0) for n in range(80)]
    data_dir = write_corpus(tmp_path, documents=enumerate(texts), labels=labels)
    assert_rows_equal(
        quality_verdicts(spark, data_dir).filter("kept").select("doc_id"),
        zip(range(300)),
    )


def test_verdicts_agree_with_quality_labels(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    labeled_df = quality_verdicts(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    confusion_matrix = Counter(
        (row.quality, row.kept) for row in labeled_df.collect() if not row.base_failed
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
