import math
import random
from collections import Counter, defaultdict

import pytest

from slotledger.llm.mixing import TemperatureMix, find_exponent, mix_sources
from slotledger.sources.tables import create_small_df
from tests.support import assert_rows_equal

DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def weights(shares: list[float], exponent: float) -> list[float]:
    return [
        share**exponent / sum(other**exponent for other in shares) for share in shares
    ]


def normalized_entropy(shares: list[float]) -> float:
    return -sum(share * math.log(share) for share in shares) / math.log(len(shares))


def test_exponent_reaches_target_entropy_unless_limited_by_max_epochs(spark):
    shares = [0.7, 0.2, 0.09, 0.01]
    sources_df = create_small_df(spark, zip(shares), "share double")

    uncapped_weights = weights(
        shares, find_exponent(sources_df, TemperatureMix(0.9, max_epochs=100))
    )
    assert normalized_entropy(uncapped_weights) == pytest.approx(0.9, abs=1e-5)
    capped_weights = weights(
        shares, find_exponent(sources_df, TemperatureMix(0.9, max_epochs=2))
    )
    assert capped_weights[-1] / shares[-1] == pytest.approx(2, abs=1e-4)
    assert normalized_entropy(shares) < normalized_entropy(capped_weights) < 0.9

    assert find_exponent(sources_df, TemperatureMix(0.1)) == 1
    assert find_exponent(sources_df, TemperatureMix(1, max_epochs=100)) == 0


def test_sources_meet_token_budgets_and_are_evenly_interleaved(spark):
    rng = random.Random(0)
    sources = ["web"] * 3000 + ["books"] * 700 + [None] * 300
    rows = [
        (i, "w " * rng.randrange(1, 20), source) for i, source in enumerate(sources)
    ]
    docs_df = create_small_df(spark, rows, DOCUMENT_SCHEMA)
    mix = TemperatureMix(0.9, budget=1.2)
    sampled_rows = mix_sources(docs_df, mix).collect()

    total_tokens = sum(len(text) // 2 for _, text, _ in rows)
    source_weights = {row.source: row.weight for row in sampled_rows}
    assert sum(source_weights.values()) == pytest.approx(1)
    assert normalized_entropy(list(source_weights.values())) == pytest.approx(
        0.9, abs=1e-5
    )
    for fraction in (0.25, 1):
        for source in source_weights:
            num_tokens = sum(
                r.n_tokens
                for r in sampled_rows
                if r.source == source and r.position < fraction
            )
            assert num_tokens == pytest.approx(
                fraction * source_weights[source] * 1.2 * total_tokens, abs=60
            )

    sample_counts = Counter(row.doc_id for row in sampled_rows)
    counts_by_source = defaultdict(set)
    for doc_id, source in enumerate(sources):
        counts_by_source[source].add(sample_counts[doc_id])
    assert counts_by_source == {"web": {0, 1}, "books": {1, 2}, None: {2, 3}}
    assert len({(row.doc_id, row.epoch) for row in sampled_rows}) == len(sampled_rows)
    assert_rows_equal(mix_sources(docs_df.repartition(7), mix), sampled_rows)


def test_skips_rows_without_tokens_and_keeps_duplicates(spark):
    rows = [(1, 5, "a"), (1, 5, "a"), (None, 10, "b"), (2, 0, "c"), (3, None, "c")]
    docs_df = create_small_df(spark, rows, "doc_id long, weight long, source string")
    sampled_df = mix_sources(docs_df, tokens="weight").select(
        "doc_id", "n_tokens", "source", "weight"
    )
    assert_rows_equal(sampled_df, [(*row, 0.5) for row in rows[:3]])


def test_rejects_budget_exceeding_max_epochs():
    with pytest.raises(ValueError):
        TemperatureMix(budget=3, max_epochs=2)
