import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from slotledger.llm import set_links, superminhash, tables, union_find
from slotledger.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from slotledger.llm.superminhash import ShingleSets
from slotledger.sources.scratch import materialize
from slotledger.sources.tables import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    lower_ascii,
    generate_text,
    split_on_whitespace,
)
from tests.support import assert_rows_equal


def shingles(text: str | None, width: int) -> set[tuple]:
    words = split_on_whitespace(lower_ascii(text))
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def connected_components(sets: list[set]) -> list[int]:
    labels = list(range(len(sets)))
    for (i, a), (j, b) in combinations(enumerate(sets), 2):
        if a and 100 * len(a & b) >= 80 * len(a | b):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return labels


def groups(labels: dict[int, int]) -> set[frozenset[int]]:
    return {
        frozenset(n for n in labels if labels[n] == label) for label in labels.values()
    }


def compute_expected_clusters(sets: list[set]) -> set[frozenset[int]]:
    return {
        group
        for group in groups(dict(enumerate(connected_components(sets))))
        if len(group) > 1
    }


def compute_spark_clusters(spark, sets: list[set]) -> set[frozenset[int]]:
    rows = [
        (node, node, len(shingle_set), list(shingle_set))
        for node, shingle_set in enumerate(sets)
    ]
    nodes_df = create_small_df(
        spark, rows, "node long, label long, size long, shingles array<long>"
    )
    labels_df = set_links.merge_linked_groups(
        nodes_df, create_small_df(spark, [], union_find.LABELS), 80, materialize
    )
    return groups(dict(labels_df.collect()))


def compute_reference_signature(hashes: np.ndarray, num_slots: int) -> list[int]:
    """Compute a SuperMinHash signature element by element, without early termination."""
    signature = [2**64 - 1] * num_slots
    for element in hashes.tolist():
        permutation = list(range(num_slots))
        seeds = [
            (element + (rank + 1) * superminhash._GAMMA) % 2**64
            for rank in range(num_slots)
        ]
        for rank, bits in enumerate(
            superminhash._mix_bits(np.array(seeds, np.uint64)).tolist()
        ):
            swap_index = rank + ((bits >> 32) * (num_slots - rank) >> 32)
            permutation[rank], permutation[swap_index] = (
                permutation[swap_index],
                permutation[rank],
            )
            signature[permutation[rank]] = min(
                signature[permutation[rank]], rank << 32 | bits & 0xFFFFFFFF
            )
    return signature


def test_early_termination_does_not_change_signatures():
    rng = random.Random(0)
    sets = ShingleSets.of(
        pa.array([generate_text(rng, n) for n in (0, 1, 2, 7, 40, 600)] + [None]), 1
    )
    expected = [
        compute_reference_signature(hashes.view(np.uint64), 32)
        for hashes in sets.each()
    ]
    assert sets.signatures(32).tolist() == expected


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    texts = [
        " ".join(f"{n}-{i}" for i in range(start, start + 30))
        for n in range(600)
        for start in (0, 10)
    ]
    signatures = ShingleSets.of(pa.array(texts), 1).signatures(200)
    estimates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.65 * 0.5 * 0.5 / 200


def test_clusters_match_all_pairs_comparison(spark, monkeypatch):
    monkeypatch.setattr(set_links, "BLOCK_SHINGLES", 1500)
    monkeypatch.setattr(tables, "BROADCAST_ROWS", 0)
    rng = random.Random(1)
    excluded_original = generate_text(rng, 120)
    boilerplate = generate_text(rng, 60)
    edit_chain = [generate_text(rng, 100)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    numbered_words = [f"w{n}" for n in range(104)]
    texts = [
        *EDGE_CASE_TEXTS,
        *edit_chain,
        *[edit_chain[3], edit_chain[3].upper(), edit_chain[3].replace(" ", "\n\t")]
        * 20,
        *(
            apply_random_edits(rng, excluded_original, rng.choice([1, 2, 2, 3]))
            for _ in range(150)
        ),
        *(
            f"{boilerplate} {generate_text(rng, rng.randrange(4, 40))}"
            for _ in range(100)
        ),
        *(" ".join(numbered_words[:n]) for n in (104, 84, 67)),
    ]
    rng.shuffle(texts)
    sets = [shingles(text, 5) for text in texts]
    expected = [
        (i, len(sets[i]), label, i == label)
        for i, label in enumerate(connected_components(sets))
    ]
    assert_rows_equal(find_near_duplicates(documents(spark, texts)), expected)


@pytest.mark.parametrize(("seed", "block"), [(0, 300), (1, 300), (2, 40)])
def test_merge_linked_groups_finds_all_clusters_from_singletons(
    spark, monkeypatch, seed, block
):
    monkeypatch.setattr(set_links, "BLOCK_SHINGLES", block)
    rng = random.Random(seed)
    sets = [set(rng.sample(range(18), rng.randrange(7, 13))) for _ in range(200)]
    expected = compute_expected_clusters(sets)
    assert len(expected) > 5
    assert compute_spark_clusters(spark, sets) == expected


def test_large_sparse_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    # Each set omits two of 24 shingle ranges and is linked to the sets that share an omitted range.
    omitted_ranges = list(combinations(range(24), 2)) * 2
    sets = [
        {n for n in range(72) if n // 3 not in omitted}
        | {1000 * (node + 1) + n for n in range(4)}
        for node, omitted in enumerate(omitted_ranges)
    ]
    tile_row_counts = []
    original_tiles = set_links._tiles

    def tiles_spy(*args):
        tile_row_counts.append(original_tiles(*args).count())
        return original_tiles(*args)

    monkeypatch.setattr(set_links, "BLOCK_SHINGLES", 700)
    monkeypatch.setattr(set_links, "_tiles", tiles_spy)
    assert compute_spark_clusters(spark, sets) == compute_expected_clusters(sets)
    assert sum(tile_row_counts) < 20 * len(sets)


def test_distributed_union_find_matches_local_result(spark, monkeypatch):
    rng = random.Random(2)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(180)]
    edges += [(n, 1000) for n in range(1001, 1100)]
    monkeypatch.setattr(union_find, "LINKS_PER_TASK", 40)
    labels_df = union_find.label_components(
        create_small_df(spark, edges, "a long, b long"), materialize
    )
    expected = dict(zip(*union_find.build_forest(edges).to_pydict().values()))
    assert labels_df.count() == len(expected)
    assert groups(dict(labels_df.collect())) == groups(expected)


def test_keeps_one_row_per_cluster_with_null_or_duplicate_ids(spark):
    a, b, c = (generate_text(random.Random(seed), 100) for seed in range(3))
    rows = [(None, a, "x"), (7, a, "x"), (-2, f"{a} more", "x")]
    rows += [(3, b, "y"), (3, b, "x"), (3, c, "")]
    rows += [(4, None, None), (4, None, None), (5, None, None), (None, "alone", "x")]
    deduplicated_df = drop_near_duplicates(
        create_small_df(spark, rows, "doc_id long, text string, key string")
    )
    assert_rows_equal(deduplicated_df, [rows[i] for i in (2, 4, 5, 6, 8, 9)])


def test_rejects_invalid_similarity_config():
    with pytest.raises(ValueError):
        SimilarityConfig(percent=0)
