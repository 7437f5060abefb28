import random
from itertools import groupby

import pytest

from slotledger.llm import decontamination
from slotledger.llm.decontamination import drop_contaminated, find_contamination
from slotledger.sources.tables import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SCHEMAS,
    documents,
    apply_random_edits,
    tokenize_normalized,
    generate_text,
)
from tests.support import assert_rows_equal

_RNG = random.Random(0)
_LONG = generate_text(_RNG, 40)
_OTHER = generate_text(_RNG, 12)
ITEMS = [
    *(
        (1, _LONG),
        (1, _LONG),
        (20, f"{_OTHER} {_LONG[:70]}"),
        (3, "Zebra"),
        (4, "blue, Moon"),
    ),
    *(
        (5, "école du soir x"),
        (6, None),
        (7, "?!"),
        (8, "la " * 12),
        (None, "no name at all"),
    ),
]
TEXTS = [
    *(text and text[:3000] for text in EDGE_CASE_TEXTS),
    *(generate_text(_RNG, 200) for _ in range(10)),
    *(
        f"{generate_text(_RNG, n)} {apply_random_edits(_RNG, _LONG, n)} {generate_text(_RNG, n)}"
        for n in range(12)
    ),
    *(" ".join(_LONG.split()[5:end]) for end in (14, 15)),
    _LONG.upper().replace(" ", ",\n") + " and " + _OTHER,
    *(
        "zebra",
        "zebras",
        "a blue",
        "moon BLUE-moon zebra",
        "ÉCOLE du soir x",
        "école DU soir x",
    ),
    "it has no name at all",
]


def brute_force_contamination(text: str | None, min_percent: int) -> tuple:
    tokens = tokenize_normalized(text)
    matched_positions = set()
    item_ids = set()
    for item_id, item_text in ITEMS:
        item_tokens = tokenize_normalized(item_text)
        window_size, ngram_size = min(len(item_tokens), 10), min(len(item_tokens), 3)
        for item_start in range(
            len(item_tokens) - window_size + 1 if item_tokens else 0
        ):
            for start in range(len(tokens) - window_size + 1):
                token_matches = [
                    a == b
                    for a, b in zip(
                        tokens[start : start + window_size], item_tokens[item_start:]
                    )
                ]
                ngram_matches = [
                    all(token_matches[i : i + ngram_size])
                    for i in range(window_size - ngram_size + 1)
                ]
                if 100 * sum(ngram_matches) >= min_percent * len(ngram_matches):
                    matched_positions.update(range(start, start + window_size))
                    item_ids.add(item_id)
    spans = [
        list(span)
        for is_match, span in groupby(
            range(len(tokens)), matched_positions.__contains__
        )
        if is_match
    ]
    return (
        len(tokens),
        len(matched_positions),
        [(span[0], span[-1] + 1) for span in spans],
        sorted(item_ids - {None}),
    )


@pytest.mark.parametrize(
    ("percent", "block_bytes"), [(100, 1 << 28), (100, 40_000), (60, 1 << 28)]
)
def test_find_contamination_matches_brute_force(
    spark, monkeypatch, percent, block_bytes
):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    benchmark_df = create_small_df(spark, ITEMS, SCHEMAS["benchmark"])
    actual = find_contamination(
        documents(spark, TEXTS), benchmark_df, min_percent=percent
    ).collect()
    assert_rows_equal(
        [(*row[:3], list(map(tuple, row.spans)), row.item_ids) for row in actual],
        [
            (doc_id, *brute_force_contamination(text, percent))
            for doc_id, text in enumerate(TEXTS)
        ],
    )


def test_drop_contaminated_filters_by_text_with_duplicate_or_null_ids(spark):
    rows = [
        (1, _LONG),
        (1, _LONG),
        (None, _LONG),
        (1, "ok"),
        (None, "ok"),
        (2, None),
        (2, None),
    ]
    docs_df = create_small_df(spark, rows, "doc_id long, text string")
    assert_rows_equal(
        drop_contaminated(docs_df, create_small_df(spark, ITEMS, SCHEMAS["benchmark"])),
        rows[3:],
    )
    assert_rows_equal(
        drop_contaminated(docs_df, create_small_df(spark, [], SCHEMAS["benchmark"])),
        rows,
    )
