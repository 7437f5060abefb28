import random
from collections import Counter

import corpus_pipeline
from slotledger.llm import tables
from slotledger.llm.queries import read_table
from slotledger.sources.scratch import materialize
from tests.llm.corpus import apply_random_edits, generate_text, write_corpus
from tests.support import assert_rows_equal


def test_each_stage_removes_only_expected_documents(spark, tmp_path, monkeypatch):
    rng = random.Random(0)
    clean_texts = [generate_text(rng, 100) for _ in range(300)]
    question = generate_text(rng, 15)
    rejects_by_stage = {
        "quality": [None, "too short", "buy it right now please " * 20],
        "near_duplicates": [
            clean_texts[0],
            clean_texts[0].upper(),
            apply_random_edits(rng, clean_texts[1], 1),
        ],
        "decontamination": [
            f"{generate_text(rng, 50)} {question.title()} {generate_text(rng, 50)}"
        ],
    }
    rejects_by_stage["quality"] += [
        generate_text(rng, 100).replace(" ", " | ") for _ in range(10)
    ]
    cases = [
        (text, stage)
        for stage, texts in {None: clean_texts, **rejects_by_stage}.items()
        for text in texts
    ]
    sources = ["web", "web", "web", "books", "news"]
    data_dir = write_corpus(
        tmp_path,
        extra=["weight", "key"],
        documents=[
            (n, text, "en", sources[n % 5]) for n, (text, _) in enumerate(cases)
        ],
        labels=[(n, 1, 0) for n in range(100)],
        benchmark=[(1, question)],
    )

    docs = read_table(spark, data_dir, "documents")
    expected_dtypes, expected_rows = docs.dtypes, docs.collect()
    *filters, (_, mix), (_, shard) = corpus_pipeline.STAGES
    for name, stage in filters:
        docs = materialize(stage(spark, docs, data_dir))
        expected_rows = [row for row in expected_rows if cases[row.doc_id][1] != name]
        assert docs.dtypes == expected_dtypes
        assert_rows_equal(docs, expected_rows)

    mixed_df = materialize(mix(spark, docs, data_dir))
    sampled = mixed_df.collect()
    assert (
        mixed_df.dtypes == expected_dtypes
        and set(sampled) < set(expected_rows)
        and len(set(sampled)) == len(sampled)
    )
    assert Counter(row.source for row in sampled) == {
        "web": 120,
        "books": 60,
        "news": 60,
    }

    # Rerun end to end with every decision table over the broadcast threshold.
    monkeypatch.setattr(tables, "BROADCAST_ROWS", 0)
    result = corpus_pipeline.run(spark, data_dir)
    assert_rows_equal(result, shard(spark, mixed_df, data_dir).collect())
    assert_rows_equal(result.select("shard").distinct(), zip(range(24)))
