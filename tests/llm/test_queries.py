"""Tests for behavior shared by all corpus queries and pipeline stages. All rows are synthetic."""

import random
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pytest

import corpus_pipeline
from slotledger.llm import queries, queries_sql
from slotledger.llm.__main__ import main
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, write_corpus
from tests.support import assert_rows_equal

QUERIES = [*queries.QUERIES, corpus_pipeline.run]
ROW_PRESERVING_QUERIES = set(queries.QUERIES) - {queries.source_mix}
# Column names the operators use internally, plus SQL keywords and names that need quoting.
CONFLICTING_COLUMN_NAMES = """
    key ROW Size shard slot group cell order block node label digest words window position count
    rank weight epoch n_tokens n_words kept score value host path rule verdict subject draw a.b
    """.split()


def build_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 40_000),
        *(f"{generate_text(rng, 30)} token={n:08}" for n in range(20)),
    ]
    docs = [
        (
            doc_id,
            text,
            rng.choice(["en", "fr", None]),
            rng.choice(["a", "a", "b", None]),
        )
        for doc_id, text in enumerate(texts, start=-3)
    ]
    docs += [
        *docs[-3:],
        docs[0],
        (None, None, None, None),
        (None, texts[-5], "en", "a"),
    ]
    return {
        "documents": docs,
        "pages": [(doc_id, text and f"http://{text}") for doc_id, text, *_ in docs],
        "labels": [
            (None, 1, 0),
            (20, 1, None),
            (20, 1, None),
            (21, None, None),
            (22, 1, 0),
        ],
        "benchmark": [(1, texts[-7]), (1, texts[-7]), (None, None), (2, "")],
    }


@pytest.mark.parametrize("query", QUERIES)
def test_handles_edge_case_rows_empty_tables_and_conflicting_columns(
    spark, tmp_path, query
):
    tables = build_edge_case_tables()
    data_dirs = [
        write_corpus(tmp_path / "plain", **tables),
        write_corpus(tmp_path / "clashing", CONFLICTING_COLUMN_NAMES, **tables),
        write_corpus(tmp_path / "empty"),
    ]
    with ThreadPoolExecutor() as pool:
        baseline_df, conflicting_df, empty_df = pool.map(
            lambda data_dir: query(spark, data_dir), data_dirs
        )

    rows = baseline_df.collect()
    assert (
        len(rows) == len(tables["documents"])
        if query in ROW_PRESERVING_QUERIES
        else rows
    )
    assert_rows_equal(conflicting_df.select(baseline_df.columns), rows)
    assert (empty_df.dtypes, empty_df.collect()) == (baseline_df.dtypes, [])


@pytest.mark.parametrize(
    "query", [queries.near_duplicate_groups, queries.benchmark_contamination]
)
def test_query_matches_reference_sql(spark, data_root, query):
    data_dir = data_root / "sf0.001"
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        expected = connection.sql(getattr(queries_sql, query.__name__.upper()))
        result = query(spark, str(data_dir))
        assert result.columns == expected.columns
        assert_rows_equal(result, expected.fetchall())


def test_cli_writes_query_result(spark, tmp_path):
    input_dir = write_corpus(tmp_path, documents=[(1, "MIT License")])
    output_dir = str(tmp_path / "out")
    main(["license_labels", "--inputs", input_dir, "--output", output_dir])
    assert_rows_equal(
        spark.read.parquet(output_dir).select("doc_id", "labels"), [(1, "mit")]
    )
