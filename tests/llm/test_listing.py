import pytest
from pyspark.sql.functions import col

from slotledger.llm import listing, tables
from slotledger.llm.listing import LookupTable
from slotledger.llm.quality import trusted_documents
from slotledger.sources.tables import create_small_df
from tests.llm.corpus import documents
from tests.support import assert_rows_equal


@pytest.mark.parametrize(
    ("broadcast_rows", "pages"),
    [(100_000, 100), (0, 100), (0, 1), (0, 0)],
    ids=["broadcast", "roomy filter", "crowded filter", "shuffle"],
)
def test_all_join_strategies_return_the_same_rows(
    spark, monkeypatch, broadcast_rows, pages
):
    monkeypatch.setattr(tables, "BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(listing, "MAX_PAGES", pages)
    edge_case_keys_df = create_small_df(spark, [(None,), (3,)], "key long")
    lookup_table = LookupTable(
        edge_case_keys_df.union(spark.range(0, 36_000, 3)), "key"
    )
    rows = [(key, "own page", "own bitmap") for key in (None, None, 3, 4, *range(600))]
    df = create_small_df(spark, rows, "key long, page string, bitmap string")
    matched_rows = [row for row in rows if row[0] is not None and row[0] % 3 == 0]
    assert_rows_equal(lookup_table.listed(df), matched_rows)
    assert_rows_equal(
        lookup_table.unlisted(df), [row for row in rows if row not in matched_rows]
    )


def test_prefilter_has_low_false_positive_rate(spark, monkeypatch):
    monkeypatch.setattr(tables, "BROADCAST_ROWS", 0)
    lookup_table = LookupTable(spark.range(50_000), "id")
    assert lookup_table._sifted(spark.range(50_000), "left_semi").count() == 50_000
    assert (
        lookup_table._sifted(spark.range(50_000, 150_000), "left_semi").count() < 2_000
    )
    with pytest.raises(TypeError):
        lookup_table.listed(spark.range(5).select(col("id").cast("int")))


def test_int_label_ids_match_long_document_ids(spark, monkeypatch):
    monkeypatch.setattr(tables, "BROADCAST_ROWS", 0)
    labels_df = create_small_df(
        spark, [(0, 0, 0), (1, 1, 0)], "doc_id int, quality int, toxic int"
    )
    assert_rows_equal(
        trusted_documents(documents(spark, ["bad", "good"]), labels_df), [(1, "good")]
    )
