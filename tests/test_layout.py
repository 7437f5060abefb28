from pathlib import Path

import pytest

from slotledger import schema
from slotledger.errors import InvalidLayout
from slotledger.jobs.export import export_extract
from slotledger.jobs.outputs import Outputs
from slotledger.plans.layout import ExportLayout, LayoutTables
from slotledger.queries.steps import history_in_export_order, history_under_export_names
from tests import example
from tests.support import assert_rows_equal, march, read_gbk, table


def get_export_stats(spark, output_dir: Path, layout: ExportLayout):
    extract_df = table(spark, schema.HISTORY, example.EXPECTED_EXTRACT).drop("stat_dt")
    feed_df = table(spark, schema.FEED, example.TABLES["delivery_feed"])
    stats_df = export_extract(
        extract_df, feed_df, Outputs(spark, str(output_dir), layout), march(5)
    )
    return stats_df.select(
        "export_name", "source_column", "row_count", "filled_cells", "total"
    )


def test_export_uses_layout_column_names_and_order(spark, tmp_path):
    renames = {"impressions": "clicks", "clicks": "impressions", "dt": "日期, day"}
    stats_df = get_export_stats(
        spark, tmp_path, ExportLayout(renames, ["clicks", "日期, day", "slot_id"])
    )
    assert_rows_equal(
        stats_df,
        [
            ("clicks", "impressions", 5, 5, 2980.0),
            ("日期, day", "dt", 5, 5, None),
            ("slot_id", "slot_id", 5, 5, None),
        ],
    )
    assert list(read_gbk(tmp_path / "merge_20180305")[0]) == [
        "clicks",
        "日期, day",
        "slot_id",
    ]


@pytest.mark.parametrize(
    ("renames", "columns", "sources"),
    [
        ({}, ["dt", "DT"], {"dt": "dt", "DT": None}),
        ({"clicks": "impressions"}, ["impressions"], {"impressions": None}),
        ({}, ["dt", "dt"], {"dt": "dt"}),
    ],
)
def test_invalid_layout_writes_nothing(spark, tmp_path, renames, columns, sources):
    layout = ExportLayout(renames, columns)
    expected = [(name, source, None, None, None) for name, source in sources.items()]
    assert_rows_equal(get_export_stats(spark, tmp_path, layout), expected)
    assert not list(tmp_path.iterdir())
    with pytest.raises(InvalidLayout):
        layout.select(table(spark, schema.HISTORY, []))


def test_large_layout_tables_are_pruned_to_available_columns(spark):
    df = spark.range(20_000).withColumnRenamed("id", "n")
    name_expr = "concat('c', n) AS export_name"
    renames_df = df.selectExpr(
        "n AS row_no", "if(n % 2 = 1, 'dt', string(n)) AS source_name", name_expr
    )
    columns_df = df.selectExpr("n AS col_no", name_expr)

    layout = LayoutTables(renames_df, columns_df.filter("col_no = 19999")).for_columns(
        ["dt", "x"], {}
    )
    assert layout == ExportLayout({"dt": "c19999", "x": "x"}, ["c19999"])
    invalid_layout = LayoutTables(renames_df, columns_df).for_columns(["dt"], {})
    assert (
        len(invalid_layout.columns) == 3
        and "'c0'" in invalid_layout.problems(["dt"])[0]
    )
