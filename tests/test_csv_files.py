"""Tests for reading GBK-encoded CSV files. All rows, including the malformed ones, are synthetic."""

from decimal import Decimal

import pytest

from slotledger.audits.files import header_drift
from slotledger.errors import InvalidLayout
from slotledger.plans.layout import LayoutTables
from slotledger.schema import HEADERS, LINES
from slotledger.sources.sheets import (
    find_invalid_project_rows,
    read_layout_sheets,
    read_project_sheet,
)
from tests.support import assert_rows_equal, write_gbk

FEED_HEADER = "日期,项目id,资源位id,曝光,点击"


def test_reads_project_sheet_by_column_position(spark, tmp_path):
    rows = [
        '1001,"two\nlines",,,,,,1.4,more',
        "1002.0,,,,,,x,暂停",
        "合计",
        "1003",
        "1OO4,,,,,,,2",
    ]
    write_gbk(tmp_path / "projects.csv", "编号,名称,,,,,停止,阶段", *rows)
    assert_rows_equal(
        read_project_sheet(spark, str(tmp_path / "projects.csv")),
        [(1001, None, Decimal("1.4")), (1002, "x", None), (1003, None, None)],
    )
    invalid_df = find_invalid_project_rows(spark, str(tmp_path / "projects.csv"))
    assert_rows_equal(invalid_df, [("1OO4", None, Decimal(2))])


def test_layout_sheets_resolve_columns_by_header(spark, tmp_path):
    write_gbk(tmp_path / "export_columns.csv", "点击数,日期,访问量")
    write_gbk(
        tmp_path / "rename_map.csv",
        "原名,说明,导出",
        "点击,,点击数",
        "日期,,",
        "pv,,访问量",
    )
    sheets = LayoutTables(*read_layout_sheets(spark, str(tmp_path)), by_header=True)
    layout = sheets.for_columns(["dt", "clicks", "pv"], HEADERS)
    source_columns = [
        layout.source_of(name, ["dt", "clicks", "pv"]) for name in layout.columns
    ]
    assert source_columns == ["clicks", "dt", "pv"]

    write_gbk(tmp_path / "rename_map.csv", "原名,新名")
    with pytest.raises(InvalidLayout):
        read_layout_sheets(spark, str(tmp_path))
