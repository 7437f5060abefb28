"""Readers for the team's spreadsheets, with each sheet exported as a GBK CSV file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit, nullif, posexplode

from slotledger.errors import InvalidLayout
from slotledger.functions.cells import split_cells
from slotledger.operators import cast_numeric
from slotledger.schema import PROJECTS
from slotledger.sources.charsets import GBK, allow_all_charsets
from slotledger.sources.files import literal_path
from slotledger.sources.text_lines import read_lines

# Project sheet columns are selected by letter because their headers are free text.
_PROJECT_COLUMNS = {"A": "project_id", "G": "stop_mark", "H": "status"}
# Header of the export name column in the rename sheet.
_EXPORT_HEADING = "导出"

RENAME_SHEET = "rename_map.csv"
COLUMNS_SHEET = "export_columns.csv"


def _read_project_rows(spark: SparkSession, path: str) -> DataFrame:
    allow_all_charsets(spark)
    schema_ddl = ", ".join(f"{letter} string" for letter in "ABCDEFGH")
    reader = spark.read.options(encoding=GBK, escape='"', multiLine=True)
    raw_df = reader.csv(literal_path(path), schema_ddl).select(
        *(col(letter).alias(name) for letter, name in _PROJECT_COLUMNS.items())
    )
    types = {name: PROJECTS[name].dataType for name in ("project_id", "status")}
    return cast_numeric(
        raw_df.withColumn("id_text", col("project_id")), types, strict=False
    )


def read_project_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Read ``project_id``, ``stop_mark`` and ``status`` from each row that has a numeric id.

    This excludes header and note rows anywhere in the sheet. A non-numeric status becomes null.
    Cells may be multiline, so each sheet is read by one task; ``path`` may be a folder of sheets.
    """
    return _read_project_rows(spark, path).dropna(subset=["project_id"]).drop("id_text")


def find_invalid_project_rows(spark: SparkSession, path: str) -> DataFrame:
    """Return rows with a numeric status but no valid id, which `read_project_sheet` drops."""
    invalid_df = _read_project_rows(spark, path).filter(
        "project_id IS NULL AND status IS NOT NULL"
    )
    return invalid_df.select("id_text", "stop_mark", "status")


def read_layout_sheets(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Read the ``rename_map`` and ``export_columns`` tables from the sheets of the same names.

    The rename sheet maps the source headers in its first column to export names. The columns sheet
    is a single row of export names.
    """
    lines_df = read_lines(spark, folder, [RENAME_SHEET, COLUMNS_SHEET])
    parsed_df = lines_df.withColumn("cells", split_cells(col("line_text")))
    renames_df, columns_df = (
        parsed_df.filter(col("file_path") == sheet)
        for sheet in (RENAME_SHEET, COLUMNS_SHEET)
    )

    header = renames_df.filter(col("line_no") == 1).first()
    if not header or _EXPORT_HEADING not in (header.cells or ()):
        raise InvalidLayout(f"{RENAME_SHEET} has no column {_EXPORT_HEADING}")
    export_name = nullif(get("cells", header.cells.index(_EXPORT_HEADING)), lit(""))
    return (
        renames_df.filter(col("line_no") > 1)
        .select("line_no", get("cells", 0), export_name)
        .toDF("row_no", "source_name", "export_name"),
        columns_df.filter(col("line_no") == 1)
        .select(posexplode("cells"))
        .toDF("col_no", "export_name"),
    )
