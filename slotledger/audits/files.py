"""Schema checks for CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_remove,
    coalesce,
    col,
    count_if,
    inline,
    isnotnull,
    lit,
    sort_array,
    struct,
)

from slotledger.functions import quoted
from slotledger.schema import HISTORY, KEY
from slotledger.sources.csv_files import (
    Formats,
    file_headers,
    in_folders,
    is_data_line,
    per_folder,
)
from slotledger.sources.exports import read_export_headers, read_csv_export


def header_drift(lines: DataFrame, formats: Formats) -> DataFrame:
    """Compare each file's header with the expected header for its folder.

    Loaders fill ``missing_headers`` with nulls and ignore ``extra_headers``.
    ``reordered`` is true if the expected headers present in the file are in a different order.
    """
    lines = in_folders(lines, formats)
    line_counts = lines.groupBy("file_path").agg(
        count_if(is_data_line()).alias("data_lines")
    )
    expected = per_folder(
        {
            folder: list(map(fmt.header_of, fmt.schema.names))
            for folder, fmt in formats.items()
        }
    )
    actual = coalesce(array_distinct(array_remove("headers", "")), array())
    in_file_order = F.filter(actual, lambda name: array_contains(expected, name))
    in_expected_order = F.filter(expected, lambda name: array_contains(actual, name))
    return line_counts.join(file_headers(lines), "file_path", "left").select(
        "file_path",
        sort_array(array_except(expected, actual)).alias("missing_headers"),
        sort_array(array_except(actual, expected)).alias("extra_headers"),
        (in_file_order != in_expected_order).alias("reordered"),
        "data_lines",
    )


def extra_column_cells(spark: SparkSession, path: str) -> DataFrame:
    """Unpivot an export's extra columns to key, ``header`` and ``cell_text``, dropping null cells."""
    export_df = read_csv_export(spark, path)
    cell_structs = [
        struct(lit(header), col(quoted(name)).cast("string"))
        for name, header in zip(
            export_df.columns, read_export_headers(spark, path), strict=True
        )
        if name not in HISTORY.names
    ]
    cell_array = array(*cell_structs).cast(
        "array<struct<header: string, cell_text: string>>"
    )
    return export_df.select(*KEY, inline(cell_array)).filter(isnotnull("cell_text"))
