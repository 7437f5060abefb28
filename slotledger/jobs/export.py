"""Export the extract in a recipient-specific layout, with control totals."""

from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, count, inline, lit, struct
from pyspark.sql.types import NumericType, StructField

from slotledger.functions import total
from slotledger.jobs.outputs import Outputs
from slotledger.schema import KEY
from slotledger.sources.exports import read_csv_export
from slotledger.sources.tables import create_small_df

_COLUMN_STATS_SCHEMA = (
    "source_column string, row_count bigint, filled_cells bigint, total double"
)


def _column_stats(field: StructField) -> Column:
    is_measure = isinstance(field.dataType, NumericType) and field.name not in KEY
    return struct(
        lit(field.name).alias("source_column"),
        count("*").alias("row_count"),
        count(field.name).alias("filled_cells"),
        (total(field.name) if is_measure else lit(None)).cast("double").alias("total"),
    )


def export_extract(
    extract: DataFrame, push: DataFrame, outputs: Outputs, run_date: date
) -> DataFrame:
    """Export ``extract`` using ``outputs.layout``, then read it back to compute control totals.

    Returns one row per ``export_name``, with its ``source_column`` and the written file's
    ``row_count``, ``filled_cells`` and, for measures, ``total``. If the layout is invalid, nothing is
    written and all statistics are null, as is ``source_column`` for missing or ambiguous names.
    """
    spark = outputs.spark
    layout = outputs.layout.for_columns(extract.columns, outputs.headers)
    if layout.columns and not layout.problems(extract.columns):
        path = replace(outputs, layout=layout).write_extract(extract, push, run_date)
        exported_df = read_csv_export(spark, path)
        stats_df = exported_df.agg(
            array(*map(_column_stats, exported_df.schema)).alias("columns")
        )
        stats_df = stats_df.select(inline("columns"))
    else:
        stats_df = create_small_df(spark, [], _COLUMN_STATS_SCHEMA)
    source_columns = {
        name: layout.source_of(name, extract.columns) for name in layout.columns
    }
    mapping_df = create_small_df(
        spark, source_columns.items(), "export_name string, source_column string"
    )
    return mapping_df.join(stats_df, "source_column", "left")
