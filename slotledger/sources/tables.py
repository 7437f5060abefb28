"""Readers for the Parquet input tables."""

from collections.abc import Iterable
from datetime import date
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from slotledger import schema
from slotledger.functions import on_days
from slotledger.sources.files import FileSystem

SCHEMAS = {
    "delivery_history": schema.HISTORY,
    "delivery_feed": schema.FEED,
    "schedule_history": schema.SCHEDULE,
    "schedule_current": schema.SCHEDULE,
    "adjustments": schema.ADJUSTMENTS,
    "third_party": schema.THIRD_PARTY,
    "projects": schema.PROJECTS,
    "rename_map": schema.RENAME_MAP,
    "export_columns": schema.EXPORT_COLUMNS,
    "csv_lines": schema.LINES,
}
# These tables may have extra metric columns, so their schemas are inferred from their files.
_TABLES_ALLOWING_EXTRA_COLUMNS = ("delivery_history", "delivery_feed")


def _table_property(name: str) -> cached_property[DataFrame]:
    return cached_property(lambda tables: tables.read(name))


class InputTables:
    """Input tables stored in ``folder`` as ``<name>.parquet``, each a file or a folder of files."""

    history = _table_property("delivery_history")
    feed = _table_property("delivery_feed")
    schedule_history = _table_property("schedule_history")
    schedule_current = _table_property("schedule_current")
    adjustments = _table_property("adjustments")
    third_party = _table_property("third_party")
    projects = _table_property("projects")
    rename_map = _table_property("rename_map")
    export_columns = _table_property("export_columns")
    csv_lines = _table_property("csv_lines")

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def read(self, name: str, all_columns: bool = False) -> DataFrame:
        """Read a table with its declared schema, unless it allows extra columns.

        If ``all_columns`` is set, merge the schemas of all its files instead.
        """
        reader = self.spark.read.option("mergeSchema", all_columns)
        if not all_columns and name not in _TABLES_ALLOWING_EXTRA_COLUMNS:
            reader = reader.schema(SCHEMAS[name])
        return reader.parquet(f"{self.folder}/{name}.parquet")

    def push(self, run_date: date) -> DataFrame:
        """Return the feed rows that arrived on ``run_date``."""
        return self.feed.where(on_days([run_date], "push_dt"))

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a file stream, using its declared schema."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        path = f"{self.folder}/{name}.parquet"
        if FileSystem(self.spark, path).is_file(path):
            # A file stream requires a folder or a glob, so express a single file as a glob.
            path = f"{self.folder}/{{{name}.parquet}}"
        return reader.parquet(path)


def create_small_df(
    spark: SparkSession, rows: Iterable[tuple], df_schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow so that the planner knows its size."""
    struct = StructType.fromDDL(df_schema) if isinstance(df_schema, str) else df_schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
