"""Exports published to a fixed path for users and downstream tools.

An export is a folder of part files. It is written to a hidden staging path and renamed into place
once complete, so readers never see partial output. The previous export is archived in a sibling
``_earlier`` folder instead of being deleted. That takes a second rename, and the export path does
not exist between the two; a job that fails at that point rewrites the export when it is restarted.
"""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, date, datetime
from posixpath import split
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from slotledger.errors import MissingInput, WriteConflict
from slotledger.functions import plain_decimal, quoted
from slotledger.functions.cells import replace_line_breaks
from slotledger.operators import select_columns
from slotledger.sources.charsets import GBK, allow_all_charsets
from slotledger.sources.files import FileSystem, literal_path

# Marks a folder as an export, and stores its schema and the note from the job that wrote it.
_METADATA_FILE = "_export.json"


def _read_metadata(spark: SparkSession, path: str) -> dict[str, Any] | None:
    fs = FileSystem(spark, path)
    return (
        fs.read_json(f"{path}/{_METADATA_FILE}")
        if fs.exists(f"{path}/{_METADATA_FILE}")
        else None
    )


def read_export_note(spark: SparkSession, path: str) -> Mapping[str, Any] | None:
    """Return the note stored with the export at ``path``, or ``None`` if there is no export."""
    metadata = _read_metadata(spark, path)
    return metadata["note"] if metadata else None


def read_export_headers(spark: SparkSession, path: str) -> list[str]:
    """Return the headers of the CSV export at ``path``, in column order."""
    return _read_metadata(spark, path)["headers"]


def _publish(
    df: DataFrame, path: str, write: Callable[[str], None], **metadata: Any
) -> None:
    fs = FileSystem(df.sparkSession, path)
    if fs.exists(path) and _read_metadata(df.sparkSession, path) is None:
        raise WriteConflict(f"{path} exists and is not an earlier export")
    parent, name = split(path.rstrip("/"))
    versioned_name = f"{name}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex[:8]}"
    staging_path = f"{parent or '.'}/_drafts/{versioned_name}"
    write(staging_path)
    fs.write_json(
        f"{staging_path}/{_METADATA_FILE}",
        {"note": {}, "schema": df.schema.jsonValue(), **metadata},
    )
    if fs.exists(path):
        fs.move(path, f"{parent or '.'}/_earlier/{versioned_name}")
    fs.move(staging_path, path)


def add_date_suffix(path: str, run_date: date) -> str:
    """Append the run date to a path: ``merge`` becomes ``merge_20180305``."""
    return f"{path}_{run_date:%Y%m%d}"


def _to_csv_column(field: StructField) -> Column | str:
    name = quoted(field.name)
    if isinstance(field.dataType, DoubleType):
        return plain_decimal(col(name))
    return (
        replace_line_breaks(col(name))
        if isinstance(field.dataType, StringType)
        else name
    )


@contextmanager
def _with_case_sensitive_names(df: DataFrame, names: list[str]) -> Iterator[DataFrame]:
    """Yield ``df`` with its columns renamed to ``names``.

    Names that differ only by case use a separate case-sensitive session, so that the setting does
    not affect other steps.
    """
    if len({name.lower() for name in names}) == len(names):
        yield df.toDF(*names)
        return
    spark = df.sparkSession
    view = f"export_{uuid4().hex}"
    isolated_spark = spark.newSession()
    for name, value in (
        spark.conf.getAll | {"spark.sql.caseSensitive": "true"}
    ).items():
        if isolated_spark.conf.isModifiable(name):
            isolated_spark.conf.set(name, value)
    df.toDF(*(f"cell_{n}" for n in range(len(names)))).createGlobalTempView(view)
    try:
        yield isolated_spark.table(
            f"{isolated_spark.conf.get('spark.sql.globalTempDatabase')}.{view}"
        ).toDF(*names)
    finally:
        spark.catalog.dropGlobalTempView(view)


def write_csv(
    df: DataFrame,
    path: str,
    encoding: str = GBK,
    run_date: date | None = None,
    *,
    headers: Mapping[str, str] | None = None,
    note: Mapping[str, Any] | None = None,
) -> str:
    """Export CSV files that `scan_csv` can read, and return the output folder.

    Every part file has a header row, with column names mapped through ``headers``. ``run_date``, if
    given, is appended to the folder name. Line breaks and unmappable characters become ``?``.
    """
    spark = df.sparkSession
    allow_all_charsets(spark)
    names = [(headers or {}).get(name, name) for name in df.columns]
    output_path = add_date_suffix(path, run_date) if run_date else path
    with _with_case_sensitive_names(
        df.select(*map(_to_csv_column, df.schema)), names
    ) as csv_df:
        writer = csv_df.write.options(
            header=True,
            encoding=encoding,
            escape='"',
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
            # With a single column, an unquoted null would be an empty line, which readers skip.
            quoteAll=len(names) == 1,
        )
        _publish(df, output_path, writer.csv, note=note or {}, headers=names)
    return output_path


def read_csv_export(spark: SparkSession, path: str, encoding: str = GBK) -> DataFrame:
    """Read a `write_csv` export with its original schema. Malformed records raise an error."""
    metadata = _read_metadata(spark, path)
    if metadata is None:
        raise MissingInput(f"there is no export at {path}")
    allow_all_charsets(spark)
    schema = StructType.fromJson(metadata["schema"])
    reader = spark.read.options(
        header=True, encoding=encoding, escape='"', mode="FAILFAST"
    )
    return reader.csv(literal_path(path), schema)


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Export a Parquet table and return a DataFrame that reads the written files."""
    spark = df.sparkSession
    writer = df.write
    if partition_by:
        writer = df.hint("rebalance", partition_by).write.partitionBy(partition_by)
    _publish(df, path, writer.parquet)
    return select_columns(
        spark.read.schema(df.schema).parquet(literal_path(path)), df.columns
    )
