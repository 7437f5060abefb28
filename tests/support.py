"""Helpers for building small test tables and comparing results."""

import csv
import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from textwrap import dedent

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from slotledger.sources.tables import SCHEMAS, create_small_df

_PARSERS = {
    "date": date.fromisoformat,
    "timestamp_ntz": datetime.fromisoformat,
    "long": int,
    "integer": int,
    "double": float,
    "decimal": Decimal,
    "string": str,
    "boolean": {"true": True, "false": False}.__getitem__,
}
_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR[]": "array<string>",
    "BIGINT[]": "array<bigint>",
}


def march(day: int) -> date:
    return date(2018, 3, day)


def parse_records(schema: StructType, text: str) -> list[dict]:
    """Parse CSV text with a header into typed records. Empty cells and missing columns are null."""
    return [
        {
            field.name: (
                _PARSERS[field.dataType.typeName()](row[field.name])
                if row.get(field.name)
                else None
            )
            for field in schema
        }
        for row in csv.DictReader(dedent(text).strip("\n").splitlines())
    ]


def table(
    spark: SparkSession, schema: StructType, rows: str | Iterable[dict]
) -> DataFrame:
    rows = parse_records(schema, rows) if isinstance(rows, str) else rows
    return create_small_df(
        spark, [tuple(map(row.get, schema.names)) for row in rows], schema
    )


def write_parquet(path: Path, schema: StructType, rows: Sequence[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), path)


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[dict]]) -> str:
    """Write all input tables as Parquet. Tables not provided are written empty."""
    for name, schema in SCHEMAS.items():
        write_parquet(data_dir / f"{name}.parquet", schema, tables.get(name, []))
    return str(data_dir)


def write_gbk(path: Path, *lines: str, newline: str = "\n") -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + newline for line in lines).encode("gbk"))


def read_gbk(export_dir: Path | str) -> list[dict]:
    """Read the GBK-encoded part files of an export using Python's CSV reader."""
    part_files = sorted(Path(export_dir).glob("part-*.csv"))
    assert part_files, f"nothing was exported to {export_dir}"
    return [
        row
        for path in part_files
        for row in csv.DictReader(path.read_text("gbk").splitlines())
    ]


def get_file_mtimes(directory: Path | str) -> dict[Path, int]:
    """Return the modification time of every file under a directory, for change detection."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        normalized = [v.normalize() if isinstance(v, Decimal) else v for v in row]
        floats = [
            -math.inf if math.isnan(v) else v for v in row if isinstance(v, float)
        ]
        return [
            "float" if isinstance(v, float) else repr(v) for v in normalized
        ], floats

    return sorted(map(tuple, rows), key=sort_key)


def _values_equal(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match, including duplicate counts and ignoring order."""
    actual = _sort_rows(actual.collect() if isinstance(actual, DataFrame) else actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def assert_records_equal(actual: DataFrame, expected: Iterable[dict]) -> None:
    assert_rows_equal(
        actual, ([row[name] for name in actual.columns] for row in expected)
    )


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the schema and rows match a DuckDB query over the same tables."""
    with connect_duckdb(data_dir) as connection:
        result = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        expected_dtypes = list(zip(result.columns, types, strict=True))
        assert actual.dtypes == expected_dtypes, f"{actual.dtypes} != {expected_dtypes}"
        assert_rows_equal(actual, result.fetchall())
