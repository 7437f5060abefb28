"""Operators that transform a table's schema or values without a shuffle."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, raise_error, when
from pyspark.sql.types import DataType, NumericType, StringType, StructType

from slotledger.functions import is_blank, parse_number, quoted


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` in order by exact name. Raise `KeyError` if any are missing."""
    if missing := set(columns) - set(df.columns):
        raise KeyError(
            f"no such columns: {sorted(missing)}; the table has {df.columns}"
        )
    return df.select(*map(quoted, columns))


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast and reorder to ``schema``, adding missing columns as null and dropping extra ones."""
    types = {field.name: field.dataType for field in df.schema}
    casts = {
        f.name: (col(quoted(f.name)) if f.name in types else lit(None)).cast(f.dataType)
        for f in schema
        if types.get(f.name) != f.dataType
    }
    return select_columns(df.withColumns(casts), schema.names)


def rename_by_mapping(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename the mapped columns simultaneously, so names can swap. Unknown entries are ignored."""
    return df.toDF(*(mapping.get(name, name) for name in df.columns))


def with_constants(df: DataFrame, values: Mapping[str, Any]) -> DataFrame:
    """Set columns to constants. Existing columns keep their type; new integers are ``bigint``."""
    types = {name: "bigint" for name, value in values.items() if type(value) is int}
    types |= dict(df.dtypes)
    return df.withColumns(
        {
            name: lit(value).cast(types[name]) if name in types else lit(value)
            for name, value in values.items()
        }
    )


def zero_where(df: DataFrame, condition: Column, columns: Iterable[str]) -> DataFrame:
    """Set ``columns`` to 0 where ``condition`` is true. A null condition changes nothing."""
    zero = when(condition, 0)
    return df.withColumns({name: zero.otherwise(col(quoted(name))) for name in columns})


def fill_missing(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Fill nulls with 0 in the numeric ``columns``. Non-numeric columns are left unchanged."""
    fields = (df.schema[name] for name in columns)
    return df.withColumns(
        {
            field.name: coalesce(quoted(field.name), lit(0).cast(field.dataType))
            for field in fields
            if isinstance(field.dataType, NumericType)
        }
    )


def cast_numeric(
    df: DataFrame, types: Mapping[str, DataType], strict: bool = True
) -> DataFrame:
    """Cast columns to numeric types. Blank strings become null, and ``1001.0`` is a valid integer.

    Unparseable strings fail the job with the column and value, or become null if not ``strict``.
    """

    def cast_column(name: str, data_type: DataType) -> Column:
        column = col(quoted(name))
        if not isinstance(df.schema[name].dataType, StringType):
            return column.cast(data_type) if strict else column.try_cast(data_type)
        parsed = parse_number(column, data_type)
        if not strict:
            return parsed
        parse_error = raise_error(
            concat(lit(f"{name} is not a readable number: "), column)
        )
        return coalesce(parsed, when(~is_blank(column), parse_error))

    return df.withColumns(
        {name: cast_column(name, data_type) for name, data_type in types.items()}
    )


def union_by_name(*dfs: DataFrame, rank: str | None = None) -> DataFrame:
    """Union tables by column name, filling missing columns with nulls.

    Unions are unordered, so ``rank`` optionally names a column for each table's zero-based index.
    """
    if rank:
        dfs = tuple(df.withColumn(rank, lit(index)) for index, df in enumerate(dfs))
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
