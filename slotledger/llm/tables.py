"""Helpers for joining operator results back to documents without shuffling document text."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    from_json,
    inline,
    lit,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from slotledger.sources.scratch import Keep, materialize

# Maximum rows that `materialize_lookup_table` broadcasts: tens of megabytes of keys and numbers.
BROADCAST_ROWS = 500_000


def document_key() -> Column:
    """Build a non-null join key from ``doc_id`` and a hash of ``text``."""
    return concat_ws(":", "doc_id", xxhash64("text"))


def materialize_lookup_table(
    lookup_df: DataFrame, materialize_fn: Keep = materialize
) -> DataFrame:
    """Materialize a narrow table, adding a broadcast hint if it has at most `BROADCAST_ROWS` rows.

    Larger tables fall back to a shuffle join.
    """
    materialized_df = materialize_fn(lookup_df)
    return (
        broadcast(materialized_df)
        if materialized_df.count() <= BROADCAST_ROWS
        else materialized_df
    )


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], fields: str
) -> DataFrame:
    """Create a small broadcast DataFrame without starting Python workers on executors."""
    schema = StructType.fromDDL(fields)
    rows_json = json.dumps([dict(zip(schema.names, row)) for row in rows])
    parsed = from_json(lit(rows_json), ArrayType(schema))
    return broadcast(spark.range(1, numPartitions=1).select(inline(parsed)))


def pack_columns(docs: DataFrame, **derived_columns: Column) -> DataFrame:
    """Nest all columns in a ``row`` struct to avoid name collisions with ``derived_columns``."""
    aliased_columns = (column.alias(name) for name, column in derived_columns.items())
    return docs.select(struct("*").alias("row"), *aliased_columns)


def unpack_columns(rows: DataFrame, *extra_columns: str) -> DataFrame:
    """Reverse `pack_columns`, keeping ``extra_columns``, which replace same-named struct fields."""
    field_names = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in extra_columns
    ]
    return rows.select(
        *(col("row")[name].alias(name) for name in field_names), *extra_columns
    )
