"""Helpers for GBK, the encoding of every CSV file that the team exchanges."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, decode, encode, lit, replace

from slotledger.functions.cells import replace_line_breaks
from slotledger.session import setting

GBK = "GBK"


def allow_all_charsets(spark: SparkSession) -> None:
    """Enable all Java charsets for the session; Spark rejects GBK by default."""
    spark.conf.set("spark.sql.legacy.javaCharsets", "true")


def _with_transcoded_column(df: DataFrame, col_name: str, expr: Column) -> DataFrame:
    allow_all_charsets(df.sparkSession)
    # Replace invalid characters instead of failing. Expressions capture this setting when resolved.
    with setting(df.sparkSession, "spark.sql.legacy.codingErrorAction", "true"):
        return df.withColumn(col_name, expr)


def encode_lines(df: DataFrame, col_name: str, encoding: str = GBK) -> DataFrame:
    """Encode a string column as bytes. Line breaks and unmappable characters become ``?``."""
    return _with_transcoded_column(
        df, col_name, encode(replace_line_breaks(col(col_name)), encoding)
    )


def decode_lines(df: DataFrame, col_name: str, encoding: str = GBK) -> DataFrame:
    """Decode a column of raw bytes to strings. Invalid byte sequences become ``?``."""
    decoded = decode(col(col_name).cast("binary"), encoding)
    return _with_transcoded_column(
        df, col_name, replace(decoded, lit("\N{REPLACEMENT CHARACTER}"), lit("?"))
    )
