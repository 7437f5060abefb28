"""Set operations on keys and dates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col

from slotledger.operators.grouping import by_key
from slotledger.operators.shaping import union_by_name


def key_membership(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each distinct key with ``in_left`` and ``in_right`` flags. Nulls compare equal.

    One hash aggregate over both tables replaces two ``distinct`` calls and a sort-merge join.
    """
    unioned = union_by_name(left.select(*keys), right.select(*keys), rank="_side")
    return by_key(unioned, keys).agg(
        bool_or(col("_side") == 0).alias("in_left"),
        bool_or(col("_side") == 1).alias("in_right"),
    )


def missing_keys(
    expected: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the distinct keys of ``expected`` that are missing from ``existing``."""
    return (
        key_membership(expected, existing, keys).filter(~col("in_right")).select(*keys)
    )


def overlap_dates(history: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the non-null dates present in both tables."""
    in_both = col("in_left") & col("in_right") & col("dt").isNotNull()
    return key_membership(history, feed, ["dt"]).filter(in_both).select("dt")
