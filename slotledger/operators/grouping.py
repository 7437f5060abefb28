"""Operators that aggregate or deduplicate a table to one row per key.

All use partial aggregation, so even a heavily skewed key shuffles only one row per task. Tables
partitioned by a `Dealer` have no hot keys and are aggregated without a further shuffle.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import min_by, struct, unix_date

from slotledger.functions import all_present, quoted, totals
from slotledger.operators.dealing import Dealer, task_of
from slotledger.operators.shaping import select_columns, union_by_name
from slotledger.schema import PLACEMENT_KEY


def by_key(df: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Group by ``keys``, which are listed from least to most granular.

    The order is reversed because Spark's sorts resolve most comparisons on the leading column.
    Tables grouped here on the same keys are also co-partitioned, and join without a shuffle.
    """
    return df.groupBy(*reversed(keys))


def distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct combinations of ``keys`` that contain no nulls."""
    return df.filter(all_present(keys)).select(*reversed(keys)).distinct().select(*keys)


def distinct_days(df: DataFrame, column: str = "dt") -> set[date | None]:
    """Return a table's distinct dates. Runs a job that collects only one row per date."""
    return {day for (day,) in df.select(column).distinct().collect()}


def dedup_first(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column] = ("seq",),
    **extra: Column,
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order`` intact, including its nulls.

    Null keys compare equal. ``order`` must be unique within a key. ``extra`` maps column names to
    aggregates over all rows of the key. These are computed in the same pass and added to the row,
    replacing any existing column of the same name.
    """
    value_columns = [
        name for name in df.columns if name not in keys and name not in extra
    ]
    first_row = min_by(struct(*map(quoted, value_columns)), struct(*order)).alias(
        "_first"
    )
    aggregated = by_key(df, keys).agg(
        first_row, *(expr.alias(name) for name, expr in extra.items())
    )
    columns = dict.fromkeys([*df.columns, *extra])
    return select_columns(aggregated.select("*", "_first.*"), list(columns))


def priority_union(
    dfs: Sequence[DataFrame],
    keys: Sequence[str],
    order: Sequence[str] = ("seq",),
    dealer: Dealer = Dealer(),
    **extra: Column,
) -> DataFrame:
    """Union ``dfs`` and deduplicate on ``keys``, preferring earlier tables. See `dedup_first`.

    ``dealer`` must partition by a subset of ``keys``. The result keeps that partitioning.
    """
    unioned = dealer.deal(union_by_name(*dfs, rank="_priority"))
    keys = [*task_of(unioned), *keys]
    return dedup_first(unioned, keys, ("_priority", *order), **extra).drop("_priority")


def sum_by_key(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str], **extra: Column
) -> DataFrame:
    """Sum ``measures`` per non-null key, treating nulls as 0. ``extra`` adds named aggregates."""
    extra_aggs = [expr.alias(name) for name, expr in extra.items()]
    summed = by_key(df.filter(all_present(keys)), keys).agg(
        *totals(*measures), *extra_aggs
    )
    return summed.select(*keys, *measures, *extra)


def per_placement() -> WindowSpec:
    """Return a window partitioned by placement, for tables that already have one row per key.

    Each window then has at most one row per day, however many raw rows the placement had.
    """
    return Window.partitionBy(*reversed(PLACEMENT_KEY))


def with_streak(df: DataFrame) -> DataFrame:
    """Add ``streak``, an id shared by a placement's consecutive days. Expects one row per key."""
    row_number = F.row_number().over(per_placement().orderBy("dt"))
    return df.withColumn("streak", unix_date("dt") - row_number)
