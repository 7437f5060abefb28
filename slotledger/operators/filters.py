"""Operators that filter rows."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from slotledger.functions import day_literal, on_days
from slotledger.operators.shaping import select_columns


def filter_date_range(
    df: DataFrame,
    column: str = "dt",
    start: date | None = None,
    before: date | None = None,
) -> DataFrame:
    """Keep rows with ``start <= column < before``. Bounds are optional; null dates are dropped."""
    day = col(column)
    in_range = day.isNotNull()
    if start is not None:
        in_range &= day >= day_literal(start)
    if before is not None:
        in_range &= day < day_literal(before)
    return df.filter(in_range)


def drop_dates(
    df: DataFrame, dates: Collection[date | None], column: str = "dt"
) -> DataFrame:
    """Drop all rows on ``dates``. On a table partitioned by day, those partitions are pruned."""
    return df.filter(~on_days(dates, column))


def split_unmatched(df: DataFrame, indicator: str) -> tuple[DataFrame, DataFrame]:
    """Split a left join into (matched, unmatched). ``indicator`` is null only if unmatched."""
    is_matched = col(indicator).isNotNull()
    return df.filter(is_matched).drop(indicator), df.filter(~is_matched).drop(indicator)


def skip_leading_rows(
    df: DataFrame,
    n: int,
    order: Sequence[str] = ("seq",),
    *,
    source: DataFrame | None = None,
    keys: Sequence[str] | None = None,
) -> DataFrame:
    """Skip the first ``n`` rows by ``order``, which must be unique and non-null.

    If ``df`` was derived from another table, pass ``source`` and ``keys`` to skip the rows derived
    from that table's first ``n``. Only those ``n`` rows are sorted, whereas ``orderBy().offset()``
    would send the whole table through one task.
    """
    if n == 0:
        return df
    keys = list(keys or order)
    leading_keys = (
        (df if source is None else source).orderBy(*order).limit(n).select(*keys)
    )
    return select_columns(df.join(leading_keys, keys, "left_anti"), df.columns)
