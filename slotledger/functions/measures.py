"""Null handling, aggregations and date predicates shared by all jobs."""

from collections.abc import Collection, Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    isnan,
    lit,
    trunc,
    try_divide,
    when,
    zeroifnull,
)

# Spark's predicate pushdown uses a calendar that lacks these dates, so they must not be pushed down.
_GREGORIAN_CUTOVER_DAYS = frozenset(date(1582, 10, day) for day in range(5, 15))


def quoted(name: str) -> str:
    """Backtick-quote a column name so Spark treats it literally, even with dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


def all_present(columns: Iterable[str]) -> Column:
    """Return true where all the given columns are non-null."""
    return expr(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns))


def zero_to_null(value: Column) -> Column:
    """Replace 0 with null, since a third-party total of 0 means nothing was reported."""
    return when(value != 0, value)


def without_nan(value: Column) -> Column:
    """Replace NaN with null. Stored estimates use NaN for missing values."""
    return when(~isnan(value), value)


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for a group with no values."""
    return zeroifnull(F.sum(value))


def totals(*columns: str) -> list[Column]:
    """Return the `total` of each column, aliased to its original name."""
    return [total(name).alias(name) for name in columns]


def ratio(dividend: Column, divisor: Column) -> Column:
    """Divide as doubles, returning null where the divisor is 0."""
    return try_divide(dividend.cast("double"), divisor.cast("double"))


def month_start(day: Column | str = "dt") -> Column:
    """Return the first day of the month, aliased as ``month_start``."""
    return trunc(day, "month").alias("month_start")


def day_literal(day: date | None) -> Column:
    """Build a date literal. ``F.lit`` fails on years before 1000 and shifts some dates in 1582."""
    return lit(day and day.isoformat()).cast("date")


def on_days(days: Collection[date | None], column: str = "dt") -> Column:
    """Build a filter on ``days`` that supports predicate pushdown. ``None`` matches null dates."""
    date_col = col(column)
    sorted_days = sorted(value for value in days if value is not None)
    if _GREGORIAN_CUTOVER_DAYS.isdisjoint(sorted_days):
        literals = ", ".join(f"DATE '{value.isoformat()}'" for value in sorted_days)
        matches_day = (
            expr(f"{quoted(column)} IN ({literals})") if sorted_days else lit(False)
        )
    else:
        matches_day = date_col.cast("string").isin(
            [value.isoformat() for value in sorted_days]
        )
    return (
        date_col.isNull() | matches_day
        if None in days
        else date_col.isNotNull() & matches_day
    )
