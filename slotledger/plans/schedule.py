"""Media schedule transformations: bookings, expected delivery keys and enrichment."""

from collections.abc import Collection, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, explode, lit, struct, when

from slotledger.functions import all_present, device_type, on_days, parse_estimate
from slotledger.operators import (
    dedup_first,
    enrich_with_fallback,
    filter_date_range,
    per_placement,
    select_columns,
    union_by_name,
    zero_where,
)
from slotledger.rules import FILL_START_DATE, RESIDUAL
from slotledger.schema import (
    ATTRIBUTE_COLUMNS,
    COST_COLUMNS,
    ESTIMATE_COLUMNS,
    KEY,
    PLACEMENT_KEY,
    TERM_COLUMNS,
)

# Archived rows sort before current rows, each in file order. Dates do not affect the order.
SCHEDULE_ORDER = ("is_current", "seq")

# Unbooked days have zero cost and count as residual traffic.
UNBOOKED_DEFAULTS = dict.fromkeys(COST_COLUMNS, 0) | {"resource_attr": RESIDUAL}


def with_numeric_estimates(df: DataFrame) -> DataFrame:
    """Parse string estimates as numbers: placeholders become 0 and invalid text becomes null."""
    string_columns = [
        name
        for name, dtype in df.dtypes
        if name in ESTIMATE_COLUMNS and dtype == "string"
    ]
    return df.withColumns({name: parse_estimate(col(name)) for name in string_columns})


def union_schedules(
    schedule_history: DataFrame, schedule_current: DataFrame
) -> DataFrame:
    """Union both schedules by column name, adding an ``is_current`` flag."""
    return union_by_name(
        schedule_history.withColumn("is_current", lit(False)),
        schedule_current.withColumn("is_current", lit(True)),
    )


def full_schedule(
    schedule_history: DataFrame,
    schedule_current: DataFrame,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Union both schedules and parse their estimates as numbers.

    The result has the key, `SCHEDULE_ORDER`, booking terms and ``extra_columns``.
    """
    combined = union_schedules(schedule_history, schedule_current)
    return with_numeric_estimates(
        select_columns(combined, [*KEY, *SCHEDULE_ORDER, *TERM_COLUMNS, *extra_columns])
    )


def schedule_origin() -> Column:
    """Return an ``origin`` column with the source table name of each `full_schedule` row."""
    when_current = when(col("is_current"), "schedule_current")
    return when_current.otherwise("schedule_history").alias("origin")


def bookings(schedule: DataFrame, *columns: str) -> DataFrame:
    """Return the key and ``columns`` of the first row per complete key in one or both schedules."""
    sort_columns = [name for name in SCHEDULE_ORDER if name in schedule.columns]
    valid_bookings = schedule.filter(all_present(KEY)).select(
        *KEY, *sort_columns, *columns
    )
    return dedup_first(valid_bookings, KEY, sort_columns).drop(*sort_columns)


def effective_schedule(schedule: DataFrame) -> DataFrame:
    """Return the row used for enrichment for each complete key.

    ``is_fallback`` marks the row that is also used for the placement's unbooked days. No row is
    marked if the placement's first row has a null date.
    """
    sort_key = struct(*SCHEDULE_ORDER)
    return (
        dedup_first(schedule.filter(all_present(PLACEMENT_KEY)), KEY, SCHEDULE_ORDER)
        .withColumn("is_fallback", sort_key == F.min(sort_key).over(per_placement()))
        .withColumn("device_type", device_type(col("media_type")))
        .filter(col("dt").isNotNull())
        .select(*KEY, schedule_origin(), *ATTRIBUTE_COLUMNS, "is_fallback")
    )


def expected_keys(
    schedule: DataFrame, run_date: date, fill_from: date = FILL_START_DATE
) -> DataFrame:
    """Return the keys expected in history from ``fill_from`` up to but excluding ``run_date``.

    Includes each booked day (``scheduled`` is true) and the following day, when an ad still gets
    residual traffic. Keys are not deduplicated because every caller groups them anyway.
    """
    in_range = filter_date_range(
        schedule, start=fill_from - timedelta(days=1), before=run_date
    )
    exploded = in_range.filter(all_present(KEY)).select(
        *KEY, explode(lit([0, 1])).alias("delay")
    )
    keys = exploded.select(
        date_add("dt", "delay").alias("dt"),
        *PLACEMENT_KEY,
        (col("delay") == 0).alias("scheduled")
    )
    return filter_date_range(keys, start=fill_from, before=run_date)


def attach_schedule(
    deliveries: DataFrame,
    schedule: DataFrame,
    salt: bool = True,
    days: Collection[date] | None = None,
) -> DataFrame:
    """Enrich delivery rows with channel, device, inventory type, costs and estimates.

    Values come from the same-day booking, falling back to the placement's first booking treated as
    zero-cost residual traffic. Estimates are 0 for residual traffic. ``matched`` is null for
    placements missing from ``schedule``, which must be a `full_schedule`.

    ``salt`` is unnecessary when deliveries have one row per key and push, since the number of days
    bounds the rows per placement. If all deliveries fall on known dates, pass them as ``days`` to
    restrict the same-day lookup.
    """
    by_day = days is not None
    day_filter = on_days(days) if by_day else None
    enriched = enrich_with_fallback(
        deliveries,
        schedule,
        KEY,
        PLACEMENT_KEY,
        SCHEDULE_ORDER,
        UNBOOKED_DEFAULTS,
        salt,
        day_filter,
        by_day,
    )
    enriched = zero_where(enriched, col("resource_attr") == RESIDUAL, ESTIMATE_COLUMNS)
    return enriched.withColumn("device_type", device_type(col("media_type")))
