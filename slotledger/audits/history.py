"""Data quality checks for the history table, which the daily run does not validate."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    sequence,
    struct,
    when,
)

from slotledger.functions import all_present, totals
from slotledger.operators import (
    by_key,
    distinct_keys,
    fill_missing,
    filter_date_range,
    sum_by_key,
    union_by_name,
    with_streak,
)
from slotledger.plans.schedule import bookings, expected_keys
from slotledger.rules import FILL_START_DATE
from slotledger.schema import KEY, PLACEMENT_KEY


def day_audit(history: DataFrame) -> DataFrame:
    """Return data quality counts per calendar day, including missing days and a row for null dates.

    ``surplus_rows`` counts duplicates of a key, and ``impossible_rows`` counts rows with a negative
    metric or more clicks than impressions.
    """
    impressions = col("impressions")
    clicks = col("clicks")
    key_stats = by_key(history, KEY).agg(
        count("*").alias("row_count"),
        count_if(~all_present(PLACEMENT_KEY)).alias("null_id_rows"),
        count_if(col("media_type").isNull()).alias("unlabelled_rows"),
        count_if((impressions < 0) | (clicks < 0) | (clicks > impressions)).alias(
            "impossible_rows"
        ),
    )
    key_stats = key_stats.withColumn(
        "placements", all_present(PLACEMENT_KEY).cast("bigint")
    ).withColumn(
        "surplus_rows", col("row_count") - col("null_id_rows") - col("placements")
    )
    calendar = history.agg(sequence(F.min("dt"), F.max("dt")).alias("days"))
    return (
        union_by_name(key_stats, calendar.select(explode("days").alias("dt")))
        .groupBy("dt")
        .agg(
            *totals("row_count", "null_id_rows", "placements"),
            *totals("surplus_rows", "unlabelled_rows", "impossible_rows"),
        )
    )


def missing_date_ranges(
    schedule_current: DataFrame,
    history: DataFrame,
    run_date: date,
    fill_from: date = FILL_START_DATE,
) -> DataFrame:
    """Return the maximal date ranges in which a placement was expected but has no history row.

    ``scheduled_days`` counts the booked days in each range. The remaining days are expected only
    because they follow a booked day.
    """
    history_in_range = filter_date_range(history, start=fill_from, before=run_date)
    all_keys = union_by_name(
        expected_keys(schedule_current, run_date, fill_from),
        history_in_range.select(*KEY, lit(True).alias("stored")),
    )
    missing_keys = (
        by_key(all_keys, KEY)
        .agg(bool_or("scheduled").alias("scheduled"), bool_or("stored").alias("stored"))
        .filter(col("stored").isNull())
    )
    gap_groups = with_streak(missing_keys).groupBy(*PLACEMENT_KEY, "streak")
    return gap_groups.agg(
        F.min("dt").alias("first_dt"),
        F.max("dt").alias("last_dt"),
        count("*").alias("missing_days"),
        count_if("scheduled").alias("scheduled_days"),
    ).drop("streak")


def orphan_corrections(history: DataFrame, **corrections: DataFrame) -> DataFrame:
    """Return the keys whose corrections are not applied because no history row matches.

    Each keyword argument is a corrections table, and its name is reported as ``origin``. ``reason``
    is ``incomplete_key``, ``not_yet_loaded``, ``unknown_placement`` or ``missing_day``.
    """
    key_dfs = [df.select(*KEY) for df in (history, *corrections.values())]
    all_keys = union_by_name(*key_dfs, rank="table")
    origin_counts = [
        struct(
            lit(origin).alias("origin"),
            count_if(col("table") == table_index).alias("row_count"),
        )
        for table_index, origin in enumerate(corrections, start=1)
    ]
    orphans = (
        by_key(all_keys, KEY)
        .agg(
            bool_or(col("table") == 0).alias("stored"),
            array(*origin_counts).alias("sizes"),
        )
        .filter(~col("stored") | ~all_present(KEY))
        .select(*KEY, inline("sizes"))
        .filter(col("row_count") > 0)
    )
    known_placements = distinct_keys(history, PLACEMENT_KEY).withColumn(
        "known", lit(True)
    )
    reason = (
        when(~all_present(KEY), "incomplete_key")
        .when(col("dt") > history.agg(F.max("dt")).scalar(), "not_yet_loaded")
        .when(col("known").isNull(), "unknown_placement")
        .otherwise("missing_day")
    )
    return orphans.join(known_placements, list(PLACEMENT_KEY), "left").select(
        "origin", *KEY, reason.alias("reason"), "row_count"
    )


def unmonitored_placements(
    schedule_current: DataFrame, history: DataFrame, third_party: DataFrame
) -> DataFrame:
    """Return placements booked up to the latest history date with no first-party tracked delivery.

    Each row includes the booked cost and the impressions reported by the agency and the publisher.
    """
    in_scope = all_present(KEY) & (col("dt") <= history.agg(F.max("dt")).scalar())
    booked = by_key(
        bookings(schedule_current.filter(in_scope), "actual_cost"), PLACEMENT_KEY
    ).agg(
        F.min("dt").alias("first_dt"),
        F.max("dt").alias("last_dt"),
        count("*").alias("booked_days"),
        *totals("actual_cost"),
    )
    tracked = history.filter(
        all_present(KEY) & ((col("impressions") > 0) | (col("clicks") > 0))
    )
    third_party_cols = ("agency_impressions", "media_impressions")
    unmonitored = booked.join(
        distinct_keys(tracked, PLACEMENT_KEY), list(PLACEMENT_KEY), "left_anti"
    ).join(
        sum_by_key(third_party.filter(in_scope), PLACEMENT_KEY, third_party_cols),
        list(PLACEMENT_KEY),
        "left",
    )
    return fill_missing(unmonitored, third_party_cols)
