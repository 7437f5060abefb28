"""Delivery reports by placement: flights, billing discrepancies and anomalies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    inline,
    lead,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from slotledger.functions import all_present, is_booked, ratio, total, totals
from slotledger.operators import by_key, per_placement, sum_by_key, with_streak
from slotledger.plans.schedule import bookings
from slotledger.schema import KEY, PLACEMENT_KEY


def _max_impressions_per_key(history: DataFrame) -> DataFrame:
    """Return the maximum impressions per non-null key, since duplicates measure the same day."""
    valid_rows = history.filter(all_present([*KEY, "impressions"]))
    return by_key(valid_rows, KEY).agg(F.max("impressions").alias("impressions"))


def flight_delivery(schedule: DataFrame, history: DataFrame) -> DataFrame:
    """Aggregate cost and delivery per flight, a placement's unbroken run of booked days.

    ``next_day_impressions`` is the residual traffic on the day after the flight.
    """
    daily_delivery = by_key(history.filter(all_present(KEY)), KEY).agg(
        *totals("impressions"), bool_or(col("impressions") > 0).alias("delivered")
    )
    booked_costs = bookings(schedule, "actual_cost").withColumn("booked", lit(True))
    placement_window = per_placement().orderBy("dt")
    is_next_day = datediff(lead("dt").over(placement_window), "dt") == 1
    booked_days = (
        booked_costs.join(daily_delivery, list(KEY), "full")
        .withColumn(
            "next_day", when(is_next_day, lead("impressions").over(placement_window))
        )
        .filter("booked")
    )
    by_flight = with_streak(booked_days).groupBy(*PLACEMENT_KEY, "streak")
    return by_flight.agg(
        F.min("dt").alias("first_dt"),
        F.max("dt").alias("last_dt"),
        count("*").alias("booked_days"),
        *totals("actual_cost", "impressions"),
        count_if("delivered").alias("delivered_days"),
        zeroifnull(max_by("next_day", "dt")).alias("next_day_impressions"),
    ).drop("streak")


def measurement_discrepancies(
    history: DataFrame, third_party: DataFrame, tolerance_percent: int = 10
) -> DataFrame:
    """Return placements whose agency or publisher impression discrepancy exceeds the tolerance.

    Counts are compared with first-party tracking, only on days that both sources measured.
    """
    sources = ("agency", "media")
    reported_totals = sum_by_key(
        third_party, KEY, [f"{source}_impressions" for source in sources]
    )
    matched_days = (
        _max_impressions_per_key(history)
        .filter(col("impressions") > 0)
        .join(reported_totals, list(KEY))
    )

    def build_comparison(source: str) -> Column:
        reported_impressions = col(f"{source}_impressions")
        return struct(
            lit(source).alias("side"),
            count_if(reported_impressions != 0).alias("compared_days"),
            total(when(reported_impressions != 0, col("impressions"))).alias(
                "own_impressions"
            ),
            total(reported_impressions).alias("reported_impressions"),
        )

    first_party_total = col("own_impressions").cast("decimal(20,0)")
    difference = col("reported_impressions") - first_party_total
    return (
        by_key(matched_days, PLACEMENT_KEY)
        .agg(array(*map(build_comparison, sources)).alias("sides"))
        .select(*PLACEMENT_KEY, inline("sides"))
        .filter(100 * F.abs(difference) > tolerance_percent * first_party_total)
        .withColumn("discrepancy", ratio(difference, first_party_total))
    )


def delivery_anomalies(
    history: DataFrame, min_days: int = 7, mad_multiplier: float = 5
) -> DataFrame:
    """Return the booked days on which a placement's impressions are outliers.

    ``usual`` is the placement's exact median and ``spread`` its median absolute deviation (MAD),
    both robust to outliers. A day is flagged if its absolute deviation exceeds both
    ``mad_multiplier`` times the MAD and half the median.
    """
    placement_window = per_placement()
    median = col("usual")
    abs_deviation = F.abs(col("impressions") - median)
    direction = when(col("impressions") > median, "spike").otherwise("drop")
    return (
        _max_impressions_per_key(history.filter(is_booked(col("resource_attr"))))
        .withColumn("days", count("*").over(placement_window))
        .filter(col("days") >= min_days)
        .withColumn("usual", F.median("impressions").over(placement_window))
        .withColumn("spread", F.median(abs_deviation).over(placement_window))
        .filter(
            (abs_deviation > mad_multiplier * col("spread"))
            & (abs_deviation > median / 2)
        )
        .select(*KEY, "impressions", "usual", "spread", direction.alias("direction"))
    )
