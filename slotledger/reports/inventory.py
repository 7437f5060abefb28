"""Delivery and pricing reports by month, channel and slot."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bool_or,
    col,
    count,
    count_distinct,
    date_add,
    desc,
    explode,
    grouping_id,
    lit,
    percentile_approx,
    row_number,
    sequence,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from slotledger.functions import (
    all_present,
    collapse_media_type,
    month_start,
    ratio,
    totals,
)
from slotledger.operators import union_by_name
from slotledger.schema import (
    COST_COLUMNS,
    KEY,
    METRIC_COLUMNS,
    MONEY_TOTAL_TYPE,
    PLACEMENT_KEY,
)
from slotledger.sources.scratch import materialize
from slotledger.sources.tables import create_small_df

_SKETCH_COLUMNS = ("slots", "placements")
# Sketches keep 2^14 hashes: exact up to that cardinality, with a 0.8% standard error above it.
_SKETCH_SIZE = 14
# Relative rank error is at most 1 / accuracy. Also determines the size of each task's summary.
_QUANTILE_ACCURACY = 2_000


def delivery_rollup(history: DataFrame) -> DataFrame:
    """Roll up by month, device and channel (``depth`` 3), with subtotals and a grand total (0).

    Rows are pre-aggregated by project, so only the aggregates are expanded to the four levels.
    """
    dimensions = ("month_start", "device_type", "media_type")
    project_totals = history.groupBy(month_start(), *dimensions[1:], "project_id").agg(
        count("*").alias("row_count"), *totals(*METRIC_COLUMNS, *COST_COLUMNS)
    )
    depth = (len(dimensions) - bit_count(grouping_id())).alias("depth")
    rolled_up = project_totals.rollup(*dimensions).agg(
        depth,
        count_distinct("project_id").alias("project_count"),
        *totals("row_count", *METRIC_COLUMNS, *COST_COLUMNS),
    )
    # A rollup of empty input has no grand total, so add a placeholder row to guarantee one.
    grand_total = create_small_df(history.sparkSession, [(0,)], "depth int")
    return (
        union_by_name(rolled_up, grand_total)
        .groupBy("depth", *dimensions)
        .agg(*totals("row_count", "project_count", *METRIC_COLUMNS, *COST_COLUMNS))
        .withColumns({name: col(name).cast(MONEY_TOTAL_TYPE) for name in COST_COLUMNS})
    )


def top_slots_by_channel(history: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top slots by clicks per month and channel, with click share and cost per click.

    The filter on ``place`` lets each task keep only its local top N before the window shuffle.
    """
    group_keys = ("month_start", "media_type")
    slot_totals = materialize(
        history.filter(all_present(["dt", "slot_id", "media_type"]))
        .withColumn("media_type", collapse_media_type(col("media_type")))
        .groupBy(month_start(), "media_type", "slot_id")
        .agg(*totals("clicks", "actual_cost"))
        .filter(col("clicks") > 0)
    )
    rank_window = Window.partitionBy(*group_keys).orderBy(desc("clicks"), "slot_id")
    top_slots = slot_totals.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= top_n
    )
    channel_totals = slot_totals.groupBy(*group_keys).agg(
        F.sum("clicks").alias("channel_clicks")
    )
    return top_slots.join(channel_totals, list(group_keys)).select(
        *group_keys,
        "place",
        "slot_id",
        "clicks",
        "actual_cost",
        ratio(col("actual_cost"), col("clicks")).alias("cpc"),
        ratio(col("clicks"), col("channel_clicks")).alias("click_share"),
    )


def _merge_trailing_sketches(sketches: DataFrame, *extra_keys: str) -> DataFrame:
    """Shift ``dt`` forward by ``age`` days and union sketches by date, device and extra keys."""
    return sketches.groupBy(
        date_add("dt", "age").alias("dt"), "device_type", *extra_keys
    ).agg(
        bool_or(col("delivered") & (col("age") == 0)).alias("delivered"),
        *totals("row_count"),
        *(theta_union_agg(name, _SKETCH_SIZE).alias(name) for name in _SKETCH_COLUMNS),
    )


def inventory_reach(
    history: DataFrame, window_weeks: Sequence[int] = (1, 4)
) -> DataFrame:
    """Estimate distinct delivering slots and placements in trailing windows, per day and device.

    History is scanned once to build Theta sketches per day and device. These are merged into weeks,
    then into windows. Unlike HyperLogLog unions, the estimate is independent of merge order.
    """
    daily_sketches = (
        history.filter(all_present([*KEY, "device_type"]) & (col("impressions") > 0))
        .groupBy("dt", "device_type")
        .agg(
            lit(True).alias("delivered"),
            count("*").alias("row_count"),
            theta_sketch_agg("slot_id", _SKETCH_SIZE).alias("slots"),
            theta_sketch_agg(xxhash64(*PLACEMENT_KEY), _SKETCH_SIZE).alias(
                "placements"
            ),
        )
    )
    weekly_sketches = _merge_trailing_sketches(
        daily_sketches.withColumn("age", explode(lit(list(range(7)))))
    )
    windows = weekly_sketches.withColumn(
        "window_days", explode(lit([7 * n for n in window_weeks]))
    )
    day_offsets = explode(sequence(lit(0), col("window_days") - 7, lit(7)))
    return (
        _merge_trailing_sketches(windows.withColumn("age", day_offsets), "window_days")
        .filter("delivered")
        .drop("delivered")
        .withColumns({name: theta_sketch_estimate(name) for name in _SKETCH_COLUMNS})
    )


def cpm_quantiles(
    history: DataFrame, percentiles: Sequence[int] = (10, 50, 90, 99)
) -> DataFrame:
    """Estimate quantiles of CPM (cost per thousand impressions), per month and channel."""
    cost = col("actual_cost")
    impressions = col("impressions")
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = percentile_approx(
        ratio(1000 * cost, impressions), probabilities, _QUANTILE_ACCURACY
    )
    return (
        history.filter(col("dt").isNotNull() & (cost > 0) & (impressions > 0))
        .groupBy(month_start(), "media_type")
        .agg(
            count("*").alias("row_count"),
            *(
                quantiles[index].alias(f"p{percentile}")
                for index, percentile in enumerate(percentiles)
            ),
        )
    )
