"""Data quality checks for the media schedule. ``schedule`` is always a `full_schedule` result."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    last,
    lit,
    min_by,
    sort_array,
    struct,
    when,
)

from slotledger.functions import all_present, totals
from slotledger.operators import (
    by_key,
    dedup_first,
    distinct_keys,
    lookup,
    per_placement,
    union_by_name,
)
from slotledger.operators.components import connected_components
from slotledger.operators.skew import find_hot_keys
from slotledger.plans.schedule import SCHEDULE_ORDER, bookings
from slotledger.schema import COST_COLUMNS, KEY, LABEL_COLUMNS, PLACEMENT_KEY
from slotledger.sources.scratch import materialize

_SLOT_DAY = ("dt", "slot_id")


def schedule_conflicts(schedule: DataFrame) -> DataFrame:
    """Return keys whose bookings conflict on labels or costs, so file order sets precedence."""
    variants = by_key(
        schedule.filter(all_present(KEY)), [*LABEL_COLUMNS, *COST_COLUMNS, *KEY]
    ).agg(
        count_if(~col("is_current")).alias("archived_rows"),
        count_if("is_current").alias("current_rows"),
        coalesce(F.min(when(~col("is_current"), col("seq"))), F.min("seq")).alias(
            "seq"
        ),
    )
    archived_seq = when(col("archived_rows") > 0, col("seq"))
    first_archived_cost = when(
        count(archived_seq) > 0, min_by("actual_cost", archived_seq)
    )
    agg_exprs = {
        "variants": count("*"),
        "archived_rows": F.sum("archived_rows"),
        "current_rows": F.sum("current_rows"),
        "min_actual_cost": F.min("actual_cost"),
        "max_actual_cost": F.max("actual_cost"),
        "first_actual_cost": first_archived_cost.otherwise(
            min_by("actual_cost", "seq")
        ),
    }
    key_stats = by_key(variants, KEY).agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    return key_stats.filter(col("variants") > 1).select(*KEY, *agg_exprs)


def stale_fallbacks(history: DataFrame, schedule: DataFrame) -> DataFrame:
    """Return unbooked delivery days whose fallback channel differs from the latest prior booking's.

    Bookings and deliveries are unioned so that a date-ordered window per placement can find the
    latest prior booking, avoiding a range join.
    """
    booked = schedule.filter(all_present(PLACEMENT_KEY)).select(
        *KEY, *SCHEDULE_ORDER, "media_type"
    )
    combined = union_by_name(
        booked, history.filter(all_present(KEY)).select(*KEY), rank="unbooked"
    )
    order_cols = ("unbooked", *SCHEDULE_ORDER)
    booking = when(col("unbooked") == 0, struct("dt", "media_type"))
    date_window = per_placement().orderBy("dt")
    unbounded_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    placement_days = dedup_first(combined, KEY, order_cols).withColumns(
        {
            "fallback": min_by(booking, struct(*order_cols)).over(unbounded_window),
            "recent": last(booking, ignorenulls=True).over(date_window),
        }
    )
    is_stale = ~col("recent.media_type").eqNullSafe(col("fallback.media_type"))
    return placement_days.filter(
        (col("unbooked") == 1) & col("recent.dt").isNotNull() & is_stale
    ).select(
        *KEY,
        *(
            col(f"{struct_col}.{field}").alias(f"{struct_col}_{field}")
            for struct_col in ("fallback", "recent")
            for field in ("dt", "media_type")
        ),
    )


def shared_slot_days(schedule_current: DataFrame) -> DataFrame:
    """Return slots booked for multiple projects on the same day, where cost may be double-counted.

    Bookings are deduplicated first, so collecting ``project_ids`` does not buffer duplicates.
    """
    slot_days = bookings(schedule_current, "actual_cost").groupBy("slot_id", "dt")
    return slot_days.agg(
        count("*").alias("project_count"),
        sort_array(collect_list("project_id")).alias("project_ids"),
        count_if(col("actual_cost") > 0).alias("paying_projects"),
        *totals("actual_cost"),
    ).filter(col("project_count") > 1)


def booking_conflict_groups(schedule_current: DataFrame) -> DataFrame:
    """Group projects that share slot-days, directly or transitively, for joint re-planning.

    Each project on a slot-day gets an edge only to that slot-day's minimum project id. This yields
    the same connected components as linking all pairs, with one edge per booking.
    """
    conflicting_slot_days = (
        by_key(schedule_current.filter(all_present(KEY)), _SLOT_DAY)
        .agg(F.min("project_id").alias("lowest"), F.max("project_id").alias("highest"))
        .filter(col("lowest") < col("highest"))
    )
    hot_keys = find_hot_keys(schedule_current, _SLOT_DAY)
    edges = materialize(
        lookup(
            distinct_keys(schedule_current, KEY),
            conflicting_slot_days,
            _SLOT_DAY,
            "inner",
            hot=hot_keys,
        )
        .groupBy("project_id", "lowest")
        .agg(count("*").alias("shared_slot_days"))
    )
    components = connected_components(edges.select("project_id", "lowest"))
    component_stats = components.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    project_groups = lookup(components, component_stats, ["component"], salt=True)
    return (
        union_by_name(
            schedule_current.filter(all_present(KEY)).select("project_id"), edges
        )
        .groupBy("project_id")
        .agg(*totals("shared_slot_days"))
        .join(
            project_groups.withColumnRenamed("node", "project_id"), "project_id", "left"
        )
        .select(
            "project_id",
            coalesce("group_id", "project_id").alias("group_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
            "shared_slot_days",
        )
    )
