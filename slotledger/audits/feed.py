"""Data quality checks for delivery feed pushes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    greatest,
    inline,
    lag,
    lead,
    lit,
    struct,
    when,
)

from slotledger.functions import all_present, on_days, total
from slotledger.operators import (
    by_key,
    dedup_first,
    distinct_days,
    distinct_keys,
    lookup,
    union_by_name,
)
from slotledger.plans.continuity import continuity_status
from slotledger.rules import GapPolicy, OverlapPolicy
from slotledger.schema import KEY, METRIC_COLUMNS, PLACEMENT_KEY
from slotledger.sources.scratch import materialize

_PUSH_ROW_KEY = ("push_dt", *KEY)


def feed_continuity(feed: DataFrame, history: DataFrame) -> DataFrame:
    """Check if each push overlaps, continues or leaves a gap after history and earlier pushes."""
    push_ranges = feed.groupBy("push_dt").agg(
        F.min("dt").alias("feed_first"), F.max("dt").alias("feed_last")
    )
    # An unpartitioned window is safe here because there is only one row per push.
    preceding_window = Window.orderBy("push_dt").rowsBetween(
        Window.unboundedPreceding, -1
    )
    last_loaded_date = greatest(
        history.agg(F.max("dt")).scalar(), F.max("feed_last").over(preceding_window)
    )
    return (
        push_ranges.select(
            "push_dt", last_loaded_date.alias("loaded_last"), "feed_first", "feed_last"
        )
        .withColumn("day_diff", datediff("feed_first", "loaded_last"))
        .withColumn("status", continuity_status(col("day_diff")))
    )


def append_options(feed: DataFrame, history: DataFrame) -> DataFrame:
    """List the available append policies and their effect on history, for each push in isolation."""
    daily_history_counts = materialize(
        history.groupBy("dt").agg(count("*").alias("stored_rows"))
    )
    complete_key = when(all_present(KEY), struct(*PLACEMENT_KEY))
    overlaps_history = col("stored_rows").isNotNull()
    push_stats = (
        feed.groupBy("push_dt", "dt")
        .agg(count_distinct(complete_key).alias("keys"))
        .join(daily_history_counts, "dt", "left")
        .groupBy("push_dt")
        .agg(
            F.min("dt").alias("feed_first"),
            total("stored_rows").alias("shared_rows"),
            total("keys").alias("keys"),
            total(when(~overlaps_history, col("keys"))).alias("unshared_keys"),
        )
    )

    status = continuity_status(
        datediff("feed_first", daily_history_counts.agg(F.max("dt")).scalar())
    )
    choices = (
        when(
            col("status") == "overlap", lit([policy.value for policy in OverlapPolicy])
        )
        .when(col("status") == "gap", lit([policy.value for policy in GapPolicy]))
        .otherwise(lit([GapPolicy.CONTINUE.value]))
    )
    choice = col("choice")
    rows_before = daily_history_counts.agg(total("stored_rows")).scalar()
    rows_deleted = when(choice == "replace", col("shared_rows")).otherwise(0)
    rows_appended = (
        when(choice == "cancel", 0)
        .when(choice == "keep", col("unshared_keys"))
        .otherwise(col("keys"))
    )
    return (
        push_stats.withColumn("status", status)
        .withColumn("choice", explode(choices))
        .select(
            "push_dt",
            "choice",
            "status",
            rows_deleted.alias("rows_deleted"),
            rows_appended.alias("rows_appended"),
            (rows_before - rows_deleted + rows_appended).alias("rows_after"),
        )
    )


def overlap_days(feed: DataFrame, history: DataFrame) -> DataFrame:
    """Compare row and key counts on the dates where each push overlaps history.

    History is read only for dates present in the feed.
    """
    overlapping_history = history.filter(on_days(distinct_days(feed) - {None}))
    history_keys = by_key(overlapping_history, KEY).agg(count("*").alias("stored_rows"))
    daily_history_counts = history_keys.groupBy("dt").agg(
        F.sum("stored_rows").alias("history_rows"),
        count_if(all_present(PLACEMENT_KEY)).alias("history_keys"),
    )
    feed_keys = by_key(feed, _PUSH_ROW_KEY).agg(count("*").alias("rows"))
    daily_feed_counts = (
        feed_keys.join(history_keys, list(KEY), "left")
        .groupBy("push_dt", "dt")
        .agg(
            F.sum("rows").alias("feed_rows"),
            count_if(all_present(PLACEMENT_KEY)).alias("feed_keys"),
            count("stored_rows").alias("shared_keys"),
        )
    )
    return daily_feed_counts.join(daily_history_counts, "dt").select(
        "push_dt",
        "dt",
        "history_rows",
        "feed_rows",
        "shared_keys",
        (col("history_keys") - col("shared_keys")).alias("history_only_keys"),
        (col("feed_keys") - col("shared_keys")).alias("feed_only_keys"),
    )


def unmatched_deliveries(feed: DataFrame, schedule: DataFrame) -> DataFrame:
    """Return the feed rows excluded from every extract, with the most specific ``reason``.

    The reason is ``incomplete_key``, ``unknown_project``, ``unknown_slot``, or
    ``unknown_placement`` if the project and slot both appear in the schedule but never together.
    """
    booked_placements = schedule.select(*PLACEMENT_KEY).distinct()
    unmatched = distinct_keys(feed, PLACEMENT_KEY).join(
        booked_placements, list(PLACEMENT_KEY), "left_anti"
    )
    for name in PLACEMENT_KEY:
        known_ids = distinct_keys(booked_placements, [name]).withColumn(
            f"known_{name}", lit(True)
        )
        unmatched = lookup(unmatched, known_ids, [name])
    reason = (
        when(col("known_project_id").isNull(), "unknown_project")
        .when(col("known_slot_id").isNull(), "unknown_slot")
        .otherwise("unknown_placement")
    )
    reasons = unmatched.select(*PLACEMENT_KEY, reason.alias("reason"))
    return union_by_name(
        feed.filter(~all_present(KEY)).withColumn("reason", lit("incomplete_key")),
        lookup(
            feed.filter(all_present(KEY)), reasons, PLACEMENT_KEY, "inner", salt=True
        ),
    )


def discarded_duplicates(feed: DataFrame) -> DataFrame:
    """Return the rows dropped by deduplication on push and key, joined to the retained first row."""
    valid_rows = feed.filter(all_present(_PUSH_ROW_KEY)).select(
        "seq", *_PUSH_ROW_KEY, *METRIC_COLUMNS
    )
    retained_rows = (
        dedup_first(valid_rows, _PUSH_ROW_KEY, copies=count("*"))
        .filter(col("copies") > 1)
        .select(
            *_PUSH_ROW_KEY,
            *(col(name).alias(f"kept_{name}") for name in ("seq", *METRIC_COLUMNS)),
        )
    )
    metrics_match = array(*METRIC_COLUMNS).eqNullSafe(
        array(*(f"kept_{name}" for name in METRIC_COLUMNS))
    )
    duplicates = lookup(valid_rows, retained_rows, _PUSH_ROW_KEY, "inner", salt=True)
    return duplicates.filter(col("seq") != col("kept_seq")).withColumn(
        "differs", ~metrics_match
    )


def feed_revisions(feed: DataFrame) -> DataFrame:
    """Compare each push's impressions for a date with the previous push containing that date."""
    valid_rows = feed.filter(all_present(KEY)).select(
        "seq", *_PUSH_ROW_KEY, "impressions"
    )
    push_window = Window.partitionBy("dt").orderBy("push_dt")
    adjacent_pushes = materialize(
        valid_rows.select("dt", "push_dt")
        .distinct()
        .withColumn("earlier", lag("push_dt").over(push_window))
        .withColumn("later", lead("push_dt").over(push_window))
    )

    def build_side(push_col: str, previous_push_col: str, sign: int) -> Column:
        return struct(
            col(push_col).alias("push_dt"),
            col(previous_push_col).alias("previous_push_dt"),
            lit(sign).alias("sign"),
        )

    # Emit each row twice: as the new side (+1) of one comparison and the old side (-1) of the next.
    comparison_sides = array(
        build_side("push_dt", "earlier", 1), build_side("later", "push_dt", -1)
    )
    signed_rows = (
        lookup(
            dedup_first(valid_rows, _PUSH_ROW_KEY),
            adjacent_pushes,
            ["dt", "push_dt"],
            "inner",
            salt=True,
        )
        .select(*KEY, "impressions", inline(comparison_sides))
        .filter(all_present(["push_dt", "previous_push_dt"]))
    )
    comparison_key = ("dt", "push_dt", "previous_push_dt")
    changes_by_key = by_key(signed_rows, [*comparison_key, *PLACEMENT_KEY]).agg(
        F.sum("sign").alias("presence"),
        total(col("sign") * col("impressions")).alias("change"),
    )
    presence = col("presence")
    change = col("change")
    return changes_by_key.groupBy(*comparison_key).agg(
        count_if(presence > 0).alias("added_keys"),
        count_if(presence < 0).alias("dropped_keys"),
        count_if((presence == 0) & (change != 0)).alias("changed_keys"),
        F.sum(change).alias("net_change"),
        F.sum(F.abs(change)).alias("gross_change"),
    )
