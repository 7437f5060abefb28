"""Change logs and control totals for the changes a daily run makes to history."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    min_by,
    struct,
    when,
    zeroifnull,
)

from slotledger.functions import all_present, month_start, on_days, total, totals
from slotledger.operators import (
    Dealer,
    by_key,
    conform_to_schema,
    distinct_days,
    distinct_keys,
    drop_dates,
    lookup,
    task_of,
    union_by_name,
    with_constants,
)
from slotledger.plans.corrections import apply_corrections, cost_overrides
from slotledger.plans.extract import complete_feed
from slotledger.plans.refresh import Inputs, daily_refresh
from slotledger.rules import FILL_START_DATE, RESET_MIN_PROJECT_ID, RunOptions
from slotledger.schema import (
    THIRD_PARTY_COUNT_COLUMNS,
    KEY,
    METRIC_COLUMNS,
    MONEY_TOTAL_TYPE,
    PLACEMENT_KEY,
    PRICING_COLUMNS,
)
from slotledger.sources.day_table import DayPartitionedTable
from slotledger.sources.tables import create_small_df

_CHANGE_LOG_METRICS = ("actual_cost", "impressions", "agency_impressions")
_DISPOSITIONS = (
    "feed_incomplete",
    "feed_repeat",
    "feed_unscheduled",
    "feed_appended",
    "history_deleted",
    "history_kept",
    "gap_filled",
)


def _aggregate_changes(
    df: DataFrame, is_changed: Column, delta_fn: Callable[[str], Column]
) -> DataFrame:
    """Sum changes per key. Each input row represents ``rows_before`` old and ``rows_after`` new rows."""
    delta_exprs = {
        f"{name}_change": total(delta_fn(name)) for name in _CHANGE_LOG_METRICS
    }
    delta_exprs["actual_cost_change"] = delta_exprs["actual_cost_change"].cast(
        MONEY_TOTAL_TYPE
    )
    changes_by_key = by_key(df, [*task_of(df), *KEY]).agg(
        bool_or(is_changed).alias("differs"),
        *totals("rows_before", "rows_after"),
        *(expr.alias(name) for name, expr in delta_exprs.items()),
    )
    change_type = (
        when(col("rows_before") == 0, "inserted")
        .when(col("rows_after") == 0, "deleted")
        .otherwise("updated")
    )
    return changes_by_key.filter("differs").select(
        *KEY,
        change_type.alias("change_type"),
        "rows_before",
        "rows_after",
        *delta_exprs,
    )


def change_log(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the keys whose rows differ between two history snapshots, with their metric deltas.

    Rows are compared on all columns, including duplicate counts; null keys are grouped too. The
    data is repartitioned once for both the duplicate count and the per-key aggregation.
    """
    combined = union_by_name(before, after, rank="_side")
    combined = Dealer.of(combined, days=1).deal(combined)
    group_cols = [
        *task_of(combined),
        *(name for name in before.columns if name not in KEY),
        *KEY,
    ]
    row_counts = by_key(combined, group_cols).agg(
        count_if(col("_side") == 0).alias("rows_before"),
        count_if(col("_side") == 1).alias("rows_after"),
    )
    count_delta = col("rows_after") - col("rows_before")
    return _aggregate_changes(
        row_counts, count_delta != 0, lambda name: count_delta * col(name)
    )


def version_change_log(
    table: DayPartitionedTable, from_version: int, to_version: int
) -> DataFrame:
    """Return the `change_log` between two table versions, given in either order.

    Skips date partitions backed by the same files in both versions. Raises `MissingInput` if either
    version does not exist.
    """
    old_partitions = table.version(from_version).days
    new_partitions = table.version(to_version).days
    changed_days = {
        day
        for day in {*old_partitions, *new_partitions}
        if old_partitions.get(day) != new_partitions.get(day)
    }
    version_cols = lit(from_version).alias("from_version"), lit(to_version).alias(
        "to_version"
    )
    return change_log(
        table.read(from_version, changed_days), table.read(to_version, changed_days)
    ).select(*version_cols, "*")


def refresh_change_log(
    inputs: Inputs, run_date: date, options: RunOptions
) -> DataFrame:
    """Return the `change_log` between history before and after a daily run.

    Only the replaced dates need a full diff. All other history rows are corrected in place and
    share no key with a new row, so each is compared directly with its own previous values.
    """
    refresh = daily_refresh(inputs, run_date, options)
    replaced_days = refresh.continuity.replaced_days(options)
    corrections = inputs.corrections()

    new_rows = conform_to_schema(
        refresh.continuity.admit(refresh.extract, options), inputs.history.schema
    )
    replacement_changes = change_log(
        inputs.history.filter(on_days(replaced_days)),
        apply_corrections(new_rows, corrections, options.reset_from),
    )

    compared_values = struct(
        *PRICING_COLUMNS, *THIRD_PARTY_COUNT_COLUMNS, "impressions"
    )
    retained_rows = drop_dates(inputs.history, replaced_days).withColumn(
        "before", compared_values
    )
    corrected_rows = apply_corrections(retained_rows, corrections, options.reset_from)
    in_place_changes = _aggregate_changes(
        with_constants(corrected_rows, {"rows_before": 1, "rows_after": 1}),
        ~compared_values.eqNullSafe(col("before")),
        lambda name: zeroifnull(name) - zeroifnull(f"before.{name}"),
    )
    return union_by_name(replacement_changes, in_place_changes)


def _feed_dispositions(push: DataFrame, schedule: DataFrame) -> DataFrame:
    """Split each key's totals between its first row and its duplicates, without numbering rows."""
    first_metrics = [
        zeroifnull(min_by(name, "seq")).alias(f"first_{name}")
        for name in METRIC_COLUMNS
    ]
    key_totals = by_key(push.filter(all_present(KEY)), KEY).agg(
        count("*").alias("rows"), *totals(*METRIC_COLUMNS), *first_metrics
    )
    known_placements = distinct_keys(schedule, PLACEMENT_KEY).withColumn(
        "known", lit(True)
    )
    first_row = struct(
        when(col("known"), "feed_appended").otherwise("feed_unscheduled").alias("fate"),
        lit(1).cast("bigint").alias("row_count"),
        *(col(f"first_{name}").alias(name) for name in METRIC_COLUMNS),
    )
    duplicate_totals = struct(
        lit("feed_repeat").alias("fate"),
        (col("rows") - 1).alias("row_count"),
        *((col(name) - col(f"first_{name}")).alias(name) for name in METRIC_COLUMNS),
    )
    return key_totals.join(known_placements, list(PLACEMENT_KEY), "left").select(
        inline(array(first_row, duplicate_totals))
    )


def control_totals(
    push: DataFrame,
    history: DataFrame,
    schedule: DataFrame,
    run_date: date,
    fill_from: date = FILL_START_DATE,
) -> DataFrame:
    """Compute control totals for all feed and history rows in a run that replaces overlapping dates.

    Returns one row for each of the seven dispositions. ``history_kept``, ``feed_appended`` and
    ``gap_filled`` sum to the new history. ``schedule`` is the output of `full_schedule`.
    """

    def tag_disposition(df: DataFrame, disposition: Column) -> DataFrame:
        return df.select(
            disposition.alias("fate"), lit(1).alias("row_count"), *METRIC_COLUMNS
        )

    push_days = distinct_days(push) - {None}
    gap_filled_feed = complete_feed(
        push,
        schedule.filter("is_current"),
        drop_dates(history, push_days),
        run_date,
        fill_from,
    )
    tagged_rows = union_by_name(
        create_small_df(push.sparkSession, zip(_DISPOSITIONS), "fate string"),
        tag_disposition(push.filter(~all_present(KEY)), lit("feed_incomplete")),
        _feed_dispositions(push, schedule),
        tag_disposition(
            history,
            when(on_days(push_days), "history_deleted").otherwise("history_kept"),
        ),
        tag_disposition(
            gap_filled_feed.filter(col("origin") == "added"), lit("gap_filled")
        ),
    )
    return tagged_rows.groupBy("fate").agg(*totals("row_count", *METRIC_COLUMNS))


def restatement_bridge(
    history: DataFrame,
    adjustments: DataFrame,
    schedule_current: DataFrame,
    reset_from: int = RESET_MIN_PROJECT_ID,
) -> DataFrame:
    """Break down a restatement's change in actual cost by project, month and cause.

    ``cause`` is ``adjustment`` or ``schedule`` where an override applies, ``reset`` where costs are
    zeroed with no override, and ``kept`` otherwise.
    """
    source = when(col("origin") == "adjustments", "adjustment").otherwise("schedule")
    overrides = (
        cost_overrides(adjustments, schedule_current)
        .filter("applies")
        .select(*KEY, source.alias("source"), col("actual_cost").alias("new_cost"))
    )
    default_cause = when(col("project_id") >= reset_from, "reset").otherwise("kept")
    restated_cost = when(col("cause") == "kept", col("actual_cost")).otherwise(
        col("new_cost")
    )
    return (
        lookup(history, overrides, KEY, salt=True)
        .withColumn("cause", coalesce("source", default_cause))
        .groupBy("project_id", month_start(), "cause")
        .agg(
            count("*").alias("row_count"),
            total("actual_cost").alias("cost_before"),
            total(restated_cost).alias("cost_after"),
        )
        .withColumn(
            "cost_change",
            (col("cost_after") - col("cost_before")).cast(MONEY_TOTAL_TYPE),
        )
    )
