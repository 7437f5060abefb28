"""Corrections that can apply to any date in history: restated costs and third-party counts.

Both are idempotent and only update existing rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, when

from slotledger.functions import all_present, zero_to_null
from slotledger.operators import (
    Dealer,
    overlay_cells,
    override_rows,
    priority_union,
    sum_by_key,
    task_of,
    update_from,
    zero_where,
)
from slotledger.plans.schedule import with_numeric_estimates
from slotledger.rules import RESET_MIN_PROJECT_ID
from slotledger.schema import THIRD_PARTY_COUNT_COLUMNS, KEY, PRICING_COLUMNS

# An override applies only if this column is non-null.
OVERRIDE_REQUIRED_COLUMN = "planned_cost"


def cost_overrides(
    adjustments: DataFrame, schedule_current: DataFrame, dealer: Dealer = Dealer()
) -> DataFrame:
    """Return one override per non-null key: its first adjustment, else its first current booking.

    An adjustment without a planned cost does not apply, but still takes precedence over the
    booking. ``beaten_rows`` counts the key's discarded rows.
    """
    candidates = [
        with_numeric_estimates(table.filter(all_present(KEY))).select(
            *KEY, "seq", *PRICING_COLUMNS, lit(is_manual).alias("manual")
        )
        for table, is_manual in ((adjustments, True), (schedule_current, False))
    ]
    deduplicated = priority_union(
        candidates, KEY, dealer=dealer, beaten_rows=count("*") - 1
    )
    return deduplicated.select(
        *task_of(deduplicated),
        *KEY,
        when(col("manual"), "adjustments")
        .otherwise("schedule_current")
        .alias("origin"),
        *PRICING_COLUMNS,
        col(OVERRIDE_REQUIRED_COLUMN).isNotNull().alias("applies"),
        "beaten_rows",
    )


def third_party_totals(third_party: DataFrame, dealer: Dealer = Dealer()) -> DataFrame:
    """Sum the agency and publisher counts per non-null key. Totals of 0 become null."""
    partitioned = dealer.deal(third_party)
    summed = sum_by_key(
        partitioned,
        [*task_of(partitioned), *KEY],
        THIRD_PARTY_COUNT_COLUMNS,
        source_rows=count("*"),
    )
    return summed.withColumns(
        {name: zero_to_null(col(name)) for name in THIRD_PARTY_COUNT_COLUMNS}
    )


def _reset_pricing(history: DataFrame, reset_min_id: int) -> DataFrame:
    return zero_where(history, col("project_id") >= reset_min_id, PRICING_COLUMNS)


def restate_costs(
    history: DataFrame,
    adjustments: DataFrame,
    schedule_current: DataFrame,
    reset_min_id: int = RESET_MIN_PROJECT_ID,
    dealer: Dealer = Dealer(),
) -> DataFrame:
    """Update costs and estimates from `cost_overrides`.

    Rows with ``project_id >= reset_min_id`` are zeroed first, so cancelled bookings no longer carry
    a cost. An override then replaces all four values, nulls included, for any project.
    """
    overrides = cost_overrides(adjustments, schedule_current, dealer)
    return override_rows(
        dealer.deal(_reset_pricing(history, reset_min_id)),
        overrides,
        KEY,
        PRICING_COLUMNS,
        OVERRIDE_REQUIRED_COLUMN,
    )


def reconcile_third_party(
    history: DataFrame, third_party: DataFrame, dealer: Dealer = Dealer()
) -> DataFrame:
    """Replace stored counts with the non-null values from `third_party_totals`."""
    return overlay_cells(
        dealer.deal(history),
        third_party_totals(third_party, dealer),
        KEY,
        THIRD_PARTY_COUNT_COLUMNS,
    )


def all_corrections(
    adjustments: DataFrame, schedule_current: DataFrame, third_party: DataFrame
) -> DataFrame:
    """Full outer join the cost overrides and third-party totals, giving one row per key.

    Both sides were just grouped by the join key, so no further shuffle is needed.
    """
    overrides = cost_overrides(adjustments, schedule_current).select(
        *KEY, *PRICING_COLUMNS
    )
    return overrides.join(
        third_party_totals(third_party).select(*KEY, *THIRD_PARTY_COUNT_COLUMNS),
        list(KEY),
        "full",
    )


def apply_corrections(
    history: DataFrame, corrections: DataFrame, reset_min_id: int = RESET_MIN_PROJECT_ID
) -> DataFrame:
    """Apply `restate_costs` and `reconcile_third_party` in a single join with `all_corrections`."""
    reset_history = _reset_pricing(history, reset_min_id)
    return update_from(
        reset_history,
        corrections,
        KEY,
        override=PRICING_COLUMNS,
        gate=OVERRIDE_REQUIRED_COLUMN,
        overlay=THIRD_PARTY_COUNT_COLUMNS,
    )


def apply_corrections_by_day(
    history: DataFrame,
    adjustments: DataFrame,
    schedule_current: DataFrame,
    third_party: DataFrame,
    reset_min_id: int = RESET_MIN_PROJECT_ID,
) -> DataFrame:
    """Like `apply_corrections`, partitioned for a `DayPartitionedTable`. Shuffles each table once."""
    sources = adjustments, schedule_current, third_party
    dealer = Dealer.of(
        history, *(source.filter(all_present(KEY)) for source in sources)
    )
    if not dealer.tasks:
        return apply_corrections(history, all_corrections(*sources), reset_min_id)
    restated = restate_costs(
        history, adjustments, schedule_current, reset_min_id, dealer
    )
    return reconcile_third_party(restated, third_party, dealer)
