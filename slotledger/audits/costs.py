"""Reconciliation of the costs stored in history against booked costs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    min_by,
    when,
    zeroifnull,
)

from slotledger.functions import all_present, month_start, total
from slotledger.operators import by_key, union_by_name
from slotledger.plans.corrections import OVERRIDE_REQUIRED_COLUMN
from slotledger.schema import KEY, MONEY_TOTAL_TYPE

_ADJUSTED, _CURRENT, _ARCHIVED, _STORED = range(4)


def booked_cost_reconciliation(
    history: DataFrame,
    schedule_history: DataFrame,
    schedule_current: DataFrame,
    adjustments: DataFrame,
) -> DataFrame:
    """Compare booked and stored actual cost per project, month and ``status``.

    Covers dates up to the latest date in history. A key's booked cost comes from its first
    adjustment if that applies, otherwise its first current booking, otherwise its first archived
    booking. Each booked or stored key is ``missing`` from history, ``repeated`` (duplicated) in it,
    or stored once with a matching (``agreed``) or mismatched (``differs``) cost. Null costs count
    as 0. The four tables are unioned and aggregated together to avoid a join.
    """
    source = col("source")
    cost = zeroifnull("actual_cost")
    all_costs = union_by_name(
        adjustments.select(
            *KEY, "seq", when(isnotnull(OVERRIDE_REQUIRED_COLUMN), cost).alias("cost")
        ),
        schedule_current.select(*KEY, "seq", cost.alias("cost")),
        schedule_history.select(*KEY, "seq", cost.alias("cost")),
        history.select(*KEY, cost.alias("cost")),
        rank="source",
    )

    def get_first_cost(source_rank: int) -> Column:
        return min_by("cost", when(source == source_rank, col("seq")))

    in_loaded_range = col("dt") <= history.agg(F.max("dt")).scalar()
    costs_by_key = by_key(
        all_costs.filter(all_present(KEY) & in_loaded_range), KEY
    ).agg(
        coalesce(*map(get_first_cost, (_ADJUSTED, _CURRENT, _ARCHIVED)), lit(0)).alias(
            "booked"
        ),
        total(when(source == _STORED, col("cost"))).alias("stored"),
        count_if(source == _STORED).alias("rows"),
        bool_or(source != _ADJUSTED).alias("known"),
    )
    status = (
        when(col("rows") == 0, "missing")
        .when(col("rows") > 1, "repeated")
        .when(col("stored") == col("booked"), "agreed")
        .otherwise("differs")
    )
    monthly_groups = costs_by_key.filter("known").groupBy(
        "project_id", month_start(), status.alias("status")
    )
    return monthly_groups.agg(
        count("*").alias("key_count"),
        F.sum("booked").cast(MONEY_TOTAL_TYPE).alias("booked_cost"),
        F.sum("stored").cast(MONEY_TOTAL_TYPE).alias("stored_cost"),
        F.sum(col("stored") - col("booked")).cast(MONEY_TOTAL_TYPE).alias("difference"),
    )
