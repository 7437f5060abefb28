"""Decompose click-through rates (CTR) into slot and project effects."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from slotledger.functions import all_present, totals
from slotledger.operators import by_key, lookup, union_by_name
from slotledger.operators.skew import find_hot_keys
from slotledger.schema import METRIC_COLUMNS, PLACEMENT_KEY
from slotledger.sources.scratch import materialize

# Iterations within one query reuse the placements shuffle; more would slow down query planning.
_ITERATIONS_PER_QUERY = 5


def _label_factors(factors: DataFrame, kind: str) -> DataFrame:
    entity_id = col(f"{kind}_id").alias("entity_id")
    return factors.select(lit(kind).alias("kind"), entity_id, *METRIC_COLUMNS, "factor")


def click_effects(
    history: DataFrame, iterations: int = 10, prior_clicks: int = 20
) -> DataFrame:
    """Estimate a multiplicative ``factor`` on the base CTR for each slot and project (``kind``).

    A placement's clicks are modelled as impressions x base rate x slot factor x project factor.
    Each iteration sets the slot factors to observed over expected clicks with the project factors
    held fixed, then does the reverse. Adding ``prior_clicks`` to the numerator and denominator
    shrinks low-volume entities towards 1. History is read once, and the iterations run on one row
    per placement.
    """
    if iterations < 1:
        raise ValueError("at least one iteration is needed")
    impressions = col("impressions")
    clicks = col("clicks")
    is_valid = (
        all_present(PLACEMENT_KEY) & (impressions > 0) & clicks.between(0, impressions)
    )
    placements = materialize(
        by_key(history.filter(is_valid), PLACEMENT_KEY).agg(
            *totals(*METRIC_COLUMNS),
            F.sum(clicks / impressions).alias("rates"),
            count("*").alias("rows"),
        )
    )
    base_rate = placements.agg(F.sum("rates") / F.sum("rows")).first()[0] or 0.0
    hot_keys = {key: find_hot_keys(placements, [key]) for key in PLACEMENT_KEY}

    def fit_factors(key: str, df: DataFrame) -> DataFrame:
        expected_clicks = base_rate * F.sum(impressions * col("factor"))
        factor = (prior_clicks + F.sum(clicks)) / (prior_clicks + expected_clicks)
        return df.groupBy(key).agg(*totals(*METRIC_COLUMNS), factor.alias("factor"))

    def join_factors(key: str, factors: DataFrame) -> DataFrame:
        factors = factors.select(key, "factor")
        return lookup(placements, factors, [key], "inner", hot=hot_keys[key])

    with_project_factor = placements.withColumn("factor", lit(1.0))
    for iteration in range(1, iterations + 1):
        slots = fit_factors("slot_id", with_project_factor)
        if (iterations - iteration) % _ITERATIONS_PER_QUERY == 0:
            slots = materialize(slots)
        projects = fit_factors("project_id", join_factors("slot_id", slots))
        with_project_factor = join_factors("project_id", projects)

    return union_by_name(
        _label_factors(slots, "slot"), _label_factors(projects, "project")
    )
