"""Additive regression on high-cardinality categorical features, such as slots and projects.

The target is modelled as the sum of one effect per group that the row belongs to. Effects are
fitted level by level as the mean residual from earlier levels, shrunk towards 0 for groups with
little data. They are stored in DataFrames, so the model scales with the data. Unseen groups have
an effect of 0.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, var_pop, var_samp, zeroifnull

from slotledger.operators import lookup
from slotledger.sources.scratch import materialize, workspace


class Level(NamedTuple):
    """Grouping columns and shrinkage strength. A group weight of ``prior`` halves its effect."""

    columns: Sequence[str]
    prior: float


def _add_effect(df: DataFrame, level: Level, effects: DataFrame) -> DataFrame:
    """Add one level's effect to ``expected`` and set ``evidence`` to the group's total weight."""
    joined = lookup(df.drop("evidence"), effects, level.columns, salt=True)
    return joined.withColumn("expected", col("expected") + zeroifnull("effect")).drop(
        "effect"
    )


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted additive model.

    Attributes:
        noise: The variance among rows that share the same group at every level.
        effects: Each level paired with its DataFrame of ``effect`` and ``evidence`` per group.
    """

    noise: float
    effects: Sequence[tuple[Level, DataFrame]]

    @classmethod
    def fit(cls, df: DataFrame, target: Column, levels: Sequence[Level]) -> Self:
        """Fit the model to ``target`` in a single pass over ``df``.

        Rows that share the same group at every level are first aggregated into one cell. A cell's
        weight grows with its row count but stays below 1, so one large placement cannot dominate
        its channel.
        """
        group_cols = dict.fromkeys(name for level in levels for name in level.columns)
        total_weight = F.sum("weight")
        residual_sum = F.sum(col("weight") * (col("value") - col("expected")))
        fitted_effects = []
        with workspace(df.sparkSession) as persist:
            cells = persist(
                df.groupBy(*group_cols).agg(
                    avg(target).alias("value"),
                    var_samp(target).alias("noise"),
                    (count("*") / (count("*") + 1)).alias("weight"),
                    lit(0.0).alias("expected"),
                )
            )
            (noise,) = cells.agg(avg("noise")).first()
            for level in levels:
                effect = (residual_sum / (total_weight + level.prior)).alias("effect")
                groups = cells.groupBy(*level.columns)
                effects = materialize(
                    groups.agg(effect, total_weight.alias("evidence"))
                )
                fitted_effects.append((level, effects))
                cells = _add_effect(cells, level, effects)
        return cls(noise or 0.0, fitted_effects)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the ``expected`` value and its ``variance``, which is larger for rare groups."""
        df = df.withColumns({"expected": lit(0.0), "variance": lit(self.noise)})
        for level, effects in self.effects:
            effect_variance = effects.agg(zeroifnull(var_pop("effect"))).scalar()
            shrinkage = level.prior / (zeroifnull("evidence") + level.prior)
            df = _add_effect(df, level, effects)
            df = df.withColumn(
                "variance", col("variance") + shrinkage * effect_variance
            )
        return df.drop("evidence")
