"""Update a table's values from another table. Rows are never inserted, deleted or duplicated."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct, when

from slotledger.operators.dealing import task_of
from slotledger.operators.joins import lookup
from slotledger.operators.shaping import rename_by_mapping


def update_from(
    base: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    *,
    override: Sequence[str] = (),
    gate: str | None = None,
    overlay: Sequence[str] = (),
) -> DataFrame:
    """Apply `override_rows` and `overlay_cells` in one join, so ``base`` is shuffled only once.

    ``updates`` has one row per key, and ``gate`` is one of the ``override`` columns. Tables
    co-partitioned by the same `Dealer` have no hot keys, and are joined without a further shuffle.
    """
    aliases = {name: f"_new_{name}" for name in (*override, *overlay)}
    partition_keys = task_of(base) and task_of(updates)
    keys = [*keys, *partition_keys]
    joined = lookup(
        base,
        rename_by_mapping(updates.select(*keys, *aliases), aliases),
        keys,
        salt=not partition_keys,
    )
    overridden = {
        name: when(col(aliases[gate]).isNotNull(), col(aliases[name])).otherwise(
            col(name)
        )
        for name in override
    }
    overlaid = {name: coalesce(aliases[name], name) for name in overlay}
    return joined.withColumns(overridden | overlaid).drop(*aliases.values())


def override_rows(
    base: DataFrame,
    overrides: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    gate: str,
) -> DataFrame:
    """Replace all ``columns``, nulls included, where the key's override has a non-null ``gate``."""
    return update_from(base, overrides, keys, override=columns, gate=gate)


def overlay_cells(
    base: DataFrame, updates: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Replace each of ``columns`` independently, where the key's update has a non-null value."""
    return update_from(base, updates, keys, overlay=columns)


def changed_rows(
    df: DataFrame, columns: Sequence[str], update: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``update`` and return the rows in which any of ``columns`` changed.

    The comparison is null-safe, so null differs from 0. The struct ``before`` holds the old values.
    """
    updated = update(df.withColumn("before", struct(*columns)))
    return updated.filter(~struct(*columns).eqNullSafe(col("before")))
