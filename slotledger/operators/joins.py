"""Joins that never fan out the rows of a fact table. Join keys containing nulls never match."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when, xxhash64

from slotledger.functions import all_present, quoted
from slotledger.operators.dealing import TASK, Dealer
from slotledger.operators.grouping import dedup_first, distinct_keys
from slotledger.operators.shaping import rename_by_mapping
from slotledger.operators.skew import SALT, fits_broadcast, find_hot_keys, salt_hot_keys


def lookup(
    facts: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    salt: bool = False,
    hot: Sequence[int] = (),
) -> DataFrame:
    """Join ``facts``, which may be heavily skewed, to a lookup table with one row per key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides of a join come
    directly from a shuffle and no later step relies on the join's partitioning. A table that was
    just grouped by the same keys would not be reshuffled, leaving the hot key in one partition.
    Adding a hash of the keys to the join condition prevents that. It also exposes the table's
    actual size after grouping, which Spark uses to decide whether to broadcast it.

    However, AQE measures compressed bytes, and duplicate rows compress to almost nothing. Set
    ``salt`` to detect hot keys with `find_hot_keys` and salt them. If the facts are expensive to
    rescan or are joined many times, pass precomputed key hashes as ``hot`` instead.
    """
    for key in keys:
        if facts.schema[key].dataType != lookup_df.schema[key].dataType:
            raise TypeError(f"{key} must have the same type on both sides of a lookup")
    if salt and not fits_broadcast(lookup_df):
        hot = find_hot_keys(facts, keys)
    if hot:
        return lookup(
            *salt_hot_keys(facts, lookup_df, keys, hot), [*keys, SALT], how
        ).drop(SALT)
    right_keys = {key: f"_their_{key}" for key in keys}
    same_hash = xxhash64(*right_keys) == xxhash64(*right_keys.values())
    same_key = expr(
        " AND ".join(f"{quoted(a)} = {quoted(b)}" for a, b in right_keys.items())
    )
    joined = facts.join(
        rename_by_mapping(lookup_df, right_keys), same_hash & same_key, how
    )
    return joined.drop(*right_keys.values())


def join_first_match(
    facts: DataFrame,
    schedule: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    salt: bool = True,
) -> DataFrame:
    """Left join to the first ``schedule`` row per key by ``order``, dropping the order columns.

    The schedule is deduplicated before the join, which suits heavily duplicated keys. Disable
    ``salt`` to skip hot key detection when the facts are known not to be skewed.
    """
    return lookup(
        facts, dedup_first(schedule, keys, order).drop(*order), keys, salt=salt
    )


def _semi_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], salt: bool = True
) -> DataFrame:
    return lookup(left, distinct_keys(right, keys), keys, "left_semi", salt=salt)


def join_exact(
    facts: DataFrame, schedule: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Like `join_first_match`, for a schedule that is nearly unique on ``keys`` and much larger.

    Deduplicating such a schedule would sort all of it for no benefit, so it is first semi-joined
    to ``facts``. ``facts`` is read more than once.
    """
    return join_first_match(facts, _semi_join(schedule, facts, keys), keys, order)


def enrich_with_fallback(
    facts: DataFrame,
    schedule: DataFrame,
    keys: Sequence[str],
    fallback_keys: Sequence[str],
    order: Sequence[str],
    defaults: Mapping[str, Any],
    salt: bool = True,
    key_filter: Column | None = None,
    by_day: bool = False,
) -> DataFrame:
    """Enrich ``facts`` with the schedule's columns, coalescing values in priority order.

    The priority is the fact's own value, if it has that column; the first schedule row matching
    ``keys``; then the first matching ``fallback_keys``, with ``defaults`` overriding that row's
    values. The added column ``matched`` is true, or null for a fact with no fallback match.

    ``key_filter`` is a predicate on the keys that every fact satisfies. It avoids scanning and
    shuffling the rest of the schedule for exact matches. Set ``by_day`` if ``keys`` are ``dt`` plus
    ``fallback_keys``; facts too large to broadcast then get their exact matches in one shuffle.
    """
    value_columns = [name for name in schedule.columns if name not in (*keys, *order)]
    exact_aliases = {name: f"_exact_{name}" for name in value_columns}
    fallback_aliases = {name: f"_fallback_{name}" for name in value_columns}
    fallback_columns = [
        col(name).alias(fallback_aliases[name])
        for name in value_columns
        if name not in defaults
    ]

    can_broadcast = fits_broadcast(facts.select(*keys))
    candidates = schedule if key_filter is None else schedule.filter(key_filter)
    candidates = rename_by_mapping(candidates.filter(all_present(keys)), exact_aliases)
    dealer = (
        Dealer.of(facts, candidates, keys=fallback_keys)
        if by_day and not can_broadcast
        else Dealer()
    )
    if dealer.tasks:
        copartitioned = dealer.deal(facts), dealer.deal(candidates)
        joined = join_first_match(
            *copartitioned, [TASK, *keys], order, salt=False
        ).drop(TASK)
    else:
        exact_rows = _semi_join(candidates, facts, keys, salt=not can_broadcast)
        joined = join_first_match(facts, exact_rows, keys, order, salt)

    fallback_rows = schedule.select(
        *fallback_keys, *order, *fallback_columns, lit(True).alias("matched")
    )
    if can_broadcast:
        # Without a broadcast, this semi join would shuffle more rows than deduplication does.
        fallback_rows = _semi_join(fallback_rows, facts, fallback_keys, salt=False)
    joined = join_first_match(
        joined, fallback_rows, fallback_keys, order, salt
    ).withColumns(
        {
            fallback_aliases[name]: when(col("matched"), value)
            for name, value in defaults.items()
        }
    )

    fact_columns = {
        name: [name] if name in facts.columns else [] for name in value_columns
    }
    coalesced = {
        name: coalesce(*fact_columns[name], exact_aliases[name], fallback_aliases[name])
        for name in value_columns
    }
    return joined.withColumns(coalesced).drop(
        *exact_aliases.values(), *fallback_aliases.values()
    )


def keep_projects(history: DataFrame, project_ids: DataFrame) -> DataFrame:
    """Keep rows whose ``project_id`` is in ``project_ids``, which may contain duplicates."""
    return _semi_join(history, project_ids, ["project_id"])
