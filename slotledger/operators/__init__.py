"""Generic DataFrame operators, parameterised by keys and columns.

All operators tolerate key skew: grouping uses partial aggregation before the shuffle, and joins go
through `lookup`.
"""

from slotledger.operators.dealing import Dealer, task_of
from slotledger.operators.filters import (
    drop_dates,
    filter_date_range,
    skip_leading_rows,
    split_unmatched,
)
from slotledger.operators.grouping import (
    by_key,
    dedup_first,
    distinct_days,
    distinct_keys,
    per_placement,
    priority_union,
    sum_by_key,
    with_streak,
)
from slotledger.operators.joins import (
    enrich_with_fallback,
    join_exact,
    join_first_match,
    keep_projects,
    lookup,
)
from slotledger.operators.sets import missing_keys, overlap_dates
from slotledger.operators.shaping import (
    cast_numeric,
    conform_to_schema,
    fill_missing,
    rename_by_mapping,
    select_columns,
    union_by_name,
    with_constants,
    zero_where,
)
from slotledger.operators.updates import (
    changed_rows,
    overlay_cells,
    override_rows,
    update_from,
)

__all__ = [
    "Dealer",
    "by_key",
    "cast_numeric",
    "changed_rows",
    "conform_to_schema",
    "dedup_first",
    "distinct_days",
    "distinct_keys",
    "drop_dates",
    "enrich_with_fallback",
    "fill_missing",
    "filter_date_range",
    "join_exact",
    "join_first_match",
    "keep_projects",
    "lookup",
    "missing_keys",
    "overlap_dates",
    "overlay_cells",
    "override_rows",
    "per_placement",
    "priority_union",
    "rename_by_mapping",
    "select_columns",
    "skip_leading_rows",
    "split_unmatched",
    "sum_by_key",
    "task_of",
    "union_by_name",
    "update_from",
    "with_constants",
    "with_streak",
    "zero_where",
]
