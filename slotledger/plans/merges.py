"""Row-level history maintenance: upserts, attribute backfills and deduplication."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    max_by,
    monotonically_increasing_id,
    struct,
    when,
)

from slotledger.functions import all_present, on_days, quoted, without_nan
from slotledger.operators import (
    by_key,
    conform_to_schema,
    dedup_first,
    distinct_days,
    distinct_keys,
    drop_dates,
    fill_missing,
    lookup,
    overlay_cells,
    split_unmatched,
    union_by_name,
    with_constants,
)
from slotledger.plans.extract import feed_metrics, latest_push_order
from slotledger.plans.schedule import attach_schedule
from slotledger.schema import ESTIMATE_COLUMNS, KEY, METRIC_COLUMNS
from slotledger.sources.scratch import Keep, materialize


def upsert_by_key(history: DataFrame, feed: DataFrame) -> DataFrame:
    """Upsert any number of pushes into history, so a late-arriving row updates only its own key.

    Each key takes its metrics from its latest push. Existing rows keep their other values, and no
    rows are deleted. ``outcome`` is ``updated``, ``inserted`` or ``kept``. Days that are not in the
    feed pass through without a shuffle.
    """
    metrics = [name for name in feed_metrics(feed) if name in history.columns]
    valid_feed = feed.filter(all_present(KEY))
    latest = fill_missing(
        dedup_first(valid_feed, KEY, latest_push_order()), metrics
    ).select(*KEY, *metrics)

    feed_days = distinct_days(valid_feed)
    existing = with_constants(history, {"outcome": "kept"})
    affected = existing.filter(on_days(feed_days))
    updates = with_constants(latest, {"outcome": "updated"})
    inserts = lookup(latest, distinct_keys(affected, KEY), KEY, "left_anti")
    return union_by_name(
        drop_dates(existing, feed_days),
        overlay_cells(affected, updates, KEY, [*metrics, "outcome"]),
        conform_to_schema(
            with_constants(inserts, {"outcome": "inserted"}), existing.schema
        ),
    )


def repair_attributes(
    history: DataFrame, schedule: DataFrame, materialize_fn: Keep = materialize
) -> tuple[DataFrame, DataFrame]:
    """Backfill rows with a null ``media_type`` and return ``(repaired, unchanged)`` DataFrames.

    Rows are enriched from a `full_schedule` in the same way as new rows, except that existing
    values are preserved. Rows whose placement is in neither schedule cannot be repaired.
    """
    needs_backfill = all_present(KEY) & col("media_type").isNull()
    candidates = materialize_fn(history.filter(needs_backfill)).withColumn(
        "_stored", struct("*")
    )
    candidates = candidates.withColumns(
        {name: without_nan(col(name)) for name in ESTIMATE_COLUMNS}
    )
    repaired, unmatched = split_unmatched(
        materialize_fn(attach_schedule(candidates, schedule)), "matched"
    )
    unchanged = union_by_name(
        history.filter(~needs_backfill), unmatched.select("_stored.*")
    )
    return conform_to_schema(repaired, history.schema), unchanged


def flag_duplicates(
    history: DataFrame, materialize_fn: Keep = materialize
) -> DataFrame:
    """Add an ``outcome`` column that marks exactly one row per complete key as ``kept``.

    Rows are ranked by ``stat_dt``, impressions, clicks and then each remaining column, highest
    first; null ranks lowest and NaN just above it. Exact duplicates of the top row are marked
    ``copy`` and the rest ``superseded``. Rows with an incomplete key are marked ``unkeyed``.
    """

    def get_sort_keys(name: str) -> list[Column]:
        column = col(quoted(name))
        return (
            [without_nan(column), column.isNotNull()]
            if name in ESTIMATE_COLUMNS
            else [column]
        )

    priority_columns = ["stat_dt", *METRIC_COLUMNS]
    sort_columns = priority_columns + [
        name for name in history.columns if name not in (*KEY, *priority_columns)
    ]
    row_values = struct(*map(quoted, sort_columns))
    # A materialized row ID distinguishes exact duplicates without moving a key's rows to one task.
    indexed = materialize_fn(history.withColumn("_row", monotonically_increasing_id()))
    best_row = max_by(
        struct("_row", row_values.alias("cells")),
        struct(
            *(sort_key for name in sort_columns for sort_key in get_sort_keys(name)),
            "_row"
        ),
    )
    best_if_duplicated = when(count("*") > 1, best_row).alias("_best")
    best_per_key = by_key(indexed.filter(all_present(KEY)), KEY).agg(best_if_duplicated)
    outcome = (
        when(~all_present(KEY), "unkeyed")
        .when(isnull("_best") | (col("_row") == col("_best._row")), "kept")
        .when(row_values == col("_best.cells"), "copy")
        .otherwise("superseded")
    )
    joined = lookup(indexed, best_per_key.filter(isnotnull("_best")), KEY, salt=True)
    return joined.withColumn("outcome", outcome).drop("_row", "_best")
