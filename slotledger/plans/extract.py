"""Build the daily extract from one push of the delivery feed."""

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import unix_date, when

from slotledger.functions import all_present
from slotledger.operators import (
    dedup_first,
    fill_missing,
    filter_date_range,
    lookup,
    missing_keys,
    select_columns,
    split_unmatched,
    union_by_name,
    with_constants,
)
from slotledger.plans.schedule import attach_schedule, expected_keys
from slotledger.rules import FILL_START_DATE
from slotledger.schema import ATTRIBUTE_COLUMNS, THIRD_PARTY_COUNT_COLUMNS, KEY


def feed_metrics(feed: DataFrame) -> list[str]:
    """Return the feed's metric columns: everything except the key, ``seq`` and ``push_dt``."""
    return [name for name in feed.columns if name not in (*KEY, "seq", "push_dt")]


def latest_push_order() -> tuple[Column, str]:
    """Return the sort order for deduplicating across pushes: latest push, then lowest ``seq``."""
    return -unix_date("push_dt"), "seq"


def delivered(push: DataFrame) -> DataFrame:
    """Deduplicate a push to the first row per complete key and fill missing metrics with 0."""
    return fill_missing(
        dedup_first(push.filter(all_present(KEY)), KEY), feed_metrics(push)
    )


def complete_feed(
    push: DataFrame,
    schedule_current: DataFrame,
    history: DataFrame,
    run_date: date,
    fill_from: date = FILL_START_DATE,
) -> DataFrame:
    """Deduplicate a push and add zero rows for expected keys missing from both it and history.

    Slots that do not support tracking never appear in a feed, but their costs and third-party
    counts still need a row to join to. Added rows may predate the push. ``origin`` is ``feed`` or
    ``added``.
    """
    reported_keys = union_by_name(push.select(*KEY), history.select(*KEY))
    unreported_keys = missing_keys(
        expected_keys(schedule_current, run_date, fill_from),
        filter_date_range(reported_keys, start=fill_from, before=run_date),
        KEY,
    )
    completed_feed = union_by_name(
        with_constants(delivered(push), {"origin": "feed"}),
        with_constants(unreported_keys, {"origin": "added"}),
    )
    metrics = feed_metrics(push)
    return select_columns(
        fill_missing(completed_feed, metrics), [*KEY, *metrics, "origin"]
    )


def batch_days(
    feed_days: Collection[date], run_date: date, fill_from: date
) -> set[date]:
    """Return all dates that can appear in the output of `complete_feed`."""
    return {
        *feed_days,
        *(fill_from + timedelta(n) for n in range((run_date - fill_from).days)),
    }


def daily_extract(
    completed_feed: DataFrame, schedule: DataFrame, days: Collection[date] | None = None
) -> DataFrame:
    """Enrich a completed feed from a `full_schedule`, dropping unmatched placements.

    All feed metrics are preserved, and missing third-party count columns default to 0. See
    `attach_schedule` for ``days``.
    """
    enriched = attach_schedule(
        completed_feed.drop("origin"), schedule, salt=False, days=days
    )
    matched, _ = split_unmatched(enriched, "matched")
    extract = with_constants(
        matched,
        {
            name: 0
            for name in THIRD_PARTY_COUNT_COLUMNS
            if name not in completed_feed.columns
        },
    )
    return select_columns(
        extract, list(dict.fromkeys([*KEY, *ATTRIBUTE_COLUMNS, *extract.columns]))
    )


def set_aside(feed: DataFrame, extract: DataFrame) -> DataFrame:
    """Return the feed rows whose key is missing from the extract, with a rejection ``reason``."""
    reason = when(all_present(KEY), "unknown_placement").otherwise("incomplete_key")
    rejected = lookup(feed, extract.select(*KEY), KEY, "left_anti", salt=True)
    return rejected.withColumn("reason", reason)
