"""Compute the rows that each pending push would append, in a single batch.

Processing pushes sequentially would rescan history and the schedule for each one. However, a run
depends on earlier runs only through each day's existing keys, and the source of a day's rows at any
point can be derived from the pushes' dates alone.
"""

from collections.abc import Iterator, Mapping
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, collect_set, lit

from slotledger.functions import all_present
from slotledger.operators import (
    dedup_first,
    distinct_days,
    fill_missing,
    filter_date_range,
    missing_keys,
    union_by_name,
)
from slotledger.plans.extract import daily_extract, feed_metrics
from slotledger.plans.refresh import Inputs
from slotledger.plans.schedule import expected_keys
from slotledger.rules import RunOptions
from slotledger.schema import KEY
from slotledger.sources.scratch import Keep
from slotledger.sources.tables import create_small_df

# Maps each run date, in ascending order, to the dates present in its push.
Pushes = Mapping[date, frozenset[date]]

# Sentinel used instead of a run date when a day's rows still come from stored history.
_STORED = "stored"
_GAP_FILL_SCHEMA = "push_dt date, dt date, holder string"


def push_days(feed: DataFrame) -> Pushes:
    """Return the dates in each push of a feed. Runs a job that collects one row per run date."""
    pushes = feed.groupBy("push_dt").agg(collect_set("dt")).collect()
    return {run_date: frozenset(days) for run_date, days in sorted(pushes)}


def _iter_gap_fill_days(
    pushes: Pushes, fill_from: date
) -> Iterator[tuple[date, date, str]]:
    """Yield (run date, day, holder) for each day on which a run may find placements missing.

    A run gap-fills every past day, so later runs find nothing missing there unless their own push
    replaces that day. The holder is the source of the day's rows at that point: a push or `_STORED`.
    """
    source_by_day: dict[date, str] = {}
    first_unfilled = fill_from
    for run_date, days in pushes.items():
        source_by_day |= dict.fromkeys(days, run_date.isoformat())
        elapsed_days = {
            first_unfilled + timedelta(n)
            for n in range((run_date - first_unfilled).days)
        }
        for day in elapsed_days | {day for day in days if fill_from <= day < run_date}:
            yield run_date, day, source_by_day.get(day, _STORED)
        first_unfilled = max(first_unfilled, run_date)


def backlog_extracts(
    inputs: Inputs, pushes: Pushes, options: RunOptions, checkpoint: Keep
) -> DataFrame:
    """Build the extract for each ``push_dt``, assuming each push overwrites its days in turn."""
    feed, start = inputs.feed, options.fill_from
    push_key = ["push_dt", *KEY]
    source_key = ["holder", *KEY]
    # Small enough to broadcast: at most one row per run and day.
    gap_fill_days = broadcast(
        create_small_df(
            feed.sparkSession, _iter_gap_fill_days(pushes, start), _GAP_FILL_SCHEMA
        )
    )
    expected = expected_keys(inputs.schedule_current, max(pushes), start).join(
        gap_fill_days, "dt"
    )
    existing = union_by_name(
        feed.select(col("push_dt").cast("string").alias("holder"), *KEY),
        inputs.history.select(lit(_STORED).alias("holder"), *KEY),
    )
    missing = missing_keys(
        expected, filter_date_range(existing, start=start), source_key
    )
    gap_fill_rows = missing.join(gap_fill_days, ["dt", "holder"]).select(*push_key)

    reported = dedup_first(feed.filter(all_present(KEY)), push_key).drop("seq")
    filled_feed = checkpoint(
        fill_missing(union_by_name(reported, gap_fill_rows), feed_metrics(feed))
    )
    return daily_extract(
        filled_feed, inputs.schedule(options), distinct_days(filled_feed)
    )
