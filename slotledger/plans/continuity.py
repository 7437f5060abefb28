"""Detect date gaps and overlaps between history and a feed, and apply the configured policy."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, when

from slotledger.errors import AppendCancelled
from slotledger.operators import conform_to_schema, drop_dates, union_by_name
from slotledger.operators.sets import key_membership
from slotledger.rules import GapPolicy, OverlapPolicy, RunOptions


def continuity_status(day_diff: Column) -> Column:
    """Return `Continuity.status` as a column expression."""
    return (
        when(day_diff < 1, "overlap").when(day_diff > 1, "gap").otherwise("contiguous")
    )


@dataclass(frozen=True)
class Continuity:
    """The distinct non-null dates in history and in a raw feed."""

    history_days: frozenset[date]
    feed_days: frozenset[date]

    @classmethod
    def between(
        cls, history_days: Iterable[date | None], feed_days: Iterable[date | None]
    ) -> Self:
        """Build from dates that are already known, such as a stored table's partitions."""
        return cls(frozenset(history_days) - {None}, frozenset(feed_days) - {None})

    @property
    def history_last(self) -> date | None:
        return max(self.history_days, default=None)

    @property
    def feed_first(self) -> date | None:
        return min(self.feed_days, default=None)

    @property
    def shared_days(self) -> frozenset[date]:
        return self.history_days & self.feed_days

    @property
    def day_diff(self) -> int | None:
        """Days from history's last date to the feed's first; ``None`` if either has no dates."""
        if not (self.history_days and self.feed_days):
            return None
        return (self.feed_first - self.history_last).days

    @property
    def status(self) -> str:
        """``overlap``, ``contiguous`` or ``gap``.

        Only the boundary dates are compared: gaps within the feed are not detected, and a feed
        older than history counts as an overlap even if they share no dates.
        """
        if self.day_diff in (None, 1):
            return "contiguous"
        return "overlap" if self.day_diff < 1 else "gap"

    def enforce(self, options: RunOptions) -> None:
        """Raise `AppendCancelled` on a gap or overlap whose policy in ``options`` is to cancel."""
        policy = {"overlap": options.on_overlap, "gap": options.on_gap}.get(self.status)
        if policy in (OverlapPolicy.CANCEL, GapPolicy.CANCEL):
            raise AppendCancelled(
                f"{self.status}: history ends on {self.history_last} and the feed starts on "
                f"{self.feed_first}; set on_{self.status} to go on"
            )

    def replaced_days(self, options: RunOptions) -> frozenset[date]:
        """Return the overlapping days to overwrite in history."""
        return (
            self.shared_days
            if options.on_overlap is OverlapPolicy.REPLACE
            else frozenset()
        )

    def kept_days(self, options: RunOptions) -> frozenset[date]:
        """Return the overlapping days to keep in history and drop from the batch."""
        return self.shared_days - self.replaced_days(options)

    def settled_days(self, run_date: date, options: RunOptions) -> set[date]:
        """Return the days a run leaves gap-filled and corrected. `kept_days` are not gap-filled."""
        days = (self.history_days | self.feed_days) - self.kept_days(options)
        return {day for day in days if day < run_date}

    def admit(self, batch: DataFrame, options: RunOptions) -> DataFrame:
        """Enforce the policy and return the rows to append. Days are kept or replaced in full."""
        self.enforce(options)
        return drop_dates(batch, self.kept_days(options))


def compare_days(history: DataFrame, feed: DataFrame) -> Continuity:
    """Collect the dates in history and a feed, in one job that reads only their date columns."""
    rows = key_membership(history, feed, ["dt"]).collect()
    return Continuity.between(
        (row.dt for row in rows if row.in_left),
        (row.dt for row in rows if row.in_right),
    )


def check_continuity(history: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the same boundary dates and status as `compare_days`, as a single-row DataFrame."""
    boundaries = feed.agg(
        history.agg(F.max("dt")).scalar().alias("history_last"),
        F.min("dt").alias("feed_first"),
    )
    day_diff = datediff("feed_first", "history_last")
    return boundaries.withColumns(
        {"day_diff": day_diff, "status": continuity_status(day_diff)}
    )


def append_with_policy(
    history: DataFrame, batch: DataFrame, continuity: Continuity, options: RunOptions
) -> DataFrame:
    """Append a batch conformed to history's schema, resolving overlaps according to ``options``."""
    new_rows = conform_to_schema(continuity.admit(batch, options), history.schema)
    return union_by_name(
        drop_dates(history, continuity.replaced_days(options)), new_rows
    )
