"""The end-to-end daily refresh, from input tables to updated history."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from slotledger.functions import on_days
from slotledger.operators import changed_rows, distinct_days, drop_dates
from slotledger.operators.skew import fits_broadcast
from slotledger.plans.continuity import Continuity, append_with_policy, compare_days
from slotledger.plans.corrections import (
    all_corrections,
    apply_corrections,
    apply_corrections_by_day,
)
from slotledger.plans.estimates import require_parseable_estimates, unreadable_estimates
from slotledger.plans.extract import batch_days, complete_feed, daily_extract, set_aside
from slotledger.plans.schedule import full_schedule
from slotledger.rules import RunOptions
from slotledger.schema import (
    THIRD_PARTY_COUNT_COLUMNS,
    PLACEMENT_KEY,
    PRICING_COLUMNS,
    SCHEDULE,
)
from slotledger.sources.scratch import Keep, materialize
from slotledger.sources.tables import InputTables

# The first pass of change detection samples one in this many placements.
_INITIAL_SCAN_SIZE = 64


@dataclass(frozen=True)
class Inputs:
    """A run's input DataFrames; see `slotledger.schema`. Corrections do not require ``feed``."""

    feed: DataFrame | None
    history: DataFrame
    schedule_history: DataFrame
    schedule_current: DataFrame
    adjustments: DataFrame
    third_party: DataFrame

    @classmethod
    def from_tables(
        cls,
        tables: InputTables,
        feed: DataFrame | None,
        history: DataFrame,
        options: RunOptions = RunOptions(),
    ) -> Self:
        """Use the given feed and history, and read the other inputs unfiltered from ``tables``."""
        needs_extra_columns = not set(options.schedule_columns) <= set(SCHEDULE.names)
        return cls(
            feed,
            history,
            tables.read("schedule_history", all_columns=needs_extra_columns),
            tables.read("schedule_current", all_columns=needs_extra_columns),
            tables.adjustments,
            tables.third_party,
        )

    def schedule(self, options: RunOptions) -> DataFrame:
        return full_schedule(
            self.schedule_history, self.schedule_current, options.schedule_columns
        )

    def correcting(
        self, days: Collection[date | None] | None = None
    ) -> list[DataFrame]:
        """Return the adjustments, bookings and measurements, optionally filtered to ``days``."""
        sources = [self.adjustments, self.schedule_current, self.third_party]
        return (
            sources
            if days is None
            else [source.filter(on_days(days)) for source in sources]
        )

    def corrections(self, days: Collection[date | None] | None = None) -> DataFrame:
        """Return `all_corrections` for these inputs, optionally filtered to ``days``."""
        return all_corrections(*self.correcting(days))

    def unreadable_estimates(self) -> DataFrame:
        return unreadable_estimates(
            schedule_history=self.schedule_history,
            schedule_current=self.schedule_current,
            adjustments=self.adjustments,
        )

    def check(self, continuity: Continuity, options: RunOptions) -> None:
        """Raise if the inputs fail the validation required by ``options``."""
        continuity.enforce(options)
        if options.strict:
            require_parseable_estimates(self.unreadable_estimates())


@dataclass(frozen=True)
class StoredDays:
    """Metadata about stored history that lets a run avoid scanning it.

    Attributes:
        present: Days that have rows.
        settled: Days that need no gap filling or correction; see `slotledger.plans.settled`.
    """

    present: Collection[date | None]
    settled: frozenset[date]


@dataclass(frozen=True)
class Refresh:
    """A validated daily run and its computed extract.

    Attributes:
        inputs: The input DataFrames.
        run_date: The date on which the push arrived.
        options: The run configuration.
        continuity: How the feed's days relate to those of the existing history.
        extract: The completed and enriched feed, before corrections.
        skipped_days: Days that are known to be unchanged.
    """

    inputs: Inputs
    run_date: date
    options: RunOptions
    continuity: Continuity
    extract: DataFrame
    skipped_days: frozenset[date] = frozenset()

    def set_aside(self) -> DataFrame:
        """Return the feed rows rejected for an incomplete key or an unknown placement."""
        return set_aside(self.inputs.feed, self.extract)

    def history(self, days: Collection[date | None] | None = None) -> DataFrame:
        """Append the extract to history and apply corrections, optionally filtering to ``days``."""
        corrections = self.inputs.corrections(days)
        return apply_corrections(
            self._appended(days), corrections, self.options.reset_from
        )

    def history_to_store(
        self, days: Collection[date | None] | None = None
    ) -> DataFrame:
        """Return the rows of `history`, partitioned for writing to a `DayPartitionedTable`."""
        sources = self.inputs.correcting(days)
        return apply_corrections_by_day(
            self._appended(days), *sources, self.options.reset_from
        )

    def changed_days(self) -> set[date | None]:
        """Return the days on which the updated history may differ from the existing history.

        Corrections can affect any day, but few days change between runs. Detecting them reads only
        the key and the correctable columns, and avoids rewriting unchanged partitions.

        One changed row is enough to mark a day as changed. For a large history, a sample of
        placements is therefore compared first, followed by all placements on the remaining days.
        """
        appended = self.continuity.admit(self.extract, self.options)
        changed = distinct_days(appended) | self.continuity.replaced_days(self.options)
        candidates = {None, *self.continuity.history_days} - self.skipped_days
        if candidates - changed - {None} and not fits_broadcast(self.inputs.history):
            changed |= self._corrected_days(
                candidates - changed, F.hash(*PLACEMENT_KEY) % _INITIAL_SCAN_SIZE == 0
            )
        return changed | self._corrected_days(candidates - changed, lit(True))

    def _corrected_days(
        self, days: set[date | None], placement_filter: Column
    ) -> set[date | None]:
        existing = self.inputs.history.filter(on_days(days) & placement_filter)
        sources = (
            source.filter(placement_filter) for source in self.inputs.correcting(days)
        )
        corrections = all_corrections(*sources)

        def correct_rows(df: DataFrame) -> DataFrame:
            return apply_corrections(df, corrections, self.options.reset_from)

        return distinct_days(
            changed_rows(
                existing, [*PRICING_COLUMNS, *THIRD_PARTY_COUNT_COLUMNS], correct_rows
            )
        )

    def _appended(self, days: Collection[date | None] | None) -> DataFrame:
        df = append_with_policy(
            self.inputs.history, self.extract, self.continuity, self.options
        )
        return df if days is None else df.filter(on_days(days))


def daily_refresh(
    inputs: Inputs,
    run_date: date,
    options: RunOptions,
    materialize_fn: Keep = materialize,
    stored_days: StoredDays | None = None,
) -> Refresh:
    """Validate one push against history, fill in its missing keys and enrich it.

    Validation runs first, so nothing is written if ``options`` aborts the run. The batch is small
    relative to history and read several times, so it is computed once via ``materialize_fn``.
    """
    if stored_days:
        continuity = Continuity.between(stored_days.present, distinct_days(inputs.feed))
        skipped_days = stored_days.settled - continuity.feed_days
    else:
        continuity = compare_days(inputs.history, inputs.feed)
        skipped_days = frozenset()
    inputs.check(continuity, options)

    # Rows that are about to be replaced must not count as reported, or their keys would be lost.
    retained_history = drop_dates(inputs.history, continuity.replaced_days(options))
    completed_feed = complete_feed(
        inputs.feed,
        inputs.schedule_current,
        retained_history,
        run_date,
        options.fill_from,
    )
    days = batch_days(continuity.feed_days, run_date, options.fill_from) - skipped_days
    batch = materialize_fn(drop_dates(completed_feed, skipped_days))
    extract = materialize_fn(daily_extract(batch, inputs.schedule(options), days))
    return Refresh(inputs, run_date, options, continuity, extract, skipped_days)
