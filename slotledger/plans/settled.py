"""Recognising the days of history on which a run has nothing to do.

A run leaves every past day filled in and corrected. The next run can change such a day only if its
push has rows there, or if the bookings, adjustments or measurements behind the day have changed. So
each run records a checksum of those per day, and the next skips the days whose checksum still
holds. That costs a shuffle of one hash per booking, and spares reading and shuffling history.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import date
from hashlib import blake2b
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, min_by, xxhash64

from slotledger.functions import all_present
from slotledger.operators import Dealer, by_key, task_of, union_by_name
from slotledger.plans.refresh import Inputs
from slotledger.rules import RunOptions
from slotledger.schema import (
    THIRD_PARTY_COUNT_COLUMNS,
    KEY,
    PLACEMENT_KEY,
    PRICING_COLUMNS,
)


def _row_hash(source: str, *columns: str) -> Column:
    # The hash passes over nulls, so it has to be told where they are.
    return xxhash64(lit(source), *PLACEMENT_KEY, *columns, *map(isnull, columns))


def _first_row_hashes(
    rows: DataFrame, source: str, dealer: Dealer = Dealer()
) -> DataFrame:
    """Only each key's first row counts, and not its ``seq``, which every new export renumbers."""
    digest = _row_hash(source, *PRICING_COLUMNS).alias("hash")
    hashes = dealer.deal(rows.filter(all_present(KEY)).select(*KEY, "seq", digest))
    first = min_by("hash", "seq").alias("hash")
    return by_key(hashes, [*task_of(hashes), *KEY]).agg(first).select("dt", "hash")


@dataclass(frozen=True)
class DayChecksums:
    """For each day, by its ordinal, a sum over everything that can fill it in or correct it."""

    sums: Mapping[int, int]
    options: RunOptions

    @classmethod
    def of(cls, inputs: Inputs, options: RunOptions) -> Self:
        """Runs a job, whose result the calendar bounds."""
        measured = inputs.third_party.filter(all_present(KEY))
        booked = inputs.schedule_current.filter(all_present(KEY))
        hashes = union_by_name(
            _first_row_hashes(inputs.adjustments, "adjustments"),
            _first_row_hashes(booked, "bookings", Dealer.of(booked)),
            measured.select(
                "dt",
                _row_hash("measurements", *THIRD_PARTY_COUNT_COLUMNS).alias("hash"),
            ),
        )
        sums = (
            hashes.groupBy("dt").agg(F.sum(col("hash").cast("decimal(20,0)"))).collect()
        )
        return cls({day.toordinal(): int(checksum) for day, checksum in sums}, options)

    def record(self, days: Iterable[date]) -> dict[str, str]:
        """What to store with a history in which ``days`` are filled in and corrected."""
        return {day.isoformat(): self._signature(day) for day in sorted(days)}

    def still_settled(self, recorded: Mapping[str, str]) -> frozenset[date]:
        """The days of an earlier `record` for which nothing has changed since."""
        signatures = {
            date.fromisoformat(day): signature for day, signature in recorded.items()
        }
        return frozenset(
            day for day, old in signatures.items() if old == self._signature(day)
        )

    def _signature(self, day: date) -> str:
        # A booking also calls for a row on the following day.
        sums = self.sums.get(day.toordinal()), self.sums.get(day.toordinal() - 1)
        facts = *sums, self.options.fill_from, self.options.reset_from
        return blake2b(repr(facts).encode(), digest_size=8).hexdigest()
