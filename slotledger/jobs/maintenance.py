"""History maintenance jobs outside the daily run. Each rewrites only the affected day partitions."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from slotledger.functions import all_present, on_days, total
from slotledger.jobs.outputs import Outputs
from slotledger.operators import (
    Dealer,
    by_key,
    changed_rows,
    distinct_days,
    union_by_name,
)
from slotledger.plans.continuity import Continuity
from slotledger.plans.corrections import reconcile_third_party
from slotledger.plans.extract import delivered
from slotledger.plans.merges import repair_attributes, flag_duplicates, upsert_by_key
from slotledger.rules import RunOptions
from slotledger.schema import THIRD_PARTY_COUNT_COLUMNS, KEY
from slotledger.sources.day_table import DayPartitionedTable
from slotledger.sources.scratch import materialize, workspace


def rewrite_days(
    table: DayPartitionedTable,
    base_version: int,
    df: DataFrame,
    days: Collection[date | None],
    **metadata: str,
) -> None:
    """Overwrite ``days`` of ``base_version`` with ``df``, keeping the checksums of other days."""
    rewritten_days = {day.isoformat() for day in days if day}
    checksums = (
        table.version(base_version).note.get("settled", {}) if base_version else {}
    )
    retained_checksums = {
        day: checksum
        for day, checksum in checksums.items()
        if day not in rewritten_days
    }
    table.replace_days(
        df, days, {**metadata, "settled": retained_checksums}, base_version
    )


def append_push(
    table: DayPartitionedTable, push: DataFrame, options: RunOptions = RunOptions()
) -> Continuity:
    """Append one push without enrichment, using the table's schema.

    Existing days come from the current version's metadata, so no stored rows are scanned. If
    ``options`` has no policy for an overlap or gap, `AppendCancelled` is raised before any write.
    """
    base_version = table.current_number()
    continuity = Continuity.between(table.days(), distinct_days(push))
    batch_df = continuity.admit(delivered(push), options)
    days = continuity.feed_days - continuity.kept_days(options)
    rewrite_days(table, base_version, batch_df, days, continuity=continuity.status)
    return continuity


def reconcile_third_party_by_day(
    history: DataFrame, third_party: DataFrame
) -> DataFrame:
    """Run `reconcile_third_party` partitioned for a `DayPartitionedTable`, shuffling each input once."""
    partitioner = Dealer.of(history, third_party.filter(all_present(KEY)))
    return reconcile_third_party(history, third_party, partitioner)


def overlay_changed_days(
    table: DayPartitionedTable, third_party: DataFrame
) -> DataFrame:
    """Update the table's third-party counts and return one summary row per changed day.

    ``rows_changed`` counts the day's changed rows, and each ``*_change`` is a count's net change.
    """
    base_version = table.current_number()
    stored_df = table.read(base_version, distinct_days(third_party))
    changed_df = changed_rows(
        stored_df,
        THIRD_PARTY_COUNT_COLUMNS,
        lambda df: reconcile_third_party_by_day(df, third_party),
    )
    deltas = [
        (total(name) - total(f"before.{name}")).alias(f"{name}_change")
        for name in THIRD_PARTY_COUNT_COLUMNS
    ]
    summary_df = materialize(
        changed_df.groupBy("dt").agg(count("*").alias("rows_changed"), *deltas)
    )

    if days := distinct_days(summary_df):
        reconciled_df = reconcile_third_party_by_day(
            table.read(base_version, days), third_party.filter(on_days(days))
        )
        rewrite_days(table, base_version, reconciled_df, days)
    return summary_df


def repair_history(
    table: DayPartitionedTable, history: DataFrame, schedule: DataFrame
) -> DataFrame:
    """Backfill missing attributes from ``schedule``, publish history and return the repaired rows.

    ``history`` is the table's current version, or its initial data if it has no versions.
    """
    base_version = table.current_number()
    repaired_df, unchanged_df = repair_attributes(history, schedule)
    if not base_version:
        table.commit(
            table.draft(union_by_name(unchanged_df, repaired_df)), base_version
        )
    elif days := distinct_days(repaired_df):
        rewrite_days(
            table,
            base_version,
            union_by_name(unchanged_df.filter(on_days(days)), repaired_df),
            days,
        )
    return repaired_df


def upsert_feed(table: DayPartitionedTable, feed: DataFrame) -> None:
    """Upsert feed rows into the table using `upsert_by_key`."""
    base_version = table.current_number()
    if days := distinct_days(feed.filter(all_present(KEY))):
        rewrite_days(
            table,
            base_version,
            upsert_by_key(table.read(base_version, days), feed),
            days,
        )


def deduplicate_history(outputs: Outputs) -> DataFrame:
    """Deduplicate history using `flag_duplicates`; quarantine and return the removed rows.

    Duplicates are quarantined first, under their source version, so an interrupted job cannot lose
    them. No version is published if there are no duplicate keys.
    """
    table = outputs.history
    base_version = table.current_number()
    rows_per_key = by_key(
        table.read(base_version).filter(all_present(KEY)), KEY
    ).count()
    days = distinct_days(rows_per_key.filter("count > 1"))
    with workspace(outputs.spark) as persist:
        flagged_df = persist(flag_duplicates(table.read(base_version, days), persist))
        is_retained = col("outcome").isin("kept", "unkeyed")
        duplicates_df = outputs.quarantine(
            f"repeats_of_version_{base_version}", flagged_df.filter(~is_retained)
        )
        if days:
            rewrite_days(table, base_version, flagged_df.filter(is_retained), days)
    return duplicates_df
