"""Audits of the feed, the schedule, history, the input files and the daily run."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from slotledger.audits import costs, feed, files, history, refresh, schedule
from slotledger.plans.refresh import Inputs
from slotledger.queries.common import (
    REPLACE_DAYS,
    RUN_DATE,
    load_full_schedule,
    create_scratch_outputs,
)
from slotledger.sources.csv_files import rejected_lines
from slotledger.sources.exports import write_table
from slotledger.sources.scratch import workspace
from slotledger.sources.tables import InputTables
from slotledger.sources.working_folder import FORMATS


def feed_continuity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each push overlaps, continues or leaves a gap after previously loaded data."""
    tables = InputTables(spark, data_dir)
    return feed.feed_continuity(tables.feed, tables.history)


def append_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the effect of each append policy on history, for each push.

    The policy is enforced by `slotledger.jobs.maintenance.append_push`.
    """
    tables = InputTables(spark, data_dir)
    return feed.append_options(tables.feed, tables.history)


def overlap_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the days on which each push overlaps history, and the data an overwrite would lose."""
    tables = InputTables(spark, data_dir)
    return feed.overlap_days(tables.feed, tables.history)


def unmatched_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the feed rows excluded from every extract, partitioned by push."""
    tables = InputTables(spark, data_dir)
    unmatched = feed.unmatched_deliveries(tables.feed, load_full_schedule(tables))
    return write_table(
        unmatched, create_scratch_outputs(spark).quarantine_path("feed_rows"), "push_dt"
    )


def feed_discarded_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report feed rows dropped by deduplication, and whether they differ from the retained row."""
    return feed.discarded_duplicates(InputTables(spark, data_dir).feed)


def feed_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much each push revises the daily metrics from earlier pushes."""
    return feed.feed_revisions(InputTables(spark, data_dir).feed)


def history_day_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit history by day for missing dates, duplicate keys, missing IDs and invalid values."""
    return history.day_audit(InputTables(spark, data_dir).history)


def missing_history_keys(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the expected date ranges that are missing from history."""
    tables = InputTables(spark, data_dir)
    return history.missing_date_ranges(
        tables.schedule_current, tables.history, run_date
    )


def orphan_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the adjustments and measurements with no matching history row."""
    tables = InputTables(spark, data_dir)
    return history.orphan_corrections(
        tables.history, adjustments=tables.adjustments, third_party=tables.third_party
    )


def unmonitored_placements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the booked placements that were never measured by first-party tracking."""
    tables = InputTables(spark, data_dir)
    return history.unmonitored_placements(
        tables.schedule_current, tables.history, tables.third_party
    )


def schedule_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys that are booked more than once with conflicting terms."""
    return schedule.schedule_conflicts(load_full_schedule(InputTables(spark, data_dir)))


def stale_fallbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unbooked delivery days attributed to a channel that the placement no longer uses."""
    tables = InputTables(spark, data_dir)
    return schedule.stale_fallbacks(tables.history, load_full_schedule(tables))


def shared_slot_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the slots booked for multiple projects on the same day."""
    return schedule.shared_slot_days(InputTables(spark, data_dir).schedule_current)


def booking_conflict_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the groups of projects connected by shared slot-days."""
    return schedule.booking_conflict_groups(
        InputTables(spark, data_dir).schedule_current
    )


def refresh_change_log(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the keys that a daily run inserts, updates or deletes."""
    tables = InputTables(spark, data_dir)
    inputs = Inputs.from_tables(tables, tables.push(run_date), tables.history)
    return refresh.refresh_change_log(inputs, run_date, REPLACE_DAYS)


def refresh_control_totals(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute control totals that account for every feed and history row in a daily run."""
    tables = InputTables(spark, data_dir)
    push = tables.push(run_date)
    return refresh.control_totals(
        push, tables.history, load_full_schedule(tables), run_date
    )


def restatement_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down a restatement's change in actual cost by project, month and cause."""
    tables = InputTables(spark, data_dir)
    return refresh.restatement_bridge(
        tables.history, tables.adjustments, tables.schedule_current
    )


def booked_cost_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report discrepancies between cost in history and booked cost, by project and month."""
    tables = InputTables(spark, data_dir)
    return costs.booked_cost_reconciliation(
        tables.history,
        tables.schedule_history,
        tables.schedule_current,
        tables.adjustments,
    )


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the stored lines of all input files, then quarantine and return the invalid ones."""
    with workspace(spark) as materialize_fn:
        rejected = rejected_lines(
            InputTables(spark, data_dir).csv_lines, FORMATS, materialize_fn
        )
        return create_scratch_outputs(spark).quarantine("lines", rejected)


def file_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each input file's header differs from the expected header."""
    return files.header_drift(InputTables(spark, data_dir).csv_lines, FORMATS)
