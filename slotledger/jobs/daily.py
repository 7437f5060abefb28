"""Daily load, catch-up, correction and rollback jobs over Parquet inputs.

All jobs start from the current version in the output directory or, if there is none, from the
read-only input table ``delivery_history``. Each version records the run date that produced it, and
the report records its history version and active projects. A restarted job uses this metadata to
skip completed work.
"""

from datetime import date
from functools import cache, partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from slotledger.errors import MissingInput
from slotledger.functions import day_literal, on_days
from slotledger.jobs.maintenance import rewrite_days
from slotledger.jobs.outputs import Outputs
from slotledger.jobs.timeline import history_as_of
from slotledger.operators import (
    changed_rows,
    conform_to_schema,
    distinct_days,
    distinct_keys,
)
from slotledger.plans.backlog import Pushes, backlog_extracts, push_days
from slotledger.plans.continuity import Continuity
from slotledger.plans.corrections import apply_corrections
from slotledger.plans.extract import daily_extract, set_aside
from slotledger.plans.refresh import Inputs, Refresh, StoredDays, daily_refresh
from slotledger.plans.report import active_checksum, active_report
from slotledger.plans.settled import DayChecksums
from slotledger.rules import GapPolicy, OverlapPolicy, RunOptions
from slotledger.schema import THIRD_PARTY_COUNT_COLUMNS, KEY, PRICING_COLUMNS
from slotledger.session import run_concurrently
from slotledger.sources.day_table import DayPartitionedTable, StagedWrite
from slotledger.sources.exports import read_export_note
from slotledger.sources.scratch import Keep, materialize, workspace
from slotledger.sources.tables import InputTables


def run_daily(
    tables: InputTables,
    outputs: Outputs,
    run_date: date,
    options: RunOptions = RunOptions(),
    *,
    extract_only: bool = False,
    again: bool = False,
) -> None:
    """Apply the push for ``run_date`` and publish its extract, a history version and the report.

    The job is idempotent: an interrupted run can be retried, and a completed run is skipped.

    Args:
        tables: The input tables.
        outputs: The output locations and export settings.
        run_date: The date the push arrived.
        options: Run options, including the overlap and gap policies.
        extract_only: Stop after the extract, so that it can be checked before history changes.
        again: Rerun even if this date has been applied, for example after fixing an input.

    Raises:
        MissingInput: The feed has no push for ``run_date``.
        AppendCancelled: The push overlaps history or leaves a gap, and no policy allows that.
    """
    if again or run_date not in applied_run_dates(outputs.history):
        _apply_push(tables, outputs, run_date, options, extract_only)
    if not extract_only:
        _publish_report(tables, outputs, options)


def run_catch_up(
    tables: InputTables,
    outputs: Outputs,
    options: RunOptions = RunOptions(OverlapPolicy.REPLACE, GapPolicy.CONTINUE),
    until: date | None = None,
) -> DataFrame:
    """Apply all pending pushes in date order, up to and including ``until`` if given.

    If earlier runs skipped a push, subsequent pushes are reapplied so that the latest values take
    precedence. Their existing extracts are not overwritten.

    Each push overwrites its day partitions, has its extract exported, and is then committed as a
    separate history version that records its continuity status. The report is written once, at the
    end. Returns the appended rows, tagged with ``push_dt``.
    """
    if options.on_overlap is not OverlapPolicy.REPLACE:
        raise ValueError(
            "a backlog can only be worked off by replacing overlapping days"
        )
    base_version = outputs.history.current_number()
    applied_dates = applied_run_dates(outputs.history)
    pushes = push_days(
        tables.feed.filter(col("push_dt") <= day_literal(until or date.max))
    )
    start_date = min(pushes.keys() - applied_dates, default=None)
    pending = {
        run_date: days
        for run_date, days in pushes.items()
        if start_date and run_date >= start_date
    }

    history = current_history(tables, outputs)
    inputs = Inputs.from_tables(
        tables, _filter_by_push_dates(tables.feed, *pending), history, options
    )
    if pending:
        extracts = _apply_backlog(outputs, inputs, pending, options, base_version)
    else:
        extracts = daily_extract(inputs.feed.drop("seq"), inputs.schedule(options))
    _publish_report(tables, outputs, options)
    return extracts


def redo_corrections(
    tables: InputTables, outputs: Outputs, options: RunOptions = RunOptions()
) -> None:
    """Refresh costs, third-party counts and the report without loading a push.

    Only changed day partitions are rewritten. If there are none, no version is published, and the
    report is replaced only if the active projects have changed.
    """
    base = get_or_init_history(tables, outputs).current()
    inputs = Inputs.from_tables(tables, None, outputs.history.read(base.number))
    inputs.check(Continuity.between(base.days, ()), options)
    up_to_date_days = DayChecksums.of(inputs, options).still_settled(
        base.note.get("settled", {})
    )

    def correct_rows(days: set[date | None], df: DataFrame) -> DataFrame:
        return apply_corrections(df, inputs.corrections(days), options.reset_from)

    candidate_days = base.days.keys() - up_to_date_days
    stored_df = outputs.history.read(base.number, candidate_days)
    changed_days, _ = run_concurrently(
        tables.spark,
        lambda: distinct_days(
            changed_rows(
                stored_df,
                PRICING_COLUMNS + THIRD_PARTY_COUNT_COLUMNS,
                partial(correct_rows, candidate_days),
            )
        ),
        lambda: outputs.quarantine("estimates", inputs.unreadable_estimates()),
    )
    if changed_days:
        corrected_df = correct_rows(
            changed_days, outputs.history.read(base.number, changed_days)
        )
        rewrite_days(outputs.history, base.number, corrected_df, changed_days)
    _publish_report(tables, outputs, options)


def roll_back(
    tables: InputTables,
    outputs: Outputs,
    version: int,
    options: RunOptions = RunOptions(),
) -> None:
    """Restore history to ``version`` as a new version and republish the report.

    Later pushes then count as unapplied, so once they are fixed, a daily or catch-up run reapplies
    them and re-exports their extracts. Rolled-back versions remain readable and can be restored.

    The new version reuses the target version's files. Only partitions whose files have expired are
    rebuilt from the timeline. If it lacks the version, `MissingInput` is raised and nothing changes.
    """
    table = outputs.history
    target = table.version(version)
    base = table.current()
    if version not in (base.number, base.note.get("restores")):
        expired_days = table.lost_days(version)
        source_df = (
            history_as_of(outputs.timeline, version)
            if expired_days
            else table.read(version, expired_days)
        )
        staged_write = table.draft(
            conform_to_schema(source_df.filter(on_days(expired_days)), target.schema),
            expired_days,
        )
        metadata = {"restores": version, "settled": target.note.get("settled", {})}
        table.commit(staged_write, base.number, metadata, onto=version)
    _publish_report(tables, outputs, options)


def current_history(tables: InputTables, outputs: Outputs) -> DataFrame:
    """Return the latest published history, or the input table before the first run."""
    return (
        outputs.history.read() if outputs.history.current_number() else tables.history
    )


def get_or_init_history(tables: InputTables, outputs: Outputs) -> DayPartitionedTable:
    """Return the history table, initializing it from the input table if it has no versions."""
    if not outputs.history.current_number():
        outputs.history.commit(outputs.history.draft_copy(tables.history), 0)
    return outputs.history


def applied_run_dates(history: DayPartitionedTable) -> set[date]:
    """Return the committed run dates, excluding those after which an older push was applied."""
    applied_dates: set[date] = set()
    for run_date in _recorded_run_dates(history):
        applied_dates = {day for day in applied_dates if day < run_date} | {run_date}
    return applied_dates


def _recorded_run_dates(history: DayPartitionedTable) -> list[date]:
    """Return the current version's run dates in commit order, excluding rolled-back runs."""
    entries, version = [], history.current_number()
    while version:
        entries.append(history.version(version).note)
        version = entries[-1].get("restores", version - 1)
    return [
        date.fromisoformat(entry["run_date"])
        for entry in reversed(entries)
        if "run_date" in entry
    ]


def _build_run_metadata(
    run_date: date, continuity: Continuity, checksums: dict[str, str]
) -> dict[str, Any]:
    return {
        "run_date": run_date.isoformat(),
        "continuity": continuity.status,
        "settled": checksums,
    }


def _filter_by_push_dates(df: DataFrame, *run_dates: date) -> DataFrame:
    return df.filter(on_days(run_dates, "push_dt"))


def _apply_backlog(
    outputs: Outputs,
    inputs: Inputs,
    pushes: Pushes,
    options: RunOptions,
    base_version: int,
) -> DataFrame:
    table = outputs.history
    stored_days = distinct_days(inputs.history)
    first_continuity = Continuity.between(stored_days, pushes[min(pushes)])
    inputs.check(first_continuity, options)
    with workspace(outputs.spark) as persist:
        extracts = materialize(backlog_extracts(inputs, pushes, options, persist))
        staged_writes, checksums = run_concurrently(
            outputs.spark,
            lambda: _stage_backlog(
                outputs, inputs, pushes, extracts, first_continuity, options, persist
            ),
            lambda: DayChecksums.of(inputs, options),
        )
    exported_dates = _recorded_run_dates(table)
    for (run_date, days), staged_write in zip(
        pushes.items(), staged_writes, strict=True
    ):
        continuity = Continuity.between(stored_days, days)
        continuity.enforce(options)
        if run_date not in exported_dates:
            push_dfs = (
                _filter_by_push_dates(df, run_date).drop("push_dt")
                for df in (extracts, inputs.feed)
            )
            outputs.write_extract(*push_dfs, run_date)
        checksums_by_day = checksums.record(continuity.settled_days(run_date, options))
        version = table.commit(
            staged_write,
            base_version,
            _build_run_metadata(run_date, continuity, checksums_by_day),
        )
        base_version = version.number
        stored_days = version.days
    return extracts


def _apply_push(
    tables: InputTables,
    outputs: Outputs,
    run_date: date,
    options: RunOptions,
    extract_only: bool,
) -> None:
    """Write the extract and stage the new history concurrently, then commit the history version."""
    table = outputs.history
    push = tables.push(run_date)
    if push.isEmpty():
        raise MissingInput(f"the feed has no push for {run_date}")
    base = table.current()
    inputs = Inputs.from_tables(tables, push, current_history(tables, outputs), options)
    get_checksums = cache(lambda: DayChecksums.of(inputs, options))
    stored_days = None
    if base:
        stored_days = StoredDays(
            base.days, get_checksums().still_settled(base.note.get("settled", {}))
        )

    with workspace(tables.spark) as persist:
        refresh = daily_refresh(inputs, run_date, options, persist, stored_days)
        if extract_only:
            outputs.write_batch(refresh)
            return
        staged_write, checksums_by_day, _ = run_concurrently(
            tables.spark,
            lambda: _stage_history(table, refresh),
            lambda: get_checksums().record(
                refresh.continuity.settled_days(run_date, options)
            ),
            lambda: outputs.write_batch(refresh),
        )
    table.commit(
        staged_write,
        base.number if base else 0,
        _build_run_metadata(run_date, refresh.continuity, checksums_by_day),
    )


def _stage_history(table: DayPartitionedTable, refresh: Refresh) -> StagedWrite:
    """Stage the full history on the initial load, and only the changed partitions afterwards."""
    if not table.current_number():
        return table.draft(refresh.history_to_store())
    days = refresh.changed_days()
    return table.draft(refresh.history_to_store(days), days)


def _stage_backlog(
    outputs: Outputs,
    inputs: Inputs,
    pushes: Pushes,
    extracts: DataFrame,
    first_continuity: Continuity,
    options: RunOptions,
    persist: Keep,
) -> list[StagedWrite]:
    """Stage the changes for each push.

    Only the first push needs to correct existing rows, since corrections are idempotent.
    """
    spark, table = outputs.spark, outputs.history
    first_date, *remaining_dates = pushes

    def stage_first() -> StagedWrite:
        extract = _filter_by_push_dates(extracts, first_date)
        return _stage_history(
            table, Refresh(inputs, first_date, options, first_continuity, extract)
        )

    def stage_remaining() -> list[StagedWrite]:
        remaining_df = _filter_by_push_dates(extracts, *remaining_dates)
        corrections = inputs.corrections(distinct_days(remaining_df))
        corrected_df = apply_corrections(remaining_df, corrections, options.reset_from)
        corrected_df = persist(corrected_df.sortWithinPartitions("push_dt"))

        def stage_push(run_date: date) -> StagedWrite:
            push_df = _filter_by_push_dates(corrected_df, run_date)
            return table.draft(
                conform_to_schema(push_df, inputs.history.schema), pushes[run_date]
            )

        return run_concurrently(
            spark, *(partial(stage_push, run_date) for run_date in remaining_dates)
        )

    def write_quarantine() -> None:
        rejected_df = persist(set_aside(inputs.feed, distinct_keys(extracts, KEY)))
        for run_date in pushes:
            outputs.quarantine(
                "feed_rows", _filter_by_push_dates(rejected_df, run_date), run_date
            )
        outputs.quarantine("estimates", inputs.unreadable_estimates(), max(pushes))

    first_write, remaining_writes, _ = run_concurrently(
        spark, stage_first, stage_remaining, write_quarantine
    )
    return [first_write, *remaining_writes]


def _publish_report(tables: InputTables, outputs: Outputs, options: RunOptions) -> None:
    metadata = {
        "history_version": outputs.history.current_number(),
        "active_projects": active_checksum(tables.projects, options.active_statuses),
    }
    if read_export_note(outputs.spark, outputs.report_path) != metadata:
        history = current_history(tables, outputs)
        outputs.write_report(
            active_report(history, tables.projects, options.active_statuses), metadata
        )
