"""Command-line interface: ``python -m slotledger <command> --help``."""

import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from inspect import signature

from pyspark.sql import DataFrame

from slotledger.audits.refresh import version_change_log
from slotledger.errors import LedgerError
from slotledger.jobs import maintenance
from slotledger.jobs.daily import (
    get_or_init_history,
    redo_corrections,
    roll_back,
    run_catch_up,
    run_daily,
)
from slotledger.jobs.from_files import migrate_history, run_daily_from_files
from slotledger.jobs.outputs import Outputs
from slotledger.jobs.timeline import extend_timeline
from slotledger.plans.layout import LayoutTables
from slotledger.queries.catalog import catalog
from slotledger.queries.common import load_full_schedule
from slotledger.rules import GapPolicy, OverlapPolicy, RunOptions
from slotledger.session import build_session
from slotledger.sources.exports import write_table
from slotledger.sources.files import FileSystem
from slotledger.sources.sheets import (
    COLUMNS_SHEET,
    find_invalid_project_rows,
    read_layout_sheets,
    read_project_sheet,
)
from slotledger.sources.tables import InputTables
from slotledger.sources.working_folder import FEED_NAME, WorkingFolder
from slotledger.streaming import feed, measurements

# Maps each stream name to its streaming source tables and job factory.
_STREAMS = {
    "latest-figures": (
        ["delivery_feed"],
        lambda t, root: feed.LatestMetricsJob(t.spark, root),
    ),
    "replaced-days": (
        ["delivery_feed"],
        lambda t, root: feed.ReplaceDaysJob(t.spark, root, t.history),
    ),
    "live-extract": (
        ["delivery_feed"],
        lambda t, root: feed.FeedEnrichmentJob(t.spark, root, load_full_schedule(t)),
    ),
    "missed-placements": (
        ["delivery_feed"],
        lambda t, root: feed.MissedPlacementsJob(t.spark, root, t.schedule_current),
    ),
    "overlaid-counts": (
        ["third_party"],
        lambda t, root: measurements.ThirdPartyReconciliationJob(
            t.spark, root, t.history
        ),
    ),
    "matched-measurements": (
        ["delivery_feed", "third_party"],
        lambda t, root: measurements.MeasurementMatchJob(t.spark, root),
    ),
    "arrival-monitor": (
        ["third_party"],
        lambda t, root: measurements.ArrivalMonitorJob(t.spark, root),
    ),
}


def _load_tables(folder: str) -> InputTables:
    return InputTables(build_session(), folder)


def _build_options(args: Namespace) -> RunOptions:
    return RunOptions(
        args.on_overlap, args.on_gap, args.strict, schedule_columns=(*args.attach,)
    )


def _load_layout(folder: str) -> LayoutTables:
    tables = _load_tables(folder)
    if FileSystem(tables.spark, folder).exists(f"{folder}/{COLUMNS_SHEET}"):
        return LayoutTables(*read_layout_sheets(tables.spark, folder), by_header=True)
    return LayoutTables(tables.rename_map, tables.export_columns)


def _build_outputs(args: Namespace) -> Outputs:
    layout = _load_layout(args.layout) if args.layout else None
    return Outputs(build_session(), args.output, layout, args.skip_rows)


def _run(args: Namespace) -> None:
    """Apply one day's push from Parquet tables."""
    run_flags = {"extract_only": args.extract_only, "again": args.again}
    run_daily(
        _load_tables(args.inputs),
        _build_outputs(args),
        args.run_date,
        _build_options(args),
        **run_flags,
    )


def _catch_up(args: Namespace) -> None:
    """Apply all pending pushes in date order."""
    run_catch_up(
        _load_tables(args.inputs),
        _build_outputs(args),
        _build_options(args),
        args.until,
    )


def _run_files(args: Namespace) -> None:
    """Apply one day's push from a working folder of GBK CSV files."""
    spark = build_session()
    folder = WorkingFolder(spark, args.folder, args.feed_name)
    projects = read_project_sheet(spark, args.projects)
    outputs = _build_outputs(args)
    dropped_columns = run_daily_from_files(
        folder,
        projects,
        outputs,
        args.run_date,
        _build_options(args),
        keep_further_columns=args.keep_columns,
    )
    outputs.quarantine(
        "projects", find_invalid_project_rows(spark, args.projects), args.run_date
    )
    for name, headers in dropped_columns.items():
        print(
            f"slotledger: columns of {name} left out: {', '.join(headers)}",
            file=sys.stderr,
        )


def _stored(args: Namespace) -> tuple[InputTables, Outputs]:
    tables = _load_tables(args.inputs)
    outputs = Outputs(tables.spark, args.output)
    get_or_init_history(tables, outputs)
    return tables, outputs


def _correct(args: Namespace) -> None:
    """Reapply cost corrections and third-party counts and refresh the report, without a push."""
    redo_corrections(*_stored(args), RunOptions(strict=args.strict))


def _overlay(args: Namespace) -> None:
    """Update only the third-party counts, and show the dates that changed."""
    tables, outputs = _stored(args)
    _show_or_write(
        maintenance.overlay_changed_days(outputs.history, tables.third_party), None
    )


def _append(args: Namespace) -> None:
    """Append one push as is, without enrichment."""
    tables, outputs = _stored(args)
    options = RunOptions(args.on_overlap, args.on_gap)
    maintenance.append_push(outputs.history, tables.push(args.run_date), options)


def _upsert(args: Namespace) -> None:
    """Upsert one push into history by key, instead of overwriting its date partitions."""
    tables, outputs = _stored(args)
    maintenance.upsert_feed(outputs.history, tables.push(args.run_date))


def _repair(args: Namespace) -> None:
    """Backfill history rows that have no schedule attributes."""
    tables, outputs = _stored(args)
    maintenance.repair_history(
        outputs.history, outputs.history.read(), load_full_schedule(tables)
    )


def _deduplicate(args: Namespace) -> None:
    """Deduplicate history by key, and quarantine the removed rows."""
    maintenance.deduplicate_history(Outputs(build_session(), args.output))


def _roll_back(args: Namespace) -> None:
    """Roll back history to an earlier version, and refresh the report."""
    tables = _load_tables(args.inputs)
    roll_back(tables, Outputs(tables.spark, args.output), args.version)


def _versions(args: Namespace) -> None:
    """List history versions, each with the run that created it or the version it restores."""
    for version in Outputs(build_session(), args.output).history.versions():
        metadata = (
            f"{name}={value}"
            for name, value in version.note.items()
            if name != "settled"
        )
        print(version.number, f"days={len(version.days)}", *metadata)


def _compare(args: Namespace) -> None:
    """List the keys that differ between two versions of history."""
    history = Outputs(build_session(), args.output).history
    _show_or_write(version_change_log(history, args.before, args.after), args.save)


def _timeline(args: Namespace) -> None:
    """Merge unprocessed history versions into the timeline."""
    outputs = Outputs(build_session(), args.output)
    extend_timeline(outputs.timeline, outputs.history)


def _migrate(args: Namespace) -> None:
    """Migrate a working folder's CSV history to a versioned table."""
    spark = build_session()
    migrate_history(WorkingFolder(spark, args.folder), Outputs(spark, args.output))


def _stream(args: Namespace) -> None:
    """Run a streaming job to update its tables, once or continuously."""
    tables = _load_tables(args.inputs)
    sources, job_factory = _STREAMS[args.name]
    streams = [tables.stream(source, args.files_per_batch) for source in sources]
    job = job_factory(tables, args.output).run(*streams, interval=args.interval)
    if args.compact:
        job.compact()
    if args.save:
        write_table(job.result(), args.save)


def _show_or_write(result: DataFrame, path: str | None) -> None:
    if path:
        write_table(result, path)
    else:
        result.show(truncate=40)


def _query(args: Namespace) -> None:
    """Run a predefined query, and show or save its result."""
    query = catalog()[args.name]
    date_args = [args.date] if args.date else []
    if len(signature(query).parameters) != 2 + len(date_args):
        raise LedgerError(
            f"{args.name} {'takes no' if date_args else 'needs a'} --date"
        )
    _show_or_write(query(build_session(), args.inputs, *date_args), args.output)


def _list_queries(args: Namespace) -> None:
    """List the predefined queries."""
    for name, query in catalog().items():
        print(f"{name:32}{query.__doc__.splitlines()[0]}")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="slotledger", description="Keep a ledger of ad delivery."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    path_help = {
        "--inputs": "folder of input tables, each named <table>.parquet",
        "--folder": "working folder of GBK CSV files",
        "--projects": "the project status sheet, saved as GBK CSV",
        "--output": "folder to publish to",
    }

    def add_command(
        name: str, action: Callable[[Namespace], None], *required_flags: str
    ) -> ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        command_parser.set_defaults(action=action)
        for flag in required_flags:
            command_parser.add_argument(flag, required=True, help=path_help[flag])
        return command_parser

    run = add_command("run", _run, "--inputs", "--output")
    run.add_argument(
        "--extract-only", action="store_true", help="stop before history changes"
    )
    run.add_argument(
        "--again", action="store_true", help="redo a date that has been applied"
    )

    run_files = add_command(
        "run-files", _run_files, "--folder", "--projects", "--output"
    )
    run_files.add_argument(
        "--feed-name", default=FEED_NAME, help="default: %(default)s"
    )
    run_files.add_argument(
        "--keep-columns", action="store_true", help="carry undeclared columns along"
    )

    catch_up = add_command("catch-up", _catch_up, "--inputs", "--output")
    catch_up.add_argument(
        "--until", type=date.fromisoformat, help="last run date to apply"
    )
    catch_up.set_defaults(on_overlap=OverlapPolicy.REPLACE)

    correct = add_command("correct", _correct, "--inputs", "--output")
    append = add_command("append", _append, "--inputs", "--output")
    upsert = add_command("upsert", _upsert, "--inputs", "--output")

    for subparser in (run, run_files, append, upsert):
        subparser.add_argument(
            "--run-date", type=date.fromisoformat, default=date.today()
        )
    for subparser in (run, run_files, append):
        subparser.add_argument(
            "--on-overlap", choices=list(map(str, OverlapPolicy)), default="cancel"
        )
    for subparser in (run, run_files, append, catch_up):
        default_gap_policy = "continue" if subparser is catch_up else "cancel"
        subparser.add_argument(
            "--on-gap", choices=list(map(str, GapPolicy)), default=default_gap_policy
        )
    for subparser in (run, run_files, catch_up):
        subparser.add_argument(
            "--layout", help="folder with rename_map and export_columns"
        )
        subparser.add_argument(
            "--skip-rows", type=int, default=0, help="leading feed rows to omit"
        )
        subparser.add_argument(
            "--attach", nargs="+", default=[], help="further schedule columns"
        )
    for subparser in (run, run_files, catch_up, correct):
        subparser.add_argument(
            "--strict", action="store_true", help="stop on an unreadable estimate"
        )

    add_command("overlay", _overlay, "--inputs", "--output")
    add_command("repair", _repair, "--inputs", "--output")
    add_command("deduplicate", _deduplicate, "--output")
    add_command("versions", _versions, "--output")
    add_command("timeline", _timeline, "--output")
    add_command("migrate", _migrate, "--folder", "--output")

    rollback = add_command("roll-back", _roll_back, "--inputs", "--output")
    rollback.add_argument("version", type=int, help="the version number to return to")

    compare = add_command("compare", _compare, "--output")
    compare.add_argument("before", type=int, help="version number")
    compare.add_argument("after", type=int, help="version number")

    stream = add_command("stream", _stream, "--inputs", "--output")
    stream.add_argument("name", choices=_STREAMS)
    stream.add_argument(
        "--interval", help="keep running, with a batch every e.g. '5 minutes'"
    )
    stream.add_argument("--files-per-batch", type=int)
    stream.add_argument(
        "--compact", action="store_true", help="then rewrite each day in one piece"
    )
    for subparser in (compare, stream):
        subparser.add_argument("--save", help="store the result here as Parquet")

    query = add_command("query", _query, "--inputs")
    query.add_argument("name", choices=catalog(), metavar="name")
    query.add_argument(
        "--date", type=date.fromisoformat, help="run date or forecast start"
    )
    query.add_argument("--output", help="store the result here as Parquet")

    add_command("list", _list_queries)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Print the error and return 1 if the job needs operator intervention."""
    args = _build_parser().parse_args(argv)
    try:
        args.action(args)
    except LedgerError as error:
        print(f"slotledger: {error}", file=sys.stderr)
        return 1
    return 0
