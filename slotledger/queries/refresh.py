"""Queries for the end-to-end daily job and its individual stages."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from slotledger.functions import totals
from slotledger.jobs import daily
from slotledger.jobs.daily import current_history, run_catch_up, run_daily
from slotledger.jobs.export import export_extract
from slotledger.jobs.outputs import Outputs
from slotledger.operators import select_columns, union_by_name
from slotledger.plans import corrections, estimates, extract, report, schedule
from slotledger.plans.layout import LayoutTables
from slotledger.queries.common import (
    KEEP_DAYS,
    REPLACE_DAYS,
    RUN_DATE,
    run_two_days,
    load_full_schedule,
    create_scratch_outputs,
)
from slotledger.sources.exports import read_csv_export
from slotledger.sources.scratch import materialize, workspace
from slotledger.sources.tables import InputTables


def daily_refresh(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the daily job, replacing overlapping days, and return the updated history."""
    outputs = create_scratch_outputs(spark)
    run_daily(InputTables(spark, data_dir), outputs, run_date, REPLACE_DAYS)
    return outputs.history.read()


def daily_refresh_keep_stored(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the daily job, keeping days already loaded, and return the updated history."""
    outputs = create_scratch_outputs(spark)
    run_daily(InputTables(spark, data_dir), outputs, run_date, KEEP_DAYS)
    return outputs.history.read()


def daily_refresh_restart(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Stop the job after the extract, rerun it twice, and return daily totals per output."""
    root = create_scratch_outputs(spark).root
    for extract_only in (True, False, False):
        tables = InputTables(spark, data_dir)
        outputs = Outputs(spark, root)
        run_daily(tables, outputs, run_date, REPLACE_DAYS, extract_only=extract_only)

    output_dfs = {
        "extract": read_csv_export(spark, outputs.extract_path(run_date)),
        "history": outputs.history.read(),
        "report": read_csv_export(spark, outputs.report_path),
    }
    combined_df = union_by_name(
        *(df.withColumn("output_name", lit(name)) for name, df in output_dfs.items())
    )
    return combined_df.groupBy("output_name", "dt").agg(
        count("*").alias("row_count"),
        *totals("impressions", "agency_impressions", "actual_cost")
    )


def next_day_refresh(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run two consecutive daily jobs; the second rewrites only the days that changed."""
    outputs = create_scratch_outputs(spark)
    run_two_days(InputTables(spark, data_dir), outputs, run_date)
    return outputs.history.read()


def roll_back_refresh(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run two consecutive daily jobs, roll back the second, and return the restored history."""
    tables = InputTables(spark, data_dir)
    outputs = create_scratch_outputs(spark)
    run_two_days(tables, outputs, run_date)
    daily.roll_back(tables, outputs, 1)
    return outputs.history.read()


def catch_up_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all feed pushes in date order and return the final history."""
    tables = InputTables(spark, data_dir)
    outputs = create_scratch_outputs(spark)
    run_catch_up(tables, outputs)
    return current_history(tables, outputs)


def catch_up_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all feed pushes in date order and return the exported extracts."""
    extracts = run_catch_up(InputTables(spark, data_dir), create_scratch_outputs(spark))
    return select_columns(extracts, list(dict.fromkeys(["push_dt", *extracts.columns])))


def redo_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store history and reapply corrections without a push; return the new history and report."""
    tables = InputTables(spark, data_dir)
    outputs = create_scratch_outputs(spark)
    daily.redo_corrections(tables, outputs)
    history = outputs.history.read()
    output_dfs = {
        "history": history,
        "report": report.active_report(history, tables.projects),
    }
    tagged_dfs = (
        df.select(lit(name).alias("output_name"), "*")
        for name, df in output_dfs.items()
    )
    return union_by_name(*tagged_dfs)


def _build_completed_feed(tables: InputTables, run_date: date) -> DataFrame:
    push = tables.push(run_date)
    return extract.complete_feed(
        push, tables.schedule_current, tables.history, run_date
    )


def complete_feed(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Deduplicate one push and add zero-filled rows for unreported bookings."""
    return _build_completed_feed(InputTables(spark, data_dir), run_date)


def daily_extract(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Build the daily extract from one push and quarantine the rejected feed rows."""
    tables = InputTables(spark, data_dir)
    with workspace(spark) as persist:
        feed_df = persist(_build_completed_feed(tables, run_date))
        extract_df = materialize(
            extract.daily_extract(feed_df, load_full_schedule(tables))
        )
    rejected_df = extract.set_aside(tables.push(run_date), extract_df)
    create_scratch_outputs(spark).quarantine("feed_rows", rejected_df, run_date)
    return extract_df


def extract_export(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Export the extract in the stored layout, skipping the first feed row; return column stats."""
    tables = InputTables(spark, data_dir)
    layout = LayoutTables(tables.rename_map, tables.export_columns)
    outputs = create_scratch_outputs(spark, layout=layout, skip_rows=1)
    with workspace(spark) as persist:
        extract_df = extract.daily_extract(
            persist(_build_completed_feed(tables, run_date)), load_full_schedule(tables)
        )
        column_stats = export_extract(
            extract_df, tables.push(run_date), outputs, run_date
        )
    return tables.export_columns.join(column_stats, "export_name", "left").select(
        "col_no", "export_name", "source_column", "row_count", "filled_cells", "total"
    )


def effective_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated schedule used for enrichment, with one row per key."""
    return schedule.effective_schedule(load_full_schedule(InputTables(spark, data_dir)))


def cost_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the adjustment or booking used to restate each key."""
    tables = InputTables(spark, data_dir)
    return corrections.cost_overrides(tables.adjustments, tables.schedule_current)


def restate_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate costs and estimates across the full history and quarantine unparseable estimates."""
    tables = InputTables(spark, data_dir)
    sources = {
        "adjustments": tables.adjustments,
        "schedule_current": tables.schedule_current,
    }
    create_scratch_outputs(spark).quarantine(
        "estimates", estimates.unreadable_estimates(**sources)
    )
    return corrections.restate_costs(tables.history, **sources)


def third_party_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the agency and publisher counts per key."""
    return corrections.third_party_totals(InputTables(spark, data_dir).third_party)


def reconcile_third_party(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full history updated with the agency and publisher counts."""
    tables = InputTables(spark, data_dir)
    return corrections.reconcile_third_party(tables.history, tables.third_party)


def active_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return the history rows of active projects."""
    tables = InputTables(spark, data_dir)
    report_df = materialize(report.active_report(tables.history, tables.projects))
    create_scratch_outputs(spark).write_report(report_df)
    return report_df


def unreadable_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unparseable estimate values that would fail a run in strict mode."""
    tables = InputTables(spark, data_dir)
    return estimates.unreadable_estimates(
        schedule_history=tables.schedule_history,
        schedule_current=tables.schedule_current,
        adjustments=tables.adjustments,
    )
