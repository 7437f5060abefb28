"""Queries that write and update the history table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from slotledger.audits import refresh
from slotledger.functions import all_present, day_literal, totals
from slotledger.jobs import maintenance
from slotledger.jobs.daily import get_or_init_history, run_catch_up
from slotledger.jobs.timeline import extend_timeline
from slotledger.operators import union_by_name
from slotledger.plans.corrections import reconcile_third_party
from slotledger.plans.merges import upsert_by_key
from slotledger.queries.common import (
    REPLACE_DAYS,
    RUN_DATE,
    run_two_days,
    load_full_schedule,
    create_scratch_outputs,
)
from slotledger.schema import THIRD_PARTY_COUNT_COLUMNS, HEADERS, KEY
from slotledger.sources.day_table import write_snapshot
from slotledger.sources.exports import read_csv_export, write_csv
from slotledger.sources.scratch import scratch_path
from slotledger.sources.tables import InputTables


def append_replace_days(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Write history, overwrite the date partitions present in one push, and return the table."""
    tables = InputTables(spark, data_dir)
    table = write_snapshot(tables.history, scratch_path(spark, "history"))
    maintenance.append_push(table, tables.push(run_date), REPLACE_DAYS)
    return table.read()


def history_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish history before and after third-party reconciliation; total each version by day."""
    tables = InputTables(spark, data_dir)
    table = write_snapshot(tables.history, scratch_path(spark, "history"))
    current_version = table.publish(
        reconcile_third_party(table.read(), tables.third_party)
    )
    version_numbers = [version.number for version in table.versions()]
    versions = union_by_name(
        *(table.read(n).withColumn("version_no", lit(n)) for n in version_numbers)
    )
    is_current = (col("version_no") == current_version.number).alias("is_current")
    return versions.groupBy("version_no", "dt", is_current).agg(
        count("*").alias("row_count"), *totals(*THIRD_PARTY_COUNT_COLUMNS)
    )


def history_key_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all pushes into history by key, then write and return the result."""
    tables = InputTables(spark, data_dir)
    merged = upsert_by_key(tables.history, tables.feed)
    return write_snapshot(merged, scratch_path(spark, "history")).read()


def overlay_changed_days(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Write history with counts known before ``run_date``, then apply later ones incrementally."""
    tables = InputTables(spark, data_dir)
    received_date = col("received_at").cast("date")
    prior_counts = tables.third_party.filter(
        received_date.isNull() | (received_date < day_literal(run_date))
    )
    initial_history = maintenance.reconcile_third_party_by_day(
        tables.history, prior_counts
    )
    table = write_snapshot(initial_history, scratch_path(spark, "history"))
    return maintenance.overlay_changed_days(table, tables.third_party)


def repair_history_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing attributes from the schedule, publish history and return repaired rows."""
    tables = InputTables(spark, data_dir)
    table = create_scratch_outputs(spark).history
    return maintenance.repair_history(table, tables.history, load_full_schedule(tables))


def deduplicate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write history, deduplicate it by key, and return every original row with its outcome."""
    outputs = create_scratch_outputs(spark)
    table = get_or_init_history(InputTables(spark, data_dir), outputs)
    removed_duplicates = maintenance.deduplicate_history(outputs)
    outcome = when(all_present(KEY), "kept").otherwise("unkeyed")
    return union_by_name(
        table.read().withColumn("outcome", outcome), removed_duplicates
    )


def version_change_log(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Write history and run two daily loads; return their diff and that of a one-run rollback."""
    tables = InputTables(spark, data_dir)
    outputs = create_scratch_outputs(spark)
    table = get_or_init_history(tables, outputs)
    run_two_days(tables, outputs, run_date)
    return union_by_name(
        *(refresh.version_change_log(table, *versions) for versions in ((1, 3), (3, 2)))
    )


def history_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write history, apply every push, and build an SCD Type 2 timeline from all versions."""
    tables = InputTables(spark, data_dir)
    outputs = create_scratch_outputs(spark)
    table = get_or_init_history(tables, outputs)
    run_catch_up(tables, outputs)
    extend_timeline(outputs.timeline, table)
    return outputs.timeline.read()


def history_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write history as a snapshot partitioned by date, and read it back."""
    return write_snapshot(
        InputTables(spark, data_dir).history, scratch_path(spark, "history")
    ).read()


def history_as_csv(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Export history as dated, GBK-encoded CSV files with Chinese headers, and read them back."""
    history = InputTables(spark, data_dir).history
    output_dir = scratch_path(spark, "outputs")
    path = write_csv(
        history, f"{output_dir}/history", run_date=run_date, headers=HEADERS
    )
    return read_csv_export(spark, path)
