"""Individual steps of the daily pipeline, each run on full tables to help trace data lineage."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, posexplode
from pyspark.sql.types import DoubleType

from slotledger import functions, operators
from slotledger.functions.cells import split_cells
from slotledger.plans import continuity, corrections, report, schedule
from slotledger.plans.extract import delivered
from slotledger.plans.layout import ExportLayout, LayoutTables
from slotledger.queries.common import KEEP_DAYS, RUN_DATE, load_full_schedule
from slotledger.rules import FILL_START_DATE, RESET_MIN_PROJECT_ID
from slotledger.schema import (
    COST_COLUMNS,
    THIRD_PARTY_COUNT_COLUMNS,
    ESTIMATE_COLUMNS,
    HEADERS,
    KEY,
    METRIC_COLUMNS,
    PLACEMENT_KEY,
    PRICING_COLUMNS,
)
from slotledger.sources.tables import InputTables


def _history_layout(tables: InputTables) -> ExportLayout:
    layout = LayoutTables(tables.rename_map, tables.export_columns)
    return layout.for_columns(tables.history.columns, HEADERS)


def history_in_export_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the history columns listed in the export layout, in layout order."""
    tables = InputTables(spark, data_dir)
    return _history_layout(tables).select(tables.history)


def history_under_export_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename history columns according to the export layout."""
    tables = InputTables(spark, data_dir)
    return operators.rename_by_mapping(tables.history, _history_layout(tables).renames)


def feed_in_history_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the feed to the history schema without enriching it."""
    tables = InputTables(spark, data_dir)
    return operators.conform_to_schema(tables.feed, tables.history.schema)


def schedule_as_residual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the residual defaults used for unbooked days to every schedule row."""
    return operators.with_constants(
        load_full_schedule(InputTables(spark, data_dir)), schedule.UNBOOKED_DEFAULTS
    )


def history_in_fill_period(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Filter history to the date range that a run checks for missed placements."""
    return operators.filter_date_range(
        InputTables(spark, data_dir).history, "dt", FILL_START_DATE, run_date
    )


def feed_of_known_placements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed rows whose placement exists in either schedule."""
    tables = InputTables(spark, data_dir)
    known_placements = operators.distinct_keys(
        load_full_schedule(tables), PLACEMENT_KEY
    ).withColumn("known", lit(True))
    matched, _ = operators.split_unmatched(
        operators.lookup(tables.feed, known_placements, PLACEMENT_KEY), "known"
    )
    return matched


def history_after_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return history with costs and estimates zeroed for newer projects, before restatement."""
    history = InputTables(spark, data_dir).history
    return operators.zero_where(
        history, col("project_id") >= RESET_MIN_PROJECT_ID, PRICING_COLUMNS
    )


def feed_with_zero_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing feed metrics with 0."""
    return operators.fill_missing(InputTables(spark, data_dir).feed, METRIC_COLUMNS)


def active_project_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs of the active projects included in the report."""
    return report.active_projects(InputTables(spark, data_dir).projects)


def feed_with_own_booking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each feed row to the booking for the same placement and date."""
    tables = InputTables(spark, data_dir)
    return operators.join_exact(
        tables.feed, load_full_schedule(tables), KEY, schedule.SCHEDULE_ORDER
    )


def feed_with_first_booking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each feed row to its placement's first booking, including the booking date."""
    tables = InputTables(spark, data_dir)
    bookings = load_full_schedule(tables).withColumnRenamed("dt", "booked_dt")
    return operators.join_first_match(
        tables.feed, bookings, PLACEMENT_KEY, schedule.SCHEDULE_ORDER
    )


def feed_with_best_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich feed rows from same-day bookings, falling back to the placement's first for nulls."""
    tables = InputTables(spark, data_dir)
    return operators.enrich_with_fallback(
        tables.feed,
        load_full_schedule(tables),
        KEY,
        PLACEMENT_KEY,
        schedule.SCHEDULE_ORDER,
        schedule.UNBOOKED_DEFAULTS,
    )


def history_with_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply only the manual adjustments to history."""
    tables = InputTables(spark, data_dir)
    deduped_adjustments = operators.dedup_first(tables.adjustments.drop("remark"), KEY)
    overrides = schedule.with_numeric_estimates(deduped_adjustments)
    return operators.override_rows(
        tables.history,
        overrides,
        KEY,
        PRICING_COLUMNS,
        corrections.OVERRIDE_REQUIRED_COLUMN,
    )


def history_with_agency_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply only the agency-reported counts to history."""
    tables = InputTables(spark, data_dir)
    reported_totals = corrections.third_party_totals(tables.third_party)
    agency_columns = [
        name for name in THIRD_PARTY_COUNT_COLUMNS if name.startswith("agency_")
    ]
    return operators.overlay_cells(tables.history, reported_totals, KEY, agency_columns)


def history_of_listed_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter history to the projects on the status sheet, including inactive ones."""
    tables = InputTables(spark, data_dir)
    return operators.keep_projects(tables.history, tables.projects)


def history_without_feed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history rows that no push would overwrite."""
    tables = InputTables(spark, data_dir)
    return operators.drop_dates(
        tables.history, operators.distinct_days(tables.feed) - {None}
    )


def third_party_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each third-party count by key, keeping zero totals."""
    return operators.sum_by_key(
        InputTables(spark, data_dir).third_party, KEY, THIRD_PARTY_COUNT_COLUMNS
    )


def push_continuity(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Check date continuity between history and one push, returning a single row."""
    tables = InputTables(spark, data_dir)
    return continuity.check_continuity(tables.history, tables.push(run_date))


def first_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each push by key, keeping the first row."""
    return operators.dedup_first(InputTables(spark, data_dir).feed, ["push_dt", *KEY])


def feed_after_first_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed without its first row."""
    return operators.skip_leading_rows(InputTables(spark, data_dir).feed, 1)


def override_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all adjustments (``priority`` 0) with all current bookings (``priority`` 1)."""
    tables = InputTables(spark, data_dir)
    return operators.union_by_name(
        tables.adjustments, tables.schedule_current, rank="priority"
    )


def winning_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve costs and remark per key from the first adjustment, else first current booking."""
    tables = InputTables(spark, data_dir)
    columns = [*KEY, "seq", *COST_COLUMNS, "remark"]
    sources = [
        tables.adjustments.select(columns),
        tables.schedule_current.select(columns),
    ]
    return operators.priority_union(sources, KEY)


def bookings_without_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current schedule keys that are missing from history."""
    tables = InputTables(spark, data_dir)
    return operators.missing_keys(tables.schedule_current, tables.history, KEY)


def days_in_history_and_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates present in both history and the feed."""
    tables = InputTables(spark, data_dir)
    return operators.overlap_dates(tables.history, tables.feed)


def history_with_new_days(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Append one push to history, keeping the existing rows for overlapping dates."""
    tables = InputTables(spark, data_dir)
    push = tables.push(run_date)
    date_comparison = continuity.compare_days(tables.history, push)
    return continuity.append_with_policy(
        tables.history, delivered(push), date_comparison, KEEP_DAYS
    )


def schedule_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each schedule row's channel and the device type derived from it."""
    device_type = functions.device_type(col("media_type")).alias("device_type")
    full_schedule = load_full_schedule(InputTables(spark, data_dir))
    return full_schedule.select(
        schedule.schedule_origin(), "seq", "media_type", device_type
    )


def history_report_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each history row's channel and the reporting channel it maps to."""
    report_channel = functions.collapse_media_type(col("media_type")).alias(
        "report_media_type"
    )
    return InputTables(spark, data_dir).history.select(
        *KEY, "media_type", report_channel
    )


def date_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored CSV cells that parse as dates, with their 1-based column positions."""
    cells = posexplode(split_cells(col("line_text"))).alias("place", "raw_text")
    return (
        InputTables(spark, data_dir)
        .csv_lines.select("file_path", "line_no", cells)
        .withColumns(
            {"place": col("place") + 1, "dt": functions.coerce_date(col("raw_text"))}
        )
        .dropna(subset=["dt"])
    )


def expected_deliveries(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the keys expected in history by ``run_date``: each booked day and the day after."""
    expected = schedule.expected_keys(
        InputTables(spark, data_dir).schedule_current, run_date
    )
    return operators.distinct_keys(expected, KEY)


def history_reported_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each history row's third-party counts, replacing 0 (not reported) with null."""
    counts = [
        functions.zero_to_null(col(name)).alias(name)
        for name in THIRD_PARTY_COUNT_COLUMNS
    ]
    return InputTables(spark, data_dir).history.select(*KEY, *counts)


def estimates_without_placeholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current schedule's estimates as strings, replacing placeholders with ``0``."""
    cleaned = [
        functions.clean_placeholder(col(name)).alias(name) for name in ESTIMATE_COLUMNS
    ]
    return InputTables(spark, data_dir).schedule_current.select("seq", *KEY, *cleaned)


def numeric_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the current schedule's estimates to double; unparseable values become null."""
    estimates = estimates_without_placeholders(spark, data_dir)
    return operators.cast_numeric(
        estimates, dict.fromkeys(ESTIMATE_COLUMNS, DoubleType()), strict=False
    )
