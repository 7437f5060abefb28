"""Reporting queries over delivery history."""

from pyspark.sql import DataFrame, SparkSession

from slotledger.plans.report import active_report
from slotledger.queries.common import load_full_schedule
from slotledger.reports import inventory, placements, projects
from slotledger.sources.tables import InputTables


def project_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivery, cost and efficiency per active project, day and channel."""
    tables = InputTables(spark, data_dir)
    return projects.project_daily_report(active_report(tables.history, tables.projects))


def project_pacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each project's cumulative delivery and spend with its estimates."""
    return projects.project_pacing(InputTables(spark, data_dir).history)


def residual_traffic_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute residual traffic as a share of each project's delivery."""
    return projects.residual_traffic_share(InputTables(spark, data_dir).history)


def flight_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cost and delivery per flight (a sequence of consecutive booked days)."""
    tables = InputTables(spark, data_dir)
    return placements.flight_delivery(load_full_schedule(tables), tables.history)


def measurement_discrepancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find placements where third-party counts differ from first-party counts by more than 10%."""
    tables = InputTables(spark, data_dir)
    return placements.measurement_discrepancies(tables.history, tables.third_party)


def delivery_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find booked days with abnormally high or low impressions."""
    return placements.delivery_anomalies(InputTables(spark, data_dir).history)


def delivery_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals and subtotals by month, device and channel."""
    return inventory.delivery_rollup(InputTables(spark, data_dir).history)


def top_slots_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 slots by clicks for each month and channel."""
    return inventory.top_slots_by_channel(InputTables(spark, data_dir).history)


def approx_inventory_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct delivering slots and placements over trailing 7- and 28-day windows."""
    return inventory.inventory_reach(InputTables(spark, data_dir).history)


def approx_cpm_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate CPM (cost per thousand impressions) quantiles by month and channel."""
    return inventory.cpm_quantiles(InputTables(spark, data_dir).history)
