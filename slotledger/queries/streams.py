"""Queries that run each streaming job over all available input files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from slotledger.functions import totals
from slotledger.queries.common import load_full_schedule
from slotledger.sources.scratch import scratch_path
from slotledger.sources.tables import InputTables
from slotledger.streaming.feed import (
    LatestMetricsJob,
    FeedEnrichmentJob,
    MissedPlacementsJob,
    ReplaceDaysJob,
)
from slotledger.streaming.measurements import (
    ArrivalMonitorJob,
    MeasurementMatchJob,
    ThirdPartyReconciliationJob,
)


def stream_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest metrics for each key."""
    job = LatestMetricsJob(spark, scratch_path(spark, "stream"))
    return job.run(InputTables(spark, data_dir).stream("delivery_feed")).result()


def stream_replace_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the dates in every push, then return each date's source push and totals."""
    tables = InputTables(spark, data_dir)
    job = ReplaceDaysJob(spark, scratch_path(spark, "stream"), tables.history)
    by_day = job.run(tables.stream("delivery_feed")).result().groupBy("dt", "push_dt")
    return by_day.agg(count("*").alias("row_count"), *totals("impressions", "clicks"))


def stream_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of every push, enriched with schedule attributes."""
    tables = InputTables(spark, data_dir)
    job = FeedEnrichmentJob(
        spark, scratch_path(spark, "stream"), load_full_schedule(tables)
    )
    return job.run(tables.stream("delivery_feed")).result()


def stream_missed_placements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bookings that are due but have not appeared in any push."""
    tables = InputTables(spark, data_dir)
    job = MissedPlacementsJob(
        spark, scratch_path(spark, "stream"), tables.schedule_current
    )
    return job.run(tables.stream("delivery_feed")).result()


def stream_third_party_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reconciled counts for the history rows that have third-party measurements."""
    tables = InputTables(spark, data_dir)
    job = ThirdPartyReconciliationJob(
        spark, scratch_path(spark, "stream"), tables.history
    )
    return job.run(tables.stream("third_party")).result()


def stream_measurement_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare first-party and agency impressions for each key."""
    tables = InputTables(spark, data_dir)
    job = MeasurementMatchJob(spark, scratch_path(spark, "stream"))
    return job.run(
        tables.stream("delivery_feed"), tables.stream("third_party")
    ).result()


def stream_late_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return third-party row counts and arrival lag per six-hour window."""
    job = ArrivalMonitorJob(spark, scratch_path(spark, "stream"))
    return job.run(InputTables(spark, data_dir).stream("third_party")).result()
