"""Forecasts and other models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from slotledger.models import calibration, forecasts, segments
from slotledger.models.click_effects import click_effects
from slotledger.queries.common import FORECAST_START
from slotledger.sources.tables import InputTables


def predict_scheduled_impressions(
    spark: SparkSession, data_dir: str, start: date = FORECAST_START
) -> DataFrame:
    """Predict impressions for each booked day on or after ``start``."""
    tables = InputTables(spark, data_dir)
    return forecasts.predict_impressions(tables.history, tables.schedule_current, start)


def predict_click_rate(
    spark: SparkSession, data_dir: str, start: date = FORECAST_START
) -> DataFrame:
    """Predict the click-through rate for each booked day on or after ``start``."""
    tables = InputTables(spark, data_dir)
    return forecasts.predict_click_rate(tables.history, tables.schedule_current, start)


def underdelivery_risk(
    spark: SparkSession, data_dir: str, start: date = FORECAST_START
) -> DataFrame:
    """Predict each booked day's risk of delivering under 80% of its estimate, from ``start`` on."""
    tables = InputTables(spark, data_dir)
    return forecasts.underdelivery_risk(tables.history, tables.schedule_current, start)


def slot_project_click_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the multiplicative effect of each slot and project on the click-through rate."""
    return click_effects(InputTables(spark, data_dir).history)


def agency_count_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress first-party on agency impressions per channel and impute untracked impressions."""
    return calibration.agency_count_calibration(InputTables(spark, data_dir).history)


def slot_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster slots into six segments by volume, click-through rate and price."""
    return segments.slot_segments(InputTables(spark, data_dir).history)
