"""Defaults and helpers shared by the built-in queries."""

from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from slotledger.functions import day_literal
from slotledger.jobs.daily import run_daily
from slotledger.jobs.outputs import Outputs
from slotledger.plans.schedule import full_schedule
from slotledger.rules import GapPolicy, OverlapPolicy, RunOptions
from slotledger.sources.scratch import scratch_path
from slotledger.sources.tables import InputTables

# Default dates matching the sample data. The CLI does not use these defaults.
RUN_DATE = date(2018, 3, 5)
FORECAST_START = date(2018, 2, 18)

REPLACE_DAYS = RunOptions(OverlapPolicy.REPLACE, GapPolicy.CONTINUE)
KEEP_DAYS = RunOptions(OverlapPolicy.KEEP, GapPolicy.CONTINUE)


def load_full_schedule(tables: InputTables) -> DataFrame:
    """Load the archived and current schedules and combine them with `full_schedule`."""
    return full_schedule(tables.schedule_history, tables.schedule_current)


def create_scratch_outputs(spark: SparkSession, **settings: Any) -> Outputs:
    """Create an `Outputs` backed by a dedicated scratch directory for one query."""
    return Outputs(spark, scratch_path(spark, "outputs"), **settings)


def run_two_days(tables: InputTables, outputs: Outputs, run_date: date) -> None:
    """Run the daily job for ``run_date``, then for the next push date, if any."""
    run_daily(tables, outputs, run_date, REPLACE_DAYS)
    later_pushes = tables.feed.filter(col("push_dt") > day_literal(run_date))
    if next_push_date := later_pushes.agg(F.min("push_dt")).first()[0]:
        run_daily(tables, outputs, next_push_date, REPLACE_DAYS)
