"""Streaming jobs that consume the delivery feed."""

from collections.abc import Collection
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, date_sub, datediff, lit

from slotledger.functions import all_present, day_literal, on_days
from slotledger.operators import (
    conform_to_schema,
    dedup_first,
    distinct_days,
    distinct_keys,
    fill_missing,
    union_by_name,
    with_constants,
)
from slotledger.plans.extract import delivered, latest_push_order, set_aside
from slotledger.plans.schedule import SCHEDULE_ORDER, attach_schedule, bookings
from slotledger.schema import ATTRIBUTE_COLUMNS, KEY, METRIC_COLUMNS, PLACEMENT_KEY
from slotledger.session import run_concurrently
from slotledger.sources.scratch import materialize, workspace
from slotledger.sources.tables import create_small_df
from slotledger.streaming.base import StreamJob, StreamTable


class LatestMetricsJob(StreamJob):
    """Maintains each key's metrics from its latest push, regardless of arrival order.

    Rows with an incomplete key are written to the ``quarantine`` table.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.quarantine = StreamTable(spark, f"{root}/quarantine", "push_dt")

    def merge(self, df: DataFrame) -> DataFrame:
        aggs = {
            "first_push_dt": F.min("first_push_dt"),
            "rows_seen": F.sum("rows_seen"),
        }
        return dedup_first(df, KEY, latest_push_order(), **aggs)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        valid_df = with_constants(batch.filter(all_present(KEY)), {"rows_seen": 1})
        updates_df = fill_missing(valid_df, METRIC_COLUMNS).withColumn(
            "first_push_dt", col("push_dt")
        )
        run_concurrently(
            self.spark,
            lambda: self.table.add_batch(batch_id, updates_df),
            lambda: self.quarantine.add_batch(
                batch_id, batch.filter(~all_present(KEY))
            ),
        )

    def result(self) -> DataFrame:
        return self.table.merged().select(
            *KEY, "push_dt", "first_push_dt", *METRIC_COLUMNS, "rows_seen"
        )


class ReplaceDaysJob(StreamJob):
    """Maintains a history table, overwriting each day with the latest push that covers it.

    The table is initialised from ``history``. Every version's metadata records the latest push per
    day, since that push may have no valid rows for the day. A push may span several micro-batches.
    """

    def __init__(self, spark: SparkSession, root: str, history: DataFrame) -> None:
        super().__init__(spark, root)
        if self.table.current() is None:
            null_push_columns = {
                "push_dt": lit(None).cast("date"),
                "seq": lit(None).cast("bigint"),
            }
            self.table.publish(history.withColumns(null_push_columns))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        push_by_day = self.table.note("owners", {})
        batch_pushes = (
            batch.dropna(subset=["dt"]).groupBy("dt").agg(F.max("push_dt")).collect()
        )
        accepted_pushes = {
            day: push
            for day, push in batch_pushes
            if str(push) >= push_by_day.get(str(day), "")
        }
        same_push_days = [
            day
            for day, push in accepted_pushes.items()
            if str(push) == push_by_day.get(str(day))
        ]

        # Small enough to broadcast: one row per day.
        accepted_pushes_df = broadcast(
            create_small_df(
                self.spark, accepted_pushes.items(), "dt date, push_dt date"
            )
        )
        existing_df = conform_to_schema(
            self.table.read(days=same_push_days), batch.schema
        )
        combined_df = union_by_name(
            batch.join(accepted_pushes_df, ["dt", "push_dt"], "left_semi"), existing_df
        )
        push_by_day |= {str(day): str(push) for day, push in accepted_pushes.items()}
        self.table.add_batch(
            batch_id, delivered(combined_df), accepted_pushes, owners=push_by_day
        )

    def result(self) -> DataFrame:
        """Return history with each day's source ``push_dt``, null for days from the initial load."""
        return self.table.read().drop("seq")


class FeedEnrichmentJob(StreamJob):
    """Enriches feed rows from ``schedule``, a `full_schedule`, and partitions them by push date.

    Rows with an incomplete key or an unknown placement are written to the ``quarantine`` table.
    """

    day_column = "push_dt"

    def __init__(self, spark: SparkSession, root: str, schedule: DataFrame) -> None:
        super().__init__(spark, root)
        self.schedule = schedule
        self.quarantine = StreamTable(spark, f"{root}/quarantine", "push_dt")

    @cached_property
    def _fallbacks(self) -> DataFrame:
        """Fallback row per placement, cached so each batch reads only its own schedule days."""
        return materialize(dedup_first(self.schedule, PLACEMENT_KEY, SCHEDULE_ORDER))

    def merge(self, df: DataFrame) -> DataFrame:
        return dedup_first(df, ["push_dt", *KEY])

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with workspace(self.spark) as checkpoint:
            # Once materialized, a small batch is broadcast and only matching bookings are shuffled.
            valid_df = checkpoint(
                self.merge(fill_missing(batch.filter(all_present(KEY)), METRIC_COLUMNS))
            )
            batch_schedule_df = self.schedule.filter(on_days(distinct_days(valid_df)))
            lookup_df = union_by_name(batch_schedule_df, self._fallbacks)
            joined_df = attach_schedule(valid_df, lookup_df, salt=False)
            enriched_df = checkpoint(joined_df.filter("matched").drop("matched"))
            rejected_df = set_aside(batch, distinct_keys(enriched_df, KEY))
            run_concurrently(
                self.spark,
                lambda: self.table.add_batch(batch_id, enriched_df),
                lambda: self.quarantine.add_batch(batch_id, rejected_df),
            )

    def result(self) -> DataFrame:
        return self.table.merged().select(
            "push_dt", *KEY, *ATTRIBUTE_COLUMNS, *METRIC_COLUMNS
        )


def _is_due(push_dates: Collection[date]) -> Column:
    """Match ``dt`` from the day before the first push to the day before the last, inclusive."""
    if not push_dates:
        return lit(False)
    start_date, end_date = (
        date_sub(day_literal(push), 1) for push in (min(push_dates), max(push_dates))
    )
    return col("dt").between(start_date, end_date)


class MissedPlacementsJob(StreamJob):
    """Maintains an alert for each due booking that no push has reported.

    A day's bookings are appended once, when the day becomes due. Reported keys are also appended
    and take precedence over bookings during deduplication, so a late-arriving row clears its alert
    without rewriting any other row.
    """

    def __init__(
        self, spark: SparkSession, root: str, schedule_current: DataFrame
    ) -> None:
        super().__init__(spark, root)
        self.schedule_current = schedule_current

    def _pushes(self) -> set[date]:
        """Return the earliest and latest push dates processed so far."""
        return set(map(date.fromisoformat, self.table.note("pushes", [])))

    def merge(self, df: DataFrame) -> DataFrame:
        return dedup_first(df, KEY, ["alert"])

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        previous_push_dates = self._pushes()
        push_dates = sorted(previous_push_dates | distinct_days(batch, "push_dt"))
        newly_due_df = self.schedule_current.filter(
            _is_due(push_dates) & ~_is_due(previous_push_dates)
        )
        updates_df = union_by_name(
            with_constants(
                bookings(newly_due_df, "media_type", "actual_cost"), {"alert": True}
            ),
            with_constants(
                batch.filter(all_present(KEY)).select(*KEY), {"alert": False}
            ),
        )
        self.table.add_batch(
            batch_id,
            updates_df,
            pushes=list(map(str, push_dates[:1] + push_dates[-1:])),
        )

    def result(self) -> DataFrame:
        """Return open alerts, computing ``days_overdue`` on read to avoid rewriting old days."""
        days_overdue = (
            datediff(day_literal(max(self._pushes(), default=None)), "dt") - 1
        )
        return (
            self.table.merged()
            .filter("alert")
            .drop("alert")
            .withColumn("days_overdue", days_overdue)
        )
