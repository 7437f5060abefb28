"""Streaming jobs that consume third-party measurements."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, when
from pyspark.sql.streaming import StreamingQuery

from slotledger.functions import (
    all_present,
    month_start,
    on_days,
    total,
    totals,
    zero_to_null,
)
from slotledger.operators import (
    conform_to_schema,
    dedup_first,
    distinct_days,
    distinct_keys,
    fill_missing,
    lookup,
    overlay_cells,
    sum_by_key,
    union_by_name,
    with_constants,
)
from slotledger.plans.extract import latest_push_order
from slotledger.schema import THIRD_PARTY_COUNT_COLUMNS, KEY
from slotledger.session import setting
from slotledger.sources.scratch import workspace
from slotledger.streaming.base import StreamJob, StreamTable


class ThirdPartyReconciliationJob(StreamJob):
    """Maintains reconciled counts for every ``history`` row with third-party measurements.

    A key's original rows are appended when it is first measured. Its sums are stored separately in
    the ``totals`` table and override the original counts on read, so a reversal that returns a sum
    to 0 restores the count from history.
    """

    def __init__(self, spark: SparkSession, root: str, history: DataFrame) -> None:
        super().__init__(spark, root)
        self.history = history.select(*KEY, *THIRD_PARTY_COUNT_COLUMNS)
        self.totals = StreamTable(spark, f"{root}/totals", merge=self._summed)

    @staticmethod
    def _summed(df: DataFrame) -> DataFrame:
        aggs = {
            "source_rows": F.sum("source_rows"),
            "last_received_at": F.max("last_received_at"),
        }
        return sum_by_key(df, KEY, THIRD_PARTY_COUNT_COLUMNS, **aggs)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        measurements_df = batch.withColumnRenamed("received_at", "last_received_at")
        self.totals.add_batch(
            batch_id, with_constants(measurements_df, {"source_rows": 1})
        )
        with workspace(self.spark) as checkpoint:
            # Once materialized, a small batch's keys are broadcast, avoiding further shuffles.
            keys_df = checkpoint(distinct_keys(batch, KEY))
            days = distinct_days(keys_df)
            if days & self.table.days():
                existing_df = lookup(
                    self.table.read(days=days), keys_df, KEY, "left_semi", salt=True
                )
                keys_df = lookup(
                    keys_df, distinct_keys(existing_df, KEY), KEY, "left_anti"
                )
            inserts_df = lookup(
                self.history.filter(on_days(days)), keys_df, KEY, "left_semi", salt=True
            )
            self.table.add_batch(batch_id, inserts_df)

    def result(self) -> DataFrame:
        history_df = self.table.read()
        totals_df = self.totals.merged()
        overrides_df = totals_df.withColumns(
            {name: zero_to_null(col(name)) for name in THIRD_PARTY_COUNT_COLUMNS}
        )
        value_columns = [name for name in totals_df.columns if name not in KEY]
        return overlay_cells(
            conform_to_schema(history_df, totals_df.schema),
            overrides_df,
            KEY,
            value_columns,
        )


class MeasurementMatchJob(StreamJob):
    """Matches feed and agency impressions by key, regardless of arrival order or delay.

    Takes two streams: the feed, then third-party measurements. ``status`` is ``matched``,
    ``feed_only`` or ``agency_only``. A stream-stream join would have to keep every row in state
    indefinitely; this job keeps one row per key.
    """

    def prepare(self, *streams: DataFrame) -> DataFrame:
        feed_df, third_party_df = streams
        impressions_df = fill_missing(
            feed_df.select(*KEY, "push_dt", "seq", "impressions"), ["impressions"]
        )
        return union_by_name(
            impressions_df, third_party_df.select(*KEY, "agency_impressions")
        )

    def merge(self, df: DataFrame) -> DataFrame:
        order = (col("push_dt").isNull(), *latest_push_order())
        return dedup_first(
            df, KEY, order, agency_impressions=total("agency_impressions")
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.table.add_batch(batch_id, batch.filter(all_present(KEY)))

    def result(self) -> DataFrame:
        feed_count = col("impressions")
        agency_count = zero_to_null(col("agency_impressions"))
        status = when(agency_count.isNull(), "feed_only").when(
            feed_count.isNull(), "agency_only"
        )
        measured_df = self.table.merged().filter(
            feed_count.isNotNull() | agency_count.isNotNull()
        )
        return measured_df.select(
            *KEY,
            "impressions",
            agency_count.alias("agency_impressions"),
            status.otherwise("matched").alias("status"),
            (agency_count - feed_count).alias("difference"),
        )


class ArrivalMonitorJob(StreamJob):
    """Tracks row counts and arrival lag per ``window`` of arrival time.

    A row is late if it arrives more than ``late_after`` days after its delivery day. The state is
    only a few rows per day, so this job keeps it in Spark's state store without a watermark.
    """

    day_column = "month_start"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        window: str = "6 hours",
        late_after: int = 3,
    ) -> None:
        super().__init__(spark, root)
        self.window = window
        self.late_after = late_after

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        # Spark opens a state store per shuffle partition; a few are enough for this small state.
        with setting(self.spark, "spark.sql.shuffle.partitions", "4"):
            return super().start(*streams, interval=interval)

    def prepare(self, *streams: DataFrame) -> DataFrame:
        (stream,) = streams
        lag_days = datediff(col("received_at").cast("date"), "dt")
        by_window = stream.groupBy(
            F.window("received_at", self.window).start.alias("window_start")
        )
        return by_window.agg(
            count("*").alias("row_count"),
            count_if(lag_days > self.late_after).alias("late_rows"),
            F.max(lag_days).alias("max_lag_days"),
            *totals("agency_impressions"),
        )

    def merge(self, df: DataFrame) -> DataFrame:
        # A window's row count only increases, so the highest count marks its latest aggregate.
        return dedup_first(df, ["window_start"], [-col("row_count")])

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with workspace(self.spark) as checkpoint:
            # Even a replayed batch must be evaluated, or Spark's state store would not advance.
            updates_df = checkpoint(
                batch.select("*", month_start(col("window_start").cast("date")))
            )
            self.table.add_batch(batch_id, updates_df)

    def result(self) -> DataFrame:
        return self.table.merged().drop("month_start")
