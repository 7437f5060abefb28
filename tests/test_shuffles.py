"""Test the shuffle volume of history table jobs, as measured from the Spark event log."""

import json
from collections.abc import Callable
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path
from tempfile import TemporaryDirectory

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.functions import broadcast, col, lit, nullif, spark_partition_id, when

from slotledger.audits.refresh import change_log
from slotledger.jobs.daily import get_or_init_history, run_catch_up
from slotledger.jobs.outputs import Outputs
from slotledger.jobs.timeline import extend_timeline, history_as_of
from slotledger.operators import Dealer, dealing
from slotledger.plans.backlog import backlog_extracts, push_days
from slotledger.plans.refresh import Inputs, daily_refresh
from slotledger.plans.settled import DayChecksums
from slotledger.queries import storage
from slotledger.queries.common import REPLACE_DAYS
from slotledger.schema import HISTORY
from slotledger.sources.scratch import materialize
from slotledger.sources.tables import InputTables
from tests.support import assert_rows_equal, march, write_parquet, write_tables

DAYS = [date(2017, 12, 1) + timedelta(n) for n in range(14)]
SLOTS = 1_000
ROWS = len(DAYS) * SLOTS


@pytest.fixture
def cluster(spark):
    """Return a session with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def tables(cluster, tmp_path):
    """Build synthetic inputs where every history row has a booking that restates its cost."""
    keys = [
        {"dt": day, "project_id": 7, "slot_id": slot}
        for slot in range(SLOTS)
        for day in DAYS
    ]
    rows_by_table = {
        "delivery_history": [key | {"impressions": n} for n, key in enumerate(keys)],
        "schedule_current": [
            key | {"seq": n, "planned_cost": Decimal(key["slot_id"])}
            for n, key in enumerate(keys)
        ],
        "delivery_feed": [keys[0] | {"seq": 1, "push_dt": march(5), "dt": march(4)}],
    }
    return InputTables(cluster, write_tables(tmp_path / "in", rows_by_table))


@pytest.fixture
def outputs(cluster, tmp_path):
    return Outputs(cluster, str(tmp_path / "out"))


def measure_shuffle_write(
    spark: SparkSession, action: Callable[[], object], unit: str = "Records"
) -> int:
    """Run ``action`` and return its total shuffle write, in ``Records`` or ``Bytes``."""
    jvm = spark._jvm
    context = spark.sparkContext._jsc.sc()
    conf = context.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    with TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
            conf,
        )
        listener.start()
        context.listenerBus().waitUntilEmpty()
        context.addSparkListener(listener)
        try:
            action()
            context.listenerBus().waitUntilEmpty()
        finally:
            context.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, Path(log_dir, "events").read_bytes().splitlines())
    task_metrics = [
        event["Task Metrics"] for event in events if "Task Metrics" in event
    ]
    assert task_metrics
    return sum(
        metrics["Shuffle Write Metrics"][f"Shuffle {unit} Written"]
        for metrics in task_metrics
    )


def test_large_day_is_split_into_more_partitions_as_row_weight_increases(
    tables, monkeypatch
):
    monkeypatch.setattr(dealing, "_MOST_ROWS", 600)
    for weight in (1, 2):
        repartitioned_df = Dealer.of(tables.history, days=1, weight=weight).deal(
            tables.history
        )
        partition_sizes = [
            size
            for _, size in repartitioned_df.groupBy(spark_partition_id())
            .count()
            .collect()
        ]
        assert sum(partition_sizes) == ROWS and max(partition_sizes) <= 600 / weight


def test_timeline_shuffles_each_version_once(cluster, tables, outputs):
    history = get_or_init_history(tables, outputs)
    history.publish(
        tables.history.withColumn("clicks", nullif(col("slot_id") % 2, lit(0)))
    )
    assert (
        measure_shuffle_write(
            cluster, lambda: extend_timeline(outputs.timeline, history)
        )
        < 2.5 * ROWS
    )
    assert outputs.timeline.read().count() == 1.5 * ROWS
    assert_rows_equal(history_as_of(outputs.timeline, 1), tables.history.collect())


def test_timeline_aggregates_duplicates_before_shuffle(cluster, tables, outputs):
    duplicates_df = (
        cluster.range(100_000).crossJoin(broadcast(tables.history.limit(1))).drop("id")
    )
    outputs.history.publish(duplicates_df)
    assert (
        measure_shuffle_write(
            cluster, lambda: extend_timeline(outputs.timeline, outputs.history)
        )
        < 100
    )
    assert_rows_equal(outputs.timeline.read().select("copies"), [(100_000,)])


def test_initial_load_shuffles_only_rows_not_clustered_by_day(
    cluster, outputs, tmp_path
):
    history_dir = tmp_path / "delivery_history.parquet"
    for day in DAYS[:2]:
        clustered_rows = [{"dt": day, "slot_id": slot} for slot in range(12_000)]
        write_parquet(
            history_dir / f"{day}.parquet",
            HISTORY,
            [*clustered_rows, {"dt": DAYS[2]}, {"dt": None}],
        )
    tables = InputTables(cluster, str(tmp_path))
    assert (
        measure_shuffle_write(cluster, lambda: get_or_init_history(tables, outputs))
        < 100
    )
    assert_rows_equal(outputs.history.read(), tables.history.collect())
    assert len(outputs.history.read().inputFiles()) == 4


def test_change_log_shuffles_each_history_once(cluster, tables):
    updated_df = tables.history.withColumn("impressions", col("impressions") + 1)
    changes = []
    shuffled_rows = measure_shuffle_write(
        cluster,
        lambda: changes.extend(change_log(tables.history, updated_df).collect()),
    )
    assert shuffled_rows < 2.5 * ROWS
    assert [row[3:] for row in changes] == [("updated", 1, 1, 0, 1, 0)] * ROWS


def test_changed_days_detects_bulk_changes_without_full_shuffle(cluster, tables):
    inputs = Inputs.from_tables(tables, tables.feed, tables.history)
    changed_days = set()
    run = daily_refresh(inputs, march(5), REPLACE_DAYS)
    assert (
        measure_shuffle_write(cluster, lambda: changed_days.update(run.changed_days()))
        < ROWS / 4
    )
    assert changed_days == {*DAYS, march(4)}


def test_changed_days_detects_single_row_changes(tables):
    is_stale = col("impressions").isin(3, 5 + len(DAYS))
    cost = when(~is_stale, col("slot_id")).cast(HISTORY["planned_cost"].dataType)
    history_df = tables.history.withColumn("planned_cost", cost)
    run = daily_refresh(
        Inputs.from_tables(tables, tables.feed, history_df), march(5), REPLACE_DAYS
    )
    assert run.changed_days() == {DAYS[3], DAYS[5], march(4)}


def test_backlog_avoids_shuffling_bookings_for_other_days(cluster, tables):
    inputs = Inputs.from_tables(tables, tables.feed, tables.history)
    rows = []

    def collect_extracts() -> None:
        extracts_df = backlog_extracts(
            inputs, push_days(tables.feed), REPLACE_DAYS, materialize
        )
        rows.extend(
            extracts_df.select("push_dt", "dt", "slot_id", "planned_cost").collect()
        )

    assert measure_shuffle_write(cluster, collect_extracts) < ROWS / 4
    assert_rows_equal(rows, [(march(5), march(4), 0, 0)])


def test_catch_up_shuffles_history_once(cluster, tables, outputs, tmp_path):
    baseline_shuffled_rows = measure_shuffle_write(
        cluster, lambda: run_catch_up(tables, outputs)
    )
    assert (
        outputs.history.read(days=DAYS).filter("planned_cost = slot_id").count() == ROWS
    )

    tables.history = tables.history.union(tables.history)
    doubled_outputs = Outputs(cluster, str(tmp_path / "doubled"))
    # The additional rows are shuffled once for corrections and once for the report.
    assert (
        measure_shuffle_write(cluster, lambda: run_catch_up(tables, doubled_outputs))
        - baseline_shuffled_rows
        < 2.5 * ROWS
    )


def test_overlay_is_written_without_reshuffling_after_join(cluster, tables, tmp_path):
    third_party_rows = [
        {"dt": DAYS[0], "project_id": 7, "slot_id": 1, "agency_clicks": 5}
    ]
    write_parquet(
        tmp_path / "in" / "third_party.parquet",
        tables.third_party.schema,
        third_party_rows,
    )
    shuffled_rows = measure_shuffle_write(
        cluster, lambda: storage.overlay_changed_days(cluster, tables.folder)
    )
    assert shuffled_rows < 1.5 * ROWS


def test_checksum_shuffle_colocates_bookings_by_placement(cluster, tables):
    cluster.conf.set("spark.sql.shuffle.partitions", "200")
    inputs = Inputs.from_tables(tables, None, tables.history)
    assert (
        measure_shuffle_write(
            cluster, lambda: DayChecksums.of(inputs, REPLACE_DAYS), "Bytes"
        )
        < 18 * ROWS
    )
