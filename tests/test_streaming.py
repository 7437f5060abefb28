"""Tests for streaming jobs with out-of-order input, multiple micro-batches and mid-batch failures."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import day
from slotledger.functions import totals
from slotledger.plans.schedule import full_schedule
from slotledger.queries.audits_sql import UNMATCHED_DELIVERIES
from slotledger.schema import FEED, HISTORY, SCHEDULE, THIRD_PARTY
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
from tests import example
from tests.support import assert_rows_equal, march, table


def get_incomplete_key_rows(feed: list[dict]) -> list[dict]:
    return [
        row for row in feed if None in (row["dt"], row["project_id"], row["slot_id"])
    ]


def test_alert_is_raised_when_due_and_cleared_when_delivery_arrives(spark, tmp_path):
    schedule_df = table(spark, SCHEDULE, example.TABLES["schedule_current"])
    job = MissedPlacementsJob(spark, str(tmp_path), schedule_df)

    def apply_and_get_alerts(batch_id: int, row: str):
        job.apply(
            table(spark, FEED, f"seq,push_dt,dt,project_id,slot_id\n{row}"), batch_id
        )
        return job.result().select(day("dt"), "slot_id", "days_overdue")

    assert_rows_equal(apply_and_get_alerts(0, "1,2018-03-05,,,"), [(4, 21, 0)])
    assert_rows_equal(
        apply_and_get_alerts(1, "2,2018-03-07,2018-03-03,1001,11"),
        [(4, 21, 2), (5, 21, 1)],
    )
    assert_rows_equal(
        apply_and_get_alerts(2, "3,2018-03-04,2018-03-04,1002,21"),
        [(3, 12, 3), (5, 21, 1)],
    )


def test_measurement_reversal_restores_history_count(spark, tmp_path):
    history_df = table(spark, HISTORY, example.TABLES["delivery_history"])
    job = ThirdPartyReconciliationJob(spark, str(tmp_path), history_df)
    for batch_id, (measured, expected) in enumerate([(40, 40), (-40, 900)]):
        csv_text = (
            f"dt,project_id,slot_id,agency_impressions\n2018-03-02,1001,11,{measured}"
        )
        job.apply(table(spark, THIRD_PARTY, csv_text), batch_id)
        assert_rows_equal(job.result().select("agency_impressions"), [(expected,)])


def test_older_push_does_not_repopulate_emptied_partition(spark, tmp_path):
    history_df = table(spark, HISTORY, example.TABLES["delivery_history"])
    job = ReplaceDaysJob(spark, str(tmp_path), history_df)
    for batch_id, row in enumerate(
        ["2,2018-03-06,2018-03-03,,", "1,2018-03-05,2018-03-03,1,1"]
    ):
        job.apply(
            table(spark, FEED, f"seq,push_dt,dt,project_id,slot_id\n{row}"), batch_id
        )
        assert job.table.days() == {march(1), march(2)}


@pytest.mark.parametrize(
    "kind",
    [
        LatestMetricsJob,
        FeedEnrichmentJob,
        MissedPlacementsJob,
        ThirdPartyReconciliationJob,
        MeasurementMatchJob,
    ],
)
def test_small_batch_has_bounded_write_amplification(spark, tmp_path, kind):
    def create_df(schema, slot_ids: range):
        defaults = {
            "push_dt": march(5),
            "dt": march(4),
            "project_id": 1,
            "agency_impressions": 1,
        }
        return table(
            spark, schema, [defaults | {"seq": n, "slot_id": n} for n in slot_ids]
        )

    def count_written_rows() -> int:
        return sum(
            pq.read_metadata(path).num_rows for path in tmp_path.rglob("*.parquet")
        )

    schedule_df = create_df(SCHEDULE, range(6000))
    static_inputs, source_schemas = {
        LatestMetricsJob: ([], [FEED]),
        FeedEnrichmentJob: ([full_schedule(schedule_df, schedule_df)], [FEED]),
        MissedPlacementsJob: ([schedule_df], [FEED]),
        ThirdPartyReconciliationJob: ([create_df(HISTORY, range(6000))], [THIRD_PARTY]),
        MeasurementMatchJob: ([], [FEED, THIRD_PARTY]),
    }[kind]
    job = kind(spark, str(tmp_path), *static_inputs)
    job.apply(
        job.prepare(*(create_df(schema, range(5000)) for schema in source_schemas)), 0
    )
    initial_count = count_written_rows()
    job.apply(
        job.prepare(
            *(create_df(schema, range(4950, 5050)) for schema in source_schemas)
        ),
        1,
    )
    assert initial_count >= 5000 and 100 <= count_written_rows() - initial_count <= 150
