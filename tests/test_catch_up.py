from itertools import accumulate
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from slotledger.errors import AppendCancelled
from slotledger.jobs.daily import applied_run_dates, run_catch_up, run_daily
from slotledger.jobs.outputs import Outputs
from slotledger.plans.report import active_report
from slotledger.queries.common import REPLACE_DAYS
from slotledger.queries.refresh import (
    catch_up_extracts,
    catch_up_refresh,
    next_day_refresh,
)
from slotledger.rules import RunOptions
from slotledger.schema import HISTORY
from slotledger.sources.exports import read_csv_export
from slotledger.sources.tables import SCHEMAS, InputTables
from tests import by_hand, example
from tests.support import assert_records_equal, get_file_mtimes, march, write_tables


def history_after_each_push(tables: dict) -> list[list[dict]]:
    run_dates = sorted({row["push_dt"] for row in tables["delivery_feed"]})
    snapshots = accumulate(
        run_dates,
        lambda history, run_date: by_hand.simulate_daily_run(tables, history, run_date),
        initial=tables["delivery_history"],
    )
    return list(snapshots)[1:]


@pytest.mark.parametrize(
    ("query", "last_push"), [(catch_up_refresh, -1), (next_day_refresh, 1)]
)
def test_refresh_matches_sequential_daily_runs(spark, data_root, query, last_push):
    data_dir = data_root / "sf0.001"
    rows_by_table = {
        name: pq.read_table(data_dir / f"{name}.parquet").to_pylist()
        for name in SCHEMAS
    }
    assert_records_equal(
        query(spark, str(data_dir)), history_after_each_push(rows_by_table)[last_push]
    )


def test_catch_up_records_continuity_per_push_and_can_cancel_on_gap(spark, tmp_path):
    feed = example.TABLES["delivery_feed"]
    later_pushes = [
        feed[3] | {"seq": day, "push_dt": march(day), "dt": march(day - 1)}
        for day in (6, 9)
    ]
    data_dir = write_tables(
        tmp_path / "in", example.TABLES | {"delivery_feed": feed + later_pushes}
    )
    tables = InputTables(spark, data_dir)
    outputs = Outputs(spark, str(tmp_path / "out"))

    with pytest.raises(AppendCancelled, match="gap"):
        run_catch_up(tables, outputs, RunOptions("replace", "cancel"))
    assert outputs.history.current_number() == 2

    run_catch_up(tables, outputs)
    statuses = [version.note["continuity"] for version in outputs.history.versions()]
    assert statuses == ["overlap", "contiguous", "gap"]


def test_empty_feed_leaves_history_unchanged(spark, tmp_path):
    data_dir = write_tables(tmp_path, example.TABLES | {"delivery_feed": []})
    assert_records_equal(
        catch_up_refresh(spark, data_dir), example.TABLES["delivery_history"]
    )
    extracts = catch_up_extracts(spark, data_dir)
    assert (extracts.columns, extracts.count()) == (["push_dt", *HISTORY.names[:-1]], 0)


def test_backfills_skipped_push_and_newer_values_take_precedence(spark, tmp_path):
    feed = example.TABLES["delivery_feed"]
    later_pushes = [
        feed[3]
        | {
            "seq": 10 * push_day + day,
            "push_dt": march(push_day),
            "dt": march(day),
            "clicks": push_day,
        }
        for push_day in (6, 7)
        for day in (push_day - 2, push_day - 1)
    ]
    rows_by_table = example.TABLES | {"delivery_feed": feed + later_pushes}
    tables = InputTables(spark, write_tables(tmp_path / "in", rows_by_table))
    outputs = Outputs(spark, str(tmp_path / "out"))
    for day in (5, 7):
        run_daily(tables, outputs, march(day), REPLACE_DAYS)
    original_mtimes = get_file_mtimes(outputs.extract_path(march(7)))

    run_catch_up(tables, outputs, until=march(6))
    assert applied_run_dates(outputs.history) == {march(5), march(6)}
    run_catch_up(tables, outputs)
    assert_records_equal(
        outputs.history.read(), history_after_each_push(rows_by_table)[-1]
    )
    _, expected_extract = by_hand.compute_retained_and_extract(
        rows_by_table, example.EXPECTED_HISTORY, march(6)
    )
    assert_records_equal(
        read_csv_export(spark, outputs.extract_path(march(6))), expected_extract
    )
    assert get_file_mtimes(outputs.extract_path(march(7))) == original_mtimes


def test_daily_run_after_catch_up_does_not_read_unaffected_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(Outputs, "write_report", lambda *args: None)
    tables = InputTables(spark, write_tables(tmp_path / "in", example.TABLES))
    outputs = Outputs(spark, str(tmp_path / "out"))
    run_catch_up(tables, outputs)
    assert_records_equal(
        read_csv_export(spark, outputs.extract_path(march(5))), example.EXPECTED_EXTRACT
    )
    (partition_file,) = Path(outputs.root).glob(
        "history/data/*/dt=2018-03-01/*.parquet"
    )
    # Deliberately corrupt the file so that any read of this partition fails.
    partition_file.write_bytes(b"?" * partition_file.stat().st_size)

    run_daily(tables, outputs, march(5), REPLACE_DAYS, again=True)
    assert outputs.history.current_number() == 2
