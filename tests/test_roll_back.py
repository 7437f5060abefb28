"""Test rolling back the history table to an earlier version."""

import shutil
from pathlib import Path

import pytest

from slotledger.cli import main
from slotledger.errors import MissingInput
from slotledger.jobs.daily import applied_run_dates, roll_back, run_catch_up
from slotledger.jobs.outputs import Outputs
from slotledger.jobs.timeline import extend_timeline
from slotledger.schema import HISTORY
from slotledger.sources.exports import read_csv_export
from slotledger.sources.tables import InputTables
from tests import example
from tests.support import (
    assert_records_equal,
    get_file_mtimes,
    march,
    table,
    write_tables,
)


@pytest.fixture
def tables(spark, tmp_path) -> InputTables:
    return InputTables(spark, write_tables(tmp_path / "in", example.TABLES))


@pytest.fixture
def outputs(spark, tmp_path) -> Outputs:
    return Outputs(spark, str(tmp_path / "out"))


def list_history_files(outputs: Outputs) -> set[Path]:
    return set(Path(outputs.history.root).rglob("*.parquet"))


def test_rollback_allows_reapplying_push_and_restoring_later_version(
    spark, tables, outputs
):
    history = outputs.history
    history.publish(tables.history)
    history.replace_days(
        table(spark, HISTORY, []), {march(3)}, {"run_date": "2018-03-05"}
    )
    files_before = list_history_files(outputs)

    roll_back(tables, outputs, 1)
    assert_records_equal(history.read(), example.TABLES["delivery_history"])
    assert (list_history_files(outputs), applied_run_dates(history)) == (
        files_before,
        set(),
    )

    run_catch_up(tables, outputs)
    assert_records_equal(history.read(), example.EXPECTED_HISTORY)
    assert_records_equal(
        read_csv_export(spark, outputs.extract_path(march(5))), example.EXPECTED_EXTRACT
    )

    roll_back(tables, outputs, 3)
    assert applied_run_dates(history) == set()
    roll_back(tables, outputs, 4)
    assert applied_run_dates(history) == {march(5)}
    assert history.current().note["settled"] == history.version(4).note["settled"] != {}
    assert_records_equal(
        read_csv_export(spark, outputs.report_path), example.EXPECTED_REPORT
    )


def test_rollback_rebuilds_only_expired_partitions_and_requires_timeline(
    spark, tables, outputs, capsys
):
    history = outputs.history
    history.publish(table(spark, HISTORY, example.EXPECTED_HISTORY))
    extend_timeline(outputs.timeline, history)
    for rows in ([example.EXPECTED_HISTORY[0] | {"clicks": 999}], []):
        history.replace_days(table(spark, HISTORY, rows), {march(1)})
    for folder in history.expired_folders(keep_versions=1):
        shutil.rmtree(folder)
    files_before = list_history_files(outputs)

    for unavailable_version in (2, 9):
        with pytest.raises(MissingInput):
            roll_back(tables, outputs, unavailable_version)
    command = ["roll-back", "1", "--inputs", tables.folder, "--output", outputs.root]
    assert main(command) == 0
    assert_records_equal(history.read(), example.EXPECTED_HISTORY)
    assert {
        path.parent.name for path in list_history_files(outputs) - files_before
    } == {"dt=2018-03-01"}

    output_mtimes = get_file_mtimes(outputs.root)
    assert main(command) == main(["versions", "--output", outputs.root]) == 0
    assert get_file_mtimes(outputs.root) == output_mtimes
    assert (
        capsys.readouterr().out.splitlines()[-1]
        == f"4 days={len(history.days())} restores=1"
    )
