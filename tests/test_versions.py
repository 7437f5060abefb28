"""Tests for diffing history table versions and merging them into a timeline."""

from decimal import Decimal
from itertools import groupby
from pathlib import Path

import pytest

from slotledger.audits.refresh import version_change_log
from slotledger.errors import MissingInput
from slotledger.jobs import timeline
from slotledger.jobs.timeline import extend_timeline, history_as_of
from slotledger.schema import HISTORY
from slotledger.sources.day_table import DayPartitionedTable, write_snapshot
from slotledger.sources.tables import create_small_df
from tests import example
from tests.support import assert_rows_equal, march, table


def to_comparable_tuple(row: dict) -> tuple:
    return tuple(
        "NaN" if value != value else value for value in map(row.get, HISTORY.names)
    )


def test_change_log_reads_only_changed_partitions(spark, tmp_path):
    history_table = write_snapshot(
        table(spark, HISTORY, example.EXPECTED_HISTORY), str(tmp_path)
    )
    updated_row = example.EXPECTED_HISTORY[0] | {"actual_cost": Decimal(5)}
    history_table.replace_days(table(spark, HISTORY, [updated_row]), {march(1)})

    changes_df = version_change_log(history_table, 2, 1)
    assert_rows_equal(
        changes_df, [(2, 1, march(1), 1003, 41, "updated", 1, 1, Decimal(-5), 0, 0)]
    )
    assert {Path(path).parent.name for path in changes_df.inputFiles()} == {
        "dt=2018-03-01"
    }
    assert version_change_log(history_table, 2, 2).isEmpty()
    with pytest.raises(MissingInput):
        version_change_log(history_table, 1, 3)


def test_timeline_extends_incrementally_and_reconstructs_all_versions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(timeline, "_VERSIONS_AT_ONCE", 2)
    monkeypatch.setattr(timeline, "_COPIES_PER_TASK", 2)
    history_table, timeline_table = (
        DayPartitionedTable(spark, str(tmp_path / name))
        for name in ("history", "timeline")
    )
    a = ("a", march(1))
    b = ("b", march(1))
    undated = ("c", None)
    versions = [[a, b], [b], [a, b], [a] * 5 + [b]]

    history_table.publish(
        create_small_df(spark, [*versions[0], undated], "v string, dt date")
    )
    extend_timeline(timeline_table, history_table)
    # Corrupt the first version's files so that any attempt to reread them fails.
    for path in Path(history_table.root).rglob("*.parquet"):
        path.write_bytes(b"?" * path.stat().st_size)
    for rows in versions[1:]:
        history_table.replace_days(
            create_small_df(spark, rows, "v string, dt date"), {march(1)}
        )
    extend_timeline(timeline_table, history_table)

    expected_intervals = [(*a, 1, 1, 1), (*a, 1, 3, 3), (*a, 5, 4, None)]
    expected_intervals += [(*b, 1, 1, None), (*undated, 1, 1, None)]
    assert_rows_equal(timeline_table.read(), expected_intervals)
    for version, rows in enumerate(versions, start=1):
        assert_rows_equal(history_as_of(timeline_table, version), [*rows, undated])
    with pytest.raises(MissingInput):
        history_as_of(timeline_table, 5)
