import pytest

from slotledger.audits.refresh import control_totals
from slotledger.jobs.maintenance import (
    append_push,
    deduplicate_history,
    overlay_changed_days,
    repair_history,
    upsert_feed,
)
from slotledger.operators import distinct_days
from slotledger.plans.corrections import reconcile_third_party, restate_costs
from slotledger.sources.day_table import DayPartitionedTable, write_snapshot
from slotledger.sources.tables import InputTables
from tests import example
from tests.support import assert_rows_equal, march, write_tables


def get_rewritten_days(table: DayPartitionedTable) -> set:
    *_, old, new = table.versions()
    return {
        day for day in {*old.days, *new.days} if old.days.get(day) != new.days.get(day)
    }


def test_overlay_rewrites_only_partitions_with_changed_counts(spark, tmp_path):
    tables = InputTables(spark, write_tables(tmp_path / "in", example.TABLES))
    history = write_snapshot(tables.history, str(tmp_path / "history"))

    assert_rows_equal(
        overlay_changed_days(history, tables.third_party), [(march(2), 1, 50, 0, 0, 5)]
    )
    assert get_rewritten_days(history) == {march(2)}
    assert_rows_equal(
        history.read(),
        reconcile_third_party(tables.history, tables.third_party).collect(),
    )

    assert_rows_equal(overlay_changed_days(history, tables.third_party), [])
    assert history.current_number() == 2
