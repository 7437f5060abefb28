from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from slotledger import schema
from slotledger.errors import AppendCancelled, MissingInput, UnparseableEstimates
from slotledger.jobs.daily import current_history, redo_corrections, run_daily
from slotledger.jobs.outputs import Outputs
from slotledger.plans.refresh import Inputs, daily_refresh
from slotledger.plans.settled import DayChecksums
from slotledger.rules import RunOptions
from slotledger.sources.day_table import DayPartitionedTable
from slotledger.sources.exports import read_csv_export
from slotledger.sources.files import FileSystem
from slotledger.sources.tables import InputTables
from tests import example
from tests.support import (
    assert_records_equal,
    assert_rows_equal,
    get_file_mtimes,
    march,
    read_gbk,
    write_parquet,
    write_tables,
)

REPLACE = RunOptions("replace", "continue")


@pytest.fixture
def tables(spark, tmp_path):
    return InputTables(spark, write_tables(tmp_path / "in", example.TABLES))


@pytest.fixture
def outputs(spark, tmp_path):
    return Outputs(spark, str(tmp_path / "out"))


def assert_example_is_published(outputs: Outputs) -> None:
    assert_records_equal(outputs.history.read(), example.EXPECTED_HISTORY)
    assert_records_equal(
        read_csv_export(outputs.spark, outputs.extract_path(march(5))),
        example.EXPECTED_EXTRACT,
    )
    assert_records_equal(
        read_csv_export(outputs.spark, outputs.report_path), example.EXPECTED_REPORT
    )


def test_run_publishes_all_outputs_and_is_idempotent(spark, tables, outputs):
    input_mtimes = get_file_mtimes(tables.folder)
    run_daily(tables, outputs, march(5), REPLACE)

    assert_example_is_published(outputs)
    metadata = outputs.history.current().note
    assert (metadata["run_date"], metadata["continuity"]) == ("2018-03-05", "overlap")
    assert list(metadata["settled"]) == [str(march(day)) for day in (1, 2, 3, 4)]
    assert list(read_gbk(f"{outputs.root}/merge_20180305")[0])[:3] == [
        "日期",
        "项目ID",
        "广告位ID",
    ]
    assert {row["媒体类型"] for row in read_gbk(outputs.report_path)} == {
        "无线端",
        "portal",
    }
    quarantined_feed_df = spark.read.parquet(
        outputs.quarantine_path("feed_rows", march(5))
    )
    assert_rows_equal(
        quarantined_feed_df.select("seq", "reason"), [(5, "unknown_placement")]
    )
    unparseable_df = spark.read.parquet(outputs.quarantine_path("estimates", march(5)))
    assert_rows_equal(
        unparseable_df.select("origin", "seq", "raw_text"),
        [("schedule_history", 3, "待定")],
    )
    assert get_file_mtimes(tables.folder) == input_mtimes

    output_mtimes = get_file_mtimes(outputs.root)
    run_daily(tables, Outputs(spark, outputs.root), march(5), REPLACE)
    assert get_file_mtimes(outputs.root) == output_mtimes


@pytest.mark.parametrize(
    ("run_day", "options", "error"),
    [
        (5, RunOptions(), AppendCancelled),
        (6, REPLACE, MissingInput),
        (5, replace(REPLACE, strict=True), UnparseableEstimates),
    ],
)
def test_failed_validation_writes_nothing(tables, outputs, run_day, options, error):
    with pytest.raises(error):
        run_daily(tables, outputs, march(run_day), options)
    assert not Path(outputs.root).exists()


def test_run_recovers_from_failure_at_each_write_step(
    spark, tables, outputs, monkeypatch
):
    def inject_failure(*args, **kwargs):
        raise ConnectionError("made-up failure")

    write_steps = [
        (Outputs, "write_extract"),
        (DayPartitionedTable, "commit"),
        (Outputs, "write_report"),
    ]
    for cls, method_name in write_steps:
        assert_records_equal(
            current_history(tables, outputs), example.TABLES["delivery_history"]
        )
        with monkeypatch.context() as patch, pytest.raises(ConnectionError):
            patch.setattr(cls, method_name, inject_failure)
            run_daily(tables, Outputs(spark, outputs.root), march(5), REPLACE)
        assert not Path(outputs.report_path).exists()

    run_daily(tables, Outputs(spark, outputs.root), march(5), REPLACE)
    assert outputs.history.current_number() == 1
    assert_example_is_published(outputs)


def test_forced_rerun_produces_same_history_and_rewrites_only_feed_partitions(
    tables, outputs
):
    run_daily(tables, outputs, march(5), REPLACE)
    run_daily(tables, outputs, march(5), REPLACE, again=True)

    assert_example_is_published(outputs)
    old, new = outputs.history.versions()
    assert {day for day in new.days if new.days[day] != old.days[day]} == {
        march(3),
        march(4),
    }


def test_skipping_first_feed_row_affects_only_extract(spark, tables, outputs):
    run_daily(tables, replace(outputs, skip_rows=1), march(5), REPLACE)
    assert_records_equal(
        read_csv_export(spark, outputs.extract_path(march(5))),
        example.EXPECTED_EXTRACT[1:],
    )
    assert_records_equal(outputs.history.read(), example.EXPECTED_HISTORY)


def test_extra_columns_pass_through_to_extract_without_changing_history_schema(tables):
    feed_df = tables.push(march(5)).withColumn("page.views", col("seq") * 10)
    inputs = replace(
        Inputs.from_tables(tables, feed_df, tables.history),
        schedule_current=tables.schedule_current.withColumn("slot_name", lit("banner")),
    )
    run = daily_refresh(
        inputs, march(5), replace(REPLACE, schedule_columns=("slot_name",))
    )
    assert_rows_equal(
        run.extract.select("`page.views`", "slot_name"),
        [(10, "banner"), (0, "banner"), (30, None), (0, "banner"), (40, "banner")],
    )
    assert run.history().columns == schema.HISTORY.names


def test_up_to_date_partition_is_not_read(spark, tables, outputs, monkeypatch):
    monkeypatch.setattr(Outputs, "write_report", lambda *args: None)
    run_daily(tables, outputs, march(5), REPLACE)
    (parquet_file,) = Path(outputs.root).glob("history/data/*/dt=2018-03-01/*.parquet")
    # Corrupt the file so that any read of this partition fails.
    parquet_file.write_bytes(b"?" * parquet_file.stat().st_size)

    run_daily(tables, outputs, march(5), REPLACE, again=True)
    assert outputs.history.current_number() == 2


def test_renumbering_schedule_changes_checksums_only_where_selected_booking_changes(
    spark, tables
):
    def compute_checksums(bookings_df) -> dict[str, str]:
        inputs = Inputs.from_tables(tables, None, tables.history)
        inputs = replace(inputs, schedule_current=bookings_df)
        return DayChecksums.of(inputs, REPLACE).record(map(march, range(1, 6)))

    conflicting_values = {"seq": lit(9), "actual_cost": lit(1).cast(schema.MONEY_TYPE)}
    bookings_df = tables.schedule_current
    bookings_df = bookings_df.union(
        bookings_df.filter("seq = 1").withColumns(conflicting_values)
    )
    baseline = compute_checksums(bookings_df)
    assert compute_checksums(bookings_df.withColumn("seq", col("seq") + 1)) == baseline
    reordered = compute_checksums(bookings_df.withColumn("seq", -col("seq")))
    assert [int(day[-2:]) for day in baseline if reordered[day] != baseline[day]] == [
        2,
        3,
    ]


def test_extra_schedule_columns_are_read_from_source_files(spark, tables, outputs):
    extended_schema = StructType([*schema.SCHEDULE]).add("slot_name", "string")
    for name in ("schedule_history", "schedule_current"):
        rows = [row | {"slot_name": name} for row in example.TABLES[name]]
        write_parquet(Path(tables.folder, f"{name}.parquet"), extended_schema, rows)
    run_daily(
        tables, outputs, march(5), replace(REPLACE, schedule_columns=("slot_name",))
    )
    slot_names = sorted(
        row["slot_name"] for row in read_gbk(outputs.extract_path(march(5)))
    )
    assert slot_names == ["schedule_current"] * 4 + ["schedule_history"]


def test_changed_projects_table_refreshes_report_even_after_crash(
    spark, tables, outputs, tmp_path, monkeypatch
):
    run_daily(tables, outputs, march(5), REPLACE)
    single_project_data = example.TABLES | {"projects": example.TABLES["projects"][2:]}
    changed_tables = InputTables(
        spark, write_tables(tmp_path / "changed", single_project_data)
    )
    original_move = FileSystem.move

    def fail_between_renames(fs, source, target):
        if target == outputs.report_path:
            raise ConnectionError("made-up failure")
        original_move(fs, source, target)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(FileSystem, "move", fail_between_renames)
        run_daily(changed_tables, outputs, march(5), REPLACE)
    (backup_path,) = Path(outputs.root, "_earlier").iterdir()
    assert (
        len(read_gbk(backup_path)) == len(example.EXPECTED_REPORT)
        and not Path(outputs.report_path).exists()
    )

    run_daily(changed_tables, outputs, march(5), REPLACE)
    assert_records_equal(
        read_csv_export(spark, outputs.report_path), example.EXPECTED_REPORT[-1:]
    )
    assert outputs.history.current_number() == 1


def test_redo_corrections_needs_no_feed_and_rewrites_only_changed_partitions(
    spark, tables, outputs, tmp_path
):
    run_daily(tables, outputs, march(5), REPLACE)
    late_record = {"dt": march(1), "project_id": 1003, "slot_id": 41, "media_clicks": 3}
    updated_data = example.TABLES | {
        "third_party": [*example.TABLES["third_party"], late_record]
    }
    input_dir = write_tables(tmp_path / "updated", updated_data | {"delivery_feed": []})
    redo_corrections(InputTables(spark, input_dir), outputs)

    first, *rest = example.EXPECTED_HISTORY
    assert_records_equal(outputs.history.read(), [first | late_record, *rest])
    old, new = outputs.history.versions()
    assert {day for day in new.days if new.days[day] != old.days[day]} == {march(1)}
    assert list(new.note["settled"]) == [str(march(day)) for day in (2, 3, 4)]

    output_mtimes = get_file_mtimes(outputs.history.root), get_file_mtimes(
        outputs.report_path
    )
    redo_corrections(InputTables(spark, input_dir), outputs)
    assert (
        get_file_mtimes(outputs.history.root),
        get_file_mtimes(outputs.report_path),
    ) == output_mtimes
