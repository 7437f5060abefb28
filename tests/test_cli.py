import pytest

from slotledger.cli import main
from slotledger.sources.day_table import DayPartitionedTable
from tests import example
from tests.support import assert_records_equal, read_gbk, write_tables

LAYOUT = {
    "rename_map": [{"row_no": 1, "source_name": "dt", "export_name": "day"}],
    "export_columns": [
        {"col_no": 2, "export_name": "day"},
        {"col_no": 1, "export_name": "clicks"},
    ],
}


@pytest.fixture
def folders(spark, tmp_path):
    input_dir = write_tables(tmp_path / "in", example.TABLES | LAYOUT)
    return ["--inputs", input_dir, "--output", str(tmp_path / "out")]


def test_run_requires_overlap_policy_and_supports_extract_only(
    spark, tmp_path, folders, capsys
):
    run_args = ["run", *folders, "--run-date", "2018-03-05"]
    assert main(run_args) == 1
    assert "history ends on 2018-03-03" in capsys.readouterr().err

    assert (
        main(
            [
                *run_args,
                "--on-overlap",
                "replace",
                "--extract-only",
                "--layout",
                folders[1],
            ]
        )
        == 0
    )
    assert list(read_gbk(tmp_path / "out" / "merge_20180305")[0]) == ["clicks", "day"]
    history = DayPartitionedTable(spark, str(tmp_path / "out" / "history"))
    assert history.current() is None

    assert main(["catch-up", *folders]) == 0
    assert_records_equal(history.read(), example.EXPECTED_HISTORY)


def test_stream_resumes_from_checkpoint(spark, tmp_path, folders):
    for _ in range(2):
        assert main(["stream", "matched-measurements", *folders]) == 0
    table = DayPartitionedTable(spark, str(tmp_path / "out" / "table"))
    assert (table.current_number(), table.read().count()) == (1, 6)
    matches_path = str(tmp_path / "matches")
    assert (
        main(
            [
                "stream",
                "matched-measurements",
                *folders,
                "--compact",
                "--save",
                matches_path,
            ]
        )
        == 0
    )
    assert spark.read.parquet(matches_path).filter("status = 'matched'").count() == 1


def test_maintenance_and_compare_commands_work_without_daily_run(
    spark, tmp_path, folders
):
    push_args = [*folders, "--run-date", "2018-03-05"]
    output_args = folders[2:]
    assert main(["append", *push_args]) == 1
    commands = [
        ["overlay", *folders],
        ["upsert", *push_args],
        ["repair", *folders],
        ["correct", *folders],
    ]
    for command in (
        *commands,
        ["deduplicate", *output_args],
        ["timeline", *output_args],
    ):
        assert main(command) == 0
    assert (
        DayPartitionedTable(spark, str(tmp_path / "out" / "timeline"))
        .current()
        .note["through"]
        == 5
    )

    assert (
        main(["compare", *output_args, "2", "3", "--save", str(tmp_path / "log")]) == 0
    )
    changes_df = spark.read.parquet(str(tmp_path / "log"))
    assert dict(changes_df.groupBy("change_type").count().collect()) == {
        "updated": 1,
        "inserted": 3,
    }
    assert main(["compare", *output_args, "1", "9"]) == 1


def test_queries_are_listed_and_run_by_name(spark, tmp_path, folders, capsys):
    assert main(["list"]) == 0
    assert "third_party_totals" in capsys.readouterr().out
    assert main(["query", "expected_deliveries", *folders, "--date", "2018-03-03"]) == 0
    assert spark.read.parquet(str(tmp_path / "out")).count() == 1
    assert main(["query", "third_party_totals", *folders, "--date", "2018-03-03"]) == 1
    assert main(["query", "expected_deliveries", *folders]) == 1
    assert "needs a --date" in capsys.readouterr().err
