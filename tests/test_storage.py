from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when

from slotledger.errors import LedgerError, MissingInput, WriteConflict
from slotledger.sources.day_table import DayPartitionedTable, write_snapshot
from slotledger.sources.exports import read_csv_export, write_csv, write_table
from slotledger.sources.scratch import scratch_path, workspace
from slotledger.sources.tables import create_small_df
from tests.support import assert_rows_equal, get_file_mtimes, march, read_gbk

STORED_ROWS = [
    ("a", march(1)),
    ("b", march(2)),
    ("b", march(2)),
    ("c", march(3)),
    ("d", None),
]


def create_dated_df(spark, rows):
    return create_small_df(spark, rows, "v string, dt date")


def create_failing_df(spark):
    """Create a DataFrame whose last partition raises an error, to simulate a partial write."""
    value = when(col("id") == 3, raise_error("made-up failure")).otherwise("x")
    return spark.range(0, 4, 1, 4).select(value.alias("v"), lit(march(1)).alias("dt"))


@pytest.fixture
def table(spark, tmp_path):
    return write_snapshot(
        create_dated_df(spark, STORED_ROWS), str(tmp_path / "my table")
    )


def test_all_versions_remain_readable(spark, table):
    table.publish(create_dated_df(spark, []), {"why": "emptied"})
    assert_rows_equal(table.read(1), STORED_ROWS)
    assert_rows_equal(table.read(), [])
    assert (
        table.read().dtypes == table.read(1).dtypes == [("v", "string"), ("dt", "date")]
    )
    assert table.current().note == {"why": "emptied"}
    with pytest.raises(MissingInput):
        table.read(3)


def test_replace_days_does_not_modify_existing_files(spark, table):
    mtimes_before = get_file_mtimes(table.root)
    new_rows = [("new", march(2)), ("added", march(3))]
    table.replace_days(
        create_dated_df(spark, new_rows).withColumn("extra", lit(1)),
        {march(1), march(2)},
    )

    assert_rows_equal(table.read(), [*new_rows, *STORED_ROWS[3:]])
    assert table.days() == {march(2), march(3), None}
    assert mtimes_before.items() <= get_file_mtimes(table.root).items()
    expired_partitions = [
        Path(folder).name for folder in table.expired_folders(keep_versions=1)
    ]
    assert expired_partitions == ["dt=2018-03-01", "dt=2018-03-02"]
    assert table.expired_folders(keep_versions=2) == []


def test_read_with_day_filter_prunes_partitions(table):
    df = table.read(days={march(1), march(9), None})
    assert_rows_equal(df, [STORED_ROWS[0], STORED_ROWS[4]])
    assert len(df.inputFiles()) == 2


def test_uncommitted_and_failed_writes_are_not_visible(spark, table):
    table.draft(create_dated_df(spark, [("draft", march(1))]))
    with pytest.raises(PySparkException, match="made-up failure"):
        table.publish(create_failing_df(spark))
    assert_rows_equal(DayPartitionedTable(spark, table.root).read(), STORED_ROWS)


def test_commit_on_stale_version_raises_write_conflict(spark, table):
    stale_draft = table.draft(create_dated_df(spark, [("slow", march(1))]))
    DayPartitionedTable(spark, table.root).publish(
        create_dated_df(spark, [("fast", march(1))])
    )
    with pytest.raises(WriteConflict):
        table.commit(stale_draft, base=1)
    assert_rows_equal(table.read(), [("fast", march(1))])


def test_csv_round_trip_preserves_text_except_newlines_and_non_gbk_chars(
    spark, tmp_path
):
    texts = [
        " 无线端 ",
        'a,"b"',
        "back\\slash\\",
        '\\"',
        "#1",
        "two\r\nlines",
        "no 😀",
        None,
    ]
    expected = [*texts[:5], "two??lines", "no ?", None]
    df = create_small_df(
        spark, [(text, 2.5e10) for text in texts], "label string, n double"
    )
    path = write_csv(
        df, str(tmp_path / "merge"), run_date=march(5), headers={"label": "备注"}
    )

    assert Path(path).name == "merge_20180305"
    assert_rows_equal(
        read_csv_export(spark, path), [(text, 2.5e10) for text in expected]
    )
    raw_rows = [(row["备注"] or None, row["n"]) for row in read_gbk(path)]
    assert_rows_equal(raw_rows, [(text, "25000000000") for text in expected])


def test_single_column_csv_preserves_null_and_blank_rows(spark, tmp_path):
    rows = [(None,), (" ",), ("x",)]
    path = write_csv(create_small_df(spark, rows, "v string"), str(tmp_path / "out"))
    assert_rows_equal(read_csv_export(spark, path), rows)


def test_headers_may_differ_only_by_case(spark, tmp_path):
    df = create_small_df(spark, [(1, 2)], "a int, b int")
    headers = {"a": "项目id", "b": "项目ID"}
    path = write_csv(df, str(tmp_path / "out"), headers=headers)
    assert read_gbk(path) == [{"项目id": "1", "项目ID": "2"}]
    assert spark.conf.get("spark.sql.caseSensitive") == "false"


def test_export_replaces_previous_export_only_on_success(spark, tmp_path):
    path = write_csv(create_dated_df(spark, STORED_ROWS), str(tmp_path / "report"))
    with pytest.raises(PySparkException, match="made-up failure"):
        write_csv(create_failing_df(spark), path)
    assert_rows_equal(read_csv_export(spark, path), STORED_ROWS)

    write_csv(create_dated_df(spark, STORED_ROWS[:1]), path)
    assert_rows_equal(read_csv_export(spark, path), STORED_ROWS[:1])
    (backup_dir,) = (tmp_path / "_earlier").iterdir()
    assert len(read_gbk(backup_dir)) == len(STORED_ROWS)


def test_write_table_does_not_overwrite_non_export_directory(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(WriteConflict):
        write_table(create_dated_df(spark, STORED_ROWS), str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]


def test_workspace_cleans_up_only_its_own_directory(spark):
    with workspace(spark) as materialize_outer:
        outer_df = materialize_outer(create_dated_df(spark, STORED_ROWS))
        with workspace(spark) as materialize_inner:
            inner_file = Path(
                materialize_inner(outer_df).inputFiles()[0].removeprefix("file:")
            )
            assert inner_file.exists()
        assert not inner_file.exists()
        assert_rows_equal(outer_df, STORED_ROWS)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    mock_spark = SimpleNamespace(
        sparkContext=cluster_context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert scratch_path(mock_spark, "work").startswith("hdfs:///shared/work-")
    with pytest.raises(LedgerError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(sparkContext=cluster_context, conf={}), "work")
