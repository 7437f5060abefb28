"""A versioned Parquet table, partitioned by day, that supports time travel.

::

    <root>/data/write_id=<id>/dt=<day>/*.parquet    immutable data files
    <root>/versions/00000002.json                   manifest of version 2: write ids for each day

Spark writes the data files first, then a small manifest is renamed into place. Commits are
therefore atomic, and a job that fails between the two steps leaves the table unchanged. A version
that overwrites a few partitions shares all other files with the previous version.

Only one writer at a time is supported; a commit fails if another job has committed first.
"""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import date
from functools import lru_cache
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    desc,
    input_file_name,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import StructType

from slotledger.errors import MissingInput, WriteConflict
from slotledger.operators import conform_to_schema, select_columns, task_of
from slotledger.schema import ATTRIBUTE_COLUMNS, PLACEMENT_KEY
from slotledger.session import setting
from slotledger.sources.files import FileSystem, literal_path

# The partition value that Spark uses for rows with a null date.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Cluster rows with equal attributes within a day for better compression on disk and in shuffles.
_SORT_COLUMNS = (*ATTRIBUTE_COLUMNS, *PLACEMENT_KEY)

# Minimum average rows per task for a run (one day of one input file) to be copied unshuffled.
_RUN_ROWS = 10_000
# At most this many runs, largest first, skip the shuffle.
_MAX_RUNS = 100_000
# Limit the input of each copy task so that it can be sorted in memory.
_COPY_BYTES = "16m"


def _format_partition_value(day: date | None) -> str:
    return _NULL_PARTITION if day is None else day.isoformat()


def _parse_partition_value(value: str) -> date | None:
    return None if value == _NULL_PARTITION else date.fromisoformat(value)


@dataclass(frozen=True)
class Version:
    """A committed snapshot of a table.

    Attributes:
        number: Version number, starting at 1.
        schema: The table schema.
        days: Write ids for each non-empty day partition (``None`` for rows with a null date).
        note: Metadata recorded by the committing job, such as its run date.
    """

    number: int
    schema: StructType
    days: Mapping[date | None, list[str]]
    note: Mapping[str, Any]


@dataclass(frozen=True)
class StagedWrite:
    """Data that has been written but not yet committed to a version.

    Attributes:
        write_id: Identifies the folder that contains the data files.
        schema: Schema of the written data.
        days: Day partitions that were written.
        replaces: Existing day partitions to overwrite; ``None`` for the whole table.
    """

    write_id: str
    schema: StructType
    days: Collection[date | None]
    replaces: Collection[date | None] | None


class DayPartitionedTable:
    """A versioned table stored under ``root`` and partitioned by the date column ``day_column``."""

    def __init__(self, spark: SparkSession, root: str, day_column: str = "dt") -> None:
        self.spark = spark
        self.root = root
        self.day_column = day_column
        self._files = FileSystem(spark, root)
        # Data folders are immutable, so cache the last scan to avoid listing them again.
        self._scan = lru_cache(maxsize=1)(self._list_and_scan)

    def current_number(self) -> int:
        """Return the latest version number, or 0 if nothing has been committed."""
        # A stream creates too many versions to list. They are contiguous, so search exponentially.
        number, step = 0, 1
        while step:
            if self._files.exists(self._version_path(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        return number

    def version(self, number: int) -> Version:
        if not self._files.exists(self._version_path(number)):
            raise MissingInput(f"{self.root} has no version {number}")
        manifest = self._files.read_json(self._version_path(number))
        days = {
            _parse_partition_value(value): write_ids
            for value, write_ids in manifest["days"].items()
        }
        return Version(
            number, StructType.fromJson(manifest["schema"]), days, manifest["note"]
        )

    def versions(self) -> list[Version]:
        """Return all committed versions, oldest first."""
        return [self.version(number) for number in range(1, self.current_number() + 1)]

    def current(self) -> Version | None:
        """Return the latest version, or ``None`` if nothing has been committed."""
        number = self.current_number()
        return self.version(number) if number else None

    def days(self) -> set[date | None]:
        """Return the non-empty day partitions of the current version without scanning data."""
        current = self.current()
        return set(current.days) if current else set()

    def read(
        self, number: int | None = None, days: Collection[date | None] | None = None
    ) -> DataFrame:
        """Read a version (the current one by default), optionally limited to ``days``."""
        version = self.current() if number is None else self.version(number)
        if version is None:
            raise MissingInput(f"nothing has been published to {self.root}")
        folders = self._folders(version, version.days if days is None else days)
        return self._scan(version.schema, *folders)

    def publish(self, df: DataFrame, note: Mapping[str, Any] | None = None) -> Version:
        """Commit a new version that overwrites the whole table with ``df``."""
        base = self.current_number()
        return self.commit(self.draft(df), base, note)

    def replace_days(
        self,
        df: DataFrame,
        days: Collection[date | None],
        note: Mapping[str, Any] | None = None,
        base: int | None = None,
    ) -> Version:
        """Commit a version that drops ``days`` and appends ``df``, conformed to the table schema.

        Only ``df`` is written. A listed day with no new rows ends up empty, and rows for an
        unlisted day are appended to its partition. If ``df`` depends on an earlier read of the
        table, pass that version number as ``base`` to detect write conflicts.
        """
        if base is None:
            base = self.current_number()
        if base:
            task_fields = [df.schema[name] for name in task_of(df)]
            df = conform_to_schema(
                df, StructType([*self.version(base).schema, *task_fields])
            )
        return self.commit(self.draft(df, days), base, note)

    def draft(
        self, df: DataFrame, replaces: Collection[date | None] | None = None
    ) -> StagedWrite:
        """Stage ``df`` without committing it. Data already partitioned by task skips the shuffle."""
        task_columns = task_of(df)
        return self._write(
            df.drop(*task_columns) if task_columns else self._gathered(df), replaces
        )

    def draft_copy(self, df: DataFrame) -> StagedWrite:
        """Stage a full overwrite, like `draft`, from a DataFrame read directly from files.

        In files that were appended to over time, most rows form long runs with the same date. Each
        long run is written by the task that reads it, and only the remaining rows are shuffled.
        """
        run_key = xxhash64(input_file_name(), self.day_column)
        with setting(self.spark, "spark.sql.files.maxPartitionBytes", _COPY_BYTES):
            run_tasks_df = df.select(
                run_key.alias("run"), spark_partition_id().alias("task")
            )
            counts_df = run_tasks_df.groupBy("run", "task").count()
            run_sizes_df = counts_df.groupBy("run").agg(avg("count").alias("rows"))
            longest_runs = (
                run_sizes_df.filter(col("rows") >= _RUN_ROWS)
                .orderBy(desc("rows"))
                .take(_MAX_RUNS)
            )
            if not longest_runs:
                return self.draft(df)
            in_long_run = run_key.isin([row["run"] for row in longest_runs])
            return self._write(
                df.filter(in_long_run).union(self._gathered(df.filter(~in_long_run))),
                None,
            )

    def commit(
        self,
        staged: StagedWrite,
        base: int,
        note: Mapping[str, Any] | None = None,
        onto: int = 0,
    ) -> Version:
        """Commit a staged write as version ``base + 1``; raise `WriteConflict` if that exists.

        Partitions that it does not overwrite carry over from ``base``, or from the earlier version
        ``onto`` if given.
        """
        days = {}
        if base and staged.replaces is not None:
            existing_days = self.version(onto or base).days
            days = {
                day: write_ids
                for day, write_ids in existing_days.items()
                if day not in staged.replaces
            }
        for day in staged.days:
            days[day] = [*days.get(day, ()), staged.write_id]
        version = Version(base + 1, staged.schema, days, dict(note or {}))

        pending_path = f"{self._write_path(staged.write_id)}/_version.json"
        serialized_days = {
            _format_partition_value(day): write_ids for day, write_ids in days.items()
        }
        self._files.write_json(
            pending_path,
            {
                "note": version.note,
                "schema": staged.schema.jsonValue(),
                "days": serialized_days,
            },
        )
        try:
            self._files.move(pending_path, self._version_path(version.number))
        except FileExistsError as exc:
            raise WriteConflict(
                f"{self.root} has changed since version {base}"
            ) from exc
        return version

    def expired_folders(self, keep_versions: int) -> list[str]:
        """List partition folders referenced only by versions before the last ``keep_versions``.

        The table never deletes data; this list is for an external process that enforces retention.
        """
        if keep_versions < 1:
            raise ValueError("the current version must be kept")
        folders = [
            set(self._folders(version, version.days)) for version in self.versions()
        ]
        return sorted(set().union(*folders).difference(*folders[-keep_versions:]))

    def lost_days(self, number: int) -> set[date | None]:
        """Return the days of a version that are unreadable because a folder has been deleted."""
        version = self.version(number)
        folders_by_day = {day: self._folders(version, [day]) for day in version.days}
        return {
            day
            for day, folders in folders_by_day.items()
            if not all(map(self._files.exists, folders))
        }

    def _gathered(self, df: DataFrame) -> DataFrame:
        # Rebalancing coalesces a small day into one file and splits a large one across many tasks.
        return df.hint("rebalance", self.day_column)

    def _write(
        self, df: DataFrame, replaces: Collection[date | None] | None
    ) -> StagedWrite:
        write_id = f"w{uuid4().hex}"
        folder = self._write_path(write_id)
        sort_columns = [name for name in _SORT_COLUMNS if name in df.columns]
        writer = df.sortWithinPartitions(self.day_column, *sort_columns).write
        writer.partitionBy(self.day_column).parquet(folder, compression="zstd")
        days = [
            _parse_partition_value(name.partition("=")[2])
            for name in self._files.names(folder)
        ]
        return StagedWrite(write_id, df.schema, days, replaces)

    def _version_path(self, number: int) -> str:
        return f"{self.root}/versions/{number:08d}.json"

    def _write_path(self, write_id: str) -> str:
        return f"{self.root}/data/write_id={write_id}"

    def _folders(self, version: Version, days: Collection[date | None]) -> list[str]:
        return sorted(
            f"{self._write_path(write_id)}/{self.day_column}={_format_partition_value(day)}"
            for day in set(days)
            for write_id in version.days.get(day, ())
        )

    def _list_and_scan(self, schema: StructType, *folders: str) -> DataFrame:
        if not folders:
            return conform_to_schema(self.spark.range(0).select(), schema)
        reader = self.spark.read.schema(schema).option("basePath", f"{self.root}/data")
        return select_columns(reader.parquet(*map(literal_path, folders)), schema.names)


def write_snapshot(history_df: DataFrame, root: str) -> DayPartitionedTable:
    """Commit ``history_df`` as the next version under ``root``, retaining earlier versions."""
    table = DayPartitionedTable(history_df.sparkSession, root)
    table.publish(history_df)
    return table
