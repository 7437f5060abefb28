"""Base classes for applying micro-batches to tables exactly once."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection
from datetime import date
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from slotledger.errors import MissingInput
from slotledger.operators import union_by_name
from slotledger.sources.day_table import DayPartitionedTable
from slotledger.sources.files import FileSystem
from slotledger.sources.tables import create_small_df

# Id of the empty batch that initializes the tables when a stream has not produced any data.
_NO_BATCH = -1


class StreamTable(DayPartitionedTable):
    """A merge-on-read table that commits one write per micro-batch and records its batch id.

    ``merge`` combines rows with the same key. Its result must not depend on how the rows are split
    across writes, or on whether some are already merged. By default, all rows are kept.

    After a restart, Spark replays the unfinished batch. The batch id is committed atomically with
    the data, so the table can skip a batch that it has already applied.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        day_column: str = "dt",
        merge: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        super().__init__(spark, root, day_column)
        self._merge = merge

    def note(self, key: str, default: Any = None) -> Any:
        """Return a value from the current version's metadata, or ``default`` if it is missing."""
        current = self.current()
        return current.note.get(key, default) if current else default

    def add_batch(
        self,
        batch_id: int,
        df: DataFrame,
        days: Collection[date | None] = (),
        **note: Any,
    ) -> None:
        """Drop the ``days`` partitions and append ``df``, unless this batch is already committed."""
        if batch_id > self.note("batch_id", _NO_BATCH - 1):
            self.replace_days(self._merge(df), days, {"batch_id": batch_id, **note})

    def merged(self) -> DataFrame:
        """Return the current rows, merged. Single-write partitions are read without a shuffle."""
        fragmented_days = self._pieced_days(1)
        compacted_df = self.read(days=self.days() - fragmented_days)
        return (
            union_by_name(compacted_df, self._merge(self.read(days=fragmented_days)))
            if fragmented_days
            else compacted_df
        )

    def compact(self, max_writes: int = 1) -> None:
        """Compact each partition with more than ``max_writes`` writes. Results are unchanged."""
        if days := self._pieced_days(max_writes):
            current = self.current()
            merged_df = self._merge(self.read(current.number, days))
            self.replace_days(merged_df, days, current.note, current.number)

    def _pieced_days(self, max_writes: int) -> set[date | None]:
        current = self.current()
        writes_by_day = current.days if current else {}
        return {
            day
            for day, write_ids in writes_by_day.items()
            if len(write_ids) > max_writes
        }


class StreamJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoint under ``root``."""

    day_column = "dt"
    # Between batches, a running job compacts day partitions that have more than this many writes.
    max_pieces = 100

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self.table = StreamTable(spark, f"{root}/table", self.day_column, self.merge)

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start a query that processes new data and stops, or triggers every ``interval`` if set."""
        checkpoint = f"{self.root}/checkpoint"
        has_run = self.table.note("batch_id") is not None
        if has_run and not FileSystem(self.spark, checkpoint).exists(checkpoint):
            raise MissingInput(
                f"{checkpoint} is gone, so there is no telling which files are new"
            )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode("update")
            .foreachBatch(self._step)
        )
        return writer.trigger(**trigger).start(checkpointLocation=checkpoint)

    def run(self, *streams: DataFrame, interval: str | None = None) -> Self:
        """Call `start` and wait for the query to terminate, after which `result` is available."""
        query = self.start(*streams, interval=interval)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if not self.table.current_number():
            empty_dfs = [
                create_small_df(self.spark, [], stream.schema) for stream in streams
            ]
            self.apply(self.prepare(*empty_dfs), _NO_BATCH)
        return self

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to `apply`."""
        return union_by_name(*streams)

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the tables. Must be idempotent, as a batch may be replayed."""

    def merge(self, df: DataFrame) -> DataFrame:
        """Combine rows of `table` that share a key (a no-op by default); see `StreamTable`."""
        return df

    def result(self) -> DataFrame:
        """Return the job's current output."""
        return self.table.merged()

    def tables(self) -> list[StreamTable]:
        """Return all tables that the job maintains, including any quarantine table."""
        return [
            value for value in vars(self).values() if isinstance(value, StreamTable)
        ]

    def compact(self, max_writes: int = 1) -> None:
        """Run `StreamTable.compact` on all tables to speed up reads."""
        for table in self.tables():
            table.compact(max_writes)

    def _step(self, batch_df: DataFrame, batch_id: int) -> None:
        self.apply(batch_df, batch_id)
        self.compact(self.max_pieces)
