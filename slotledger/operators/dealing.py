"""Co-partition tables by date, so that grouping, joining and writing share one shuffle.

By default, Spark shuffles a table for each aggregation or join, and again to write it by day.
`Dealer` repartitions it once and stores the partition id in `TASK`. Aggregations, windows and joins
whose keys include that column need no further shuffle, nor does writing to a `DayPartitionedTable`.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    floor,
    lit,
    pmod,
    unix_date,
    xxhash64,
    zeroifnull,
)

from slotledger.functions import quoted
from slotledger.operators.shaping import union_by_name
from slotledger.schema import PLACEMENT_KEY

TASK = "_task"

# A placement's rows change little from day to day, so they compress well when shuffled together.
_WEEK = 7
# Target partition size bounds: small enough to sort in memory, large enough to justify a task.
_MOST_ROWS = 750_000
_FEWEST_ROWS = 20_000
# Number of key hash buckets per period. An oversized bucket indicates a hot key.
_BINS = 128
_UNDATED = -(2**40)


def _period(days: int) -> Column:
    """Bucket ``dt`` into periods of ``days`` consecutive days. Null dates get their own period."""
    return coalesce(floor(unix_date("dt") / days), lit(_UNDATED))


def _hash_keys(keys: Sequence[str]) -> Column:
    return xxhash64(*map(quoted, keys))


def task_of(df: DataFrame) -> list[str]:
    """Return the extra grouping or join keys for ``df``: `TASK` if a `Dealer` partitioned it."""
    return [TASK] if TASK in df.columns else []


@dataclass(frozen=True)
class Dealer:
    """Partitioner that assigns rows by period and key. Never affects results; a no-op by default.

    Attributes:
        keys: The columns hashed to split a large period across several partitions.
        days: The period length in days.
        tasks: The total number of partitions.
        shares: Each period's first partition id and partition count.
    """

    keys: Sequence[str] = PLACEMENT_KEY
    days: int = 1
    tasks: int = 0
    shares: DataFrame | None = None

    @classmethod
    def of(
        cls,
        *tables: DataFrame,
        keys: Sequence[str] = PLACEMENT_KEY,
        days: int = _WEEK,
        weight: int = 1,
    ) -> Self:
        """Plan balanced partitions for ``tables``. Runs a job that collects one row per period.

        If a hot key would overload a partition, returns a no-op partitioner, and operators instead
        pre-aggregate or salt that key. ``weight`` is the number of rows produced per input row.
        """
        spark = tables[0].sparkSession
        bucket_columns = _period(days).alias("period"), pmod(
            _hash_keys(keys), lit(_BINS)
        ).alias("bin")
        bucket_counts = (
            union_by_name(*(df.select(*bucket_columns) for df in tables))
            .groupBy("period", "bin")
            .count()
        )
        period_sizes = sorted(
            bucket_counts.groupBy("period")
            .agg(F.sum("count"), F.max("count"))
            .collect()
        )
        rows_per_core = (
            sum(rows for _, rows, _ in period_sizes)
            / spark.sparkContext.defaultParallelism
        )
        capacity = min(_MOST_ROWS / weight, max(_FEWEST_ROWS, rows_per_core / 2))
        if not period_sizes or any(
            max_bucket_rows - rows / _BINS > capacity
            for _, rows, max_bucket_rows in period_sizes
        ):
            return cls()

        assignments, num_partitions, remaining = [], 0, 0
        for period, rows, _ in period_sizes:
            partitions_needed = ceil(rows / capacity)
            if rows > remaining:
                num_partitions = num_partitions + partitions_needed
                remaining = capacity
            remaining -= rows
            assignments.append(
                {
                    "_period": period,
                    "_first": num_partitions - partitions_needed,
                    "_needed": partitions_needed,
                }
            )
        return cls(
            keys,
            days,
            num_partitions,
            spark.createDataFrame(pa.Table.from_pylist(assignments)),
        )

    def deal(self, df: DataFrame) -> DataFrame:
        """Add `TASK` and repartition by it, co-locating rows with the same day and ``keys``."""
        if not self.tasks or task_of(df):
            return df
        joined = df.join(
            broadcast(self.shares), _period(self.days) == col("_period"), "left"
        )
        partition_id = zeroifnull(
            col("_first") + pmod(_hash_keys(self.keys), "_needed")
        ).cast("int")
        assigned = joined.withColumn(TASK, partition_id).drop(*self.shares.columns)
        return assigned.repartitionById(self.tasks, TASK)
