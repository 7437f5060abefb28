"""Store all history versions in one table of rows with validity ranges, similar to SCD Type 2.

A timeline has one row per distinct history row and maximal range of consecutive versions in which
its occurrence count, ``copies``, is constant. The range runs from ``first_version`` to
``last_version``, which is null if it includes the latest version. Once a version is in the timeline,
its own data files are no longer needed.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lead,
    least,
    lit,
    sequence,
    when,
)

from slotledger.errors import MissingInput
from slotledger.functions import on_days, quoted
from slotledger.operators import Dealer, union_by_name
from slotledger.schema import PLACEMENT_KEY
from slotledger.sources.day_table import DayPartitionedTable, Version

_SPAN = ("copies", "first_version", "last_version")
_VERSIONS_AT_ONCE = 16
_COPIES_PER_TASK = 100_000

# Maps each version number to the days that changed since the previous version.
_ChangedDaysByVersion = dict[int, set[date | None]]


def _writes_by_day(version: Version) -> dict[str, list[str]]:
    return {
        day.isoformat() if day else "": writes for day, writes in version.days.items()
    }


def _find_changed_days(
    before: dict[str, list[str]], versions: Sequence[Version]
) -> _ChangedDaysByVersion:
    changes = {}
    for version in versions:
        after = _writes_by_day(version)
        changed_days = (
            day for day in {*before, *after} if before.get(day) != after.get(day)
        )
        changes[version.number] = {
            date.fromisoformat(day) if day else None for day in changed_days
        }
        before = after
    return changes


def _last_unchanged_version(
    changes: _ChangedDaysByVersion, since_version: int
) -> Column:
    """Return the last version before a row's partition next changes, or null if it never does."""
    end_versions = (
        when(on_days(days), n - 1) for n, days in changes.items() if n > since_version
    )
    return coalesce(*end_versions, lit(None).cast("int"))


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Sum each row's overlapping spans and merge adjacent spans with equal ``copies``.

    Spans are converted to count deltas and pre-aggregated, so each window has at most one delta per
    version. The spans are repartitioned up front and need no further shuffle before being written.
    """
    data_columns = [name for name in spans.columns if name not in _SPAN]
    keys = [name for name in PLACEMENT_KEY if name in data_columns] or data_columns
    spans = Dealer.of(spans, keys=keys, days=1, weight=2).deal(spans)
    group_columns = [quoted(name) for name in spans.columns if name not in _SPAN]
    deltas = expr(
        "stack(2, first_version, copies, last_version + 1, -copies) AS (first_version, copies)"
    )
    net_deltas_df = (
        spans.select(*group_columns, deltas)
        .filter("first_version IS NOT NULL")
        .groupBy(*group_columns, "first_version")
        .agg(F.sum("copies").alias("copies"))
    )
    version_window = Window.partitionBy(*group_columns).orderBy("first_version")
    merged_df = net_deltas_df.filter("copies <> 0").select(
        *group_columns,
        F.sum("copies").over(version_window).alias("copies"),
        "first_version",
        (lead("first_version").over(version_window) - 1).alias("last_version"),
    )
    return merged_df.filter("copies > 0")


def extend_timeline(
    timeline: DayPartitionedTable, history: DayPartitionedTable
) -> None:
    """Add new ``history`` versions to the timeline, reading only their changed partitions."""
    latest_version = history.current_number()
    while True:
        base = timeline.current()
        last_processed, writes = (
            (base.note["through"], base.note["writes"]) if base else (0, {})
        )
        version_numbers = range(last_processed + 1, latest_version + 1)[
            :_VERSIONS_AT_ONCE
        ]
        if not version_numbers:
            return
        versions = list(map(history.version, version_numbers))
        changes = _find_changed_days(writes, versions)
        affected_days = set().union(*changes.values())

        spans = []
        for version, changed_days in changes.items():
            span = (
                lit(1).cast("long"),
                lit(version),
                _last_unchanged_version(changes, version),
            )
            spans.append(
                history.read(version, changed_days).withColumns(dict(zip(_SPAN, span)))
            )
        if base:
            end_version = coalesce(
                "last_version", _last_unchanged_version(changes, last_processed)
            )
            spans.append(
                timeline.read(base.number, affected_days).withColumn(
                    "last_version", end_version
                )
            )
        staged_write = timeline.draft(
            _merge_spans(union_by_name(*spans)), affected_days
        )
        metadata = {
            "through": version_numbers[-1],
            "writes": _writes_by_day(versions[-1]),
        }
        timeline.commit(staged_write, base.number if base else 0, metadata)


def history_as_of(timeline: DayPartitionedTable, version: int) -> DataFrame:
    """Reconstruct history as of ``version`` using only the timeline."""
    current = timeline.current()
    if not current or not 1 <= version <= current.note["through"]:
        raise MissingInput(
            f"the timeline under {timeline.root} has no version {version}"
        )
    in_range = lit(version).between(
        col("first_version"), coalesce("last_version", lit(version))
    )
    df = timeline.read(current.number).filter(in_range)

    # Split and repartition rows with very high copy counts to avoid skew when exploding them.
    is_skewed = col("copies") > _COPIES_PER_TASK
    remaining_copies = explode(sequence("copies", lit(1), lit(-_COPIES_PER_TASK)))
    num_partitions = int(timeline.spark.conf.get("spark.sql.shuffle.partitions"))
    chunks_df = (
        df.filter(is_skewed)
        .withColumn("copies", remaining_copies)
        .repartition(num_partitions)
    )
    copy_index = explode(sequence(lit(1), least("copies", lit(_COPIES_PER_TASK))))
    return (
        df.filter(~is_skewed)
        .union(chunks_df)
        .withColumn("copies", copy_index)
        .drop(*_SPAN)
    )
