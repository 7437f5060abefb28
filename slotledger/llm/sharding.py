"""Partition a corpus into shards, minimising the size of the largest shard.

Rows with identical text form a group that is never split. Groups are laid out contiguously in hash
order, which also randomises the corpus order, and Spark computes each group's byte range. A binary
search then finds the minimum shard capacity at which greedy packing fits all groups. The search
only needs the groups near the cut points, so only those are collected to the driver.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    col,
    desc,
    exists,
    lag,
    lit,
    octet_length,
    pmod,
    shiftrightunsigned,
    to_json,
    when,
    xxhash64,
)

from slotledger.functions import quoted
from slotledger.llm.tables import literal_table, pack_columns, unpack_columns
from slotledger.llm.text import null_to_empty
from slotledger.sources.scratch import Keep, materialize, workspace

ROW_OVERHEAD = 8

# Cumulative sums are computed in parallel within 2 ** 12 hash blocks.
_BLOCK_BITS = 12
# Groups are salted into cells so that no single task has to number all rows of a group. The cell
# count targets this many rows per cell, even if one group contains the entire table.
_ROWS_PER_CELL = 200_000
_MIN_CELLS = 256
# The search fetches the groups within this many bytes of a cut point.
_FETCH_RADIUS = 1 << 18


@dataclass(frozen=True)
class _ByteLayout:
    """Cells with their group's ``start`` and ``end`` offsets, and the byte range of each block."""

    cells: DataFrame
    blocks: Sequence[tuple[int, int, int]]

    def marked(self, offsets: Sequence[int], radius: int = 0) -> DataFrame:
        """Join each cell to the sorted ``offsets`` within ``radius`` bytes of its block.

        ``marks`` holds the matching offsets, and ``before`` counts the offsets preceding them.
        """
        rows = []
        for block, start, end in self.blocks:
            first = bisect_left(offsets, start - radius)
            rows.append(
                (block, first, offsets[first : bisect_right(offsets, end + radius)])
            )
        fields = "block long, before int, marks array<long>"
        return self.cells.join(
            literal_table(self.cells.sparkSession, rows, fields), "block"
        )

    def groups_near(self, offsets: Sequence[int]) -> dict[int, int]:
        """Return a start-to-end offset mapping for the groups near any of ``offsets``."""
        low = col("start") - _FETCH_RADIUS
        high = col("end") + _FETCH_RADIUS
        is_near = exists("marks", lambda offset: offset.between(low, high))
        groups = self.marked(offsets, _FETCH_RADIUS).filter(col("leads") & is_near)
        return dict(groups.select("start", "end").collect())

    def last_starts(self, count: int) -> list[int]:
        starts_df = self.cells.filter("leads").select("start").orderBy(desc("start"))
        return sorted(start for (start,) in starts_df.take(count))


def find_min_capacity_cuts(
    groups: Mapping[int, int], start: int, end: int, n_shards: int
) -> list[int]:
    """Return greedy cut points at the minimum capacity that fits a byte range in ``n_shards``.

    ``groups`` maps start offsets to end offsets. A cut may fall anywhere except inside a group.
    The range after the last full shard is searched again for a smaller capacity; otherwise all
    unused capacity would end up in the final shard.
    """
    starts, bounds = sorted(groups), [start]

    def pack_greedily(capacity: int) -> list[int]:
        ends = bounds[-1:]
        for _ in range(n_shards + 1 - len(bounds)):
            limit = min(ends[-1] + capacity, end)
            idx = bisect_right(starts, limit) - 1
            ends.append(
                starts[idx] if idx >= 0 and limit < groups[starts[idx]] else limit
            )
        return ends

    while len(bounds) <= n_shards:
        capacity = bisect_left(
            range(end - bounds[-1]), end, key=lambda c: pack_greedily(c)[-1]
        )
        ends = pack_greedily(capacity)
        last_full = max(
            i for i in range(1, len(ends)) if ends[i] - ends[i - 1] == capacity
        )
        bounds += ends[1 : last_full + 1]
    return bounds[1:-1]


def _minimax_cuts(
    layout: _ByteLayout, start: int, end: int, n_shards: int
) -> list[int]:
    """Compute cut points from the known groups, fetching more until no cut splits a group.

    Unfetched groups can only increase the capacity, so the first valid solution is optimal.
    """
    groups: dict[int, int] = {}
    while True:
        cuts = find_min_capacity_cuts(groups, start, end, n_shards)
        unverified_cuts = [cut for cut in cuts if cut not in groups and cut != end]
        if not unverified_cuts:
            # Greedy packing can exhaust the groups early; reserve one for each remaining shard.
            return list(map(min, cuts, layout.last_starts(n_shards - 1)))
        groups |= layout.groups_near(unverified_cuts)


def _find_oversized_groups(
    cells: DataFrame, total_bytes: int, n_shards: int
) -> dict[int, int]:
    """Return the byte size of each oversized group, largest first.

    A group is oversized if its size is at least the remaining bytes per remaining shard.
    """
    groups = cells.groupBy("group").agg(F.sum("bytes").alias("bytes"))
    oversized: dict[int, int] = {}
    for group, size in groups.orderBy(desc("bytes"), "group").take(n_shards - 1):
        if size * (n_shards - len(oversized)) < total_bytes:
            break
        oversized[group] = size
        total_bytes -= size
    return oversized


def _build_layout(
    cells: DataFrame, leading: Sequence[int], persist: Keep
) -> _ByteLayout:
    """Compute byte and row offsets, placing ``leading`` groups first, each in its own block."""
    pos = array_position(lit(list(reversed(leading))).cast("array<long>"), col("group"))
    hash_block = shiftrightunsigned("group", 64 - _BLOCK_BITS)
    cells = cells.withColumn("block", when(pos > 0, -pos).otherwise(hash_block))

    totals = sorted(cells.groupBy("block").agg(F.sum("bytes"), F.sum("rows")).collect())
    blocks = [block for block, _, _ in totals]
    byte_offsets = [0, *accumulate(size for _, size, _ in totals)]
    row_offsets = [0, *accumulate(n_rows for _, _, n_rows in totals)]
    offsets_df = literal_table(
        cells.sparkSession,
        zip(blocks, byte_offsets, row_offsets),
        "block long, byte_offset long, row_offset long",
    )

    group_window = Window.partitionBy("block").orderBy("group")
    cell_window = Window.partitionBy("block").orderBy("group", "cell")
    end = col("byte_offset") + F.sum("bytes").over(group_window)
    layout_df = cells.join(offsets_df, "block").select(
        "block",
        "group",
        "cell",
        (end - F.sum("bytes").over(group_window.rangeBetween(0, 0))).alias("start"),
        end.alias("end"),
        (col("row_offset") + F.sum("rows").over(cell_window) - col("rows")).alias(
            "first_row"
        ),
        (~lag("group").over(cell_window).eqNullSafe(col("group"))).alias("leads"),
    )
    return _ByteLayout(
        persist(layout_df), list(zip(blocks, byte_offsets, byte_offsets[1:]))
    )


def _plan_shards(df: DataFrame, n_shards: int) -> DataFrame:
    """Return the ``shard`` and ``first_slot`` of each cell."""
    with workspace(df.sparkSession) as persist:
        aggs = F.sum("size").alias("bytes"), F.count("*").alias("rows")
        cells = persist(df.groupBy("group", "cell").agg(*aggs))
        total_bytes = cells.agg(F.sum("bytes")).first()[0] or 0
        oversized = _find_oversized_groups(cells, total_bytes, n_shards)
        layout = _build_layout(cells, list(oversized), persist)
        cuts = list(accumulate(oversized.values()))
        if (oversized_bytes := sum(oversized.values())) < total_bytes:
            cuts += _minimax_cuts(
                layout, oversized_bytes, total_bytes, n_shards - len(oversized)
            )

        n_prior_cuts = F.size(F.filter("marks", lambda cut: cut <= col("start")))
        sharded_df = layout.marked(cuts).withColumn(
            "shard", col("before") + n_prior_cuts
        )
        shard_starts = sharded_df.groupBy("shard").agg(
            F.min("first_row").alias("shard_row")
        )
        first_slot = (col("first_row") - col("shard_row")).alias("first_slot")
        plan_df = sharded_df.join(broadcast(shard_starts), "shard")
        return materialize(plan_df.select("group", "cell", "shard", first_slot))


def assign_shards(docs: DataFrame, n_shards: int) -> DataFrame:
    """Add ``size``, ``shard`` (zero-based) and ``slot`` (consecutive from 0 per shard) to each row.

    A row's size is the UTF-8 byte length of its text (0 if null) plus `ROW_OVERHEAD`. Identical
    texts go to the same shard, as do null texts. An oversized group gets a dedicated shard so that
    it does not inflate the capacity of the others. A shard is empty only if there are fewer groups
    than shards. Duplicate rows and rows with null IDs each get their own slot, and empty input
    produces empty output. All input columns are preserved, except that existing ``size``, ``shard``
    and ``slot`` columns are overwritten. The result does not depend on how ``docs`` is partitioned.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    other_cols = [
        col(quoted(name)).cast("string") for name in docs.columns if name != "text"
    ]
    sort_key = xxhash64(to_json(array(*other_cols)))
    packed_df = pack_columns(
        docs,
        group=xxhash64("text"),
        cell=pmod(sort_key, max(docs.count() // _ROWS_PER_CELL, _MIN_CELLS)),
        order=sort_key,
        size=octet_length(null_to_empty("text")).cast("long") + ROW_OVERHEAD,
    )
    row_number = F.row_number().over(
        Window.partitionBy("group", "cell").orderBy("order")
    )
    joined_df = packed_df.join(_plan_shards(packed_df, n_shards), ["group", "cell"])
    assigned_df = joined_df.withColumn("slot", col("first_slot") + row_number - 1)
    return unpack_columns(assigned_df, "size", "shard", "slot")


def write_shards(df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard, with rows in slot order across files sorted by name."""
    sorted_df = df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
