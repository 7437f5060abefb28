"""Exact Jaccard similarity matching without materializing all pairs in a large group.

A ``sets`` DataFrame holds each ``node``, its ``size`` and its distinct ``shingles``. Two sets match
(share an edge) if their Jaccard similarity is at least ``percent`` percent.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    col,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    max_by,
    min_by,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from slotledger.llm.union_find import (
    LABELS,
    build_forest,
    label_components,
    attach_labels,
)
from slotledger.operators.joins import lookup
from slotledger.operators.skew import find_hot_keys
from slotledger.sources.scratch import Keep

# Target number of shingles per block. A task compares two blocks of sets at a time.
BLOCK_SHINGLES = 100_000
# Growth factor for the number of blocks compared in each successive sweep over a candidate group.
_WIDENING = 4


def verify_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return the (``node``, ``hub``) pairs that meet the Jaccard threshold.

    The input may be heavily skewed on ``hub``. A size filter prunes pairs before their sets are
    shuffled to the hub. Both sides read the sets through the same plan, so Spark reuses the shuffle.
    """

    def select_side(side: str, column: str) -> DataFrame:
        return sets.select("node", column).toDF(side, f"{side}_{column}")

    hot_keys = find_hot_keys(pairs, ["hub"])
    with_hub_size = lookup(
        pairs.select("node", "hub"),
        select_side("hub", "size"),
        ["hub"],
        "inner",
        hot=hot_keys,
    )
    with_node_set = lookup(
        with_hub_size, select_side("node", "shingles"), ["node"], "inner"
    )
    sizes = F.size("node_shingles"), col("hub_size")
    candidates = with_node_set.filter(100 * least(*sizes) >= percent * greatest(*sizes))
    with_both_sets = lookup(
        candidates, select_side("hub", "shingles"), ["hub"], "inner", hot=hot_keys
    )
    overlap = F.size(array_intersect("node_shingles", "hub_shingles")).cast("long")
    return with_both_sets.filter(
        (100 + percent) * overlap >= percent * sum(sizes)
    ).select("node", "hub")


def _prefix_candidate_pairs(
    sets: DataFrame, percent: int, checkpoint: Keep
) -> DataFrame:
    """Generate (``node``, ``hub``) pairs so that matching nodes with different labels share a hub.

    Uses prefix filtering, with each set sorted rarest shingle first. Everything before the first
    shingle that two matching sets share is outside their intersection, so that shingle must fall in
    a short prefix of both. This prunes documents that share only boilerplate. A shingle's hub is the
    set where it ranks earliest, which has the least unique text and is the most likely to match.
    """
    postings = sets.select(
        "node", "label", "size", explode("shingles").alias("shingle")
    )
    has_multiple_labels = (F.min("label") < F.max("label")).alias("contested")
    counts = postings.groupBy("shingle").agg(
        F.count("*").alias("count"), has_multiple_labels
    )
    # Shingles confined to one label are treated as the rarest, so only the others need ranking.
    shared_postings = lookup(
        postings, counts.filter("contested").drop("contested"), ["shingle"], "inner"
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("count"), "shingle")
    size, position = col("size"), col("before")
    ranked = shared_postings.withColumn(
        "before", size - row_number().over(frequency_window)
    )
    prefixes = checkpoint(
        ranked.filter(100 * (size - position) >= percent * size).drop("count")
    )

    hubs = prefixes.groupBy("shingle").agg(
        min_by("node", struct("before", "node")).alias("hub"),
        F.min("before").alias("least_before"),
        F.min("size").alias("least_size"),
        has_multiple_labels,
    )
    min_union_size = greatest(size + col("least_before"), col("least_size") + position)
    star_edges = lookup(prefixes, hubs.filter("contested"), ["shingle"], "inner")
    candidates = star_edges.filter(100 * (size - position) >= percent * min_union_size)
    return candidates.filter("node <> hub").select("node", "hub").distinct()


def _plan_tiles(sets: DataFrame, sweep: int) -> DataFrame:
    """Plan the block layout of each candidate group (``area``) that has multiple labels.

    Sets with the largest label, ``major``, fill ``n_major`` blocks, and the rest fill ``n_minor``.
    Two blocks are compared only if their indices differ by a multiple of ``stride``. The stride
    keeps the average replication factor below `_WIDENING` in sweep 0, and that limit grows by the
    same factor in each later sweep. A stride of 1 is exhaustive and completes the group.
    """
    weights = sets.groupBy("area", "label").agg(F.sum("size").alias("weight"))
    block_counts = weights.groupBy("area").agg(
        max_by("label", struct("weight", "label")).alias("major"),
        ceil(F.max("weight") / BLOCK_SHINGLES).alias("n_major"),
        ceil((F.sum("weight") - F.max("weight")) / BLOCK_SHINGLES).alias("n_minor"),
    )
    n_major = col("n_major")
    n_minor = col("n_minor")
    replication = n_minor * (n_minor + 2 * n_major) / (n_minor + n_major)
    sweeps_left = greatest(floor(log(float(_WIDENING), replication)) - sweep, lit(0))
    return block_counts.filter(n_minor > 0).withColumn(
        "stride", F.pow(_WIDENING, sweeps_left).cast("long")
    )


def _tiles(sets: DataFrame, layout: DataFrame, sweep: int) -> DataFrame:
    """Hash-partition each ``area`` into blocks and replicate each block to its tiles.

    A tile is a (``low``, ``high``) block pair. Sets with the largest label are already connected,
    so they are assigned the last blocks, which are not paired with each other.
    """
    n_major = col("n_major")
    n_minor = col("n_minor")
    stride = col("stride")
    is_major = col("label") == col("major")
    node_hash = xxhash64("node", lit(sweep))
    block = when(is_major, n_minor + pmod(node_hash, n_major)).otherwise(
        pmod(node_hash, n_minor)
    )
    first = block % stride
    last = when(is_major, n_minor).otherwise(n_minor + n_major) - 1
    partner_blocks = when(first <= last, sequence(first, last, stride))
    replicated = lookup(sets, layout, ["area"], "inner").withColumns(
        {"block": block, "partner": explode(partner_blocks)}
    )
    low = least("block", "partner")
    high = greatest("block", "partner")
    return replicated.select(
        "area", low.alias("low"), high.alias("high"), "block", "label", "shingles"
    )


def _tile_links(tile: pa.Table, percent: int) -> Iterator[tuple[int, int]]:
    """Yield pairs of different labels whose sets match across the tile's low and high blocks."""
    low, high = (
        tile.filter(pc.field("block") == pc.field(side)) for side in ("low", "high")
    )
    sets = high["shingles"].combine_chunks()
    vocabulary, shingle_ids = np.unique(sets.flatten().to_numpy(), return_inverse=True)
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    offsets = np.cumsum(sizes) - sizes
    labels = high["label"].to_numpy()
    for label, probe_set in zip(low["label"].to_pylist(), low["shingles"].to_numpy()):
        indices = np.searchsorted(vocabulary[:-1], probe_set)
        probe_mask = np.zeros(len(vocabulary), np.int64)
        probe_mask[indices[vocabulary[indices] == probe_set]] = 1
        overlap = np.add.reduceat(probe_mask[shingle_ids], offsets)
        is_match = (100 + percent) * overlap >= percent * (sizes + len(probe_set))
        yield from (
            (label, other) for other in set(labels[is_match].tolist()) - {label}
        )


def merge_linked_groups(
    sets: DataFrame, labels: DataFrame, percent: int, checkpoint: Keep
) -> DataFrame:
    """Merge the components in ``labels`` that are connected by any matching pair of ``sets``.

    ``sets`` must include a ``label`` column. A prefix filter prunes sets that cannot match and
    splits the rest into candidate groups (``area``). Verifying against hubs finds most merges. The
    remaining sets are compared block by block within their candidate group, and each task emits
    only the edges that merge two components.

    One edge is enough to merge components, so large groups are searched in progressively wider
    sweeps. Only sets still outside the largest component in the final sweep are compared with the
    entire group.
    """

    def find_merge_edges(tile: pa.Table) -> pa.Table:
        return build_forest(_tile_links(tile, percent))

    candidate_pairs = checkpoint(_prefix_candidate_pairs(sets, percent, checkpoint))
    if candidate_pairs.isEmpty():
        return labels
    labels = label_components(
        labels.union(verify_pairs(candidate_pairs, sets, percent)), checkpoint
    )
    members = label_components(candidate_pairs, checkpoint).toDF("node", "area")
    for sweep in count():
        labelled_members = attach_labels(members, labels)
        sets = checkpoint(
            lookup(sets.drop("label", "area"), labelled_members, ["node"], "inner")
        )
        layout = checkpoint(_plan_tiles(sets, sweep))
        tiles = _tiles(sets, layout, sweep).groupBy("area", "low", "high")
        labels = label_components(
            labels.union(tiles.applyInArrow(find_merge_edges, LABELS)), checkpoint
        )
        pending_groups = layout.filter("stride > 1")
        if pending_groups.isEmpty():
            return labels
        members = lookup(
            sets.select("node", "area"), pending_groups, ["area"], "left_semi"
        )
