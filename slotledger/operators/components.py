"""Connected components by iterative graph contraction.

Based on Łącki, Mirrokni and Włodarczyk, "Connected components at scale via local
contractions" (2018): nodes are ranked pseudo-randomly, and each merges into a low-ranked node at
most two hops away. Every iteration removes a constant fraction of the nodes, so the iteration count
is logarithmic even for a long chain, and a star collapses in one iteration. Only aggregates and
lookups are used; adjacency lists are never collected.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    inline,
    lit,
    min_by,
    when,
    xxhash64,
)

from slotledger.operators.joins import lookup
from slotledger.sources.scratch import materialize, workspace


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its lowest-ranked neighbour, or to that neighbour's if it ranks lower."""

    def rank(column: str) -> Column:
        return xxhash64(lit(seed), column)

    symmetric_edges = inline(expr("array(struct(a, b), struct(b AS a, a AS b))"))
    min_neighbours = (
        edges.select(symmetric_edges)
        .groupBy("a")
        .agg(min_by("b", rank("b")).alias("b"))
    )
    two_hop_paths = lookup(
        min_neighbours, min_neighbours.toDF("b", "c"), ["b"], salt=True
    )
    target = when(rank("b") < rank("c"), col("b")).otherwise(col("c"))
    return two_hop_paths.select(col("a").alias("node"), target.alias("component"))


def _relabel_nodes(df: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    joined = lookup(df, merges.toDF(column, "_target"), [column], salt=True)
    return joined.withColumn(column, coalesce("_target", column)).drop("_target")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .filter("a <> b")
        .distinct()
    )


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each ``node`` with a ``component``, the id of a representative node in its component.

    ``edge_list`` has two columns of non-null ids. Nodes that have only self-loops are excluded.
    """
    with workspace(edge_list.sparkSession) as checkpoint:
        edges = _normalize_edges(edge_list.toDF("a", "b"))
        merge_history = []
        for seed in count():
            merges = checkpoint(_find_merge_targets(edges, seed))
            merge_history.append(merges)
            edges = checkpoint(
                _normalize_edges(
                    _relabel_nodes(_relabel_nodes(edges, "a", merges), "b", merges)
                )
            )
            if edges.isEmpty():
                break
        # Resolve the merges in reverse order, because later iterations have smaller tables.
        labels = merge_history.pop()
        for merges in reversed(merge_history):
            labels = _relabel_nodes(merges, "component", labels)
        return materialize(labels)
