"""Find connected components by running union-find on bounded partitions and merging the results."""

import math
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from slotledger.operators.components import connected_components
from slotledger.operators.joins import lookup
from slotledger.sources.scratch import Keep

LINKS_PER_TASK = 500_000
LABELS = "node long, label long"


def build_forest(edges: Iterable[tuple[int, int]]) -> pa.Table:
    """Return each ``node`` in ``edges`` with the smallest node of its component as ``label``."""
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = parents[parent]
            node = parent
        return node

    for a, b in edges:
        a, b = find_root(a), find_root(b)
        parents[max(a, b)] = min(a, b)
    nodes = list(parents)
    columns = [
        pa.array(values, pa.int64()) for values in (nodes, list(map(find_root, nodes)))
    ]
    return pa.table(columns, names=["node", "label"])


def _build_partition_forest(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edges = (edge for batch in batches for edge in zip(*batch.to_pydict().values()))
    yield from build_forest(edges).to_batches()


def attach_labels(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """Add the component ``label`` of each row's ``node``. An isolated node is its own label."""
    return lookup(rows, labels, ["node"]).withColumn("label", coalesce("label", "node"))


def label_components(edges: DataFrame, persist: Keep) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its component's representative (``label``).

    The result is itself an edge list with the same connected components.
    """
    edges = persist(edges.toDF("a", "b"))
    n_tasks = math.ceil(edges.count() / LINKS_PER_TASK)
    if n_tasks <= 1:
        return persist(edges.coalesce(1).mapInArrow(_build_partition_forest, LABELS))

    # Range partitioning keeps most star subgraphs together but splits any too large for one task.
    forests = persist(
        edges.repartitionByRange(n_tasks, "b", "a").mapInArrow(
            _build_partition_forest, LABELS
        )
    )
    roots = persist(forests.groupBy("node").agg(F.min("label").alias("root")))
    root_edges = lookup(forests, roots, ["node"]).select("label", "root")
    merged = connected_components(persist(root_edges.filter("label <> root"))).toDF(
        "root", "label"
    )
    relabelled = lookup(roots, merged, ["root"], salt=True)
    return persist(relabelled.select("node", coalesce("label", "root").alias("label")))
