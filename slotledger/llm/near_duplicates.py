"""Near-duplicate document clustering with SuperMinHash and locality-sensitive hashing (LSH).

1. Sketch each text map-side. Texts with identical shingle sets collapse into one node.
2. Bucket nodes by signature band. Verify each node against its bucket's hub using the full shingle
   sets, so the number of candidate pairs is linear in the bucket size.
3. Compute connected components over the verified edges with union-find.
4. For buckets that still span several components, `set_links.merge_linked_groups` runs an exact
   search for the remaining edges. Bucket size is not capped.

There are no false positives, barring 64-bit shingle hash collisions. An edge is missed only if its
texts share no band. With the defaults, that probability is about 1e-7 at the similarity threshold
and much lower above it.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    first,
    isnull,
    min_by,
    monotonically_increasing_id,
    struct,
    when,
)
from xxhash import xxh3_128_digest

from slotledger.llm.listing import LookupTable
from slotledger.llm.set_links import merge_linked_groups, verify_pairs
from slotledger.llm.superminhash import ShingleSets, split_batches
from slotledger.llm.tables import document_key, pack_columns, unpack_columns
from slotledger.llm.union_find import label_components, attach_labels
from slotledger.operators.joins import lookup
from slotledger.sources.scratch import Keep, materialize, workspace

_LONGS = pa.list_(pa.int64())


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingling, Jaccard threshold and LSH banding settings.

    A text is represented by its distinct shingles of ``shingle_words`` words; a shorter text forms
    a single shingle. Words are split on ASCII whitespace, with A to Z lowercased. Two sets match if
    their Jaccard similarity is at least ``percent`` percent. Sets with similarity ``s`` share no
    band with probability about ``(1 - s ** band_rows) ** bands``, so a lower ``percent`` needs
    fewer rows per band or more bands.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 40
    band_rows: int = 5

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.bands, self.band_rows) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError(
                f"counts must be positive, and the percentage at most 100: {self}"
            )


def _compute_sketches(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each row's shingle set ``size``, ``digest`` and LSH ``buckets``.

    Empty sets use the document key as their digest, so they never match other documents.
    """

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            sets = ShingleSets.of(chunk["text"], config.shingle_words)
            yield (
                chunk.drop_columns("text")
                .append_column("size", pa.array(sets.sizes))
                .append_column(
                    "digest", pa.array(map(xxh3_128_digest, sets.each()), pa.binary())
                )
                .append_column(
                    "buckets",
                    pa.array(
                        list(sets.band_keys(config.bands, config.band_rows)), _LONGS
                    ),
                )
            )

    rows = docs.select(col("doc_id").cast("long"), document_key().alias("key"), "text")
    schema = "doc_id long, key string, size long, digest binary, buckets array<long>"
    digest = when(col("size") > 0, col("digest")).otherwise(col("key").cast("binary"))
    return rows.mapInArrow(sketch_batches, schema).withColumn("digest", digest)


def _compute_shingle_sets(
    docs: DataFrame, candidates: LookupTable, config: SimilarityConfig
) -> DataFrame:
    """Recompute shingle sets for the candidate nodes, which is cheaper than storing every set."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            sets = ShingleSets.of(chunk["text"], config.shingle_words)
            columns = [
                chunk["node"],
                pa.array(sets.sizes),
                pa.array(sets.each(), _LONGS),
            ]
            yield pa.record_batch(columns, names=["node", "size", "shingles"])

    texts = candidates.listed(docs.select(document_key().alias("key"), "text"), "inner")
    deduplicated = texts.select("node", "text").dropDuplicates(["node"])
    return deduplicated.mapInArrow(
        shingle_batches, "node long, size long, shingles array<long>"
    )


def _bucket_star_edges(nodes: DataFrame) -> DataFrame:
    """Pair each ``bucket``'s ``hub`` (its smallest node) with every other ``node`` in it."""
    entries = nodes.filter("size > 0").select(
        "node", explode("buckets").alias("bucket")
    )
    buckets = entries.groupBy("bucket").agg(
        F.min("node").alias("hub"), count("*").alias("n")
    )
    shared_buckets = buckets.filter("n > 1").drop("n")
    return lookup(entries, shared_buckets, ["bucket"], "inner").filter("node <> hub")


def _find_unresolved_nodes(star_edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Return nodes that share a bucket with a not-yet-compared node from another component."""
    members = attach_labels(star_edges.select("bucket", "node"), labels)
    buckets = members.groupBy("bucket").agg(
        (F.min("label") < F.max("label")).alias("mixed")
    )
    unresolved = lookup(members, buckets.filter("mixed"), ["bucket"], "left_semi")
    return unresolved.select("node", "label").distinct()


def _label_components(
    docs: DataFrame, nodes: DataFrame, config: SimilarityConfig, checkpoint: Keep
) -> DataFrame:
    star_edges = checkpoint(_bucket_star_edges(nodes))
    pairs = checkpoint(star_edges.select("node", "hub").distinct())
    paired_nodes = pairs.select(explode(array("node", "hub")).alias("node")).distinct()
    candidates = LookupTable(
        nodes.select("node", "key").join(paired_nodes, "node", "left_semi"),
        "key",
        checkpoint,
    )
    sets = checkpoint(_compute_shingle_sets(docs, candidates, config))
    labels = label_components(verify_pairs(pairs, sets, config.percent), checkpoint)
    unresolved = checkpoint(
        LookupTable(
            _find_unresolved_nodes(star_edges, labels), "node", checkpoint
        ).listed(sets, "inner")
    )
    return merge_linked_groups(unresolved, labels, config.percent, checkpoint)


def _assign_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig, checkpoint: Keep
) -> DataFrame:
    sketches = checkpoint(_compute_sketches(docs, config))
    sort_key = struct(isnull("doc_id").alias("nameless"), "doc_id", "key")
    digest_groups = sketches.groupBy("digest").agg(
        F.min(sort_key).alias("leader"),
        count("*").alias("copies"),
        first("size").alias("size"),
        first("buckets").alias("buckets"),
    )
    nodes = checkpoint(
        digest_groups.select(
            "*", "leader.key", monotonically_increasing_id().alias("node")
        )
    )

    labels = _label_components(docs, nodes, config, checkpoint)
    members = lookup(
        nodes.select("node", "digest", "leader", "copies"), labels, ["node"]
    )
    members = members.filter("copies > 1 OR label IS NOT NULL")
    members = checkpoint(
        members.select("digest", "leader", coalesce("label", "node").alias("label"))
    )
    canonical_docs = members.groupBy("label").agg(F.min("leader").alias("leader"))
    canonical_by_digest = lookup(
        members.drop("leader"), canonical_docs, ["label"]
    ).drop("label")

    canonical = coalesce("leader", sort_key)
    return lookup(sketches, canonical_by_digest, ["digest"], salt=True).select(
        "key",
        "doc_id",
        col("size").alias("n_shingles"),
        canonical["doc_id"].alias("component_id"),
        (canonical["key"] == col("key")).alias("kept"),
    )


def find_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    ``component_id`` is the smallest id in the row's connected component, with nulls sorting last.
    The document with that id is kept. If different texts in the component share that id, only one
    is kept; duplicate rows all get the same result.

    Null texts and texts without words match nothing. The similarity threshold is inclusive, and
    texts are never truncated. Empty input gives empty output, and extra columns are ignored.
    """
    with workspace(docs.sparkSession) as checkpoint:
        return materialize(
            _assign_duplicate_groups(docs, config, checkpoint).drop("key")
        )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per document kept by `find_near_duplicates`, preserving all columns."""
    with workspace(docs.sparkSession) as checkpoint:
        key_counts = (
            _assign_duplicate_groups(docs, config, checkpoint)
            .groupBy("key", "kept")
            .count()
        )
        duplicates = LookupTable(
            key_counts.filter("NOT kept OR count > 1").drop("count"), "key"
        )
    rows = pack_columns(docs, key=document_key())
    retained = duplicates.unlisted(rows).select("row")
    if not (repeated_keys := duplicates.table.filter("kept")).isEmpty():
        first_row = min_by("row", col("row").cast("string")).alias("row")
        deduplicated = (
            LookupTable(repeated_keys, "key").listed(rows).groupBy("key").agg(first_row)
        )
        retained = retained.union(deduplicated.select("row"))
    return unpack_columns(retained)
