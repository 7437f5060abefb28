"""Queries that run each operator with production parameters, given a session and a data directory.

The directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality,
toxic), ``benchmark`` (item_id, text) and ``pages`` (page_id, url), each as ``<name>.parquet``.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from slotledger.llm.decontamination import find_contamination
from slotledger.llm.language_id import fit_language_model, identify_language
from slotledger.llm.license_rules import LICENSE_RULES
from slotledger.llm.licenses import scan_licenses
from slotledger.llm.mixing import mix_sources
from slotledger.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from slotledger.llm.quality import fit_to_labels, judge_quality
from slotledger.llm.secret_scan import GENERIC_DETECTORS, scan_secrets
from slotledger.llm.sharding import assign_shards
from slotledger.llm.text import null_to_empty
from slotledger.llm.token_counts import Vocabulary, count_tokens
from slotledger.llm.url_filter import classify_urls
from slotledger.llm.url_rules import URL_RULES

SHARDS = 24
VOCABULARY_FILE = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _concat_distinct(values: Column) -> Column:
    return array_join(sort_array(array_distinct(values)), ",")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents using an 80% Jaccard similarity threshold on four-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicates(docs, SimilarityConfig(shingle_words=4))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences declared in each document.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` cover every match of the three
    base phrases, including suppressed ones. ``labels`` adds the labels of all unsuppressed
    detections, and ``score`` is the highest priority among those detections, scaled to [0, 1].
    """
    base_matches = F.filter(
        "detections", lambda detection: detection["evidence"] == "phrase"
    )
    labelled = F.filter("detections", lambda detection: detection["label"].isNotNull())
    unsuppressed = F.filter(labelled, lambda detection: ~detection["suppressed"])
    return scan_licenses(
        read_table(spark, data_dir, "documents"), LICENSE_RULES
    ).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["start"]).alias("first_word"),
        array_max(base_matches["start"]).alias("last_word"),
        _concat_distinct(base_matches["label"]).alias("base_labels"),
        _concat_distinct(concat(base_matches["label"], unsuppressed["label"])).alias(
            "labels"
        ),
        coalesce(array_max(unsuppressed["priority"]) / 100, lit(0.0)).alias("score"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by a 10-gram shared with a benchmark item.

    ``items_sha256`` hashes the matching item ids, sorted as strings and joined with commas.
    """
    docs = read_table(spark, data_dir, "documents")
    return find_contamination(docs, read_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(_concat_distinct(col("item_ids").cast("array<string>")), 256).alias(
            "items_sha256"
        ),
        (col("n_hit") > 0).alias("contaminated"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its matching site ``rule``, falling back to a ``pattern``."""
    is_site_rule = col("category") == "site"
    return classify_urls(read_table(spark, data_dir, "pages"), URL_RULES).select(
        "page_id",
        "host",
        "path",
        when(is_site_rule, col("rule")).alias("rule"),
        "verdict",
        when(~is_site_rule, col("rule")).alias("pattern"),
        "category",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the ``held_out`` third from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)
    predictions = identify_language(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan for secrets, treating each document as a repository owned by its source.

    Spans are formatted as ``kind:start:end``. The per-kind counts and ``base_sha256`` cover the
    full matches of the generic detectors, regardless of verdict. ``spans`` also includes each value
    classified as a real credential, with the kind ``live`` or ``shared``.
    """
    kinds = [detector.kind for detector in GENERIC_DETECTORS]
    secret_verdicts = ["live", "shared"]

    def filter_findings(field: str, values: list[str]) -> Column:
        return F.filter("findings", lambda finding: finding[field].isin(values))

    def build_spans(field: str, values: list[str], start_field: str) -> Column:
        def to_span(finding: Column) -> Column:
            rank = array_position(lit(kinds + secret_verdicts), finding[field]).alias(
                "rank"
            )
            text = concat_ws(
                ":", finding[field], finding[start_field], finding["end"]
            ).alias("text")
            return struct(finding[start_field].alias("start"), rank, text)

        return transform(filter_findings(field, values), to_span)

    def format_spans(*span_arrays: Column) -> Column:
        return array_join(array_distinct(sort_array(concat(*span_arrays))["text"]), ",")

    def count_findings(field: str, value: str) -> Column:
        return size(filter_findings(field, [value])).cast("long").alias(f"n_{value}")

    base_spans = build_spans("kind", kinds, "start")
    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_findings("kind", kind) for kind in kinds),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(
            base_spans, build_spans("verdict", secret_verdicts, "value_start")
        ).alias("spans"),
        *(
            count_findings("verdict", verdict)
            for verdict in (*secret_verdicts, "example", "placeholder")
        ),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a corpus-sized mix with rebalanced sources, returning one row per draw."""
    sampled = mix_sources(read_table(spark, data_dir, "documents"))
    return sampled.select("doc_id", "source", "n_tokens", "weight", "epoch", "position")


def token_counts(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Count the unigram tokens in each document.

    ``vocabulary`` is a SentencePiece model path, by default `VOCABULARY_FILE` in ``TOKENIZER_DIR``.
    """
    path = vocabulary or Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    return count_tokens(read_table(spark, data_dir, "documents"), Vocabulary.load(path))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and verdicts, using documents labelled good as the trusted set."""
    docs = read_table(spark, data_dir, "documents")
    return judge_quality(
        docs, fit_to_labels(docs, read_table(spark, data_dir, "labels"))
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards of roughly equal byte size, and checksum each text.

    Changing the shard count moves the boundaries, so assignments are not stable under resharding
    and ``grown_shard`` is null.
    """
    checksum = crc32(null_to_empty("text").cast("binary")).alias("text_crc32")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", checksum)
    return assign_shards(docs, SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


QUERIES = (
    near_duplicate_groups,
    license_labels,
    benchmark_contamination,
    url_verdicts,
    language_predictions,
    secret_findings,
    source_mix,
    token_counts,
    quality_verdicts,
    shard_assignment,
)
