"""Detect benchmark contamination in documents with a prefix-filtered set similarity join.

Each window of a benchmark item is a set of positional shingles. A passage that contains ``k`` of
its ``n`` shingles must contain at least one of any ``n - k + 1`` of them, so only that many, the
rarest in the corpus, are joined with the documents. The shingle's offset in the window locates the
candidate passage, which is then verified word by word.

The corpus is scanned twice, once to count shingles and once to join, and is never shuffled. The
benchmark is broadcast in size-bounded blocks, and each block requires both scans.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc_nulls_first,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    explode_outer,
    flatten,
    get,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zip_with,
)

from slotledger.llm.listing import LookupTable
from slotledger.llm.tables import document_key, pack_columns, unpack_columns
from slotledger.llm.text import let, normalized_words
from slotledger.operators.joins import lookup
from slotledger.sources.scratch import Keep, materialize, workspace

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
BLOCK_BYTES = 256 << 20


def _shingle_hash(start: str, width: int) -> Column:
    """Hash up to ``width`` of a row's ``words`` from ``start``, ignoring positions past the end."""
    return xxhash64(*(get("words", col(start) + i) for i in range(width)))


def _explode_start_positions(width: int) -> Column:
    """Emit a row per start position of ``width`` consecutive ``words``, or one if too short."""
    return explode(sequence(lit(0), greatest(size("words") - width, lit(0))))


def _window_shingles(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each ``shingle`` of each distinct ``window``, with its ``offset`` and ``item_ids``."""
    items = benchmark.select("item_id", normalized_words("text").alias("words"))
    windows = (
        items.filter(size("words") > 0)
        .withColumn("start", _explode_start_positions(window_words))
        .groupBy(F.slice("words", col("start") + 1, window_words).alias("words"))
        .agg(collect_set("item_id").alias("item_ids"))
    )
    shingle = _shingle_hash("offset", SHINGLE_WORDS).alias("shingle")
    with_offsets = windows.withColumn("offset", _explode_start_positions(SHINGLE_WORDS))
    return with_offsets.select(
        col("words").alias("window"), "item_ids", "offset", shingle
    )


def _document_shingles(docs: DataFrame, widths: list[int]) -> DataFrame:
    """Return one shingle per word position and width. Codegen avoids copying ``words`` per row."""
    tokenized = docs.select(
        document_key().alias("key"), normalized_words("text").alias("words")
    )
    shingles = array(*(_shingle_hash("position", width) for width in widths))
    return tokenized.withColumn("position", _explode_start_positions(1)).withColumn(
        "shingle", explode(shingles)
    )


def _prefix_shingles(
    shingles: DataFrame, corpus: DataFrame, min_percent: int
) -> DataFrame:
    """Return each window's rarest shingles; a passage must contain one to reach ``needed``."""
    benchmark_hashes = broadcast(shingles.select("shingle"))
    counts = (
        corpus.join(benchmark_hashes, "shingle", "left_semi").groupBy("shingle").count()
    )
    n_shingles = greatest(size("window") - SHINGLE_WORDS + 1, lit(1))
    by_rarity = Window.partitionBy("window").orderBy(
        asc_nulls_first("count"), "shingle", "offset"
    )
    ranked = shingles.join(counts, "shingle", "left").withColumns(
        {
            "needed": ceil(n_shingles * min_percent / 100),
            "rank": row_number().over(by_rarity),
        }
    )
    in_prefix = col("rank") <= n_shingles - col("needed") + 1
    return ranked.filter(in_prefix & col("count").isNotNull()).drop("rank", "count")


def _find_occurrences(
    corpus: DataFrame, prefixes: DataFrame, window_words: int
) -> DataFrame:
    start = col("position") - col("offset")
    length = size("window")
    in_bounds = (start >= 0) & (start + length <= size("words"))
    width = least(length, lit(SHINGLE_WORDS))

    def matches_at(offset: int) -> Column:
        equal = F.slice("words", start + offset + 1, width) == F.slice(
            "window", offset + 1, width
        )
        return ((offset + width <= length) & equal).cast("int")

    match_count = sum(map(matches_at, range(max(window_words - SHINGLE_WORDS, 0) + 1)))
    return (
        corpus.join(broadcast(prefixes), "shingle")
        .filter(when(in_bounds, match_count >= col("needed")))
        .select(
            "key",
            struct(start.alias("start"), length.alias("n")).alias("at"),
            "item_ids",
        )
    )


def _find_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    min_percent: int,
    persist: Keep,
) -> DataFrame:
    """Return sorted ``hit`` word positions and ``item_ids`` per contaminated document ``key``."""
    if window_words < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "a window needs a word, and containment lies from 1 to 100 percent"
        )
    shingles = persist(_window_shingles(benchmark, window_words))
    row_bytes = octet_length(to_json(struct("*"))) + 16 * size("window")
    width = least(size("window"), lit(SHINGLE_WORDS))
    total_bytes, widths = shingles.agg(F.sum(row_bytes), collect_set(width)).first()
    n_blocks = math.ceil((total_bytes or 1) / BLOCK_BYTES)
    corpus = _document_shingles(docs, sorted(widths) or [SHINGLE_WORDS])

    def match_block(block: int) -> DataFrame:
        block_shingles = shingles.filter(pmod(xxhash64("window"), n_blocks) == block)
        return _find_occurrences(
            corpus,
            persist(_prefix_shingles(block_shingles, corpus, min_percent)),
            window_words,
        )

    def expand_span(span: Column) -> Column:
        return sequence(span["start"], span["start"] + span["n"] - 1)

    hit_positions = array_distinct(flatten(transform(collect_set("at"), expand_span)))
    return (
        reduce(DataFrame.union, map(match_block, range(n_blocks)))
        .withColumn("item_id", explode_outer("item_ids"))
        .groupBy("key")
        .agg(
            sort_array(hit_positions).alias("hit"),
            collect_set("item_id").alias("item_ids"),
        )
    )


def _positions_to_spans(places: Column) -> Column:
    """Merge sorted word positions into contiguous spans."""
    starts = F.filter(places, lambda pos, i: ~get(places, i - 1).eqNullSafe(pos - 1))
    ends = F.filter(places, lambda pos, i: ~get(places, i + 1).eqNullSafe(pos + 1))
    return zip_with(
        starts, ends, lambda a, b: struct(a.alias("start"), (b + 1).alias("end"))
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_percent: int = 100,
) -> DataFrame:
    """Flag the words in each document that belong to a passage matching a benchmark window.

    ``benchmark`` has ``item_id`` and ``text``. Texts are compared as `normalized_words`. A window
    is ``window_words`` consecutive words of an item, or all words of a shorter item; an item
    without words has no windows. A passage of the same length matches if it has at least
    ``min_percent`` of the window's shingles at the same offsets. The default is an exact match.

    Returns ``doc_id``, ``n_words``, ``n_hit``, ``spans`` (runs of flagged words, zero-based, end
    exclusive) and the sorted, distinct ``item_ids``. An item with a null id still matches but is
    omitted from ``item_ids``.

    Null text has no words, and long text is not truncated. Duplicate rows and rows with null ids
    are evaluated on their own text, and duplicate items count once. Empty ``docs`` returns no rows,
    and an empty benchmark produces no hits. No other columns are read.
    """
    with workspace(docs.sparkSession) as persist:
        hits = materialize(
            _find_hits(docs, benchmark, window_words, min_percent, persist)
        )
    n_words = size(normalized_words("text")).cast("long").alias("n_words")
    hit_positions = coalesce("hit", array())
    keyed_docs = docs.select("doc_id", n_words, document_key().alias("key"))
    return lookup(keyed_docs, hits, ["key"]).select(
        "doc_id",
        "n_words",
        size(hit_positions).cast("long").alias("n_hit"),
        let(hit_positions, _positions_to_spans).alias("spans"),
        sort_array(coalesce("item_ids", array())).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_percent: int = 100,
) -> DataFrame:
    """Return the rows with no `find_contamination` hits, preserving all columns."""
    with workspace(docs.sparkSession) as persist:
        hits = _find_hits(docs, benchmark, window_words, min_percent, persist)
        contaminated = LookupTable(hits.select("key"), "key")
    return unpack_columns(contaminated.unlisted(pack_columns(docs, key=document_key())))
