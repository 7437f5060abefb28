"""Quality filtering by a text's likelihood ratio between trusted documents and the raw corpus.

Both are modelled as multinomials over hashed word unigrams and bigrams, following Xie et al., "Data
selection for language models via importance resampling" (2023). Fitting is one aggregation with a
fixed number of groups, and scoring is a column expression, so neither shuffles document text.
"""

import math
import string
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    col,
    concat,
    explode_outer,
    get,
    greatest,
    least,
    length,
    lit,
    lower,
    pmod,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from slotledger.llm.listing import LookupTable
from slotledger.llm.tables import document_key
from slotledger.llm.text import (
    let,
    null_to_empty,
    split_on_whitespace,
    escape_char_class,
)
from slotledger.operators.joins import lookup
from slotledger.sources.scratch import Keep, materialize, workspace

MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEATED_PERCENT = 20
# In nats per n-gram. Ordinary text scores near 0, since most of a raw corpus is ordinary text too.
MIN_LOG_RATIO = -0.25

# Log ratios are stored as integer multiples of this unit, so sums are order-independent.
_LOG_RATIO_UNIT = 1e-4
_PUNCTUATION = escape_char_class(string.punctuation)
_TOKEN = f"[^{escape_char_class(string.whitespace)}{_PUNCTUATION}]+|[{_PUNCTUATION}]+"


def _ngram_hashes(text: Column | str) -> Column:
    """Hash the unigrams and bigrams of a text's tokens (words and punctuation runs).

    The last token forms a bigram with the end of the text.
    """

    def append_bigrams(unigrams: Column) -> Column:
        shifted = F.slice(unigrams, 2, size(unigrams))
        return concat(
            unigrams, zip_with(unigrams, shifted, lambda a, b: xxhash64(a, b))
        )

    tokens = regexp_extract_all(lower(null_to_empty(text)), lit(_TOKEN), 0)
    return let(transform(tokens, lambda token: xxhash64(token)), append_bigrams)


@dataclass(frozen=True)
class LikelihoodRatio:
    """Log-likelihood ratios of trusted text to raw text, one per hash bucket."""

    weights: tuple[int, ...]

    def log_ratio(self, text: Column | str) -> Column:
        """Return the mean log ratio over all n-grams in the text, or 0 if there are none."""

        def mean_log_ratio(weights: Column, ngrams: Column) -> Column:
            def add_weight(acc: Column, ngram: Column) -> Column:
                return acc + weights[pmod(ngram, len(self.weights))]

            total = aggregate(ngrams, lit(0).cast("long"), add_weight)
            return total * _LOG_RATIO_UNIT / greatest(size(ngrams), lit(1))

        weight_array = split(lit(",".join(map(str, self.weights))), ",").cast(
            "array<int>"
        )
        return let(
            weight_array,
            lambda weights: let(_ngram_hashes(text), partial(mean_log_ratio, weights)),
        )


def fit_likelihood_ratio(
    docs: DataFrame,
    trusted: DataFrame,
    num_buckets: int = 16_384,
    smoothing: float = 10.0,
) -> LikelihoodRatio:
    """Fit the model from n-gram counts over the ``text`` column of both DataFrames.

    A bucket's ratio is its trusted count divided by the count expected from the raw corpus, with
    ``smoothing`` added to both. Rare buckets therefore carry little weight, and all ratios are 1
    if there is no trusted text.
    """

    def count_ngrams(texts: DataFrame, is_trusted: bool) -> DataFrame:
        # Exploding a precomputed column allows codegen. explode_outer avoids an inferred filter on
        # the array's size, which would make Spark hash each text again.
        hashed = texts.select(_ngram_hashes("text").alias("ngrams"))
        ngrams = hashed.select(explode_outer("ngrams").alias("ngram")).dropna()
        counts = ngrams.groupBy(pmod("ngram", num_buckets)).count()
        return counts.withColumn("trusted", lit(is_trusted))

    raw, target = [0] * num_buckets, [0] * num_buckets
    for bucket, count, is_trusted in (
        count_ngrams(docs, False).union(count_ngrams(trusted, True)).collect()
    ):
        (target if is_trusted else raw)[bucket] = count
    scale = sum(target) / max(sum(raw), 1)
    ratios = (
        (observed + smoothing) / (scale * count + smoothing)
        for observed, count in zip(target, raw)
    )
    return LikelihoodRatio(
        tuple(round(math.log(ratio) / _LOG_RATIO_UNIT) for ratio in ratios)
    )


def trusted_documents(
    docs: DataFrame, labels: DataFrame, checkpoint: Keep = materialize
) -> DataFrame:
    """Return the documents that ``labels`` marks as good (``quality`` 1) and not ``toxic``."""
    trusted_labels = labels.filter((col("quality") == 1) & ~col("toxic").eqNullSafe(1))
    ids = trusted_labels.select(
        col("doc_id").try_cast(docs.schema["doc_id"].dataType).alias("doc_id")
    )
    return LookupTable(ids, "doc_id", checkpoint).listed(docs)


def _deduplicate_texts(docs: DataFrame, checkpoint: Keep) -> DataFrame:
    """Return the ``key``, ``doc_id`` and ``text`` of one document per distinct text."""
    keyed = docs.select(document_key().alias("key"), "doc_id", "text")
    hashes = checkpoint(keyed.select("key", xxhash64("text").alias("hash")))
    groups = hashes.groupBy("hash").agg(
        F.min("key").alias("original"), F.count("*").alias("n")
    )
    duplicates = lookup(
        hashes, checkpoint(groups.filter("n > 1")), ["hash"], "inner", salt=True
    )
    return LookupTable(
        duplicates.filter("key <> original").select("key"), "key", checkpoint
    ).unlisted(keyed)


def fit_to_labels(docs: DataFrame, labels: DataFrame) -> LikelihoodRatio:
    """Fit the model on `trusted_documents` versus the full corpus, deduplicating both by text.

    Without deduplication, a heavily duplicated clean text would score as low quality and inflate
    the scores of low-quality texts. Rows that share both id and text are still counted separately.
    """
    with workspace(docs.sparkSession) as checkpoint:
        trusted = trusted_documents(docs, labels, checkpoint)
        return fit_likelihood_ratio(
            _deduplicate_texts(docs, checkpoint),
            _deduplicate_texts(trusted, checkpoint),
        )


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by at least one window, given sorted window start offsets."""
    window_size = lit(REPEAT_WINDOW)
    increments = transform(
        starts, lambda start, i: least(start - get(starts, i - 1), window_size)
    )
    return aggregate(increments, lit(0), lambda acc, x: acc + x)


def _repeated_starts(ordered: Column) -> Column:
    def is_duplicate(entry: Column, i: Column) -> Column:
        prev_entry = get(ordered, i - 1)
        next_entry = get(ordered, i + 1)
        return (entry["window"] == prev_entry["window"]) | (
            entry["window"] == next_entry["window"]
        )

    return sort_array(F.filter(ordered, is_duplicate)["start"])


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a sliding window that occurs more than once in the text.

    Windows are compared by 64-bit hash. Partial windows at the end of the text match no others.
    """

    def hash_window(first_word: Column, i: Column) -> Column:
        return xxhash64(
            first_word, *(get(words, i + n) for n in range(1, REPEAT_WINDOW))
        )

    def count_repeated(windows: Column) -> Column:
        entries = transform(
            windows, lambda w, i: struct(w.alias("window"), i.alias("start"))
        )
        starts = let(sort_array(entries), _repeated_starts)
        # Skip the sort in the common case where no window repeats.
        has_duplicates = size(array_distinct(windows)) < size(windows)
        return when(has_duplicates, let(starts, _count_covered_words)).otherwise(0)

    return let(transform(words, hash_window), count_repeated)


def _count_repeated_lines(text: Column) -> Column:
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
    return let(
        lines, lambda non_blank: size(non_blank) - size(array_distinct(non_blank))
    )


def _word_counts(text: Column) -> Column:
    def compute_counts(words: Column) -> Column:
        return struct(
            size(words).cast("long").alias("n_words"),
            length(array_join(words, "")).cast("long").alias("word_chars"),
            _count_repeated_words(words).cast("long").alias("n_repeat_words"),
        )

    return let(split_on_whitespace(text), compute_counts)


def _fails_base_rules(counts: Column) -> Column:
    is_repetitive = (
        100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"]
    )
    return (counts["n_words"] < MIN_WORDS) | is_repetitive


def judge_quality(
    docs: DataFrame, model: LikelihoodRatio, min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Compute quality metrics and a keep/drop decision for every document.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols`` (characters in ``#*$%&|<>``),
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line), ``n_repeat_words`` (words in a
    five-word window that occurs more than once), ``base_failed`` (too short or too repetitive,
    including null and empty texts), ``kept`` and ``log_ratio``. The threshold is inclusive.

    Words are split on ASCII whitespace, and texts are never truncated. Duplicate rows and null ids
    are scored like any other row. Empty input gives empty output, and extra columns are ignored.
    """
    text = null_to_empty("text")
    counts = col("counts")
    metrics = docs.select(
        "doc_id",
        _word_counts(text).alias("counts"),
        regexp_count(text, lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        _count_repeated_lines(text).cast("long").alias("n_dup_lines"),
        model.log_ratio(text).alias("log_ratio"),
    )
    base_failed = _fails_base_rules(counts)
    return metrics.select(
        "doc_id",
        "counts.n_words",
        "counts.word_chars",
        "n_symbols",
        "n_dup_lines",
        "counts.n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & (col("log_ratio") >= min_log_ratio)).alias("kept"),
        "log_ratio",
    )


def drop_low_quality(
    docs: DataFrame, model: LikelihoodRatio, min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Return the rows kept by `judge_quality`, preserving all columns."""
    text = null_to_empty("text")
    passes_base_rules = ~let(_word_counts(text), _fails_base_rules)
    return docs.filter(passes_base_rules & (model.log_ratio(text) >= min_log_ratio))
