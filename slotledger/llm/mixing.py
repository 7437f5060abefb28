"""Temperature-based source mixing: weight each source by its token share raised to an exponent.

An exponent of 1 preserves the corpus distribution, and 0 weights all sources equally. Documents are
hash-partitioned into blocks, and only the block totals are aggregated, permuted and truncated to
the budget. Even with a heavily skewed source, no task handles more than `TemperatureMix.blocks`
rows for it. The source list, which may be large, is never collected to the driver.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    log,
    md5,
    pmod,
    sequence,
    size,
    to_json,
    try_divide,
    unhex,
    xxhash64,
)

from slotledger.llm.tables import pack_columns, materialize_lookup_table, unpack_columns
from slotledger.llm.text import split_on_whitespace
from slotledger.sources.scratch import workspace

# Each pass over the sources evaluates the midpoints of five bisection steps at once.
_SECTIONS = 2**5
_PASSES = 4
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class TemperatureMix:
    """Configuration for temperature-based source mixing.

    ``target_entropy`` is the desired entropy of the weights, as a fraction of uniform entropy.
    ``budget`` is the number of tokens to sample, as a multiple of the corpus total. No source is
    repeated more than ``max_epochs`` times; this limit takes precedence over the entropy target.
    """

    target_entropy: float = 0.98
    budget: float = 1.0
    max_epochs: float = 4.0
    blocks: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 <= self.target_entropy <= 1 or self.blocks < 1:
            raise ValueError(
                "the target entropy lies from 0 to 1, and a source needs a block"
            )
        if not 0 < self.budget <= self.max_epochs:
            raise ValueError(
                "the budget must be positive, and within the limit on repetition"
            )


def find_exponent(sources: DataFrame, mix: TemperatureMix) -> float:
    """Bisect for the lowest exponent that stays within the entropy target and the epoch limit.

    ``sources`` has one row per source with its positive ``share``. Both metrics decrease as the
    exponent increases. Returns 1 (no reweighting) if the sources already reach the target entropy.
    """
    share = col("share")
    power = F.pow("share", "exponent")
    entropy = log(F.sum(power)) - F.sum(power * log(power)) / F.sum(power)
    epochs = mix.budget * F.max(power / share) / F.sum(power)
    within_target = (
        entropy <= mix.target_entropy * log(count("*")) + _ROUNDING_TOLERANCE
    )
    allowed = (within_target & (epochs <= mix.max_epochs + _ROUNDING_TOLERANCE)).alias(
        "allowed"
    )

    low, high = 0.0, 1.0
    for _ in range(_PASSES):
        step = (high - low) / _SECTIONS
        steps = sources.withColumn("step", explode(sequence(lit(0), lit(_SECTIONS))))
        candidates = steps.withColumn("exponent", low + col("step") * step).groupBy(
            "exponent"
        )
        feasible = [
            exponent for exponent, valid in candidates.agg(allowed).collect() if valid
        ]
        if not feasible:
            break
        high = min(feasible)
        low = max(high - step, 0.0)
    return high


def _compute_source_weights(
    blocks: DataFrame, total_tokens: int, mix: TemperatureMix
) -> DataFrame:
    """Compute each source's ``weight`` and the number of ``epochs`` needed to reach it."""
    sources = blocks.groupBy("source_key").agg(
        (F.sum("tokens") / total_tokens).alias("share")
    )
    power = F.pow("share", lit(find_exponent(sources, mix)))
    weight = power / (sources.agg(F.sum(power)).first()[0] or 1.0)
    epochs = least(F.round(mix.budget * weight / col("share"), 9), lit(mix.max_epochs))
    return sources.select(
        "source_key", F.round(weight, 12).alias("weight"), epochs.alias("epochs")
    )


def _sample_blocks(blocks: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """Return one row per sampled block and epoch, using a new block permutation for each epoch."""
    epochs = explode(sequence(lit(0), greatest(ceil("epochs") - 1, lit(0)).cast("int")))
    block_epochs = blocks.join(sources.withColumn("epoch", epochs), "source_key")
    by_epoch = Window.partitionBy("source_key", "epoch")
    permuted = by_epoch.orderBy(
        xxhash64(lit(seed), "source_key", "epoch", "block"), "block"
    )
    midpoint = (F.sum("tokens").over(permuted) - col("tokens") / 2) / F.sum(
        "tokens"
    ).over(by_epoch)
    positioned = block_epochs.withColumn(
        "position", try_divide(col("epoch") + midpoint, "epochs")
    )
    return positioned.filter(col("position") < 1).drop("tokens", "epochs")


def mix_sources(
    docs: DataFrame, mix: TemperatureMix = TemperatureMix(), tokens: str | None = None
) -> DataFrame:
    """Resample documents according to ``mix``, returning each row zero or more times.

    Preserves the input columns and adds or replaces ``n_tokens``, the source's ``weight``,
    ``epoch`` (zero-based repetition index) and ``position`` (0 to 1). When sorted by position, any
    range of the result contains the sources in proportion to their weights. Each source's token
    count is within half a block of its budget, and its documents' repeat counts differ by at most
    one.

    ``tokens`` names a column of token counts; by default, whitespace-separated words are counted. A
    null ``source`` is treated as a separate source. Rows without tokens, such as null texts, add
    nothing to a budget and are never sampled. Rows with the same ``doc_id`` all count and share a
    block, as do rows with a null id. Long texts are never split, and empty input returns no rows.
    """
    token_count = size(split_on_whitespace("text")) if tokens is None else col(tokens)
    rows = pack_columns(
        docs,
        source_key=unhex(md5(to_json(array("source")))),
        block=pmod(xxhash64(lit(mix.seed), "doc_id"), mix.blocks),
        n_tokens=token_count.cast("long"),
        has_tokens=col("text").rlike(r"\S") if tokens is None else token_count > 0,
    ).filter("has_tokens")
    with workspace(docs.sparkSession) as persist:
        blocks = persist(
            rows.groupBy("source_key", "block").agg(F.sum("n_tokens").alias("tokens"))
        )
        total_tokens = blocks.agg(F.sum("tokens")).first()[0] or 1
        sampled_blocks = materialize_lookup_table(
            _sample_blocks(
                blocks, _compute_source_weights(blocks, total_tokens, mix), mix.seed
            )
        )
    sampled_docs = rows.join(sampled_blocks, ["source_key", "block"])
    return unpack_columns(sampled_docs, "n_tokens", "weight", "epoch", "position")
