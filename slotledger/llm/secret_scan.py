"""Secret scanning that uses ownership counts to distinguish real credentials from examples.

Regex matches are only candidates. A value published by many unrelated owners was likely copied from
documentation, regardless of its entropy, while a high-entropy value with a single owner is probably
real. Values are hashed map-side, so plaintext secrets are never shuffled or persisted.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count_distinct,
    inline,
    length,
    lit,
    log2,
    regexp_extract_all,
    replace,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from slotledger.llm.tables import document_key
from slotledger.llm.text import null_to_empty
from slotledger.operators.joins import lookup
from slotledger.sources.scratch import materialize


@dataclass(frozen=True)
class Detector:
    """A Java regex that captures the secret value in group 1, which must end the match.

    Matches are leftmost and non-overlapping; those with a value shorter than ``min_length`` are
    then dropped. ``needle`` is a substring of every match, used as a prefilter to skip the regex
    for most documents.
    """

    kind: str
    pattern: str
    min_length: int = 1
    needle: str = ""


GENERIC_DETECTORS = (
    Detector(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=6,
    ),
    Detector("access", "(AKIA[A-Z0-9]{16,})", needle="AKIA"),
    Detector("hex", "([0123456789abcdef]{24,})"),
)
# Publicly documented access token formats.
FORMAT_DETECTORS = (
    Detector("github", "(gh[pousr]_[A-Za-z0-9]{36,})", needle="_"),
    Detector("slack", "(xox[abprs]-[A-Za-z0-9-]{10,})", needle="xox"),
    Detector("stripe", "([rs]k_live_[A-Za-z0-9]{20,})", needle="k_live_"),
    Detector("google", "(AIza[A-Za-z0-9_-]{35})", needle="AIza"),
    Detector(
        "jwt", r"(?<![\w-])(eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,})", needle=".eyJ"
    ),
    Detector("bearer", "Bearer +([A-Za-z0-9._~+/=-]{20,})", needle="Bearer "),
    Detector("url", r"://[^\s:/@]++:([^\s/@]{6,}+)(?=@)", needle="://"),
    Detector(
        "pem",
        r"PRIVATE KEY-----\s++([A-Za-z0-9+/=\s]{64,}+)(?=-)",
        needle="PRIVATE KEY",
    ),
)
DETECTORS = GENERIC_DETECTORS + FORMAT_DETECTORS

# Keywords that indicate a placeholder value.
_PLACEHOLDER = (
    "(?i)example|sample|dummy|changeme|placeholder|redacted|password|your|xxxx"
)


def _entropy(value: Column) -> Column:
    """Compute Shannon entropy in bits per character."""

    def add_entropy_term(acc: Column, character: Column) -> Column:
        probability = 1 - length(replace(value, character)) / length(value)
        return acc - probability * log2(probability)

    return aggregate(array_distinct(split(value, "")), lit(0.0), add_entropy_term)


def _find_matches(text: Column, detector: Detector, rank: int) -> Column:
    """Return all matches, where ``step`` is a match's end offset minus that of the previous one."""
    pattern = lit(detector.pattern)
    zipped = arrays_zip(
        split(text, detector.pattern).alias("gap"),
        regexp_extract_all(text, pattern, 0).alias("whole"),
        regexp_extract_all(text, pattern, 1).alias("value"),
    )

    def to_struct(match: Column, i: Column) -> Column:
        return struct(
            lit(rank).alias("rank"),
            lit(detector.kind).alias("kind"),
            i.alias("number"),
            (length(match["gap"]) + length(match["whole"])).alias("step"),
            length(match["whole"]).alias("length"),
            match["value"].alias("value"),
            (length(match["value"]) >= detector.min_length).alias("long_enough"),
        )

    matches = transform(
        F.filter(zipped, lambda match: match["whole"].isNotNull()), to_struct
    )
    has_match = text.contains(detector.needle) & text.rlike(detector.pattern)
    return when(has_match, matches).otherwise(array())


def count_repositories_and_owners(candidates: DataFrame) -> DataFrame:
    """Count distinct repositories and owners per ``digest``, treating null as one value.

    Spark runs distinct counts in two stages, so a hot digest is spread across tasks.
    """
    return candidates.groupBy("digest").agg(
        count_distinct(struct("repository")).alias("n_repositories"),
        count_distinct(struct("owner")).alias("n_owners"),
    )


def scan_secrets(
    docs: DataFrame,
    repository_col: str = "doc_id",
    owner_col: str = "source",
    detectors: Sequence[Detector] = DETECTORS,
    min_example_repositories: int = 5,
    min_example_owners: int = 3,
    min_entropy: float = 2.5,
) -> DataFrame:
    """Return each ``doc_id`` with its ``findings``, sorted by start offset, then detector order.

    A finding has the ``kind``, ``start`` and ``end`` of its match (code points, end exclusive), the
    ``value_start`` and SHA-256 ``digest`` of its value, that value's ``n_repositories`` and
    ``n_owners`` across ``docs``, and the first ``verdict`` that applies:

    - ``example``: reaches both ``min_example_repositories`` and ``min_example_owners``;
    - ``placeholder``: has a placeholder keyword or under ``min_entropy`` bits per character;
    - ``shared``: looks real and has several owners, such as a leaked secret that was copied;
    - ``live``: looks real and has one owner.

    Duplicate rows count once towards ownership and get the same findings. Null and empty texts have
    no findings, and texts are never truncated. A null id or owner is treated as a regular value.
    Empty input gives empty output, and extra columns are ignored.
    """
    text = null_to_empty("text")
    value = col("value")
    matches = concat(
        *(
            _find_matches(text, detector, rank)
            for rank, detector in enumerate(detectors)
        )
    )
    ownership_cols = col(repository_col).alias("repository"), col(owner_col).alias(
        "owner"
    )
    value_features = {
        "digest": sha2(value, 256),
        "value_length": length(value),
        "looks_real": ~value.rlike(_PLACEHOLDER) & (_entropy(value) >= min_entropy),
    }
    exploded = docs.select(
        document_key().alias("key"), *ownership_cols, inline(matches)
    )
    candidates = materialize(exploded.withColumns(value_features).drop("value"))

    running_window = Window.partitionBy("key", "rank").orderBy("number")
    deduplicated = candidates.drop("repository", "owner").distinct()
    with_offsets = deduplicated.withColumn(
        "end", F.sum("step").over(running_window)
    ).filter("long_enough")
    with_ownership = lookup(
        with_offsets,
        count_repositories_and_owners(candidates.filter("long_enough")),
        ["digest"],
        salt=True,
    )

    in_many_repositories = col("n_repositories") >= min_example_repositories
    verdict = (
        when(in_many_repositories & (col("n_owners") >= min_example_owners), "example")
        .when(~col("looks_real"), "placeholder")
        .when(col("n_owners") > 1, "shared")
        .otherwise("live")
    )
    finding = struct(
        (col("end") - col("length")).alias("start"),
        "rank",
        "kind",
        "end",
        (col("end") - col("value_length")).alias("value_start"),
        "digest",
        "n_repositories",
        "n_owners",
        verdict.alias("verdict"),
    )
    sorted_findings = transform(
        sort_array(collect_list(finding)), lambda f: f.dropFields("rank")
    )
    findings_by_key = with_ownership.groupBy("key").agg(
        sorted_findings.alias("findings")
    )
    joined = lookup(
        docs.select("doc_id", document_key().alias("key")), findings_by_key, ["key"]
    )
    return joined.select("doc_id", coalesce("findings", array()).alias("findings"))
