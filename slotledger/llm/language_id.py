"""Two-stage language identification: predict the family, then the language within it.

Each stage uses one-vs-one linear support vector machines (SVMs) over hashed byte n-grams. The SVM
for two related languages is trained only on that pair, so its weights focus on the features that
distinguish them. Each SVM is trained in its own task on a bounded sample.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from slotledger.llm.tables import literal_table
from slotledger.llm.tasks import annotate
from slotledger.sources.scratch import workspace

UNDETERMINED = "und"

# Families of closely related languages, by ISO 639-1 code. Any other language is its own family.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "germanic": (
        "af",
        "da",
        "de",
        "en",
        "fo",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "indo-aryan": ("as", "bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "iranian": ("fa", "ku", "ps", "tg"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "semitic": ("am", "ar", "he", "mt"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tk", "tr", "tt", "uz"),
}

_FEATURE_BITS = 14
_NGRAM_ORDERS = 4
_CHUNK_BYTES = 1 << 20
_LETTERS_ONLY = bytes(
    b if b > 127 or chr(b).isalpha() else ord(" ") for b in range(256)
)
_MAX_PASSES = 50
_TOLERANCE = 0.01


def _extract_features(text: str) -> np.ndarray:
    """Return the square roots of the full text's hashed n-gram frequencies as a unit vector."""
    words = text.lower().encode().translate(_LETTERS_ONLY).split()
    data = np.frombuffer(b" ".join([b"", *words, b""]), np.uint8)
    counts = np.zeros(1 << _FEATURE_BITS, np.float32)
    for start in range(0, len(data), _CHUNK_BYTES):
        chunk = data[start : start + _CHUNK_BYTES + _NGRAM_ORDERS - 1].astype(np.uint32)
        ngrams = [chunk]
        for order in range(1, _NGRAM_ORDERS):
            ngrams.append(ngrams[-1][:-1] << 8 | chunk[order:])
        hashed = np.concatenate([codes[:_CHUNK_BYTES] for codes in ngrams]) * np.uint32(
            0x9E3779B1
        )
        counts += np.bincount(hashed >> (32 - _FEATURE_BITS), minlength=len(counts))
    return np.sqrt(counts / counts.sum())


@dataclass(frozen=True)
class _PairwiseClassifier:
    """One-vs-one classifier with a weight row per class pair; positive margins favour the first."""

    names: Sequence[str]
    weights: np.ndarray

    def winner(self, features: np.ndarray) -> tuple[str, float]:
        """Return the class with the most votes and its confidence.

        A class's minimum margin breaks ties and determines the confidence.
        """
        if len(self.names) == 1:
            return self.names[0], 1.0
        margins = defaultdict(list)
        for (a, b), margin in zip(
            combinations(self.names, 2), (self.weights @ features).tolist()
        ):
            margins[a].append(margin)
            margins[b].append(-margin)
        best = max(
            self.names, key=lambda n: (sum(m > 0 for m in margins[n]), min(margins[n]))
        )
        return best, (1 + math.tanh(2 * min(margins[best]))) / 2


@dataclass(frozen=True)
class LanguageModel:
    families: _PairwiseClassifier
    languages: Mapping[str, _PairwiseClassifier]

    def predict(self, text: str | None) -> tuple[str, float]:
        if not self.languages or not any(map(str.isalpha, text or "")):
            return UNDETERMINED, 0.0
        features = _extract_features(text)
        family, family_score = self.families.winner(features)
        language, score = self.languages[family].winner(features)
        return language, family_score * score


def _sparse_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    features = _extract_features(text)
    indices = np.flatnonzero(features).astype(np.int16)
    return indices, features[indices]


def _train_linear_svm(samples: pd.DataFrame, cost: float) -> np.ndarray:
    """Train a linear SVM by dual coordinate descent on the squared hinge loss (Hsieh et al., 2008).

    Both classes are weighted equally, regardless of their sample counts.
    """
    samples = samples.sort_values(["draw", "lang"])
    rows = list(zip(samples["places"], samples["values"], samples["side"]))
    diagonal = samples.groupby("side")["side"].transform("size").to_numpy() / (
        cost * len(rows)
    )
    weights = np.zeros(1 << _FEATURE_BITS, np.float32)
    duals = np.zeros(len(rows))
    rng = np.random.default_rng(0)
    for _ in range(_MAX_PASSES):
        max_step = 0.0
        for i in rng.permutation(len(rows)):
            indices, values, label = rows[i]
            gradient = label * (weights[indices] @ values) - 1 + diagonal[i] * duals[i]
            step = float(max(-gradient / (1 + diagonal[i]), -duals[i]))
            if step:
                duals[i] += step
                weights[indices] += step * label * values
                max_step = max(max_step, abs(step))
        if max_step < _TOLERANCE:
            break
    return weights


def _sample_per_language(labelled: DataFrame, sample_size: int) -> DataFrame:
    """Sample the distinct texts with the lowest hashes for each language.

    A hash threshold prefilters to about twice the sample size, so only those rows are shuffled.
    """
    unit_hash = (shiftrightunsigned(xxhash64("text"), 11) / 2.0**53).alias("draw")
    is_valid = col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    rows = labelled.where(is_valid).select("lang", "text", unit_hash)
    counts = rows.groupBy("lang").agg(approx_count_distinct("draw")).collect()
    cutoffs = [(lang, 2 * sample_size / count) for lang, count in counts]
    joined = rows.join(
        literal_table(rows.sparkSession, cutoffs, "lang string, top double"), "lang"
    )
    candidates = joined.where("draw < top").drop("top").distinct()
    rank = row_number().over(Window.partitionBy("lang").orderBy("draw"))
    return (
        candidates.withColumn("rank", rank)
        .where(col("rank") <= sample_size)
        .drop("rank")
    )


def fit_language_model(
    labelled: DataFrame,
    samples_per_language: int = 1000,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    cost: float = 1.0,
) -> LanguageModel:
    """Train on the full ``text`` of at most ``samples_per_language`` rows per ``lang``.

    Rows with a null language or no letters are ignored, and texts are deduplicated per language.
    """
    spark = labelled.sparkSession
    family_by_lang = {
        lang: family for family, members in families.items() for lang in members
    }
    with workspace(spark) as persist:
        sample = _sample_per_language(labelled, samples_per_language)
        schema = "places array<short>, values array<float>"
        vectors = persist(annotate(sample, "text", lambda: _sparse_features, schema))
        langs_by_family = defaultdict(list)
        for (lang,) in sorted(vectors.select("lang").distinct().collect()):
            langs_by_family[family_by_lang.get(lang, f"only {lang}")].append(lang)

        # One mapping per classifier, from each class to the languages it covers.
        class_maps = [
            langs_by_family,
            *(
                {lang: [lang] for lang in members}
                for members in langs_by_family.values()
            ),
        ]
        label_rows = [
            (classifier_id, pair_id, lang, label)
            for classifier_id, class_map in enumerate(class_maps)
            for pair_id, names in enumerate(combinations(class_map, 2))
            for name, label in zip(names, (1, -1))
            for lang in class_map[name]
        ]

        def train_pair(key: tuple, samples: pd.DataFrame) -> pd.DataFrame:
            return pd.DataFrame([(*key, _train_linear_svm(samples, cost))])

        labels = literal_table(
            spark, label_rows, "league int, pair int, lang string, side int"
        )
        grouped = vectors.join(labels, "lang").groupBy("league", "pair")
        svms = grouped.applyInPandas(
            train_pair, "league int, pair int, weights array<float>"
        )
        weights = defaultdict(list)
        for classifier_id, _, pair_weights in sorted(svms.collect()):
            weights[classifier_id].append(pair_weights)

    family_classifier, *language_classifiers = (
        _PairwiseClassifier(
            list(class_map), np.array(weights[classifier_id], np.float32)
        )
        for classifier_id, class_map in enumerate(class_maps)
    )
    return LanguageModel(
        family_classifier, dict(zip(langs_by_family, language_classifiers))
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and a ``score`` from 0 to 1, based only on the full text.

    Returns `UNDETERMINED` with score 0 if the text is null or has no letters, or if the model has
    no languages. Ties go to the language that sorts first. Long texts are processed in chunks
    without truncation. Each input row produces one output row, including duplicates and rows with
    null ids, and empty input returns no rows. No other columns are read.
    """
    schema = "lang_pred string, score double"
    return annotate(
        docs.select("doc_id", "text"), "text", lambda: model.predict, schema
    )
