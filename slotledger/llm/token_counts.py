"""Count the tokens a unigram tokenizer would produce, without building them.

A unigram tokenizer segments text into the vocabulary pieces with the highest total score. Here an
Aho-Corasick automaton finds the pieces ending at each character, and a forward Viterbi pass tracks
only the best score and its token count, so no lattice or backtracking is needed.
"""

import math
import re
from collections.abc import Mapping
from dataclasses import dataclass
from heapq import merge
from operator import itemgetter
from pathlib import Path

from ahocorasick import Automaton
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from slotledger.llm.tasks import TextAnnotator, annotate

# SentencePiece's space marker, and its unknown-character penalty relative to the lowest score.
_SPACE = "\u2581"
_UNKNOWN_PENALTY = 10.0

_WORD = re.compile(f"{_SPACE}*[^{_SPACE}]+|{_SPACE}+")
_MAX_CACHED_WORDS = 500_000
_MAX_CACHED_WORD_LENGTH = 40


@dataclass(frozen=True)
class Vocabulary:
    """SentencePiece pieces and scores, plus the serialised model used for normalisation."""

    scores: Mapping[str, float]
    byte_fallback: bool
    model: bytes

    @classmethod
    def load(cls, path: str | Path) -> "Vocabulary":
        """Load a ``.model`` file as a unigram vocabulary, regardless of its model type.

        Non-unigram models segment text differently, so their token counts are only estimates.
        """
        model = Path(path).read_bytes()
        sp = SentencePieceProcessor(model_proto=model)
        special_checks = sp.is_unknown, sp.is_control, sp.is_unused, sp.is_byte
        ids = [
            i
            for i in range(len(sp))
            if not any(is_special(i) for is_special in special_checks)
        ]
        scores = {sp.id_to_piece(i): sp.get_score(i) for i in ids}
        return cls(scores, any(map(sp.is_byte, range(len(sp)))), model)


class TokenCountCache(dict):
    """A bounded cache of token counts, keyed by normalised text and computed on a miss.

    Ties between segmentations are broken in favour of the longer final piece, as in the tokenizers.
    With ``byte_fallback``, an out-of-vocabulary character counts as one token per UTF-8 byte;
    otherwise consecutive out-of-vocabulary characters count as a single token.
    """

    def __init__(self, scores: Mapping[str, float], byte_fallback: bool) -> None:
        self._automaton = Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), score, 1))
        self._automaton.make_automaton()
        self._alphabet = {piece for piece in scores if len(piece) == 1}
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self._byte_fallback = byte_fallback

    def __missing__(self, text: str) -> int:
        count = self._viterbi(text)
        if len(text) <= _MAX_CACHED_WORD_LENGTH:
            if len(self) >= _MAX_CACHED_WORDS:
                self.clear()
            self[text] = count
        return count

    def _viterbi(self, text: str) -> int:
        # Matches are ordered by end index, then by descending length.
        matches = self._automaton.iter(text)
        if not self._alphabet.issuperset(text):
            unknown_matches = (
                (
                    end,
                    (
                        1,
                        self._unknown_score,
                        self._byte_fallback * len(character.encode()),
                    ),
                )
                for end, character in enumerate(text)
                if character not in self._alphabet
            )
            matches = merge(matches, unknown_matches, key=itemgetter(0))

        # Indexed by the position of a prefix's last character; index -1 is the empty prefix.
        best_scores = [-math.inf] * len(text) + [0.0]
        counts = [0] * len(best_scores)
        in_unknown_run = [False] * len(best_scores)
        for end, (length, score, n_tokens) in matches:
            prev_end = end - length
            score += best_scores[prev_end]
            if score > best_scores[end]:
                best_scores[end] = score
                counts[end] = counts[prev_end] + (
                    n_tokens or not in_unknown_run[prev_end]
                )
                in_unknown_run[end] = not n_tokens
        return counts[len(text) - 1]


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id`` and ``n_tokens`` for each full text, excluding BOS and EOS tokens.

    Null and empty texts have zero tokens. Unless a piece spans a word boundary, words are counted
    independently and their counts are cached per task. See `TokenCountCache` for tie-breaking.
    Each input row produces one output row, including duplicates and rows with null IDs. Empty input
    produces empty output. Only ``doc_id`` and ``text`` are read.
    """
    by_word = not any(_SPACE in piece.lstrip(_SPACE) for piece in vocabulary.scores)

    def make_annotator() -> TextAnnotator:
        normalize = SentencePieceProcessor(model_proto=vocabulary.model).normalize
        count = TokenCountCache(vocabulary.scores, vocabulary.byte_fallback).__getitem__

        def count_text_tokens(text: str | None) -> tuple[int]:
            normalized = normalize(text or "")
            return (
                (
                    sum(map(count, _WORD.findall(normalized)))
                    if by_word
                    else count(normalized)
                ),
            )

        return count_text_tokens

    return annotate(
        docs.select("doc_id", "text"), "text", make_annotator, "n_tokens long"
    )
