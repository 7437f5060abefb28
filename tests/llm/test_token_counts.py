import os
import struct
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from slotledger.llm.queries import VOCABULARY_FILE
from slotledger.llm.token_counts import TokenCountCache, Vocabulary, count_tokens
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, sample_texts
from tests.support import assert_rows_equal


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.load(Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))


def build_reference_tokenizer(scores: dict[str, float], byte_fallback: bool) -> Unigram:
    """Build a Hugging Face unigram tokenizer with the same vocabulary."""
    min_score = min(scores.values())
    special_tokens = [
        (name, min_score)
        for name in ("<unk>", *(f"<0x{byte:02X}>" for byte in range(256)))
    ]
    return Unigram([*special_tokens, *scores.items()], 0, byte_fallback)


@settings(max_examples=500, deadline=None)
@given(
    # Use few distinct characters and scores so that most texts have tied optimal segmentations.
    scores=st.dictionaries(
        st.text("abé", min_size=1, max_size=3),
        st.sampled_from([-1.0, -2.0, -3.0]),
        min_size=1,
    ),
    text=st.text("aabbé😀", max_size=14),
    byte_fallback=st.booleans(),
)
def test_counts_match_reference_for_ties_and_unknown_characters(
    scores, text, byte_fallback
):
    expected = len(build_reference_tokenizer(scores, byte_fallback).tokenize(text))
    assert TokenCountCache(scores, byte_fallback)[text] == expected


@pytest.mark.parametrize("further", [{}, {"a▁la▁l": -1.0}])
def test_counts_match_full_text_tokenization(spark, data_root, vocabulary, further):
    texts = [*sample_texts(data_root), *EDGE_CASE_TEXTS, "  a   b▁ ", " " * 37, "<s>"]
    scores = vocabulary.scores | further
    normalize = SentencePieceProcessor(model_proto=vocabulary.model).normalize
    tokenizer = build_reference_tokenizer(scores, vocabulary.byte_fallback)
    expected = [len(tokenizer.tokenize(normalize(text or ""))) for text in texts]
    counts_df = count_tokens(
        documents(spark, texts), Vocabulary(scores, True, vocabulary.model)
    )
    assert_rows_equal(counts_df, enumerate(expected))


def test_counts_match_sentencepiece_unigram_encoder(
    spark, data_root, vocabulary, tmp_path
):
    # Keep the vocabulary but set the model type to unigram. Reduce the extreme penalty on runs of
    # spaces, since it would absorb every other score in the encoder's single-precision sums.
    unigram_override = b"\x12\x02\x18\x01"
    penalty_score = -1e9
    replacement_score = -32_000.0
    model = vocabulary.model.replace(
        struct.pack("<f", penalty_score), struct.pack("<f", replacement_score)
    )
    (path := tmp_path / "unigram.model").write_bytes(model + unigram_override)

    texts = sample_texts(data_root)
    expected = map(len, SentencePieceProcessor(model_file=str(path)).encode(texts))
    assert_rows_equal(
        count_tokens(documents(spark, texts), Vocabulary.load(path)),
        enumerate(expected),
    )
