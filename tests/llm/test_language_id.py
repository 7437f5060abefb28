import random
import zlib

import pyarrow.parquet as pq

from slotledger.llm import language_id
from slotledger.llm.language_id import fit_language_model, identify_language
from slotledger.llm.queries import language_predictions
from slotledger.sources.tables import create_small_df
from tests.llm.corpus import documents, write_corpus
from tests.support import assert_rows_equal

# Synthetic languages. The first three differ by only one syllable.
SYLLABLES = {
    "cs": "ko la mi ně pro stu řa",
    "sk": "ko la mi ně pro stu ľo",
    "pl": "ko la mi ně pro stu szę",
    "es": "do ción es ña que ri",
    "zz": "山 川 田 人 口",
}


def generate_language_text(rng: random.Random, lang: str, num_words: int = 30) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang].split(), k=3)) for _ in range(num_words)
    )


def test_classifies_held_out_documents_without_label_leakage(
    spark, data_root, tmp_path
):
    rows = pq.read_table(data_root / "sf0.01" / "documents.parquet").to_pylist()
    true_labels = {
        r["doc_id"]: r["lang"] for r in rows if zlib.crc32(b"%d" % r["doc_id"]) % 3 == 1
    }
    masked_rows = [
        (r["doc_id"], r["text"], "xx" if r["doc_id"] in true_labels else r["lang"])
        for r in rows
    ]
    predictions = language_predictions(
        spark, write_corpus(tmp_path, documents=masked_rows)
    ).collect()

    assert {row.doc_id for row in predictions if row.held_out} == set(true_labels)
    assert all(row.lang_pred != "xx" and 0 <= row.score <= 1 for row in predictions)
    assert sum(
        true_labels.get(row.doc_id) == row.lang_pred for row in predictions
    ) >= 0.99 * len(true_labels)


def test_distinguishes_similar_languages_within_a_family(spark):
    rng = random.Random(0)
    rows = [
        (generate_language_text(rng, lang), lang)
        for lang in SYLLABLES
        for _ in range(60)
    ]
    rows += [
        (None, "de"),
        ("123", "de"),
        (generate_language_text(rng, "cs"), None),
        *[rows[0]] * 300,
    ]
    labelled_df = create_small_df(spark, rows, "text string, lang string")
    model = fit_language_model(labelled_df, samples_per_language=40)

    assert model.languages["slavic"].names == ["cs", "pl", "sk"]
    assert len(model.families.names) == 3
    for lang in SYLLABLES:
        assert {
            model.predict(generate_language_text(rng, lang))[0] for _ in range(30)
        } == {lang}
    assert (
        model.predict(
            f"{generate_language_text(rng, 'es', 2000)} {generate_language_text(rng, 'zz', 150_000)}"
        )[0]
        == "zz"
    )
    assert {model.predict(text) for text in (None, "", "12 ² ... 😀")} == {("und", 0.0)}
    assert_rows_equal(
        language_id._sample_per_language(labelled_df, 40).groupBy("lang").count(),
        zip(SYLLABLES, [40] * 5),
    )


def test_handles_single_language_and_empty_training_sets(spark):
    docs_df = documents(spark, ["word", None])
    for rows, expected in ([("mot", "fr")], ("fr", 1.0)), ([], ("und", 0.0)):
        model = fit_language_model(
            create_small_df(spark, rows, "text string, lang string")
        )
        assert_rows_equal(
            identify_language(docs_df, model), [(0, *expected), (1, "und", 0.0)]
        )
