"""Helpers for building small test corpora. All texts, addresses and credentials are synthetic."""

import random
import re
import string
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from slotledger.sources.tables import create_small_df
from tests.support import write_parquet

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string",
}
EDGE_CASE_TEXTS = [
    *(
        None,
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "ONE",
        "1 2 3",
        "...",
        "\x00",
        "É é İ K ß",
    ),
    *(
        "a\u00a0b\u2003c\x1cd\x85e",
        "😀 😀 😀 😀 😀 😀 😀",
        "x" * 100_000,
        "la " * 30_000,
    ),
]
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = [c + v for c in "klmnprst" for v in "aeiou"]
_STOP_WORDS = ["the", "of", "and", "to", "in"]


def words(rng: random.Random, num_words: int) -> list[str]:
    return [
        (
            rng.choice(_STOP_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=2))
        )
        for _ in range(num_words)
    ]


def generate_text(rng: random.Random, num_words: int) -> str:
    return " ".join(words(rng, num_words))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    tokens = text.split()
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(tokens)


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_normalized(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from ``texts``, with sequential IDs starting at 0."""
    return create_small_df(spark, enumerate(texts), "doc_id long, text string")


def sample_texts(
    data_root: Path, table: str = "documents", column: str = "text"
) -> list[str]:
    return pq.read_table(data_root / "sf0.001" / f"{table}.parquet")[column].to_pylist()


def write_corpus(
    folder: Path, extra: Sequence[str] = (), **tables: Iterable[Sequence]
) -> str:
    """Write all four tables as Parquet, adding the ``extra`` string columns.

    Row values map to columns by position, and trailing columns may be omitted.
    """
    for name, ddl in SCHEMAS.items():
        schema = StructType.fromDDL(ddl)
        extra_values = {
            column: "extra" for column in extra if column not in schema.names
        }
        rows = [
            dict(zip(schema.names, row)) | extra_values for row in tables.get(name, ())
        ]
        for column in extra_values:
            schema.add(column, "string")
        write_parquet(folder / f"{name}.parquet", schema, rows)
    return str(folder)
