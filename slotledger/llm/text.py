"""Column expressions for splitting text into words.

Regex character classes list every character explicitly. Java matches these with a single table
lookup, whereas a class with several ranges can be up to 20 times slower.
"""

import string
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    lit,
    regexp_extract_all,
    split,
    transform,
    translate,
)

# All non-alphanumeric ASCII characters.
SEPARATORS = "".join(c for c in map(chr, range(128)) if not c.isalnum())


def escape_char_class(characters: Iterable[str]) -> str:
    """Escape ASCII characters for use inside a regex character class (``[...]``)."""
    return "".join(f"\\x{ord(character):02x}" for character in characters)


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, regardless of how often ``body`` references it.

    A plain column has no such guarantee: Spark may inline it into a lambda and re-evaluate it for
    every element.
    """
    return transform(array(value), lambda x: body(x))[0]


def lower_ascii(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_on_whitespace(text: Column | str) -> Column:
    """Split text on ASCII whitespace without normalising the tokens."""
    return regexp_extract_all(null_to_empty(text), lit(r"\S+"), 0)


def normalized_words(text: Column | str) -> Column:
    """Lowercase ASCII letters and split on `SEPARATORS`, dropping empty tokens."""
    parts = split(
        lower_ascii(null_to_empty(text)), f"[{escape_char_class(SEPARATORS)}]+"
    )
    return array_remove(parts, "")
