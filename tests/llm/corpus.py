"""Small synthetic corpora with edge-case rows for testing operators."""

from __future__ import annotations

import random
import re
import string
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "key row group blob hash count score kept words n_words first component fingerprint secrets "
    "redacted findings rules ids slots shard packet is_training site label share digest first_id"
).split() + ["odd.name"]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words_of(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return (text or "").translate(_LOWER)


def generate_text(
    seed: int, n_words: int, syllable_range: tuple[int, int] = (1, 4)
) -> str:
    """Generate text from random synthetic words, twelve per line."""
    rng = random.Random(seed)
    syllables = "ba de fi go hu ka le mi no pu ra se ti vo zu é".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(*syllable_range)))
        for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]) for start in range(0, n_words, 12)
    )


def make_edge_case_rows() -> list[tuple]:
    """Build edge-case document rows.

    Covers nulls in each column, empty and very long texts, unusual characters,
    duplicate IDs and duplicate rows.
    """
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "Two WORDS",
        "  It's  İSTANBUL, ΟΔΟΣ and Kelvin;"
        "\u00a0no\u2003split \x1c\x85 here\x00 🙂🙂 漢字 \n\n",
        "<S> </S> <|endoftext|> 12345 we'll   tabs\t\tend ",
        "a a a a a a a a a a a a\na a\na a",
        "x" * 30_000,
        generate_text(0, 60_000),
    ]
    rows = [(100 + i, text, "en", "web") for i, text in enumerate(texts)]
    rows += [(None, generate_text(1, 40), "en", "web"), (None, None, None, None)]
    rows += [
        (120, generate_text(2, 40), None, "web"),
        (120, generate_text(3, 40), "en", None),
    ]
    return (
        rows
        + [(121, generate_text(4, 40), "en", "web")] * 3
        + [(-5, generate_text(4, 40), "en", "web")]
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame with ``DOCUMENTS_SCHEMA`` plus ``CONFLICTING_COLUMNS``.

    Rows may omit language and source.
    """
    padded_rows = [(*row, "en", "web")[:4] for row in rows]
    return with_conflicting_columns(
        spark.createDataFrame(padded_rows, DOCUMENTS_SCHEMA).coalesce(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a literal column for each name in ``CONFLICTING_COLUMNS``."""
    return df.select("*", *[lit("extra").alias(name) for name in CONFLICTING_COLUMNS])


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    """Convert rows to a multiset of nested tuples for order-independent comparison."""

    def to_hashable(value):
        return (
            tuple(map(to_hashable, value)) if isinstance(value, list | tuple) else value
        )

    return Counter(
        map(to_hashable, rows.collect() if isinstance(rows, DataFrame) else rows)
    )
