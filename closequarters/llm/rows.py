"""Helpers for selecting, keying and filtering corpus rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    isnull,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from closequarters.functions.columns import ColumnOrName
from closequarters.llm.sieve import bloom_filter_join

KEY_SCHEMA = "key struct<doc_id: long, content: long>"


def sanitize_text(col_name: str = "text") -> Column:
    """Replace nulls in a text column with empty strings, and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(col_name).cast("string")), lit(""))


def select_texts(docs: DataFrame, *extra_cols: ColumnOrName) -> DataFrame:
    """Select ``doc_id``, ``extra_cols`` and a sanitized, non-null ``text``."""
    return docs.select(
        col("doc_id").cast("long"), *extra_cols, sanitize_text().alias("text")
    )


def row_key(*extra_cols: str) -> Column:
    """Build a join ``key`` from ``doc_id`` and a hash of ``text`` and ``extra_cols``.

    Results are joined back on this key because the id alone may be null or duplicated. The key is
    a struct because joins compare struct fields with null-safe equality.
    """
    hash_inputs = [expr for name in extra_cols for expr in (col(name), isnull(name))]
    content_hash = xxhash64(sanitize_text(), *hash_inputs).alias("content")
    return struct(col("doc_id").cast("long").alias("doc_id"), content_hash).alias("key")


def wrap_rows_with_key(docs: DataFrame, key: Column) -> DataFrame:
    """Select ``key`` and nest the input columns in a ``row`` struct to avoid name collisions."""
    return docs.select(key, struct("*").alias("row"))


def exclude_keys(docs: DataFrame, key: Column, excluded: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``excluded`` on ``key``, leaving the remaining rows unchanged."""
    keys = excluded.select("key")
    return bloom_filter_join(
        wrap_rows_with_key(docs, key), keys, "key", "left_anti"
    ).select("row.*")


def in_fold(num_folds: int, fold: int) -> Column:
    """Test whether the CRC-32 of ``doc_id`` as text modulo ``num_folds`` equals ``fold``.

    Evaluates to false for a null id.
    """
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )
