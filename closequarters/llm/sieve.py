"""Bloom filter joins between a corpus and a table that matches only a few of its rows.

The keys of rejected, duplicate or contaminated texts quickly become too large to broadcast, and a
plain join would then shuffle every text. A Bloom filter of those keys takes two bytes per key. Rows
that it rules out are not shuffled, and the remaining candidates go through the exact join, so the
filter never changes a result. The implementation uses only built-in Spark functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    collect_list,
    lit,
    map_from_entries,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from closequarters.functions.columns import with_pushdown_barrier
from closequarters.llm.expressions import let
from closequarters.operators import skew
from closequarters.sources.scratch import stage

# A filter is a table of pages, each of 64 words of 64 bits, so its maximum size is 128 MiB.
MAX_PAGES = 1 << 18

_WORDS_PER_PAGE = 64
_BITS_SET_PER_KEY = 4
# Target and maximum keys per page, with false positive rates of 0.5% and over 50% respectively.
_ROOMY_PAGE_KEYS, _FULL_PAGE_KEYS = 256, 2_048


def bloom_filter_join(
    df: DataFrame, table: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join like ``skew.lookup_join``, optimized for a wide or large ``df`` with few matching rows.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Both sides may be read more
    than once. Above half a billion keys the filter is ineffective, so all rows are shuffled.
    """
    if dict(df.dtypes)[key] != dict(table.dtypes)[key]:
        raise TypeError(
            f"{key} must have one type on both sides, or its hashes would differ"
        )
    if skew.fits_broadcast(table):
        return df.join(broadcast(table), key, how)
    n_keys = table.count()
    if n_keys > MAX_PAGES * _FULL_PAGE_KEYS:
        return skew.salted_lookup_join(df, table, [key], how)
    n_pages = min(n_keys // _ROOMY_PAGE_KEYS + 1, MAX_PAGES)
    candidates, unmatched = split_by_bloom_filter(df, table, key, n_pages)
    joined = skew.salted_lookup_join(candidates, table, [key], how)
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(unmatched, allowMissingColumns=True)


def split_by_bloom_filter(
    df: DataFrame, table: DataFrame, key: str, n_pages: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without a shuffle, into rows whose ``key`` may be in ``table`` and the rest."""
    pages = broadcast(stage(_build_bloom_filter_pages(table, key, n_pages), "sieve"))
    hashed = df.select("*", with_pushdown_barrier(key_hash=xxhash64(key)))
    page, word, mask = _bloom_filter_address(hashed["key_hash"], n_pages)
    may_match = (pages["page"] == page) & (
        pages["words"][word].bitwiseAND(mask) == mask
    )
    candidates, unmatched = (
        hashed.join(pages, may_match, how) for how in ("left_semi", "left_anti")
    )
    return candidates.drop("key_hash"), unmatched.drop("key_hash")


def _build_bloom_filter_pages(table: DataFrame, key: str, n_pages: int) -> DataFrame:
    """Build the ``words`` bit array for each non-empty ``page`` of the filter."""
    addresses = table.select(*_bloom_filter_address(xxhash64(key), n_pages)).toDF(
        "page", "word", "mask"
    )
    words = addresses.groupBy("page", "word").agg(bit_or("mask").alias("bits"))
    sparse = map_from_entries(collect_list(struct("word", "bits")))
    indices = sequence(lit(0), lit(_WORDS_PER_PAGE - 1))
    dense = let(
        sparse, lambda bits: transform(indices, lambda i: coalesce(bits[i], lit(0)))
    )
    return words.groupBy("page").agg(dense.alias("words"))


def _bloom_filter_address(
    key_hash: Column, n_pages: int
) -> tuple[Column, Column, Column]:
    """Derive a key's page, word index and bit mask from disjoint bit ranges of its hash."""
    word, *bits = (
        shiftright(key_hash, 6 * i).bitwiseAND(63) for i in range(_BITS_SET_PER_KEY + 1)
    )
    masks = [
        call_function("shiftleft", lit(1).cast("long"), bit.cast("int")) for bit in bits
    ]
    page = shiftrightunsigned(key_hash, 6 * (_BITS_SET_PER_KEY + 1)) % n_pages
    return page, word.cast("int"), reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)
