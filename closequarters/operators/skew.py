"""Joins that keep partitions balanced when the join keys are skewed.

Sampling only affects how rows are partitioned. It never changes a result.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampType

from closequarters.sources.scratch import stage

log = logging.getLogger(__name__)

MAX_BROADCAST_BYTES = 16 << 20
MAX_SKEWED_KEYS = 100_000
LOOKUP_ROWS_PER_TASK = 1_000_000
MAX_SPLITS = 4_096
STREAM_SPLITS = 16
SORT_ROWS_PER_TASK = 1_000_000

_MIN_ROWS_PER_TASK = 50_000
_SAMPLES_AT_LIMIT = 40
_SMALL_TABLE_BYTES = 1 << 20
_ROW_OVERHEAD_BYTES = 32
_BITMAP_WORDS = 1 << 18


def find_skewed_keys(
    df: DataFrame, keys: Sequence[str], row_limit: int, *extra_aggs: Column
) -> DataFrame | None:
    """Return the keys estimated to have more than ``row_limit`` rows, or None if there are none.

    Each key has ``load``, its estimated row count divided by ``row_limit``, and ``extra_aggs``
    computed over its sampled rows. The result has a broadcast hint and is limited to the
    ``MAX_SKEWED_KEYS`` most frequent keys; any other holds too small a share of rows to matter.
    """
    fraction = min(1.0, _SAMPLES_AT_LIMIT / row_limit)
    load = (count("*") / (fraction * row_limit)).alias("load")
    skewed_keys = (
        df.sample(fraction, seed=0)
        .groupBy(*keys)
        .agg(load, *extra_aggs)
        .filter("load > 1")
    )
    top_keys = skewed_keys.orderBy(desc("load")).limit(MAX_SKEWED_KEYS).toArrow()
    if not len(top_keys):
        return None
    if len(top_keys) == MAX_SKEWED_KEYS:
        log.warning(
            "only the %d fullest values of %s are split over tasks", len(top_keys), keys
        )
    return broadcast(df.sparkSession.createDataFrame(top_keys, skewed_keys.schema))


def estimate_sort_partitions(df: DataFrame, copies: int = 1) -> int:
    """Estimate the partitions needed to sort ``copies`` of each materialised row without spilling.

    The session's shuffle partition count does not scale with the input, and adaptive query
    execution uses compressed sizes, which are far smaller than the memory a sort needs.
    """
    total_rows = df.count() * copies
    parallelism = min(
        df.sparkSession.sparkContext.defaultParallelism,
        total_rows // _MIN_ROWS_PER_TASK,
    )
    return max(math.ceil(total_rows / SORT_ROWS_PER_TASK), parallelism, 2)


def get_max_if_above(table: DataFrame, column: str, threshold: int) -> int | None:
    """Return a materialised column's maximum if it exceeds ``threshold``, otherwise None.

    File statistics usually avoid a full scan.
    """
    max_row = (
        table.filter(col(column) > threshold).select(column).sort(desc(column)).first()
    )
    return max_row and max_row[0]


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    salts: tuple[Column, Column],
    rows_per_tile: int,
    how: str = "inner",
) -> DataFrame:
    """Equi-join, salting each skewed key into tiles of about ``rows_per_tile`` rows per side.

    Each row is bucketed by its side's integer expression in ``salts`` and replicated across the
    other side's buckets, so each pair of rows is joined in exactly one tile. Non-inner joins
    require unique keys on the right.
    """
    all_keys = left.selectExpr(*keys, "1 AS on_left").union(
        right.selectExpr(*keys, "0 AS on_left")
    )
    skewed_keys = find_skewed_keys(
        all_keys, keys, rows_per_tile, avg("on_left").alias("left_share")
    )
    if skewed_keys is None:
        return left.join(right, list(keys), how)

    shares = {"left_tile": col("left_share"), "right_tile": 1 - col("left_share")}
    bucket_counts = {
        tile_col: least(greatest(ceil(col("load") * share), lit(1)), lit(MAX_SPLITS))
        for tile_col, share in shares.items()
    }

    def assign_tiles(
        df: DataFrame, salt: Column, salt_col: str, replica_col: str
    ) -> DataFrame:
        return (
            df.join(skewed_keys, list(keys), "left")
            .withColumn(salt_col, pmod(salt, bucket_counts[salt_col]))
            .withColumn(
                replica_col, explode(sequence(lit(0), bucket_counts[replica_col] - 1))
            )
            .drop("load", "left_share")
        )

    tiled_left = assign_tiles(left, salts[0], "left_tile", "right_tile")
    tiled_right = assign_tiles(right, salts[1], "right_tile", "left_tile")
    # Force a sort-merge join, as only a shuffle distributes the tiles across tasks.
    return tiled_left.join(
        tiled_right.hint("merge"), [*keys, *bucket_counts], how
    ).drop(*bucket_counts)


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether a table is small enough to broadcast.

    Uses Spark's file-based size estimate if it is conclusive, and otherwise measures the rows.
    """
    plan = table._jdf.queryExecution().optimizedPlan()
    # Spark's size estimate does not account for rows added by explode.
    if (
        plan.stats().sizeInBytes() <= _SMALL_TABLE_BYTES
        and "explode" not in plan.toString()
    ):
        return True
    byte_lengths = [
        coalesce(octet_length(table[index].cast("string")), lit(0))
        for index, field in enumerate(table.schema)
        if not isinstance(
            field.dataType, NumericType | BooleanType | DateType | TimestampType
        )
    ]
    row_bytes = sum(byte_lengths, lit(_ROW_OVERHEAD_BYTES + 8 * len(table.columns)))
    return (table.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Join a lookup table, using a broadcast join if it is small enough and a salted join if not.

    ``sized_like`` is a size proxy: a table that is cheaper to measure and about as large or larger.
    """
    if fits_broadcast(table if sized_like is None else sized_like):
        return df.join(broadcast(table), list(keys), how)
    return salted_lookup_join(df, table, keys, how)


def lookup_semi_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Semi-join like ``lookup_join``, optimised for when few rows of ``df`` have a match.

    If the table is too large to broadcast, a bounded-size bitmap of its hashed keys is broadcast
    as a prefilter instead. Only the rows that pass it are shuffled for the exact join.
    """
    if fits_broadcast(table if sized_like is None else sized_like):
        return df.join(broadcast(table), list(keys), "left_semi")
    # Equal values of different types have different hashes.
    if df.select(*keys).dtypes == table.select(*keys).dtypes:
        key_hash = f"xxhash64({', '.join(keys)})"
        word_index = expr(f"pmod(shiftright({key_hash}, 6), {_BITMAP_WORDS})")
        bit_mask = expr(f"shiftleft(1L, int({key_hash} & 63))")
        bitmap_words = table.groupBy(word_index.alias("word")).agg(
            bit_or(bit_mask).alias("bits")
        )
        bitmap = broadcast(stage(bitmap_words, "bitmap"))
        is_set = (bitmap["word"] == word_index) & (
            bitmap["bits"].bitwiseAND(bit_mask) != 0
        )
        df = df.join(bitmap, is_set, "left_semi")
    return salted_lookup_join(df, table, keys, "left_semi")


def salted_lookup_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join a lookup table of any size, salting the skewed keys of ``df`` across tasks."""
    if how in ("left_semi", "left_anti"):
        table = table.select(*keys).distinct()
    if df.isStreaming:
        # A stream cannot be sampled, so every key is salted.
        salted = df.withColumn("salt", pmod(xxhash64(*df.columns), lit(STREAM_SPLITS)))
        replicated = table.withColumn("salt", explode(lit(list(range(STREAM_SPLITS)))))
        return salted.join(replicated, [*keys, "salt"], how).drop("salt")
    # Salt by input partition ID: it separates even identical rows and is stable across task retries.
    salt = spark_partition_id()
    return tiled_join(df, table, keys, (salt, salt), LOOKUP_ROWS_PER_TASK, how)
