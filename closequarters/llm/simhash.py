"""Near-duplicate detection by exact Hamming distance search over 64-bit SimHash fingerprints.

Distinct fingerprints are partitioned into tiles of equal population count (popcount), and two tiles
are compared pairwise using XOR and bit count. Tiles whose popcounts differ by more than the radius
cannot contain a matching pair and are never compared.

That alone would still be quadratic. However, fingerprints within the radius agree in at least k of
``radius + k`` disjoint bit blocks, so each combination of k blocks defines a band, and tiles are
formed within its buckets. Bands widen as the corpus grows, which keeps the bucket size constant
without affecting results. See Manku, Jain and Das Sarma, "Detecting near-duplicates for web
crawling", WWW 2007.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)

from closequarters.llm.arrays import iter_slices, lengths, list_parent_indices
from closequarters.llm.expressions import let, split_lowercase_words, sequence_from_one
from closequarters.llm.rows import (
    KEY_SCHEMA,
    wrap_rows_with_key,
    row_key,
    sanitize_text,
    exclude_keys,
)
from closequarters.llm.sieve import bloom_filter_join
from closequarters.operators.components import with_component
from closequarters.operators.skew import lookup_join
from closequarters.sources.scratch import stage

_WHITE_SPACE = "\t\n\v\f\r"
_BUCKET_COLUMNS = ["band", "bucket", "population"]
_PAIR_BATCH_SIZE = 1 << 17
_MAX_BAND_BLOCKS = 4


@dataclass(frozen=True)
class SimHashConfig:
    """Near-duplicate search settings. ``tile_size`` and ``bucket_size`` only affect performance."""

    shingle_words: int = 3
    radius: int = 3
    """Maximum Hamming distance at which two fingerprints match."""
    tile_size: int = 4_096
    bucket_size: int = 32_768


def find_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``key``, ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest id in the row's connected component, including the row itself;
    it is null only if all those ids are null. A null or empty ``text`` has fingerprint zero and is
    matched like any other. Long texts are hashed in full. Duplicate rows are preserved, other
    columns are ignored, and empty input gives an empty result.
    """
    members = _assign_components(docs, config)
    return members.selectExpr(
        "key.doc_id", "key", "fingerprint", "first.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep exactly one row, with the smallest id, per connected component. Preserve all columns."""
    key_counts = _assign_components(docs, config).groupBy("key", "first").count()
    duplicates = stage(key_counts.filter("key != first OR count > 1"), "duplicates")
    unique_docs = exclude_keys(docs, row_key(), duplicates)
    repeated_keys = duplicates.filter("key = first").select("key")
    if repeated_keys.isEmpty():
        return unique_docs
    repeated_rows = bloom_filter_join(
        wrap_rows_with_key(docs, row_key()), repeated_keys, "key", "left_semi"
    )
    return unique_docs.union(repeated_rows.dropDuplicates(["key"]).select("row.*"))


def fingerprints(
    docs: DataFrame, shingle_words: int = SimHashConfig.shingle_words
) -> DataFrame:
    """Return each row's ``key`` and ``fingerprint``, the bitwise majority of its shingles' XXH64.

    Words are split on ASCII whitespace and ASCII-lowercased. Every occurrence of a shingle counts,
    tied bits are zero, and a text with fewer than ``shingle_words`` words is a single shingle.
    """

    def hash_shingles(words: Column) -> Column:
        n_shingles = greatest(
            size(words) - shingle_words + 1, least(size(words), lit(1))
        )
        return transform(
            sequence_from_one(n_shingles),
            lambda start: xxhash64(
                array_join(F.slice(words, start, shingle_words), " ")
            ),
        )

    hashes = let(
        split_lowercase_words(sanitize_text(), _WHITE_SPACE), hash_shingles
    ).alias("hashes")
    return docs.select(row_key(), hashes).mapInArrow(
        _compute_simhashes, f"{KEY_SCHEMA}, fingerprint long"
    )


def links(simhashes: DataFrame, config: SimHashConfig = SimHashConfig()) -> DataFrame:
    """Return edges (``src``, ``dst``) spanning each component of matching ``fingerprint`` values.

    Each tile pair emits a spanning forest of its matches, so never more edges than fingerprints.
    """
    pairs = build_tile_pairs(simhashes, config).select("own", "other")
    return pairs.mapInArrow(partial(_link_tiles, config.radius), "src long, dst long")


def build_tile_pairs(
    simhashes: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return each candidate pair of tiles (``own``, ``other``) once."""
    values = stage(simhashes.select("fingerprint").distinct(), "fingerprints")
    masks = (
        np.array(choose_band_masks(values.count(), config), np.uint64)
        .view(np.int64)
        .tolist()
    )
    buckets = array(*[col("fingerprint").bitwiseAND(mask) for mask in masks])
    bucketed = values.select(
        "fingerprint",
        posexplode(buckets).alias("band", "bucket"),
        bit_count("fingerprint").alias("population"),
    )
    n_tiles = ceil(count("*") / config.tile_size).alias("n_tiles")
    tile_counts = stage(bucketed.groupBy(*_BUCKET_COLUMNS).agg(n_tiles), "tile-classes")
    tiles = (
        lookup_join(bucketed, tile_counts, _BUCKET_COLUMNS, "inner")
        .groupBy(
            *_BUCKET_COLUMNS, pmod(xxhash64("fingerprint"), "n_tiles").alias("tile")
        )
        .agg(collect_list("fingerprint").alias("other"))
    )
    target_popcount = explode(sequence("population", col("population") + config.radius))
    probe_columns = struct("population", "tile").alias("own_tile"), col("other").alias(
        "own"
    )
    exploded = tiles.select(
        "band", "bucket", *probe_columns, target_popcount.alias("population")
    )
    probes = (
        lookup_join(exploded, tile_counts, _BUCKET_COLUMNS, "inner")
        .withColumn("tile", explode(sequence(lit(0), col("n_tiles") - 1)))
        .filter(col("own_tile") <= struct("population", "tile"))
    )
    return probes.join(tiles.hint("merge"), [*_BUCKET_COLUMNS, "tile"])


def choose_band_masks(
    n_fingerprints: int, config: SimHashConfig = SimHashConfig()
) -> list[int]:
    """Return the band bit masks that minimize comparisons for ``n_fingerprints`` fingerprints.

    Any two matching fingerprints agree under at least one mask. Small inputs get one zero mask.
    """
    target_bits = math.log2(max(n_fingerprints / config.bucket_size, 1))

    def block_width(k: int) -> int:
        return k and min(math.ceil(target_bits / k), 64 // (config.radius + k))

    def estimate_comparisons(k: int) -> int:
        bucket_size = max(n_fingerprints >> k * block_width(k), config.bucket_size)
        return math.comb(config.radius + k, k) * bucket_size

    k = min(range(_MAX_BAND_BLOCKS + 1), key=estimate_comparisons)
    width = block_width(k)
    block_masks = [((1 << width) - 1) << i * width for i in range(config.radius + k)]
    return [sum(band_blocks) for band_blocks in itertools.combinations(block_masks, k)]


def _assign_components(docs: DataFrame, config: SimHashConfig) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and its component's canonical key (``first``)."""
    simhashes = stage(fingerprints(docs, config.shingle_words), "simhashes")
    members = with_component(simhashes, "fingerprint", links(simhashes, config))
    min_key = F.min(struct(isnull("key.doc_id"), "key"))["key"].alias("first")
    clusters = (
        members.groupBy("component")
        .agg(min_key, count("*").alias("size"))
        .filter("size > 1")
    )
    joined = lookup_join(
        members, stage(clusters.drop("size"), "components"), ["component"]
    )
    return joined.select("key", "fingerprint", coalesce("first", "key").alias("first"))


def _compute_simhashes(batches):
    """Compute SimHashes from per-text byte histograms, in an eighth of the steps of bit counts."""
    byte_bits = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
        np.int64
    )
    for batch in (
        chunk for input_batch in batches for chunk in iter_slices(input_batch)
    ):
        hashes = batch["hashes"]
        hash_bytes = hashes.flatten().to_numpy().view(np.uint8).reshape(-1, 8)
        bin_offsets = list_parent_indices(hashes) * 256
        majority = np.empty((len(batch), 8), np.uint8)
        for i in range(8):
            byte_counts = np.bincount(
                bin_offsets + hash_bytes[:, i], minlength=len(batch) * 256
            )
            bit_counts = byte_counts.reshape(-1, 256) @ byte_bits
            majority[:, i] = np.packbits(2 * bit_counts > lengths(hashes)[:, None])
        yield pa.record_batch(
            {"key": batch["key"], "fingerprint": majority.view(np.int64).ravel()}
        )


def _link_tiles(radius, batches):
    for batch in batches:
        for left, right in zip(batch["own"], batch["other"]):
            left = left.values.to_numpy()
            right = right.values.to_numpy()
            roots = _find_component_roots(
                left.view(np.uint64), right.view(np.uint64), radius
            )
            nodes = np.concatenate([left, right])
            is_non_root = nodes != nodes[roots]
            yield pa.record_batch(
                {"src": nodes[is_non_root], "dst": nodes[roots[is_non_root]]}
            )


def _find_component_roots(left_tile, right_tile, radius):
    """Run union-find on the concatenated tiles; return each node's lowest connected index."""
    roots = np.arange(len(left_tile) + len(right_tile))
    chunk_size = max(_PAIR_BATCH_SIZE // len(right_tile), 1)
    for start in range(0, len(left_tile), chunk_size):
        is_match = (
            np.bitwise_count(left_tile[start : start + chunk_size, None] ^ right_tile)
            <= radius
        )
        rows, columns = np.divmod(np.flatnonzero(is_match), len(right_tile))
        left = roots[start + rows]
        right = roots[len(left_tile) + columns]
        while (left != right).any():
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while (roots != roots[roots]).any():
                roots = roots[roots]
            left, right = roots[left], roots[right]
    return roots
