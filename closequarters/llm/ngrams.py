"""Skew-aware partitioning that co-locates the occurrences of each n-gram.

The word window starting at each token is routed to one shard, where it represents all n-grams that
are prefixes of it. Windows are partitioned by their first word. If sampling identifies that word as
a hot key, the second word selects one of several shards, and so on; duplicates of a hot window are
distributed evenly by salting. Sampling only affects row placement and never changes a result.

An n-gram is a row with its length ``n`` and the ids ``w1``, ``w2``, ..., padded with
``NO_WORD_ID``.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import GroupedData
from pyspark.sql.functions import col, desc

from closequarters.llm.arrays import CACHED_ROWS, distinct
from closequarters.llm.packets import Exchange, mixed, iter_unpacked_tables
from closequarters.llm.sequences import NO_WORD_ID, Block, Sequences

# Bounds per-task memory. Any n-gram beyond this limit prefixes fewer than 3 per million trigrams.
MAX_HOT_NGRAMS = 1_000_000

_SAMPLES_PER_BLOCK = 400
_SAMPLES_PER_SPLIT = 20


def word_columns(order: int) -> list[str]:
    """Return the word id column names for n-grams of the given order."""
    return [f"w{position}" for position in range(1, order + 1)]


def unpack_by_order(packets: pa.Table) -> dict[int, pa.Table]:
    """Unpack n-grams into one table per distinct length ``n``."""
    chunks = defaultdict(list)
    for ngrams in iter_unpacked_tables(packets):
        lengths = ngrams["n"].to_numpy()
        for n in range(1, lengths.max(initial=0) + 1):
            if (mask := lengths == n).any():
                chunks[n].append(ngrams if mask.all() else ngrams.filter(mask))
    return {
        n: pa.concat_tables(chunks[n], promote_options="permissive")
        for n in sorted(chunks)
    }


def get_prefix_word_ids(ngrams: pa.Table, n: int) -> list[np.ndarray]:
    """Return the first ``n`` word id columns as NumPy arrays."""
    return [ngrams[name].to_numpy() for name in word_columns(n)]


def iter_prefix_counts(
    words: list[np.ndarray],
) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
    """Yield the distinct prefixes and their counts for each prefix length, shortest first."""
    # A shard has few distinct first words, so dictionary encoding is faster than sorting.
    encoded = pa.array(words[0]).dictionary_encode()
    prefixes, codes = [encoded.dictionary.to_numpy()], encoded.indices.to_numpy()
    yield prefixes, np.bincount(codes)
    for n, next_ids in enumerate(words[1:], start=2):
        bits = int(next_ids.max(initial=0)).bit_length()
        pairs = np.left_shift(codes, bits, dtype=np.int64)
        pairs |= next_ids
        if n < len(words):
            first_indices, counts, codes = distinct(pairs)
            pairs = pairs[first_indices]
        else:
            pairs, counts = np.unique(pairs, return_counts=True)
        parent_codes, last_ids = pairs >> bits, (pairs & (1 << bits) - 1).astype(
            next_ids.dtype
        )
        prefixes = [*(ids[parent_codes] for ids in prefixes), last_ids]
        yield prefixes, counts


def look_up_ngrams(
    queries: list[np.ndarray], keys: list[np.ndarray], seed: int = 0
) -> np.ndarray:
    """Return the index of a match in ``keys`` for each n-gram in ``queries``, or -1 if absent.

    A hash lookup gives one candidate, which is verified by comparing word ids. The few keys
    displaced by bucket collisions are searched recursively with the next ``seed``.
    """
    indices = np.full(len(queries[0]), -1, np.intp)
    if not len(indices) or not len(keys[0]):
        return indices
    key_indices = np.arange(len(keys[0]), dtype=np.int32)
    hash_table = np.zeros(2 << len(key_indices).bit_length(), np.int32)
    buckets = _hash_to_buckets(keys, len(hash_table), seed)
    hash_table[buckets] = key_indices
    displaced = np.flatnonzero(hash_table[buckets] != key_indices)
    # Store each n-gram's words contiguously so that a comparison takes one memory read.
    rows = np.stack(keys, axis=1)
    for start in range(0, len(indices), CACHED_ROWS):
        words = [ids[start : start + CACHED_ROWS] for ids in queries]
        candidates = hash_table.take(_hash_to_buckets(words, len(hash_table), seed))
        mismatch = reduce(
            np.logical_or, map(np.not_equal, rows.take(candidates, axis=0).T, words)
        )
        indices[start : start + CACHED_ROWS] = np.where(mismatch, -1, candidates)
    misses = np.flatnonzero(indices < 0)
    retried = look_up_ngrams(
        [ids[misses] for ids in queries], [ids[displaced] for ids in keys], seed + 1
    )
    indices[misses] = np.append(displaced, -1)[retried]
    return indices


def _hash_to_buckets(words, num_buckets, seed):
    """Assign buckets by multiply-shift hashing. ``num_buckets`` must be a power of two."""
    factors = np.random.SeedSequence(seed).generate_state(
        len(words), np.uint64
    ) | np.uint64(1)
    hashes = np.zeros(len(words[0]), np.uint64)
    for ids, factor in zip(words, factors):
        hashes += np.multiply(ids, factor, dtype=np.uint64, casting="unsafe")
    hashes >>= np.uint64(65 - num_buckets.bit_length())
    return hashes.view(np.int64)


class HotNgramIndex:
    """Index from the sorted hashes of hot n-grams to their split counts.

    A table keyed by the low hash bits resolves nearly all lookups; the rest use binary search.
    """

    def __init__(self, hot_hashes: np.ndarray, splits: np.ndarray):
        self.hashes, self.splits = hot_hashes, splits
        self.places = np.full(8 << max(len(hot_hashes).bit_length(), 12), -1, np.int32)
        self.places[hot_hashes & len(self.places) - 1] = np.arange(len(hot_hashes))

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate positions in ``hashes`` and their split counts (1 if not hot)."""
        indices = self.places.take(hashes & len(self.places) - 1)
        candidates = np.flatnonzero(indices >= 0)
        hashes = hashes[candidates]
        indices = indices[candidates].astype(np.intp)
        splits = self.splits[indices]
        misses = np.flatnonzero(self.hashes[indices] != hashes)
        indices = np.searchsorted(self.hashes, hashes[misses], "right") - 1
        splits[misses] = np.where(
            self.hashes[indices] == hashes[misses], self.splits[indices], 1
        )
        return candidates, splits


@dataclass(frozen=True)
class ShardRouter:
    """Routes a corpus's windows to shards. ``crowded`` holds the sorted hashes of hot n-grams."""

    exchange: Exchange
    order: int
    crowded: np.ndarray
    splits: np.ndarray

    @classmethod
    def of(cls, sequences: Sequences, exchange: Exchange, order: int) -> ShardRouter:
        """Build a router by sampling windows of ``order`` words to detect hot n-grams."""
        counts = (
            sequences.map(partial(_sample_ngram_hashes, order), "hash long")
            .groupBy("hash")
            .count()
        )
        frequent = counts.filter(col("count") >= _SAMPLES_PER_SPLIT).sort(
            desc("count"), "hash"
        )
        hot_ngrams = frequent.limit(MAX_HOT_NGRAMS).toArrow().sort_by("hash")
        splits = hot_ngrams["count"].to_numpy() // _SAMPLES_PER_SPLIT + 1
        return cls(exchange, order, hot_ngrams["hash"].to_numpy(), splits)

    @property
    def words(self) -> list[str]:
        """The word id column names for this router's order."""
        return word_columns(self.order)

    def grams(self, words: Sequence, **extra_cols) -> pa.Table:
        """Build a padded n-gram table from the id columns in ``words`` and any ``extra_cols``."""
        padding = [np.full_like(words[0], NO_WORD_ID)] * (self.order - len(words))
        n = np.full(len(words[0]), len(words), np.int32)
        return pa.table(
            [*words, *padding, n, *extra_cols.values()], [*self.words, "n", *extra_cols]
        )

    def send_windows(
        self, windows: pa.Table, part: int = 0, num_parts: int = 1
    ) -> pa.Table:
        """Pack the windows whose target shard modulo ``num_parts`` is ``part``. Runs in a task."""
        first_shard, width = self._spans(
            windows, np.full(len(windows), self.order, np.int8)
        )
        salted_rows = np.flatnonzero(width > 1)
        first_shard[salted_rows] += (
            mixed(len(windows), salted_rows) % width[salted_rows]
        )
        targets = first_shard % self.exchange.shards
        if num_parts > 1:
            selected = np.flatnonzero(targets % num_parts == part)
            columns = [column.to_numpy()[selected] for column in windows.columns]
            windows, targets = (
                pa.table(columns, windows.column_names),
                targets[selected],
            )
        return self.exchange.send(windows, targets)

    def send_home(self, ngrams: pa.Table) -> pa.Table:
        """Build packets that route all rows of an n-gram to its primary shard. Runs in a task."""
        first_shard, _ = self._spans(ngrams, ngrams["n"].to_numpy())
        return self.exchange.send(ngrams, first_shard % self.exchange.shards)

    def is_spread(self, ngrams: pa.Table) -> np.ndarray:
        """Return whether the windows prefixed by each n-gram span more than its primary shard."""
        return self._spans(ngrams, ngrams["n"].to_numpy())[1] > 1

    def send_copies(self, ngrams: pa.Table) -> pa.Table:
        """Build packets that replicate hot n-grams to their non-primary shards. Runs in a task."""
        first_shard, width = self._spans(ngrams, ngrams["n"].to_numpy())
        replicas = np.repeat(np.arange(len(ngrams)), width - 1)
        targets = (first_shard + np.cumsum(width - 1))[replicas] - np.arange(
            len(replicas)
        )
        return self.exchange.send(ngrams.take(replicas), targets % self.exchange.shards)

    def training_windows(self, sequences: Sequences) -> GroupedData:
        """Return the windows of all training rows as packets grouped by shard."""
        return self.exchange.receive(
            sequences.map(partial(_send_training_windows, self))
        )

    def _spans(self, rows: pa.Table, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first shard and shard count for the windows prefixed by each n-gram."""
        words = get_prefix_word_ids(rows, self.order)
        first_shard = np.empty(len(rows), np.int32)
        width = np.empty(len(rows), np.int32)
        hot_index = HotNgramIndex(self.crowded, self.splits)
        for start in range(0, len(rows), CACHED_ROWS):
            chunk = slice(start, start + CACHED_ROWS)
            first_shard[chunk], width[chunk] = self._few_spans(
                hot_index, [x[chunk] for x in words], n[chunk]
            )
        return first_shard, width

    def _few_spans(self, hot_index, words, n):
        hashes = mixed(0, words[0])
        active = np.arange(len(n))
        splits = np.broadcast_to(self.exchange.shards, len(n))
        first_shard = _scale_hashes(self.exchange.shards, hashes)
        width = np.ones(len(n), np.int32)
        for depth in range(1, self.order + 1):
            candidates, prefix_splits = hot_index.find(hashes)
            splits = np.minimum(prefix_splits, splits[candidates])
            hashes = hashes[candidates]
            active = active[candidates]
            is_complete = n[active] == depth
            if is_complete.any():
                width[active[is_complete]] += (self.order - depth + 1) * (
                    splits[is_complete] - 1
                )
                hashes = hashes[~is_complete]
                active = active[~is_complete]
                splits = splits[~is_complete]
            if not len(active):
                break
            hashes = mixed(hashes, words[depth][active])
            first_shard[active] += _scale_hashes(splits, hashes)
        return first_shard, width


def _scale_hashes(limits, hashes):
    """Map 62-bit ``mixed`` hashes to ``[0, limits)``. Multiply-shift is faster than modulo."""
    scaled = hashes >> 31
    scaled *= limits
    scaled >>= 31
    return scaled


def _sample_ngram_hashes(order: int, block: Block) -> pa.Table:
    rng = np.random.default_rng(block.number)
    size = len(block.slots)
    sample = rng.choice(size, min(_SAMPLES_PER_BLOCK, size), replace=False)
    _, *hashes = accumulate(
        (words[sample] for words in block.windows(order)), mixed, initial=0
    )
    return pa.table({"hash": np.concatenate(hashes)})


def _send_training_windows(routes: ShardRouter, block: Block) -> pa.Table:
    is_training = block.rows["is_training"].to_numpy()[block.owner]
    windows = [words[is_training] for words in block.windows(routes.order)]
    return routes.send_windows(pa.table(windows, routes.words))
