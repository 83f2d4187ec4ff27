"""Vectorised helpers for the blocks of text that a task receives as Arrow batches."""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text a task processes at a time. When each block's distinct words are shuffled, larger
# blocks reduce shuffle volume; otherwise small blocks keep worker memory usage low.
BLOCK_BYTES = 8 << 20
SMALL_BLOCK_BYTES = 3 << 20

# Chunk size at which intermediate arrays fit in the CPU cache.
CACHED_ROWS = 1 << 15


class DistinctValues(NamedTuple):
    """The distinct values of an array, identified by zero-based codes."""

    first: np.ndarray
    """Index of the first occurrence of each distinct value."""
    counts: np.ndarray
    """Number of occurrences of each distinct value."""
    numbers: np.ndarray
    """Code of the value at each input position (the inverse index)."""


def blocks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SMALL_BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into blocks of up to roughly ``max_bytes`` of ``text``."""
    for batch in filter(len, batches):
        ends = np.cumsum(pc.binary_length(batch["text"]).to_numpy() + 1, dtype=np.int64)
        boundaries = np.linspace(0, ends[-1], -(-ends[-1] // max_bytes) + 1)
        for start, end in itertools.pairwise(
            np.unique(np.searchsorted(ends, boundaries, "right"))
        ):
            yield batch.slice(start, end - start)
            # Workers are reused and would otherwise retain this memory during later jobs.
            pa.default_memory_pool().release_unused()


def iter_slices(rows: pa.Array | pa.RecordBatch, size: int = 256) -> Iterator:
    """Iterate over consecutive slices, for steps whose intermediates far exceed the input size."""
    return (rows.slice(start, size) for start in range(0, len(rows), size))


def lengths(lists: pa.ListArray) -> np.ndarray:
    """Return the number of elements in each list."""
    return pc.list_value_length(lists).to_numpy().astype(np.int64)


def list_parent_indices(lists: pa.ListArray) -> np.ndarray:
    """Return the parent list index of each element of the flattened lists."""
    return np.repeat(np.arange(len(lists)), lengths(lists))


def to_list_array(values: pa.Array | np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(np.r_[0, np.cumsum(sizes)], pa.int32()), values
    )


def sum_by_group(
    group_ids: np.ndarray, values: np.ndarray | None, n_groups: int
) -> np.ndarray:
    """Return the integer sum of ``values`` per group, or the count if ``values`` is None."""
    return np.bincount(group_ids, values, n_groups).astype(np.int64)


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text on ASCII whitespace, dropping empty tokens."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    non_empty = pc.binary_length(tokens).to_numpy() > 0
    if non_empty.all():
        return token_lists
    return to_list_array(
        tokens.filter(non_empty),
        sum_by_group(list_parent_indices(token_lists)[non_empty], None, len(texts)),
    )


def dictionary_encode_lists(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode the flattened lists and return the dictionary and indices."""
    encoded = lists.flatten().dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy().astype(np.int64)


def stable_sort_positions(group_ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return each element's position after a stable sort; ``sizes[n]`` is the size of group n."""
    positions = np.empty(len(group_ids), np.intp)
    offsets = np.cumsum(sizes) - sizes
    for start in range(0, len(group_ids), CACHED_ROWS):
        chunk = group_ids[start : start + CACHED_ROWS]
        counts = np.bincount(chunk, minlength=len(sizes))
        offsets += counts
        sorted_positions = np.repeat(offsets - np.cumsum(counts), counts) + np.arange(
            len(chunk)
        )
        positions[start:][np.argsort(chunk, kind="stable")] = sorted_positions
    return positions


def distinct(values: np.ndarray) -> DistinctValues:
    """Find the distinct values among non-negative 64-bit integers and assign each a code."""
    position_bits = len(values).bit_length()
    if int(values.max(initial=0)).bit_length() + position_bits < 64:
        # Sorting values with their position in the low bits is several times faster than argsort.
        sorted_values = values << position_bits
        sorted_values |= np.arange(len(values), dtype=np.int32)
        sorted_values.sort()
        order = sorted_values & (1 << position_bits) - 1
        sorted_values >>= position_bits
    else:
        order = np.argsort(values, kind="stable")
        sorted_values = values[order]
    is_first = np.ones(len(values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_first[1:])
    starts = np.flatnonzero(is_first)
    codes = np.empty(len(values), np.int32)
    codes[order] = np.cumsum(is_first, dtype=np.int32) - 1
    return DistinctValues(order[starts], np.diff(starts, append=len(values)), codes)


def distinct_pairs(left: np.ndarray, right: np.ndarray) -> DistinctValues:
    """Apply ``distinct`` to pairs of small non-negative integers."""
    pairs = np.multiply(left, int(right.max(initial=0)) + 1, dtype=np.int64)
    pairs += right
    return distinct(pairs)
