"""Shuffle billions of small rows by batching them into compressed packets.

A word or n-gram takes a few bytes, less than the per-row shuffle overhead. Each task therefore
groups its rows by target shard and emits one Spark row per shard. The ``packet`` column holds the
serialized rows: a ``narrow`` Arrow stream if all columns are numeric, and Parquet otherwise. The
reduce side is a regular ``groupBy`` on ``shard``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from closequarters.llm.arrays import BLOCK_BYTES, stable_sort_positions
from closequarters.llm.narrow import is_numeric_table, read_narrow, write_narrow

PACKET_SCHEMA = "shard long, packet binary"

# Write options for packet tables, whose values are already compressed and never repeat.
UNCOMPRESSED_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
}

# These columns change little between consecutive rows, so they are delta-encoded.
_DELTA_ENCODED_COLUMNS = ("block", "slot", "row", "n")
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def pack(rows: pa.Table) -> bytes:
    """Serialize a table to a compressed packet."""
    if is_numeric_table(rows):
        return next(write_narrow(rows, [len(rows)], _DELTA_ENCODED_COLUMNS))
    encodings = {}
    for field in rows.schema:
        if pa.types.is_string(field.type):
            encodings[field.name] = "DELTA_LENGTH_BYTE_ARRAY"
        elif pa.types.is_list(field.type):
            encodings[f"{field.name}.list.element"] = "BYTE_STREAM_SPLIT"
        elif field.name in _DELTA_ENCODED_COLUMNS:
            encodings[field.name] = "DELTA_BINARY_PACKED"
        elif pa.types.is_integer(field.type):
            encodings[field.name] = "BYTE_STREAM_SPLIT"
    sink = pa.BufferOutputStream()
    options = {
        "use_dictionary": False,
        "write_statistics": False,
        "store_schema": False,
    }
    pq.write_table(rows, sink, compression="zstd", column_encoding=encodings, **options)
    return sink.getvalue().to_pybytes()


def unpack(packets: pa.Table | pa.RecordBatch) -> pa.Table | None:
    """Deserialize all non-null packets into one table, or return None if there are none."""
    tables = list(iter_unpacked_tables(packets))
    if not tables:
        return None
    return pa.concat_tables(tables, promote_options="permissive").combine_chunks()


def iter_unpacked_tables(packets: pa.Table | pa.RecordBatch) -> Iterator[pa.Table]:
    """Deserialize non-null packets in order, yielding tables whose schemas may differ."""
    buffers = [packet.as_buffer() for packet in packets["packet"] if packet.is_valid]
    for is_parquet, group in groupby(
        buffers, lambda buffer: buffer[:4].to_pybytes() == b"PAR1"
    ):
        if is_parquet:
            # Arrow would otherwise retain the previous shard's memory while NumPy allocates more.
            pa.default_memory_pool().release_unused()
            yield from (
                pq.ParquetFile(buffer).read(use_threads=False) for buffer in group
            )
        else:
            yield from read_narrow(group)


def build_packet_table(
    shards: list[int] | np.ndarray, packets: list[bytes]
) -> pa.Table:
    """Build a ``PACKET_SCHEMA`` table from shard ids and their packets."""
    columns = {
        "shard": pa.array(shards, pa.int64()),
        "packet": pa.array(packets, pa.binary()),
    }
    return pa.table(columns)


def sum_by_keys(rows: pa.Table, keys: list[str]) -> pa.Table:
    """Group by ``keys`` and sum each remaining column."""
    sum_cols = rows.drop_columns(keys).column_names
    totals = rows.group_by(keys, use_threads=False).aggregate(
        [(name, "sum") for name in sum_cols]
    )
    return totals.rename_columns(
        {f"{name}_sum": name for name in sum_cols}
    ).combine_chunks()


def mixed(hashes: np.ndarray | int, values: np.ndarray) -> np.ndarray:
    """Mix string or integer ``values`` into ``hashes``.

    The result is non-negative and deterministic across processes.
    """
    if values.dtype == object:
        values = pd.util.hash_array(values, categorize=False)
    result = np.add(values, hashes, dtype=np.uint64, casting="unsafe")
    result *= _HASH_MULTIPLIER
    result ^= result >> np.uint64(31)
    result >>= np.uint64(2)
    return result.view(np.int64)


@dataclass(frozen=True)
class Exchange:
    """Shuffles rows to roughly ``shards`` receivers, in blocks of ``block_bytes`` of text.

    With more than ``fan_out`` shards, packets would shrink towards a single row each. The shuffle
    then uses multiple hops, each of which splits a packet's rows ``fan_out`` ways.
    """

    shards: int
    block_bytes: int = BLOCK_BYTES
    fan_out: int = 512

    @classmethod
    def sized_for(cls, texts: DataFrame, block_bytes: int = BLOCK_BYTES) -> Exchange:
        """Allocate one shard per block of ``text``, so shard size is independent of corpus size."""
        total_bytes = texts.agg(F.sum(octet_length("text") + 1)).first()[0] or 0
        return cls(total_bytes // block_bytes + 1, block_bytes)

    def send_by(self, rows: pa.Table, keys: list[str]) -> pa.Table:
        """Hash-partition ``rows`` into packets by ``keys``. Runs in a task."""
        hashes = reduce(mixed, (rows[name].to_numpy() for name in keys), 0)
        return self.send(rows, hashes % self.shards)

    def send(self, rows: pa.Table, targets: np.ndarray, hop: int = 1) -> pa.Table:
        """Build packets that route each row to its target. Runs in a task.

        ``targets`` may be any evenly distributed integers.
        """
        num_buckets = self.fan_out**hop
        if num_buckets < self.shards:
            rows = rows.append_column("target", pa.array(targets))
            # The sum is independent of row order, so a retried task picks the same relay.
            relay = mixed(1, targets).sum() % -(-self.shards // num_buckets)
            targets = targets % num_buckets + num_buckets * relay
        codes, shards = pd.factorize(targets)
        sizes = np.bincount(codes)
        codes = codes.astype(np.min_scalar_type(len(shards)))
        if is_numeric_table(rows):
            positions = stable_sort_positions(codes, sizes)
            ordered = pa.table(
                [_scatter_column(x, positions) for x in rows.columns], rows.column_names
            )
            return build_packet_table(
                shards,
                list(write_narrow(ordered, sizes.tolist(), _DELTA_ENCODED_COLUMNS)),
            )
        ordered = rows.take(np.argsort(codes, kind="stable"))
        partitions = map(ordered.slice, np.cumsum(sizes) - sizes, sizes)
        return build_packet_table(shards, [pack(partition) for partition in partitions])

    def spread(self, df: DataFrame, keys: list[str]) -> GroupedData:
        """Convert ``df`` to packets grouped by shard, co-partitioned with ``send_by`` output."""
        return self.receive(
            df.mapInArrow(partial(_partition_batches, self, keys), PACKET_SCHEMA)
        )

    def receive(self, packets: DataFrame) -> GroupedData:
        """Relay packets as needed and group them by their final target shard."""
        return self.relayed(packets).groupBy("shard")

    def relayed(self, packets: DataFrame) -> DataFrame:
        """Relay packets through all but the last hop, so that ``shard`` is their final target."""
        hop = 1
        while self.fan_out**hop < self.shards:
            hop += 1
            packets = map_shards(
                packets.groupBy("shard"), partial(_forward_packets, self, hop)
            )
        return packets


def map_shards(
    shards: GroupedData,
    func: Callable[[pa.Table], pa.Table],
    schema: str = PACKET_SCHEMA,
) -> DataFrame:
    """Apply ``func``, which may be any callable, to the packets of each shard."""

    def apply_to_shard(packets: pa.Table) -> pa.Table:
        return func(packets)

    return shards.applyInArrow(apply_to_shard, schema)


def map_packets(
    packets: DataFrame,
    func: Callable[[pa.RecordBatch], pa.Table],
    schema: str = PACKET_SCHEMA,
) -> DataFrame:
    """Apply ``func`` to each row of ``packets`` without a shuffle."""

    def apply_to_rows(batches):
        for batch in batches:
            for row_index in range(len(batch)):
                yield from func(batch.slice(row_index, 1)).to_batches()

    return packets.mapInArrow(apply_to_rows, schema)


def _scatter_column(column, positions):
    """Scatter values to ``positions``, which is more cache-friendly than a gather."""
    if column.null_count:
        return column.take(np.argsort(positions))
    values = column.to_numpy()
    if (values[:1] == values[-1:]).all() and (values == values[:1]).all():
        return column
    reordered = np.empty_like(values)
    reordered[positions] = values
    return reordered


def _partition_batches(exchange, keys, batches):
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= 4 * exchange.block_bytes:
            yield from exchange.send_by(
                pa.table(pa.concat_batches(buffer)), keys
            ).to_batches()
            buffer, buffered_bytes = [], 0
    if buffer:
        yield from exchange.send_by(
            pa.table(pa.concat_batches(buffer)), keys
        ).to_batches()


def _forward_packets(exchange, hop, packets):
    rows = unpack(packets)
    if rows is None:
        return build_packet_table([], [])
    return exchange.send(rows.drop_columns("target"), rows["target"].to_numpy(), hop)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within this context, let Spark delete each write's shuffle files as soon as it finishes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
