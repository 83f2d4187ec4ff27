"""Serialize numeric tables as compressed Arrow streams with minimal integer byte widths.

The high bytes of ids and counts are mostly zero, and even zeros take time to compress. Each integer
column is therefore split into byte planes: one uint8 column per byte needed to represent its
values, or none if the column is constant. All other columns are written unchanged.
"""

from __future__ import annotations

import itertools
import json
from collections.abc import Container, Iterable, Iterator

import numpy as np
import pyarrow as pa


def is_numeric_table(table: pa.Table) -> bool:
    """Return whether every column has an integer, floating-point or boolean type."""
    type_checks = pa.types.is_integer, pa.types.is_floating, pa.types.is_boolean
    return all(
        any(check(dtype) for check in type_checks) for dtype in table.schema.types
    )


def write_narrow(
    table: pa.Table, sizes: Iterable[int], delta_columns: Container[str]
) -> Iterator[bytes]:
    """Split ``table`` into streams of ``sizes`` rows, delta-encoding ``delta_columns``."""
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    columns = dict(zip(table.column_names, map(_to_contiguous_array, table.columns)))
    dtypes_json = json.dumps(dict(zip(columns, map(str, table.schema.types))))
    end = 0
    for size in sizes:
        arrays, encodings, end = [], {}, end + size
        for name, column in columns.items():
            values = column[end - size : end]
            if isinstance(values, np.ndarray):
                start, base, planes = _narrow_integers(values, name in delta_columns)
                encodings[name] = start, base, len(planes)
                arrays.extend(planes)
            else:
                arrays.append(values)
        metadata = {
            "kinds": dtypes_json,
            "size": str(size),
            "integers": json.dumps(encodings),
        }
        batch = pa.RecordBatch.from_arrays(
            arrays, [""] * len(arrays), metadata=metadata
        )
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
            writer.write_batch(batch)
        yield sink.getvalue().to_pybytes()


def read_narrow(streams: Iterable[pa.Buffer]) -> Iterator[pa.Table]:
    """Decode ``streams`` in order, combining consecutive same-schema streams into one table."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    opened = []
    for stream in streams:
        reader = pa.ipc.open_stream(stream, options=options)
        metadata = reader.schema.metadata
        encodings = json.loads(metadata[b"integers"])
        opened.append(
            (
                (metadata[b"kinds"], *encodings),
                (reader, int(metadata[b"size"]), encodings),
            )
        )
    for (dtypes_json, *narrowed), group in itertools.groupby(
        opened, lambda pair: pair[0]
    ):
        yield _read_same_schema_streams(
            json.loads(dtypes_json), narrowed, [part for _, part in group]
        )


def _to_contiguous_array(column):
    can_narrow = (
        pa.types.is_integer(column.type) and len(column) and not column.null_count
    )
    return column.to_numpy() if can_narrow else column.combine_chunks()


def _narrow_integers(values, delta_encode):
    """Return the first value (if delta-encoded), the subtracted base and the byte planes.

    Planes are ordered most significant first. Deltas may overflow, but the cumulative sum wraps
    around in the same way when decoding.
    """
    start = None
    low = int(values.min())
    high = int(values.max())
    if delta_encode and low < high:
        start, values = int(values[0]), values - np.concatenate(
            [values[:1], values[:-1]]
        )
        low, high = int(values.min()), int(values.max())
    base = low if low < 0 or low == high else 0
    values = values - base if base else values
    shifts = reversed(range(0, (high - base).bit_length(), 8))
    planes = (
        pa.py_buffer((values >> x if x else values).astype(np.uint8)) for x in shifts
    )
    return (
        start,
        base,
        [pa.Array.from_buffers(pa.uint8(), len(values), [None, x]) for x in planes],
    )


def _read_same_schema_streams(dtypes, narrowed, parts):
    """Decode streams into one table, widening integers in the output arrays to avoid a copy."""
    num_rows = sum(size for _, size, _ in parts)
    end = 0
    columns = {
        name: np.empty(num_rows, dtypes[name]) if name in narrowed else []
        for name in dtypes
    }
    for reader, size, encodings in parts:
        arrays = iter(reader.read_next_batch().columns)
        end = end + size
        for name, column in columns.items():
            if name in narrowed:
                _widen_integers(column[end - size : end], arrays, *encodings[name])
            else:
                column.append(next(arrays))
    chunked = {
        name: pa.chunked_array(x) for name, x in columns.items() if name not in narrowed
    }
    return pa.table(columns | chunked)


def _widen_integers(out, arrays, start, base, width):
    planes = [
        np.frombuffer(next(arrays).buffers()[1], np.uint8, len(out))
        for _ in range(width)
    ]
    out[:] = planes[0] if planes else base
    for plane in planes[1:]:
        out <<= 8
        out |= plane
    if planes and base:
        out += base
    if start is not None:
        out[0] = start
        np.cumsum(out, dtype=out.dtype, out=out)
