"""Helpers for Arrow batches of text inside Spark tasks: bounded slices, byte buffers, runs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose ``column`` holds about ``limit`` bytes; no row is split."""
    if not batch.num_rows:
        return
    lengths = byte_lengths(batch.column(column))
    part = np.cumsum(lengths) // limit
    starts = np.flatnonzero(np.diff(part, prepend=part[0] - 1))
    for start, end in zip(starts, [*starts[1:], batch.num_rows]):
        yield batch.slice(int(start), int(end - start))


def byte_lengths(column: pa.Array) -> np.ndarray:
    """Bytes of each string or binary value; nulls count zero."""
    return np.diff(buffers(column)[1])


def buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string or binary column back to back, and the row boundaries in them."""
    column = column.fill_null(b"" if pa.types.is_binary(column.type) or
                              pa.types.is_large_binary(column.type) else "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)
    bounds = bounds[column.offset:column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[bounds[0]:bounds[-1]], bounds - bounds[0]


def byte_rows(column: pa.Array) -> list[bytes]:
    """Each value as bytes; null counts as empty."""
    data, bounds = buffers(column)
    whole = data.tobytes()
    return [whole[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers start .. start + length - 1 of every run, one run after the other."""
    total = int(lengths.sum())
    shift = starts - (np.cumsum(lengths) - lengths)
    return np.arange(total, dtype=np.int64) + np.repeat(shift, lengths)


def list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """An Arrow list column from flat values and the number of values in each row."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def with_column(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    """The batch with ``name`` appended, or replaced where it exists."""
    names = [n for n in batch.schema.names if n != name]
    return pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), values], [*names, name])


def release_memory() -> None:
    """Return what a task no longer needs: its Python worker lives on beside those of the next stage."""
    pa.default_memory_pool().release_unused()
