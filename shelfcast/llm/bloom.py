"""Bloom filters built by many tasks at once: hashes seen once, and hashes seen twice."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

MAX_BITS = 1 << 30
BITS_PER_ITEM = 12
PROBES = 3
SLICE = 1 << 16


def filter_bits(items: int) -> int:
    """Bits for so many items: a power of two, never above ``MAX_BITS`` (128 MB).

    A filter that has reached the bound fills up: it lets more hashes through, never fewer.
    """
    return min(max(8 * SLICE, 1 << (items * BITS_PER_ITEM).bit_length()), MAX_BITS)


class BloomBits:
    """A Bloom filter over 64-bit hashes; ``bits`` is a power of two."""

    def __init__(self, bits: int, data: bytes | None = None):
        self.bits = bits
        self.data = np.zeros(bits // 8, np.uint8) if data is None else np.frombuffer(data, np.uint8)

    def _places(self, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        step = (hashes >> np.uint64(32)) | np.uint64(1)
        for probe in range(PROBES):
            place = (hashes + np.uint64(probe) * step) & np.uint64(self.bits - 1)
            yield (place >> np.uint64(3)).astype(np.int64), np.uint8(1) << (place & np.uint64(7)).astype(np.uint8)

    def add(self, hashes: np.ndarray) -> None:
        for byte, bit in self._places(hashes):
            np.bitwise_or.at(self.data, byte, bit)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        found = np.ones(len(hashes), bool)
        for byte, bit in self._places(hashes):
            found &= (self.data[byte] & bit) != 0
        return found


def _merge_slices(rows: pd.DataFrame) -> pd.DataFrame:
    """Join the tasks' filters over one slice: a bit set once in two tasks counts as seen twice."""
    once = np.zeros(SLICE, np.uint8)
    twice = np.zeros(SLICE, np.uint8)
    for own_once, own_twice in zip(rows["once"], rows["twice"]):
        other = np.frombuffer(zlib.decompress(own_once), np.uint8)
        twice |= np.frombuffer(zlib.decompress(own_twice), np.uint8) | (once & other)
        once |= other
    return pd.DataFrame({"slice": rows["slice"].iloc[:1], "once": [once.tobytes()], "twice": [twice.tobytes()]})


def build_filter(rows: DataFrame, hashes: Callable[[pa.RecordBatch], np.ndarray], bits: int,
                 seen: str = "once") -> bytes:
    """The filter of hashes seen at least ``once`` or ``twice`` in ``rows``.

    ``hashes`` gives the hashes of a batch. Only the finished filter reaches the driver, whose
    size ``filter_bits`` bounds.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = BloomBits(bits), BloomBits(bits)
        for batch in batches:
            found, count = np.unique(hashes(batch), return_counts=True)
            twice.add(found[(count > 1) | once.holds(found)])
            once.add(found)
        for start in range(0, bits // 8, SLICE):
            own = once.data[start:start + SLICE]
            if own.any():
                yield pa.RecordBatch.from_pydict({
                    "slice": [start // SLICE], "once": [zlib.compress(own, 1)],
                    "twice": [zlib.compress(twice.data[start:start + SLICE], 1)]})

    merged = (rows.mapInArrow(run, "slice long, once binary, twice binary").groupBy("slice")
              .applyInPandas(_merge_slices, "slice long, once binary, twice binary").select("slice", seen))
    whole = bytearray(bits // 8)
    for number, part in merged.toLocalIterator():
        whole[number * SLICE:(number + 1) * SLICE] = part
    return bytes(whole)
