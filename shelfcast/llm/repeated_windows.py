"""Find the windows of a fixed length that also start in an earlier document.

Consecutive windows that share a minimiser (the smallest hash of the short grams inside them)
travel as one string to the bucket of that minimiser. A task packs the strings of a slice of text
for each bucket, as packed ones take far less room in the shuffle; each shuffle partition is one bucket,
so that packs are large and compress well. Past the shuffle the strings are plain rows again, sorted by
minimiser within their partition. Equal windows have equal minimisers, so runs of whole
minimisers are judged one after the other, and most end at once: only one document holds them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrow_text import buffers, byte_lengths, release_memory, slices
from shelfcast.llm.bloom import BloomBits, build_filter, filter_bits
from shelfcast.llm.components import saved

PACK_BYTES = 4 << 20
JUDGED_BYTES = 2 << 20
NULL_IDS = 1 << 40
LAST_ID = (1 << 63) - 1
RANGES = "array<struct<start:int,count:int>>"
MIX = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Pieces:
    """Packed strings of some texts, each with the windows that share one minimiser."""
    row: np.ndarray  # number of the text
    start: np.ndarray  # unit of the text at which the first window starts
    count: np.ndarray  # windows, each starting one unit after the one before
    key: np.ndarray  # the minimiser
    data: pa.Array


Cut = Callable[[pa.Array], Pieces]
Judge = Callable[[pa.Array, np.ndarray, np.ndarray], np.ndarray]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that their order is random."""
    values = values * MIX
    values ^= values >> np.uint64(29)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` values in a row."""
    if len(values) < width:
        return values[:0]
    done = 1
    while 2 * done <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    rest = width - done
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def document_order(doc_id: str, text: str) -> F.Column:
    """The id that decides which document comes first; rows without an id follow all others."""
    late = F.lit(LAST_ID) - F.pmod(F.xxhash64(text), F.lit(NULL_IDS))
    return F.coalesce(F.col(doc_id).cast("long"), late)


PIECES = "key long, doc long, start int, count int, data binary"  # no data: known to repeat
# The columns of packed strings; ``more`` is what a string has over its count in bytes, often always the same.
LAYOUT = {"key": np.uint32, "doc": np.int64, "start": np.int32, "count": np.int32, "more": np.int32}
KEY_SHIFT = np.uint64(40)
PACK_LEVEL = 9


def _planes(column: np.ndarray) -> bytes:
    """All first bytes, all second bytes and so on, which compress better than whole numbers."""
    return column.view(np.uint8).reshape(len(column), -1).T.tobytes()


def _packer(cut: Cut, buckets: int):
    """One row for each slice of text and bucket, with all strings that go there.

    Of equal strings in a slice only the first document's is sent. The others are known to repeat
    an earlier one, so their place travels without the string.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", PACK_BYTES):
                pieces = cut(part.column("text"))
                if not len(pieces.row):
                    continue
                doc = part.column("doc").to_numpy()[pieces.row]
                coded = pieces.data.dictionary_encode().indices.to_numpy()
                first = np.full(coded.max() + 1, LAST_ID)
                np.minimum.at(first, coded, doc)
                later = doc > first[coded]
                known = _runs(doc[later], pieces.start[later], pieces.count[later])
                key = np.concatenate([mixed(pieces.key[~later]), mixed(known["doc"].to_numpy().view(np.uint64))])
                bucket = (key % np.uint64(buckets)).astype(np.int64)
                doc, start, count = (np.concatenate([sent[~later], known[name]]) for name, sent in (
                    ("doc", doc), ("start", pieces.start), ("count", pieces.count)))
                size = np.zeros(len(doc), np.int64)
                size[:-len(known) or None] = byte_lengths(pieces.data)[~later]
                order = np.lexsort((start, doc, bucket))
                strings = pieces.data.filter(pa.array(~later)).take(pa.array(order[size[order] > 0]))
                columns = {"key": key >> KEY_SHIFT, "doc": doc, "start": start, "count": count, "more": size - count}
                columns = {name: columns[name][order].astype(kind) for name, kind in LAYOUT.items()}
                data, ends = buffers(strings)[0].tobytes(), np.append(0, np.cumsum(size[order]))
                cuts = np.flatnonzero(np.diff(bucket[order], prepend=-1, append=-1))
                packer = zstandard.ZstdCompressor(level=PACK_LEVEL)
                packed = [packer.compress(b"".join([*(_planes(column[a:b]) for column in columns.values()), data[ends[a]:ends[b]]]))
                          for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(bucket[order][cuts[:-1]].astype(np.int32)), pa.array(np.diff(cuts).astype(np.int32)),
                     pa.array(packed, pa.binary())], ["bucket", "rows", "packed"])
        release_memory()
    return run


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The strings as plain rows."""
    for batch in batches:
        for rows, packed in zip(batch.column("rows").to_pylist(), batch.column("packed")):
            whole, at, columns = zstandard.decompress(packed.as_py()), 0, {}
            for name, kind in LAYOUT.items():
                size = np.dtype(kind).itemsize
                planes = np.frombuffer(whole, np.uint8, rows * size, at).reshape(size, rows)
                columns[name] = np.ascontiguousarray(planes.T).view(kind).ravel()
                at += planes.nbytes
            ends = np.append(0, np.cumsum(columns["count"] + columns.pop("more"))).astype(np.int32)
            data = pa.Array.from_buffers(pa.binary(), rows, [None, pa.py_buffer(ends), pa.py_buffer(whole[at:])])
            columns["key"] = columns["key"].astype(np.int64)
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns.values()), data], [*columns, "data"])


def _runs(doc: np.ndarray, start: np.ndarray, count: np.ndarray) -> pd.DataFrame:
    """Sorted ranges with those that touch or overlap in one document joined."""
    order = np.lexsort((start, doc))
    doc, start, end = doc[order], start[order].astype(np.int64), (start + count)[order].astype(np.int64)
    if not len(doc):
        return pd.DataFrame({"doc": doc, "start": start, "count": end})
    apart = np.flatnonzero((np.diff(doc, prepend=-1) != 0) | (start > np.concatenate([[-1], end[:-1]])))
    last = np.maximum.reduceat(end, apart)
    return pd.DataFrame({"doc": doc[apart], "start": start[apart], "count": last - start[apart]})


def _repeats(rows: pa.Table, judge: Judge) -> pd.DataFrame:
    """The ranges that repeat among strings sorted by minimiser and document."""
    key, doc, start, count = (rows[name].to_numpy().astype(np.int64) for name in ("key", "doc", "start", "count"))
    data = rows["data"].combine_chunks()
    known = byte_lengths(data) == 0
    own = np.flatnonzero(~known)
    begins = np.flatnonzero(np.diff(key[own], prepend=-1))
    if len(own):
        several = np.minimum.reduceat(doc[own], begins) < np.maximum.reduceat(doc[own], begins)
        own = own[np.repeat(several, np.diff(np.append(begins, len(own))))]
    found = [(doc[known], start[known], count[known])]
    # Of equal strings the first document's is judged; all windows of the others repeat it.
    coded = data.take(pa.array(own)).dictionary_encode().indices.to_numpy()
    first = np.full(coded.max(initial=-1) + 1, LAST_ID)
    np.minimum.at(first, coded, doc[own])
    later = doc[own] > first[coded]
    found.append((doc[own[later]], start[own[later]], count[own[later]]))
    own = own[~later]
    size = count[own]
    hit = judge(data.take(pa.array(own)), size, doc[own])
    entry = np.repeat(own, size)[hit]
    place = (np.arange(len(hit)) - np.repeat(np.cumsum(size) - size, size))[hit] + start[entry]
    found.append((doc[entry], place, np.ones(len(entry), np.int64)))
    return _runs(*map(np.concatenate, zip(*found)))


def _finder(judge: Judge):
    """Judge runs of whole minimisers in a partition that is sorted by them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, last = [], None

        def judged() -> pa.RecordBatch:
            found = _repeats(pa.Table.from_batches(held).combine_chunks(), judge)
            return pa.RecordBatch.from_pandas(found.astype({"start": np.int32, "count": np.int32}), preserve_index=False)

        for batch in batches:
            if not batch.num_rows:
                continue
            key = batch.column("key").to_numpy()
            cut = int(np.searchsorted(key, key[-1]))  # the last minimiser may go on in the next batch
            complete = cut > 0 or key[0] != last
            if cut:
                held.append(batch.slice(0, cut))
            if held and complete and sum(part.nbytes for part in held) > JUDGED_BYTES:
                yield judged()
                held = []
            held.append(batch.slice(cut))
            last = key[-1]
        if held:
            yield judged()
        held.clear()
        release_memory()
    return run


def earlier_windows(docs: DataFrame, cut: Cut, judge: Judge) -> DataFrame:
    """(doc, ranges): for each document that has any, its windows that also start in an earlier one.

    ``docs`` holds doc, an id in document order, and text. ``cut`` packs texts; ``judge`` tells,
    for strings with their window counts and documents, which windows have an equal in an earlier
    document.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    packed = docs.mapInArrow(_packer(cut, partitions), "bucket int, rows int, packed binary")
    return (packed.repartitionById(partitions, "bucket")
            .select("rows", "packed").mapInArrow(_unpack, PIECES).sortWithinPartitions("key", "doc")
            .mapInArrow(_finder(judge), "doc long, start int, count int").groupBy("doc")
            .agg(F.collect_list(F.struct("start", "count")).alias("ranges")))


def with_ranges(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` with the ranges of each document, null for those without any.

    Only documents that a Bloom filter of the found ones lets through are shuffled.
    """
    found = saved(found)
    bits = filter_bits(found.count())
    hashes = lambda batch: mixed(batch.column("doc").to_numpy().view(np.uint64))
    known = docs.sparkSession.sparkContext.broadcast(build_filter(found.select("doc"), hashes, bits))

    def only(held: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            seen = BloomBits(bits, known.value)
            for batch in batches:
                yield batch.filter(pa.array(seen.holds(hashes(batch)) == held))
            release_memory()
        return run

    return (docs.mapInArrow(only(True), docs.schema).join(found, "doc", "left")
            .unionByName(docs.mapInArrow(only(False), docs.schema).withColumn("ranges", F.lit(None).cast(RANGES))))


def covered(ranges: list[dict] | None, width: int, units: int) -> np.ndarray:
    """Which of a text's units lie in a window of ``width`` units that starts in one of the ranges."""
    change = np.zeros(units + 1, np.int64)
    for part in ranges or ():
        change[min(part["start"], units)] += 1
        change[min(part["start"] + part["count"] - 1 + width, units)] -= 1
    return np.cumsum(change[:-1]) > 0
