"""Remove byte strings that repeat across documents, found in sorted suffixes.

Suffixes are compared to the depth that matters, the length of the shortest string to remove.
They are spread over buckets by a minimiser of their first bytes and sorted there deep-shallow:
multikey quicksort to a shallow depth, then blind tries for the groups that still share a long
prefix. Suffixes that stay together to full depth start the same string.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.arrow_text import buffers, byte_rows, ranges, slices
from shelfcast.llm.repeated_windows import (Pieces, covered, document_order, earlier_windows, mixed,
                                            sliding_minimum, with_ranges)

MIN_BYTES = 50
RESULT_BYTES = 1 << 20
GRAM_BYTES = 9
SEGMENT = 1 << 18
SHALLOW_BYTES = 18


def _eights(data: np.ndarray, order: str) -> np.ndarray:
    """The eight bytes from each position on as one number, without copying."""
    return np.ndarray((max(0, len(data) - 7),), f"{order}u8", buffer=data, strides=(1,))


def _cut_bytes(length: int):
    def cut(texts: pa.Array) -> Pieces:
        data, bounds = buffers(texts)
        data = np.ascontiguousarray(data)
        starts, counts, keys = [], [], []
        for begin in range(0, len(data) - length + 1, SEGMENT):
            part = data[begin:begin + SEGMENT + length - 1]
            eight = _eights(part, "<")
            grams = mixed(eight[:8 - GRAM_BYTES] ^ mixed(eight[GRAM_BYTES - 8:]))
            smallest = sliding_minimum(grams, length - GRAM_BYTES + 1)
            first = np.arange(begin, begin + len(smallest))
            row = np.searchsorted(bounds, first[[0, -1]], side="right") - 1
            cuts = bounds[row[0] + 1:row[1] + 1] - begin  # where another text begins
            new = np.unique(np.concatenate([[0], np.flatnonzero(np.diff(smallest)) + 1, cuts]))
            starts.append(begin + new)
            counts.append(np.diff(np.append(new, len(smallest))))
            keys.append(smallest[new])
        if not starts:
            none = np.zeros(0, np.int64)
            return Pieces(none, none, none, none.astype(np.uint64), pa.array([], pa.large_binary()))
        start, count, key = map(np.concatenate, (starts, counts, keys))
        row = np.searchsorted(bounds, start, side="right") - 1
        count = np.minimum(count, bounds[row + 1] - length + 1 - start)  # windows end with their text
        start, count, key, row = (x[count > 0] for x in (start, count, key, row))
        whole = data.tobytes()
        return Pieces(row, start - bounds[row], count, key, pa.array(
            [whole[a:b] for a, b in zip(start.tolist(), (start + count + length - 1).tolist())], pa.large_binary()))
    return cut


def _split(order: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of sorted suffixes keep those not alone in their group; number the groups from 0 and list their starts."""
    new = np.diff(group, prepend=group[:1] - 1) != 0
    shared = ~(new & np.append(new[1:], True))
    order, new = order[shared], new[shared]
    return order, np.cumsum(new) - 1, np.flatnonzero(new)


def equal_prefix_groups(data: np.ndarray, suffixes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Deep-shallow sort of suffixes; those with an equal among the others by their first ``length`` bytes.

    Returns their numbers in suffix order and the position at which each group of equals begins.
    ``length`` is at least 24. ``data`` reaches ``length`` bytes past every suffix start.
    """
    eight = _eights(data, ">")
    digit = eight[suffixes].astype(np.uint64)
    order = np.argsort(digit)
    digit = digit[order]
    order, group, begins = _split(order, np.cumsum(np.diff(digit, prepend=digit[:1]) != 0))
    depth = 8
    while depth < SHALLOW_BYTES and 0 < len(begins) < 1 << 24:
        # Groups stay in place: their number leads, five further bytes follow.
        digit = (group.astype(np.uint64) << np.uint64(40)) | (eight[suffixes[order] + depth] >> np.uint64(24))
        turn = np.argsort(digit)
        order, digit = order[turn], digit[turn]
        order, group, begins = _split(order, np.cumsum(np.diff(digit, prepend=digit[:1]) != 0))
        depth += 5
    return _blind_tries(eight, suffixes, length, depth, order, group, begins)


def _blind_tries(eight, suffixes, length, depth, order, group, begins) -> tuple[np.ndarray, np.ndarray]:
    """Grow a blind trie for each group, all of them level by level.

    A node only keeps how far its members agree; they branch on the word that follows. A group
    that agrees to full depth is a leaf, however many members it has.
    """
    words = [*range(depth, length - 8, 8), length - 8]
    leaves: list[np.ndarray] = []
    while len(order):
        at = suffixes[order]
        head = at[begins][group]
        skip = np.full(len(order), len(words))
        for level in reversed(range(len(words))):
            skip[eight[at + words[level]] != eight[head + words[level]]] = level
        agreed = np.minimum.reduceat(skip, begins)
        leaf = agreed[group] == len(words)
        if leaf.any():
            leaves.append(np.stack([order[leaf], begins[group[leaf]]]))
        order, group, agreed = order[~leaf], group[~leaf], agreed[group[~leaf]]
        if len(order):
            digit = eight[suffixes[order] + np.array(words)[agreed]].astype(np.uint64)
            turn = np.lexsort((digit, group))
            order, group, digit = order[turn], group[turn], digit[turn]
            order, group, begins = _split(order, np.cumsum(
                (np.diff(group, prepend=group[:1]) != 0) | (np.diff(digit, prepend=digit[:1]) != 0)))
    if not leaves:
        return order, begins[:0]
    return np.concatenate([x[0] for x in leaves]), np.cumsum([0, *(
        n for x in leaves for n in np.diff(np.flatnonzero(np.diff(x[1], prepend=-1, append=-1))))])[:-1]


def _judge_bytes(length: int):
    def judge(strings: pa.Array, count: np.ndarray, doc: np.ndarray) -> np.ndarray:
        data, bounds = buffers(strings)
        suffixes, doc = ranges(bounds[:-1], count), np.repeat(doc, count)
        hit = np.zeros(len(doc), bool)
        order, begins = equal_prefix_groups(np.append(data, np.zeros(8, np.uint8)), suffixes, length)
        if len(order):
            lowest = np.minimum.reduceat(doc[order], begins)
            hit[order] = doc[order] > np.repeat(lowest, np.diff(np.append(begins, len(order))))
        return hit
    return judge


def drop_repeated_strings(docs: DataFrame, length: int = MIN_BYTES, doc_id: str = "doc_id",
                          text: str = "text") -> DataFrame:
    """(doc_id, kept, n_bytes, n_removed, n_spans) for every row of ``docs``.

    A byte of the UTF-8 text goes if a string of ``length`` bytes around it also starts in a
    document with a smaller id. ``kept`` is binary, as a cut may fall inside a character;
    ``n_spans`` counts the separate runs removed. A null text is empty, and texts shorter than
    ``length`` stay whole. Rows without an id come after all others, each text as a document of
    its own; rows that share an id are taken to be copies of one document. Further columns are
    ignored. ``length`` is at least 24.
    """
    if length < 24:
        raise ValueError("length must be at least 24 bytes")
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"),
                       document_order(doc_id, text).alias("doc"))
    found = earlier_windows(rows.select("doc", "text"), _cut_bytes(length), _judge_bytes(length))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", RESULT_BYTES):
                made = []
                for content, parts in zip(byte_rows(part.column("text")), part.column("ranges").to_pylist()):
                    gone = covered(parts, length, len(content)) if parts else np.zeros(0, bool)
                    kept = np.frombuffer(content, np.uint8)[~gone].tobytes() if parts else content
                    spans = np.count_nonzero(np.diff(gone, prepend=False) & gone)
                    made.append((kept, len(content), len(content) - len(kept), spans))
                kept, *numbers = zip(*made)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(kept, pa.binary()), *(pa.array(n, pa.int64()) for n in numbers)],
                    ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    return with_ranges(rows, found).select("doc_id", "text", "ranges").mapInArrow(
        run, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")


def string_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte counts, removed runs and a digest of what is left for every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return drop_repeated_strings(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
