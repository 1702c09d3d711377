"""Remove word passages that repeat across documents.

Every window of consecutive words is compared exactly: windows that share a minimiser travel
to its bucket as one packed string, and sorting there brings equal windows together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.arrow_text import buffers, byte_rows, ranges, slices
from shelfcast.llm.repeated_windows import (Pieces, covered, document_order, earlier_windows, mixed,
                                            sliding_minimum, with_ranges)

WINDOW_WORDS = 13
RESULT_BYTES = 1 << 20
GRAM_WORDS = 4
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True


def _word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each word from its length, first eight and last eight bytes; equal words agree."""
    padded = np.concatenate([np.zeros(8, np.uint8), data, np.zeros(8, np.uint8)])
    eight = np.ndarray((len(padded) - 7,), "<u8", buffer=padded, strides=(1,))
    size = ends - starts
    cut = (8 * np.maximum(8 - size, 0)).astype(np.uint64)
    head = eight[starts + 8] << cut
    tail = np.where(size > 8, eight[ends], np.uint64(0))
    return mixed(head + size.astype(np.uint64)) ^ mixed(tail)


def _cut_words(window: int):
    def cut(texts: pa.Array) -> Pieces:
        data, bounds = buffers(pc.binary_join_element_wise(texts.fill_null(""), "", " ").cast(pa.large_string()))
        inside = ~SPACE[data]
        edge = np.flatnonzero(np.diff(inside, prepend=False))
        starts, ends = edge[::2], edge[1::2]
        row = np.searchsorted(bounds, starts, side="right") - 1
        if len(starts) < window:
            return Pieces(row[:0], row[:0], row[:0], row[:0].astype(np.uint64), pa.array([], pa.large_binary()))
        hashes = _word_hashes(data, starts, ends)
        grams = hashes
        for width in (1, 2):  # runs of two, then of four words
            grams = mixed(grams[:-width] * np.uint64(3) + grams[width:])
        smallest = sliding_minimum(grams, window - GRAM_WORDS + 1)
        first = np.flatnonzero(row[:len(smallest)] == row[window - 1:])
        new = np.flatnonzero((np.diff(first, prepend=-2) != 1) | (np.diff(smallest[first], prepend=0) != 0))
        count = np.diff(np.append(new, len(first)))
        first = first[new]
        # One space after each word, whatever stood there.
        spaced = np.where(inside, data, np.uint8(32))[inside | np.concatenate([[False], inside[:-1]])].tobytes()
        after = np.cumsum(ends - starts + 1)
        begin = (after - (ends - starts + 1))[first]
        end = after[first + count + window - 2] - 1
        words_before = np.searchsorted(starts, bounds[:-1])
        return Pieces(row[first], first - words_before[row[first]], count, smallest[first],
                      pa.array([spaced[a:b] for a, b in zip(begin.tolist(), end.tolist())], pa.large_binary()))
    return cut


def _judge_words(window: int):
    def judge(strings: pa.Array, count: np.ndarray, doc: np.ndarray) -> np.ndarray:
        whole = b" ".join([*strings.to_pylist(), b""])
        ends = np.flatnonzero(np.frombuffer(whole, np.uint8) == 32)
        starts = np.concatenate([[0], ends[:-1] + 1]) if len(ends) else ends
        words = count + window - 1
        first = ranges(np.cumsum(words) - words, count)
        windows = pa.array([whole[a:b] for a, b in zip(starts[first].tolist(), ends[first + window - 1].tolist())],
                           pa.large_binary())
        same = windows.dictionary_encode().indices.to_numpy()
        doc = np.repeat(doc, count)
        order = np.argsort(same, kind="stable")
        lowest = np.minimum.reduceat(doc[order], np.flatnonzero(np.diff(same[order], prepend=-1))) if len(doc) else doc
        return doc > lowest[same]
    return judge


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS, doc_id: str = "doc_id",
                           text: str = "text") -> DataFrame:
    """(doc_id, kept_text, n_words, n_removed) for every row of ``docs``.

    Words are runs without ASCII white space, compared unchanged. A word goes if a window of
    ``window`` words around it also starts in a document with a smaller id; what stays is joined
    by single spaces. A null or empty text has no words, and texts shorter than a window stay
    whole. Rows without an id come after all others, each text as a document of its own; rows
    that share an id are taken to be copies of one document. Further columns are ignored.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"),
                       document_order(doc_id, text).alias("doc"))
    found = earlier_windows(rows.select("doc", "text"), _cut_words(window), _judge_words(window))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", RESULT_BYTES):
                kept, total, removed = [], [], []
                for content, parts in zip(byte_rows(part.column("text")), part.column("ranges").to_pylist()):
                    words = content.split()
                    total.append(len(words))
                    if parts:
                        gone = covered(parts, window, len(words))
                        words = [words[i] for i in np.flatnonzero(~gone)]
                    kept.append(b" ".join(words))
                    removed.append(total[-1] - len(words))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(kept, pa.binary()).cast(pa.string()),
                     pa.array(total, pa.int64()), pa.array(removed, pa.int64())],
                    ["doc_id", "kept_text", "n_words", "n_removed"])

    return with_ranges(rows, found).select("doc_id", "text", "ranges").mapInArrow(
        run, "doc_id long, kept_text string, n_words long, n_removed long")


def passage_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts and a digest of what is left for every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return drop_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
