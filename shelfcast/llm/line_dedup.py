"""Remove lines that repeat across documents, keeping each in the first document that holds it.

Two Bloom filters record which line hashes have been seen once and which twice. Most lines of a
corpus are unique and stop at the second filter; only suspected repeats are shuffled, where
digests confirm them exactly and pick the first document.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from shelfcast.llm.arrow_text import byte_rows, slices
from shelfcast.llm.bloom import BloomBits, build_filter, filter_bits
from shelfcast.llm.components import saved

MIN_CHARS = 10
NO_ID = (1 << 63) - 1
NEW_COLUMNS = ["kept_text", "n_lines", "n_dropped"]


def line_key(line: bytes) -> bytes:
    """What two lines must share to be the same: no outer white space, ASCII letters in lower case."""
    return line.strip().lower()


def _long_keys(text: bytes, min_chars: int) -> set[bytes]:
    """Distinct keys of a text that are long enough to be compared."""
    keys = set(map(line_key, text.split(b"\n")))
    return {key for key in keys if len(key) >= min_chars and len(key.decode()) >= min_chars}


def _key_hashes(batch: pa.RecordBatch, min_chars: int) -> np.ndarray:
    return np.fromiter((xxh64_intdigest(key) for part in slices(batch, "text")
                        for text in byte_rows(part.column("text"))
                        for key in _long_keys(text, min_chars)), np.uint64)


def _digest(key: bytes) -> bytes:
    return blake2b(key, digest_size=16).digest()


def _suspects(docs: DataFrame, min_chars: int, bits: int, twice: bytes) -> DataFrame:
    """(doc, digest) of each line that may also be in another document."""
    filter_ = docs.sparkSession.sparkContext.broadcast(twice)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = BloomBits(bits, filter_.value)
        for batch in batches:
            for part in slices(batch, "text"):
                keys = [(doc, key) for doc, text in zip(part.column("doc").to_pylist(),
                                                        byte_rows(part.column("text")))
                        for key in _long_keys(text, min_chars)]
                found = seen.holds(np.fromiter((xxh64_intdigest(key) for _, key in keys), np.uint64))
                keys = [keys[i] for i in np.flatnonzero(found)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([doc for doc, _ in keys], pa.int64()),
                     pa.array([_digest(key) for _, key in keys], pa.binary())], ["doc", "digest"])

    return docs.mapInArrow(run, "doc long, digest binary")


def _drop_lines(text: bytes, repeated: set[bytes], min_chars: int) -> tuple[bytes, int, int]:
    lines = text.split(b"\n")
    if not repeated:
        return text, len(lines), 0
    kept = [line for line in lines
            if len(line) < min_chars or _digest(line_key(line)) not in repeated]
    return b"\n".join(kept), len(lines), len(lines) - len(kept)


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, doc_id: str = "doc_id",
                        text: str = "text") -> DataFrame:
    """``docs`` with kept_text, n_lines and n_dropped appended to every row.

    A line whose key has ``min_chars`` characters or more and occurs in several documents stays
    only in the one with the smallest id, there at every place. A null or empty text is one
    empty line. Rows that share an id count as one document; rows without an id count as one
    document after all others. Columns already named like the new ones are replaced, all others
    travel along.

    The filters grow with the number of lines up to 128 MB, the most that is ever broadcast. A
    corpus beyond that fills them more densely: more unique lines are then checked by digest,
    and the result is the same.
    """
    others = [F.col(f"`{name}`") for name in docs.columns if name not in {text, *NEW_COLUMNS}]
    rows = docs.select(F.struct(*others).alias("others"), F.col(text).alias("text"),
                       F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID)).alias("doc"))
    breaks = F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit("")))
    lines = rows.agg(F.sum(breaks + 1)).first()[0] or 1
    bits = filter_bits(lines)
    twice = build_filter(rows.select("text"), lambda batch: _key_hashes(batch, min_chars), bits, "twice")
    found = saved(_suspects(rows.select("doc", "text"), min_chars, bits, twice))
    first = (found.groupBy("digest").agg(F.min("doc").alias("first"), F.max("doc").alias("last"))
             .where("first < last").select("digest", "first"))
    later = (found.join(first, "digest").where("doc > first")
             .groupBy("doc").agg(F.collect_set("digest").alias("repeated")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                done = [_drop_lines(text, set(repeated or ()), min_chars) for text, repeated in
                        zip(byte_rows(part.column("text")), part.column("repeated").to_pylist())]
                kept, n_lines, n_dropped = zip(*done)
                yield pa.RecordBatch.from_arrays(
                    [part.column("others"), part.column("text"),
                     pa.array(kept, pa.binary()).cast(pa.string()),
                     pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())],
                    ["others", "text", *NEW_COLUMNS])

    joined = rows.join(later, "doc", "left").select("others", "text", "repeated")
    added = T.StructType.fromDDL("kept_text string, n_lines long, n_dropped long")
    done = joined.mapInArrow(run, T.StructType([*joined.schema.fields[:2], *added.fields]))
    return done.select("others.*", F.col("text").alias(text), *NEW_COLUMNS)


def line_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts and a digest of what is left for every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
