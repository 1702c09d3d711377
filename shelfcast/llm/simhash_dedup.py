"""Near-duplicate groups of documents by 64-bit SimHash fingerprints.

Fingerprints within ``RADIUS`` bits of each other differ in at most as many of their eight
bytes, so they share five bytes or more in place. An inverted index over byte positions lists
fingerprints under three bytes each, in eight ways that no such pair can miss. Within a list
the shared positional bytes of each pair are tallied; pairs that reach the guaranteed minimum
are verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shelfcast.llm.arrow_text import byte_rows, slices
from shelfcast.llm.components import connected_components, forest, saved

SHINGLE_WORDS = 3
RADIUS = 3
SEED = 42
BLOCK = 1 << 17
ROWS_PER_GROUP = 100_000
LIST_ROWS = 10_000
PAIRS_HELD = 1 << 20


def _shingle_hashes(text: bytes, width: int) -> np.ndarray:
    words = text.lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    shingles = zip(*(words[i:] for i in range(width))) if len(words) > width else [words]
    return np.fromiter(map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), np.uint64)


def fingerprints(texts: list[bytes], width: int = SHINGLE_WORDS) -> np.ndarray:
    """One unsigned 64-bit fingerprint per text: a bit is set if most shingle hashes set it.

    Words are runs of non-space bytes with ASCII letters lower-cased. Repeated shingles count
    each time; a text with fewer words than ``width`` is one shingle, one without words is 0.
    """
    ones = np.zeros((len(texts), 64), np.int64)
    total = np.zeros((len(texts), 1), np.int64)
    for row, text in enumerate(texts):
        hashes = _shingle_hashes(text, width)
        total[row] = len(hashes)
        for start in range(0, len(hashes), BLOCK):
            block = hashes[start:start + BLOCK].astype("<u8").view(np.uint8).reshape(-1, 8)
            ones[row] += np.unpackbits(block, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return np.packbits(2 * ones > total, axis=1, bitorder="little").view("<u8").ravel()


def with_fingerprints(docs: DataFrame, width: int = SHINGLE_WORDS, doc_id: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """(doc_id, fingerprint): the signed 64-bit value of each row's fingerprint; null text is empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                prints = fingerprints(byte_rows(part.column("text")), width).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(prints)], ["doc_id", "fingerprint"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, "doc_id long, fingerprint long")


def _links_in_lists(lists: pd.DataFrame, radius: int) -> pd.DataFrame:
    """Links between fingerprints of the same list, reduced to a forest with the same groups."""
    lists = lists.sort_values(["way", "shared"], kind="stable")
    new = (lists[["way", "shared"]].diff() != 0).any(axis=1).to_numpy().cumsum()
    prints = lists["fingerprint"].to_numpy(np.int64)
    held: list[tuple[np.ndarray, np.ndarray]] = []
    size, step, left = 0, 1, np.arange(len(prints))
    while True:
        left = left[left + step < len(prints)]
        left = left[new[left] == new[left + step]]
        if not len(left):
            break
        a, b = prints[left], prints[left + step]
        differing = a ^ b
        same_bytes = (differing.view(np.uint8).reshape(-1, 8) == 0).sum(1)
        close = same_bytes >= 8 - radius
        close[close] = np.bitwise_count(differing[close].view(np.uint64)) <= radius
        held.append((a[close], b[close]))
        size += int(close.sum())
        if size > PAIRS_HELD:
            held = [forest(*map(np.concatenate, zip(*held)))]
            size = 0
        step += 1
    a, b = forest(*map(np.concatenate, zip(*held))) if held else (prints[:0], prints[:0])
    return pd.DataFrame({"a": a, "b": b})


def _index(prints: DataFrame, list_rows: int) -> DataFrame:
    """Index rows (fingerprint, way, shared) with the task (list, first, second) that compares them.

    A list longer than ``list_rows`` is split into blocks; each pair of its blocks is a task.
    """
    # Five shared bytes put three or more into one half of the fingerprint.
    ways = [half for start in (0, 4) for half in combinations(range(start, start + 4), 3)]
    masks = [sum(0xFF << (8 * byte) for byte in way) for way in ways]
    masks = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]
    groups = prints.count() * len(ways) // ROWS_PER_GROUP + 1
    keys = F.array(*[F.col("fingerprint").bitwiseAND(F.lit(mask)) for mask in masks])
    rows = prints.select("fingerprint", F.posexplode(keys).alias("way", "shared"))
    long = rows.groupBy("way", "shared").agg(F.ceil(F.count("*") / list_rows).cast("int").alias("blocks"))
    blocks = F.coalesce("blocks", F.lit(1))
    own = F.pmod(F.xxhash64("fingerprint"), blocks).cast("int")
    return (rows.join(F.broadcast(long.where("blocks > 1")), ["way", "shared"], "left")
            .select("fingerprint", "way", "shared", own.alias("own"),
                    F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
            .select("fingerprint", "way", "shared",
                    F.pmod(F.xxhash64("way", "shared"), F.lit(groups)).alias("list"),
                    F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second")))


def fingerprint_links(prints: DataFrame, radius: int = RADIUS, list_rows: int = LIST_ROWS) -> DataFrame:
    """(a, b): links that connect all distinct fingerprints within ``radius`` (3 at most) bits.

    Distinct fingerprints travel, not documents, so copies cost one row. A list with very many
    close fingerprints is compared block against block, without keeping its pairs.
    """
    if not 0 <= radius <= 3:
        raise ValueError("the index covers radii from 0 to 3")
    return (_index(prints, list_rows).groupBy("list", "first", "second")
            .applyInPandas(lambda rows: _links_in_lists(rows, radius), "a long, b long"))


def near_duplicate_groups(docs: DataFrame, width: int = SHINGLE_WORDS, radius: int = RADIUS,
                          doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, fingerprint, component_id): every row with the smallest id of its group.

    Groups are the connected components of fingerprints at most ``radius`` bits apart. Null and
    empty texts share fingerprint 0. A null id never names a group that holds another id; rows
    repeating an id are kept as they are. Further columns are ignored.
    """
    rows = saved(with_fingerprints(docs, width, doc_id, text))
    distinct = saved(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    groups = connected_components(fingerprint_links(distinct.select("fingerprint"), radius))
    rooted = distinct.join(groups.withColumnRenamed("id", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("root"))
    names = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(names, "root").select("fingerprint", "component_id")
    return rows.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return near_duplicate_groups(docs).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
