"""Encode texts to SentencePiece ids, and decode them, with a table of distinct marked words.

A piece never spans from a letter into a following whitespace marker, so a text can be cut
before each run of spaces and every cut-out chunk segmented on its own. Corpora repeat most
words: each task segments a distinct chunk once and joins the ids back by position.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.llm.arrow_text import buffers, list_array, ranges, slices, with_column

MODEL = "piece_bpe_32k.model"
MARK = "▁"
TABLE_CHUNKS = 400_000
TABLE_CHARS = 16_000_000


@lru_cache(maxsize=2)
def _processor(model_file: str) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=model_file)


class ChunkTable:
    """Ids of each distinct chunk seen by a task, in one flat array addressed by chunk number.

    The table is emptied when it holds ``TABLE_CHUNKS`` chunks or ``TABLE_CHARS`` characters, which
    bounds its memory.
    """

    def __init__(self, model_file: str):
        self.processor = _processor(model_file)
        pieces = map(self.processor.id_to_piece, range(self.processor.get_piece_size()))
        self.splits = all(MARK not in p.lstrip(MARK) for p in pieces)
        self.clear()

    def clear(self) -> None:
        self.numbers: dict[str, int] = {}
        self.chars = 0
        self.ids = np.zeros(0, np.int32)
        self.lengths = np.zeros(0, np.int64)

    def _number(self, chunks: list[str]) -> np.ndarray:
        """The number of each chunk; chunks not seen before are segmented now."""
        if len(self.numbers) > TABLE_CHUNKS or self.chars > TABLE_CHARS:
            self.clear()
        new = [chunk for chunk in chunks if chunk not in self.numbers]
        self.chars += sum(map(len, new))
        if new:
            # The library puts one marker in front itself, so a chunk goes in without its first.
            found = self.processor.encode([chunk[1:] for chunk in new], num_threads=1)
            found = [ids or [self.processor.piece_to_id(MARK)] for ids in found]
            self.numbers.update(zip(new, range(len(self.numbers), len(self.numbers) + len(new))))
            self.ids = np.concatenate([self.ids, np.array(list(chain.from_iterable(found)), np.int32)])
            self.lengths = np.concatenate([self.lengths, np.fromiter(map(len, found), np.int64)])
        return np.fromiter(map(self.numbers.__getitem__, chunks), np.int64, len(chunks))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Flat ids of all texts and the number of ids of each text."""
        texts = pc.replace_substring(texts.fill_null(""), MARK, " ")
        marked = pc.binary_join_element_wise(" ", texts, "").cast(pa.large_string())
        data, bounds = buffers(pc.if_else(pc.equal(texts, ""), "", marked))
        first = np.zeros(len(data), bool)
        if self.splits:
            space = data == ord(" ")
            first[1:] = space[1:] & ~space[:-1]
        first[bounds[:-1][np.diff(bounds) > 0]] = True
        starts = np.append(np.flatnonzero(first), len(data))
        chunks = pa.LargeStringArray.from_buffers(
            len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data)).dictionary_encode()
        codes = self._number(chunks.dictionary.to_pylist())[chunks.indices.to_numpy()]
        total = np.concatenate([[0], np.cumsum(self.lengths[codes])])
        flat = self.ids[ranges((np.cumsum(self.lengths) - self.lengths)[codes], self.lengths[codes])]
        return flat, np.diff(total[np.searchsorted(starts, bounds)])


def encode(docs: DataFrame, model_file: str, text: str = "text", ids: str = "ids",
           decoded: str | None = None) -> DataFrame:
    """``docs`` with an ``ids`` column: the library's ids of each whole text, without begin or end ids.

    With ``decoded`` another column of that name holds what the ids decode to. A null or empty
    text has no ids. Columns already named like the new ones are replaced. Rows stay where they
    are: nothing is shuffled, and a lost task only repeats its own rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = ChunkTable(model_file)
        for batch in batches:
            for part in slices(batch, text):
                flat, lengths = table.encode(part.column(text))
                made = with_column(part, ids, list_array(flat, lengths))
                if decoded:
                    ends = np.cumsum(lengths).tolist()
                    texts = [table.processor.decode(flat[a:b].tolist()) if b > a else "" for a, b in zip([0, *ends], ends)]
                    made = with_column(made, decoded, pa.array(texts, pa.string()))
                yield made

    kept = [f for f in docs.schema.fields if f.name not in (ids, decoded)]
    added = [T.StructField(ids, T.ArrayType(T.IntegerType()))]
    if decoded:
        added.append(T.StructField(decoded, T.StringType()))
    return docs.mapInArrow(run, T.StructType([*kept, *added]))


def decode(docs: DataFrame, model_file: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """``docs`` with a ``text`` column: the library's decoding of each row's ids; null ids give ''.

    A column already named like ``text`` is replaced.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = _processor(model_file)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                rows = [processor.decode(row) if row else "" for row in part.column(ids).to_pylist()]
                yield with_column(part, text, pa.array(rows, pa.string()))

    kept = [f for f in docs.schema.fields if f.name != text]
    return docs.mapInArrow(run, T.StructType([*kept, T.StructField(text, T.StringType())]))


def token_digests(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text for every document."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    coded = decode(encode(docs, model_file).drop("text"), model_file)
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
