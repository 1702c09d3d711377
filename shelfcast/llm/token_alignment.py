"""Align the tokens of a byte-level BPE tokenizer with those of a SentencePiece model.

Both tokenizers cut the same bytes. The texts of a batch are merged in lockstep: one state vector
holds a pointer into both token lists of every text, each step advances whichever token ends
first, and where two tokens end together both lists are cut and the tokens are linked. Texts that
are finished leave the vector. Counts of linked ids over the whole corpus then tell which pairs
stand for each other.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfcast.llm.arrow_text import buffers, ranges, slices
from shelfcast.llm.sentencepiece_codec import MARK, MODEL, ChunkTable
from shelfcast.session import fresh_folder

BYTE_LEVEL = "byte_bpe_50k.json"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
GAP_CHARS = 50_000
LONG_GAP = re.compile(rf"\s{{{GAP_CHARS}}}")
ROWS_PER_TASK = 1 << 40

ALIGNED = ("row long, doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, "
           "links array<struct<pair:long,times:int>>")


class Vocabulary:
    """The bytes of each token id, back to back."""

    def __init__(self, tokens: list[bytes]):
        self.sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b"".join(tokens), np.uint8)

    def spell(self, ids: np.ndarray) -> np.ndarray:
        return self.data[ranges(self.starts[ids], self.sizes[ids])]


def _byte_of_character() -> dict[str, int]:
    """The characters that byte-level vocabularies write for bytes: printable ones stand for themselves."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {chr(256 + i): byte for i, byte in enumerate(others)}


class ByteLevelEncoder:
    """Ids of whole texts as the ``tokenizers`` library gives them, special tokens read as plain text.

    Ids of this vocabulary follow the order of its merges, so they serve as ranks for the faster
    ``tiktoken``. Its pattern search fails on very long runs of white space, so texts with one go
    through the original library.
    """

    def __init__(self, file: str):
        with open(file, encoding="utf-8") as source:
            stored = json.load(source)
        special = {token["content"] for token in stored["added_tokens"]}
        byte = _byte_of_character()
        tokens = {id_: token.encode() if token in special else bytes(byte[c] for c in token)
                  for token, id_ in stored["model"]["vocab"].items()}
        self.vocabulary = Vocabulary([tokens.get(id_, b"") for id_ in range(max(tokens) + 1)])
        names = stored["model"]["vocab"]
        ranks = {token: id_ for id_, token in tokens.items() if not any(names.get(name) == id_ for name in special)}
        self.fast = tiktoken.Encoding(file, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.file = file

    def encode(self, text: str) -> np.ndarray:
        if len(text) > GAP_CHARS and LONG_GAP.search(text):
            return np.array(self._original().encode(text, add_special_tokens=False).ids, np.uint32)
        return self.fast.encode_to_numpy(text, disallowed_special=())

    def _original(self) -> Tokenizer:
        tokenizer = Tokenizer.from_file(self.file)
        tokenizer.encode_special_tokens = True
        return tokenizer


@lru_cache(maxsize=2)
def _byte_level(file: str) -> ByteLevelEncoder:
    return ByteLevelEncoder(file)


def _piece_bytes(processor) -> Vocabulary:
    """What each piece stands for; control pieces stand for nothing."""
    def spelled(id_: int) -> bytes:
        piece = processor.id_to_piece(id_)
        if processor.is_byte(id_):
            return bytes([int(piece[3:5], 16)])
        return b"" if processor.is_control(id_) else piece.replace(MARK, " ").encode()
    return Vocabulary([spelled(id_) for id_ in range(processor.get_piece_size())])


def lockstep_cuts(ends_a: np.ndarray, ends_b: np.ndarray, first_a: np.ndarray,
                  first_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which tokens of A and of B end where a token of the other list ends.

    ``ends_a`` and ``ends_b`` are ends in the joined bytes of all texts, ``first_a`` and ``first_b``
    the number of the first token of each text and, at last, of all tokens. Both lists of a text
    hold tokens and end together.
    """
    cut_a, cut_b = np.zeros(len(ends_a), bool), np.zeros(len(ends_b), bool)
    a, b, stop = first_a[:-1].copy(), first_b[:-1].copy(), first_a[1:].copy()
    while len(a):
        end_a, end_b = ends_a[a], ends_b[b]
        together = end_a == end_b
        cut_a[a[together]] = True
        cut_b[b[together]] = True
        a, b = a + (end_a <= end_b), b + (end_b <= end_a)
        going = a < stop
        left = np.count_nonzero(going)
        if left < len(a):
            a, b, stop = a[going], b[going], stop[going]
    return cut_a, cut_b


def _spell_groups(ids_a: np.ndarray, ids_b: np.ndarray, cut_a: np.ndarray, cut_b: np.ndarray) -> tuple[bytes, np.ndarray]:
    """All groups as text, ``a1,a2|b1;`` one after the other, and the end of each group."""
    before_a = np.append(0, np.flatnonzero(cut_a) + 1)  # tokens of A up to each cut
    before_b = np.append(0, np.flatnonzero(cut_b) + 1)
    place_a = np.arange(len(ids_a)) + before_b[np.cumsum(cut_a) - cut_a]
    place_b = np.arange(len(ids_b)) + before_a[np.cumsum(cut_b) - cut_b + 1]
    ids, marks = np.zeros((2, len(ids_a) + len(ids_b)), np.int32)
    ids[place_a], ids[place_b] = ids_a, ids_b
    marks[place_a], marks[place_b] = cut_a, 2 * cut_b
    spelled = pc.binary_join_element_wise(
        pa.array(ids).cast(pa.large_string()), pa.array([",", "|", ";"], pa.large_string()).take(pa.array(marks)),
        pa.scalar("", pa.large_string()))
    data, bounds = buffers(spelled)
    return data.tobytes(), bounds[np.flatnonzero(marks == 2) + 1]


def _same_bytes(spelled: Vocabulary, ids: np.ndarray, sizes: np.ndarray, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each text whether its tokens spell its bytes."""
    total = np.append(0, np.cumsum(spelled.sizes[ids]))
    token = np.append(0, np.cumsum(sizes))
    begin, length = total[token[:-1]], np.diff(total[token])
    same = length == np.diff(bounds)
    at = np.flatnonzero(same & (length > 0))
    made = spelled.spell(ids)
    wrong = made[ranges(begin[at], length[at])] != data[ranges(bounds[:-1][at], length[at])]
    same[at] = np.add.reduceat(wrong, np.cumsum(length[at]) - length[at], dtype=np.int64) == 0 if len(at) else True
    return same


def _align(texts: pa.Array, encoder: ByteLevelEncoder, table: ChunkTable, pieces: Vocabulary) -> dict[str, pa.Array]:
    """The aligned columns of a slice of texts."""
    spaced = pc.binary_join_element_wise(" ", texts.fill_null(""), "").cast(pa.large_string())
    data, bounds = buffers(spaced)
    coded = [encoder.encode(text) for text in spaced.to_pylist()]
    size_a = np.fromiter(map(len, coded), np.int64, len(coded))
    ids_a = np.concatenate(coded)
    ids_b, size_b = table.encode(texts)
    usable = (_same_bytes(encoder.vocabulary, ids_a, size_a, data, bounds)
              & _same_bytes(pieces, ids_b, size_b, data, bounds) & (np.diff(bounds) > 1))
    ids_a, ids_b = ids_a[np.repeat(usable, size_a)], ids_b[np.repeat(usable, size_b)]
    size_a, size_b = size_a * usable, size_b * usable

    first_a, first_b = np.append(0, np.cumsum(size_a[usable])), np.append(0, np.cumsum(size_b[usable]))
    cut_a, cut_b = lockstep_cuts(np.cumsum(encoder.vocabulary.sizes[ids_a]), np.cumsum(pieces.sizes[ids_b]), first_a, first_b)
    groups = np.zeros(len(usable), np.int64)
    groups[usable] = np.diff(np.append(0, np.cumsum(cut_a))[first_a])
    spelled, ends = _spell_groups(ids_a, ids_b, cut_a, cut_b)
    last = np.append(0, ends)[np.append(0, np.cumsum(groups))].tolist()
    digests = [sha256(spelled[a:b - 1]).hexdigest() if b > a else "" for a, b in zip(last[:-1], last[1:])]

    pair = (ids_a[cut_a].astype(np.int64) << 32) | ids_b[cut_b]
    row = np.repeat(np.arange(len(usable)), groups)
    order = np.lexsort((pair, row))
    row, pair = row[order], pair[order]
    new = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(pair, prepend=-1) != 0))
    links = pa.StructArray.from_arrays(
        [pa.array(pair[new]), pa.array(np.diff(np.append(new, len(row))).astype(np.int32))], ["pair", "times"])
    offsets = np.append(0, np.cumsum(np.bincount(row[new], minlength=len(usable)))).astype(np.int32)
    return {"n_a": pa.array(size_a), "n_b": pa.array(size_b), "n_groups": pa.array(groups),
            "groups_sha256": pa.array(digests, pa.string()), "links": pa.ListArray.from_arrays(pa.array(offsets), links)}


def align_tokens(docs: DataFrame, byte_level_file: str, piece_file: str, doc_id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """(row, doc_id, n_a, n_b, n_groups, groups_sha256, links) for every row of ``docs``.

    A is the byte-level tokenizer, given each text with a space in front, and B the SentencePiece
    model, which adds one itself. A group is the shortest run of tokens of A that spells the same
    bytes as a run of B; ``groups_sha256`` is the digest of all groups written as
    ``a1,a2|b1;a3|b2,b3``. The last tokens of a group are linked: ``links`` holds how often each
    pair of ids (A's in the upper 32 bits) is. A text that is null, empty or changed by a tokenizer has
    no tokens and an empty digest. ``row`` numbers the rows, ids may repeat. Further columns are
    ignored, and nothing is shuffled.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, table = _byte_level(byte_level_file), ChunkTable(piece_file)
        pieces = _piece_bytes(table.processor)
        row = TaskContext.get().partitionId() * ROWS_PER_TASK
        for batch in batches:
            for part in slices(batch, "text"):
                made = _align(part.column("text"), encoder, table, pieces)
                numbers = pa.array(np.arange(row, row + part.num_rows))
                row += part.num_rows
                yield pa.RecordBatch.from_arrays([numbers, part.column("doc_id"), *made.values()], ["row", "doc_id", *made])

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(run, ALIGNED)


def link_counts(aligned: DataFrame) -> DataFrame:
    """(pair, count, best): how often each pair of ids is linked, and whether no id of A is linked to B's more often."""
    counts = aligned.select(F.inline("links")).groupBy("pair").agg(F.sum("times").alias("count"))
    most = F.max("count").over(Window.partitionBy(F.col("pair").bitwiseAND(F.lit((1 << 32) - 1))))
    return counts.select("pair", "count", (F.col("count") == most).alias("best"))


def with_link_statistics(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """``aligned`` with n_best, the links that are the best of their B id, and count_sum, the counts of all links."""
    sums = (aligned.select("row", F.inline("links")).join(counts, "pair").groupBy("row")
            .agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
                 F.sum(F.col("times") * F.col("count")).alias("count_sum")))
    return aligned.join(sums, "row", "left").withColumns(
        {name: F.coalesce(name, F.lit(0)) for name in ("n_best", "count_sum")})


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """Rows written to the shared working folder; Spark then knows their size when it plans a join."""
    folder = fresh_folder(frame.sparkSession, purpose)
    frame.write.parquet(folder)
    return frame.sparkSession.read.parquet(folder)


def document_alignments(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token groups and link statistics of every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    aligned = stored(align_tokens(docs, os.path.join(folder, BYTE_LEVEL), os.path.join(folder, MODEL)), "aligned")
    counts = stored(link_counts(aligned), "link-counts")
    return with_link_statistics(aligned, counts).select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256")
