"""Label the languages of a text word by word and name its main one.

The script of a word narrows the candidate languages. Each candidate is scored by the word's
letter trigrams; a Viterbi pass over the words, with a penalty for switching, joins them to
spans of one language each, so mixed texts are told apart where they change.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.llm.arrow_text import buffers, slices

# First code points of ranges and the script each begins; 0 is Latin and anything not listed.
SCRIPT_STARTS = [0x0000, 0x0370, 0x0400, 0x0530, 0x0590, 0x0600, 0x0900, 0x0980, 0x0E00, 0x0E80,
                 0x1100, 0x1200, 0x3040, 0x3100, 0x3130, 0x3190, 0x3400, 0xA000, 0xAC00, 0xD7B0]
SCRIPTS = ["latin", "greek", "cyrillic", "latin", "hebrew", "arabic", "devanagari", "latin", "thai", "latin",
           "hangul", "latin", "kana", "latin", "hangul", "latin", "han", "latin", "hangul", "latin"]
SCRIPT_NAMES = sorted(set(SCRIPTS))
SCRIPT_NUMBERS = [SCRIPT_NAMES.index(name) for name in SCRIPTS]
LATIN = SCRIPT_NAMES.index("latin")

BUCKETS = 1 << 16
SWITCH_PENALTY = 12.0
SAMPLE_PER_LANGUAGE = 2000
SCRIPT_SHARE = 0.01
UNKNOWN = "und"
NEW_COLUMNS = ["lang_pred", "score", "spans"]
SPANS = "array<struct<first_word:int,n_words:int,lang:string>>"
ARROW_SPANS = pa.list_(pa.struct([("first_word", pa.int32()), ("n_words", pa.int32()), ("lang", pa.string())]))


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    scores: np.ndarray  # trigram bucket x language: log probability
    scripts: np.ndarray  # script x language: whether the language is a candidate


@dataclass(frozen=True)
class Words:
    """The words of several texts: distinct ones with their trigrams, and their order."""
    codes: np.ndarray
    per_text: np.ndarray
    lengths: np.ndarray
    trigrams: np.ndarray
    first: np.ndarray
    scripts: np.ndarray


def _words(texts: pa.Array) -> Words:
    lowered = pc.utf8_lower(texts.fill_null(""))
    data, bounds = buffers(pc.binary_join_element_wise(" ", lowered, " ", "").cast(pa.large_string()))
    letter = (data >= 0x80) | ((data >= ord("a")) & (data <= ord("z")))
    edge = np.flatnonzero(np.diff(letter, prepend=False))
    starts, ends = edge[::2], edge[1::2]
    # One byte before and after each word stand for its borders.
    bare = np.where(letter, data, np.uint8(32))
    spans = np.stack([starts, ends], 1).ravel()
    cut = pa.LargeStringArray.from_buffers(max(0, len(spans) - 1), pa.py_buffer(
        spans if len(spans) else np.zeros(1, np.int64)), pa.py_buffer(data))
    known = cut.take(pa.array(np.arange(0, len(cut), 2))).dictionary_encode()
    codes = known.indices.to_numpy()
    _, example = np.unique(codes, return_index=True)
    lengths = ends[example] - starts[example]
    first = np.cumsum(lengths) - lengths
    at = np.arange(int(lengths.sum())) + np.repeat(starts[example] - first, lengths)
    gram = (bare[at - 1].astype(np.uint32) << 16) | (bare[at].astype(np.uint32) << 8) | bare[at + 1]
    scripts = np.full(len(lengths), LATIN)
    lead = data[starts[example]]
    for i in np.flatnonzero(lead >= 0xCD):
        scripts[i] = SCRIPT_NUMBERS[bisect_right(SCRIPT_STARTS, ord(known.dictionary[int(i)].as_py()[0])) - 1]
    return Words(codes, np.diff(np.searchsorted(starts, bounds)), lengths,
                 (gram * np.uint32(2654435761)) >> np.uint32(16), first, scripts)


def fit_language_model(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE,
                       doc_id: str | None = None) -> LanguageModel:
    """Count trigrams and scripts of each language over about ``per_language`` texts of (text, lang).

    The sample takes each row with the same chance for its language, by a hash of ``doc_id``; rows
    without an id are drawn at random. Without a labelled row the model knows no language.
    """
    draw = F.rand(0)
    if doc_id:
        hashed = F.pmod(F.xxhash64(doc_id), F.lit(1 << 40)) / F.lit(float(1 << 40))
        draw = F.when(F.col(doc_id).isNull(), draw).otherwise(hashed)
    labelled = labelled.where("lang is not null and text is not null")
    share = labelled.groupBy("lang").agg(F.least(F.lit(1.0), per_language / F.count("*")).alias("share"))
    sample = labelled.withColumn("draw", draw).join(F.broadcast(share), "lang").where("draw < share")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), object)
            for lang in set(langs):
                words = _words(batch.column("text").filter(pa.array(langs == lang)))
                seen = np.bincount(words.codes, minlength=len(words.lengths))
                own = sums.setdefault(lang, np.zeros(BUCKETS + len(SCRIPT_NAMES)))
                own[:BUCKETS] += np.bincount(words.trigrams, np.repeat(seen, words.lengths), BUCKETS)
                own[BUCKETS:] += np.bincount(words.scripts, seen, len(SCRIPT_NAMES))
        for lang, own in sums.items():
            at = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(at)), pa.array(at), pa.array(own[at])], ["lang", "place", "n"])

    counts = (sample.select("text", "lang").mapInArrow(count, "lang string, place long, n double")
              .groupBy("lang", "place").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["lang"].unique())
    table = np.zeros((BUCKETS + len(SCRIPT_NAMES), len(languages)))
    table[counts["place"], counts["lang"].map({x: i for i, x in enumerate(languages)})] = counts["n"]
    grams, scripts = table[:BUCKETS] + 0.5, table[BUCKETS:]
    common = scripts >= SCRIPT_SHARE * scripts.sum(0)
    common[~common.any(1)] = True  # a script no language is written in rules none out
    return LanguageModel(languages, np.log(grams / grams.sum(0)), common)


def _best_path(scores: np.ndarray, per_text: np.ndarray, penalty: float) -> np.ndarray:
    """The language number of every word: Viterbi over all texts side by side, longest first."""
    order = np.argsort(-per_text, kind="stable")
    start = (np.cumsum(per_text) - per_text)[order]
    active = np.searchsorted(-per_text[order], -np.arange(1, per_text.max(initial=0) + 1), side="right")
    value = np.zeros((len(order), scores.shape[1]))
    moved = np.zeros(scores.shape, bool)
    source = np.zeros(len(scores), np.int64)
    for step, n in enumerate(active):
        at = start[:n] + step
        before = value[:n]
        top = before.argmax(1)
        jump = (before[np.arange(n), top] - penalty)[:, None]
        moved[at] = jump > before
        source[at] = top
        value[:n] = scores[at] + np.maximum(before, jump)
    path = np.zeros(len(scores), np.int64)
    state = value.argmax(1)
    for step in range(len(active) - 1, -1, -1):
        n = active[step]
        at = start[:n] + step
        path[at] = state[:n]
        state[:n] = np.where(moved[at, state[:n]], source[at], state[:n])
    return path


def _label(texts: pa.Array, model: LanguageModel, penalty: float) -> list[pa.Array]:
    if not model.languages:
        return [pa.array([UNKNOWN] * len(texts)), pa.array([0.0] * len(texts)), pa.array([[]] * len(texts), ARROW_SPANS)]
    words, langs = _words(texts), len(model.languages)
    each = np.zeros((len(words.lengths), langs))
    if len(each):
        each = np.add.reduceat(model.scores[words.trigrams], words.first, axis=0)
        each[~model.scripts[words.scripts]] -= 1e6
    path = _best_path(each[words.codes], words.per_text, penalty)
    text_of = np.repeat(np.arange(len(texts)), words.per_text)
    letters = np.bincount(text_of * langs + path, words.lengths[words.codes], len(texts) * langs).reshape(-1, langs)
    total = letters.sum(1)
    names = np.array(model.languages, object)
    best = np.where(total > 0, names[letters.argmax(1)], UNKNOWN)
    change = np.flatnonzero(np.diff(text_of * langs + path, prepend=-1))
    sizes = np.diff(np.append(change, len(path)))
    begins = (np.cumsum(words.per_text) - words.per_text)[text_of[change]]
    spans = pa.StructArray.from_arrays(
        [pa.array((change - begins).astype(np.int32)), pa.array(sizes.astype(np.int32)),
         pa.array(names[path[change]], pa.string())], ["first_word", "n_words", "lang"])
    offsets = np.append(0, np.cumsum(np.bincount(text_of[change], minlength=len(texts)))).astype(np.int32)
    return [pa.array(best, pa.string()), pa.array(letters.max(1) / np.maximum(total, 1)),
            pa.ListArray.from_arrays(pa.array(offsets), spans)]


def identify_languages(docs: DataFrame, model: LanguageModel, penalty: float = SWITCH_PENALTY,
                       text: str = "text") -> DataFrame:
    """``docs`` with lang_pred, score and spans of each whole text appended.

    ``spans`` are runs of words in one language, ``lang_pred`` is the language of most letters
    and ``score`` its share of them. A text that is null or has no letter is ``und`` with score 0
    and no spans, and so is every text if the model knows no language. Columns already named like the new ones are replaced. Nothing is shuffled.
    """
    kept = docs.drop(*NEW_COLUMNS)
    shared = kept.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                column = part.column(text)
                lettered = pc.match_substring_regex(column, r"\pL").fill_null(False)
                made = _label(pc.if_else(lettered, column, ""), shared.value, penalty)
                yield pa.RecordBatch.from_arrays([*part.columns, *made], [*part.schema.names, *NEW_COLUMNS])

    added = T.StructType.fromDDL(f"lang_pred string, score double, spans {SPANS}")
    return kept.mapInArrow(run, T.StructType([*kept.schema.fields, *added.fields]))


def held_out() -> F.Column:
    """Whether a document is kept from training: a quarter, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the labelled ones not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    model = fit_language_model(docs.where(~held_out()), doc_id="doc_id")
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score")
