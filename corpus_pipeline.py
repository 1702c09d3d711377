"""Prepare a text corpus for training: filter, deduplicate, decontaminate and encode documents.

Each stage takes the session, the documents that the stage before kept, and the folder of the
tables; all but the last return the same columns as they were given.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import decontamination, language_id, line_dedup, sentencepiece_codec, simhash_dedup
from shelfcast.session import checkpoint_root

MIN_LANGUAGE_SHARE = 0.5


def _bare(docs: DataFrame) -> DataFrame:
    """(doc_id, text, others): all further columns travel in one, so that no new column hides one of them."""
    others = [F.col(f"`{name}`") for name in docs.columns if name not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *others).alias("others"))


def _restored(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again, in their order."""
    return rows.select(*[F.col(name if name in ("doc_id", "text") else f"others.`{name}`") for name in docs.columns])


def keep_identified_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts without a letter and those of which no language makes up half.

    Languages are learned from the documents that name theirs. If none does, every text with a
    letter stays, as nothing speaks against it.
    """
    model = language_id.fit_language_model(docs.select("doc_id", "text", "lang"), doc_id="doc_id")
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    marked = language_id.identify_languages(_bare(docs), model)
    known = (F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= MIN_LANGUAGE_SHARE)
    return _restored(marked.where(known), docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take lines out that an earlier document holds; a document left without any text goes."""
    kept = line_dedup.drop_repeated_lines(_bare(docs))
    emptied = (F.col("n_dropped") > 0) & ~F.col("kept_text").rlike(r"[^\s]")
    done = _restored(kept.where(~emptied).withColumn("text", F.col("kept_text")), docs)
    return done.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else done


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group; documents without an id stay."""
    groups = simhash_dedup.near_duplicate_groups(docs)
    return docs.join(groups.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark table."""
    matches = decontamination.benchmark_matches(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return docs.join(matches.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every text in place of the text, and whether they decode to the same text.

    Further columns stay, except that ids, n_tokens and exact are replaced.
    """
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], sentencepiece_codec.MODEL)
    coded = sentencepiece_codec.encode(_bare(docs), model_file, decoded="decoded")
    new = {"ids": F.col("ids"), "n_tokens": F.size("ids"), "exact": F.col("decoded") == F.coalesce("text", F.lit(""))}
    others = [name for name in docs.columns if name not in ("doc_id", "text", *new)]
    return coded.select("doc_id", *[F.col(f"others.`{name}`") for name in others],
                        *[column.alias(name) for name, column in new.items()])


STAGES = [
    ("language identification", keep_identified_languages),
    ("line deduplication", drop_repeated_lines),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("token encoding", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is stored in the shared checkpoint folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
