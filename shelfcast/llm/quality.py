"""Rank documents by quality, learned from preference pairs.

A Bradley-Terry model gives each document a score such that the better one of a pair scores
higher: logistic loss on the difference of the two documents' features. The scores of all
training rows then set the threshold, at the quantile that marks the known share of poor ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.llm.arrow_text import buffers, slices
from shelfcast.llm.components import saved
from shelfcast.operators.ranking import exact_quantile

SAMPLE_ROWS = 20_000
PAIRS = 200_000
RIDGE = 1e-3
STEPS = 25
NEW_COLUMNS = ["score", "predicted"]

# Kinds of bytes whose share describes a text; every other byte is of kind 0.
KINDS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n", ".,;:",
         "!?", "'\"()-", "#$%&*+=@^~", "|_\\/<>[]{}`"]
HIGH = len(KINDS) + 1
KIND_OF = np.zeros(256, np.int64)
KIND_OF[0x80:] = HIGH
for _number, _members in enumerate(KINDS):
    KIND_OF[[ord(c) for c in _members]] = _number + 1


@dataclass(frozen=True)
class QualityModel:
    center: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    threshold: float

    def raw(self, features: np.ndarray) -> np.ndarray:
        return np.clip((features - self.center) / self.spread, -8, 8) @ self.weights

    def scores(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(np.clip(self.threshold - self.raw(features), -500, 500)))


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of numbers per text: shares of byte kinds, word length, size and compressibility."""
    data, bounds = buffers(texts)
    sizes = np.diff(bounds)
    width = HIGH + 1
    row = np.repeat(np.arange(len(sizes)), sizes)
    kinds = np.bincount(row * width + KIND_OF[data], minlength=len(sizes) * width).reshape(-1, width)
    packer = zstandard.ZstdCompressor(level=1)
    packed = np.array([len(packer.compress(data[a:b])) for a, b in zip(bounds[:-1], bounds[1:])])
    filled = np.maximum(sizes, 1)
    shares = np.sqrt(kinds / filled[:, None])
    words = 1 + kinds[:, 1 + KINDS.index(" ")] + kinds[:, 1 + KINDS.index("\n")]
    return np.column_stack([shares, np.log1p(sizes), np.log(filled / words), np.log(packed / (filled + 20)),
                            np.log(packed / (filled + 20)) * np.log1p(sizes)])


def with_features(docs: DataFrame) -> DataFrame:
    """``docs`` with the column text replaced by its features, which take far less room."""
    kept = docs.drop("text").schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                made = text_features(part.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(name) for name in kept.names), pa.FixedSizeListArray.from_arrays(
                        pa.array(made.ravel()), made.shape[1]).cast(pa.list_(pa.float64()))],
                    [*kept.names, "features"])

    return docs.mapInArrow(run, T.StructType([*kept.fields, *T.StructType.fromDDL("features array<double>").fields]))


def _raw_scores(model: QualityModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = batch.column("features").flatten().to_numpy().reshape(batch.num_rows, -1)
            yield pa.RecordBatch.from_arrays([pa.array(model.raw(features))], ["raw"])
    return run


def fit_quality_model(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS, pairs: int = PAIRS,
                      doc_id: str | None = None) -> QualityModel:
    """Learn from (text, quality) rows; quality 1 is preferred over 0.

    Rows may hold the ``features`` of their text in its place.
    The weights are fitted on the driver to the features of about ``sample_rows`` single rows,
    taken by a hash of ``doc_id``; rows without an id are drawn at random. The threshold
    comes from all labelled rows. Rows without a label are ignored. Without a row of each label
    in the sample all scores are 0.5.
    """
    draw = F.rand(0)
    if doc_id:
        hashed = F.pmod(F.xxhash64(doc_id), F.lit(1 << 40)) / F.lit(float(1 << 40))
        draw = F.when(F.col(doc_id).isNull(), draw).otherwise(hashed)
    labelled = labelled.where("quality in (0, 1)").withColumn("draw", draw)
    if "features" not in labelled.columns:
        labelled = with_features(labelled.select("draw", "quality", "text"))
    made = saved(labelled.select("draw", "quality", "features"))
    count, good_share = made.agg(F.count("*"), F.avg("quality")).first()
    rows = made.where(F.col("draw") < sample_rows / max(1, count)).select("quality", "features").toPandas()
    if rows["quality"].nunique() < 2:
        size = text_features(pa.array([""])).shape[1]
        return QualityModel(np.zeros(size), np.ones(size), np.zeros(size), 0.0)
    features = np.stack(rows["features"].to_numpy())
    order = np.lexsort(features.T)  # the same draw however the rows arrive
    features, good = features[order], rows["quality"].to_numpy()[order] == 1
    center, spread = features.mean(0), features.std(0) + 1e-6
    scaled = np.clip((features - center) / spread, -8, 8)
    draw = np.random.default_rng(0)
    better = scaled[draw.choice(np.flatnonzero(good), pairs)]
    gap = better - scaled[draw.choice(np.flatnonzero(~good), pairs)]
    weights = np.zeros(gap.shape[1])
    for _ in range(STEPS):
        wrong = 1 / (1 + np.exp(np.clip(gap @ weights, -500, 500)))
        slope = RIDGE * weights - gap.T @ wrong / pairs
        curve = (gap * (wrong * (1 - wrong))[:, None]).T @ gap / pairs + RIDGE * np.eye(len(weights))
        weights -= np.linalg.solve(curve, slope)
    model = QualityModel(center, spread, weights, 0.0)
    raw = made.select("features").mapInArrow(_raw_scores(model), "raw double")
    return replace(model, threshold=exact_quantile(raw, "raw", 1 - good_share).first()["value"])


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """``docs`` with score (0 to 1, higher is better) and predicted (1 from 0.5 on) appended.

    Every text is scored whole; a null text counts as empty and is scored too. Columns already
    named like the new ones are replaced. Nothing is shuffled.
    """
    kept = docs.drop(*NEW_COLUMNS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                scores = model.scores(text_features(part.column(text)))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))],
                    [*part.schema.names, *NEW_COLUMNS])

    added = T.StructType.fromDDL("score double, predicted int")
    return kept.mapInArrow(run, T.StructType([*kept.schema.fields, *added.fields]))


def held_out() -> F.Column:
    """Whether a document is kept from training: a third, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "quality")
    known = with_features(docs.where(~held_out())).join(labels, "doc_id")
    model = fit_quality_model(known, doc_id="doc_id")
    return score_quality(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")
