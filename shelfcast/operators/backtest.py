"""Global sales model: one MLlib gradient-boosted tree model over all SKUs.

The labelled rows are split by a seeded hash (see ``features.split_flag``) and
written once to the shared checkpoint folder.  Rows with the same features are one
row to a regression tree, so MLlib's distributed ``GBTRegressor`` is fitted on
distinct feature vectors with their mean label, weighted by their number of rows.
MLlib splits a feature at no more than ``max_bins`` - 1 places.  Features with more values
are cut into as many bins before the rows are grouped, so the vectors that every boosting
round scans are bounded by bins and calendar days, not by sales, offers or prices.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.session import checkpoint_root

MODEL_FEATURES = ["available_quantity", "trend_score", "avg_market_price", "day_of_week",
                  "day_of_month"]
# Stands in for a missing market price inside the feature vector only: MLlib
# rejects NaN, and no real price is negative, so trees can still isolate it.
MISSING_PRICE = -1.0

OUTPUT_COLUMNS = ["sku", "created_at", "available_quantity", "trend_score", "avg_market_price",
                  "day_of_week", "day_of_month", "actual_sales", "predicted_sales"]


def feature_bins(training: DataFrame, names: list[str], max_bins: int) -> dict[str, list[float]]:
    """Splits for ``Bucketizer`` of the features with more than ``max_bins`` values, into bins of about as many rows.

    A bin ends with its quantile, so a frequent lowest value, such as a missing price, has its own.
    """
    counts = training.agg(*[F.approx_count_distinct(name).alias(name) for name in names]).first()
    wide = [name for name in names if counts[name] > max_bins]
    if not wide:
        return {}
    ends = training.approxQuantile(wide, [i / max_bins for i in range(1, max_bins)], 0.1 / max_bins)
    return {name: [-math.inf, *[math.nextafter(end, math.inf) for end in sorted(set(found))], math.inf]
            for name, found in zip(wide, ends)}


def fit_and_score(split_rows: DataFrame, n_trees: int = 100, learning_rate: float = 0.1,
                  max_depth: int = 5, min_rows_per_leaf: int = 20, max_bins: int = 64,
                  seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Fit on the ``is_test`` false rows and score the held-out rows (not clipped).

    Returns the scored holdout rows and the checkpointed split rows they came from.
    """
    spark = split_rows.sparkSession
    checkpoint_root(spark)
    rows = split_rows.checkpoint(eager=True)
    names = [f"_f_{c}" for c in MODEL_FEATURES]
    vec_cols = [F.coalesce(F.col(c).cast("double"), F.lit(MISSING_PRICE if c == "avg_market_price" else 0.0)).alias(name)
                for c, name in zip(MODEL_FEATURES, names)]
    prepared = rows.select("*", *vec_cols)
    bins = feature_bins(prepared.where(~F.col("is_test")), names, max_bins)
    if bins:
        binned = {name: f"{name}_bin" for name in bins}
        prepared = Bucketizer(splitsArray=list(bins.values()), inputCols=list(binned), outputCols=list(binned.values())).transform(prepared)
        names = [binned.get(name, name) for name in names]
    assembler = VectorAssembler(inputCols=names, outputCol="_features")
    vectors = (prepared.where(~F.col("is_test")).groupBy(*names)
               .agg(F.avg("target_sales").alias("_label"), F.count(F.lit(1)).cast("double").alias("_weight"))
               .repartition(2 * spark.sparkContext.defaultParallelism, *names).checkpoint(eager=True))
    total = vectors.agg(F.sum("_weight")).first()[0] or 1.0
    model = GBTRegressor(featuresCol="_features", labelCol="_label", weightCol="_weight",
                         predictionCol="predicted_sales", maxIter=n_trees, stepSize=learning_rate,
                         maxDepth=max_depth, minWeightFractionPerNode=min(0.49, min_rows_per_leaf / total),
                         maxBins=max_bins, lossType="squared", seed=seed,
                         checkpointInterval=10).fit(assembler.transform(vectors))
    scored = model.transform(assembler.transform(prepared.where(F.col("is_test"))))
    out = scored.select(*OUTPUT_COLUMNS[:-2], F.col("target_sales").alias("actual_sales"),
                        "predicted_sales")
    return out, rows


def holdout_mae(scored: DataFrame, split_rows: DataFrame) -> DataFrame:
    """Holdout MAE of the model next to predicting the training mean everywhere."""
    mean = split_rows.where(~F.col("is_test")).agg(F.avg("target_sales").alias("_m"))
    return (scored.crossJoin(F.broadcast(mean))
            .agg(F.count(F.lit(1)).alias("holdout_rows"),
                 F.avg(F.abs(F.col("actual_sales") - F.col("predicted_sales"))).alias("mae"),
                 F.avg(F.abs(F.col("actual_sales") - F.col("_m"))).alias("baseline_mae")))


def per_sku_error(scored: DataFrame) -> DataFrame:
    """Holdout error of the global model broken down by SKU."""
    return (scored.groupBy("sku")
            .agg(F.count(F.lit(1)).alias("holdout_rows"),
                 F.avg(F.abs(F.col("actual_sales") - F.col("predicted_sales"))).alias("mae"),
                 F.avg("actual_sales").alias("mean_actual")))
