"""Keyed upsert log: the sink behind the incremental reports.

Plain Parquet has no in-place update, so each micro-batch writes the rows it
changed into its own ``_batch=<id>`` partition, replacing only that partition.
A replayed batch (after a failure or restart) rewrites the same partition with
the same rows, which makes the sink idempotent.  Readers take, per key, the
rows of the newest batch that touched the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.sources.sinks import path_exists

BATCH = "_batch"


def write_batch(df: DataFrame, batch_id: int, path: str, partition_by: list[str] | None = None) -> None:
    """Record the changed rows of one micro-batch (idempotent per batch id)."""
    (df.withColumn(BATCH, F.lit(int(batch_id)).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BATCH, *(partition_by or [])).parquet(path))


def read_log(spark: SparkSession, path: str, ddl: str, before_batch: int | None = None) -> DataFrame:
    """All logged rows (with ``_batch``), optionally only those of earlier batches."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], f"{ddl}, {BATCH} bigint")
    df = spark.read.schema(f"{ddl}, {BATCH} bigint").parquet(path)
    if before_batch is not None:
        df = df.where(F.col(BATCH) < before_batch)
    return df


def latest_rows(log: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the rows written by the newest batch that touched the key.

    A key's rows in one batch form a set (several stock rows of one SKU, say);
    the whole set of the newest batch replaces the older sets.
    """
    newest = Window.partitionBy(*keys)
    return (log.withColumn("_newest", F.max(BATCH).over(newest))
            .where(F.col(BATCH) == F.col("_newest"))
            .drop("_newest", BATCH))


def current(spark: SparkSession, path: str, ddl: str, keys: list[str]) -> DataFrame:
    """The table as of the last committed batch."""
    return latest_rows(read_log(spark, path, ddl), keys)
