"""Distributed ranks and quantiles without a single-partition window.

A global ``rank()`` or exact percentile normally funnels every row through one
task.  Here the rows are range-partitioned on the sort key, each partition
ranks its own rows, and a table holding one row per partition supplies the
offset of each partition.  Only that table is small enough to broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.session import checkpoint_root


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_rows_before(df: DataFrame, order: list[Column], weight: Column | None = None,
                     partitions: int | None = None, out: str = "rows_before") -> DataFrame:
    """Add ``out`` = total weight of the rows that sort strictly before each row.

    Rows must be distinct in the ``order`` columns (aggregate ties first and
    pass their multiplicity as ``weight``); the sort runs range-partitioned.
    """
    w = (weight if weight is not None else F.lit(1)).cast("long")
    # Stored once with its partition numbers: range bounds come from a sample, so a second
    # partitioning could draw others and its offsets would not fit.
    checkpoint_root(df.sparkSession)
    ranged = (df.withColumn("_w", w)
              .repartitionByRange(_partitions(df, partitions), *order)
              .withColumn("_part", F.spark_partition_id())
              .checkpoint(eager=True))
    inside = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.coalesce(F.sum("_w").over(inside), F.lit(0)))
    totals = ranged.groupBy("_part").agg(F.sum("_w").alias("_part_weight"))
    # One row per partition: a bounded table, so the window and broadcast are cheap.
    offsets = totals.select(
        "_part",
        F.coalesce(F.sum("_part_weight").over(
            Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"))
    return (local.join(F.broadcast(offsets), "_part")
            .withColumn(out, (F.col("_offset") + F.col("_local")).cast("bigint"))
            .drop("_part", "_offset", "_local", "_w"))


def dense_order_rank(df: DataFrame, order: list[Column], key_cols: list[str],
                     out: str = "rank_no", partitions: int | None = None) -> DataFrame:
    """SQL ``rank()`` over the whole table: 1 + rows sorting strictly before.

    Ties share a rank.  Distinct sort keys are ranked with their counts, then
    joined back, so the heavy side never needs a global sort.
    """
    # Written once to the checkpoint folder: the ranking reads the keys twice.
    checkpoint_root(df.sparkSession)
    keys = df.groupBy(*key_cols).agg(F.count(F.lit(1)).alias("_n")).checkpoint(eager=True)
    ranked = with_rows_before(keys, order, F.col("_n"), partitions, "_before")
    ranks = ranked.select(*key_cols, (F.col("_before") + 1).cast("int").alias(out))
    return df.join(ranks, key_cols, "inner")


def exact_quantile(df: DataFrame, value: str, q: float, partitions: int | None = None) -> DataFrame:
    """Exact quantile with linear interpolation, as a one-row DataFrame.

    Over the non-null values v_0 <= ... <= v_(n-1): h = q * (n - 1) and the
    result is v_floor(h) + (h - floor(h)) * (v_ceil(h) - v_floor(h)).  Columns:
    ``value`` (null when n = 0) and ``n``.
    """
    # One row per distinct value, read by the ranking, the total and the pick;
    # written once to the checkpoint folder so the input plan runs once.
    checkpoint_root(df.sparkSession)
    counts = (df.where(F.col(value).isNotNull())
              .groupBy(F.col(value).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
              .checkpoint(eager=True))
    ranked = with_rows_before(counts, [F.col("_v").asc()], F.col("_n"), partitions, "_before")
    total = counts.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n"))
    h = F.lit(q) * (F.col("n") - 1)
    targets = total.select("n", F.floor(h).alias("_k0"), F.ceil(h).alias("_k1"),
                           (h - F.floor(h)).alias("_frac"))
    covers = lambda k: (F.col("_before") <= F.col(k)) & (F.col(k) < F.col("_before") + F.col("_n"))
    picked = (ranked.crossJoin(F.broadcast(targets))
              .where(covers("_k0") | covers("_k1"))
              .agg(F.max(F.when(covers("_k0"), F.col("_v"))).alias("_v0"),
                   F.max(F.when(covers("_k1"), F.col("_v"))).alias("_v1")))
    return (targets.crossJoin(picked)
            .select((F.col("_v0") + F.col("_frac") * (F.col("_v1") - F.col("_v0"))).alias("value"),
                    "n"))


def approx_quantile(df: DataFrame, value: str, q: float, accuracy: int = 10000) -> DataFrame:
    """Approximate quantile from a mergeable sketch, as a one-row DataFrame.

    The rank of the returned value is within n / accuracy of q * n.  Columns:
    ``value`` (null when there are no values) and ``n``.
    """
    return df.agg(F.percentile_approx(F.col(value), q, accuracy).alias("value"),
                  F.count(F.col(value)).alias("n"))
