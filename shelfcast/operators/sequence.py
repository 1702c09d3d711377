"""Row-offset windows over long per-key series without one task per key.

A window such as "sum of the next seven rows" normally runs as
``Window.partitionBy(key)``, which puts all rows of a key into one task; a best
seller holding a third of all sales would then sort in a single task.  Here the
series is cut into time chunks (``key`` x chunk) that are windowed in parallel.
Rows far enough from a chunk edge are final after that pass.  The few rows near
the edges - at most ``back + fwd`` at each end of each chunk - are windowed
again per key in a second, small pass where neighbouring chunks' edge rows
supply the missing context.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.parsing import wall_epoch_seconds


def hour_chunk(ts: str = "created_at", seconds: int = 3600) -> Column:
    """Chunk id for a wall-clock timestamp: consecutive ``seconds``-long slices.

    Computed from the calendar fields, not through a time zone, so the id never
    decreases as the wall-clock time grows.
    """
    return F.floor(wall_epoch_seconds(ts) / F.lit(seconds))


def spread(df: DataFrame, partitions: int | None, *keys: str) -> DataFrame:
    """Shuffle by ``keys``, into exactly ``partitions`` tasks if that is given."""
    return df.repartition(partitions, *keys) if partitions else df.repartition(*keys)


def row_window_sum(df: DataFrame, key: str, order: list[Column], value: str,
                   sum_from: int, sum_to: int, need_from: int, need_to: int,
                   out: str, chunk: Column, pre_partitioned: bool = False,
                   partitions: int | None = None) -> DataFrame:
    """Add ``out`` = sum of ``value`` over rows ``sum_from..sum_to`` around each row.

    Offsets count rows of the same ``key`` in ``order`` (which must start with
    the column ``chunk`` is derived from, so chunks follow the order).  Only
    rows whose offsets ``need_from..need_to`` all exist are returned.  ``partitions``
    is the number of tasks to spread long series over.
    """
    back = max(0, -min(sum_from, need_from))
    fwd = max(0, max(sum_to, need_to))
    edge = back + fwd
    need = need_to - need_from + 1
    cols = df.columns

    staged = df.withColumn("_chunk", chunk)
    if not pre_partitioned:
        staged = spread(staged, partitions, key, "_chunk")
    in_chunk = Window.partitionBy(key, "_chunk").orderBy(*order)
    staged = (staged
              .withColumn("_rn", F.row_number().over(in_chunk))
              .withColumn("_cnt", F.count(F.lit(1)).over(
                  in_chunk.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
              .withColumn("_sum", F.sum(value).over(in_chunk.rowsBetween(sum_from, sum_to))))

    interior_rows = (F.col("_rn") > back) & (F.col("_rn") <= F.col("_cnt") - fwd)
    interior = (staged.where(interior_rows)
                .select(*cols, F.col("_sum").alias(out)))

    # Edge rows of every chunk: enough context for each boundary row's window.
    edges = staged.where((F.col("_rn") <= edge) | (F.col("_rn") > F.col("_cnt") - edge))
    edges = spread(edges, partitions, key)
    across = Window.partitionBy(key).orderBy(*order)
    boundary = (edges
                .withColumn(out, F.sum(value).over(across.rowsBetween(sum_from, sum_to)))
                .withColumn("_have", F.count(F.lit(1)).over(across.rowsBetween(need_from, need_to)))
                .where(~interior_rows & (F.col("_have") == need))
                .select(*cols, out))
    return interior.unionByName(boundary)
