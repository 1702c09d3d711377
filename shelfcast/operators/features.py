"""Model inputs: per-SKU daily lag features, splits, forecast seeds and labels.

Daily series are short (one row per selling day), so per-SKU windows over them
are bounded by the calendar, not by sales volume.  Per-timestamp series grow
with sales, so their row windows use the chunked operator in ``sequence``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.operators.sequence import hour_chunk, row_window_sum, spread

HORIZON_DAYS = 30
TEST_SHARE = 0.2
SPLIT_SEED = 42
ROWS_PER_CHUNK = 50_000
FEATURES = ["dow", "day", "mon", "lag1", "lag7"]


def _calendar(date_col: str) -> list:
    return [F.weekday(date_col).alias("dow"), F.dayofmonth(date_col).alias("day"),
            F.month(date_col).alias("mon")]


def daily_training_rows(daily: DataFrame, min_days: int = 3,
                        test_share: float = TEST_SHARE) -> DataFrame:
    """Calendar and lag features plus chronological split for forecastable SKUs.

    One row per selling day of each SKU with at least ``min_days`` of them:
    ``ds``, ``y``, ``dow`` (Monday = 0), ``day``, ``mon``, ``lag1``/``lag7``
    (previous and seventh previous row, null at the start), ``row_no``, ``n``
    and ``is_train`` (the earliest n - ceil(test_share * n) rows).
    """
    w = Window.partitionBy("sku").orderBy("ds")
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = (daily.select("sku", F.col("order_date").alias("ds"), F.col("quantity").alias("y"))
            .withColumn("row_no", F.row_number().over(w))
            .withColumn("n", F.count(F.lit(1)).over(whole))
            .withColumn("lag1", F.lag("y", 1).over(w))
            .withColumn("lag7", F.lag("y", 7).over(w))
            .where(F.col("n") >= min_days))
    return (rows.select("sku", "ds", "y", *_calendar("ds"), "lag1", "lag7", "row_no", "n")
            .withColumn("is_train", F.col("row_no") <= F.col("n") - F.ceil(F.lit(test_share) * F.col("n"))))


def forecast_seeds(training_rows: DataFrame) -> DataFrame:
    """Seeds from the full history: last value, and the seventh from last (or the last)."""
    w = Window.partitionBy("sku").orderBy("ds")
    return (training_rows
            .withColumn("_back6", F.lag("y", 6).over(w))
            .where(F.col("row_no") == F.col("n"))
            .select("sku", F.col("ds").alias("last_date"), F.col("y").alias("lag1"),
                    F.coalesce(F.col("_back6"), F.col("y")).alias("lag7")))


def forecast_calendar(seeds: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """``horizon`` dates after each SKU's last sale with constant seed lags."""
    return (seeds
            .select("sku", "lag1", "lag7",
                    F.explode(F.sequence(F.date_add("last_date", 1),
                                         F.date_add("last_date", horizon))).alias("forecast_date"))
            .select("sku", "forecast_date", *_calendar("forecast_date"), "lag1", "lag7"))


def chunk_seconds(rows: int, early: float, late: float, rows_per_chunk: int = ROWS_PER_CHUNK) -> int:
    """Length of the time chunks of long series, from the times that the middle 90% of ``rows`` lie between.

    Even a SKU with all sales then has about ``rows_per_chunk`` rows in a chunk, and few chunk edges.
    """
    return max(3600, int((late - early) * rows_per_chunk / max(1.0, 0.9 * rows)))


def timestamp_series(events: DataFrame, chunk_seconds: int = 3600, partitions: int | None = None) -> DataFrame:
    """Per-(sku, created_at) units, shuffled once on (sku, time chunk ``_c``).

    The raw events are partitioned by SKU and chunk before aggregating, so the
    label windows that follow need no further shuffle and a best-selling SKU
    spreads over as many tasks as it has chunks.
    """
    return (spread(events.withColumn("_c", hour_chunk("created_at", chunk_seconds)), partitions, "sku", "_c")
            .groupBy("sku", "_c", "created_at").agg(F.sum("quantity").alias("quantity")))


def rolling_sales_label(series: DataFrame, partitions: int | None = None) -> DataFrame:
    """Seven-row rolling label: quantities of rows i-5 .. i+1, rows i-6 .. i+1 required."""
    return row_window_sum(series, "sku", [F.col("created_at").asc()], "quantity", -5, 1, -6, 1,
                          "target_sales", F.col("_c"), pre_partitioned=True, partitions=partitions).drop("_c")


def forward_sales_label(series: DataFrame, partitions: int | None = None) -> DataFrame:
    """Units over the next seven rows of the SKU's series; rows without seven are left out."""
    return row_window_sum(series, "sku", [F.col("created_at").asc()], "quantity", 1, 7, 0, 7,
                          "next7_sales", F.col("_c"), pre_partitioned=True, partitions=partitions).drop("_c")


INFO_ORDER = ["supplier_name", "unit_cost", "available_quantity", "trend_source",
              "trend_score", "avg_market_price"]


def backtest_features(events: DataFrame, offers: DataFrame, trends: DataFrame,
                      broadcast_info: bool, markup: float = 1.2,
                      chunk_seconds: int = 3600, partitions: int | None = None) -> DataFrame:
    """Labelled rows of the global sales model.

    Per-timestamp sales repeat once per offer x trend row of their SKU (or stay
    once with nulls), are labelled with the rolling label in (time, offer,
    trend) order, then get imputed features and calendar parts.  The events
    are shuffled once on (sku, chunk) and the label windows reuse that
    partitioning; ``broadcast_info`` says the offer x trend table was measured
    small enough to ship to every task, otherwise it is joined by shuffle.
    """
    info = (offers.where(F.col("sku").isNotNull())
            .select("sku", "supplier_name", "unit_cost", "available_quantity")
            .join(trends.where(F.col("sku").isNotNull())
                  .select("sku", "trend_source", "trend_score", "avg_market_price"), "sku", "left"))
    sales = timestamp_series(events, chunk_seconds, partitions)
    rows = sales.join(F.broadcast(info) if broadcast_info else info, "sku", "left")
    order = [F.col("created_at").asc()] + [F.col(c).asc_nulls_first() for c in INFO_ORDER]
    labelled = row_window_sum(rows, "sku", order, "quantity", -5, 1, -6, 1,
                              "target_sales", F.col("_c"), pre_partitioned=broadcast_info, partitions=partitions)
    return labelled.select(
        "sku", "created_at", "quantity", "supplier_name", "trend_source", "unit_cost",
        F.coalesce("available_quantity", F.lit(0.0)).alias("available_quantity"),
        F.coalesce("trend_score", F.lit(0.0)).alias("trend_score"),
        F.coalesce(F.col("avg_market_price"), F.col("unit_cost") * F.lit(markup)).alias("avg_market_price"),
        F.weekday("created_at").alias("day_of_week"),
        F.dayofmonth("created_at").alias("day_of_month"),
        "target_sales")


def split_flag(columns: list[str], test_share: float = TEST_SHARE, seed: int = SPLIT_SEED):
    """Seeded hash split: a row's side depends only on its values and the seed."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in columns])
    return F.pmod(h, F.lit(1_000_000)) < F.lit(int(round(test_share * 1_000_000)))


BACKTEST_COLUMNS = ["sku", "created_at", "quantity", "supplier_name", "trend_source", "unit_cost",
                    "available_quantity", "trend_score", "avg_market_price", "day_of_week",
                    "day_of_month", "target_sales"]


def backtest_split(features: DataFrame, test_share: float = TEST_SHARE,
                   seed: int = SPLIT_SEED) -> DataFrame:
    """Mark about ``test_share`` of the labelled rows as held out, reproducibly."""
    return features.withColumn("is_test", split_flag(BACKTEST_COLUMNS, test_share, seed))
