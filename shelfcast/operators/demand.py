"""Demand aggregates over the order history: daily sales, summaries and velocity.

Every aggregate is keyed on ``sku`` plus a time grain and runs as a partial
(map-side) aggregation followed by one shuffle, so a best seller holding a large
share of all lines is pre-combined in each task before it reaches a reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.ranking import approx_quantile, exact_quantile

VELOCITY_DAYS = 30
FAST_QUANTILE = 0.6
MIN_SELLING_DAYS = 3


def daily_sales(events: DataFrame) -> DataFrame:
    """Units and counted lines per (sku, order_date); days without rows are absent."""
    return (events.groupBy("sku", F.to_date("created_at").alias("order_date"))
            .agg(F.sum("quantity").alias("quantity"),
                 F.count(F.lit(1)).alias("lines")))


def sales_summary(daily: DataFrame) -> DataFrame:
    """Average daily sales and selling days per SKU, over days that have rows."""
    return (daily.groupBy("sku")
            .agg(F.avg("quantity").alias("avg_daily_sales"),
                 F.count(F.lit(1)).alias("days_sold"),
                 F.sum("quantity").alias("total_quantity"),
                 F.min("order_date").alias("first_date"),
                 F.max("order_date").alias("last_date")))


def sales_per_timestamp(events: DataFrame) -> DataFrame:
    """Units per SKU at each exact order time (the grain of the global model)."""
    return events.groupBy("sku", "created_at").agg(F.sum("quantity").alias("quantity"))


def latest_time(times: DataFrame) -> DataFrame:
    """One row: the latest valid order time and how many rows had a valid time."""
    return times.agg(F.max("created_at").alias("latest_created_at"),
                     F.count(F.lit(1)).alias("rows_considered"))


def velocity(events: DataFrame, times: DataFrame, days: int = VELOCITY_DAYS) -> DataFrame:
    """Units per day over the last ``days`` days of the history, per SKU sold then.

    The window ends at the latest order time of the whole history (not the
    clock) and starts ``days`` days earlier, inclusive; the denominator is the
    fixed ``days``.  The one-row anchor is broadcast to every task.
    """
    anchor = times.agg(F.max("created_at").alias("_latest"))
    start = F.col("_latest") - F.make_dt_interval(F.lit(days))
    return (events.crossJoin(F.broadcast(anchor))
            .where(F.col("created_at") >= start)
            .groupBy("sku")
            .agg((F.sum("quantity") / F.lit(float(days))).alias("units_per_day")))


def velocity_cut(velocities: DataFrame, q: float = FAST_QUANTILE) -> DataFrame:
    """Exact q-quantile of units per day across SKUs: columns velocity_cut, skus."""
    return (exact_quantile(velocities, "units_per_day", q)
            .select(F.col("value").alias("velocity_cut"), F.col("n").alias("skus")))


def approx_velocity_cut(velocities: DataFrame, q: float = FAST_QUANTILE,
                        accuracy: int = 10000) -> DataFrame:
    """Sketch-based q-quantile of units per day, for catalogues of any size."""
    return (approx_quantile(velocities, "units_per_day", q, accuracy)
            .select(F.col("value").alias("velocity_cut"), F.col("n").alias("skus")))


def fast_movers(velocities: DataFrame, cut: DataFrame) -> DataFrame:
    """SKUs whose recent units per day reach the cut (equality counts)."""
    return (velocities.crossJoin(F.broadcast(cut.select("velocity_cut")))
            .where(F.col("units_per_day") >= F.col("velocity_cut"))
            .select("sku", "units_per_day", "velocity_cut"))


def weekday_profile(daily: DataFrame) -> DataFrame:
    """Units per SKU and weekday (Monday = 0) with the selling days behind them."""
    return (daily.groupBy("sku", F.weekday("order_date").alias("weekday"))
            .agg(F.sum("quantity").alias("quantity"),
                 F.count(F.lit(1)).alias("selling_days"))
            .withColumn("avg_per_selling_day", F.col("quantity") / F.col("selling_days")))


def monthly_sales(daily: DataFrame) -> DataFrame:
    """Units, counted lines and selling days per SKU and calendar month."""
    return (daily.groupBy("sku", F.trunc("order_date", "month").alias("month"))
            .agg(F.sum("quantity").alias("quantity"),
                 F.sum("lines").alias("lines"),
                 F.count(F.lit(1)).alias("selling_days")))


def demand_profile(summary: DataFrame, velocities: DataFrame, cut: DataFrame,
                   min_days: int = MIN_SELLING_DAYS) -> DataFrame:
    """Lifetime sales, recent velocity and fast/forecastable flags per selling SKU."""
    upd = F.coalesce(F.col("units_per_day"), F.lit(0.0))
    return (summary.join(velocities, "sku", "left")
            .crossJoin(F.broadcast(cut.select("velocity_cut")))
            .select("sku", "avg_daily_sales", "days_sold", "total_quantity",
                    "first_date", "last_date",
                    upd.alias("units_per_day"),
                    F.coalesce(upd >= F.col("velocity_cut"), F.lit(False)).alias("is_fast"),
                    (F.col("days_sold") >= min_days).alias("forecastable")))


def forecastable(summary: DataFrame, min_days: int = MIN_SELLING_DAYS) -> DataFrame:
    """SKUs with at least ``min_days`` selling days, the ones that get a model."""
    return (summary.where(F.col("days_sold") >= min_days)
            .select("sku", F.col("days_sold").alias("days"), "last_date", "total_quantity"))
