"""Incremental reports run as streams over the raw tables.

Each function streams a raw table from the data folder (one file or a folder of
them, oldest first), runs the streaming query until everything available has
been processed, and returns the report as its sink holds it afterwards.
Checkpoints and sinks go to a fresh folder below the shared checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfcast.operators import master_data as M
from shelfcast.plans.planning import COVERAGE_CTE
from shelfcast.session import fresh_folder
from shelfcast.sources import order_history, sinks, tables
from shelfcast.streaming import reports as R


def _finish(query: StreamingQuery) -> None:
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def _files(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    """Folder and name pattern of a table's files: it is a folder of them or a single one."""
    path = tables.table_path(data_dir, name)
    return (path, "*") if sinks.is_folder(spark, path) else (data_dir, f"{name}.parquet")


def _lines(spark: SparkSession, data_dir: str):
    return R.order_line_stream(spark, *_files(spark, data_dir, "order_lines"))


def _pages(spark: SparkSession, data_dir: str):
    return R.order_page_stream(spark, *_files(spark, data_dir, "order_pages"))


def stream_daily_sku_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily units per SKU kept current while order lines stream in."""
    work = fresh_folder(spark, "stream-daily-sales")
    _finish(R.start_daily_sales(_lines(spark, data_dir), f"{work}/sink", f"{work}/checkpoint"))
    return R.current_daily_sales(spark, f"{work}/sink")


def stream_sku_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average daily sales and selling days per SKU kept current while lines stream in."""
    work = fresh_folder(spark, "stream-sku-summary")
    _finish(R.start_sku_summary(_lines(spark, data_dir), f"{work}/sink", f"{work}/checkpoint"))
    return R.current_sku_summary(spark, f"{work}/sink")


def stream_sku_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent 30-day units per day per SKU maintained while lines stream in."""
    work = fresh_folder(spark, "stream-velocity")
    _finish(R.start_velocity(_lines(spark, data_dir), f"{work}/sink", f"{work}/checkpoint"))
    return R.current_velocity(spark, f"{work}/sink")


def stream_coverage_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock rows under 15 days of cover, kept current while sales stream in."""
    work = fresh_folder(spark, "stream-coverage")
    stock = M.stock_rows(tables.stock_counts(spark, data_dir)).persist()
    _finish(R.start_coverage_alerts(_lines(spark, data_dir), stock, f"{work}/sink",
                                    f"{work}/checkpoint"))
    stock.unpersist()
    return R.current_coverage_alerts(spark, f"{work}/sink")


STREAM_COVERAGE_ALERTS_SQL = f"""WITH {COVERAGE_CTE}
SELECT sku, stock_source, on_hand, avg_daily_sales, days_sold, days_coverage FROM coverage
WHERE days_coverage < 15"""


def stream_order_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines with re-appended copies dropped as they stream in."""
    work = fresh_folder(spark, "stream-dedup")
    _finish(R.start_order_dedup(_lines(spark, data_dir), f"{work}/sink", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/sink")


def stream_ingest_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-run extract monitoring updated while pages stream in."""
    work = fresh_folder(spark, "stream-run-report")
    _finish(R.start_run_report(_pages(spark, data_dir), f"{work}/sink", f"{work}/checkpoint"))
    return R.current_run_report(spark, f"{work}/sink")


def order_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order history after merging streamed pages run by complete run."""
    work = fresh_folder(spark, "stream-order-ingest")
    _finish(R.start_order_ingest(_pages(spark, data_dir), f"{work}/history", f"{work}/checkpoint"))
    return order_history.history_lines(spark, f"{work}/history")
