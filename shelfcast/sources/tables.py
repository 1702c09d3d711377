"""Declared schemas and readers for the raw input tables.

Each table is one Parquet dataset below a data folder (``<dir>/<name>.parquet``).
Reading with a declared schema keeps the types fixed whatever the files say
and lets Parquet prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ORDER_LINES_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("sku", T.StringType()),
    T.StructField("quantity", T.StringType()),
    T.StructField("price", T.StringType()),
    T.StructField("total", T.StringType()),
])

LINE_ITEM_TYPE = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("sku", T.StringType()),
    T.StructField("quantity", T.StringType()),
    T.StructField("price", T.StringType()),
])

API_ORDER_TYPE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("total_price", T.StringType()),
    T.StructField("customer", T.StructType([
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
    ])),
    T.StructField("line_items", T.ArrayType(LINE_ITEM_TYPE)),
])

ORDER_PAGES_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("slice_from", T.StringType()),
    T.StructField("slice_to", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("next_link", T.StringType()),
    T.StructField("orders", T.ArrayType(API_ORDER_TYPE)),
])

SUPPLIER_FEED_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("sku", T.StringType()),
    T.StructField("available_quantity", T.StringType()),
    T.StructField("unit_cost", T.StringType()),
    T.StructField("lead_time_days", T.StringType()),
])

STOCK_COUNTS_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("sku", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("on_hand", T.StringType()),
    T.StructField("bin", T.StringType()),
])

TREND_FEED_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("sku", T.StringType()),
    T.StructField("trend_score", T.StringType()),
    T.StructField("avg_market_price", T.StringType()),
    T.StructField("search_volume", T.LongType()),
])

FEED_FILES_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("folder", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("content", T.StringType()),
])

SCHEMAS = {
    "order_lines": ORDER_LINES_SCHEMA,
    "order_pages": ORDER_PAGES_SCHEMA,
    "slice_pages": ORDER_PAGES_SCHEMA,
    "supplier_feed": SUPPLIER_FEED_SCHEMA,
    "stock_counts": STOCK_COUNTS_SCHEMA,
    "trend_feed": TREND_FEED_SCHEMA,
    "feed_files": FEED_FILES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_lines")


def order_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_pages")


def supplier_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "supplier_feed")


def stock_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stock_counts")


def trend_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trend_feed")
