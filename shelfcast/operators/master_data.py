"""Supplier offers, own stock and market trends, loaded from rows of their files.

Each feed arrives as rows tagged with the file they came from.  Only ``.csv``
files count (case-sensitive), as the shop's upload convention requires; the
file name less its last extension names the supplier, stock location or trend
source.  Numbers are read with the package's lenient rules.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.parsing import (
    clean_text_key, file_stem, is_csv_file, is_decimal_text, parse_decimal, parse_decimal_or_zero,
)


def supplier_offers(feed: DataFrame) -> DataFrame:
    """Typed offer table: one row per offer row of a ``.csv`` supplier file."""
    return (feed.where(is_csv_file("file_name"))
            .select(clean_text_key("sku").alias("sku"),
                    parse_decimal_or_zero("available_quantity").alias("available_quantity"),
                    parse_decimal("unit_cost").alias("unit_cost"),
                    F.col("lead_time_days"),
                    file_stem("file_name").alias("supplier_name"),
                    F.lit("supplier").alias("source")))


def stock_rows(feed: DataFrame) -> DataFrame:
    """Typed stock table: one row per row of a ``.csv`` stock file, never summed."""
    return (feed.where(is_csv_file("file_name"))
            .select(clean_text_key("sku").alias("sku"),
                    F.col("product_name"),
                    parse_decimal_or_zero("on_hand").alias("on_hand"),
                    F.col("bin"),
                    file_stem("file_name").alias("stock_source"),
                    F.lit("my_stock").alias("source")))


def trend_rows(feed: DataFrame) -> DataFrame:
    """Typed trend table holding trend rows only (no stock rows are mixed in)."""
    return (feed.where(is_csv_file("file_name"))
            .select(clean_text_key("sku").alias("sku"),
                    parse_decimal("trend_score").alias("trend_score"),
                    parse_decimal("avg_market_price").alias("avg_market_price"),
                    F.col("search_volume"),
                    file_stem("file_name").alias("trend_source"),
                    F.lit("trend_data").alias("source")))


def _issues(feed: DataFrame, table_name: str, numeric: dict[str, str]) -> DataFrame:
    csv = is_csv_file("file_name")
    checks = [F.when(~csv, F.lit("ignored_file")),
              F.when(csv & clean_text_key("sku").isNull(), F.lit("no_sku"))]
    checks += [F.when(csv & ~is_decimal_text(column), F.lit(issue))
               for column, issue in numeric.items()]
    return (feed.select("file_name", F.explode(F.filter(F.array(*checks), lambda x: x.isNotNull()))
                        .alias("issue"))
            .withColumn("table_name", F.lit(table_name)))


def master_data_issues(supplier_feed: DataFrame, stock_feed: DataFrame,
                       trend_feed: DataFrame) -> DataFrame:
    """Rows per (feed, issue): ignored files, missing SKUs and unreadable numbers."""
    parts = [
        _issues(supplier_feed, "supplier_feed", {"available_quantity": "bad_available_quantity",
                                                 "unit_cost": "bad_unit_cost"}),
        _issues(stock_feed, "stock_counts", {"on_hand": "bad_on_hand"}),
        _issues(trend_feed, "trend_feed", {"trend_score": "bad_trend_score",
                                           "avg_market_price": "bad_avg_market_price"}),
    ]
    return (reduce(DataFrame.unionByName, parts)
            .groupBy("table_name", "issue")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.countDistinct("file_name").alias("files")))
