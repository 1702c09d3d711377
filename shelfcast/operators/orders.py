"""Typing, validation and de-duplication of the stored order history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.functions.parsing import (
    clean_text_key, parse_decimal, parse_decimal_or_zero, parse_money, parse_wall_clock,
)

RAW_ORDER_COLUMNS = ["order_id", "line_no", "created_at", "customer_name", "product",
                     "sku", "quantity", "price", "total"]


def typed_order_lines(lines: DataFrame) -> DataFrame:
    """Type every field of the stored order lines and tag the first failed check.

    One row per input row.  ``issue`` is ``bad_time`` (no valid ISO-8601 time),
    else ``no_sku``, else ``bad_quantity``, else null.
    """
    created = parse_wall_clock("created_at")
    sku = clean_text_key("sku")
    qty = parse_decimal("quantity")
    typed = lines.select(
        "order_id", "line_no",
        created.alias("created_at"),
        F.to_date(created).alias("order_date"),
        "customer_name", "product",
        sku.alias("sku"),
        qty.alias("quantity"),
        parse_money("price").alias("price"),
        parse_money("total").alias("total"),
    )
    issue = (F.when(F.col("created_at").isNull(), F.lit("bad_time"))
             .when(F.col("sku").isNull(), F.lit("no_sku"))
             .when(F.col("quantity").isNull(), F.lit("bad_quantity")))
    return typed.withColumn("issue", issue)


def _is_text(lines: DataFrame, name: str) -> bool:
    return isinstance(lines.schema[name].dataType, T.StringType)


def _order_time(lines: DataFrame) -> Column:
    """``created_at`` as a wall-clock time, whether stored as text or already typed."""
    return parse_wall_clock("created_at") if _is_text(lines, "created_at") else F.col("created_at")


def sales_events(lines: DataFrame) -> DataFrame:
    """Demand events: (sku, created_at, quantity) for rows with a SKU and a valid time.

    Takes the stored text lines and the typed lines of the order ingest alike.
    Unreadable quantities count as 0, returns stay negative and repeated rows
    all count, as the demand reports require.
    """
    quantity = (parse_decimal_or_zero("quantity") if _is_text(lines, "quantity")
                else F.coalesce(F.col("quantity").cast("double"), F.lit(0.0)))
    return (lines
            .select(clean_text_key("sku").alias("sku"), _order_time(lines).alias("created_at"),
                    quantity.alias("quantity"))
            .where(F.col("sku").isNotNull() & F.col("created_at").isNotNull()))


def valid_order_times(lines: DataFrame) -> DataFrame:
    """Wall-clock times of every row whose ``created_at`` is valid, SKU or not."""
    return (lines.select(_order_time(lines).alias("created_at"))
            .where(F.col("created_at").isNotNull()))


def dedup_order_lines(lines: DataFrame, partitions: int) -> DataFrame:
    """One row per distinct stored row; nulls compare equal, text compares exactly.

    Orders are dealt over ``partitions`` tasks first, so that each holds the distinct
    rows of its own orders alone.
    """
    return lines.select(*RAW_ORDER_COLUMNS).repartition(partitions, "order_id").dropDuplicates(RAW_ORDER_COLUMNS)


def repeated_orders(lines: DataFrame) -> DataFrame:
    """Orders with some line number stored twice or more, with row and version counts.

    The rows are shuffled once on ``order_id``; the three aggregation levels
    below all reuse that partitioning.  Orders hold a handful of lines, so the
    key cannot be hot.
    """
    rows = lines.select(*RAW_ORDER_COLUMNS).repartition("order_id")
    versions = rows.groupBy(*RAW_ORDER_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    per_line = (versions.groupBy("order_id", "line_no")
                .agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("versions")))
    return (per_line.groupBy("order_id")
            .agg(F.sum("rows").alias("line_rows"),
                 F.sum("versions").alias("distinct_rows"),
                 F.count(F.lit(1)).alias("distinct_lines"),
                 F.max("rows").alias("_most"))
            .where(F.col("_most") >= 2)
            .select("order_id", F.col("line_rows").cast("bigint"),
                    F.col("distinct_rows").cast("bigint"),
                    F.col("distinct_lines").cast("bigint")))
