"""Build small raw tables for tests and write them as a data folder."""

from __future__ import annotations

import os
import tempfile

from shelfcast.sources.tables import SCHEMAS


def write_tables(spark, tables: dict[str, list[tuple]], folder: str | None = None) -> str:
    """Write each table's rows as ``<folder>/<name>.parquet``; missing tables are empty."""
    folder = folder or tempfile.mkdtemp(prefix="run-")
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet"))
    return folder


def line(order_id, line_no, created_at, sku, quantity, price="10.00", total="10.00",
         customer="Test Person", product="Test product"):
    """One stored order line; all values are made up for the tests."""
    return (order_id, line_no, created_at, customer, product, sku, quantity, price, total)
