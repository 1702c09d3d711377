"""The keyed order history: merges and compactions in any order end in the same table."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from shelfcast.plans import jobs
from shelfcast.sources.tables import SCHEMAS


def made_up_pages(seed: int) -> list[tuple]:
    """Invented pages of nine extract runs that repeat, edit and empty each other's orders."""
    draw = random.Random(seed)
    pages = []
    for run in range(1, 10):
        fetched = dt.datetime(2024, 6, 1) + dt.timedelta(hours=draw.choice([1, 1, 2, 3, 5]))
        for number in (1, 2):
            orders = [(order, "2024-05-30T10:00:00Z", "9.00", ("Ana", "Lee"),
                       [(f"item {run}", f"EDP-{line}", str(draw.randint(1, 9)), "4.50") for line in range(draw.randint(0, 3))])
                      for order in draw.choices(range(12), k=5)]
            pages.append((10 * run + number, run, number, "2024-05-30", "2024-05-31", fetched, 200, None, orders))
    return pages


@pytest.fixture(scope="module")
def pages(spark):
    return spark.createDataFrame(made_up_pages(4), SCHEMAS["order_pages"])


def rows(frame):
    return sorted(map(tuple, frame.collect()), key=repr)


def test_the_whole_run_replaces_extracted_orders_and_repeats_itself(spark, tmp_path):
    """Stored lines, pages and files are invented: order 2 was edited since, order 3 has lost its lines."""
    from rawdata import line, write_tables
    day = "2024-05-30T10:00:00Z"
    pages = [(1, 1, 1, "2024-05-30", "2024-05-31", dt.datetime(2024, 6, 1), 200, None,
              [(2, day, "9.00", None, [("item", "A", "4", "1.00")]), (3, day, "9.00", None, [])])]
    files = [(1, "my_stock", "shop.csv", "sku,Quantity On Hand\nA,30\nB,5\n"),
             (2, "supplier_lists", "acme.csv", "UnitCost,sku,AvailableQuantity\n2.5,A,10\n"),
             (3, "trend_data", "w22.csv", "sku,trend_score,avg_market_price\nA,0.9,20\n")]
    stored = [line(1, 1, day, "A", "2"), line(2, 1, day, "A", "100"), line(2, 1, day, "A", "100"), line(3, 1, day, "B", "50")]
    folder = write_tables(spark, {"order_lines": stored, "order_pages": pages, "feed_files": files})
    out = str(tmp_path)
    first = rows(jobs.extract_to_actions(spark, folder, out))
    assert first == [("A", None, 30.0, 6.0, 5.0, None, None, "Restock"), ("A", None, None, None, None, 0.9, 17.5, "Source New")]
    tables = ["supplier_master", "my_stock", "trend_data", "restock_recommendations", "sourcing_recommendations"]
    before = [rows(spark.read.parquet(f"{out}/{name}")) for name in tables]
    assert rows(jobs.extract_to_actions(spark, folder, out)) == first
    assert [rows(spark.read.parquet(f"{out}/{name}")) for name in tables] == before
