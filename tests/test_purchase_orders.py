"""Purchase orders and stock-out dates on hand-worked cases; all SKUs and suppliers are invented."""

from __future__ import annotations

import datetime as dt
import random

from shelfcast.operators import planning as PL

STOCK = "sku string, on_hand double"
SUMMARY = "sku string, avg_daily_sales double, days_sold long, total_quantity double"
OFFERS = "sku string, supplier_name string, available_quantity double, unit_cost double"


def needs_of(spark, stock, summary):
    found = PL.restock_needs(spark.createDataFrame(stock, STOCK), spark.createDataFrame(summary, SUMMARY))
    return {row.sku: row.sku_need for row in found.collect()}


def test_needs_are_exact_and_whole(spark):
    stock = [("thirds", 0.0), ("two rows", 3.0), ("two rows", 4.5), ("enough", 15.0), ("unsold", 0.1), ("unsold plenty", 1.0),
             ("owed", -2.0), ("returned", 5.0), (None, 0.0)]
    summary = [("thirds", 7 / 3, 3, 7.0), ("two rows", 1.0, 2, 2.0), ("enough", 1.0, 9, 9.0), ("owed", 0.0, 4, 0.0),
               ("returned", -1.0, 1, -1.0)]
    assert needs_of(spark, stock, summary) == {
        "thirds": 70.0, "two rows": 23.0, "enough": 0.0, "unsold": 1.0, "unsold plenty": 0.0, "owed": 3.0, "returned": 0.0}


def test_orders_go_to_the_cheapest_suppliers_first(spark):
    needs = spark.createDataFrame([("A", 20.0), ("B", 5.0), ("C", 0.0), ("D", 9.0)], "sku string, sku_need double")
    offers = spark.createDataFrame([
        ("A", "zeta", 8.9, 1.0), ("A", "acme", 4.0, 1.0), ("A", "acme", 50.0, 3.0), ("A", "beta", 100.0, 2.0),
        ("A", "free", None, 0.5), ("A", "gone", 0.9, 0.5), ("A", "unknown", 9.0, None), ("B", "acme", 3.0, 2.0),
        ("B", "acme", 4.0, 2.0), ("C", "acme", 5.0, 1.0), (None, "acme", 5.0, 1.0)], OFFERS)
    orders = PL.purchase_orders(needs, offers)
    assert sorted((r.sku, r.supplier_name, r.order_qty, r.line_cost) for r in orders.collect()) == [
        ("A", "acme", 4.0, 4.0), ("A", "beta", 8.0, 16.0), ("A", "zeta", 8.0, 8.0), ("B", "acme", 4.0, 8.0)]
    assert sorted(map(tuple, PL.unmet_needs(needs, orders).collect())) == [("B", 5.0, 4.0, 1.0), ("D", 9.0, 0.0, 9.0)]


def test_orders_add_up_to_the_need_or_to_all_usable_stock(spark):
    draw = random.Random(2)
    needs = {f"S{i}": float(draw.randint(0, 60)) for i in range(60)}
    offers = [(sku, f"supplier {j}", draw.choice([0.0, 0.5, 7.0, 12.7, 30.0]), draw.choice([None, 1.0, 1.5, 2.0]))
              for sku in needs for j in range(draw.randint(0, 5))]
    orders = PL.purchase_orders(spark.createDataFrame(list(needs.items()), "sku string, sku_need double"),
                                spark.createDataFrame(offers, OFFERS)).collect()
    for sku, need in needs.items():
        usable = sum(int(units) for own, _, units, cost in offers if own == sku and cost is not None)
        assert sum(row.order_qty for row in orders if row.sku == sku) == min(need, usable)


def test_stock_runs_out_on_the_first_empty_day(spark):
    days = [dt.date(2024, 7, 1) + dt.timedelta(i) for i in range(4)]
    daily = [(sku, day, 2.0) for sku in ("lasts", "ends", "empty", "not stocked") for day in days]
    stock = spark.createDataFrame([("lasts", 9.0), ("ends", 1.0), ("ends", 3.0), ("empty", -1.0), ("no demand", 5.0)], STOCK)
    found = PL.stockout_forecast(
        spark.createDataFrame(daily, "sku string, forecast_date date, predicted_qty double"), stock).collect()
    left = {sku: [r.projected_stock for r in sorted(found, key=lambda r: r.forecast_date) if r.sku == sku]
            for sku in {r.sku for r in found}}
    assert left == {"lasts": [7.0, 5.0, 3.0, 1.0], "ends": [2.0, 0.0, 0.0, 0.0], "empty": [0.0] * 4}
    assert {(r.sku, r.stockout_date) for r in found} == {("lasts", None), ("ends", days[1]), ("empty", days[0])}
