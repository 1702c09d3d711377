"""Hand-worked planning cases: thresholds, ties, nulls, rounding and fan-out.

All SKUs, suppliers and quantities below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from rawdata import line, write_tables
from shelfcast.operators import planning as PL
from shelfcast.plans import jobs, planning


@pytest.fixture(scope="module")
def shop(spark):
    """SKUs A..E with orders in January 2024, stock, offers and trends."""
    lines = [
        line(1, 1, "2024-01-01T09:00:00-05:00", "A", "4"),
        line(1, 2, "2024-01-01T10:00:00Z", "A ", "2"),          # trailing space: same SKU
        line(2, 1, "2024-01-10T23:30:00-05:00", "A", "2"),
        line(3, 1, "2024-01-02T08:00:00+00:00", "B", " 2 "),
        line(4, 1, "2024-01-03T08:00:00+00:00", "B", "x"),      # unreadable: counts as 0
        line(5, 1, "n/a", "A", "100"),                          # invalid time: skipped
        line(6, 1, "2024-02-30T10:00:00Z", "A", "100"),         # impossible date: skipped
        line(7, 1, "2024-01-05T10:00:00Z", None, "9"),          # no SKU: skipped
        line(8, 1, "2024-01-05T10:00:00Z", "a", "9"),           # other SKU (case matters)
    ]
    stock = [("main.csv", "A", "Alpha", "40", None), ("main.csv", "B", "Beta", "15", None),
             ("main.csv", "C", "Gamma", "0", None), ("main.csv", "D", "Delta", "1", None),
             ("notes.txt", "A", "Alpha", "0", None)]
    offers = [("acme.csv", "A", "100", "20", None), ("bolt.csv", "A", "0", "18", None),
              ("acme.csv", "B", "50", "30", None), ("acme.csv", " E", "10", "5", None),
              ("old.CSV", "A", "5", "1", None)]
    trends = [("t.csv", "A", "0.75", "30", 1), ("t.csv", "B", "0.74", "60", 2),
              ("t.csv", "E", "0.90", "25", 3)]
    return write_tables(spark, {"order_lines": lines, "stock_counts": stock,
                                "supplier_feed": offers, "trend_feed": trends})


def test_restock_rows(spark, shop):
    rows = sorted((r.sku, r.supplier_name, r.days_coverage, r.avg_daily_sales, r.days_sold)
                  for r in planning.restock_report(spark, shop).collect())
    assert rows == [("A", "acme", 10.0, 4.0, 2), ("A", "bolt", 10.0, 4.0, 2),
                    ("C", None, 0.0, 0.0, None)]


def test_coverage_boundaries(spark, shop):
    cov = {r.sku: r.days_coverage for r in planning.stock_coverage(spark, shop).collect()}
    assert cov["B"] == pytest.approx(15.0)     # exactly 15 is not restocked
    assert cov["D"] == pytest.approx(100.0)    # unsold stock divides by 0.01


def test_sourcing_order_and_ranks(spark, shop):
    rows = sorted((r.rank_no, r.sku, r.supplier_name, r.potential_margin)
                  for r in planning.sourcing_report(spark, shop).collect())
    assert rows == [(1, "E", "acme", 20.0), (2, "A", "bolt", 12.0)]


def test_actions_are_both_reports(spark, shop):
    actions = planning.inventory_actions(spark, shop).collect()
    labels = sorted((r.sku, r.action) for r in actions)
    assert labels == [("A", "Restock"), ("A", "Restock"), ("A", "Source New"),
                      ("C", "Restock"), ("E", "Source New")]
    restock_a = [r for r in actions if r.action == "Restock" and r.sku == "A"][0]
    assert restock_a.stock_available == 40.0 and restock_a.daily_sales_rate == 4.0


def test_planning_run_twice_replaces(spark, shop, scratch_dir):
    first = {r.table_name: r.rows_written for r in jobs.daily_planning_run(spark, shop, scratch_dir).collect()}
    second = {r.table_name: r.rows_written for r in jobs.daily_planning_run(spark, shop, scratch_dir).collect()}
    assert first == second == {"restock_recommendations": 3, "sourcing_recommendations": 2,
                               "final_inventory_actions": 5}
    assert spark.read.parquet(f"{scratch_dir}/final_inventory_actions").count() == 5


def test_master_data_refresh_counts(spark, shop, scratch_dir):
    report = {r.table_name: (r.rows_written, r.files)
              for r in jobs.master_data_refresh(spark, shop, scratch_dir).collect()}
    assert report == {"supplier_master": (4, 2), "my_stock": (4, 1), "trend_data": (3, 1)}


def test_buy_list_rules(spark):
    """Tags, imputed price, drops and half-to-even buy quantities; velocity cut 2.8."""
    skus = spark.createDataFrame([(s,) for s in "PQRSTUVW"], "sku string")
    trends = spark.createDataFrame(
        [("P", 0.1, 100.0), ("Q", 0.1, 100.0), ("S", 0.59, 100.0), ("T", 0.6, 100.0),
         ("U", 0.9, 100.0), ("V", 0.9, 100.0), ("W", 0.9, 100.0)],
        "sku string, trend_score double, avg_market_price double")
    offers = spark.createDataFrame(
        [("P", "s1", 5.0, 50.0), ("Q", "s1", 5.0, 95.0), ("R", "s1", 0.0, 10.0),
         ("S", "s1", 5.0, 90.0), ("T", "s1", 5.0, 99.0), ("U", "s1", 5.0, 100.0),
         ("W", "s1", 5.0, None)],
        "sku string, supplier_name string, available_quantity double, unit_cost double")
    stock = spark.createDataFrame([("P", 100.0), ("R", 10.0), ("S", 0.0), ("T", 50.0),
                                   ("U", 0.0), ("V", 0.0), ("W", 0.0)], "sku string, on_hand double")
    velocity = spark.createDataFrame([("P", 10.0), ("Q", 3.0), ("R", 2.0), ("S", 1.0)],
                                     "sku string, units_per_day double")
    cut = spark.createDataFrame([(2.8,)], "velocity_cut double")
    forecast = spark.createDataFrame(
        [("P", 300.5), ("Q", 90.5), ("R", 60.0), ("S", 30.0), ("T", 5.0), ("U", 5.0),
         ("V", 5.0), ("W", 5.0)], "sku string, forecast_30d double")
    cands = PL.buy_candidates(skus, trends, PL.cheapest_offer(offers), stock, velocity, cut)
    got = {r.sku: (r.recommend_reason, r.buy_qty, r.avg_market_price)
           for r in PL.buy_list(cands, forecast).collect()}
    assert got == {"P": ("FAST & HIGH_MARGIN", 270.0, 100.0),
                   "Q": ("FAST_SELLER", 112.0, 100.0),
                   "R": ("HIGH_MARGIN", 0.0, pytest.approx(12.0)),
                   "T": ("FAST_SELLER", 0.0, 100.0)}


def test_cheapest_offer_ties_and_null_costs(spark):
    offers = spark.createDataFrame(
        [("X", "b", 5.0, 10.0), ("X", "a", 1.0, 10.0), ("X", "a", 9.0, 10.0), ("X", "c", 9.0, None),
         ("Y", "z", 3.0, None), ("Y", "y", 4.0, None), (None, "q", 1.0, 1.0)],
        "sku string, supplier_name string, available_quantity double, unit_cost double")
    got = sorted(tuple(r) for r in PL.cheapest_offer(offers).collect())
    assert got == [("X", "a", 9.0, 10.0), ("Y", "y", 4.0, None)]


def test_run_time_shared_by_buy_list_rows(spark, data_root, scratch_dir):
    stamp = dt.datetime(2024, 7, 1, 12, 0, tzinfo=dt.timezone.utc)
    buy = jobs.forecast_buy_list(spark, f"{data_root}/sf0.001", scratch_dir, run_time=stamp)
    rows = buy.collect()
    assert rows and {r.created_at for r in rows} == {rows[0].created_at}
    assert all(r.buy_qty >= 0 and r.buy_qty == round(r.buy_qty) for r in rows)
    assert all(r.forecast_30d >= 0 for r in rows)
    csv = spark.read.option("header", True).csv(f"{scratch_dir}/smart_forecast_xgb_csv")
    assert csv.count() == len(rows)
