"""Published action lists and surplus stock; all SKUs and figures are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from shelfcast.operators import planning as PL

ACTIONS = "sku string, action string, days_coverage double, potential_margin double"


def test_changes_are_the_same_read_backwards(spark):
    old = spark.createDataFrame([("A", "Restock", 3.0, None), ("A", "Restock", 1.0, None), ("a", "Restock", 2.0, None),
                                 ("B", "Source New", None, 12.0), (None, "Restock", 1.0, None)], ACTIONS)
    new = spark.createDataFrame([("A", "Restock", 4.0, None), ("B", "Restock", 5.0, None), ("B", "Source New", None, 11.0),
                                 ("B", "Source New", None, 15.0)], ACTIONS)
    found = {tuple(row) for row in PL.plan_changes(old, new).collect()}
    assert found == {("A", "Restock", "kept", 2, 1, 1.0, 4.0, None, None), ("a", "Restock", "removed", 1, 0, 2.0, None, None, None),
                     ("B", "Restock", "added", 0, 1, None, 5.0, None, None),
                     ("B", "Source New", "kept", 1, 2, None, None, 12.0, 15.0)}
    swap = {"added": "removed", "removed": "added", "kept": "kept"}
    assert {tuple(row) for row in PL.plan_changes(new, old).collect()} == {
        (sku, action, swap[change], n, o, nc, oc, nm, om) for sku, action, change, o, n, oc, nc, om, nm in found}
    assert PL.plan_changes(old.limit(0), new.limit(0)).count() == 0


def test_surplus_is_exact_and_whole(spark):
    stock = [("spare", 30.0), ("spare", 10.0), ("just one", 38.0), ("short", 37.9), ("unsold", 2.5), ("returned", 1.0), (None, 90.0)]
    rates = [("spare", 1.0), ("just one", 1.0), ("short", 1.0), ("returned", -2.0)]
    offers = [("spare", 4.0), ("spare", 2.5), ("spare", None), ("unsold", None)]
    day = dt.date(2024, 1, 2)
    found = PL.overstock(spark.createDataFrame(stock, "sku string, on_hand double"),
                         spark.createDataFrame(rates, "sku string, units_per_day double"),
                         spark.createDataFrame(offers, "sku string, unit_cost double"),
                         spark.createDataFrame([("spare", day)], "sku string, order_date date"))
    assert {tuple(row) for row in found.collect()} == {
        ("spare", 40.0, 1.0, 3.0, 2.5, 7.5, day), ("just one", 38.0, 1.0, 1.0, None, None, None),
        ("unsold", 2.5, 0.0, 2.0, None, None, None), ("returned", 1.0, -2.0, 1.0, None, None, None)}
