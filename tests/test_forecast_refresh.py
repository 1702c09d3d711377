"""Stored forecasts: only changed SKUs are fitted, and the result equals forecasting all anew."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfcast.plans import jobs
from tests.rawdata import line, write_tables

EVENTS = "sku string, created_at timestamp_ntz, quantity double"


def days(sku, *quantities, first=1):
    return [(sku, dt.datetime(2024, 1, 1) + dt.timedelta(first + i), float(q)) for i, q in enumerate(quantities)]


def states(report):
    return {row.sku: row.state for row in report.collect()}


def test_each_model_is_stored_once(spark, scratch_dir):
    def refresh(rows):
        jobs.refresh_forecasts(spark, spark.createDataFrame(rows, EVENTS), scratch_dir)
        return Counter(row.sku for row in spark.read.parquet(f"{scratch_dir}/models").where("tree < 0").collect())

    old = days("same", 1, 2, 3) + days("later", 1, 2, 3, 4, 5, 6)
    assert refresh(old + days("edited", 5, 5, 5)) == {"same": 1, "later": 1, "edited": 1}
    assert refresh(old[:-1] + days("later", 9, first=6) + days("edited", 5, 6, 5)) == {"same": 1, "later": 1, "edited": 2}
    assert refresh(old + days("edited", 5, 6, 7)) == {"same": 1, "later": 1, "edited": 2}


def test_past_forecasts_see_only_earlier_sales(spark, scratch_dir):
    def sales(later):
        start = dt.date(2024, 1, 1)
        rows = [line(i, 1, f"{start + dt.timedelta(i)}T10:00:00Z", "A", "2") for i in range(0, 120, 2)]
        rows += [line(500 + i, 1, f"{start + dt.timedelta(i)}T10:00:00Z", "B b", "1") for i in (3, 4, 5)]
        rows += [line(900, 1, "2024-04-29T12:00:00Z", None, "1"), line(901, 1, "2024-04-01T09:00:00Z", "A", str(later))]
        return write_tables(spark, {"order_lines": rows})

    found = {(str(r.cutoff), r.sku): r for r in jobs.forecast_horizon_backtest(spark, sales(0), scratch_dir).collect()}
    assert set(found) == {(cutoff, sku) for cutoff in ("2024-03-31", "2024-03-01", "2024-01-31") for sku in ("A", "B b")}
    row = found["2024-03-31", "A"]
    assert (str(row.last_date), row.actual_30d, row.naive_30d) == ("2024-03-29", 30.0, 30.0)
    assert row.forecast_30d == pytest.approx(60.0)  # two units on each of 30 days, as days without sales are unknown
    assert (found["2024-01-31", "B b"].actual_30d, found["2024-01-31", "B b"].naive_30d) == (0.0, 3.0)
    errors = spark.read.parquet(f"{scratch_dir}/horizon_errors").orderBy("cutoff").collect()
    assert [(r.skus, r.naive_mae) for r in errors] == [(2, 1.5)] * 3
    again = {(str(r.cutoff), r.sku): r for r in jobs.forecast_horizon_backtest(spark, sales(7)).collect()}
    assert again["2024-03-31", "A"].actual_30d == 37.0
    assert all(again[key].forecast_30d == row.forecast_30d and again[key].naive_30d == row.naive_30d for key, row in found.items())
