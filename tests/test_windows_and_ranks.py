"""Chunked row windows, distributed ranks and quantiles against brute force."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rawdata import line, write_tables
from shelfcast import session
from shelfcast.operators import features as FE
from shelfcast.operators.ranking import dense_order_rank, exact_quantile, with_rows_before
from shelfcast.operators.sequence import hour_chunk, row_window_sum
from shelfcast.plans import features, ingest

T0 = dt.datetime(2024, 1, 1)


def brute_window(pdf, sum_from, sum_to, need_from, need_to):
    out = []
    for sku, grp in pdf.sort_values(["sku", "created_at"]).groupby("sku", sort=False):
        q = grp["quantity"].to_list()
        ts = grp["created_at"].to_list()
        for i in range(len(q)):
            if i + need_from < 0 or i + need_to > len(q) - 1:
                continue
            lo, hi = max(0, i + sum_from), min(len(q) - 1, i + sum_to)
            out.append((sku, ts[i], q[i], float(sum(q[lo:hi + 1]))))
    return sorted(out)


def series_frame(spark, rows):
    pdf = pd.DataFrame(rows, columns=["sku", "created_at", "quantity"])
    return pdf, spark.createDataFrame(pdf, "sku string, created_at timestamp_ntz, quantity double")


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["hot", "a", "b"]), st.integers(0, 400),
                          st.integers(-2, 9)), min_size=0, max_size=120, unique_by=lambda r: (r[0], r[1])),
       st.sampled_from([(-5, 1, -6, 1), (1, 7, 0, 7), (-2, 2, -2, 2)]),
       st.sampled_from([60, 600, 7200]))
def test_row_window_matches_brute_force(spark, rows, offsets, chunk_seconds):
    data = [(s, T0 + dt.timedelta(minutes=m), float(q)) for s, m, q in rows]
    pdf, df = series_frame(spark, data)
    got = row_window_sum(df, "sku", [F.col("created_at").asc()], "quantity", *offsets, "out",
                         hour_chunk("created_at", chunk_seconds))
    have = sorted((r.sku, r.created_at, r.quantity, r.out) for r in got.collect())
    assert have == brute_window(pdf, *offsets)


def test_rolling_label_example(spark):
    """Quantities 1..9 keep rows 7 (label 35) and 8 (label 42); seven rows keep none."""
    rows = [("nine", T0 + dt.timedelta(hours=5 * i), float(i + 1)) for i in range(9)]
    rows += [("seven", T0 + dt.timedelta(hours=i), float(i + 1)) for i in range(7)]
    events = spark.createDataFrame(rows, "sku string, created_at timestamp_ntz, quantity double")
    got = sorted((r.sku, r.quantity, r.target_sales)
                 for r in FE.rolling_sales_label(FE.timestamp_series(events)).collect())
    assert got == [("nine", 7.0, 35.0), ("nine", 8.0, 42.0)]
    fwd = sorted((r.quantity, r.next7_sales)
                 for r in FE.forward_sales_label(FE.timestamp_series(events)).collect())
    assert fwd == [(1.0, 35.0), (2.0, 42.0)]


def test_split_and_seeds_examples(spark):
    daily = spark.createDataFrame(
        [("n9", dt.date(2024, 1, d), float(d)) for d in range(1, 10)]
        + [("n3", dt.date(2024, 1, d), float(d + 4)) for d in range(1, 4)]
        + [("n2", dt.date(2024, 1, d), float(d + 4)) for d in range(1, 3)],
        "sku string, order_date date, quantity double")
    rows = FE.daily_training_rows(daily)
    train = {r.sku: r.n for r in rows.where("is_train").groupBy("sku").count()
             .withColumnRenamed("count", "n").collect()}
    assert train == {"n9": 7, "n3": 2}
    seeds = {r.sku: (r.lag1, r.lag7) for r in FE.forecast_seeds(rows).collect()}
    assert seeds == {"n9": (9.0, 3.0), "n3": (7.0, 7.0)}
    cal = FE.forecast_calendar(FE.forecast_seeds(rows)).where("sku = 'n9'").orderBy("forecast_date").collect()
    assert len(cal) == 30 and cal[0].forecast_date == dt.date(2024, 1, 10)
    assert cal[0].dow == 2 and cal[-1].forecast_date == dt.date(2024, 2, 8)


@pytest.mark.parametrize("n", [0, 1, 2, 4, 7, 50, 333])
def test_exact_quantile_matches_numpy(spark, n):
    rnd = random.Random(n)
    values = [float(rnd.choice([0, 1, 1, 2, 3, 10, rnd.random()])) for _ in range(n)]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "v double")
    row = exact_quantile(df, "v", 0.6, partitions=3).collect()[0]
    assert row.n == n
    if n == 0:
        assert row.value is None
    else:
        assert row.value == pytest.approx(float(np.quantile(values, 0.6)))


@pytest.mark.parametrize("partitions", [3, 16])
def test_quantiles_and_ranks_over_many_distinct_values(spark, partitions):
    values = spark.range(60_000, numPartitions=7).select(
        (F.pmod(F.xxhash64("id"), F.lit(10 ** 9)) / 1000).alias("v"))
    for q in (0.1, 0.6, 0.99):
        expected = values.agg(F.percentile("v", q)).first()[0]
        assert exact_quantile(values, "v", q, partitions).first().value == pytest.approx(expected)
    ranked = dense_order_rank(values, [F.col("v").desc()], ["v"], partitions=partitions).toPandas()
    assert (ranked["rank_no"] == ranked["v"].rank(method="min", ascending=False)).all()


def test_exact_quantile_reference_case(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "v double")
    assert exact_quantile(df, "v", 0.6).collect()[0].value == pytest.approx(2.8)


def test_rows_before_and_rank(spark):
    rnd = random.Random(7)
    rows = [(rnd.randint(0, 20), rnd.randint(0, 3)) for _ in range(300)]
    df = spark.createDataFrame(rows, "m int, t int")
    ranked = dense_order_rank(df, [F.col("m").desc(), F.col("t").desc()], ["m", "t"], partitions=4)
    pdf = pd.DataFrame(rows, columns=["m", "t"])
    expect = {}
    for m, t in set(rows):
        expect[(m, t)] = 1 + int(((pdf.m > m) | ((pdf.m == m) & (pdf.t > t))).sum())
    assert {(r.m, r.t): r.rank_no for r in ranked.collect()} == expect
    distinct = spark.createDataFrame([(i,) for i in range(57)], "k int")
    before = {r.k: r.rows_before for r in with_rows_before(distinct, [F.col("k").asc()],
                                                           partitions=5).collect()}
    assert before == {i: i for i in range(57)}


@pytest.mark.parametrize("report", [
    ingest.order_lines_dedup,
    features.forward_sales_label,
    features.rolling_sales_label,
    features.backtest_features,
    features.backtest_split,
])
def test_longer_tables_are_spread_over_more_tasks(spark, monkeypatch, report):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 50)
    rows = [line(i, 1, f"2024-03-{1 + i // 50:02d}T10:00:00Z", f"S{i % 50}", "1") for i in range(1000)]
    per_task = report(spark, write_tables(spark, {"order_lines": rows})).groupBy(F.spark_partition_id()).count()
    assert 0 < max(r["count"] for r in per_task.collect()) < 300


def test_long_series_are_cut_into_chunks_of_a_bounded_number_of_rows(spark):
    day = 86_400
    assert FE.chunk_seconds(1_000_000, 0, 900 * day) == 50 * day
    assert FE.chunk_seconds(10_000_000, 0, 9_000 * day) == 50 * day  # ten times as long a history
    assert FE.chunk_seconds(10**12, 0, 900 * day) == 3600
    # One sale an hour over years: with hourly chunks all rows were windowed again in one task.
    rows = [line(i, 1, f"{dt.datetime(2020, 1, 1) + dt.timedelta(hours=i)}".replace(" ", "T") + "Z", "A", "1") for i in range(3000)]
    series, partitions = features._series(spark, write_tables(spark, {"order_lines": rows}))
    assert series.select("_c").distinct().count() <= 2
    labels = FE.rolling_sales_label(series, partitions).collect()
    assert len(labels) == 2993 and {row.target_sales for row in labels} == {7.0}


def test_backtest_rows_are_cut_into_chunks_of_a_bounded_number_of_rows(spark, monkeypatch):
    found = []
    monkeypatch.setattr(FE, "backtest_features", lambda *args, chunk_seconds, **more: found.append(chunk_seconds))
    rows = [line(i, 1, f"20{20 + i}-01-01T00:00:00Z", "A", "1") for i in range(10)]
    features.backtest_rows(spark, write_tables(spark, {"order_lines": rows}))
    assert found[0] > 365 * 86_400
