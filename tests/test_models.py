"""Per-SKU booster and global model: brute-force trees, invariants and held-out accuracy."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shelfcast.operators import backtest as BT
from shelfcast.operators import features as FE


def _brute_tree(x, g, lam, depth, max_depth, mcw=1.0, min_gain=1e-6):
    """Exact greedy regression tree on one group; returns a predict function."""
    G, H = g.sum(), float(len(g))
    best = (min_gain, None)
    if depth < max_depth:
        for f in range(x.shape[1]):
            col = x[:, f]
            miss = np.isnan(col)
            gm, hm = g[miss].sum(), float(miss.sum())
            vals = np.unique(col[~miss])
            for lo, hi in zip(vals[:-1], vals[1:]):
                left = ~miss & (col <= lo)
                gl, hl = g[left].sum(), float(left.sum())
                gr, hr = G - gm - gl, H - hm - hl
                score = G * G / (H + lam)
                right_gain = (gl * gl / (hl + lam) + (gr + gm) ** 2 / (hr + hm + lam) - score
                              if hl >= mcw and hr + hm >= mcw else -np.inf)
                left_gain = ((gl + gm) ** 2 / (hl + hm + lam) + gr * gr / (hr + lam) - score
                             if hl + hm >= mcw and hr >= mcw else -np.inf)
                gain = max(left_gain, right_gain)
                if gain > best[0] + 1e-9 * max(1.0, abs(best[0])):
                    best = (gain, (f, (lo + hi) / 2, hm > 0 and left_gain > right_gain))
    if best[1] is None:
        w = -G / (H + lam)
        return lambda rows: np.full(len(rows), w)
    f, thr, miss_left = best[1]
    col = x[:, f]
    go = np.where(np.isnan(col), miss_left, col < thr)
    left = _brute_tree(x[go], g[go], lam, depth + 1, max_depth)
    right = _brute_tree(x[~go], g[~go], lam, depth + 1, max_depth)

    def predict(rows):
        c = rows[:, f]
        to_left = np.where(np.isnan(c), miss_left, c < thr)
        out = np.empty(len(rows))
        if to_left.any():
            out[to_left] = left(rows[to_left])
        if (~to_left).any():
            out[~to_left] = right(rows[~to_left])
        return out
    return predict


def _brute_boost(x, y, score_x, n_trees, eta=0.1, lam=1.0, max_depth=6):
    pred = np.full(len(y), y.mean())
    score = np.full(len(score_x), y.mean())
    for _ in range(n_trees):
        tree = _brute_tree(x, pred - y, lam, 0, max_depth)
        pred += eta * tree(x)
        score += eta * tree(score_x)
    return score


def _weekday_daily(spark, skus=6, days=120, noise=0.3):
    rng = np.random.default_rng(5)
    rows = []
    for s in range(skus):
        for d in range(days):
            day = dt.date(2024, 1, 1) + dt.timedelta(days=d)
            base = 12.0 if day.weekday() >= 5 else 3.0
            rows.append((f"S{s}", day, float(max(0.0, base + rng.normal(0, noise)))))
    rows += [("FLAT", dt.date(2024, 1, 1) + dt.timedelta(days=d), 5.0) for d in range(20)]
    return spark.createDataFrame(rows, "sku string, order_date date, quantity double")


def test_global_model_beats_mean_on_signal(spark):
    rng = np.random.default_rng(3)
    rows = []
    for i in range(3000):
        dow = int(rng.integers(0, 7))
        trend = float(rng.random())
        target = 20.0 * trend + (15.0 if dow >= 5 else 0.0) + rng.normal(0, 1)
        rows.append((f"S{i % 40}", dt.datetime(2024, 1, 1) + dt.timedelta(minutes=i), 1.0, "s",
                     "t", 10.0, float(rng.integers(0, 50)), trend, None, dow, int(rng.integers(1, 29)),
                     target))
    df = spark.createDataFrame(rows, "sku string, created_at timestamp_ntz, quantity double, "
                               "supplier_name string, trend_source string, unit_cost double, "
                               "available_quantity double, trend_score double, avg_market_price double, "
                               "day_of_week int, day_of_month int, target_sales double")
    split = FE.backtest_split(df)
    share = split.where("is_test").count() / 3000
    assert 0.15 < share < 0.25
    scored, checked = BT.fit_and_score(split, n_trees=30)
    mae = BT.holdout_mae(scored, checked).collect()[0]
    assert mae.holdout_rows == split.where("is_test").count()
    assert 0 <= mae.mae < mae.baseline_mae
    per = BT.per_sku_error(scored)
    assert per.agg(F.sum("holdout_rows")).collect()[0][0] == mae.holdout_rows


def test_global_model_is_fitted_on_bins_of_features_with_many_values(spark, monkeypatch):
    fitted = []

    class Counted(BT.GBTRegressor):
        def fit(self, vectors):
            fitted.append((vectors.count(), vectors.agg(F.sum("_weight")).first()[0]))
            return super().fit(vectors)

    monkeypatch.setattr(BT, "GBTRegressor", Counted)
    price = F.when(F.col("id") % 5 > 0, F.col("id") / 100)
    split = spark.range(4000).select(
        F.lit("A").alias("sku"), F.lit(dt.datetime(2024, 1, 1)).alias("created_at"), F.lit(24.0).alias("available_quantity"),
        F.lit(0.5).alias("trend_score"), price.alias("avg_market_price"), F.lit(0).alias("day_of_week"),
        F.lit(1).alias("day_of_month"), F.coalesce(price, F.lit(90.0)).alias("target_sales"), (F.col("id") % 7 == 0).alias("is_test"))
    scored, _ = BT.fit_and_score(split, n_trees=30)
    assert fitted[0][0] <= 64 and fitted[0][1] == split.where("not is_test").count()
    # Missing prices have a bin of their own, so their high sales do not mix with those of the lowest prices.
    error = scored.groupBy(F.isnull("avg_market_price").alias("missing")).agg(F.max(F.abs(F.col("actual_sales") - F.col("predicted_sales"))))
    assert all(worst < 6 for _, worst in error.collect())


def test_split_depends_only_on_values(spark, data_root):
    from shelfcast.plans import features
    a = features.backtest_split(spark, f"{data_root}/sf0.01")
    b = a.repartition(13)
    key = [F.col(c) for c in FE.BACKTEST_COLUMNS]
    left = a.groupBy(*key).agg(F.collect_set("is_test").alias("s"))
    assert left.where(F.size("s") > 1).count() == 0
    assert Counter(tuple(r) for r in a.collect()) == Counter(tuple(r) for r in b.collect())
    n = a.count()
    share = a.where("is_test").count() / n
    assert n < 10_000 or abs(share - 0.2) <= 0.01
