"""Restock, sourcing and buy-list rules over demand, stock, offers and trends.

The inputs on the right of each join (per-SKU summaries, offers, trends and
stock rows) are catalogue-sized; the planner and adaptive execution choose
between broadcast and sort-merge joins from their measured sizes.  Keys are
never null on a matching row: Spark equi-joins do not match null SKUs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.operators.demand import VELOCITY_DAYS
from shelfcast.operators.ranking import dense_order_rank

COVERAGE_DAYS = 15.0
ZERO_RATE = 0.01
MIN_MARGIN = 10.0
MIN_TREND = 0.75
TREND_THRESHOLD = 0.6
MIN_MARGIN_PCT = 0.15
SAFETY_DAYS = 7
MARKUP = 1.2
HORIZON_DAYS = 30


def stock_coverage(stock: DataFrame, summary: DataFrame, zero_rate: float = ZERO_RATE) -> DataFrame:
    """Days of cover for every stock row from average daily sales on selling days.

    Unsold stock gets an average of 0 (divided as ``zero_rate``) and a null
    ``days_sold``; negative stock gives negative cover.
    """
    rate = F.coalesce(F.col("avg_daily_sales"), F.lit(0.0))
    return (stock.join(summary.select("sku", "avg_daily_sales", "days_sold"), "sku", "left")
            .withColumn("avg_daily_sales", rate)
            .withColumn("days_coverage", F.col("on_hand") / F.when(rate == 0, F.lit(zero_rate))
                        .otherwise(rate)))


def restock_report(coverage: DataFrame, offers: DataFrame,
                   coverage_days: float = COVERAGE_DAYS) -> DataFrame:
    """Stock rows under ``coverage_days`` of cover, each joined to every offer for the SKU."""
    low = coverage.where(F.col("days_coverage") < coverage_days)
    offer_cols = offers.select("sku", "supplier_name",
                               F.col("available_quantity").alias("supplier_stock_qty"), "unit_cost")
    return (low.join(offer_cols, "sku", "left")
            .select("sku", "stock_source", "product_name", "on_hand", "avg_daily_sales",
                    "days_sold", "days_coverage", "supplier_name", "supplier_stock_qty",
                    "unit_cost"))


def restock_quantities(coverage: DataFrame, offers: DataFrame, target_days: int = HORIZON_DAYS,
                       coverage_days: float = COVERAGE_DAYS) -> DataFrame:
    """Whole units to order per low stock row to reach ``target_days`` of cover.

    The offer is the cheapest with stock; without one nothing is ordered.  The
    need is worked out in decimals, so 7 units in 3 days make 70 in 30, not 71.
    """
    offer = cheapest_offer(offers.where("available_quantity > 0"))
    idle = F.col("avg_daily_sales") == 0
    exact = "decimal(28,6)"
    units = F.when(idle, F.lit(ZERO_RATE)).otherwise(F.col("avg_daily_sales") * F.col("days_sold"))
    rows = (coverage.where(F.col("days_coverage") < coverage_days).join(offer, "sku", "left")
            .withColumn("_days", F.when(idle, F.lit(1)).otherwise(F.col("days_sold")).cast("decimal(9,0)"))
            .withColumn("_need", F.lit(target_days) * units.cast(exact) - F.col("on_hand").cast(exact) * F.col("_days")))
    whole = F.expr("_need div _days + if(_need % _days > 0, 1, 0)")
    ordered = F.when((F.col("_need") > 0) & F.col("available_quantity").isNotNull(), whole).otherwise(F.lit(0))
    return rows.select("sku", "stock_source", "on_hand", "avg_daily_sales", "days_coverage", "supplier_name",
                       "available_quantity", "unit_cost", ordered.cast("double").alias("order_qty"))


def restock_needs(stock: DataFrame, summary: DataFrame, target_days: int = HORIZON_DAYS,
                  coverage_days: float = COVERAGE_DAYS) -> DataFrame:
    """(sku, sku_need): whole units that bring each low SKU's summed stock to ``target_days`` of cover.

    SKUs with cover enough need 0.  As in ``restock_quantities`` the need is worked
    out in decimals from units sold and selling days, not from their rounded quotient.
    """
    exact = "decimal(28,6)"
    rows = (stock.where(F.col("sku").isNotNull()).groupBy("sku").agg(F.sum(F.col("on_hand").cast(exact)).alias("_stock"))
            .join(summary.select("sku", "avg_daily_sales", "days_sold", "total_quantity"), "sku", "left"))
    idle = F.coalesce("avg_daily_sales", F.lit(0.0)) == 0
    rate = F.when(idle, F.lit(ZERO_RATE)).otherwise(F.col("avg_daily_sales"))
    units = F.when(idle, F.lit(ZERO_RATE)).otherwise(F.col("total_quantity")).cast(exact)
    rows = (rows.withColumn("_low", F.col("_stock").cast("double") / rate < coverage_days)
            .withColumn("_days", F.when(idle, F.lit(1)).otherwise(F.col("days_sold")).cast("decimal(9,0)"))
            .withColumn("_short", F.lit(target_days) * units - F.col("_stock") * F.col("_days")))
    whole = F.expr("_short div _days + if(_short % _days > 0, 1, 0)")
    return rows.select("sku", F.when(F.col("_low") & (F.col("_short") > 0), whole).otherwise(F.lit(0))
                       .cast("double").alias("sku_need"))


def purchase_orders(needs: DataFrame, offers: DataFrame) -> DataFrame:
    """Split each SKU's need over its suppliers, cheapest first, within what each can ship.

    An offer is usable with a known cost and a whole unit or more; of a supplier's
    usable offers for a SKU only the cheapest counts.  What the cheaper offers ship
    is a running sum over the SKU's few suppliers, so each order follows from its
    own row.  Ties in cost go to the smaller supplier name.
    """
    usable = (offers.withColumn("_units", F.floor("available_quantity").cast("double"))
              .where(F.col("unit_cost").isNotNull() & (F.col("_units") >= 1)))
    best = Window.partitionBy("sku", "supplier_name").orderBy("unit_cost", F.col("available_quantity").desc())
    cheaper = Window.partitionBy("sku").orderBy("unit_cost", "supplier_name").rowsBetween(
        Window.unboundedPreceding, -1)
    shipped = F.coalesce(F.sum("_units").over(cheaper), F.lit(0.0))
    return (needs.where("sku_need > 0").join(usable, "sku")
            .withColumn("_place", F.row_number().over(best)).where("_place = 1")
            .withColumn("order_qty", F.least(F.col("_units"), F.col("sku_need") - shipped)).where("order_qty > 0")
            .select("supplier_name", "sku", "unit_cost", "order_qty",
                    (F.col("order_qty") * F.col("unit_cost")).alias("line_cost"), "sku_need"))


def overstock(stock: DataFrame, velocities: DataFrame, offers: DataFrame, daily: DataFrame) -> DataFrame:
    """SKUs with at least one unit more than recent demand uses up in 30 days and the safety days.

    ``surplus`` is worked out in decimals from the units sold, not from their rounded rate.
    ``tied_up`` values it at the lowest known cost, and is null where no offer names one.
    """
    exact = "decimal(28,6)"
    held = stock.where(F.col("sku").isNotNull()).groupBy("sku").agg(F.sum(F.col("on_hand").cast(exact)).alias("_stock"))
    sold = F.greatest((F.col("units_per_day") * VELOCITY_DAYS).cast(exact), F.lit(0).cast(exact))
    over = (held.join(velocities, "sku", "left").withColumn("units_per_day", F.coalesce("units_per_day", F.lit(0.0)))
            .withColumn("_over", F.col("_stock") * VELOCITY_DAYS - sold * (HORIZON_DAYS + SAFETY_DAYS))
            .withColumn("surplus", F.expr(f"_over div {VELOCITY_DAYS}").cast("double")).where("surplus >= 1"))
    return (over.join(offers.groupBy("sku").agg(F.min("unit_cost").alias("unit_cost")), "sku", "left")
            .join(daily.groupBy("sku").agg(F.max("order_date").alias("last_date")), "sku", "left")
            .select("sku", F.col("_stock").cast("double").alias("on_hand"), "units_per_day", "surplus", "unit_cost",
                    (F.col("surplus") * F.col("unit_cost")).alias("tied_up"), "last_date"))


def plan_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Each SKU and action of two action lists: added, removed or kept, with its figures in both.

    Both lists meet in one aggregation, so a SKU with very many rows is combined before the
    shuffle.  Rows without SKU are left out.
    """
    figures = ["sku", "action", "days_coverage", "potential_margin"]
    both = (old.select(*figures, F.lit("old").alias("side")).unionByName(new.select(*figures, F.lit("new").alias("side")))
            .where(F.col("sku").isNotNull()))

    def of(side: str, column: str) -> Column:
        return F.when(F.col("side") == side, F.col(column))

    sides = ["old", "new"]
    found = both.groupBy("sku", "action").agg(
        *[F.count_if(F.col("side") == side).alias(f"{side}_rows") for side in sides],
        *[F.min(of(side, "days_coverage")).alias(f"{side}_coverage") for side in sides],
        *[F.max(of(side, "potential_margin")).alias(f"{side}_margin") for side in sides])
    change = F.when(F.col("old_rows") == 0, "added").when(F.col("new_rows") == 0, "removed").otherwise("kept")
    return found.select("sku", "action", change.alias("change"), "old_rows", "new_rows", "old_coverage", "new_coverage",
                        "old_margin", "new_margin")


def unmet_needs(needs: DataFrame, orders: DataFrame) -> DataFrame:
    """(sku, sku_need, ordered, missing): SKUs whose need the suppliers cannot fully meet."""
    ordered = orders.groupBy("sku").agg(F.sum("order_qty").alias("ordered"))
    return (needs.join(ordered, "sku", "left").withColumn("ordered", F.coalesce("ordered", F.lit(0.0)))
            .withColumn("missing", F.col("sku_need") - F.col("ordered")).where("missing > 0"))


def stockout_forecast(daily: DataFrame, stock: DataFrame) -> DataFrame:
    """Each SKU's stock after every forecast day, and the first day on which none is left.

    ``daily`` holds the forecast of (sku, forecast_date, predicted_qty).  Stock rows of
    a SKU are summed and taken as what is there before its first forecast date; SKUs
    without one are left out.  ``stockout_date`` is null if the stock lasts.
    """
    on_hand = stock.where(F.col("sku").isNotNull()).groupBy("sku").agg(F.sum("on_hand").alias("on_hand"))
    whole = Window.partitionBy("sku")
    so_far = whole.orderBy("forecast_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    left = F.greatest(F.col("on_hand") - F.sum("predicted_qty").over(so_far), F.lit(0.0))
    out = F.min(F.when(F.col("projected_stock") == 0, F.col("forecast_date"))).over(whole)
    return (daily.join(on_hand, "sku").withColumn("projected_stock", left).withColumn("stockout_date", out)
            .select("sku", "forecast_date", "on_hand", "predicted_qty", "projected_stock", "stockout_date"))


def restock_without_offer(restock: DataFrame) -> DataFrame:
    """SKUs that need restocking but that no supplier offers at all."""
    return (restock.where(F.col("supplier_name").isNull() & F.col("sku").isNotNull())
            .groupBy("sku")
            .agg(F.count(F.lit(1)).alias("stock_rows"),
                 F.min("days_coverage").alias("min_days_coverage"),
                 F.max("avg_daily_sales").alias("avg_daily_sales")))


def sourcing_report(trends: DataFrame, offers: DataFrame, min_margin: float = MIN_MARGIN,
                    min_trend: float = MIN_TREND) -> DataFrame:
    """Trend-row x offer pairs with margin above ``min_margin`` and trend at least ``min_trend``.

    ``rank_no`` is the SQL rank by margin then trend, both descending; it is
    computed with a range-partitioned sort, not a single-partition window.
    """
    margin = F.col("avg_market_price") - F.col("unit_cost")
    pairs = (trends.select("sku", "trend_source", "trend_score", "avg_market_price")
             .join(offers.select("sku", "supplier_name", "available_quantity", "unit_cost"),
                   "sku", "inner")
             .withColumn("potential_margin", margin)
             .where((F.col("potential_margin") > min_margin) & (F.col("trend_score") >= min_trend)))
    ranked = dense_order_rank(pairs, [F.col("potential_margin").desc(), F.col("trend_score").desc()],
                              ["potential_margin", "trend_score"])
    return ranked.select("sku", "trend_source", "trend_score", "avg_market_price", "supplier_name",
                         "available_quantity", "unit_cost", "potential_margin", "rank_no")


def inventory_actions(restock: DataFrame, sourcing: DataFrame) -> DataFrame:
    """One action list: every restock row as ``Restock``, every sourcing row as ``Source New``."""
    null_double = F.lit(None).cast("double")
    restock_part = restock.select(
        "sku", "product_name", F.col("on_hand").alias("stock_available"),
        F.col("avg_daily_sales").alias("daily_sales_rate"), "days_coverage",
        null_double.alias("trend_score"), null_double.alias("potential_margin"),
        F.lit("Restock").alias("action"))
    sourcing_part = sourcing.select(
        "sku", F.lit(None).cast("string").alias("product_name"),
        null_double.alias("stock_available"), null_double.alias("daily_sales_rate"),
        null_double.alias("days_coverage"), "trend_score", "potential_margin",
        F.lit("Source New").alias("action"))
    return restock_part.unionByName(sourcing_part)


def cheapest_offer(offers: DataFrame) -> DataFrame:
    """Each SKU's cheapest offer whatever its availability; null cost ranks last.

    Ties go to the smallest supplier name, then the largest availability.  A
    SKU holds at most a handful of offers, so the per-SKU window is small.
    """
    w = Window.partitionBy("sku").orderBy(F.col("unit_cost").asc_nulls_last(),
                                          F.col("supplier_name").asc_nulls_last(),
                                          F.col("available_quantity").desc_nulls_last())
    return (offers.where(F.col("sku").isNotNull())
            .withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1)
            .select("sku", "supplier_name", "available_quantity", "unit_cost"))


def buy_candidates(skus: DataFrame, trends: DataFrame, cheapest: DataFrame, stock: DataFrame,
                   velocities: DataFrame, cut: DataFrame,
                   trend_threshold: float = TREND_THRESHOLD,
                   min_margin_pct: float = MIN_MARGIN_PCT, safety_days: int = SAFETY_DAYS,
                   markup: float = MARKUP, supplier_cheaper: bool = True) -> DataFrame:
    """Tag SKUs as fast sellers or high margin against their cheapest offer.

    ``skus`` holds one row per candidate SKU plus any columns to carry along.
    Rows fan out over the SKU's trend rows and stock rows (or one null row
    each); a SKU without offer is dropped.
    """
    price = F.coalesce(F.col("avg_market_price"), F.col("unit_cost") * F.lit(markup))
    rows = (skus
            .join(trends.select("sku", "trend_score", "avg_market_price"), "sku", "left")
            .join(cheapest.select("sku", "available_quantity", "unit_cost"), "sku", "inner")
            .join(stock.select("sku", "on_hand"), "sku", "left")
            .join(velocities.select("sku", "units_per_day"), "sku", "left")
            .crossJoin(F.broadcast(cut.select("velocity_cut")))
            .withColumn("trend_score", F.coalesce("trend_score", F.lit(0.0)))
            .withColumn("on_hand", F.coalesce("on_hand", F.lit(0.0)))
            .withColumn("units_per_day", F.coalesce("units_per_day", F.lit(0.0)))
            .withColumn("avg_market_price", price)
            .where(F.col("unit_cost").isNotNull()))
    if supplier_cheaper:
        rows = rows.where(F.col("unit_cost") < F.col("avg_market_price"))
    gross = F.col("avg_market_price") - F.col("unit_cost")
    fast = F.coalesce((F.col("units_per_day") >= F.col("velocity_cut"))
                      | (F.col("trend_score") >= trend_threshold), F.lit(False))
    high = F.coalesce(F.col("margin_pct") >= min_margin_pct, F.lit(False))
    tagged = (rows.withColumn("gross_margin", gross)
              .withColumn("margin_pct", F.try_divide(gross, F.when(F.col("avg_market_price") != 0,
                                                                  F.col("avg_market_price"))))
              .withColumn("fast_tag", fast)
              .withColumn("margin_tag", high)
              .where(F.col("fast_tag") | F.col("margin_tag"))
              .withColumn("safety_stock", F.col("units_per_day") * F.lit(float(safety_days)))
              .withColumn("recommend_reason",
                          F.when(F.col("fast_tag") & F.col("margin_tag"), F.lit("FAST & HIGH_MARGIN"))
                          .when(F.col("fast_tag"), F.lit("FAST_SELLER"))
                          .when(F.col("margin_tag"), F.lit("HIGH_MARGIN"))
                          .otherwise(F.lit("OTHER"))))
    return tagged.drop("velocity_cut")


BUY_COLUMNS = ["sku", "forecast_30d", "trend_score", "avg_market_price", "available_quantity",
               "unit_cost", "on_hand", "units_per_day", "gross_margin", "margin_pct", "fast_tag",
               "margin_tag", "safety_stock", "buy_qty", "recommend_reason"]


def buy_quantity(forecast_30d: Column | str = "forecast_30d") -> Column:
    """Shortfall over the horizon plus safety stock, floored at 0 and rounded half to even.

    Zero when the chosen offer has nothing available; never capped by it.
    """
    f = F.col(forecast_30d) if isinstance(forecast_30d, str) else forecast_30d
    need = F.greatest(f + F.col("safety_stock") - F.col("on_hand"), F.lit(0.0))
    return F.when(F.col("available_quantity") > 0, F.bround(need, 0)).otherwise(F.lit(0.0))


def buy_list(candidates: DataFrame, forecast_totals: DataFrame) -> DataFrame:
    """Attach each SKU's horizon forecast total and the buy quantity to its candidates."""
    return (candidates.join(forecast_totals.select("sku", "forecast_30d"), "sku", "inner")
            .withColumn("buy_qty", buy_quantity("forecast_30d"))
            .select(*BUY_COLUMNS))
