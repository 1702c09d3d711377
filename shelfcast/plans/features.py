"""Model inputs and the forecast-independent parts of the buy list.

Each function takes a session and the folder holding the raw tables and
returns a lazy DataFrame; ``*_SQL`` constants restate the result in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.parsing import wall_epoch_seconds
from shelfcast.operators import demand as D
from shelfcast.operators import features as FE
from shelfcast.operators import planning as PL
from shelfcast.operators.orders import sales_events, valid_order_times
from shelfcast.plans.demand import recent_velocity
from shelfcast.plans.planning import (
    CHEAPEST_CTE, offers_table, stock_table, trend_table,
)
from shelfcast.plans.sql_common import (
    CUT_CTE, DAILY_CTE, EVENTS_CTE, STOCK_CTE, SUPPLIER_CTE, TREND_CTE, VELOCITY_CTE,
)
from shelfcast.session import tasks_for
from shelfcast.sources import tables

# Offer x trend rows are joined to every sales row of their SKU; below this
# many rows the table is shipped to every task instead of shuffling the sales.
BROADCAST_INFO_ROWS = 2_000_000


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    events = sales_events(tables.order_lines(spark, data_dir))
    return FE.daily_training_rows(D.daily_sales(events))


def sku_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar and lag features for each selling day of each forecastable SKU."""
    return training_rows(spark, data_dir).select("sku", "ds", "y", *FE.FEATURES)


LAGS_CTE = f"""{EVENTS_CTE}, {DAILY_CTE},
lags AS (
  SELECT sku, order_date AS ds, quantity AS y,
         CAST(isodow(order_date) - 1 AS INTEGER) AS dow, CAST(day(order_date) AS INTEGER) AS day,
         CAST(month(order_date) AS INTEGER) AS mon,
         lag(quantity, 1) OVER w AS lag1, lag(quantity, 7) OVER w AS lag7,
         lag(quantity, 6) OVER w AS back6,
         CAST(row_number() OVER w AS INTEGER) AS row_no, count(*) OVER (PARTITION BY sku) AS n
  FROM daily WINDOW w AS (PARTITION BY sku ORDER BY order_date)
  QUALIFY count(*) OVER (PARTITION BY sku) >= 3),
split AS (
  SELECT *, row_no <= n - ceil(0.2 * n) AS is_train FROM lags)"""

SKU_LAG_FEATURES_SQL = f"WITH {LAGS_CTE} SELECT sku, ds, y, dow, day, mon, lag1, lag7 FROM lags"


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest 80 percent of each forecastable SKU's selling days train, the rest hold out."""
    return training_rows(spark, data_dir).select("sku", "ds", "row_no", "n", "is_train")


CHRONOLOGICAL_SPLIT_SQL = f"WITH {LAGS_CTE} SELECT sku, ds, row_no, n, is_train FROM split"


def forecast_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lag values that seed each forecastable SKU's forecast."""
    return FE.forecast_seeds(training_rows(spark, data_dir))


SEEDS_CTE = f"""{LAGS_CTE},
seeds AS (
  SELECT sku, ds AS last_date, y AS lag1, coalesce(back6, y) AS lag7 FROM lags WHERE row_no = n)"""

FORECAST_SEEDS_SQL = f"WITH {SEEDS_CTE} SELECT * FROM seeds"


def forecast_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 30 future dates and features each forecastable SKU is predicted on."""
    return FE.forecast_calendar(FE.forecast_seeds(training_rows(spark, data_dir)))


FORECAST_CALENDAR_SQL = f"""WITH {SEEDS_CTE},
dates AS (SELECT sku, CAST(last_date + INTERVAL (k) DAY AS DATE) AS forecast_date, lag1, lag7
          FROM seeds, range(1, 31) r(k))
SELECT sku, forecast_date, CAST(isodow(forecast_date) - 1 AS INTEGER) AS dow,
       CAST(day(forecast_date) AS INTEGER) AS day, CAST(month(forecast_date) AS INTEGER) AS mon,
       lag1, lag7
FROM dates"""


def _size_and_chunk(lines: DataFrame) -> tuple[int, int]:
    """Number of order lines with a valid time, and the seconds in which a bounded number of them arrives."""
    middle = F.percentile_approx(wall_epoch_seconds("created_at"), [0.05, 0.95], 1000)
    rows, ends = valid_order_times(lines).agg(F.count("*"), middle).first()
    return rows, FE.chunk_seconds(rows, *(ends or (0, 0)))


def _series(spark: SparkSession, data_dir: str) -> tuple[DataFrame, int]:
    """Each SKU's sales by order time, and the number of tasks that they are spread over."""
    lines = tables.order_lines(spark, data_dir)
    rows, chunk = _size_and_chunk(lines)
    partitions = tasks_for(spark, rows)
    return FE.timestamp_series(sales_events(lines), chunk, partitions), partitions


def rolling_sales_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-row rolling label on each SKU's per-timestamp sales series."""
    return FE.rolling_sales_label(*_series(spark, data_dir))


SERIES_CTE = f"""{EVENTS_CTE},
series AS (SELECT sku, created_at, sum(quantity) AS quantity FROM events GROUP BY 1, 2)"""

ROLLING_SALES_LABEL_SQL = f"""WITH {SERIES_CTE}
SELECT sku, created_at, quantity, target_sales FROM (
  SELECT *, sum(quantity) OVER (PARTITION BY sku ORDER BY created_at
                                ROWS BETWEEN 5 PRECEDING AND 1 FOLLOWING) AS target_sales,
         count(*) OVER (PARTITION BY sku ORDER BY created_at
                        ROWS BETWEEN 6 PRECEDING AND 1 FOLLOWING) AS have
  FROM series) WHERE have = 8"""


def forward_sales_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units over each SKU's next seven sales timestamps."""
    return FE.forward_sales_label(*_series(spark, data_dir))


FORWARD_SALES_LABEL_SQL = f"""WITH {SERIES_CTE}
SELECT sku, created_at, quantity, next7_sales FROM (
  SELECT *, sum(quantity) OVER (PARTITION BY sku ORDER BY created_at
                                ROWS BETWEEN 1 FOLLOWING AND 7 FOLLOWING) AS next7_sales,
         count(*) OVER (PARTITION BY sku ORDER BY created_at
                        ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS have
  FROM series) WHERE have = 8"""


def backtest_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    offers = offers_table(spark, data_dir)
    trends = trend_table(spark, data_dir)
    # Measure the offer x trend table before deciding to broadcast it.
    info_rows, skus = (offers.where(F.col("sku").isNotNull()).groupBy("sku").count().alias("o")
                 .join(trends.where(F.col("sku").isNotNull()).groupBy("sku").count().alias("t"),
                       "sku", "left")
                 .agg(F.coalesce(F.sum(F.col("o.count") * F.coalesce(F.col("t.count"), F.lit(1))), F.lit(0)),
                      F.count("*"))
                 .first())
    lines = tables.order_lines(spark, data_dir)
    # Every sale repeats once per offer x trend row of its SKU.
    rows, chunk = _size_and_chunk(lines)
    partitions = tasks_for(spark, rows * max(1, -(-info_rows // max(1, skus))))
    return FE.backtest_features(sales_events(lines), offers, trends, info_rows <= BROADCAST_INFO_ROWS,
                                chunk_seconds=chunk, partitions=partitions)


def backtest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled feature rows of the global sales model."""
    return backtest_rows(spark, data_dir)


BACKTEST_CTE = f"""{SERIES_CTE}, {SUPPLIER_CTE}, {TREND_CTE},
info AS (SELECT o.sku, o.supplier_name, o.unit_cost, o.available_quantity, t.trend_source,
                t.trend_score, t.avg_market_price
         FROM offers o LEFT JOIN trend t ON o.sku = t.sku WHERE o.sku IS NOT NULL),
rows AS (SELECT s.*, i.supplier_name, i.unit_cost, i.available_quantity, i.trend_source,
                i.trend_score, i.avg_market_price
         FROM series s LEFT JOIN info i ON s.sku = i.sku),
labelled AS (
  SELECT *, sum(quantity) OVER w5 AS target_sales, count(*) OVER w6 AS have FROM rows
  WINDOW w5 AS (PARTITION BY sku ORDER BY created_at, supplier_name NULLS FIRST,
                unit_cost NULLS FIRST, available_quantity NULLS FIRST, trend_source NULLS FIRST,
                trend_score NULLS FIRST, avg_market_price NULLS FIRST
                ROWS BETWEEN 5 PRECEDING AND 1 FOLLOWING),
         w6 AS (PARTITION BY sku ORDER BY created_at, supplier_name NULLS FIRST,
                unit_cost NULLS FIRST, available_quantity NULLS FIRST, trend_source NULLS FIRST,
                trend_score NULLS FIRST, avg_market_price NULLS FIRST
                ROWS BETWEEN 6 PRECEDING AND 1 FOLLOWING)),
features AS (
  SELECT sku, created_at, quantity, supplier_name, trend_source, unit_cost,
         coalesce(available_quantity, 0.0) AS available_quantity,
         coalesce(trend_score, 0.0) AS trend_score,
         coalesce(avg_market_price, unit_cost * 1.2) AS avg_market_price,
         CAST(isodow(created_at) - 1 AS INTEGER) AS day_of_week,
         CAST(day(created_at) AS INTEGER) AS day_of_month, target_sales
  FROM labelled WHERE have = 8)"""

BACKTEST_FEATURES_SQL = f"WITH {BACKTEST_CTE} SELECT * FROM features"


def backtest_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 80/20 split of the labelled backtest rows."""
    return FE.backtest_split(backtest_rows(spark, data_dir))


def _candidates(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    lines = tables.order_lines(spark, data_dir)
    events = sales_events(lines)
    daily = D.daily_sales(events)
    rows = FE.daily_training_rows(daily)
    skus = rows.where(F.col("row_no") == 1).select("sku")
    v = recent_velocity(lines)
    cands = PL.buy_candidates(skus, trend_table(spark, data_dir),
                              PL.cheapest_offer(offers_table(spark, data_dir)),
                              stock_table(spark, data_dir), v, D.velocity_cut(v))
    return cands, rows


def buy_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecastable SKUs tagged as fast sellers or high margin against their cheapest offer."""
    cands, _ = _candidates(spark, data_dir)
    return cands.select(*[c for c in PL.BUY_COLUMNS if c not in ("forecast_30d", "buy_qty")])


CANDIDATES_CTE = f"""{LAGS_CTE}, {VELOCITY_CTE}, {CUT_CTE}, {SUPPLIER_CTE}, {CHEAPEST_CTE},
{STOCK_CTE}, {TREND_CTE},
joined AS (
  SELECT f.sku, coalesce(t.trend_score, 0.0) AS trend_score,
         coalesce(t.avg_market_price, c.unit_cost * 1.2) AS avg_market_price,
         c.available_quantity, c.unit_cost, coalesce(s.on_hand, 0.0) AS on_hand,
         coalesce(v.units_per_day, 0.0) AS units_per_day
  FROM (SELECT DISTINCT sku FROM lags) f
  LEFT JOIN trend t ON f.sku = t.sku
  JOIN cheapest c ON f.sku = c.sku
  LEFT JOIN stock s ON f.sku = s.sku
  LEFT JOIN velocity v ON f.sku = v.sku),
tagged AS (
  SELECT *, avg_market_price - unit_cost AS gross_margin,
         (avg_market_price - unit_cost) / NULLIF(avg_market_price, 0) AS margin_pct,
         coalesce(units_per_day >= (SELECT velocity_cut FROM cut) OR trend_score >= 0.6, false) AS fast_tag,
         coalesce((avg_market_price - unit_cost) / NULLIF(avg_market_price, 0) >= 0.15, false) AS margin_tag
  FROM joined WHERE unit_cost IS NOT NULL AND unit_cost < avg_market_price),
candidates AS (
  SELECT sku, trend_score, avg_market_price, available_quantity, unit_cost, on_hand, units_per_day,
         gross_margin, margin_pct, fast_tag, margin_tag, units_per_day * 7 AS safety_stock,
         CASE WHEN fast_tag AND margin_tag THEN 'FAST & HIGH_MARGIN' WHEN fast_tag THEN 'FAST_SELLER'
              WHEN margin_tag THEN 'HIGH_MARGIN' ELSE 'OTHER' END AS recommend_reason
  FROM tagged WHERE fast_tag OR margin_tag)"""

BUY_CANDIDATES_SQL = f"WITH {CANDIDATES_CTE} SELECT * FROM candidates"


def buy_list_mean_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buy list with each SKU's daily forecast set to its training mean."""
    cands, rows = _candidates(spark, data_dir)
    totals = (rows.where("is_train").groupBy("sku")
              .agg(F.round(F.avg("y") * F.lit(30.0), 6).alias("forecast_30d")))
    return PL.buy_list(cands, totals)


BUY_LIST_MEAN_FORECAST_SQL = f"""WITH {CANDIDATES_CTE},
totals AS (SELECT sku, round(avg(y) * 30.0, 6) AS forecast_30d FROM split WHERE is_train GROUP BY sku)
SELECT c.sku, t.forecast_30d, trend_score, avg_market_price, available_quantity, unit_cost, on_hand,
       units_per_day, gross_margin, margin_pct, fast_tag, margin_tag, safety_stock,
       CASE WHEN available_quantity > 0
            THEN round_even(greatest(t.forecast_30d + safety_stock - on_hand, 0.0), 0)
            ELSE 0.0 END AS buy_qty,
       recommend_reason
FROM candidates c JOIN totals t ON c.sku = t.sku"""
