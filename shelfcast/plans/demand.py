"""Demand reports over the stored order history, one function per report.

Each function takes a session and the folder holding the raw tables and
returns a lazy DataFrame.  The ``*_SQL`` constants restate the same report in
DuckDB SQL over views named after the raw tables; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import demand as D
from shelfcast.operators.orders import sales_events, valid_order_times
from shelfcast.plans.sql_common import (
    CUT_CTE, DAILY_CTE, EVENTS_CTE, SUMMARY_CTE, VELOCITY_CTE, sql_wall_clock,
)
from shelfcast.session import checkpoint_root
from shelfcast.sources import tables


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_events(tables.order_lines(spark, data_dir))


def _daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.daily_sales(_events(spark, data_dir))


def _summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.sales_summary(_daily(spark, data_dir))


def _velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = tables.order_lines(spark, data_dir)
    return D.velocity(sales_events(lines), valid_order_times(lines))


def recent_velocity(lines: DataFrame) -> DataFrame:
    """Per-SKU velocity written once to the checkpoint folder.

    Reports that compare each SKU with the fast-seller cut read the velocity
    twice (for the cut and for the per-SKU join); it holds one row per SKU
    sold in the window, so the stored copy is catalogue-sized.
    """
    checkpoint_root(lines.sparkSession)
    return D.velocity(sales_events(lines), valid_order_times(lines)).checkpoint(eager=True)


def daily_sku_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold per SKU per calendar day, only days that have order rows."""
    return _daily(spark, data_dir).select("sku", "order_date", "quantity")


DAILY_SKU_SALES_SQL = f"""WITH {EVENTS_CTE}, {DAILY_CTE}
SELECT sku, order_date, quantity FROM daily"""


def sku_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average daily sales, selling days, lifetime units and first/last day per SKU."""
    return _summary(spark, data_dir)


SKU_SALES_SUMMARY_SQL = f"""WITH {EVENTS_CTE}, {DAILY_CTE}, {SUMMARY_CTE}
SELECT * FROM summary"""


def sales_per_sku_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold per SKU at each exact order time."""
    return D.sales_per_timestamp(_events(spark, data_dir))


SALES_PER_SKU_TIMESTAMP_SQL = f"""WITH {EVENTS_CTE}
SELECT sku, created_at, sum(quantity) AS quantity FROM events GROUP BY 1, 2"""


def latest_order_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest valid order time in the history and the rows that had a valid time."""
    return D.latest_time(valid_order_times(tables.order_lines(spark, data_dir)))


LATEST_ORDER_TIME_SQL = f"""SELECT max(t) AS latest_created_at, count(t) AS rows_considered
FROM (SELECT {sql_wall_clock('created_at')} AS t FROM order_lines)"""


def sku_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units per day over the last 30 days of the history for SKUs sold then."""
    return _velocity(spark, data_dir)


SKU_VELOCITY_SQL = f"""WITH {EVENTS_CTE}, {VELOCITY_CTE}
SELECT * FROM velocity"""


def velocity_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 60th percentile of recent units per day across SKUs."""
    return D.velocity_cut(_velocity(spark, data_dir))


VELOCITY_CUT_SQL = f"""WITH {EVENTS_CTE}, {VELOCITY_CTE}, {CUT_CTE}
SELECT velocity_cut, skus FROM cut"""


def approx_velocity_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based 60th percentile of recent units per day, for very many SKUs."""
    return D.approx_velocity_cut(_velocity(spark, data_dir))


def fast_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """SKUs whose recent units per day reach the fast-seller threshold."""
    v = recent_velocity(tables.order_lines(spark, data_dir))
    return D.fast_movers(v, D.velocity_cut(v))


FAST_MOVERS_SQL = f"""WITH {EVENTS_CTE}, {VELOCITY_CTE}, {CUT_CTE}
SELECT sku, units_per_day, velocity_cut FROM velocity, cut WHERE units_per_day >= velocity_cut"""


def weekday_sales_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units per SKU and day of week (Monday = 0) with the selling days behind them."""
    return D.weekday_profile(_daily(spark, data_dir))


WEEKDAY_SALES_PROFILE_SQL = f"""WITH {EVENTS_CTE}, {DAILY_CTE}
SELECT sku, CAST(isodow(order_date) - 1 AS INTEGER) AS weekday, sum(quantity) AS quantity,
       count(*) AS selling_days, sum(quantity) / count(*) AS avg_per_selling_day
FROM daily GROUP BY 1, 2"""


def monthly_sku_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units, counted order lines and selling days per SKU and calendar month."""
    return D.monthly_sales(_daily(spark, data_dir))


MONTHLY_SKU_SALES_SQL = f"""WITH {EVENTS_CTE}
SELECT sku, CAST(date_trunc('month', created_at) AS DATE) AS month, sum(quantity) AS quantity,
       count(*) AS lines, count(DISTINCT CAST(created_at AS DATE)) AS selling_days
FROM events GROUP BY 1, 2"""


def sku_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime sales, selling days, recent velocity and fast/forecastable flags per SKU."""
    lines = tables.order_lines(spark, data_dir)
    v = recent_velocity(lines)
    return D.demand_profile(D.sales_summary(D.daily_sales(sales_events(lines))), v,
                            D.velocity_cut(v))


SKU_DEMAND_PROFILE_SQL = f"""WITH {EVENTS_CTE}, {DAILY_CTE}, {SUMMARY_CTE}, {VELOCITY_CTE}, {CUT_CTE}
SELECT s.sku, avg_daily_sales, days_sold, total_quantity, first_date, last_date,
       coalesce(units_per_day, 0.0) AS units_per_day,
       coalesce(coalesce(units_per_day, 0.0) >= velocity_cut, false) AS is_fast,
       days_sold >= 3 AS forecastable
FROM summary s LEFT JOIN velocity v ON s.sku = v.sku, cut"""


def forecastable_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """SKUs with at least three selling days."""
    return D.forecastable(_summary(spark, data_dir))


FORECASTABLE_SKUS_SQL = f"""WITH {EVENTS_CTE}, {DAILY_CTE}, {SUMMARY_CTE}
SELECT sku, days_sold AS days, last_date, total_quantity FROM summary WHERE days_sold >= 3"""


