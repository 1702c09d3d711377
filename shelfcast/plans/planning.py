"""Master-data loads and the restock, sourcing and action reports.

Each function takes a session and the folder holding the raw tables and
returns a lazy DataFrame.  ``*_SQL`` constants restate the report in DuckDB SQL
over views named after the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import master_data as M
from shelfcast.operators import planning as PL
from shelfcast.operators.demand import daily_sales, sales_summary, velocity
from shelfcast.operators.orders import sales_events, valid_order_times
from shelfcast.plans.sql_common import (
    DAILY_CTE, DECIMAL_RE, EVENTS_CTE, STOCK_CTE, SUMMARY_CTE, SUPPLIER_CTE, TREND_CTE, VELOCITY_CTE, sql_key,
)
from shelfcast.sources import tables


def offers_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.supplier_offers(tables.supplier_feed(spark, data_dir))


def stock_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.stock_rows(tables.stock_counts(spark, data_dir))


def trend_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.trend_rows(tables.trend_feed(spark, data_dir))


def summary_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_summary(daily_sales(sales_events(tables.order_lines(spark, data_dir))))


def supplier_master_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed supplier offers from ``.csv`` files, supplier named after its file."""
    return offers_table(spark, data_dir)


SUPPLIER_MASTER_LOAD_SQL = f"WITH {SUPPLIER_CTE} SELECT * FROM offers"


def stock_master_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed own-stock rows from ``.csv`` files with their source file."""
    return stock_table(spark, data_dir)


STOCK_MASTER_LOAD_SQL = f"WITH {STOCK_CTE} SELECT * FROM stock"


def trend_master_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed market-trend rows from ``.csv`` files, trend rows only."""
    return trend_table(spark, data_dir)


TREND_MASTER_LOAD_SQL = f"WITH {TREND_CTE} SELECT * FROM trend"


def master_data_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ignored files, rows without SKU and unreadable numbers per feed."""
    return M.master_data_issues(tables.supplier_feed(spark, data_dir),
                                tables.stock_counts(spark, data_dir),
                                tables.trend_feed(spark, data_dir))


def _bad(col: str) -> str:
    return f"NOT coalesce(regexp_full_match(trim({col}), {DECIMAL_RE}), false)"


MASTER_DATA_ISSUES_SQL = f"""WITH flagged AS (
  SELECT 'supplier_feed' AS table_name, file_name, file_name LIKE '%.csv' AS csv,
         {sql_key('sku')} IS NULL AS no_sku,
         [('bad_available_quantity', {_bad('available_quantity')}),
          ('bad_unit_cost', {_bad('unit_cost')})] AS nums
  FROM supplier_feed
  UNION ALL
  SELECT 'stock_counts', file_name, file_name LIKE '%.csv', {sql_key('sku')} IS NULL,
         [('bad_on_hand', {_bad('on_hand')})]
  FROM stock_counts
  UNION ALL
  SELECT 'trend_feed', file_name, file_name LIKE '%.csv', {sql_key('sku')} IS NULL,
         [('bad_trend_score', {_bad('trend_score')}),
          ('bad_avg_market_price', {_bad('avg_market_price')})]
  FROM trend_feed),
issues AS (
  SELECT table_name, file_name, 'ignored_file' AS issue FROM flagged WHERE NOT coalesce(csv, false)
  UNION ALL
  SELECT table_name, file_name, 'no_sku' FROM flagged WHERE csv AND no_sku
  UNION ALL
  SELECT table_name, file_name, n[1] FROM (SELECT table_name, file_name, unnest(nums) AS n
                                           FROM flagged WHERE csv) WHERE n[2])
SELECT table_name, issue, count(*) AS rows, count(DISTINCT file_name) AS files
FROM issues GROUP BY 1, 2"""


def _coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return PL.stock_coverage(stock_table(spark, data_dir), summary_table(spark, data_dir))


def _restock(spark: SparkSession, data_dir: str) -> DataFrame:
    return PL.restock_report(_coverage(spark, data_dir), offers_table(spark, data_dir))


def _sourcing(spark: SparkSession, data_dir: str) -> DataFrame:
    return PL.sourcing_report(trend_table(spark, data_dir), offers_table(spark, data_dir))


def stock_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days of stock cover for every stock row."""
    return _coverage(spark, data_dir).select("sku", "stock_source", "on_hand", "avg_daily_sales",
                                             "days_sold", "days_coverage")


COVERAGE_CTE = f"""{EVENTS_CTE}, {DAILY_CTE}, {SUMMARY_CTE}, {STOCK_CTE}, {SUPPLIER_CTE},
coverage AS (
  SELECT st.*, coalesce(s.avg_daily_sales, 0.0) AS avg_daily_sales, s.days_sold,
         st.on_hand / (CASE WHEN coalesce(s.avg_daily_sales, 0.0) = 0 THEN 0.01
                            ELSE s.avg_daily_sales END) AS days_coverage
  FROM stock st LEFT JOIN summary s ON st.sku = s.sku),
restock AS (
  SELECT c.sku, c.stock_source, c.product_name, c.on_hand, c.avg_daily_sales, c.days_sold,
         c.days_coverage, o.supplier_name, o.available_quantity AS supplier_stock_qty, o.unit_cost
  FROM coverage c LEFT JOIN offers o ON c.sku = o.sku WHERE c.days_coverage < 15)"""

STOCK_COVERAGE_SQL = f"""WITH {COVERAGE_CTE}
SELECT sku, stock_source, on_hand, avg_daily_sales, days_sold, days_coverage FROM coverage"""


def restock_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock rows under 15 days of cover, each joined to every offer for the SKU."""
    return _restock(spark, data_dir)


RESTOCK_REPORT_SQL = f"WITH {COVERAGE_CTE} SELECT * FROM restock"


def restock_without_offer(spark: SparkSession, data_dir: str) -> DataFrame:
    """SKUs that need restocking but that no supplier offers."""
    return PL.restock_without_offer(_restock(spark, data_dir))


RESTOCK_WITHOUT_OFFER_SQL = f"""WITH {COVERAGE_CTE}
SELECT sku, count(*) AS stock_rows, min(days_coverage) AS min_days_coverage,
       max(avg_daily_sales) AS avg_daily_sales
FROM restock WHERE supplier_name IS NULL AND sku IS NOT NULL GROUP BY sku"""


def sourcing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked offers for trending SKUs whose market price beats cost by more than 10."""
    return _sourcing(spark, data_dir)


SOURCING_CTE = f"""{TREND_CTE}, {SUPPLIER_CTE},
sourcing AS (
  SELECT *, CAST(rank() OVER (ORDER BY potential_margin DESC, trend_score DESC) AS INTEGER) AS rank_no
  FROM (SELECT t.sku, t.trend_source, t.trend_score, t.avg_market_price, o.supplier_name,
               o.available_quantity, o.unit_cost, t.avg_market_price - o.unit_cost AS potential_margin
        FROM trend t JOIN offers o ON t.sku = o.sku) p
  WHERE potential_margin > 10 AND trend_score >= 0.75)"""

SOURCING_REPORT_SQL = f"WITH {SOURCING_CTE} SELECT * FROM sourcing"


def inventory_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restock and sourcing recommendations as one action list."""
    return PL.inventory_actions(_restock(spark, data_dir), _sourcing(spark, data_dir))


INVENTORY_ACTIONS_SQL = f"""WITH {COVERAGE_CTE}, {SOURCING_CTE.replace(SUPPLIER_CTE + ',', '')}
SELECT sku, product_name, on_hand AS stock_available, avg_daily_sales AS daily_sales_rate,
       days_coverage, CAST(NULL AS DOUBLE) AS trend_score, CAST(NULL AS DOUBLE) AS potential_margin,
       'Restock' AS action FROM restock
UNION ALL
SELECT sku, NULL, NULL, NULL, NULL, trend_score, potential_margin, 'Source New' FROM sourcing"""


def cheapest_offer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each SKU's cheapest offer, whatever its availability."""
    return PL.cheapest_offer(offers_table(spark, data_dir))


CHEAPEST_CTE = f"""cheapest AS (
  SELECT sku, supplier_name, available_quantity, unit_cost FROM (
    SELECT *, row_number() OVER (PARTITION BY sku ORDER BY unit_cost ASC NULLS LAST,
                                 supplier_name ASC, available_quantity DESC) AS rn
    FROM offers WHERE sku IS NOT NULL) WHERE rn = 1)"""

CHEAPEST_OFFER_SQL = f"WITH {SUPPLIER_CTE}, {CHEAPEST_CTE} SELECT * FROM cheapest"


DAILY_PLANNING_RUN_SQL = f"""WITH {COVERAGE_CTE}, {SOURCING_CTE.replace(SUPPLIER_CTE + ',', '')}
SELECT 'restock_recommendations' AS table_name, count(*) AS rows_written FROM restock
UNION ALL SELECT 'sourcing_recommendations', count(*) FROM sourcing
UNION ALL SELECT 'final_inventory_actions', (SELECT count(*) FROM restock) + (SELECT count(*) FROM sourcing)"""

MASTER_DATA_REFRESH_SQL = """SELECT 'supplier_master' AS table_name, count(*) AS rows_written,
       count(DISTINCT file_name) AS files FROM supplier_feed WHERE file_name LIKE '%.csv'
UNION ALL SELECT 'my_stock', count(*), count(DISTINCT file_name) FROM stock_counts
          WHERE file_name LIKE '%.csv'
UNION ALL SELECT 'trend_data', count(*), count(DISTINCT file_name) FROM trend_feed
          WHERE file_name LIKE '%.csv'"""


def restock_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units to order for each low stock row to reach 30 days of cover."""
    return PL.restock_quantities(_coverage(spark, data_dir), offers_table(spark, data_dir))


RESTOCK_QUANTITY_SQL = f"""WITH {COVERAGE_CTE},
stocked AS (SELECT * FROM offers WHERE available_quantity > 0),
{CHEAPEST_CTE.replace('FROM offers', 'FROM stocked')},
need AS (
  SELECT c.*, p.supplier_name, p.available_quantity, p.unit_cost,
         CASE WHEN avg_daily_sales = 0 THEN 1 ELSE days_sold END AS days,
         CAST(round(1000 * (30 * CASE WHEN avg_daily_sales = 0 THEN 0.01 ELSE avg_daily_sales * days_sold END
                            - on_hand * CASE WHEN avg_daily_sales = 0 THEN 1 ELSE days_sold END)) AS BIGINT) AS n
  FROM coverage c LEFT JOIN cheapest p ON c.sku = p.sku WHERE days_coverage < 15)
SELECT sku, stock_source, on_hand, avg_daily_sales, days_coverage, supplier_name, available_quantity, unit_cost,
       CASE WHEN n > 0 AND available_quantity IS NOT NULL
            THEN CAST((n + 1000 * days - 1) // (1000 * days) AS DOUBLE) ELSE 0.0 END AS order_qty
FROM need"""


def overstock_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """SKUs with more stock than the buying rule would ever ask for, and the money this ties up."""
    lines = tables.order_lines(spark, data_dir)
    events = sales_events(lines)
    return PL.overstock(stock_table(spark, data_dir), velocity(events, valid_order_times(lines)),
                        offers_table(spark, data_dir), daily_sales(events))


OVERSTOCK_REPORT_SQL = f"""WITH {EVENTS_CTE}, {VELOCITY_CTE}, {STOCK_CTE}, {SUPPLIER_CTE},
held AS (
  SELECT s.sku, sum(on_hand) AS on_hand, coalesce(any_value(units_per_day), 0) AS units_per_day
  FROM stock s LEFT JOIN velocity v ON s.sku = v.sku WHERE s.sku IS NOT NULL GROUP BY s.sku),
spare AS (
  SELECT *, CAST(round(30000 * on_hand) - 37 * greatest(round(30000 * units_per_day), 0) AS BIGINT) // 30000 AS surplus
  FROM held)
SELECT sku, on_hand, units_per_day, CAST(surplus AS DOUBLE) AS surplus, unit_cost, surplus * unit_cost AS tied_up, last_date
FROM spare LEFT JOIN (SELECT sku, min(unit_cost) AS unit_cost FROM offers GROUP BY sku) USING (sku)
LEFT JOIN (SELECT sku, max(CAST(created_at AS DATE)) AS last_date FROM events GROUP BY sku) USING (sku)
WHERE surplus >= 1"""


# Needs and whole units are small numbers of thousandths, so integers keep the sums exact.
SUPPLIER_PURCHASE_ORDERS_SQL = f"""WITH {EVENTS_CTE}, {DAILY_CTE}, {SUMMARY_CTE}, {STOCK_CTE}, {SUPPLIER_CTE},
totals AS (SELECT sku, CAST(round(1000 * sum(on_hand)) AS BIGINT) AS stock FROM stock WHERE sku IS NOT NULL GROUP BY sku),
rates AS (
  SELECT t.sku, t.stock, coalesce(avg_daily_sales, 0) = 0 AS idle, avg_daily_sales,
         CASE WHEN coalesce(avg_daily_sales, 0) = 0 THEN 1 ELSE days_sold END AS days,
         CAST(CASE WHEN coalesce(avg_daily_sales, 0) = 0 THEN 10 ELSE round(1000 * total_quantity) END AS BIGINT) AS units
  FROM totals t LEFT JOIN summary s ON t.sku = s.sku),
needs AS (
  SELECT sku, (30 * units - stock * days + 1000 * days - 1) // (1000 * days) AS need FROM rates
  WHERE stock / 1000 / (CASE WHEN idle THEN 0.01 ELSE avg_daily_sales END) < 15 AND 30 * units > stock * days),
usable AS (
  SELECT sku, supplier_name, unit_cost, floor(available_quantity) AS units FROM offers
  WHERE unit_cost IS NOT NULL AND available_quantity >= 1
  QUALIFY row_number() OVER (PARTITION BY sku, supplier_name ORDER BY unit_cost, available_quantity DESC) = 1),
placed AS (
  SELECT u.*, need, coalesce(sum(units) OVER (PARTITION BY u.sku ORDER BY unit_cost, supplier_name
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS cheaper
  FROM usable u JOIN needs n ON u.sku = n.sku)
SELECT supplier_name, sku, unit_cost, CAST(least(units, need - cheaper) AS DOUBLE) AS order_qty,
       least(units, need - cheaper) * unit_cost AS line_cost, CAST(need AS DOUBLE) AS sku_need
FROM placed WHERE need > cheaper"""
