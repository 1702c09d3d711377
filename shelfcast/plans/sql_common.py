"""Shared SQL fragments for the DuckDB statements that restate each report.

The statements run over views named after the raw tables and spell out the
same reading rules as ``shelfcast.functions.parsing``.  Tests run them next to
the Spark plans and compare the rows.
"""

DECIMAL_RE = "'[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)'"
ISO_RE = ("'[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,9})?"
          "(Z|[+-][0-9]{2}:[0-9]{2})'")


def sql_decimal(col: str) -> str:
    return f"(CASE WHEN regexp_full_match(trim({col}), {DECIMAL_RE}) THEN CAST(trim({col}) AS DOUBLE) END)"


def sql_decimal_or_zero(col: str) -> str:
    return f"coalesce({sql_decimal(col)}, 0.0)"


def sql_money(col: str) -> str:
    return (f"(CASE WHEN regexp_full_match(trim({col}), {DECIMAL_RE}) "
            f"THEN TRY_CAST(trim({col}) AS DECIMAL(18,2)) END)")


def sql_wall_clock(col: str) -> str:
    return (f"(CASE WHEN regexp_full_match({col}, {ISO_RE}) "
            f"THEN TRY_CAST(substr({col}, 1, 19) AS TIMESTAMP) END)")


def sql_key(col: str) -> str:
    return f"NULLIF(trim({col}), '')"


def sql_stem(col: str) -> str:
    return f"regexp_replace({col}, '[.][^./]*$', '')"


# Demand events: SKU, wall-clock time and lenient quantity of usable order rows.
EVENTS_CTE = f"""events AS (
  SELECT * FROM (
    SELECT {sql_key('sku')} AS sku, {sql_wall_clock('created_at')} AS created_at,
           {sql_decimal_or_zero('quantity')} AS quantity
    FROM order_lines) e
  WHERE sku IS NOT NULL AND created_at IS NOT NULL)"""

DAILY_CTE = """daily AS (
  SELECT sku, CAST(created_at AS DATE) AS order_date, sum(quantity) AS quantity,
         count(*) AS lines
  FROM events GROUP BY 1, 2)"""

SUMMARY_CTE = """summary AS (
  SELECT sku, avg(quantity) AS avg_daily_sales, count(*) AS days_sold,
         sum(quantity) AS total_quantity, min(order_date) AS first_date,
         max(order_date) AS last_date
  FROM daily GROUP BY sku)"""

VELOCITY_CTE = f"""latest AS (
  SELECT max({sql_wall_clock('created_at')}) AS l FROM order_lines),
velocity AS (
  SELECT sku, sum(quantity) / 30.0 AS units_per_day
  FROM events, latest WHERE created_at >= l - INTERVAL 30 DAY GROUP BY sku)"""

CUT_CTE = """cut_base AS (
  SELECT count(*) AS n, 0.6 * (count(*) - 1) AS h FROM velocity),
ordered AS (
  SELECT units_per_day AS v, row_number() OVER (ORDER BY units_per_day) - 1 AS k FROM velocity),
cut AS (
  SELECT max(CASE WHEN k = floor(h) THEN v END)
         + (max(h) - floor(max(h))) * (max(CASE WHEN k = ceil(h) THEN v END)
                                       - max(CASE WHEN k = floor(h) THEN v END)) AS velocity_cut,
         max(n) AS skus
  FROM cut_base LEFT JOIN ordered ON true)"""

SUPPLIER_CTE = f"""offers AS (
  SELECT {sql_key('sku')} AS sku, {sql_decimal_or_zero('available_quantity')} AS available_quantity,
         {sql_decimal('unit_cost')} AS unit_cost, lead_time_days,
         {sql_stem('file_name')} AS supplier_name, 'supplier' AS source
  FROM supplier_feed WHERE file_name LIKE '%.csv')"""

STOCK_CTE = f"""stock AS (
  SELECT {sql_key('sku')} AS sku, product_name, {sql_decimal_or_zero('on_hand')} AS on_hand, bin,
         {sql_stem('file_name')} AS stock_source, 'my_stock' AS source
  FROM stock_counts WHERE file_name LIKE '%.csv')"""

TREND_CTE = f"""trend AS (
  SELECT {sql_key('sku')} AS sku, {sql_decimal('trend_score')} AS trend_score,
         {sql_decimal('avg_market_price')} AS avg_market_price, search_volume,
         {sql_stem('file_name')} AS trend_source, 'trend_data' AS source
  FROM trend_feed WHERE file_name LIKE '%.csv')"""
