"""Order-page ingest and stored-order-history reports.

Each function takes a session and the folder holding the raw tables and
returns a lazy DataFrame; ``*_SQL`` constants restate the result in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import orders as O
from shelfcast.operators import pages as PG
from shelfcast.plans.sql_common import sql_decimal, sql_key, sql_money, sql_wall_clock
from shelfcast.session import tasks_for
from shelfcast.sources import order_api, tables

RANGE_FROM = "2024-06-01"
RANGE_TO = "2024-06-15"


def ingest_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages, orders and lines per extract run and whether it failed."""
    return PG.run_outcomes(tables.order_pages(spark, data_dir))


INGEST_RUN_REPORT_SQL = """SELECT run_id, min(slice_from) AS slice_from, min(slice_to) AS slice_to,
       count(*) AS pages,
       CAST(sum(CASE WHEN status = 200 THEN coalesce(len(orders), 0) ELSE 0 END) AS BIGINT) AS orders,
       CAST(sum(CASE WHEN status = 200 THEN coalesce(list_sum([coalesce(len(o.line_items), 0)
                                                    FOR o IN orders]), 0) ELSE 0 END) AS BIGINT) AS lines,
       bool_or(status <> 200) AS failed,
       arg_min(status, page_no) FILTER (WHERE status <> 200) AS error_status,
       min(fetched_at) AS first_fetched_at
FROM order_pages GROUP BY run_id"""

_GOOD_ORDERS_CTE = """good AS (
  SELECT * FROM order_pages WHERE run_id IN (
    SELECT run_id FROM order_pages GROUP BY run_id HAVING bool_and(status = 200))),
page_orders AS (
  SELECT run_id, page_id, fetched_at, unnest(orders) AS o,
         unnest(generate_series(1, len(orders))) AS order_pos
  FROM good WHERE orders IS NOT NULL AND len(orders) > 0),
items AS (
  SELECT run_id, page_id, fetched_at, order_pos, o, unnest(o.line_items) AS item,
         unnest(generate_series(1, len(o.line_items))) AS line_no
  FROM page_orders WHERE o.line_items IS NOT NULL AND len(o.line_items) > 0)"""

_LINE_SELECT = f"""SELECT o.id AS order_id, CAST(line_no AS INTEGER) AS line_no,
       {sql_wall_clock('o.created_at')} AS created_at,
       trim(concat_ws(' ', o.customer.first_name, o.customer.last_name)) AS customer_name,
       item.name AS product, {sql_key('item.sku')} AS sku, {sql_decimal('item.quantity')} AS quantity,
       {sql_money('item.price')} AS price, {sql_money('o.total_price')} AS total, run_id"""


def order_page_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines flattened from the pages of every successful extract run."""
    return PG.ingest_lines(tables.order_pages(spark, data_dir))


ORDER_PAGE_INGEST_SQL = f"WITH {_GOOD_ORDERS_CTE} {_LINE_SELECT} FROM items"


def order_page_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order history keyed by order: only the newest successful version of each order."""
    return PG.upsert_lines(tables.order_pages(spark, data_dir))


ORDER_PAGE_UPSERT_SQL = f"""WITH {_GOOD_ORDERS_CTE},
newest AS (
  SELECT o.id AS id, arg_max(struct_pack(fetched_at := fetched_at, page_id := page_id,
                                         order_pos := order_pos),
                             struct_pack(fetched_at := fetched_at, page_id := page_id,
                                         order_pos := order_pos)) AS v
  FROM page_orders GROUP BY o.id)
{_LINE_SELECT} FROM items JOIN newest n ON items.o.id = n.id
  AND items.fetched_at = n.v.fetched_at AND items.page_id = n.v.page_id
  AND items.order_pos = n.v.order_pos"""

ORDER_HISTORY_COMPACTION_SQL = ORDER_PAGE_UPSERT_SQL.replace("order_pages", "slice_pages")


def order_range_extract(spark: SparkSession, data_dir: str, from_date: str = RANGE_FROM,
                        to_date: str = RANGE_TO) -> DataFrame:
    """Lines of orders created within [from_date, to_date) from successful runs."""
    return PG.range_lines(tables.order_pages(spark, data_dir), from_date, to_date)


ORDER_RANGE_EXTRACT_SQL = f"""WITH {_GOOD_ORDERS_CTE}
SELECT * FROM ({_LINE_SELECT} FROM items)
WHERE created_at >= TIMESTAMP '{RANGE_FROM}' AND created_at < TIMESTAMP '{RANGE_TO}'"""


def order_page_line_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine list of line items without SKU or with unreadable quantity or price."""
    return PG.line_issues(tables.order_pages(spark, data_dir))


def _readable(col: str) -> str:
    return f"coalesce({sql_decimal(col)} IS NOT NULL, false)"


ORDER_PAGE_LINE_ISSUES_SQL = f"""WITH {_GOOD_ORDERS_CTE}
SELECT * FROM (
  SELECT run_id, page_id, o.id AS order_id, CAST(line_no AS INTEGER) AS line_no,
         CASE WHEN {sql_key('item.sku')} IS NULL THEN 'no_sku'
              WHEN NOT {_readable('item.quantity')} THEN 'bad_quantity'
              WHEN NOT {_readable('item.price')} THEN 'bad_price' END AS issue,
         item.quantity AS raw_quantity, item.price AS raw_price
  FROM items) WHERE issue IS NOT NULL"""


def order_lines_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored order lines with every field typed and the first failed check tagged."""
    return O.typed_order_lines(tables.order_lines(spark, data_dir))


ORDER_LINES_TYPED_SQL = f"""SELECT order_id, line_no, created_at, CAST(created_at AS DATE) AS order_date,
       customer_name, product, sku, quantity, price, total,
       CASE WHEN created_at IS NULL THEN 'bad_time' WHEN sku IS NULL THEN 'no_sku'
            WHEN quantity IS NULL THEN 'bad_quantity' END AS issue
FROM (SELECT order_id, line_no, {sql_wall_clock('created_at')} AS created_at, customer_name, product,
             {sql_key('sku')} AS sku, {sql_decimal('quantity')} AS quantity,
             {sql_money('price')} AS price, {sql_money('total')} AS total FROM order_lines)"""


def order_lines_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One copy of each order line appended more than once."""
    lines = tables.order_lines(spark, data_dir)
    return O.dedup_order_lines(lines, tasks_for(spark, lines.count()))


ORDER_LINES_DEDUP_SQL = "SELECT DISTINCT * FROM order_lines"


def repeated_order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with a line stored more than once, with row and version counts."""
    return O.repeated_orders(tables.order_lines(spark, data_dir))


REPEATED_ORDER_REPORT_SQL = """WITH versions AS (
  SELECT order_id, line_no, count(*) AS copies FROM order_lines
  GROUP BY order_id, line_no, created_at, customer_name, product, sku, quantity, price, total),
per_line AS (
  SELECT order_id, line_no, sum(copies) AS rows, count(*) AS versions FROM versions GROUP BY 1, 2)
SELECT order_id, CAST(sum(rows) AS BIGINT) AS line_rows, CAST(sum(versions) AS BIGINT) AS distinct_rows,
       count(*) AS distinct_lines
FROM per_line GROUP BY order_id HAVING max(rows) >= 2"""


def live_order_extract(spark: SparkSession, data_dir: str, slice_days: int = 7, **options: str) -> DataFrame:
    """Order lines of the creation dates that the successful extract runs cover.

    With a ``base_url`` (and further options of ``sources.order_api``) they are fetched from the
    shop's paged API, ``slice_days`` days per task.  Without one the recorded pages are read
    instead, each order in its newest version; a day that no successful run covers is an error.
    """
    good = PG.successful_pages(tables.order_pages(spark, data_dir))
    span = good.agg(F.min("slice_from").alias("lo"), F.max("slice_to").alias("hi")).first()
    if "base_url" in options:
        order_api.register(spark)
        start = span["lo"] or "1970-01-01"
        return PG.order_lines_from_orders(
            spark.read.format(order_api.SOURCE_NAME)
            .options(from_date=start, to_date=span["hi"] or start, slice_days=str(slice_days), **options).load())
    missing = PG.first_uncovered_day(good).first()["day"]
    if missing:
        raise LookupError(f"no successful run covers {missing}, part of {span['lo']}..{span['hi']}")
    created = F.substring("o.created_at", 1, 10)
    newest = PG.latest_order_versions(PG.page_orders(good))
    return PG.order_lines_from_orders(newest.where((created >= span["lo"]) & (created < span["hi"])))


def extract_replay_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date ranges whose newest extract run failed, to be fetched again."""
    return PG.replay_ranges(tables.read_table(spark, data_dir, "slice_pages"))


EXTRACT_REPLAY_PLAN_SQL = """WITH runs AS (
  SELECT run_id, CAST(min(slice_from) AS DATE) AS f, CAST(min(slice_to) AS DATE) AS t,
         bool_or(status <> 200) AS failed, min(fetched_at) AS fetched FROM slice_pages GROUP BY run_id),
covered AS (SELECT *, CAST(unnest(generate_series(f, t - 1, INTERVAL 1 DAY)) AS DATE) AS day FROM runs),
newest AS (
  SELECT *, bool_and(failed) OVER (PARTITION BY day) AS missing FROM covered
  QUALIFY row_number() OVER (PARTITION BY day ORDER BY fetched DESC, run_id DESC) = 1),
stretches AS (
  SELECT *, day - CAST(row_number() OVER (ORDER BY day) AS INTEGER) AS stretch FROM newest WHERE failed)
SELECT min(day) AS from_date, max(day) + 1 AS to_date, count(*) AS days,
       CAST(sum(CASE WHEN missing THEN 1 ELSE 0 END) AS BIGINT) AS missing_days,
       count(DISTINCT run_id) AS failed_runs
FROM stretches GROUP BY stretch"""
