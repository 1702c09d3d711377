"""Order pages, keyed merges, restarts, the order API source and streams over arriving files.

Order ids, names, SKUs and API pages below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest

from rawdata import line, write_tables
from shelfcast.functions import parsing as P
from shelfcast.operators import planning as PL
from shelfcast.operators.demand import daily_sales, sales_summary
from shelfcast.operators.orders import sales_events
from shelfcast.plans import ingest, jobs, streams
from shelfcast.sources import order_api
from shelfcast.sources.tables import ORDER_LINES_SCHEMA, read_table
from shelfcast.streaming import reports as R

T = dt.datetime(2024, 7, 1, 2, 0)


def order(oid, created, items, total="20.00", customer=("Ana", "Lee")):
    return (oid, created, total, None if customer is None else customer,
            None if items is None else [(f"item {i}", sku, qty, "10.00") for i, (sku, qty) in enumerate(items)])


def page(page_id, run_id, page_no, orders, status=200, last=True, fetched=None):
    return (page_id, run_id, page_no, "2024-01-01", "2024-02-01",
            fetched or T + dt.timedelta(hours=run_id, seconds=page_no), status,
            None if last or status != 200 else f"https://shop.invalid/orders?page={page_no + 1}",
            orders if status == 200 else None)


@pytest.fixture(scope="module")
def pages_dir(spark):
    run1 = [page(1, 1, 1, [order(10, "2024-01-01T23:30:00-05:00", [("A", "1"), (" B ", "2")]),
                           order(11, "2024-01-02T10:00:00Z", []),
                           order(12, "2024-01-02T11:00:00Z", [(None, "1"), ("", "two")], customer=None)],
                 last=False),
            page(2, 1, 2, [order(13, "2024-01-03T10:00:00Z", [("C", "3")], customer=("Bo", None))])]
    run2 = [page(3, 2, 1, [order(14, "2024-01-04T10:00:00Z", [("D", "1")])], last=False),
            page(4, 2, 2, None, status=500)]
    run3 = [page(5, 3, 1, [order(10, "2024-01-01T23:30:00-05:00", [("A", "5")])])]
    return write_tables(spark, {"order_pages": run1 + run2 + run3})


def test_flattened_lines(spark, pages_dir):
    rows = ingest.order_page_ingest(spark, pages_dir).collect()
    by_order = Counter(r.order_id for r in rows)
    assert by_order == Counter({10: 3, 12: 2, 13: 1})          # run 2 failed; order 11 has no lines
    first = [r for r in rows if r.order_id == 10 and r.run_id == 1]
    assert {r.total for r in first} == {20}
    assert first[0].created_at == dt.datetime(2024, 1, 1, 23, 30)
    assert sorted(r.sku or "" for r in first) == ["A", "B"]
    nameless = [r for r in rows if r.order_id == 12]
    assert {r.customer_name for r in nameless} == {""}
    assert {r.sku for r in nameless} == {None}
    assert [r.customer_name for r in rows if r.order_id == 13] == ["Bo"]


def test_run_report_and_issues(spark, pages_dir):
    report = {r.run_id: (r.pages, r.orders, r.lines, r.failed, r.error_status)
              for r in ingest.ingest_run_report(spark, pages_dir).collect()}
    assert report == {1: (2, 4, 5, False, None), 2: (2, 1, 1, True, 500), 3: (1, 1, 1, False, None)}
    issues = sorted((r.order_id, r.line_no, r.issue)
                    for r in ingest.order_page_line_issues(spark, pages_dir).collect())
    assert issues == [(12, 1, "no_sku"), (12, 2, "no_sku")]


def test_successful_runs_without_orders_give_an_empty_history(spark, scratch_dir):
    folder = write_tables(spark, {"order_pages": [page(1, 1, 1, []), page(2, 2, 1, None)]})
    lines = jobs.order_page_upsert(spark, folder, scratch_dir)
    assert lines.count() == 0
    assert lines.columns == ingest.order_page_upsert(spark, folder).columns


def test_recorded_pages_give_the_newest_orders(spark, pages_dir):
    got = ingest.live_order_extract(spark, pages_dir, slice_days=1)
    rows = sorted((r.order_id, r.line_no, r.quantity) for r in got.collect())
    assert rows == [(10, 1, 5.0), (12, 1, 1.0), (12, 2, None), (13, 1, 3.0)]  # newest version of each order
    assert order_api.date_slices("2024-01-30", "2024-02-02", 2) == [("2024-01-30", "2024-02-01"),
                                                                    ("2024-02-01", "2024-02-02")]


def test_slices_that_cut_across_runs_lose_no_order(spark):
    def run(run_id, first, last, *days):
        made = page(run_id, run_id, 1, [order(100 + d, f"2024-01-{d:02}T00:00:00Z", [("A", "1")]) for d in days])
        return made[:3] + (f"2024-01-{first:02}", f"2024-01-{last:02}") + made[5:]

    runs = [run(1, 1, 11, 1, 10), run(2, 11, 21, 11, 14, 15, 20), run(3, 5, 15, 14)]
    folder = write_tables(spark, {"order_pages": runs})
    for days in (1, 7, 30):
        got = ingest.live_order_extract(spark, folder, slice_days=days).collect()
        assert sorted(r.order_id for r in got) == [101, 110, 111, 114, 115, 120]
    gap = write_tables(spark, {"order_pages": [runs[0], run(2, 12, 21, 12)]})
    with pytest.raises(Exception, match="no successful run covers 2024-01-11"):
        ingest.live_order_extract(spark, gap).collect()


def test_ingested_orders_reach_the_restock_report(spark, pages_dir, scratch_dir):
    for _ in range(2):
        assert jobs.order_page_ingest(spark, pages_dir, scratch_dir).count() == 6
    lines = jobs.appended_lines(spark, scratch_dir)
    assert lines.count() == 12
    stock = spark.createDataFrame([("A", "shop", "Item", 4.0)], "sku string, stock_source string, product_name string, on_hand double")
    offers = spark.createDataFrame([("A", "Maker", 9.0, 2.5)], "sku string, supplier_name string, available_quantity double, unit_cost double")
    coverage = PL.stock_coverage(stock, sales_summary(daily_sales(sales_events(lines))))
    report = PL.restock_report(coverage, offers).collect()
    assert [(r.sku, r.avg_daily_sales, r.supplier_name) for r in report] == [("A", 12.0, "Maker")]


def test_velocity_stream_keeps_late_rows_on_the_window_start(spark, scratch_dir):
    arrivals = os.path.join(scratch_dir, "arrivals")
    os.makedirs(arrivals)
    for i, when in enumerate(["2024-03-31T10:00:00Z", "2024-03-01T10:00:00Z", "2024-03-01T09:59:58Z"]):
        _write_part(spark, [line(i, 1, when, "A", "30")], arrivals, f"part-{i}")
        R.start_velocity(R.order_line_stream(spark, arrivals), f"{scratch_dir}/sink",
                         f"{scratch_dir}/checkpoint").awaitTermination()
    assert [tuple(r) for r in R.current_velocity(spark, f"{scratch_dir}/sink").collect()] == [("A", 2.0)]


@pytest.mark.parametrize("header, target", [
    (None, None), ("", None), ('<https://a.invalid/1>; rel="previous"', None),
    ('<https://a.invalid/1>; rel="previous", <https://a.invalid/2?ids=3,4;5>; rel="next"',
     "https://a.invalid/2?ids=3,4;5"),
    ("<https://a.invalid/2>;title=\"a, <b>; rel=next\" ; rel=next", "https://a.invalid/2"),
    ('<https://a.invalid/2>; title="rel=next"; rel=last', None),
    ('<https://a.invalid/2>; REL="last Next"; rel="first"', "https://a.invalid/2")])
def test_next_page_comes_from_the_link_header(header, target):
    assert order_api.link_target(header, "next") == target


def test_parsing_rules(spark):
    rows = [(" 2 ",), ("2.0",), ("1,5",), ("x",), ("",), (None,), ("-1",), ("NaN",), (".5",), ("€54,90",)]
    df = spark.createDataFrame(rows, "t string")
    got = [r[0] for r in df.select(P.parse_decimal("t")).collect()]
    assert got == [2.0, 2.0, None, None, None, None, -1.0, None, 0.5, None]
    times = ["2024-01-01T23:30:00-05:00", "2024-02-30T10:00:00Z", "31/12/2023 14:05", "n/a",
             "2024-06-01T00:00:00.123+00:00", "2024-06-01 00:00:00"]
    tdf = spark.createDataFrame([(t,) for t in times], "t string")
    parsed = [r[0] for r in tdf.select(P.parse_wall_clock("t")).collect()]
    assert parsed == [dt.datetime(2024, 1, 1, 23, 30), None, None, None,
                      dt.datetime(2024, 6, 1), None]
    names = spark.createDataFrame([("Orchid+Vale.v2.csv",), ("a b.CSV",), ("store old town.csv",)], "f string")
    assert [(r[0], r[1]) for r in names.select(P.file_stem("f"), P.is_csv_file("f")).collect()] == [
        ("Orchid+Vale.v2", True), ("a b", False), ("store old town", True)]


def _write_part(spark, rows, folder, name):
    """Write one arriving file of order lines; the rows are made up for the test."""
    path = os.path.join(folder, name)
    spark.createDataFrame(rows, ORDER_LINES_SCHEMA).coalesce(1).write.mode("overwrite").parquet(path)
    for f in os.listdir(path):
        if f.endswith(".parquet"):
            os.rename(os.path.join(path, f), os.path.join(folder, f"{name}.parquet"))


def test_streams_survive_restart_and_late_lines(spark, scratch_dir):
    arrivals = os.path.join(scratch_dir, "arrivals")
    os.makedirs(arrivals)
    parts = [
        [line(1, 1, "2024-03-10T10:00:00Z", "A", "2"), line(2, 1, "2024-03-11T10:00:00Z", "B", "1")],
        [line(3, 1, "2024-03-12T10:00:00Z", "A", "3"), line(3, 1, "2024-03-12T10:00:00Z", "A", "3")],
        [line(4, 1, "2024-03-10T18:00:00Z", "A", "4"),              # late line for an older day
         line(1, 1, "2024-03-10T10:00:00Z", "A", "2")],             # copy of an early line
    ]
    sink, cp = os.path.join(scratch_dir, "daily"), os.path.join(scratch_dir, "daily-cp")
    dsink, dcp = os.path.join(scratch_dir, "dedup"), os.path.join(scratch_dir, "dedup-cp")
    ssink, scp = os.path.join(scratch_dir, "summary"), os.path.join(scratch_dir, "summary-cp")
    for i, rows in enumerate(parts):
        _write_part(spark, rows, arrivals, f"part-{i}")
        stream = R.order_line_stream(spark, arrivals)
        for q in (R.start_daily_sales(stream, sink, cp), R.start_order_dedup(stream, dsink, dcp),
                  R.start_sku_summary(stream, ssink, scp)):
            q.awaitTermination()
            assert q.exception() is None
    daily = {(r.sku, str(r.order_date)): r.quantity for r in R.current_daily_sales(spark, sink).collect()}
    assert daily == {("A", "2024-03-10"): 8.0, ("B", "2024-03-11"): 1.0, ("A", "2024-03-12"): 6.0}
    assert spark.read.parquet(dsink).count() == 4
    summary = {r.sku: (r.avg_daily_sales, r.days_sold) for r in R.current_sku_summary(spark, ssink).collect()}
    assert summary == {"A": (7.0, 2), "B": (1.0, 1)}


def test_streams_read_tables_of_several_files(spark):
    folder = write_tables(spark, {})
    rows = [line(i, 1, "2024-03-10T10:00:00Z", "A", "1") for i in (1, 2, 3, 1)]
    spark.createDataFrame(rows, ORDER_LINES_SCHEMA).repartition(2).write.mode("append").parquet(
        os.path.join(folder, "order_lines.parquet"))
    assert sorted(r.order_id for r in streams.stream_order_dedup(spark, folder).collect()) == [1, 2, 3]
    assert [r.quantity for r in streams.stream_daily_sku_sales(spark, folder).collect()] == [4.0]


def test_streams_read_tables_of_one_file(spark, scratch_dir):
    rows = [line(i, 1, "2024-03-10T10:00:00Z", "A", "1") for i in (1, 2, 1)]
    _write_part(spark, rows, scratch_dir, "order_lines")
    assert os.path.isfile(os.path.join(scratch_dir, "order_lines.parquet"))
    assert sorted(r.order_id for r in streams.stream_order_dedup(spark, scratch_dir).collect()) == [1, 2]
