"""Paged order API as a Spark data source: one date slice per task.

``spark.read.format("shop_orders")`` splits the requested creation-date range
into half-open slices; every slice becomes an input partition whose task asks
the API for the first page of its slice and follows next-page links until
none is left.  Rows are raw orders (nested customer and line items); typing
and flattening happen in Spark with ``operators.pages``.  A non-200 answer
that survives the retries fails the task instead of saving a partial extract.

Options: ``base_url`` of the shop's order endpoint, ``token`` and the header that carries it
(``auth_header``), the range ``from_date`` and ``to_date``, ``slice_days`` and ``retries``.
Pages that were recorded earlier are a table; read them with ``plans.ingest``.
"""

from __future__ import annotations

import datetime as dt
import json
import re
import time
import urllib.error
import urllib.parse
import urllib.request

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import LongType, StringType, StructField, StructType, IntegerType

from shelfcast.sources.tables import API_ORDER_TYPE

SOURCE_NAME = "shop_orders"
PAGE_SIZE = 250
RETRY_STATUSES = {429, 500, 502, 503}

ORDER_ROW_SCHEMA = StructType([
    StructField("run_id", LongType()),
    StructField("page_id", LongType()),
    StructField("slice_from", StringType()),
    StructField("slice_to", StringType()),
    StructField("page_no", IntegerType()),
    StructField("order_pos", IntegerType()),
    StructField("o", API_ORDER_TYPE),
])


class SlicePartition(InputPartition):
    def __init__(self, index: int, slice_from: str, slice_to: str):
        super().__init__(index)
        self.index = index
        self.slice_from = slice_from
        self.slice_to = slice_to


def date_slices(from_date: str, to_date: str, days: int) -> list[tuple[str, str]]:
    """Half-open [from, to) slices of ``days`` days covering the range; none overlap."""
    start = dt.date.fromisoformat(from_date)
    end = dt.date.fromisoformat(to_date)
    out = []
    while start < end:
        stop = min(start + dt.timedelta(days=days), end)
        out.append((start.isoformat(), stop.isoformat()))
        start = stop
    return out


# A Link header (RFC 8288) is a list of <target> values, each followed by ;name=value parameters.
LINK_PARAMETER = r'\s*;\s*([\w*-]+)\s*(?:=\s*(?:"((?:[^"\\]|\\.)*)"|([^\s;,"]*)))?'
LINK_VALUE = re.compile(rf"<([^>]*)>((?:{LINK_PARAMETER})*)")


def link_target(header: str | None, relation: str) -> str | None:
    """The target of the first link in a ``Link`` header that has the relation, or None."""
    for link in LINK_VALUE.finditer(header or ""):
        relations = next((quoted or bare for name, quoted, bare in re.findall(LINK_PARAMETER, link[2])
                          if name.lower() == "rel"), "")
        if relation in relations.lower().split():
            return link[1]
    return None


class HttpTransport:
    """GET pages from the shop's order endpoint; follows ``rel="next"`` links."""

    def __init__(self, options: dict):
        self.base_url = options["base_url"]
        self.headers = {options.get("auth_header", "Authorization"): options.get("token", ""),
                        "Content-Type": "application/json"}
        self.retries = int(options.get("retries", "3"))

    def first(self, slice_from: str, slice_to: str) -> str:
        query = urllib.parse.urlencode({"status": "any", "created_at_min": slice_from,
                                        "created_at_max": slice_to, "limit": PAGE_SIZE})
        return f"{self.base_url}?{query}"

    def fetch(self, url: str):
        request = urllib.request.Request(url, headers=self.headers)
        for attempt in range(self.retries + 1):
            try:
                with urllib.request.urlopen(request, timeout=60) as response:
                    body = json.loads(response.read().decode("utf-8"))
                    return 200, body.get("orders", []), link_target(response.headers.get("Link"), "next")
            except urllib.error.HTTPError as err:
                if err.code not in RETRY_STATUSES or attempt == self.retries:
                    return err.code, None, None
            except OSError:  # a timeout or a dropped connection
                if attempt == self.retries:
                    raise
            time.sleep(2 ** attempt)
        return 599, None, None


class OrderApiReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options

    def partitions(self):
        slices = date_slices(self.options["from_date"], self.options["to_date"],
                             int(self.options.get("slice_days", "1")))
        return [SlicePartition(i, lo, hi) for i, (lo, hi) in enumerate(slices)]

    def read(self, partition: SlicePartition):
        transport = HttpTransport(self.options)
        url = transport.first(partition.slice_from, partition.slice_to)
        page_no = 0
        while url:
            page_no += 1
            status, orders, url = transport.fetch(url)
            if status != 200:
                raise RuntimeError(f"order API answered {status} for slice "
                                   f"{partition.slice_from}..{partition.slice_to}, page {page_no}")
            for pos, order in enumerate(orders or []):
                # The API may count both ends of a range in; slices are half-open.
                if not partition.slice_from <= (order.get("created_at") or "")[:10] < partition.slice_to:
                    continue
                yield (partition.index, None, partition.slice_from, partition.slice_to, page_no,
                       pos, _order_tuple(order))


def _order_tuple(order: dict):
    customer = order.get("customer")
    items = order.get("line_items")
    return (order.get("id"), order.get("created_at"), order.get("total_price"),
            None if customer is None else (customer.get("first_name"), customer.get("last_name")),
            None if items is None else [(i.get("name"), i.get("sku"), i.get("quantity"), i.get("price"))
                                        for i in items])


class OrderApiDataSource(DataSource):
    """``spark.read.format("shop_orders")``: orders of a creation-date range, one slice per task."""

    @classmethod
    def name(cls) -> str:
        return SOURCE_NAME

    def schema(self):
        return ORDER_ROW_SCHEMA

    def reader(self, schema):
        return OrderApiReader(dict(self.options))


def register(spark) -> None:
    spark.dataSource.register(OrderApiDataSource)
