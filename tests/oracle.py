"""Compare a Spark DataFrame with a DuckDB statement over the same raw tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

RAW_TABLES = ["order_lines", "order_pages", "slice_pages", "supplier_feed", "stock_counts", "trend_feed"]


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.9g}") if value != 0 else 0.0
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    return value


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(df, data_dir: str, sql: str, columns: list[str] | None = None) -> int:
    """Rows of ``df`` and of ``sql`` agree as multisets (floats to 9 digits)."""
    cols, expected = duck_rows(data_dir, sql)
    names = columns or df.columns
    assert [c.lower() for c in cols] == [c.lower() for c in names], (cols, names)
    got = [tuple(r) for r in df.select(*names).collect()]
    want, have = normalise(expected), normalise(got)
    if want != have:
        missing = list((want - have).elements())[:5]
        extra = list((have - want).elements())[:5]
        raise AssertionError(f"{len(expected)} expected vs {len(got)} rows; "
                             f"missing {missing}; unexpected {extra}")
    return len(got)
