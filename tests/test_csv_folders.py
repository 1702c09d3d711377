"""CSV export folders read as feed rows: header binding, file choice and exact round trips.

Supplier names, SKUs and quantities written by the tests are made up for them.
"""

from __future__ import annotations

import csv
import os
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rawdata import write_tables
from shelfcast.operators import master_data as M
from shelfcast.plans import jobs
from shelfcast.sources import csv_folders, tables


def _write(path: str, header: list[str], rows: list[list], bom: bool = False) -> None:
    with open(path, "w", newline="", encoding="utf-8") as out:
        if bom:
            out.write("﻿")
        writer = csv.writer(out, quoting=csv.QUOTE_NOTNULL)
        if header:
            writer.writerow(header)
        writer.writerows(rows)


@pytest.fixture()
def offer_folder(scratch_dir):
    folder = os.path.join(scratch_dir, "offers")
    os.makedirs(os.path.join(folder, "archive"))
    _write(os.path.join(folder, "acme.csv"), ["sku", "AvailableQuantity", "UnitCost"],
           [["A", "10", "2.50"], ["B", "0", "1,200.00"]])
    # Reordered columns, an extra column and a missing one (no lead time anywhere here).
    _write(os.path.join(folder, "Bolt & Sons.v2.csv"), ["UnitCost", "note", "sku"],
           [["3", 'says "fresh"', "A"], ["", None, "C"]], bom=True)
    _write(os.path.join(folder, "empty.csv"), [], [])
    _write(os.path.join(folder, "header_only.csv"), ["sku", "UnitCost"], [])
    _write(os.path.join(folder, "old.CSV"), ["sku", "UnitCost"], [["A", "0.1"]])
    _write(os.path.join(folder, "readme.txt"), ["sku"], [["A"]])
    _write(os.path.join(folder, "archive", "2023.csv"), ["sku", "UnitCost"], [["A", "0.2"]])
    return folder


def test_header_names_rename_and_number_repeats():
    assert csv_folders.header_names('﻿sku,"Quantity On Hand",bin,bin') == [
        "sku", "on_hand", "bin", "bin.1"]
    assert csv_folders.header_names("") == []
    assert csv_folders.header_names("sku,,UnitCost,") == ["sku", "_c1", "unit_cost", "_c3"]


def test_awkward_header_names(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "odd_headers")
    os.makedirs(folder)
    _write(os.path.join(folder, "x.csv"), ["sku", "", "note `a`", "a.b", "UnitCost"],
           [["A", "1", "n", "d", "2"]])
    rows = csv_folders.read_feed_folder(spark, folder, "supplier")
    assert rows.columns == ["file_name", "sku", "available_quantity", "unit_cost",
                            "lead_time_days", "_c1", "note `a`", "a.b"]
    assert [tuple(r) for r in rows.collect()] == [("x.csv", "A", None, "2", None, "1", "n", "d")]


def test_folder_rows_bound_by_name(spark, offer_folder):
    rows = csv_folders.read_feed_folder(spark, offer_folder, "supplier")
    assert rows.columns == ["file_name", "sku", "available_quantity", "unit_cost",
                            "lead_time_days", "note"]
    got = sorted(tuple(r) for r in rows.collect())
    assert got == [
        ("Bolt & Sons.v2.csv", "A", None, "3", None, 'says "fresh"'),
        ("Bolt & Sons.v2.csv", "C", None, None, None, None),
        ("acme.csv", "A", "10", "2.50", None, None),
        ("acme.csv", "B", "0", "1,200.00", None, None),
    ]


def test_folder_feeds_master_data(spark, offer_folder):
    offers = M.supplier_offers(csv_folders.read_feed_folder(spark, offer_folder, "supplier"))
    got = sorted((r.sku, r.supplier_name, r.available_quantity, r.unit_cost)
                 for r in offers.collect())
    assert got == [("A", "Bolt & Sons.v2", 0.0, 3.0), ("A", "acme", 10.0, 2.5),
                   ("B", "acme", 0.0, None), ("C", "Bolt & Sons.v2", 0.0, None)]


def test_empty_folder(spark, scratch_dir):
    assert csv_folders.read_feed_folder(spark, scratch_dir, "trend").count() == 0


EXPORT_NAMES = {v: k for k, v in csv_folders.EXPORT_HEADER_NAMES.items()}


def _export_files(feed, folder: str) -> str:
    """Write each file of a feed table as that CSV file, export header names and a
    column order shuffled per file."""
    frame = feed.select(*[F.col(c).cast("string") for c in feed.columns]).toPandas()
    frame = frame.astype(object).where(frame.notna(), None)
    columns = [c for c in frame.columns if c != "file_name"]
    os.makedirs(folder)
    shuffle = random.Random(7)
    for name, part in frame.groupby("file_name", dropna=True):
        order = columns[:]
        shuffle.shuffle(order)
        rows = [list(rec) for rec in part[order].itertuples(index=False)]
        _write(os.path.join(folder, name), [EXPORT_NAMES.get(c, c) for c in order], rows)
    return folder


@pytest.mark.parametrize("kind,table", [("supplier", "supplier_feed"), ("stock", "stock_counts"),
                                        ("trend", "trend_feed")])
@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_exact_round_trip_of_feed_tables(spark, data_root, scratch_dir, kind, table, sf):
    """Every ``.csv`` file of a feed table, written with export headers in a shuffled
    column order per file, reads back to the same rows; an empty value reads as NULL."""
    source = tables.read_table(spark, os.path.join(data_root, sf), table)
    folder = _export_files(source, os.path.join(scratch_dir, kind))
    back = csv_folders.read_feed_folder(spark, folder, kind)
    assert back.schema == source.schema
    want = source.where(source.file_name.endswith(".csv")).select(
        *[F.nullif(F.col(f.name), F.lit("")).alias(f.name) if f.dataType == T.StringType()
          else F.col(f.name) for f in source.schema.fields])
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, want.collect()),
                                                                  key=repr)


def test_refresh_from_folders_matches_table_refresh(spark, data_root, scratch_dir):
    data = os.path.join(data_root, "odd")
    folders = [_export_files(tables.read_table(spark, data, t), os.path.join(scratch_dir, t))
               for t in ("supplier_feed", "stock_counts", "trend_feed")]
    from_folders = jobs.master_data_refresh_from_folders(spark, *folders,
                                                         os.path.join(scratch_dir, "a"))
    from_tables = jobs.master_data_refresh(spark, data, os.path.join(scratch_dir, "b"))
    assert sorted(from_folders.collect()) == sorted(from_tables.collect())


def test_stored_feed_files_bind_by_header_name(spark):
    files = [  # made up for the test
        (1, "my_stock", "shop.csv", '\ufeff"Quantity On Hand",Notes,SKU\r\n"1,5","a ""b""\r\nc",A\r\n\r\n"", x'),
        (2, "supplier_lists", "maker.csv", "Unit Cost,sku,AvailableQuantity,on_hand\n 15,B,n/a,3\n"),
        (3, "my_stock", "old.CSV", "sku\nZ\n"), (4, "my_stock", "none.csv", "")]
    folder = write_tables(spark, {"feed_files": files})
    rows = [{k: v for k, v in r.asDict().items() if v is not None} for r in jobs.csv_folder_load(spark, folder).collect()]
    assert sorted(rows, key=str) == sorted([
        {"folder": "my_stock", "file_name": "shop.csv", "on_hand": "1,5", "sku": "A"},
        {"folder": "my_stock", "file_name": "shop.csv"},
        {"folder": "supplier_lists", "file_name": "maker.csv", "unit_cost": " 15", "sku": "B",
         "available_quantity": "n/a"}], key=str)
