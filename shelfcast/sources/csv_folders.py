"""Folders of CSV exports (supplier offers, own stock, market trends) read as feed rows.

Shops keep master data as one CSV file per supplier, stock location or trend
source, dropped into a folder.  The files do not agree on their headers: columns
come in different orders, some files lack a column, and the names are the
exporting tool's (``AvailableQuantity``, ``Quantity On Hand``).  This module
turns such a folder into the raw feed layout the master-data operators read:
``file_name`` plus one text column per header name, bound by name.

Only the folder's own files whose names end in ``.csv`` (case-sensitive) are
read; subfolders are not entered.  Each file's header is its first line, read on
the driver one line per file (work that grows with the number of files, not with
their size).  Files that share a header are then read together by Spark's CSV
reader, so the rows themselves are parsed on the executors, split across tasks,
and the groups are unioned by column name with NULL for a column a file lacks.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.sources import tables

# Header names used by the shop's CSV exports, mapped to the feed layout's column names.
EXPORT_HEADER_NAMES = {
    "AvailableQuantity": "available_quantity",
    "UnitCost": "unit_cost",
    "Quantity On Hand": "on_hand",
    "TrendScore": "trend_score",
}

FEED_SCHEMAS = {
    "supplier": tables.SUPPLIER_FEED_SCHEMA,
    "stock": tables.STOCK_COUNTS_SCHEMA,
    "trend": tables.TREND_FEED_SCHEMA,
}


def _fs(spark: SparkSession, folder: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def csv_files(spark: SparkSession, folder: str) -> list[str]:
    """Paths of the files directly in ``folder`` whose names end in ``.csv``, sorted."""
    fs, path = _fs(spark, folder)
    return sorted(str(s.getPath().toString()) for s in fs.listStatus(path)
                  if s.isFile() and s.getPath().getName().endswith(".csv"))


def _first_line(spark: SparkSession, file_path: str) -> str:
    jvm = spark.sparkContext._jvm
    fs, path = _fs(spark, file_path)
    stream = fs.open(path)
    try:
        reader = jvm.java.io.BufferedReader(
            jvm.java.io.InputStreamReader(stream, jvm.java.nio.charset.StandardCharsets.UTF_8))
        line = reader.readLine()
    finally:
        stream.close()
    return "" if line is None else str(line)


def _plain_name(uri_name):
    """A file name as listed, from its percent-encoded URI form ('+' stays '+')."""
    return F.url_decode(F.replace(uri_name, F.lit("+"), F.lit("%2B")))


def header_names(line: str, rename: dict[str, str] | None = None) -> list[str]:
    """Column names of one CSV header line: unquoted, renamed, repeats numbered.

    A byte-order mark is dropped.  An empty name becomes ``_c<position>``, as
    Spark names unnamed CSV columns.  A name that repeats gets ``.1``, ``.2``
    ... on its later copies so that every column keeps its values.
    """
    rename = EXPORT_HEADER_NAMES if rename is None else rename
    raw = next(csv.reader([line.lstrip("\ufeff")]), [])
    names: list[str] = []
    seen: dict[str, int] = {}
    for position, name in enumerate(raw):
        name = rename.get(name, name) or f"_c{position}"
        if name in seen:
            seen[name] += 1
            name = f"{name}.{seen[name]}"
        else:
            seen[name] = 0
        names.append(name)
    return names


def _ref(name: str):
    return F.col("`" + name.replace("`", "``") + "`")


def read_csv_folder(spark: SparkSession, folder: str, rename: dict[str, str] | None = None,
                    multi_line: bool = False) -> DataFrame:
    """All rows of the folder's ``.csv`` files as text columns plus ``file_name``.

    Values stay text (typing and lenient number rules belong to the
    master-data operators).  An empty field, quoted or not, is NULL, and a
    quote inside a quoted value is doubled.
    Files with no header line contribute no rows.  Large files are split
    across tasks; pass ``multi_line=True`` when quoted values hold line
    breaks, at the price of one task per file.
    """
    groups: dict[tuple[str, ...], list[str]] = {}
    for file_path in csv_files(spark, folder):
        names = tuple(header_names(_first_line(spark, file_path), rename))
        if names:
            groups.setdefault(names, []).append(file_path)
    parts = []
    for names, files in groups.items():
        schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
        part = (spark.read.schema(schema)
                .option("header", True).option("enforceSchema", True)
                .option("escape", '"').option("multiLine", multi_line)
                .option("mode", "PERMISSIVE")
                .csv(files)
                .select(_plain_name(F.col("_metadata.file_name")).alias("file_name"),
                        *[_ref(n) for n in names if n != "file_name"]))
        parts.append(part)
    if not parts:
        return spark.createDataFrame([], T.StructType([T.StructField("file_name", T.StringType())]))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def conform(rows: DataFrame, schema: T.StructType) -> DataFrame:
    """Columns of ``schema`` in its order and types, extras after.

    A column the rows lack, or a value that does not convert, is NULL.
    """
    present = set(rows.columns)
    declared = [_ref(f.name).try_cast(f.dataType).alias(f.name) if f.name in present
                else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]
    names = {f.name for f in schema.fields}
    return rows.select(*declared, *[_ref(c) for c in rows.columns if c not in names])


def read_feed_folder(spark: SparkSession, folder: str, kind: str,
                     multi_line: bool = False) -> DataFrame:
    """A supplier, stock or trend folder in the declared feed layout of ``kind``."""
    return conform(read_csv_folder(spark, folder, multi_line=multi_line), FEED_SCHEMAS[kind])


# Text columns taken from the files of each feed folder.
FOLDER_COLUMNS = {
    "supplier_lists": ["sku", "available_quantity", "unit_cost", "lead_time_days"],
    "my_stock": ["sku", "product_name", "on_hand", "bin"],
    "trend_data": ["sku", "trend_score", "avg_market_price", "search_volume"],
}
FEED_COLUMNS = list(dict.fromkeys(name for names in FOLDER_COLUMNS.values() for name in names))


def _plain_header(name: str) -> str:
    return "".join(name.replace("_", " ").split()).lower()


HEADER_COLUMNS = {_plain_header(name): name for name in [*FEED_COLUMNS]} | {"quantityonhand": "on_hand"}


def csv_records(content: str) -> Iterator[dict[str, str]]:
    """The records of one CSV file as non-empty values by feed column, bound by header name."""
    csv.field_size_limit(1 << 30)
    records = filter(None, csv.reader(io.StringIO(content.removeprefix("\ufeff"), newline="")))
    header = [HEADER_COLUMNS.get(_plain_header(name)) for name in next(records, [])]
    for record in records:
        yield {name: value for name, value in zip(header, record) if name and value}


def parse_feed_files(files: DataFrame) -> DataFrame:
    """One row per record of the ``.csv`` files among (folder, file_name, content) rows.

    For files that were stored as text in a table.  Values stay text as written;
    columns that a file lacks, that belong to another folder or hold nothing are null.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                own = FOLDER_COLUMNS[file["folder"]]
                rows = [[file["folder"], file["file_name"], *(row.get(c) if c in own else None for c in FEED_COLUMNS)]
                        for row in csv_records(file["content"])]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in zip(*rows)],
                                                     ["folder", "file_name", *FEED_COLUMNS])

    known = F.col("folder").isin(list(FOLDER_COLUMNS)) & F.col("file_name").endswith(".csv")
    return files.where(known).select("folder", "file_name", "content").mapInArrow(
        run, ", ".join(f"{name} string" for name in ["folder", "file_name", *FEED_COLUMNS]))
