"""Database tables as a source and a sink, through Spark's JDBC data source.

Shops that keep their order history and planning tables in a relational
database read and write them here instead of as Parquet folders.  Reads are
split into parallel range queries on a numeric, date or timestamp column, so
no single task (and not the driver) pulls a whole table; when no bounds are
given they come from one ``MIN``/``MAX`` query that the database answers.
Writes report the rows written through an ``Observation`` collected in the
same pass.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources.sinks import _observed


def read_jdbc_table(spark: SparkSession, url: str, table: str,
                    properties: dict[str, str] | None = None,
                    partition_column: str | None = None, partitions: int | None = None,
                    lower_bound=None, upper_bound=None) -> DataFrame:
    """The database table ``table`` as a DataFrame.

    With ``partition_column`` the table is read by ``partitions`` range queries
    (default: the session's default parallelism) between the bounds; rows with
    a NULL in that column are read by the first query.  Filters and column
    choices on the result are pushed into the queries.
    """
    reader = spark.read.format("jdbc").options(url=url, dbtable=table, **(properties or {}))
    if partition_column is None:
        return reader.load()
    if lower_bound is None or upper_bound is None:
        # One query the database answers itself, the column quoted as Spark's
        # dialect for this URL quotes it (not every dialect pushes aggregates down).
        column = (spark.sparkContext._jvm.org.apache.spark.sql.jdbc.JdbcDialects
                  .get(url).quoteIdentifier(partition_column))
        bounds = (spark.read.format("jdbc")
                  .options(url=url, **(properties or {}),
                           query=f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}")
                  .load().first())
        lower_bound = bounds[0] if lower_bound is None else lower_bound
        upper_bound = bounds[1] if upper_bound is None else upper_bound
    if lower_bound is None or upper_bound is None:
        return reader.load()
    n = partitions or spark.sparkContext.defaultParallelism
    if lower_bound == upper_bound:
        n = 1
        upper_bound = _next(upper_bound)
    return reader.options(partitionColumn=partition_column, numPartitions=str(n),
                          lowerBound=str(lower_bound), upperBound=str(upper_bound)).load()


def _next(value):
    """A bound just above ``value``; Spark needs lower < upper."""
    if isinstance(value, (int, float)):
        return value + 1
    return value + dt.timedelta(days=1)


def _write(df: DataFrame, url: str, table: str, mode: str, properties: dict[str, str] | None,
           batch_size: int) -> int:
    observed, obs = _observed(df)
    (observed.write.format("jdbc")
     .options(url=url, dbtable=table, batchsize=str(batch_size), **(properties or {}))
     .mode(mode).save())
    return int(obs.get["rows"])


def replace_jdbc_table(df: DataFrame, url: str, table: str,
                       properties: dict[str, str] | None = None, batch_size: int = 10000) -> int:
    """Replace the database table ``table`` with ``df``; returns the rows written.

    Each task inserts its own rows in batches, so the write runs in parallel.
    """
    return _write(df, url, table, "overwrite", properties, batch_size)


def append_jdbc_table(df: DataFrame, url: str, table: str,
                      properties: dict[str, str] | None = None, batch_size: int = 10000) -> int:
    """Append ``df`` to the database table ``table``; a rerun appends again."""
    return _write(df, url, table, "append", properties, batch_size)


def table_exists(spark: SparkSession, url: str, table: str,
                 properties: dict[str, str] | None = None) -> bool:
    """Whether ``table`` can be read; resolving its columns sends one empty query."""
    try:
        spark.read.format("jdbc").options(url=url, dbtable=table, **(properties or {})).load()
    except Exception:
        return False
    return True


def without_keys(df: DataFrame, stored: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``df`` whose ``keys`` are not yet in ``stored``: an idempotent append."""
    return df.join(stored.select(*keys), keys, "left_anti")
