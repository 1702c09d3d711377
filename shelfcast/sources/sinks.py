"""Table sinks: Parquet tables that are replaced or appended, CSV exports, markers.

Every write reports the rows it wrote through an ``Observation`` collected in
the same pass, so counting never re-runs the plan.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def _observed(df: DataFrame) -> tuple[DataFrame, Observation]:
    obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> int:
    """Write ``df`` as the Parquet table at ``path``, replacing what was there."""
    observed, obs = _observed(df)
    writer = observed.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(obs.get["rows"])


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> int:
    """Append ``df`` to the Parquet table at ``path``; a rerun appends again."""
    observed, obs = _observed(df)
    observed.write.mode("append").partitionBy(*(partition_by or [])).parquet(path)
    return int(obs.get["rows"])


def replace_csv(df: DataFrame, path: str) -> int:
    """Write ``df`` as CSV files with a header row, replacing the folder."""
    observed, obs = _observed(df)
    observed.write.mode("overwrite").option("header", True).csv(path)
    return int(obs.get["rows"])


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def write_marker(spark: SparkSession, folder: str, name: str) -> None:
    """Create the empty file ``folder/name``: a durable record that a step finished."""
    fs, hpath = _fs_path(spark, f"{folder.rstrip('/')}/{name}")
    fs.create(hpath, True).close()


def list_markers(spark: SparkSession, folder: str) -> list[str]:
    """Names of the marker files in ``folder`` (none when it does not exist yet)."""
    fs, hpath = _fs_path(spark, folder)
    if not fs.exists(hpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath))


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.getFileStatus(hpath).isDirectory())


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job wrote itself; nothing happens where it is gone already."""
    fs, hpath = _fs_path(spark, path)
    fs.delete(hpath, True)
