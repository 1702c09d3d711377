"""Assign rows to shards through a permutation-filled lookup table.

Each shard orders the slots of a prime-sized table by a permutation of its own. Shards take
turns claiming their next free slot until the table is full, so every shard owns an equal
number of slots, give or take one, and adding or removing a shard moves few rows.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SLOTS = 65_537
SHARDS = [f"shard-{i:03d}" for i in range(64)]


def _is_prime(n: int) -> bool:
    return n > 1 and all(n % k for k in range(2, int(n ** 0.5) + 1))


def slot_owners(shards: list[str], slots: int = SLOTS) -> list[int]:
    """The number of the shard that owns each slot. The table's size is fixed, not the data's."""
    if not shards or len(set(shards)) != len(shards):
        raise ValueError("shards must be distinct names, at least one")
    if not _is_prime(slots) or slots < len(shards):
        raise ValueError("slots must be a prime number no smaller than the number of shards")
    seeds = [hashlib.sha256(name.encode()).digest() for name in shards]
    place = [int.from_bytes(seed[:8], "big") % slots for seed in seeds]
    step = [int.from_bytes(seed[8:16], "big") % (slots - 1) + 1 for seed in seeds]
    owners = [-1] * slots
    for turn in range(slots):
        shard = turn % len(shards)
        while owners[place[shard]] >= 0:
            place[shard] = (place[shard] + step[shard]) % slots
        owners[place[shard]] = shard
    return owners


def lookup_table(spark: SparkSession, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """(slot, shard): the filled table as rows."""
    owners = ",".join(map(str, slot_owners(shards, slots)))
    names = F.split(F.lit("\n".join(shards)), "\n")
    return spark.range(1, numPartitions=1).select(F.posexplode(F.split(F.lit(owners), ",")).alias(
        "slot", "owner")).select("slot", F.element_at(names, F.col("owner").cast("int") + 1).alias("shard"))


def assign_shards(rows: DataFrame, key: list[str], shards: list[str], slots: int = SLOTS,
                  slot: str = "slot", shard: str = "shard") -> DataFrame:
    """``rows`` with the slot and shard of each row; columns of these names are replaced.

    The slot comes from a hash of the key columns, so equal keys share a shard. Rows whose key
    is null throughout are spread by all their columns instead of meeting in one shard. The
    lookup table has ``slots`` rows however large the data are, so it is always broadcast.
    """
    rows = rows.drop(slot, shard)
    place: Column = F.when(F.coalesce(*[F.col(f"`{k}`").cast("string") for k in key]).isNotNull(),
                           F.xxhash64(*[f"`{k}`" for k in key])).otherwise(F.xxhash64("*"))
    table = lookup_table(rows.sparkSession, shards, slots).withColumnRenamed("slot", slot)
    return rows.withColumn(slot, F.pmod(place, F.lit(slots)).cast("int")).join(
        F.broadcast(table.withColumnRenamed("shard", shard)), slot)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training shard of every document, placed by its id."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return assign_shards(docs.select("doc_id", "n_chars"), ["doc_id"], SHARDS).select(
        "doc_id", "slot", "shard", "n_chars")
