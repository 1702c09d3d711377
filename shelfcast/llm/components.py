"""Connected components of a link table by alternating large-star and small-star steps."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.session import checkpoint_root


def saved(frame: DataFrame) -> DataFrame:
    """Cut lineage: store the rows in the session's shared checkpoint folder and read them from there."""
    checkpoint_root(frame.sparkSession)
    return frame.checkpoint()


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component): every linked id with the smallest id reachable from it.

    ``links`` holds long columns ``a`` and ``b`` in any order, repeats and loops allowed.
    Each step points neighbours at the smallest id nearby, so the number of steps grows
    with the logarithm of the longest chain. Every step sends one row per link; minima are
    combined before the shuffle, so an id with very many links stays one row per task.
    """
    edges = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .where("a > b").distinct())
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        near = both.groupBy("a").agg(F.min("b").alias("m")).select(
            "a", F.least("a", "m").alias("m"))
        large = edges.select(F.col("b").alias("a"), F.col("a").alias("far")).join(near, "a").select(
            F.col("far").alias("a"), F.col("m").alias("b")).where("a > b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        edges = saved(small.select(F.col("b").alias("a"), F.col("m").alias("b"))
                      .union(least.select("a", F.col("m").alias("b"))).where("a > b").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce links to one per member (member, smallest id of its group), with the same groups."""
    ids, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[:len(a)], ends[len(a):]
    root = np.arange(len(ids))
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, root[left], low)
        np.minimum.at(new, root[right], low)
        new = new[new]
        if np.array_equal(new, root):
            break
        root = new
    while not np.array_equal(root[root], root):
        root = root[root]
    own = np.flatnonzero(root != np.arange(len(ids)))
    return ids[own], ids[root[own]]
