"""Near-duplicate groups of embedding vectors by sorted projection passes.

In each pass a vector gets a key of concatenated random hyperplane bits; the planes go through
the mean of its label, so that they part vectors which all lean one way. Sorting by the key
puts similar vectors close together, where each is compared with a bounded window of
neighbours. Passes use other hyperplanes; the verified pairs of all passes are united. A pass
finds a smaller share of the pairs the more vectors a label has, and of pairs that are only
just close enough, so rounds of passes go on until hardly any such pair is missing. Probes tell:
made-up partners, as far from one in ``PROBED`` vectors as a link may reach, that travel along.
Within the groups found this way every vector's links are then counted exactly, block against
block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.components import connected_components, forest, saved

MIN_COSINE = 0.93
PASSES = 6
WINDOW = 256
MISSING = 0.001
PROBED = 16
PROBES_MISSING = 0.003
PAIRS_HELD = 1 << 20
KEY_BITS = 48
BLOCK_ROWS = 2000
ORDER = ["pass", "label", "dims", "key", "id"]
VECTOR = ["label", "dims", "id", "embedding", "mean", "probe"]
VECTOR_TYPES = "label int, dims int, id long, embedding array<float>, mean array<float>, probe boolean"


def _unit_rows(values: pa.Array | pd.Series) -> np.ndarray:
    """Vectors of one length as rows of length one, in double precision."""
    flat = values.flatten().to_numpy(zero_copy_only=False) if isinstance(values, pa.Array) else np.concatenate(values.to_numpy())
    rows = flat.astype(np.float64).reshape(len(values), -1)
    rows /= np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _label_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number and sum of the unit vectors of each label and length in a batch."""
    for batch in batches:
        dims = batch.column("dims").to_numpy()
        for size in np.unique(dims):
            part = batch.filter(pa.array(dims == size))
            labels = part.column("label").to_numpy()
            order = np.argsort(labels, kind="stable")
            names, starts, counts = np.unique(labels[order], return_index=True, return_counts=True)
            sums = np.add.reduceat(_unit_rows(part.column("embedding"))[order], starts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(names), pa.array(np.full(len(names), size, np.int32)), pa.array(counts),
                 pa.FixedSizeListArray.from_arrays(pa.array(sums.ravel()), int(size)).cast(pa.list_(pa.float64()))],
                ["label", "dims", "count", "sums"])


def _label_means(classes: DataFrame) -> DataFrame:
    """(label, dims, mean): the mean unit vector of each label and length."""
    means = (classes.select("label", "dims", "embedding")
             .mapInArrow(_label_sums, "label int, dims int, count long, sums array<double>")
             .select("label", "dims", "count", F.posexplode("sums").alias("place", "part"))
             .groupBy("label", "dims", "place").agg((F.sum("part") / F.sum("count")).cast("float").alias("value")))
    return means.groupBy("label", "dims").agg(
        F.array_sort(F.collect_list(F.struct("place", "value")))["value"].alias("mean"))


def _probes(min_cosine: float):
    """Replace each vector by one in a random direction from it, only just close enough to be linked."""
    cosine = min_cosine + 0.001 * (1 - min_cosine)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = batch.column("dims").to_numpy()
            for size in np.unique(dims):
                part = batch.filter(pa.array(dims == size))
                units = _unit_rows(part.column("embedding"))
                aside = np.random.default_rng([abs(int(part.column("id")[0].as_py())), int(size)]).standard_normal(units.shape)
                aside -= (aside * units).sum(1, keepdims=True) * units
                aside /= np.linalg.norm(aside, axis=1, keepdims=True)
                rows = (cosine * units + np.sqrt(1 - cosine * cosine) * aside).astype(np.float32)
                made = pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel()), int(size)).cast(pa.list_(pa.float32()))
                yield pa.RecordBatch.from_arrays(
                    [made if name == "embedding" else part.column(name) for name in VECTOR], VECTOR)
    return run


def _with_keys(passes: range):
    """Repeat each vector once a pass, with the key that orders it there."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = batch.column("dims").to_numpy()
            for size in np.unique(dims):
                part = batch.filter(pa.array(dims == size))
                means = part.column("mean").flatten().to_numpy().reshape(-1, size)
                centred = _unit_rows(part.column("embedding")) - means
                for number in passes:
                    planes = np.random.default_rng([number, int(size)]).standard_normal((size, KEY_BITS))
                    key = (centred @ planes > 0) @ (np.int64(1) << np.arange(KEY_BITS, dtype=np.int64)[::-1])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(part.num_rows, number, np.int32)), part.column("label"),
                         part.column("dims"), pa.array(key), part.column("id"),
                         part.column("embedding"), part.column("probe")], [*ORDER, "embedding", "probe"])
    return run


def _neighbour_links(window: int, min_cosine: float):
    """Compare each row of a sorted partition with the ``window`` rows after it, or some more.

    Gives links between vectors, and the ids of probes that met a vector they link with.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tail = None
        for batch in batches:
            if tail is not None:
                batch = pa.Table.from_batches([tail, batch]).combine_chunks().to_batches()[0]
            tail = batch.slice(max(0, batch.num_rows - window))
            group = np.stack([batch.column(name).to_numpy() for name in ORDER[:3]], 1)
            cuts = [0, *(np.flatnonzero((np.diff(group, axis=0) != 0).any(1)) + 1), len(group)]
            ids, held, size = batch.column("id").to_numpy(), [], 0
            probe, met = batch.column("probe").to_numpy(zero_copy_only=False), np.zeros(len(ids), bool)
            for start, end in zip(cuts[:-1], cuts[1:]):
                units = _unit_rows(batch.column("embedding").slice(start, end - start))
                for first in range(0, len(units), window):
                    cosine = units[first:first + window] @ units[first:first + 2 * window].T
                    near, far = (start + first + side for side in np.nonzero(np.triu(cosine >= min_cosine, 1)))
                    met[near[probe[near] & ~probe[far]]] = True
                    met[far[probe[far] & ~probe[near]]] = True
                    real = ~probe[near] & ~probe[far]
                    near, far = near[real], far[real]
                    held.append((ids[near], ids[far]))
                    size += len(near)
                    if size > PAIRS_HELD:
                        held, size = [forest(*map(np.concatenate, zip(*held)))], 0
            if held:
                a, b = forest(*map(np.concatenate, zip(*held)))
                found = np.concatenate([a, ids[met]]), np.concatenate([b, ids[met]])
                yield pa.RecordBatch.from_arrays(
                    [*map(pa.array, found), pa.array(np.arange(len(found[0])) >= len(a))], ["a", "b", "probe"])
    return run


def _linked_groups(classes: DataFrame, min_cosine: float, passes: int, window: int) -> DataFrame:
    """(id, component) of all linked vectors, from as many rounds of ``passes`` as it takes.

    Rounds end when at most ``PROBES_MISSING`` of the probes have met no vector yet, and the
    last two rounds suggest that at most ``MISSING`` of all joins are still to be made.
    """
    means = saved(_label_means(classes))
    vectors = classes.join(means, ["label", "dims"]).withColumn("probe", F.lit(False)).select(VECTOR)
    # In one dimension no vector is only just close enough.
    probes = saved(vectors.where((F.col("dims") > 1) & (F.pmod(F.xxhash64("id"), F.lit(PROBED)) == 0))
                   .withColumn("probe", F.lit(True)).mapInArrow(_probes(min_cosine), VECTOR_TYPES))
    allowed = PROBES_MISSING * probes.count()
    groups, joined, before, number = None, 0, None, 0
    while True:
        keyed = vectors.union(probes).mapInArrow(
            _with_keys(range(number, number + passes)),
            "pass int, label int, dims int, key long, id long, embedding array<float>, probe boolean")
        found = saved(keyed.repartitionByRange(*ORDER).sortWithinPartitions(*ORDER).mapInArrow(
            _neighbour_links(window, min_cosine), "a long, b long, probe boolean"))
        probes = saved(probes.join(found.where("probe").select(F.col("a").alias("id")), "id", "left_anti").select(VECTOR))
        links = found.where("NOT probe").select("a", "b")
        if groups is not None:
            links = links.union(groups)
        groups = saved(connected_components(links))
        total = groups.where("id != component").count()
        new, joined, number = total - joined, total, number + passes
        settled = before is not None and (new == 0 or new < before and new * new / (before - new) <= MISSING * total)
        if settled and probes.count() <= allowed:
            return groups
        before = new


def _count_links(min_cosine: float):
    """Links of each left row to the right rows of its component, copies included."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, group in rows.groupby("component", sort=False):
            left, right = group[group["left"]], group[~group["left"]]
            if len(left) and len(right):
                close = _unit_rows(left["embedding"]) @ _unit_rows(right["embedding"]).T >= min_cosine
                found.append(pd.DataFrame({"id": left["id"], "links": close @ right["copies"].to_numpy()}))
        return pd.concat(found) if found else pd.DataFrame({"id": [], "links": []}, dtype="int64")
    return run


def _links_within(members: DataFrame, min_cosine: float) -> DataFrame:
    """(id, links): exact link counts in each component; a large one is spread over pairs of blocks."""
    sizes = members.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    blocks = F.sequence(F.lit(0), F.col("blocks").cast("int") - 1)
    rows = members.join(sizes, "component").withColumn(
        "own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    left = rows.withColumn("other", F.explode(blocks)).withColumn("left", F.lit(True))
    right = rows.withColumn("other", F.col("own")).drop("own").withColumn(
        "own", F.explode(blocks)).withColumn("left", F.lit(False))
    groups = members.count() // BLOCK_ROWS + 1
    columns = ["component", "id", "copies", "embedding", "left", "own", "other"]
    return (left.select(columns).union(right.select(columns))
            .withColumn("bucket", F.pmod(F.xxhash64("component"), F.lit(groups)))
            .groupBy("bucket", "own", "other")
            .applyInPandas(_count_links(min_cosine), "id long, links long")
            .groupBy("id").agg(F.sum("links").alias("links")))


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE, passes: int = PASSES,
                           window: int = WINDOW) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of (vec_id, embedding, label).

    Only vectors of equal, non-null label and equal length are compared. Vectors that are null,
    empty, all zero, hold null or non-finite components or have no id link with nothing. Equal
    vectors are compared once, however many copies there are. A pair of near copies is missed
    only if no pass brings the two, or a chain between them, within ``window`` rows of each
    other in one partition. Rounds of ``passes`` are repeated until about three in a thousand
    or fewer of the pairs at ``min_cosine`` are missing, and fewer of the closer ones, so larger
    labels get more. Further columns are ignored.
    """
    rows = vectors.select("vec_id", "embedding", "label", F.size("embedding").alias("dims"))
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    some = F.exists("embedding", lambda x: x != 0)
    usable = F.col("label").isNotNull() & F.col("vec_id").isNotNull() & ~odd & some
    classes = saved(rows.where(usable).groupBy("label", "dims", "embedding").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies")))
    groups = _linked_groups(classes, min_cosine, passes, window)
    members = classes.join(groups, "id").select("component", "id", "copies", "embedding")
    counted = groups.join(_links_within(members, min_cosine), "id")
    known = classes.join(counted, "id", "left").select(
        "label", "embedding", (F.coalesce("links", "copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"))
    linked = rows.where(usable).join(known, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = rows.where(~F.coalesce(usable, F.lit(False))).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate group of every stored embedding."""
    return near_duplicate_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
