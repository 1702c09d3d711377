"""Find documents that contain passages of a benchmark.

Windows as long as a benchmark item are laid over a document wherever the two share a shingle.
Each window gets a SimHash fingerprint. Fingerprints are split into blocks, and the items are
indexed under every block value a few bits away, which reaches all fingerprints within the
radius. Candidates are then verified by the exact similarity of their weighted shingles.

Everything here is DataFrame functions; no row leaves the JVM.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.components import saved

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
BLOCKS = 8
BLOCK_BITS = 8
RADIUS = 23
BROADCAST_SHINGLES = 1_000_000


def _with_shingles(rows: DataFrame, width: int) -> DataFrame:
    """Replace ``text`` by ``shingles``: the hash of every run of ``width`` lower-case words.

    A text with fewer words is one shingle; a text without words has none.
    """
    words = F.filter(F.split(F.lower("text"), r"[\x20\x09-\x0D]+"), lambda word: word != "")
    starts = F.when(F.size("words") > 0, F.sequence(F.lit(0), F.greatest(F.lit(0), F.size("words") - width)))
    shingles = F.transform(starts, lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(width)]))
    return rows.withColumn("words", words).withColumn("shingles", shingles).drop("words", "text")


def _simhash(shingles: str) -> Column:
    """The 64-bit number whose bits are set where most of the shingles set them."""
    return F.expr(f"""
        aggregate(sequence(0, 63), 0L, (print, bit) -> print | shiftleft(
            if(2 * aggregate({shingles}, 0, (n, h) -> n + cast(shiftright(h, bit) & 1L as int))
               > size({shingles}), 1L, 0L), bit))""")


def _block(fingerprint: str, number: int) -> Column:
    return F.shiftrightunsigned(fingerprint, number * BLOCK_BITS).bitwiseAND(F.lit((1 << BLOCK_BITS) - 1))


def _candidates(windows: DataFrame, items: DataFrame, radius: int) -> DataFrame:
    """Pairs of a window and an item of its length whose fingerprints are within ``radius`` bits.

    Of ``BLOCKS`` blocks one differs in at most ``radius // BLOCKS`` bits, so an index that holds
    every value that near to an item's block misses none of them.
    """
    near = [sum(1 << bit for bit in flips) for n in range(radius // BLOCKS + 1)
            for flips in combinations(range(BLOCK_BITS), n)]
    blocks = lambda: F.posexplode(F.array(*[_block("print", i) for i in range(BLOCKS)])).alias("block", "value")
    index = (items.select("item_id", "length", F.col("print").alias("item_print"), blocks())
             .withColumn("flip", F.explode(F.array(*map(F.lit, near))))
             .withColumn("value", F.col("value").bitwiseXOR(F.col("flip").cast("long"))).drop("flip"))
    found = windows.select("doc", "start", "length", "print", blocks()).join(
        index, ["length", "block", "value"])
    return found.where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= radius).select(
        "doc", "start", "length", "item_id").distinct()


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, width: int = SHINGLE_WORDS,
                      min_similarity: float = MIN_SIMILARITY, radius: int = RADIUS,
                      doc_id: str = "doc_id") -> DataFrame:
    """(doc_id, item_id, start_word, similarity): the best window of each document for each item.

    ``docs`` has an id and text, ``benchmark`` item_id and text; further columns are ignored.
    Similarity is the weighted Jaccard measure: shingles in common over all shingles, repeats
    included. An item of fewer than ``width`` words only matches a text that consists of it.
    Null and empty texts match nothing. Items with the same text are all reported. Rows without
    an id are reported with a null id.
    """
    items = saved(_with_shingles(benchmark.select("item_id", "text"), width)).where(F.size("shingles") > 0)
    items = saved(items.withColumn("length", F.size("shingles")).withColumn("print", _simhash("shingles")))
    parts = items.select("item_id", "length", F.posexplode("shingles").alias("offset", "shingle"))
    places = parts.select("length", "offset", "shingle").distinct()
    if places.count() <= BROADCAST_SHINGLES:
        places = F.broadcast(places)

    # Id and text hash together tell rows apart, also those without an id.
    row = F.struct(F.col(doc_id).cast("long").alias("id"), F.xxhash64("text").alias("text"))
    rows = _with_shingles(docs.select(row.alias("doc"), "text"), width)
    start = F.greatest(F.lit(0), F.least(F.col("at") - F.col("offset"), F.col("total") - F.col("length")))
    # The outer form keeps Spark from filtering on the shingles before they are made, which would
    # split the text again for every word.
    hits = (rows.select("doc", F.size("shingles").alias("total"),
                        F.posexplode_outer("shingles").alias("at", "shingle"))
            .join(places, "shingle").select("doc", start.alias("start"), "length").distinct()
            .groupBy("doc").agg(F.collect_list(F.struct("start", "length")).alias("windows")))
    windows = saved(
        rows.join(hits, "doc").select("doc", "shingles", F.explode("windows").alias("window"))
        .select("doc", "window.*",
                F.slice("shingles", F.col("window.start") + 1, F.col("window.length")).alias("shingles"))
        .dropDuplicates(["doc", "start", "length"]).withColumn("print", _simhash("shingles")))

    pair = ["doc", "start", "length", "item_id"]
    counted = (windows.join(_candidates(windows, items, radius), pair[:3])
               .select(*pair, F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
               .groupBy(*pair, "size", "shingle").agg(F.count("*").alias("here")))
    common = (counted.join(parts.groupBy("item_id", "shingle").agg(F.count("*").alias("there")),
                           ["item_id", "shingle"])
              .groupBy(*pair, "size").agg(F.sum(F.least("here", "there")).alias("common")))
    similarity = F.col("common") / (F.col("size") + F.col("length") - F.col("common"))
    best = F.max(F.struct(F.col("similarity"), (-F.col("start")).alias("back"))).alias("best")
    return (common.withColumn("similarity", similarity).where(F.col("similarity") >= min_similarity)
            .groupBy("doc", "item_id").agg(best)
            .select(F.col("doc.id").alias("doc_id"), "item_id", (-F.col("best.back")).alias("start_word"),
                    "best.similarity"))


def document_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return benchmark_matches(spark.read.parquet(f"{data_dir}/documents.parquet"),
                             spark.read.parquet(f"{data_dir}/benchmark.parquet"))
