"""Line, passage, byte-string and SimHash deduplication against plain restatements."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from corpus_rows import SCHEMA, documents, order
from xxhash import xxh64_intdigest

from shelfcast.llm import line_dedup, repeated_windows, simhash_dedup, substring_dedup, suffix_dedup

SPACES = " \t\n\v\f\r"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def covered_units(rows, units_of, width):
    """For each row, which of its units lie in a window that an earlier document also starts."""
    first = {}
    for doc_id, text in rows:
        units = units_of(text)
        for i in range(len(units) - width + 1):
            window = tuple(units[i:i + width])
            first[window] = min(order(doc_id), first.get(window, float("inf")))
    found = []
    for doc_id, text in rows:
        units = units_of(text)
        gone = [False] * len(units)
        for i in range(len(units) - width + 1):
            if first[tuple(units[i:i + width])] < order(doc_id):
                gone[i:i + width] = [True] * width
        found.append((units, gone))
    return found


@pytest.fixture(scope="module")
def rows():
    return documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def test_repeated_lines_stay_only_in_the_first_document(docs, rows):
    def key(line):
        bare = line.strip(SPACES)
        return "".join(c.lower() if c.isascii() else c for c in bare)

    holders = defaultdict(set)
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(order(doc_id))
    expected = Counter()
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or min(holders[key(x)]) == order(doc_id)]
        expected[doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)] += 1
    done = line_dedup.drop_repeated_lines(docs)
    assert done.columns == ["doc_id", "doc", "score", "lang", "text", "kept_text", "n_lines", "n_dropped"]
    found = done.select("doc_id", "n_lines", "n_dropped", "kept_text").collect()
    assert Counter(map(tuple, found)) == expected
    assert sum(n for _, _, n, _ in expected) > 20


def test_repeated_passages_go_word_by_word(docs, rows):
    found = covered_units([row[:2] for row in rows], words_of, 13)
    expected = Counter()
    for (doc_id, *_), (words, gone) in zip(rows, found):
        kept = b" ".join(w for w, out in zip(words, gone) if not out).decode()
        expected[doc_id, kept, len(words), sum(gone)] += 1
    assert Counter(map(tuple, substring_dedup.drop_repeated_passages(docs).collect())) == expected


def test_repeated_byte_strings_go_byte_by_byte(docs, rows):
    found = covered_units([row[:2] for row in rows], lambda text: (text or "").encode(), 50)
    expected = Counter()
    for (doc_id, *_), (data, gone) in zip(rows, found):
        kept = bytes(b for b, out in zip(data, gone) if not out)
        spans = sum(out and not before for out, before in zip(gone, [False, *gone]))
        expected[doc_id, kept, len(data), sum(gone), spans] += 1
    done = [(r[0], bytes(r[1]), *r[2:]) for r in suffix_dedup.drop_repeated_strings(docs).collect()]
    assert Counter(done) == expected


def test_packed_strings_are_small_and_come_back_whole():
    # Made-up prose: words of random letters.
    rng = np.random.default_rng(7)
    words = np.array(["".join(rng.choice(list("abcdefghijklmnopqrst"), n)) for n in rng.integers(2, 9, 3000)])
    texts = [" ".join(words[np.minimum(rng.zipf(1.3, 500) - 1, 2999)]) for _ in range(1500)]
    docs = pa.RecordBatch.from_pydict({"doc": list(range(1500)), "text": texts})
    cut = suffix_dedup._cut_bytes(50)
    packed = list(repeated_windows._packer(cut, 20)(iter([docs])))
    rows = pa.Table.from_batches(repeated_windows._unpack(iter(packed))).to_pylist()
    sent = [row for row in rows if row["data"]]
    assert all(texts[row["doc"]].encode()[row["start"]:][:row["count"] + 49] == row["data"] for row in sent)
    assert sum(row["count"] for row in sent) > 0.5 * sum(len(text) - 49 for text in texts)
    size = sum(len(pack) for batch in packed for pack in batch["packed"].to_pylist())
    assert size < 0.92 * sum(map(len, texts))


def test_equal_prefix_groups_match_a_dictionary():
    draw = np.random.default_rng(3)
    data = np.concatenate([draw.integers(0, 2, 3000), np.zeros(500), draw.integers(0, 2, 3000)]).astype(np.uint8)
    data[5000:5400] = data[100:500]
    starts = np.arange(len(data) - 60)
    numbers, begins = suffix_dedup.equal_prefix_groups(data, starts, 50)
    groups = defaultdict(set)
    for i in starts:
        groups[data[i:i + 50].tobytes()].add(i)
    found = {frozenset(part.tolist()) for part in np.split(numbers, begins[1:])}
    assert found == {frozenset(map(int, part)) for part in groups.values() if len(part) > 1}


def test_fingerprints_within_the_radius_share_a_group(docs, rows):
    def fingerprint(text):
        words = (text or "").encode().lower().split()
        if not words:
            return 0
        shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
        hashes = [xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [(doc_id, fingerprint(text)) for doc_id, text, *_ in rows]
    group = {p: {p} for _, p in prints}
    for a in list(group):
        for b in list(group):
            if (a ^ b).bit_count() <= 3 and group[a] is not group[b]:
                group[a] |= group[b]
                for member in group[b]:
                    group[member] = group[a]
    smallest = {p: min((i for i, q in prints if q in group[p] and i is not None), default=None) for p in group}
    expected = Counter((i, p, smallest[p]) for i, p in prints)
    found = simhash_dedup.near_duplicate_groups(docs).collect()
    assert Counter((r[0], r[1] % (1 << 64), r[2]) for r in found) == expected


def test_planted_fingerprints_of_any_three_bits_are_linked(spark):
    draw = np.random.default_rng(5)
    base = draw.integers(-2**63, 2**63 - 1, 300)
    near = base.copy()
    for _ in range(3):
        near ^= np.int64(1) << draw.integers(0, 63, 300)
    rows = spark.createDataFrame([(int(x),) for x in {*base.tolist(), *near.tolist()}], "fingerprint long")
    links = {frozenset(map(int, pair)) for pair in simhash_dedup.fingerprint_links(rows).collect()}
    assert {frozenset((int(a), int(b))) for a, b in zip(base, near) if a != b} <= links


def test_a_long_list_of_close_fingerprints_is_split_and_keeps_its_links(spark):
    prints = spark.range(2000).selectExpr("id AS fingerprint")
    sizes = simhash_dedup._index(prints, 200).groupBy("way", "shared", "first", "second").count()
    assert sizes.agg({"count": "max"}).first()[0] < 600
    groups = simhash_dedup.connected_components(simhash_dedup.fingerprint_links(prints, 1, 200)).collect()
    assert {tuple(row) for row in groups} == {(i, 0) for i in range(2000)}


@pytest.mark.parametrize("operator", [
    line_dedup.drop_repeated_lines, substring_dedup.drop_repeated_passages,
    suffix_dedup.drop_repeated_strings, simhash_dedup.near_duplicate_groups])
def test_empty_tables_give_empty_results(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0
