"""Token alignment against a plain restatement with both original libraries."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
import sentencepiece
from corpus_rows import SCHEMA, documents
from tokenizers import Tokenizer

from shelfcast.llm import token_alignment
from shelfcast.llm.sentencepiece_codec import MODEL

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (token_alignment.BYTE_LEVEL, MODEL)]


@pytest.fixture(scope="module")
def libraries():
    byte_level = Tokenizer.from_file(FILES[0])
    byte_level.encode_special_tokens = True
    return byte_level, sentencepiece.SentencePieceProcessor(model_file=FILES[1])


def plain_tokens(libraries, text):
    """(ids, end of each token) of both tokenizers, nothing where one of them changes the text."""
    byte_level, pieces = libraries
    if not text:
        return None
    code = token_alignment._byte_of_character()
    ids_a = byte_level.encode(" " + text, add_special_tokens=False).ids
    ids_b = pieces.encode(text)
    bytes_a = [bytes(code[c] for c in byte_level.id_to_token(i)) for i in ids_a]
    bytes_b = [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode()
               for p in map(pieces.id_to_piece, ids_b)]
    whole = (" " + text).encode()
    if b"".join(bytes_a) != whole or b"".join(bytes_b) != whole:
        return None
    ends = lambda parts: np.cumsum([len(part) for part in parts]).tolist()
    return ids_a, ends(bytes_a), ids_b, ends(bytes_b)


def test_groups_and_link_statistics_equal_a_plain_restatement(spark, libraries):
    texts = [text for _, text, *_ in documents()]
    texts += ["<|endoftext|> and <s> </s>", "a▁b", "  two  spaces   ", "\ttab\r\n\nline \n ", "🦊 emoji 中文字 é", "ﬁ ½", " ",
              "\x00nul\x01", "it's we'll DON'T", "x" * 5000, "1234567 89.5%", " nbsp　wide", "don’t…"]
    shared, links, best = {}, Counter(), defaultdict(int)
    for text in set(texts):
        if tokens := plain_tokens(libraries, text):
            ids_a, ends_a, ids_b, ends_b = tokens
            both = sorted(set(ends_a) & set(ends_b))
            groups, a, b = [], 0, 0
            for end in both:
                next_a, next_b = ends_a.index(end, a) + 1, ends_b.index(end, b) + 1
                groups.append((ids_a[a:next_a], ids_b[b:next_b]))
                a, b = next_a, next_b
            shared[text] = groups, len(ids_a), len(ids_b)
            links.update({(x[-1], y[-1]): 0 for x, y in groups})
            for x, y in groups:
                links[x[-1], y[-1]] += texts.count(text)
    for (_, y), n in links.items():
        best[y] = max(best[y], n)
    expected = Counter()
    for text in texts:
        groups, n_a, n_b = shared.get(text, ([], 0, 0))
        counts = [(links[x[-1], y[-1]], best[y[-1]]) for x, y in groups]
        written = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        expected[n_a, n_b, len(groups), sum(n == m for n, m in counts), sum(n for n, _ in counts),
                 sha256(written.encode()).hexdigest() if groups else ""] += 1
    frame = spark.createDataFrame([(i // 2, t, "clash", 1, "clash", None) for i, t in enumerate(texts)], SCHEMA).repartition(3)
    aligned = token_alignment.stored(token_alignment.align_tokens(frame, *FILES), "aligned")
    done = token_alignment.with_link_statistics(aligned, token_alignment.link_counts(aligned)).collect()
    assert Counter((r.n_a, r.n_b, r.n_groups, r.n_best, r.count_sum, r.groups_sha256) for r in done) == expected
    assert len(shared) > 40 and expected[0, 0, 0, 0, 0, ""] >= 3


@pytest.mark.parametrize("text", [" " * 2_000_000, "a" * 300_000, " \n" * 200_000 + "x", "ab cd " * 100_000])
def test_very_long_texts_are_encoded_like_the_library_does(libraries, text):
    assert token_alignment.ByteLevelEncoder(FILES[0]).encode(text).tolist() == libraries[
        0].encode(text, add_special_tokens=False).ids


def test_no_documents_give_no_rows(spark):
    aligned = token_alignment.align_tokens(spark.createDataFrame([], SCHEMA), *FILES)
    assert token_alignment.with_link_statistics(aligned, token_alignment.link_counts(aligned)).count() == 0
