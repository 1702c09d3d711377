"""Embedding groups, token ids, languages, quality, shards, benchmark passages and the pipeline."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
import sentencepiece
from corpus_rows import SCHEMA, documents

import corpus_pipeline
from shelfcast.llm import (decontamination, embedding_dedup, language_id, quality, sentencepiece_codec,
                           sharding)

VECTORS = "vec_id long, embedding array<float>, label int, id string, component int"
MODEL_FILE = os.path.join(os.environ["TOKENIZER_DIR"], sentencepiece_codec.MODEL)


def test_vectors_are_grouped_like_all_pairs(spark):
    draw = np.random.default_rng(1)
    centers = draw.standard_normal((25, 16))
    rows = []
    for i in range(300):
        vector = centers[i % 25] + draw.standard_normal(16) * draw.choice([0.05, 0.2])
        rows.append((i, vector.astype(np.float32).tolist(), i % 25 % 3))
    rows += [(300 + i, rows[0][1], rows[0][2]) for i in range(30)]  # copies
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15]
    rows += [(400 + i, vector, 0) for i, vector in enumerate(odd)] + [(500, rows[0][1], None)]
    units = {i: np.array(v) / np.linalg.norm(v) for i, v, label in rows if i < 400}
    label = {i: label for i, _, label in rows}
    links = {i: {j for j in units if j != i and label[i] == label[j] and units[i] @ units[j] >= 0.93} for i in units}
    component = {i: i for i, *_ in rows}
    for _ in range(len(units)):
        new = {i: min([component[i], *(component[j] for j in links.get(i, ()))]) for i in component}
        if new == component:
            break
        component = new
    frame = spark.createDataFrame([(*row, "clash", 1) for row in rows], VECTORS)
    found = embedding_dedup.near_duplicate_vectors(frame).collect()
    assert {tuple(r) for r in found} == {
        (i, len(links.get(i, ())), c, i == c) for i, c in component.items()}
    assert len(found) == len(rows)
    assert embedding_dedup.near_duplicate_vectors(frame.limit(0)).count() == 0


def test_lone_pairs_are_found_among_many_vectors_that_lean_one_way(spark):
    draw = np.random.default_rng(7)
    units = draw.standard_normal((8000, 64)) / 8
    units[1000:2000] = units[:1000] + 0.5 * draw.standard_normal((1000, 64)) / 8
    units[:, 0] += 1
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    links = (np.triu(units @ units.T >= 0.93, 1)).sum()
    frame = spark.createDataFrame([(i, row, 0) for i, row in enumerate(units.tolist())],
                                  "vec_id long, embedding array<float>, label int")
    found = sum(row.n_links for row in embedding_dedup.near_duplicate_vectors(frame).collect()) / 2
    assert links > 500 and 0.995 * links <= found <= links + 1


def test_pairs_at_the_threshold_are_found_beside_many_closer_ones(spark):
    draw = np.random.default_rng(3)
    units = draw.standard_normal((24000, 64)) + 1.2 * draw.standard_normal((4, 64))[draw.integers(0, 4, 24000)]
    units /= np.linalg.norm(units, axis=1, keepdims=True)

    def partners(rows, cosine):
        aside = draw.standard_normal(rows.shape)
        aside -= (aside * rows).sum(1, keepdims=True) * rows
        return cosine * rows + np.sqrt(1 - cosine ** 2) * aside / np.linalg.norm(aside, axis=1, keepdims=True)

    units[12000:18000] = partners(units[:6000], 0.999)
    units[18000:19000] = partners(units[6000:7000], 0.932)
    frame = spark.createDataFrame(pd.DataFrame({"vec_id": range(24000), "embedding": list(units), "label": 0}),
                                  "vec_id long, embedding array<float>, label int")
    found = {row.vec_id: row.component_id for row in embedding_dedup.near_duplicate_vectors(frame).collect()}
    assert sum(found[12000 + i] == found[i] for i in range(6000)) >= 5998
    assert sum(found[18000 + i] == found[6000 + i] for i in range(1000)) >= 990


def test_ids_and_decoded_text_equal_the_library(spark):
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL_FILE)
    texts = [text for _, text, *_ in documents()]
    texts += [" ", "   ", "▁", " ▁ a", "a  b   c ", "\ttab\n\nline ", "🦊🦊 emoji", "é  x　y", "a" * 3000,
              "<s> </s> <unk>", "ﬁ ½ Ａ", "\x00 a\x01", "trailing▁", "  two"]
    frame = spark.createDataFrame([(i, text, "clash") for i, text in enumerate(texts)],
                                  "doc_id int, text string, decoded string")
    coded = sentencepiece_codec.decode(sentencepiece_codec.encode(frame, MODEL_FILE), MODEL_FILE)
    assert coded.columns == ["doc_id", "text", "ids", "decoded"]
    for row in coded.collect():
        ids = library.encode(row.text or "")
        assert row.ids == ids, repr(row.text)[:80]
        assert row.decoded == library.decode(ids)


def test_one_pass_encodes_and_decodes(spark):
    frame = spark.createDataFrame([(i, t, [1]) for i, (_, t, *_) in enumerate(documents())], "n int, text string, ids array<int>")
    once = sentencepiece_codec.encode(frame, MODEL_FILE, decoded="back")
    twice = sentencepiece_codec.decode(sentencepiece_codec.encode(frame, MODEL_FILE), MODEL_FILE, text="back")
    assert once.columns == ["n", "text", "ids", "back"] and sorted(once.collect()) == sorted(twice.collect())


ENGLISH = "the quick brown fox jumps over a lazy dog while they were walking through this old town with friends".split()
GERMAN = "der schnelle braune fuchs springt über einen faulen hund während sie durch diese alte stadt gingen".split()
GREEK = "ο γρήγορος καφέ αλεπού πηδάει πάνω από το τεμπέλικο σκυλί".split()


def test_languages_are_told_apart_and_mixed_texts_are_split(spark):
    draw = random.Random(2)
    made = [(" ".join(draw.choices(words, k=30)), lang) for lang, words in
            (("en", ENGLISH), ("de", GERMAN), ("el", GREEK)) for _ in range(60)]
    frame = spark.createDataFrame([*made, (None, "en"), ("the", None)], "text string, lang string")
    model = language_id.fit_language_model(frame)
    marked = language_id.identify_languages(frame.withColumnRenamed("lang", "truth"), model).collect()
    assert all(row.lang_pred == row.truth for row in marked if row.truth and row.text)
    mixed = " ".join(ENGLISH + GERMAN)
    odd = spark.createDataFrame([(None, 1), ("", 1), ("12 -- !", 1), (mixed, 1)], "text string, score int")
    null, empty, digits, both = language_id.identify_languages(odd, model).collect()
    assert [(r.lang_pred, r.score, r.spans) for r in (null, empty, digits)] == [("und", 0.0, [])] * 3
    assert [(s.first_word, s.n_words, s.lang) for s in both.spans] == [
        (0, len(ENGLISH), "en"), (len(ENGLISH), len(GERMAN), "de")]
    assert language_id.identify_languages(odd.limit(0), model).count() == 0


def plain_best_path(scores, penalty):
    """Viterbi over one text, word by word."""
    value, back = list(scores[0]), []
    for row in scores[1:]:
        step = [max(range(len(row)), key=lambda k: value[k] - penalty * (k != j)) for j in range(len(row))]
        value = [row[j] + value[step[j]] - penalty * (step[j] != j) for j in range(len(row))]
        back.append(step)
    path = [max(range(len(value)), key=value.__getitem__)]
    for step in reversed(back):
        path.append(step[path[-1]])
    return path[::-1]


def test_language_paths_equal_a_plain_viterbi():
    draw = np.random.default_rng(9)
    sizes = np.array([0, 1, 7, 40, 3, 0, 200])
    scores = draw.normal(0, 8, (sizes.sum(), 4))
    found = np.split(language_id._best_path(scores, sizes, 12.0), np.cumsum(sizes)[:-1])
    for own, path in zip(np.split(scores, np.cumsum(sizes)[:-1]), found):
        assert path.tolist() == (plain_best_path(own.tolist(), 12.0) if len(own) else [])


def test_languages_with_few_texts_or_none_are_no_obstacle(spark):
    rows = [(i, " ".join(ENGLISH), "en") for i in range(300)] + [(i, " ".join(GERMAN), "de") for i in range(300, 600)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit_language_model(frame, per_language=20, doc_id="doc_id")
    assert model.languages == ["de", "en"]  # one text each, repeated
    unlabelled = language_id.fit_language_model(frame.withColumn("lang", language_id.F.lit(None).cast("string")))
    marked = language_id.identify_languages(frame.limit(3), unlabelled).collect()
    assert [(r.lang_pred, r.score, r.spans) for r in marked] == [("und", 0.0, [])] * 3


def test_quality_ranks_prose_above_noise_it_has_not_seen(spark):
    draw = random.Random(4)

    def text(good):
        words = ENGLISH if good else ["$$$", "BUY!!!", "http://x", "||", "#1", "NOW"]
        return " ".join(draw.choices(words, k=draw.randint(5, 80)))

    rows = [(text(i % 3 > 0), int(i % 3 > 0)) for i in range(400)]
    frame = spark.createDataFrame([*rows[:300], (None, None), ("x", None)], "text string, quality int")
    model = quality.fit_quality_model(frame)
    held = spark.createDataFrame([(t, q, 1) for t, q in rows[300:]], "text string, quality int, score int")
    right = [row.predicted == row.quality for row in quality.score_quality(held, model).collect()]
    assert sum(right) >= 0.95 * len(right)
    odd = quality.score_quality(spark.createDataFrame([(None,), ("",)], "text string"), model).collect()
    assert odd[0].score == odd[1].score and 0 <= odd[0].score <= 1
    unlabelled = quality.fit_quality_model(frame.limit(0))
    assert {row.score for row in quality.score_quality(held, unlabelled).collect()} == {0.5}


def test_quality_threshold_covers_all_rows_and_copies_do_not_fill_the_sample(spark):
    draw = random.Random(5)
    rows = [(i, None, 0) for i in range(300)]
    for i in range(300, 3000):
        noise = draw.random()
        words = [draw.choice(["$$$", "BUY!!!", "#1"] if draw.random() < noise else ENGLISH) for _ in range(40)]
        rows.append((i, " ".join(words), int(noise + draw.uniform(-0.3, 0.3) < 0.6)))
    frame = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.fit_quality_model(frame.drop("doc_id"), sample_rows=200)
    by_id = quality.fit_quality_model(frame, sample_rows=200, doc_id="doc_id")
    good = sum(row[2] for row in rows)
    for fitted in (model, by_id):
        predicted = sum(row.predicted for row in quality.score_quality(frame, fitted).collect())
        assert abs(predicted - good) <= 3


def test_slots_are_shared_evenly_and_few_move_with_a_new_shard():
    names = [f"s{i}" for i in range(7)]
    before, after = (sharding.slot_owners(shards, 1009) for shards in (names, [*names, "s7"]))
    assert max(Counter(before).values()) - min(Counter(before).values()) <= 1
    assert sum(a != b for a, b in zip(before, after)) < 2.5 * 1009 / 8
    for shards, slots in ((names, 1000), ([], 1009), (["a", "a"], 1009), (names, 5)):
        with pytest.raises(ValueError):
            sharding.slot_owners(shards, slots)


def test_every_row_gets_the_shard_of_its_slot(spark):
    frame = spark.createDataFrame([(i % 50, i, 0) for i in range(200)] + [(None, i, 0) for i in range(200)],
                                  "key int, value int, slot int")
    rows = sharding.assign_shards(frame, ["key"], ["a", "b", "c"], 101).collect()
    owners = sharding.slot_owners(["a", "b", "c"], 101)
    assert len(rows) == 400 and all(row.shard == "abc"[owners[row.slot]] for row in rows)
    assert len({(row.key, row.slot) for row in rows if row.key is not None}) == 50
    assert len({row.slot for row in rows if row.key is None}) > 50
    assert sharding.assign_shards(frame.limit(0), ["key"], ["a"]).count() == 0


def similar_windows(text: str, item: str) -> float:
    """The best weighted Jaccard similarity of five-word shingles over windows as long as the item."""
    def shingles(words):
        return [tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))] if words else []
    here, there = shingles(text.lower().split()), shingles(item.lower().split())
    best = 0.0
    for start in range(max(0, len(here) - len(there)) + 1):
        window = Counter(here[start:start + len(there)])
        common = (window & Counter(there)).total()
        best = max(best, common / max(1, window.total() + len(there) - common))
    return best


def test_benchmark_passages_are_found_where_a_full_scan_finds_them(spark):
    draw = random.Random(6)
    words = [f"t{i}" for i in range(500)]
    items = [" ".join(draw.choices(words, k=k)) for k in (3, 5, 30, 40, 60, 60, 90)] + ["again and " * 20]
    texts = [None, "", "t1", items[0], items[-1]]
    for i in range(60):
        part = draw.choice(items).split()
        for _ in range(draw.choice([0, 0, 1, 2])):
            part[draw.randrange(len(part))] = "changed"
        texts.append(" ".join(draw.choices(words, k=draw.randint(0, 50)) + part + draw.choices(words, k=20)).upper())
    docs = spark.createDataFrame([(i, text, "clash", 1) for i, text in enumerate(texts)],
                                 "doc_id long, text string, start string, length int")
    bench = spark.createDataFrame([*enumerate(items), (90, None), (91, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.similarity for r in decontamination.benchmark_matches(docs, bench).collect()}
    expected = {(i, j): s for i, text in enumerate(texts) for j, item in enumerate(items)
                if text and (s := similar_windows(text, item)) >= 0.8}
    assert found == pytest.approx(expected)
    assert decontamination.benchmark_matches(docs.limit(0), bench).count() == 0
    assert decontamination.benchmark_matches(docs, bench.limit(0)).count() == 0


def test_pipeline_keeps_clean_documents_and_drops_planted_ones(spark, tmp_path):
    draw = random.Random(8)
    words = [a + b for a in ENGLISH for b in ("", "s", "ed", "ing")]
    text = lambda k: " ".join(draw.choices(words, k=k))
    passage, copied = text(40), text(200)
    rows = [(i, text(150)) for i in range(30)]
    rows += [(30, copied), (31, copied + " more"), (32, text(20) + " " + passage), (33, "123 456"), (34, None)]
    spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows],
                          "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(0, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    done = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(row.doc_id for row in done) == list(range(31))
    assert all(row.exact and row.n_tokens == len(row.ids) for row in done)


def test_pipeline_keeps_further_columns_and_takes_odd_tables(spark, tmp_path):
    draw = random.Random(9)
    words = [a + b for a in ENGLISH for b in ("", "s", "ed", "ing")]
    rows = [(i, " ".join(draw.choices(words, k=120)), None, 7.5, "mine", [i]) for i in range(12)]
    rows += [rows[3], (90, None, None, 7.5, "mine", [1]), (91, "", None, 7.5, "mine", [1])]
    schema = "doc_id long, text string, lang string, score double, kept_text string, spans array<int>"
    bench = spark.createDataFrame([(0, "no such passage in here at all")], "item_id long, text string")
    for name, kept in (("full", rows), ("empty", [])):
        spark.createDataFrame(kept, schema).write.parquet(f"{tmp_path}/{name}/documents.parquet")
        bench.write.parquet(f"{tmp_path}/{name}/benchmark.parquet")
    done = corpus_pipeline.run(spark, f"{tmp_path}/full")
    assert done.columns == ["doc_id", "lang", "score", "kept_text", "spans", "ids", "n_tokens", "exact"]
    found = done.collect()
    assert {row.doc_id for row in found} == set(range(12))
    assert all((row.score, row.kept_text, row.spans) == (7.5, "mine", [row.doc_id]) for row in found)
    assert corpus_pipeline.run(spark, f"{tmp_path}/empty").count() == 0
