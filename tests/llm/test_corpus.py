"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts are made up for the tests.
"""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter
from functools import lru_cache

import corpus_pipeline
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from scenecube.llm import (components, decontaminate, fingerprints, language_id, licenses, lm_score, mixing, near_dedup,
                           repeats, token_store, url_filter, words)
from scenecube.llm.tables import Scratch

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, source string, bucket string, size int, rate double, copy int"


def _docs(spark, texts, **columns):
    """Documents with further columns, some named like those that operators use inside."""
    rows = [(i, t, columns.get("lang"), "s" if i % 3 else None, "x", 1, 0.5, 2) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def _texts():
    draw = random.Random(5)
    vocabulary = ["".join(draw.choices("abcdeé", k=draw.randint(2, 6))) for _ in range(400)]
    prose = lambda n: draw.choices(vocabulary, k=n)
    texts = [None, "", "  \n", "Word", "word", "one two three", "ONE two  three", "\u00a0a\u2003b " * 30]
    base = prose(120)
    for edits in (0, 0, 1, 2, 3, 4, 6, 9, 14):
        copy = list(base)
        for k in draw.sample(range(120), edits):
            copy[k] = "edit" + str(draw.random())
        texts.append(" ".join(copy))
    passage = prose(40)
    texts += [" ".join([*prose(30), *passage, *prose(10)]) for _ in range(6)]
    texts += [" ".join(prose(20_000)), "again and " * 60, *(" ".join(prose(25)) for _ in range(12))]
    return texts


def _shingles(text):
    found = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[k:k + 5]) for k in range(max(1, len(found) - 4))} if found else set()


def test_near_duplicates_equal_brute_force(spark):
    texts = _texts()
    sets = [_shingles(t) for t in texts]
    group = list(range(len(texts)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = sorted((group[a], group[b]), reverse=True)
                group = [new if g == old else g for g in group]
    docs = _docs(spark, texts)
    got = {r.doc_id: r for r in near_dedup.near_duplicates(spark, docs).collect()}
    assert [got[i].component_id for i in range(len(texts))] == group
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    stays = near_dedup.drop_near_duplicates(spark, docs)
    assert stays.columns == docs.columns and {r.doc_id for r in stays.collect()} == set(group)


def test_blocks_of_a_large_group_find_the_same_links(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK", 3)
    test_near_duplicates_equal_brute_force(spark)


def test_components_of_chains_and_stars(spark):
    edges = [(k, k + 1) for k in range(30)] + [(100, k) for k in range(101, 130)] + [(7, 7)]
    got = dict(components.connected_components(spark.createDataFrame(edges, "a long, b long"), Scratch(spark, "test")).collect())
    assert got == {**{k: 0 for k in range(31)}, **{k: 100 for k in range(100, 130)}}


def test_repeated_passages_equal_brute_force(spark):
    texts, seen = _texts(), set()
    got = {r.doc_id: r for r in repeats.drop_repeats(spark, _docs(spark, texts)).collect()}
    for i, text in enumerate(texts):
        found = WORD.findall(text or "")
        gone = [False] * len(found)
        for k in range(len(found) - 19):
            window = tuple(found[k:k + 20])
            if window in seen:
                gone[k:k + 20] = [True] * 20
            seen.add(window)
        assert (got[i].n_words, got[i].n_removed) == (len(found), sum(gone))
        assert got[i].text == " ".join(w for w, g in zip(found, gone) if not g)


@lru_cache
def _tokenizer(file):
    return Tokenizer.from_file(file)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.text(alphabet="abst Z9'é×÷\u0301\u00a0\u3000\u1680\u2028\x85\x1f\x7f\n\r\t.!…語<|>", max_size=40), max_size=6))
def test_tokens_equal_those_of_whole_texts(texts):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder = token_store._encoder(file)
    texts = [t.replace("|", "<|endoftext|>") for t in texts]
    ids, counts = encoder.encode(pa.array(texts, pa.string()))
    want = [e.ids for e in _tokenizer(file).encode_batch(texts, add_special_tokens=False)]
    assert counts.tolist() == [len(w) for w in want] and ids.tolist() == [i for w in want for i in w]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(st.integers(0, 4), min_size=1, max_size=60), min_size=1, max_size=8), st.data())
def test_compressed_ids_are_restored_in_any_range(docs, data):
    ids = np.array([i for d in docs for i in d], np.uint16)
    rules, symbols = token_store.compress(ids, np.array([len(d) for d in docs]))
    shard = {"rules": rules.tobytes(), "symbols": symbols.tobytes(), "lengths": token_store.rule_lengths(rules).tobytes()}
    assert token_store.read_ids(shard).tolist() == ids.tolist()
    a = data.draw(st.integers(0, len(ids) - 1))
    b = data.draw(st.integers(a + 1, len(ids)))
    assert token_store.read_ids(shard, a, b).tolist() == ids[a:b].tolist()


def test_token_files_hold_every_document_in_order(spark):
    texts = [*_texts(), "one<|endoftext|>two <|endoftext|> <|endoftext"]
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    got = {r.doc_id: r for r in token_store.write_and_read_back(spark, _docs(spark, texts), file).collect()}
    tokenizer, at = _tokenizer(file), 0
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert (got[i].start, got[i].n_tokens, got[i].ids_crc32) == (at, len(ids), zlib.crc32(ids))
        at += len(ids)


def test_repeated_documents_of_several_shards_have_a_row_each(spark, monkeypatch):
    monkeypatch.setattr(token_store.W, "SLICE_BYTES", 100)
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    long = " ".join(random.Random(8).choices(["ab", "cd", "ef"], k=token_store.SHARD_TOKENS + 50))
    docs = spark.createDataFrame([(1, long), (1, long), (2, "x"), (None, None)], "doc_id long, text string")
    for by_id in (True, False):
        got = sorted((r.start, r.n_tokens, r.doc_id) for r in token_store.write_and_read_back(spark, docs, file, by_id).collect())
        assert [g[0] for g in got] == [0, *np.cumsum([g[1] for g in got])[:-1].tolist()]
        assert sorted(g[2] for g in got) == [0, 1, 1, 2]


def test_token_files_keep_the_order_of_a_shuffled_corpus(spark, tmp_path):
    ids = random.Random(5).sample(range(500), 500)
    spark.createDataFrame([(i, f"text {i}") for i in ids], "doc_id long, text string").coalesce(1).write.parquet(str(tmp_path / "docs"))
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    found = token_store.write_and_read_back(spark, spark.read.parquet(str(tmp_path / "docs")), file, by_id=False)
    assert [r.doc_id for r in found.orderBy("start").collect()] == ids


def test_every_stage_of_the_pipeline(spark, tmp_path):
    draw = random.Random(9)
    vocabulary = {lang: ["".join(draw.choices(letters, k=draw.randint(2, 8))) for _ in range(60)]
                  for lang, letters in (("xx", "abcdefgh"), ("yy", "nopqrstuv"))}
    prose = lambda lang, n: " ".join(draw.choices(vocabulary[lang], k=n))
    rows = [(k, prose(lang, 80), lang, f"s{k % 3}") for k, lang in enumerate(["xx", "yy"] * 60)]
    item = prose("xx", 30)
    rows += [(200, rows[0][1], "xx", "s0"), (201, rows[1][1] + " end", "yy", None), (202, f"{prose('xx', 9)} {item}", None, "s1"),
             (203, None, None, None), (204, "12 34", None, "s1")]
    write = lambda name, rows, schema: spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    write("documents", rows, "doc_id long, text string, lang string, source string")
    write("benchmark", [(1, item)], "item_id long, text string")
    docs, kept = spark.read.parquet(str(tmp_path / "documents.parquet")), []
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, str(tmp_path))
        out.write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        kept.append({r.doc_id for r in docs.collect()})
    assert {203, 204} & kept[0] == set() and {200, 201, 202} <= kept[0]
    assert kept[0] - kept[1] == {200, 201} and kept[1] - kept[2] == {202}
    assert kept[3] <= kept[2] and kept[4] == kept[3] and "start" in docs.columns
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == docs.count()


def test_a_language_of_few_repeated_texts_is_learned(spark):
    texts = [f"bonjour le monde numero {'abcde'[k]}" for k in range(5)]
    rows = spark.range(30_000).select(F.element_at(F.array(*map(F.lit, texts)), (F.col("id") % 5 + 1).cast("int")).alias("text"), F.lit("fr").alias("lang"))
    assert all(t.encode() in language_id.learn_dictionaries(rows)["fr"] for t in texts)


def test_language_of_held_out_documents(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    held = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    found = language_id.identify_language(spark, docs, language_id.learn_dictionaries(docs.where(~held)))
    right = found.join(docs.where(held), "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97
    odd = language_id.identify_language(spark, _docs(spark, [None, "", "12 !"]), {"en": b"the and of"}).collect()
    assert {(r.lang_pred, r.score, r.rejected) for r in odd} == {("und", 0.0, True)}


def test_gibberish_has_no_language_and_prose_has_one(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    held = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    dictionaries = language_id.learn_dictionaries(docs.where(~held))
    prose = [r.text for r in docs.where(held & (F.length("text") > 600)).orderBy("doc_id").collect()]
    # Made up for the test: random words, and prose whose letters are shuffled.
    draw = random.Random(3)
    words_only = [" ".join("".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=draw.randint(2, 9))) for _ in range(100))
                  for _ in range(200)]
    shuffled = [re.sub(r"[^\W\d_]", lambda m, left=iter(draw.sample(letters, len(letters))): next(left), text)
                for text in prose for letters in [re.findall(r"[^\W\d_]", text)]]
    share = [language_id.identify_language(spark, _docs(spark, texts), dictionaries).agg(F.avg(F.col("rejected").cast("int"))).first()[0]
             for texts in (words_only, shuffled, prose)]
    assert share[0] > 0.95 and share[1] > 0.85 and share[2] < 0.01, share


def test_scores_prefer_what_other_documents_say(spark):
    texts = ["the cat sat on the mat", "the cat sat on the mat", "mat the on sat cat the", "zebra quark", None, ""]
    got = {r.doc_id: r for r in lm_score.backoff_scores(spark, _docs(spark, texts)).collect()}
    assert got[0].mean_log_score == got[1].mean_log_score > got[2].mean_log_score > got[3].mean_log_score
    assert got[4].log_score is None and got[5].n_words == 0


def test_scores_do_not_depend_on_blocks(spark, monkeypatch):
    docs = _docs(spark, [f"{w} and {w} are here {i}" for i, w in enumerate(["red", "blue", "green", "pink"] * 10)])
    whole = {r.doc_id: r.log_score for r in lm_score.backoff_scores(spark, docs).collect()}
    monkeypatch.setattr(lm_score, "BLOCK_BYTES", 100)
    assert {r.doc_id: r.log_score for r in lm_score.backoff_scores(spark, docs).collect()} == pytest.approx(whole)


def test_scores_equal_brute_force_with_two_words_of_context(spark):
    texts = [*_texts(), "red fox ran", "old red fox", "fox ran home", "old red fox ran home"]
    found = [re.findall("[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) for t in texts]
    own = [Counter(tuple(f[k:k + n]) for n in (1, 2, 3) for k in range(len(f) - n + 1)) for f in found]
    total = sum(own, Counter())
    got = {r.doc_id: r for r in lm_score.backoff_scores(spark, _docs(spark, texts)).collect()}
    for i, f in enumerate(found):
        rest, score = sum(map(len, found)) - len(f), 0.0
        for k in range(len(f)):
            grams = [tuple(f[a:k + 1]) for a in range(max(0, k - 2), k + 1)]
            step = next((s for s, g in enumerate(grams) if total[g] > own[i][g]), None)
            if step is None:
                score += math.log(0.4 / rest) + (len(grams) - 1) * math.log(0.4)
            else:
                gram, context = grams[step], grams[step][:-1]
                score += math.log((total[gram] - own[i][gram]) / (total[context] - own[i][context] if context else rest))
                score += step * math.log(0.4)
        assert got[i].n_words == len(f) and (got[i].log_score or 0.0) == pytest.approx(score)


def test_address_rules_and_model(spark):
    urls = [None, "nonsense", "http://A.Example.org/es/1", "http://example.org/en/12", "http://xexample.org/es/", "x://org?q",
            "http://poker-jackpot.biz/en/1", "https://www.river-museum.biz/en/1"]
    rules = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block"}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: r for r in url_filter.judge_urls(spark, pages, rules).collect()}
    assert [got[k].rule for k in range(8)] == [None, None, "example.org/es/", "example.org/en/1", "org/", None, None, None]
    assert (got[2].host, got[2].path, got[5].host, got[5].path, got[0].host) == ("a.example.org", "/es/1", "org", "", "")
    assert [got[k].verdict for k in (2, 3, 4, 6, 7)] == ["block", "block", "allow", "block", "allow"]


def test_licence_notices_in_long_and_short_texts(spark):
    filler = " ".join(f"w{k}" for k in range(3000))
    texts = [f"{filler} Licensed under CC BY-NC 4.0. {filler}", "released under the mit license", filler, None, "",
             "This work is licensed under the GNU General Public License, version 3."]
    got = {(r.doc_id, r.license, r.first_word) for r in licenses.find_licenses(spark, _docs(spark, texts)).collect()}
    assert got == {(0, "CC-BY-NC-4.0", 3000), (1, "MIT", 0), (5, "GPL-3.0", 0)}


@pytest.mark.parametrize("text, name, first, size", [
    ("All rights reserved.", "All-rights-reserved", 0, 3), ("Licensed under the MIT License.", "MIT", 0, 5),
    ("Photo by A. B., licensed under CC BY 3.0.", "CC-BY-3.0", 4, 6), ("It is free under the ISC licence.", "ISC", 3, 3),
    ("distributed under the GNU Lesser General Public License, version 2.1", "LGPL-2.1", 0, 11),
    ("licensed under the GNU General Public License, version 9", "GPL", 0, 7), ("under the GPLv3+", "GPL-3.0", 0, 3),
    ("# SPDX-License-Identifier: BSD-3-Clause", "BSD-3-Clause", 0, 6),
    ("under a Creative Commons Attribution-Share Alike 3.0 Unported License", "CC-BY-SA-3.0", 0, 9)])
def test_usual_wordings_of_licence_notices(spark, text, name, first, size):
    got = licenses.find_licenses(spark, _docs(spark, [text, "all rights", "reserved"])).collect()
    assert [(r.doc_id, r.license, r.first_word, r.n_words, r.contained) for r in got] == [(0, name, first, size, 1.0)]


def test_an_institution_is_no_licence(spark):
    texts = ["She studied under MIT professor Ann Lee and under the MIT president.", "It is free under the MIT licence.", "Released under MIT."]
    assert [(r.doc_id, r.license, r.first_word) for r in licenses.find_licenses(spark, _docs(spark, texts)).collect()] == [
        (1, "MIT", 3), (2, "MIT", 0)]


def test_copies_of_a_licence_notice_in_a_row_are_all_found(spark):
    line = "This work is licensed under the GNU General Public License, version 3."
    got = licenses.find_licenses(spark, _docs(spark, [f"{line} {line}", f"x {line}\n{line} y {line}"])).collect()
    assert sorted((r.doc_id, r.license, r.first_word, r.n_words) for r in got) == [
        (0, "GPL-3.0", 0, 12), (0, "GPL-3.0", 12, 12), (1, "GPL-3.0", 1, 12), (1, "GPL-3.0", 13, 12), (1, "GPL-3.0", 26, 12)]


def test_fingerprints_of_edited_texts(spark):
    texts = _texts()
    got = {r.doc_id: r for r in fingerprints.compare_with_edits(_docs(spark, texts)).collect()}
    for i, text in enumerate(texts):
        text, after = text or "", texts[(i + 1) % len(texts)] or ""
        half = len(text) // 2
        assert got[i].edited == text[:len(text) - half] + after[:half] and got[i].n_chars == len(text)
    assert got[8].fingerprint == got[9].fingerprint and got[8].near_next == 1.0


def test_mixture_reaches_its_weights(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 10 == 0, "b").otherwise("a").alias("source"),
                                      F.lit(1).alias("copy"))
    weights = spark.createDataFrame([("a", 1.0), ("b", 3.0)], "source string, weight double")
    mixed = mixing.mix_sources(docs, weights)
    n = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert mixed.columns == docs.columns and abs(n["a"] - 5000) < 300 and abs(n["b"] - 15_000) < 600
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_moved_sentences_are_a_leak_and_scattered_words_are_not(spark):
    item = [f"q{k}" for k in range(30)]
    mixed_up = random.Random(1).sample(item, 30)
    texts = [" ".join(["x", *item[15:], "y", *item[:15]]), " ".join(mixed_up), " ".join(item[:12]), None, "", " ".join(item).upper()]
    texts += ["A short: one!", "one short a"]
    items = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "a short one"), (4, "...")], "item_id long, text string")
    got = {r.doc_id: (r.item_id, r.coverage, r.n_tiles) for r in decontaminate.find_leaks(spark, _docs(spark, texts), items).collect()}
    assert got == {0: (1, 1.0, 2), 5: (1, 1.0, 1), 6: (3, 1.0, 1)}


@pytest.mark.parametrize("run", [
    near_dedup.near_duplicates, repeats.drop_repeats, lm_score.backoff_scores, licenses.find_licenses,
    lambda spark, docs: fingerprints.compare_with_edits(docs),
    lambda spark, docs: language_id.identify_language(spark, docs, language_id.learn_dictionaries(docs))])
def test_empty_tables(spark, run):
    assert run(spark, _docs(spark, ["x"]).limit(0)).count() == 0


def test_key_groups_stay_whole():
    keys = sorted(random.Random(2).choices(range(20), k=300))
    batches = [pa.record_batch({"k": keys[a:a + 7]}) for a in range(0, 300, 7)]
    tables = [t.column("k").to_pylist() for t in words.key_groups(batches, ["k"])]
    assert sum(tables, []) == keys and all(a[-1] != b[0] for a, b in zip(tables, tables[1:]))
