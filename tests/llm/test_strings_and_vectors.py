"""Repeated strings, fill-in-the-middle texts and whitened embeddings against brute force.

All texts and vectors are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest

from scenecube.llm import fill_middle, substrings, whitening

DOCS = "doc_id long, text string, key string, id int, runs string, n int"


def _docs(spark, texts):
    """Documents with further columns, named like those that operators use inside."""
    return spark.createDataFrame([(i, t, "x", 1, "y", 2) for i, t in enumerate(texts)], DOCS)


def _texts():
    draw = random.Random(11)
    prose = lambda n: " ".join("".join(draw.choices("abcdeéß語", k=draw.randint(1, 7))) for _ in range(n))
    passage, line = prose(80), prose(45)
    texts = [None, "", " ", "word", "a" * 700, "ab" * 99, "ab" * 150, passage, passage, passage[:-3] + "xyz", "é" + passage[1:]]
    texts += [prose(30) + passage + prose(20) for _ in range(4)] + [prose(3) + line + prose(3) for _ in range(12)]
    return texts + [prose(9000), passage[20:] + prose(10) + passage[:-20], prose(60), prose(60).upper()]


def _without_repeats(texts, length):
    raw = [(t or "").encode() for t in texts]
    seen = Counter(r[k:k + length] for r in raw for k in range(len(r) - length + 1))
    for r in raw:
        gone = [False] * len(r)
        for k in range(len(r) - length + 1):
            if seen[r[k:k + length]] > 1:
                gone[k:k + length] = [True] * length
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        yield len(r), sum(gone), spans, bytes(b for b, g in zip(r, gone) if not g)


@pytest.mark.parametrize("crowd, frequent", [(20_000, 1000), (1, 1)])
def test_repeated_strings_equal_brute_force(spark, monkeypatch, crowd, frequent):
    monkeypatch.setattr(substrings, "CROWD", crowd)
    monkeypatch.setattr(substrings, "FREQUENT", frequent)
    texts = _texts()
    got = {r.doc_id: tuple(r)[1:] for r in substrings.drop_repeated_strings(spark, _docs(spark, texts)).collect()}
    assert [(*g[:3], bytes(g[3])) for _, g in sorted(got.items())] == list(_without_repeats(texts, 200))


def test_long_texts_are_read_in_pieces(spark, monkeypatch):
    monkeypatch.setattr(substrings.W, "SLICE_BYTES", 1000)
    monkeypatch.setattr(substrings.W.slices, "__defaults__", (1000,))
    texts = _texts()
    rows = [pa_row for batch in substrings._runs(200)(iter([_batch(texts)])) for pa_row in batch.to_pylist()]
    starts = Counter((r["id"], r["at"] + k) for r in rows for k in range(r["n"]))
    assert starts == {(i, k): 1 for i, t in enumerate(texts) for k in range(len((t or "").encode()) - 199)}


def _batch(texts):
    import pyarrow as pa
    return pa.record_batch({"id": list(range(len(texts))), "key": list(range(len(texts))), "text": [t or "" for t in texts]})


def test_repeated_and_nameless_rows_are_copies_of_each_other(spark):
    text = "".join(random.Random(1).choices("abc ", k=300))
    rows = [(1, text), (1, text), (None, text[:250]), (None, None), (2, "short")]
    got = substrings.drop_repeated_strings(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_bytes, r.n_removed) for r in got) == [(0, 0, 0), (0, 250, 250), (1, 300, 300), (1, 300, 300), (2, 5, 0)]


@pytest.mark.parametrize("unit", ["characters", "words"])
def test_cuts_equal_brute_force(spark, unit):
    texts = [*_texts(), "has a <S> inside", "  two  words ", *(f"text é {k}\n語 end" for k in range(80))]
    found = fill_middle.fill_in_middle(_docs(spark, texts), unit=unit).withColumn("again", fill_middle.restored())
    got = {r.doc_id: r for r in found.collect()}
    for i, text in enumerate(texts):
        text = text or ""
        begins = [k for k, c in enumerate(text) if unit == "characters" or (not c.isspace() and (k == 0 or text[k - 1].isspace()))]
        digest = hashlib.sha256(f"1:{i}".encode()).hexdigest()
        h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
        n = len(begins)
        a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
        p, q = ([*begins, len(text)][x] for x in (a, b))
        want = ("psm", a, b - a, f"<P>{text[:p]}<S>{text[q:]}<M>{text[p:q]}")
        if h[3] % 100 < 20:
            want = ("spm", a, b - a, f"<S>{text[q:]}<P>{text[:p]}<M>{text[p:q]}")
        if not text or "<S>" in text or h[2] % 100 >= 90:
            want = ("plain", None, None, text)
        r = got[i]
        assert (r.n_units, r.form, r.prefix_units, r.middle_units, r.output, r.again) == (n, *want, text)
    assert {r.form for r in got.values()} == {"plain", "psm", "spm"}


def test_draws_without_a_document_id(spark):
    rows = spark.createDataFrame([(None, "some text"), (None, "some text"), (None, None)], "doc_id long, text string")
    got = fill_middle.fill_in_middle(rows).collect()
    assert got[0] == got[1] and got[2].form == "plain" and got[2].output == ""


def test_cross_products_of_large_and_small_numbers():
    draw = np.random.default_rng(2)
    for scale in (1, 40, 1 << 38):
        v = draw.integers(-scale, scale + 1, (131, 5))
        ones = np.c_[np.ones(131, int), v].astype(object)
        assert (whitening.cross_products(v) == ones.T @ ones).all()


def test_whitened_vectors(spark):
    draw = np.random.default_rng(4)
    vectors = (draw.normal(size=(900, 6)) @ draw.normal(size=(6, 6)) + 3).astype(np.float32)
    rows = [(i, v.tolist(), 1, i) for i, v in enumerate(vectors)]
    rows += [(2000, None, 1, 0), (2001, [1.0] * 5 + [None], 1, 0), (2002, [math.nan] * 6, 1, 0), (2003, [math.inf] * 6, 1, 0), (2004, [1e30] * 6, 1, 0)]
    rows += [(1, vectors[1].tolist(), 1, 0), (3000, [1.0, 2.0], 1, 0), (3001, [], 1, 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, n int, v int").repartition(5)
    got = whitening.whiten(table, 4).collect()

    x = np.floor(64 * np.r_[vectors, vectors[1:2], [[1, 2, 0, 0, 0, 0], [0] * 6]].astype(float)).astype(int)
    ids = [*range(900), 1, 3000, 3001]
    n, sums = len(x), x.sum(axis=0)
    value, vector = np.linalg.eigh(np.cov(x.T, bias=True))
    far = ((n * x - sums) ** 2).sum(axis=1)
    want = (x - sums / n) @ vector[:, ::-1][:, :4] / np.sqrt(value[::-1][:4])
    z = {(r.vec_id, r.component): r for r in got}
    assert len(got) == n * 4 and {r.n for r in got} == {n}
    for k in range(4):
        mine = np.array([z[i, k + 1].whitened for i in ids])
        assert min(np.abs(mine - want[:, k]).max(), np.abs(mine + want[:, k]).max()) < 1e-9
        assert z[0, k + 1].explained == pytest.approx(value[::-1][k] / value.sum())
    assert [int(z[i, 1].deviation) for i in ids] == far.tolist()
    assert len({r.identity_error for r in got}) == 1 and got[0].identity_error < 1e-9


def test_deviations_beyond_64_bits_are_exact():
    model = whitening.Whitening(10 ** 12, np.array([5, -7], object), np.eye(2), np.ones(2))
    far = model.deviations(np.array([[3_000_000, 1]]))
    assert far.tolist() == [[3 * 10 ** 18 - 5, 10 ** 12 + 7]]


def test_tables_without_rows_or_variance(spark):
    vectors = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert whitening.whiten(vectors).count() == whitening.whiten(vectors.limit(0)).count() == 0
    none = _docs(spark, ["x"]).limit(0)
    assert substrings.drop_repeated_strings(spark, none).count() == fill_middle.fill_in_middle(none).count() == 0
