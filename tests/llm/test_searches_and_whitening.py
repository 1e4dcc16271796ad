"""Learned partitions, signatures of documents and whitening, against plain computation."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.llm import learned_partitions, lexical_search, whitening

VECTOR = "vec_id long, vector array<double>, score string, part string"


def _table(spark, rows):
    """Vectors with extra columns whose names might clash."""
    return spark.createDataFrame([(*r, "a", "b") for r in rows], VECTOR)


def _clustered(n: int, width: int) -> np.ndarray:
    pick = np.random.default_rng(7)
    centres = pick.normal(size=(40, width))
    return centres[pick.integers(0, 40, n)] + 0.35 * pick.normal(size=(n, width))


def test_partitions_find_most_neighbours_and_skip_most_rows(spark):
    x = _clustered(6000, 24)
    table = _table(spark, list(enumerate(x.tolist())))
    model = learned_partitions.fit(table)
    rows = learned_partitions.search(table, F.col("vec_id") % 20 == 0, model).collect()
    queries = range(0, len(x), 20)
    assert Counter(r.query_id for r in rows) == {q: 20 for q in queries}
    found = {(r.query_id, r.vec_id): r.score for r in rows}
    hits = 0
    for q in queries:
        scores = x @ x[q]
        scores[q] = -np.inf
        hits += sum((q, int(v)) in found for v in np.argsort(-scores)[:20])
    assert hits >= 0.9 * 20 * len(queries)
    assert all(s == pytest.approx(float(x[q] @ x[v]), rel=1e-12) for (q, v), s in found.items())
    sizes = np.bincount(model.home(x), minlength=model.weights.shape[1])
    visited = [sizes[parts].sum() for parts in model.route(x[::20], sizes, 21)]
    assert np.mean(visited) < 0.5 * len(x)


def test_parts_are_balanced_although_a_third_of_the_vectors_are_alike():
    x = _clustered(3000, 8)
    x[:1000] = x[0] + 1e-3 * x[:1000]
    links = learned_partitions._nearest(x, x, 10, same=True)
    sizes = np.bincount(learned_partitions.balanced_parts(x, links, 16), minlength=16)
    assert sizes.max() <= math.ceil(1.05 * 3000 / 16)


def test_nearest_with_ties_odd_rows_and_few_vectors(spark):
    same = [(k, [1.0, 0.0]) for k in range(40)]
    table = _table(spark, [*same, (None, [1.0, 1.0]), (50, None), (60, [3.0])])
    model = learned_partitions.fit(table)
    rows = learned_partitions.search(table, F.col("vec_id").isin(0, 60), model, k=5).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.rank, r.vec_id, r.score) for r in rows] == [
        (0, 1, 60, 3.0), *((0, k + 1, k, 1.0) for k in range(1, 5)), *((60, k + 1, k, 3.0) for k in range(5))
    ]
    few = _table(spark, [(1, [1.0]), (2, [2.0]), (3, [-1.0])])
    found = learned_partitions.search(few, F.lit(True), learned_partitions.fit(few), k=5)
    assert Counter(r.query_id for r in found.collect()) == {1: 2, 2: 2, 3: 2}
    none = few.limit(0)
    assert learned_partitions.search(none, F.lit(True), learned_partitions.fit(none)).count() == 0


def test_blocks_do_not_change_the_neighbours(spark, monkeypatch):
    table = _table(spark, list(enumerate(_clustered(500, 6).tolist())))
    model = learned_partitions.fit(table)
    whole = sorted(map(tuple, learned_partitions.search(table, F.col("vec_id") < 90, model).collect()))
    monkeypatch.setattr(learned_partitions, "BLOCK_VECTORS", 7)
    monkeypatch.setattr(learned_partitions, "BLOCK_QUERIES", 20)
    assert sorted(map(tuple, learned_partitions.search(table, F.col("vec_id") < 90, model).collect())) == whole


def _best_documents(docs, items, k):
    """The scoring rule written out, over every document."""
    low = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    found = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")
    counts = [(i, Counter(found.findall((t or "").translate(low)))) for i, t in docs if i is not None]
    counts = [(i, c) for i, c in counts if c]
    n_docs, total = len(counts), sum(c.total() for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    wanted = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(found.findall((text or "").translate(low)))
    out = []
    for item, ts in wanted.items():
        scores = []
        for i, c in counts:
            m = 50 + 50 * c.total() * n_docs // total
            scores.append((-sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                for t in ts if t in c
            ), i))
        best = sorted(s for s in scores if s[0] < 0)[:k]
        out += [(item, r, i, -s) for r, (s, i) in enumerate(best, 1)]
    return sorted(out, key=repr)


def test_lexical_search_equals_scoring_every_document(spark, monkeypatch):
    pick = random.Random(5)
    words = [f"w{k}" for k in range(60)] + ["É", "é", "漢字", "İ", "a1"]
    docs = [(k, " ".join(pick.choices(words, range(65, 0, -1), k=pick.randint(1, 40)))) for k in range(400)]
    docs += [(500, None), (501, ""), (502, " -- "), (None, "w1 w2"), (7, docs[7][1]), (503, "W1,w1;w2 w3 " * 30_000)]
    docs += [(600 + k, docs[3][1]) for k in range(80)]  # ties
    items = [(k, " ".join(pick.choices(words, k=pick.randint(1, 9)))) for k in range(30)]
    items += [(100, None), (101, "never seen"), (5, "w9 W9"), (None, "w3")]
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int")
    wanted = spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, rank int")
    want = _best_documents(docs, items, 20)
    monkeypatch.setattr(lexical_search, "FIRST_LOOK", 4)
    assert sorted(map(tuple, lexical_search.search(table, wanted, 20).collect()), key=repr) == want
    monkeypatch.setattr(lexical_search, "MAX_ITEM_TERMS", 100)  # several groups of items
    monkeypatch.setattr(lexical_search, "_BLOCK_TERMS", 300)
    assert sorted(map(tuple, lexical_search.search(table, wanted, 20).collect()), key=repr) == want
    assert lexical_search.search(table.limit(0), wanted).count() == 0
    assert lexical_search.search(table, wanted.limit(0)).count() == 0


def test_signatures_exclude_most_documents():
    pick = random.Random(6)
    docs = [(k, Counter(f"w{int(pick.paretovariate(0.6))}".encode() for _ in range(200))) for k in range(2000)]
    terms = [f"w{k}".encode() for k in (40, 90, 200, 700)]
    items = lexical_search.Items(None, {t: k for k, t in enumerate(terms)}, np.arange(4), np.array([0]))
    holding = Counter(t for _, c in docs for t in c)
    weights = np.array([math.floor(1000 * math.log(4002 / (2 * holding[t] + 1))) for t in terms])
    search = lexical_search.Search(items, lexical_search.Statistics(2000, 400_000, weights), np.zeros(1, np.int64), 10)
    scored = []
    score = search.scores
    search.scores = lambda found, factor: scored.append(1) or score(found, factor)
    for start in range(0, 2000, 200):
        search.add(docs[start : start + 200])
    assert search.best.shape[1] == 10 and len(scored) < 1000


@pytest.mark.parametrize(
    "values", [[5, 3, 1, 0.5], [2, 2, 2, 1], [1, 1 - 1e-9, 0.5, 0.1], [4, 0, 0, 0], [0, 0, 0, 0], [1e6, 1, 1e-3, 1e-6]]
)
def test_sliced_spectrum_gives_numbered_eigenpairs(values):
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(4, 4)))[0]
    a = turn @ np.diag(values) @ turn.T
    found, directions = whitening.leading_eigenpairs((a + a.T) / 2, 3)
    assert np.allclose(found, values[:3], rtol=1e-9, atol=1e-12 * max(values))
    assert np.allclose(directions @ directions.T, np.diag(found > 0), atol=1e-9)
    assert np.allclose(directions @ a, found[:, None] * directions, atol=1e-9 * max(values))


def test_whitened_vectors_are_uncorrelated(spark):
    pick = np.random.default_rng(2)
    x = np.floor(64 * pick.normal(size=(700, 12)) @ pick.normal(size=(12, 12))).astype(int) + 1_000_000
    x[600:] = x[0]  # many copies of one vector
    rows = [(k, v.tolist(), "a") for k, v in enumerate(x)] + [(900, None, "b")]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>, whitened string")
    model = whitening.fit(table, 5)
    got = {r.vec_id: r.whitened for r in whitening.whiten(table, model).collect()}
    white = np.array([got[k] for k in range(700)])
    assert len(got) == 700 and np.allclose(white.T @ white / 700, np.eye(5), atol=1e-9)
    assert np.allclose(white.mean(axis=0), 0, atol=1e-9) and whitening.identity_error(table, model) < 1e-9
    assert np.allclose(model.variances, np.linalg.eigvalsh(np.cov(x.T, bias=True))[::-1][:5])


def test_whitening_without_variance(spark):
    schema = "vec_id long, vector array<long>"
    alike = spark.createDataFrame([(1, [3, 4]), (2, [3, 4])], schema)
    model = whitening.fit(alike)
    assert [r.whitened for r in whitening.whiten(alike, model).collect()] == [[None, None]] * 2
    assert whitening.identity_error(alike, model) == 0
    none = alike.limit(0)
    assert whitening.whiten(none, whitening.fit(none)).count() == 0
