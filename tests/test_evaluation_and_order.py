"""Jobs without reference SQL, against plain Python and NumPy versions on small rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.operators import als, build_order as ordering, graph, logistic
from kestrel.operators.build_order import build_order, count_reachable_pairs
from kestrel.operators.vectors import principal_components
from kestrel.plans import runs


def plain_build_order(edges):
    nodes = {x for e in edges for x in e if x is not None}
    reach = {v: {b for a, b in edges if a == v and b is not None} for v in nodes}
    for k in nodes:
        for v in nodes:
            if k in reach[v]:
                reach[v] |= reach[k]
    group = {v: min([v] + [u for u in reach[v] if v in reach[u]]) for v in nodes}

    def stage(g):
        below = {group[b] for a, b in edges if b is not None and group[a] == g} - {g}
        return 1 + max(map(stage, below)) if below else 0

    sizes = list(group.values())
    return {(v, g, sizes.count(g), stage(g)) for v, g in group.items()}


@pytest.mark.parametrize("seed", [1, 2])
def test_build_order_matches_a_plain_version(spark, seed):
    rng = random.Random(seed)
    edges = [(rng.randrange(25), rng.randrange(25)) for _ in range(30)]
    edges += [(30, None), (31, 31), (40, 41), (41, 40), (41, 42), (42, 43), (43, 42), edges[0]]
    got = build_order(spark.createDataFrame(edges, "module_id BIGINT, depends_on BIGINT"))
    assert set(map(tuple, got.collect())) == plain_build_order(edges)
    assert got.count() == len(plain_build_order(edges))


@pytest.mark.parametrize("n_edges", [0, 12, 25, 60])
def test_reachable_pairs_count_as_the_closure_does(spark, n_edges):
    rng = random.Random(n_edges)
    edges = [(rng.randrange(20), rng.randrange(20)) for _ in range(n_edges)] + [(100, 100), (None, 3), (100, 101)]
    links = spark.createDataFrame(edges, "src BIGINT, dst BIGINT")
    assert count_reachable_pairs(links).first()["n_pairs"] == graph.transitive_closure(links).count()


def test_build_order_of_no_modules_is_empty(spark):
    assert build_order(spark.createDataFrame([], "module_id BIGINT, depends_on BIGINT")).count() == 0


def test_convergence_follows_the_ranks(spark):
    links = [("a", "b"), ("b", "a"), ("c", "a"), ("b", "d")]
    frame = spark.createDataFrame(links, "src STRING, dst STRING")
    rows = graph.pagerank_convergence(frame, 0.05).collect()
    ranks = {"a": 1.0, "b": 1.0, "c": 1.0}
    out = {v: sum(a == v for a, _ in links) for v in "abcd"}
    for k, row in enumerate(rows, start=1):
        new = {}
        for a, b in links:
            if a in ranks:
                new[b] = new.get(b, 0.15) + 0.85 * ranks[a] / out[a]
        change = sum(abs(new.get(v, 0) - ranks.get(v, 0)) for v in "abcd")
        assert tuple(row) == (k, pytest.approx(change), pytest.approx(sum(new.values())), len(new))
        assert (change <= 0.05 * sum(new.values())) == (k == len(rows))
        ranks = new
    none = graph.pagerank_convergence(frame.limit(0))
    assert [tuple(r) for r in none.collect()] == [(1, 0.0, 0.0, 0)]


def test_principal_components_match_numpy(spark):
    x = np.random.default_rng(3).normal(size=(50, 3)) * [1, 5, 2]
    df = spark.createDataFrame([(v.tolist(),) for v in x], "features ARRAY<DOUBLE>")
    rows = principal_components(df, "features", 3).collect()
    covariance = np.cov(x.T)
    assert [r["variance"] for r in rows] == pytest.approx(sorted(np.linalg.eigvalsh(covariance), reverse=True))
    assert sum(r["share"] for r in rows) == pytest.approx(1)
    for r in rows:
        assert covariance @ r["direction"] == pytest.approx(r["variance"] * np.array(r["direction"]))
        assert max(r["direction"], key=abs) > 0
    assert principal_components(df.limit(1), "features", 3).count() == 0


def test_evaluation_counts_every_pair_for_auc(spark):
    rng = np.random.default_rng(5)
    points = [(float(rng.choice([-1, 1])), [float(rng.integers(-2, 3)), 1.0]) for _ in range(60)]
    df = spark.createDataFrame(points, "label DOUBLE, features ARRAY<DOUBLE>")
    w = logistic.logistic_regression(df, 5, [0.0, 0.0])
    row = logistic.evaluation(df, df, 2).first()
    scored = [(np.dot(w, x), y > 0) for y, x in points]
    wins = [(p > q) + 0.5 * (p == q) for p, a in scored if a for q, b in scored if not b]
    positive = [a for s, a in scored if s > 0]
    assert row["auc"] == pytest.approx(np.mean(wins))
    assert row["accuracy"] == pytest.approx(np.mean([(s > 0) == a for s, a in scored]))
    assert row["precision"] == (pytest.approx(np.mean(positive)) if positive else None)
    nothing = logistic.evaluation(df, df.limit(0), 2).first()
    assert tuple(nothing) == (60, 0, None, None, None, None)


def test_recommendations_are_sent_once_for_thousands_of_items(spark, monkeypatch):
    monkeypatch.setattr(als, "PREDICTIONS_AT_ONCE", 15_000)
    items = spark.range(5000).selectExpr("id", "array(double(id)) AS factors")
    users = spark.range(40).selectExpr("id", "array(1D) AS factors")
    rated = spark.createDataFrame([(u, 4999 - u) for u in range(40)], "user_id LONG, item_id LONG")
    best = als.recommend(rated, items, users, 2)
    got = {(r.user_id, r.position): r.item_id for r in best.collect()}
    want = {u: [i for i in range(4999, 4990, -1) if i != 4999 - u][:2] for u in range(40)}
    assert got == {(u, k + 1): want[u][k] for u in range(40) for k in (0, 1)}
    assert als.BLOCK_SIZE >= 5000  # all items are in one block, so each user has one list of its best


def test_recommendations_are_the_best_unrated_items(spark, monkeypatch):
    monkeypatch.setattr(als, "BLOCK_SIZE", 7)
    rng = np.random.default_rng(7)
    # Ids beyond 2^53 show whether any step turns them into floats.
    users = {2**60 + i: rng.normal(size=3) for i in range(20)}
    items = {i: rng.normal(size=3) for i in range(30)}
    rated = {(i, u) for i in items for u in users if rng.random() < 0.4} | {(i, 2**60) for i in items}
    schema = "id BIGINT, factors ARRAY<DOUBLE>"
    got = als.recommend(
        spark.createDataFrame(sorted(rated), "item_id BIGINT, user_id BIGINT"),
        spark.createDataFrame([(k, v.tolist()) for k, v in items.items()], schema),
        spark.createDataFrame([(k, v.tolist()) for k, v in users.items()], schema),
        4,
    )
    want = {}
    for u, f in users.items():
        free = sorted((i for i in items if (i, u) not in rated), key=lambda i: -(f @ items[i]))
        want |= {(u, p): i for p, i in enumerate(free[:4], start=1)}
    assert {(r["user_id"], r["position"]): r["item_id"] for r in got.collect()} == want


def test_penalty_is_chosen_by_held_out_error(spark):
    rows = [(i, u, float((i * u) % 5 + 1)) for i in range(8) for u in range(8)]
    ratings = spark.createDataFrame(rows, "item_id BIGINT, user_id BIGINT, rating DOUBLE")
    held_out = F.col("item_id") == F.col("user_id")
    got = als.choose_penalty(ratings, held_out, [1.0, 0.1], rank=2, iterations=1).collect()
    fit = als.als(ratings.filter(~held_out), 2, 1, 0.1)
    error = als.rmse(ratings.filter(held_out), fit.items, fit.users, rank=2)
    assert [(r["lambda"], r["n_test"], r["n_scored"]) for r in got] == [(0.1, 8, 8), (1.0, 8, 8)]
    assert got[0]["rmse"] == pytest.approx(error)
    assert [r["best"] for r in got] == [r["rmse"] == min(x["rmse"] for x in got) for r in got]


def test_text_files_give_what_tables_give(spark, tmp_dir):
    texts = {"a.txt": "red red  fox\n\nden\r\n", "b.txt": "fox hen\nhen", "c.txt": "\n"}
    for name, text in texts.items():
        with open(f"{tmp_dir}/{name}", "w", newline="") as f:
            f.write(text)
    counts = {r["word"]: r["count"] for r in runs.word_count_of_text(spark, tmp_dir).collect()}
    assert counts == {"red": 2, "": 3, "fox": 2, "den\r": 1, "hen": 2}
    found = [(r["file_id"][-5:], r["position"], r["word"]) for r in runs.keywords_of_text(spark, tmp_dir).collect()]
    assert sorted(found) == [
        ("a.txt", 1, "red"), ("a.txt", 2, "den\r"), ("a.txt", 3, "fox"), ("b.txt", 1, "hen"), ("b.txt", 2, "fox"),
    ]
    # Made-up requests: the second comes exactly 30 minutes after the first, the third a second later still.
    times = ["10:00:00", "10:30:00", "11:00:01"]
    line = '1.2.3.4 - u [01/Mar/2026:{} +0000] "GET /{} HTTP/1.1" 200 5 "-" "x"'
    with open(f"{tmp_dir}/requests.log", "w") as f:
        f.write("\n".join(line.format(t, i) for i, t in enumerate(times)))
    visits = runs.sessions_of_text(spark, f"{tmp_dir}/requests.log").collect()
    assert sorted((r["n"], r["bytes"], r["entry_request"]) for r in visits) == [
        (1, 5, "GET /2 HTTP/1.1"), (2, 10, "GET /0 HTTP/1.1"),
    ]


def test_build_order_shuffles_tables_too_large_for_every_round(spark, monkeypatch):
    edges = spark.range(50).selectExpr("id AS src", "id + 1 AS dst")

    def plan() -> str:
        table = ordering._written(edges)
        return table.join(table.selectExpr("src AS dst"), "dst")._jdf.queryExecution().executedPlan().toString()

    assert "BroadcastHashJoin" in plan()
    monkeypatch.setattr(ordering, "BROADCAST_BYTES", 100)
    assert "SortMergeJoin" in plan()
