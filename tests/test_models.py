import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.operators import als, clustering as km, logistic
from kestrel.sources.parsers import parse_labeled_points, parse_vectors

POINTS = [(1.0, 1.0), (1.0, 0.5), (1.0, 5.0), (2.0, 5.0), (6.0, 3.0), (6.5, 2.0)]


def _points(spark, pts=POINTS):
    return spark.createDataFrame([(i, list(p)) for i, p in enumerate(pts)], "line_id BIGINT, features ARRAY<DOUBLE>")


def test_kmeans_from_explicit_start(spark):
    pts = _points(spark)
    res = km.kmeans(pts, [POINTS[0], POINTS[2], POINTS[4]], 0.001)
    assert res.centers == [pytest.approx([1.0, 0.75]), pytest.approx([1.5, 5.0]), pytest.approx([6.25, 2.5])]
    assert km.kmeans_cost(pts, res.centers) == pytest.approx(1.25)
    q = spark.createDataFrame([(9, [7.0, 4.0])], "line_id BIGINT, features ARRAY<DOUBLE>")
    r = km.assign_clusters(q, res.centers).first()
    assert (r["cluster"], r["sq_dist"]) == (2, pytest.approx(2.8125))


def test_kmeans_ties_and_empty_clusters(spark):
    q = spark.createDataFrame([(0, [0.0, 0.0])], "line_id BIGINT, features ARRAY<DOUBLE>")
    assert km.assign_clusters(q, [[1.0, 0.0], [-1.0, 0.0]]).first()["cluster"] == 0
    new, counts, shifts = km.kmeans_update(_points(spark), [POINTS[0], POINTS[2], POINTS[4], [100.0, 100.0]])
    assert new[3] == [100.0, 100.0] and counts[3] == 0 and shifts[3] == 0.0
    assert sum(counts) == 6


def test_kmeans_cost_never_rises(spark):
    rng = np.random.default_rng(3)
    pts = _points(spark, [tuple(float(v) for v in x) for x in rng.normal(size=(60, 2))])
    c = [list(map(float, x)) for x in rng.normal(size=(3, 2))]
    costs = []
    for _ in range(5):
        costs.append(km.kmeans_cost(pts, c))
        c, _, _ = km.kmeans_update(pts, c)
    assert all(b <= a + 1e-9 for a, b in zip(costs, costs[1:]))


def test_parse_vectors_rules(spark):
    lines = spark.createDataFrame(
        [(0, "1 2 3"), (1, "1.5e+01 -2 3 "), (2, " 1 2 3"), (3, "1  2 3"), (4, "1 2"), (5, "n/a 1 2"), (6, ""), (7, "1 2 3 4")],
        "line_id BIGINT, value STRING",
    )
    p = parse_vectors(lines)
    assert {r["line_id"]: r["features"] for r in p.valid.collect()} == {0: [1.0, 2.0, 3.0], 1: [15.0, -2.0, 3.0]}
    assert p.rejected.count() == 6


def test_parse_labeled_points_rules(spark):
    ten = " ".join(str(i) for i in range(10))
    lines = spark.createDataFrame(
        [(0, "1 " + ten), (1, "  -1.0  " + ten + " 99 x"), (2, "0 " + ten), (3, "1 1 2"), (4, "1\t" + ten), (5, "")],
        "line_id BIGINT, value STRING",
    )
    p = parse_labeled_points(lines)
    got = {r["line_id"]: (r["label"], r["features"]) for r in p.valid.collect()}
    assert got == {0: (1.0, [float(i) for i in range(10)]), 1: (-1.0, [float(i) for i in range(10)])}
    assert p.rejected.count() == 4


def test_logistic_regression_small_case(spark):
    rows = [(1.0, [1.0, 2.0]), (-1.0, [-1.0, -1.0]), (1.0, [2.0, 0.0]), (-1.0, [0.0, -2.0])]
    pts = spark.createDataFrame(rows, "label DOUBLE, features ARRAY<DOUBLE>")
    assert logistic.gradient(pts, [0.0, 0.0]) == pytest.approx([-2.0, -2.5])
    assert logistic.logistic_regression(pts, 1, [0.0, 0.0]) == pytest.approx([2.0, 2.5])
    assert logistic.logistic_regression(pts, 2, [0.0, 0.0]) == pytest.approx([2.047870414, 2.526194747], rel=1e-9)


def test_logistic_overflow_gives_zero_term(spark):
    pts = spark.createDataFrame([(1.0, [1000.0]), (-1.0, [1000.0])], "label DOUBLE, features ARRAY<DOUBLE>")
    g = logistic.gradient(pts, [1.0])
    assert g == pytest.approx([1000.0])


def _ratings(spark):
    rows = [(i, u, float(v)) for i, row in enumerate([[1, 2, 3], [2, 4, 6]]) for u, v in enumerate(row)]
    return spark.createDataFrame(rows, "item_id BIGINT, user_id BIGINT, rating DOUBLE")


def test_als_one_round_small_case(spark):
    r = _ratings(spark)
    ones = r.select(F.col("user_id").alias("id")).distinct().select("id", F.array(F.lit(1.0)).alias("factors"))
    res = als.als(r, rank=1, iterations=1, reg=0.01, init_users=ones)
    items = {x["id"]: x["factors"][0] for x in res.items.collect()}
    users = {x["id"]: x["factors"][0] for x in res.users.collect()}
    assert items == {0: pytest.approx(1.980198020), 1: pytest.approx(3.960396040)}
    assert users == {0: pytest.approx(0.504485374), 1: pytest.approx(1.008970749), 2: pytest.approx(1.513456123)}
    assert res.rmse[0][1] == pytest.approx(0.003480754, rel=1e-6)


@pytest.mark.parametrize("rank,n_items,n_users", [(3, 6, 8), (14, 30, 40)])
def test_als_matches_numpy(spark, rank, n_items, n_users):
    rng = np.random.default_rng(7)
    m = rng.uniform(size=(n_items, rank)) @ rng.uniform(size=(rank, n_users))
    mask = rng.uniform(size=m.shape) < 0.8
    rows = [(int(i), int(u), float(m[i, u])) for i in range(n_items) for u in range(n_users) if mask[i, u]]
    r = spark.createDataFrame(rows, "item_id BIGINT, user_id BIGINT, rating DOUBLE").repartition(4)
    res = als.als(r, rank=rank, iterations=2, reg=0.01)
    u = np.array([[1 + ((uid + f) % 7) / 10 for f in range(rank)] for uid in range(n_users)])
    x = np.zeros((n_items, rank))
    for _ in range(2):
        for i in range(n_items):
            js = np.where(mask[i])[0]
            a = u[js].T @ u[js] + 0.01 * len(js) * np.eye(rank)
            x[i] = np.linalg.solve(a, u[js].T @ m[i, js])
        for j in range(n_users):
            iis = np.where(mask[:, j])[0]
            a = x[iis].T @ x[iis] + 0.01 * len(iis) * np.eye(rank)
            u[j] = np.linalg.solve(a, x[iis].T @ m[iis, j])
    got_items = {r_["id"]: r_["factors"] for r_ in res.items.collect()}
    for i in range(n_items):
        assert got_items[i] == pytest.approx(list(x[i]), rel=1e-5, abs=1e-8)
    got_users = {r_["id"]: r_["factors"] for r_ in res.users.collect()}
    for j in range(n_users):
        assert got_users[j] == pytest.approx(list(u[j]), rel=1e-5, abs=1e-8)


def test_partial_sums_flush_keeps_results(spark, monkeypatch):
    rng = np.random.default_rng(3)
    rows = [(int(i), int(u), float(rng.uniform())) for i in range(20) for u in range(15)]
    r = spark.createDataFrame(rows, "item_id BIGINT, user_id BIGINT, rating DOUBLE").repartition(3)
    users = als.formula_factors(r, "user_id", 13)
    a = {x["id"]: x["factors"] for x in als.solve_side(r, users, "item_id", "user_id", 13, 0.01).collect()}
    monkeypatch.setattr(als, "PARTIAL_FLUSH_IDS", 2)
    b = {x["id"]: x["factors"] for x in als.solve_side(r, users, "item_id", "user_id", 13, 0.01).collect()}
    assert a.keys() == b.keys() and all(a[k] == pytest.approx(b[k]) for k in a)


def test_als_resumes(spark, tmp_dir):
    r = _ratings(spark)
    als.als(r, rank=1, iterations=1, state_dir=tmp_dir + "/s")
    resumed = als.als(r, rank=1, iterations=3, state_dir=tmp_dir + "/s")
    fresh = als.als(r, rank=1, iterations=3)
    assert [x for _, x in resumed.rmse] == pytest.approx([x for _, x in fresh.rmse])


def test_wide_vectors_match_numpy(spark):
    rng = np.random.default_rng(11)
    x = rng.normal(size=(120, 60))
    x[:40] += 3.0
    pts = spark.createDataFrame([(i, [float(v) for v in row]) for i, row in enumerate(x)], "line_id BIGINT, features ARRAY<DOUBLE>")
    start = [list(map(float, x[i])) for i in range(3)]
    new, counts, _ = km.kmeans_update(pts, start)
    d2 = ((x[:, None, :] - np.array(start)[None, :, :]) ** 2).sum(axis=2)
    lab = d2.argmin(axis=1)
    for c in range(3):
        assert counts[c] == int((lab == c).sum())
        assert new[c] == pytest.approx(list(x[lab == c].mean(axis=0)), rel=1e-9)
    got = {r["line_id"]: (r["cluster"], r["sq_dist"]) for r in km.assign_clusters(pts, start).collect()}
    assert all(got[i][0] == lab[i] and got[i][1] == pytest.approx(d2[i, lab[i]]) for i in range(120))
    y = np.where(np.arange(120) % 2 == 0, 1.0, -1.0)
    lp = spark.createDataFrame([(float(y[i]), [float(v) for v in x[i]]) for i in range(120)], "label DOUBLE, features ARRAY<DOUBLE>")
    w = np.full(60, 0.01)
    g = logistic.gradient(lp, list(w))
    m = y * (x @ w)
    want = ((1 / (1 + np.exp(-m)) - 1) * y) @ x
    assert g == pytest.approx(list(want), rel=1e-9)


def test_many_centres_use_the_same_rules(spark):
    rng = np.random.default_rng(5)
    x = rng.integers(0, 6, size=(300, 3)).astype(float)
    pts = spark.createDataFrame([(i, [float(v) for v in row]) for i, row in enumerate(x)], "line_id BIGINT, features ARRAY<DOUBLE>")
    centers = [list(map(float, r)) for r in rng.integers(0, 6, size=(40, 3))]
    got = {r["line_id"]: (r["cluster"], r["sq_dist"]) for r in km.assign_clusters(pts, centers).collect()}
    d2 = ((x[:, None, :] - np.array(centers)[None, :, :]) ** 2).sum(axis=2)
    for i in range(300):
        assert got[i] == (int(d2[i].argmin()), pytest.approx(d2[i].min()))
    new, counts, _ = km.kmeans_update(pts, centers)
    assert sum(counts) == 300 and counts == [int((d2.argmin(axis=1) == c).sum()) for c in range(40)]


def test_als_regularized_loss_never_rises(spark, tmp_dir):
    rng = np.random.default_rng(9)
    rows = [(int(i), int(u), float(rng.uniform(0.5, 5))) for i in range(12) for u in range(15) if rng.uniform() < 0.6]
    r = spark.createDataFrame(rows, "item_id BIGINT, user_id BIGINT, rating DOUBLE")
    state = tmp_dir + "/als"
    als.als(r, rank=3, iterations=4, reg=0.01, state_dir=state)
    n_i = {i: sum(1 for a, _, _ in rows if a == i) for i, _, _ in rows}
    n_u = {u: sum(1 for _, b, _ in rows if b == u) for _, u, _ in rows}
    losses = []
    for k in range(1, 5):
        items = {x["id"]: np.array(x["factors"]) for x in spark.read.parquet(f"{state}/round={k:05d}/items").collect()}
        users = {x["id"]: np.array(x["factors"]) for x in spark.read.parquet(f"{state}/round={k:05d}/users").collect()}
        err = sum((v - items[i] @ users[u]) ** 2 for i, u, v in rows)
        pen = 0.01 * (sum(n_i[i] * items[i] @ items[i] for i in items) + sum(n_u[u] * users[u] @ users[u] for u in users))
        losses.append(err + pen)
    assert all(b <= a * (1 + 1e-9) for a, b in zip(losses, losses[1:]))


@pytest.mark.parametrize("rank", [2, 13])
def test_als_error_of_each_round_is_that_of_its_factors(spark, rank):
    ratings = spark.range(400).select(
        (F.col("id") % 3 * F.col("id") % 20).alias("item_id"),
        (F.col("id") % 37).alias("user_id"),
        (F.col("id") % 10 / 2).alias("rating"),
    ).dropDuplicates(["item_id", "user_id"])
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fit = als.als(ratings, rank=rank, iterations=2, reg=0.1, split_degree=5)
        assert fit.rmse[-1][1] == pytest.approx(als.rmse(ratings, fit.items, fit.users, rank=rank), rel=1e-9)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_als_never_shuffles_the_sums_of_an_id(spark, tmp_dir):
    ratings = spark.range(600).selectExpr("id % 20 AS item_id", "id DIV 20 AS user_id", "id % 7 / 2 AS rating")
    blocks = als.RatedBlocks(ratings, "user_id", "item_id", "rating", tmp_dir, 100_000)
    try:
        solved = blocks.solve(als.formula_factors(ratings, "user_id", 2), 2, 0.1)
        plan = solved._jdf.queryExecution().executedPlan().toString()
        assert "hashpartitioning(item_id" not in plan
        assert solved.count() == 20
    finally:
        blocks.close()
