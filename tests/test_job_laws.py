"""Jobs whose result is approximate, seeded or iterative, held against NumPy and exact counts."""

import numpy as np
import pytest

from kestrel.operators import graph
from kestrel.operators.ratings import ratings_latest
from kestrel.plans import jobs
from kestrel.sources.parsers import parse_access_log, parse_vectors
from kestrel.sources.tables import read_table


@pytest.fixture()
def tables(data_root):
    return data_root + "/sf0.001"


def test_kmeans_predict_gives_the_nearest_final_centre(spark, tables):
    centres = np.array([r["center"] for r in jobs.kmeans(spark, tables).orderBy("cluster").collect()])
    points = parse_vectors(read_table(spark, tables, "point_lines"), 3).valid
    got = jobs.kmeans_predict(spark, tables).join(points, "line_id").toPandas()
    distances = ((np.stack(got["features"])[:, None] - centres) ** 2).sum(axis=2)
    assert len(got) == points.count()
    assert (got["cluster"] == distances.argmin(axis=1)).all()
    np.testing.assert_allclose(got["sq_dist"], distances.min(axis=1), rtol=1e-9)


def test_log_sketches_stay_within_their_errors(spark, tables):
    lines = parse_access_log(read_table(spark, tables, "weblog_lines")).valid.filter("matched").toPandas()
    clients = jobs.distinct_clients_approx(spark, tables).first()["clients"]
    assert clients == pytest.approx(lines["ip"].nunique(), rel=0.03)
    sizes = np.sort(lines["bytes"].dropna().to_numpy())
    for row in jobs.response_size_quantiles(spark, tables).collect():
        low, high = np.searchsorted(sizes, row["value"], "left"), np.searchsorted(sizes, row["value"], "right")
        assert low < high
        assert low - 0.01 * len(sizes) - 1 <= row["q"] * len(sizes) <= high + 0.01 * len(sizes) + 1


def test_als_step_solves_the_ridge_equations_of_every_item(spark, tables):
    ratings = ratings_latest(read_table(spark, tables, "ratings")).toPandas()
    got = {r["item_id"]: r["factors"] for r in jobs.als_step(spark, tables).collect()}
    assert set(got) == set(ratings["item_id"])
    for item, rows in ratings.groupby("item_id"):
        u = 1 + (rows["user_id"].to_numpy()[:, None] + np.arange(10)) % 7 / 10
        want = np.linalg.solve(u.T @ u + 0.01 * len(rows) * np.eye(10), u.T @ rows["rating"].to_numpy(float))
        np.testing.assert_allclose(got[item], want, rtol=1e-6, atol=1e-8)


def test_als_predictions_have_the_error_of_the_last_round(spark, tables):
    ratings = ratings_latest(read_table(spark, tables, "ratings"))
    both = jobs.als_predict(spark, tables).join(ratings, ["item_id", "user_id"]).toPandas()
    history = jobs.als_rmse(spark, tables).orderBy("round").collect()
    assert len(both) == ratings.count() and [r["round"] for r in history] == [1, 2, 3, 4, 5]
    error = np.sqrt(((both["rating"] - both["prediction"]) ** 2).mean())
    assert history[-1]["rmse"] == pytest.approx(error, rel=1e-5)


def test_random_edges_are_distinct_and_their_closure_is_counted(spark, tables):
    edges = jobs.random_edges_table(spark, tables)
    n = read_table(spark, tables, "link_lines").count()
    assert edges.count() == edges.distinct().count() == n
    assert edges.filter("src = dst OR src < 0 OR dst < 0").isEmpty()
    closure = graph.closure_size(graph.transitive_closure(edges)).first()
    assert jobs.generated_closure(spark, tables).first()["n_pairs"] == closure["n_pairs"]


def test_generated_payloads_have_the_stated_groups(spark, tables):
    for table, job in (
        (jobs.keyed_payload_table, jobs.generated_group_count),
        (jobs.partition_skewed_payload_table, jobs.partition_skewed_group_count),
    ):
        n = table(spark, tables).count()
        assert n - n * n / 2**31 - 10 <= job(spark, tables).first()["n_groups"] <= n
    n = read_table(spark, tables, "payloads").count()
    skewed = jobs.key_skewed_group_count(spark, tables).toPandas()
    assert skewed["n"].sum() == n and skewed["key"].between(0, 1999).all() and skewed["key"].is_unique
    even = skewed.loc[skewed["key"] % 2 == 0, "n"].sum()
    assert abs(even / n - 5 / 6) <= 1.5 / np.sqrt(n)
