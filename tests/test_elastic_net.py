"""Elastic-net fits against the conditions that the best weights meet, on the points themselves."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.operators.elastic_net import elastic_net_path

SCHEMA = "line_id long, label double, features array<double>"


def _points(n, dim, seed):
    pick = np.random.default_rng(seed)
    x = pick.normal(size=(n, dim)) * np.linspace(0.5, 4, dim) + 3
    x[:, -1] = x[:, 0] + 1e-3 * pick.normal(size=n)  # two features that are almost the same
    y = np.sign(x @ np.linspace(-1, 1, dim) - 2 + pick.normal(size=n))
    return x, np.where(y == 0, 1, y)


def test_every_fit_meets_the_optimality_conditions(spark):
    x, y = _points(400, 6, 0)
    table = spark.createDataFrame([(k, float(b), a.tolist()) for k, (a, b) in enumerate(zip(x, y))], SCHEMA)
    rows = elastic_net_path(table, F.col("line_id") % 5 == 0, 6).collect()
    test = np.arange(len(y)) % 5 == 0
    assert [r.step for r in rows] == list(range(21))
    assert not any(rows[0].weights) and any(rows[1].weights)
    for row in rows:
        w, penalty = np.array(row.weights), row["lambda"]
        assert penalty == pytest.approx(rows[0]["lambda"] * 10 ** (-row.step / 5))
        off = y[~test] - row.intercept - x[~test] @ w
        assert abs(off.mean()) < 1e-10
        slope = -(off @ x[~test]) / len(off) + penalty / 2 * w
        assert np.all(np.abs(np.where(w == 0, np.maximum(np.abs(slope) - penalty / 2, 0), slope + penalty / 2 * np.sign(w))) < 1e-8)
        assert row.test_mse == pytest.approx(np.mean((y[test] - row.intercept - x[test] @ w) ** 2))
    least = min(r.test_mse for r in rows)
    assert [r.step for r in rows if r.best] == [next(r.step for r in rows if r.test_mse <= least * (1 + 1e-6))]


def test_paths_without_points_or_without_anything_to_learn(spark):
    assert elastic_net_path(spark.createDataFrame([], SCHEMA), F.lit(False), 2).count() == 0
    same = spark.createDataFrame([(1, 1.0, [2.0, 3.0]), (2, 1.0, [5.0, 1.0])], SCHEMA)
    rows = elastic_net_path(same, F.lit(False), 2).collect()
    assert all(r.weights == [0, 0] and r.intercept == 1 and r.test_mse is None and not r.best for r in rows)
    assert elastic_net_path(same, F.lit(True), 2).count() == 0
