"""The choice of a number of clusters, against comparing all pairs of points."""

import tracemalloc

import numpy as np
import pytest

from kestrel.operators import cluster_count, clustering
from kestrel.operators.cluster_count import choose_cluster_count


def _silhouette(x, cluster):
    away = ((x[:, None] - x[None]) ** 2).sum(axis=2)
    out = []
    for i, own in enumerate(cluster):
        same = cluster == own
        if same.sum() == 1:
            out.append(0)
            continue
        a = away[i, same].sum() / (same.sum() - 1)
        b = min(away[i, cluster == c].mean() for c in set(cluster) - {own})
        out.append((b - a) / max(a, b) if max(a, b) else 0)
    return np.mean(out)


def test_costs_and_silhouettes_equal_plain_ones(spark):
    pick = np.random.default_rng(3)
    x = np.concatenate([pick.normal(c, 1, (60, 2)) for c in ((1000, 0), (1010, 0), (1000, 12))])[pick.permutation(180)]
    x[7] = x[8]
    points = spark.createDataFrame([(k, p.tolist()) for k, p in enumerate(x)], "line_id long, features array<double>")
    table, centers = choose_cluster_count(points, counts=[2, 3, 4, 50], starts=4)
    rows = table.orderBy("k").collect()
    assert [r.k for r in rows] == [2, 3, 4] and [r.k for r in rows if r.best] == [3]
    for row in rows:
        runs = [clustering.kmeans(points, x[r * row.k : (r + 1) * row.k].tolist()).centers for r in range(4)]
        costs = [((x[:, None] - np.array(c)) ** 2).sum(axis=2).min(axis=1).sum() for c in runs]
        assert row.cost == pytest.approx(min(costs), rel=1e-9)
        best = np.array(runs[int(np.argmin(costs))])
        cluster = ((x[:, None] - best) ** 2).sum(axis=2).argmin(axis=1)
        assert row.silhouette == pytest.approx(_silhouette(x, cluster), rel=1e-9)
    assert centers.count() == 3 and sum(r.n for r in centers.collect()) == 180


def test_too_few_or_equal_points(spark):
    schema = "line_id long, features array<double>"
    table, centers = choose_cluster_count(spark.createDataFrame([(1, [1.0])], schema))
    assert table.count() == 0 and centers is None
    same = spark.createDataFrame([(k, [2.0, 2.0]) for k in range(40)], schema)
    rows = choose_cluster_count(same, [2, 3])[0].collect()
    assert [(r.cost, r.silhouette, r.best) for r in rows] == [(0, None, False)] * 2


def test_nearest_centres_are_found_without_an_array_of_all_distances():
    x = np.random.default_rng(5).integers(0, 9, (50_000, 3)).astype(float)
    centers = np.concatenate([x[:9], x[:1]])
    columns = np.ascontiguousarray(x.T)
    tracemalloc.start()
    near, away = cluster_count._nearest(columns, centers)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    distances = ((x[:, None, :] - centers) ** 2).sum(axis=2)
    assert (near == distances.argmin(axis=1)).all() and (away == distances.min(axis=1)).all()
    assert peak < distances.nbytes
