"""Chooses the number of k-means clusters by how well the clusters stand apart.

Many k-means runs, with different numbers of clusters and starting points, go on side by side: each
round reads the points once for all runs that have not settled. A task sends a few sums for each
cluster, so the calling process holds centres and sums, but never points.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.operators.clustering import centers_frame, first_points, vector_dim
from kestrel.session import stored

SCHEMA = "k INT, cost DOUBLE, silhouette DOUBLE, best BOOLEAN"


def _summed(points: DataFrame, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """``part`` of the points, a small array, added up over all batches of all tasks."""
    width = points.schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                x = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
                total = part(x) if total is None else total + part(x)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "value"])

    rows = points.mapInArrow(run, "place long, value double").groupBy("place").agg(F.sum("value").alias("value"))
    return np.array([r["value"] for r in rows.orderBy("place").collect()])


# Points that are compared with the centres at a time, so that the columns stay in a core's cache.
POINTS_AT_ONCE = 4096


def _nearest(columns: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centre of each point, the first of equal ones, and the squared distance to it.

    ``columns`` holds one row per dimension, so every step runs over adjacent numbers.
    """
    near, least = np.zeros(columns.shape[1], np.int64), None
    for i, center in enumerate(centers):
        away = (columns[0] - center[0]) ** 2
        for column, c in zip(columns[1:], center[1:]):
            step = column - c
            step *= step
            away += step
        if least is None:
            least = away
        else:
            np.putmask(near, away < least, i)
            np.minimum(least, away, out=least)
    return near, least


def _cluster_sums(points: DataFrame, runs: Sequence[np.ndarray]) -> list[np.ndarray]:
    """For each run, one row per centre: its points, their squared distance to it, and their sum."""

    def part(x: np.ndarray) -> np.ndarray:
        totals = [np.zeros((x.shape[1] + 2, len(centers))) for centers in runs]
        for at in range(0, len(x), POINTS_AT_ONCE):
            columns = np.ascontiguousarray(x[at : at + POINTS_AT_ONCE].T)
            for total, centers in zip(totals, runs):
                near, away = _nearest(columns, centers)
                total[0] += np.bincount(near, minlength=len(centers))
                for row, values in zip(total[1:], (away, *columns)):
                    row += np.bincount(near, values, len(centers))
        return np.concatenate([total.ravel() for total in totals])

    sums = _summed(points, part)
    cuts = np.cumsum([c.shape[0] * (c.shape[1] + 2) for c in runs])[:-1]
    return [s.reshape(-1, len(c)).T for s, c in zip(np.split(sums, cuts), runs)]


def kmeans_runs(points: DataFrame, starts: Sequence[np.ndarray], tol: float = 0.001, max_iter: int = 100) -> list[np.ndarray]:
    """The final centres of each run of Lloyd's algorithm, side by side.

    A run ends once its centres have moved by ``tol`` in all, in squared distance, or after
    ``max_iter`` rounds. A centre without points stays where it is.
    """
    runs, going = list(starts), list(range(len(starts)))
    for _ in range(max_iter):
        still = []
        for i, sums in zip(going, _cluster_sums(points, [runs[i] for i in going])):
            n = sums[:, :1]
            moved = np.where(n > 0, sums[:, 2:] / np.maximum(n, 1), runs[i])
            if ((moved - runs[i]) ** 2).sum() > tol:
                still.append(i)
            runs[i] = moved
        going = still
        if not going:
            break
    return runs


def _silhouettes(points: DataFrame, runs: Sequence[np.ndarray], sums: Sequence[np.ndarray], n_points: int) -> list[float | None]:
    """The mean silhouette of each run, by squared distance; None where one cluster holds all points.

    The mean squared distance from a point to the points of a cluster is that to their mean plus
    their spread around it, so no pair of points is compared.
    """
    known = []
    for centers, s in zip(runs, sums):
        n = s[:, 0]
        mean = np.where(n[:, None] > 0, s[:, 2:] / np.maximum(n, 1)[:, None], centers)
        spread = np.maximum(s[:, 1] / np.maximum(n, 1) - ((mean - centers) ** 2).sum(axis=1), 0)
        known.append((centers, n, mean, spread))

    def part(x: np.ndarray) -> np.ndarray:
        out = []
        for centers, n, mean, spread in known:
            near, _ = _nearest(np.ascontiguousarray(x.T), centers)
            away = ((x[:, None, :] - mean) ** 2).sum(axis=2) + spread
            away[:, n == 0] = np.inf
            rows = np.arange(len(x))
            a = away[rows, near] * n[near] / np.maximum(n[near] - 1, 1)
            away[rows, near] = np.inf
            b = away.min(axis=1)
            most = np.maximum(a, b)
            alone = (n[near] == 1) | (most == 0) | np.isinf(b)
            out.append(np.where(alone, 0, (b - a) / np.where(alone, 1, most)).sum())
        return np.array(out)

    totals = _summed(points, part)
    return [float(t) / n_points if (s[:, 0] > 0).sum() > 1 else None for t, s in zip(totals, sums)]


def choose_cluster_count(
    points: DataFrame, counts: Sequence[int] = range(2, 11), starts: int = 10, tol: float = 0.001, max_iter: int = 100
) -> tuple[DataFrame, DataFrame | None]:
    """One row per number of clusters, and the centres of the best one.

    For each k, run r of ``starts`` begins at the points r*k to r*k + k - 1 by rising ``line_id``, and
    the run of least cost counts. ``silhouette`` is the mean over all points of how much nearer they
    are to their own cluster than to the next one, from -1 to 1. ``best`` is the smallest k whose
    silhouette is the greatest, to a millionth. A k for which there are too few points has no row.
    """
    spark = points.sparkSession
    rows = stored(points.select("line_id", "features"), "cluster_count")
    n_points = rows.count()
    counts = [k for k in counts if starts * k <= n_points]
    if not counts:
        return spark.createDataFrame([], SCHEMA), None
    vector_dim(rows)
    first = np.array(first_points(rows, starts * max(counts)))
    features = rows.select("features")
    runs = kmeans_runs(features, [first[r * k : r * k + k] for k in counts for r in range(starts)], tol, max_iter)
    sums = _cluster_sums(features, runs)
    costs = np.array([s[:, 1].sum() for s in sums]).reshape(len(counts), starts)
    chosen = [i * starts + int(r) for i, r in enumerate(costs.argmin(axis=1))]
    found = _silhouettes(features, [runs[i] for i in chosen], [sums[i] for i in chosen], n_points)
    known = [s for s in found if s is not None]
    best = next((k for k, s in zip(counts, found) if s is not None and s >= max(known) - 1e-6), None)
    table = [(k, float(c), s, k == best) for k, c, s in zip(counts, costs.min(axis=1), found)]
    centers = None
    if best is not None:
        i = chosen[counts.index(best)]
        centers = centers_frame(spark, runs[i].tolist(), sums[i][:, 0].astype(int).tolist())
    return spark.createDataFrame(table, SCHEMA), centers
