"""Linear regression with an elastic-net penalty, over a whole path of penalties.

Spark adds up the means and covariances of features and label in one pass, apart for training and
test points. These small tables hold all that the fits and their errors depend on, so the path is
computed from them without reading the points again.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PATH_SCHEMA = (
    "step INT, lambda DOUBLE, intercept DOUBLE, weights ARRAY<DOUBLE>, test_mse DOUBLE, best BOOLEAN"
)
_MAX_SWEEPS = 1_000_000


@dataclass
class Moments:
    """Number, mean and covariance of points, the label being the last column."""

    n: int
    mean: np.ndarray
    covariance: np.ndarray

    def squared_error(self, intercept: float, w: np.ndarray) -> float | None:
        """The mean squared error of a regression over these points."""
        if not self.n:
            return None
        off = np.append(-w, 1.0)
        return float((off @ self.mean - intercept) ** 2 + max(off @ self.covariance @ off, 0.0))


def moments(points: DataFrame, is_test: Column, dim: int) -> tuple[Moments, Moments]:
    """The moments of training and of test points, by built-in aggregates."""
    columns = [*(F.col("features")[i] for i in range(dim)), F.col("label")]
    upper = [(i, j) for i in range(dim + 1) for j in range(i, dim + 1)]
    rows = (
        points.groupBy(F.coalesce(is_test, F.lit(False)).alias("is_test"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.array(*(F.avg(c) for c in columns)).alias("mean"),
            F.array(*(F.covar_pop(columns[i], columns[j]) for i, j in upper)).alias("upper"),
        )
        .collect()
    )
    found = {}
    for row in rows:
        covariance = np.zeros((dim + 1, dim + 1))
        for (i, j), value in zip(upper, row["upper"]):
            covariance[i, j] = covariance[j, i] = value
        found[row["is_test"]] = Moments(row["n"], np.array(row["mean"]), covariance)
    none = Moments(0, np.zeros(dim + 1), np.zeros((dim + 1, dim + 1)))
    return found.get(False, none), found.get(True, none)


def optimality_gap(gram: np.ndarray, target: np.ndarray, w: np.ndarray, penalty: float) -> float:
    """How far ``w`` is from meeting the conditions for the least penalised error."""
    slope = gram @ w - target + penalty / 2 * w
    at_zero = np.maximum(np.abs(slope) - penalty / 2, 0)
    return float(np.where(w == 0, at_zero, np.abs(slope + penalty / 2 * np.sign(w))).max(initial=0))


def descend(gram: np.ndarray, target: np.ndarray, penalty: float, start: np.ndarray) -> np.ndarray:
    """Weights of least w'Gw/2 - t'w + penalty * sum(|w|/2 + w^2/4), one coordinate at a time.

    Once the weights that are 0 and the signs of the others settle, the rest is a linear system.
    """
    w = start.copy()
    enough = 1e-12 * max(np.abs(target).max(initial=0), np.finfo(float).tiny)
    for _ in range(_MAX_SWEEPS):
        signs = np.sign(w)
        for j in range(len(w)):
            part = target[j] - gram[j] @ w + gram[j, j] * w[j]
            w[j] = np.sign(part) * max(abs(part) - penalty / 2, 0) / (gram[j, j] + penalty / 2)
        if (np.sign(w) == signs).all():
            on = np.flatnonzero(w)
            exact = np.zeros_like(w)
            system = gram[np.ix_(on, on)] + penalty / 2 * np.eye(len(on))
            exact[on] = np.linalg.solve(system, target[on] - penalty / 2 * signs[on])
            if (np.sign(exact) == signs).all() and optimality_gap(gram, target, exact, penalty) <= enough:
                return exact
        if optimality_gap(gram, target, w, penalty) <= enough:
            return w
    raise ArithmeticError(f"no elastic-net solution for penalty {penalty} after {_MAX_SWEEPS} sweeps")


def elastic_net_path(points: DataFrame, is_test: Column, dim: int, steps: int = 20) -> DataFrame:
    """One fit for each of ``steps`` + 1 penalties, from the least one without any weight downwards.

    Over the N training points, a fit minimises sum((label - b - w.x)^2) / 2N +
    lambda * sum(|w|/2 + w^2/4); each lambda is 10^(-1/5) times the one before. ``test_mse`` is the
    mean squared error over the points that ``is_test`` marks, and ``best`` the first fit whose
    error is the least, to a millionth. Every fit starts from the one before it.
    """
    train, test = moments(points, is_test, dim)
    spark = points.sparkSession
    if not train.n:
        return spark.createDataFrame([], PATH_SCHEMA)
    gram, target = train.covariance[:dim, :dim], train.covariance[:dim, dim]
    largest = 2 * float(np.abs(target).max(initial=0))
    w, fits = np.zeros(dim), []
    for step in range(steps + 1):
        penalty = largest * 10 ** (-step / 5)
        if step and penalty:
            w = descend(gram, target, penalty, w)
        intercept = float(train.mean[dim] - w @ train.mean[:dim])
        fits.append((step, penalty, intercept, w.tolist(), test.squared_error(intercept, w)))
    errors = [f[4] for f in fits if f[4] is not None]
    best = next((f[0] for f in fits if errors and f[4] <= min(errors) * (1 + 1e-6)), None)
    return spark.createDataFrame([(*f, f[0] == best) for f in fits], PATH_SCHEMA)
