"""Whitens vectors: turns them to the directions in which they vary most, each of variance 1.

Spark sums the covariance of all vectors; only that small matrix reaches the calling process. Its
leading eigenvalues are found by slicing the spectrum. For any shift s, the matrix less s times
the identity factors into L D L', and D has as many positive entries as the matrix has eigenvalues
above s. Such counts close in on one eigenvalue at a time. Rayleigh quotient iteration then finds it
and its direction within a few steps, and two more counts prove which eigenvalue it is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.vectors import lists, matrix

_EPS = np.finfo(float).eps
_ATTEMPTS = 60


@dataclass
class Whitening:
    """What whitening needs to know of ``n`` vectors: the sum and the leading directions."""

    n: int
    sums: np.ndarray
    total_variance: float
    variances: np.ndarray
    directions: np.ndarray

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors less their mean; the difference is taken between whole numbers."""
        return (self.n * vectors - self.sums) / max(self.n, 1)

    def whitened(self, vectors: np.ndarray) -> np.ndarray:
        """One column per direction; it is not a number where the direction has no variance."""
        scale = np.sqrt(np.where(self.variances > 0, self.variances, np.nan))
        return self.centred(vectors) @ self.directions.T / scale


def tridiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and side diagonal of a tridiagonal matrix with the eigenvalues of ``a``."""
    a = a.copy()
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        length = np.sqrt(v @ v)
        if not length:
            continue
        v[0] += np.copysign(length, v[0])
        v *= np.sqrt(2 / (v @ v))
        a[k + 1 :, k:] -= np.outer(v, v @ a[k + 1 :, k:])
        a[k:, k + 1 :] -= np.outer(a[k:, k + 1 :] @ v, v)
    return a.diagonal().copy(), a.diagonal(1).copy()


def count_above(diagonal: np.ndarray, side: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """For each shift, how many eigenvalues lie above it: the positive entries of D."""
    least = _EPS**2 * (np.abs(diagonal).max() + np.abs(side).max(initial=0)) + np.finfo(float).tiny
    above = np.zeros(len(shifts), np.int64)
    d = np.ones(len(shifts))
    for x, b in zip(diagonal, np.concatenate(([0.0], side))):
        d = x - shifts - b * b / d
        d = np.where(np.abs(d) < least, -least, d)
        above += d > 0
    return above


def leading_eigenpairs(a: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of a covariance matrix, falling, and their unit vectors as rows.

    Eigenvalues that cannot be told from 0 are given as 0, with a zero vector.
    """
    k = min(k, len(a))
    values, found = np.zeros(k), np.zeros((k, len(a)))
    norm = float(np.abs(a).sum(axis=1).max(initial=0))
    if not norm:
        return values, found
    diagonal, side = tridiagonal(a)
    error = 8 * len(a) * _EPS * norm
    number = np.arange(1, k + 1)
    low, high = np.full(k, -error), np.full(k, norm + error)

    def halve(chosen: np.ndarray) -> None:
        middle = (low[chosen] + high[chosen]) / 2
        at_least = count_above(diagonal, side, middle) >= number[chosen]
        low[chosen] = np.where(at_least, middle, low[chosen])
        high[chosen] = np.where(at_least, high[chosen], middle)

    def shared() -> np.ndarray:
        alone = (count_above(diagonal, side, low) == number) & (count_above(diagonal, side, high) == number - 1)
        return np.flatnonzero(~alone & (high - low > error))

    while len(several := shared()):
        halve(several)
    start = np.random.default_rng(0).standard_normal((k, len(a)))
    for i in range(k):
        for _ in range(_ATTEMPTS):
            if high[i] <= error:
                break
            value, vector = _refine(a, (low[i] + high[i]) / 2, start[i], found[:i], error)
            below, above = count_above(diagonal, side, np.array([value - error, value + error]))
            if above < number[i] <= below:
                values[i], found[i] = value, vector
                break
            halve(np.array([i]))
        else:
            raise ArithmeticError(f"eigenvalue {i + 1} could not be told from its neighbours")
    return values, found


def _solve_beside(a: np.ndarray, shift: float, off: float, x: np.ndarray) -> np.ndarray:
    """``x`` divided by ``a`` less ``shift``, moved by ``off`` or as much more as an exact eigenvalue needs."""
    while True:
        try:
            return np.linalg.solve(a - (shift + off) * np.eye(len(a)), x)
        except np.linalg.LinAlgError:
            off *= 16


def _refine(
    a: np.ndarray, shift: float, start: np.ndarray, others: np.ndarray, error: float
) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from ``shift``, at right angles to the vectors found before."""
    x = start
    for step in range(30):
        x = _solve_beside(a, shift, _EPS * error, x)
        for _ in range(2):
            x = x / np.sqrt(x @ x)
            x = x - others.T @ (others @ x)
        x = x / np.sqrt(x @ x)
        value = float(x @ a @ x)
        off = a @ x - value * x
        if step > 1:  # the first steps keep the shift, so that its nearest eigenvalue wins
            shift = value
            if np.sqrt(off @ off) <= error / 8:
                break
    return value, x


def _summed(vectors: DataFrame, width: int, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """``part`` of the vectors, added up over all batches; zeros are not sent."""
    kind = part(np.zeros((0, width), np.int64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = kind.ravel().copy()
        for batch in batches:
            total += part(matrix(batch["vector"], width, np.int64)).ravel()
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["place", "value"])

    value = "long" if kind.dtype == np.int64 else "double"
    rows = vectors.select("vector").mapInArrow(run, f"place long, value {value}").groupBy("place")
    total = kind.ravel().copy()
    for row in rows.agg(F.sum("value").alias("value")).collect():
        total[row["place"]] = row["value"]
    return total.reshape(kind.shape)


def _products(rows: np.ndarray) -> np.ndarray:
    """The sums of products of every two columns; one half, as the other is the same."""
    return np.triu(rows.T @ rows)


def _symmetric(half: np.ndarray, n: int) -> np.ndarray:
    return (half + np.triu(half, 1).T) / max(n, 1)


def fit(vectors: DataFrame, components: int = 32) -> Whitening:
    """Learns the ``components`` leading directions of all rows of ``vectors``.

    ``vector`` is an array of whole numbers without nulls, so its sums are exact; scale and round
    fractions first. Shorter vectors count as ending in zeros, and rows without a vector are left
    out. The calling process holds one matrix as wide as the vectors, however many rows there are.
    """
    rows = vectors.filter("vector is not null")
    n, width = rows.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    sums = _summed(rows, width, lambda x: x.sum(axis=0))
    model = Whitening(n, sums, 0.0, np.zeros(0), np.zeros((0, width)))
    covariance = _symmetric(_summed(rows, width, lambda x: _products(model.centred(x))), n)
    variances, directions = leading_eigenpairs(covariance, components)
    return Whitening(n, sums, float(np.trace(covariance)), variances, directions)


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``vectors`` with ``whitened``: one number per direction, null where that has no variance.

    Rows without a vector are left out; an existing column ``whitened`` is replaced.
    """
    rows = vectors.filter("vector is not null").drop("whitened")
    width = len(model.sums)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = lists(model.whitened(matrix(batch["vector"], width, np.int64)))
            yield pa.RecordBatch.from_arrays([*batch.columns, made], [*batch.schema.names, "whitened"])

    schema = rows.withColumn("whitened", F.lit(None).cast("array<double>")).schema
    return rows.mapInArrow(run, schema)


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity, at most in any entry."""
    varied = model.variances > 0
    if not varied.any():
        return 0.0
    half = _summed(vectors.filter("vector is not null"), len(model.sums), lambda x: _products(model.whitened(x)[:, varied]))
    return float(np.abs(_symmetric(half, model.n) - np.eye(varied.sum())).max())
