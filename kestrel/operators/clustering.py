"""k-means clustering: assignment, one Lloyd step, the full loop, cost and the library model.

Only the ``k`` centres travel to the driver each round. They are compiled into the
assignment as literals, so assigning a point needs no join and no shuffle; the centre
update is one aggregate of ``k`` groups with map-side partial sums.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.vectors import UNROLL_LIMIT, nearest_center


def vector_dim(points: DataFrame, col: str = "features") -> int:
    """The common length of the vectors in ``col``; mixed lengths are an error."""
    row = points.agg(F.min(F.size(col)).alias("lo"), F.max(F.size(col)).alias("hi")).first()
    if row["lo"] is None:
        raise ValueError("no points")
    if row["lo"] != row["hi"]:
        raise ValueError(f"vectors of different lengths: {row['lo']} to {row['hi']}")
    return int(row["lo"])


def first_points(points: DataFrame, k: int, id_col: str = "line_id", col: str = "features") -> list[list[float]]:
    """The vectors of the ``k`` points with the smallest ids, in id order (a top-k, not a sort)."""
    rows = points.select(id_col, col).orderBy(id_col).limit(k).collect()
    if len(rows) < k:
        raise ValueError(f"need {k} starting points, found {len(rows)}")
    return [list(map(float, r[col])) for r in rows]


# Most centres compiled into the assignment expression; more are searched in NumPy batches.
EXPRESSION_CENTERS = 32


def _numpy_assign(centers: Sequence[Sequence[float]], col: str, keep: Sequence[str]):
    c = np.asarray(centers, dtype=np.float64)

    def run(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.stack(pdf[col].to_numpy()).astype(np.float64)
            best = np.full(len(x), np.inf)
            idx = np.zeros(len(x), dtype=np.int32)
            for i in range(len(c)):
                dist = ((x - c[i]) ** 2).sum(axis=1)
                closer = dist < best
                best = np.where(closer, dist, best)
                idx = np.where(closer, i, idx)
            out = pdf[list(keep)].copy()
            out["cluster"] = idx
            out["sq_dist"] = best
            yield out

    return run


def assign_clusters(
    points: DataFrame, centers: Sequence[Sequence[float]], col: str = "features", keep: Sequence[str] = ("line_id",)
) -> DataFrame:
    """Nearest centre (``cluster``) and squared distance (``sq_dist``) of every point.

    Ties go to the lowest centre index. Up to ``EXPRESSION_CENTERS`` centres the search is a
    built-in expression; with more, it runs in NumPy over Arrow batches, the centres
    travelling with the task.
    """
    d = len(centers[0])
    if len(centers) > EXPRESSION_CENTERS:
        fields = ", ".join(f"{k} {points.schema[k].dataType.simpleString()}" for k in keep)
        schema = (fields + ", " if fields else "") + "cluster INT, sq_dist DOUBLE"
        cols = list(keep) + ([col] if col not in keep else [])
        return points.select(*cols).mapInPandas(_numpy_assign(centers, col, keep), schema)
    near = nearest_center(F.col(col), centers, d)
    return points.select(*keep, near.alias("_n")).select(
        *keep, F.col("_n.idx").cast("int").alias("cluster"), F.col("_n.dist").alias("sq_dist")
    )


def cluster_sums(points: DataFrame, centers: Sequence[Sequence[float]], col: str = "features") -> dict[int, tuple]:
    """Per cluster: (count, [sums]) of the points nearest to each centre; ``k`` rows collected."""
    d = len(centers[0])
    if len(centers) > EXPRESSION_CENTERS:
        a = assign_clusters(points.select(col), centers, col, keep=(col,)).select("cluster", col)
    else:
        near = nearest_center(F.col(col), centers, d)
        a = points.select(near.getField("idx").alias("cluster"), col)
    if d <= UNROLL_LIMIT:
        agg = a.groupBy("cluster").agg(
            F.count(F.lit(1)).alias("n"), *[F.sum(F.col(col).getItem(i)).alias(f"s{i}") for i in range(d)]
        )
        return {r["cluster"]: (r["n"], [r[f"s{i}"] for i in range(d)]) for r in agg.collect()}
    return {c: (n, s) for c, n, s in vector_sums(a, "cluster", col)}


def vector_sums(df: DataFrame, key: str, col: str) -> list[tuple]:
    """``(key, count, element-wise sum)`` per key of long vectors, for a small number of keys.

    Uses Spark ML's ``Summarizer``, whose per-group state is one object rather than one
    aggregate column per element.
    """
    from pyspark.ml.functions import array_to_vector, vector_to_array
    from pyspark.ml.stat import Summarizer

    summ = Summarizer.metrics("sum", "count").summary(array_to_vector(F.col(col))).alias("_s")
    agg = df.groupBy(key).agg(summ).select(key, F.col("_s.count").alias("n"), vector_to_array("_s.sum").alias("s"))
    return [(r[key], int(r["n"]), list(r["s"])) for r in agg.collect()]


@dataclass
class KMeansResult:
    centers: list[list[float]]
    counts: list[int]
    rounds: int
    shifts: list[float]


def kmeans_update(
    points: DataFrame, centers: Sequence[Sequence[float]], col: str = "features"
) -> tuple[list[list[float]], list[int], list[float]]:
    """One Lloyd step: new centres (an empty cluster keeps its centre), counts and squared shifts."""
    sums = cluster_sums(points, centers, col)
    new, counts, shifts = [], [], []
    for i, c in enumerate(centers):
        n, s = sums.get(i, (0, None))
        m = [x / n for x in s] if n else list(c)
        new.append(m)
        counts.append(int(n))
        shifts.append(sum((a - b) ** 2 for a, b in zip(m, c)))
    return new, counts, shifts


def kmeans(
    points: DataFrame,
    centers: Sequence[Sequence[float]],
    tol: float = 0.001,
    max_iter: int = 100,
    col: str = "features",
) -> KMeansResult:
    """Lloyd's algorithm from the given centres until the summed squared shift is <= ``tol``.

    At least one round runs. The loop input is persisted for the repeated passes; it is the
    parsed table, so a lost block is rebuilt from the source by lineage.
    """
    pts = points.select(col).persist()
    try:
        cur = [list(map(float, c)) for c in centers]
        rounds, counts, shifts = 0, [0] * len(cur), []
        while True:
            cur, counts, shifts = kmeans_update(pts, cur, col)
            rounds += 1
            if sum(shifts) <= tol or rounds >= max_iter:
                break
    finally:
        pts.unpersist()
    return KMeansResult(cur, counts, rounds, shifts)


def centers_frame(spark, centers: Sequence[Sequence[float]], counts: Sequence[int] | None = None, shifts=None) -> DataFrame:
    """The centres as a small DataFrame ``(cluster, center, n[, shift])``."""
    rows, schema = [], "cluster INT, center ARRAY<DOUBLE>, n BIGINT"
    for i, c in enumerate(centers):
        row = [i, [float(x) for x in c], int(counts[i]) if counts is not None else None]
        if shifts is not None:
            row.append(float(shifts[i]))
        rows.append(tuple(row))
    if shifts is not None:
        schema += ", shift DOUBLE"
    return spark.createDataFrame(rows, schema)


def kmeans_cost(points: DataFrame, centers: Sequence[Sequence[float]], col: str = "features") -> float:
    """Sum over points of the squared distance to the nearest centre."""
    return float(assign_clusters(points, centers, col, keep=()).agg(F.sum("sq_dist")).first()[0] or 0.0)


def vector_mean(points: DataFrame, col: str = "features", dim: int | None = None) -> DataFrame:
    """Number of vectors and their element-wise mean (null when there are none)."""
    d = dim if dim is not None else vector_dim(points, col)
    agg = points.agg(F.count(F.lit(1)).alias("n"), *[F.avg(F.col(col).getItem(i)).alias(f"m{i}") for i in range(d)])
    return agg.select("n", F.when(F.col("n") > 0, F.array(*[F.col(f"m{i}") for i in range(d)])).alias("mean"))


def fit_library_kmeans(points: DataFrame, k: int = 3, seed: int = 42, col: str = "features"):
    """Fit Spark ML's k-means with only ``k`` and the seed set; other settings are the library's."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    vec = points.select(array_to_vector(F.col(col)).alias("features"))
    return KMeans(k=k, seed=seed, featuresCol="features").fit(vec)


def library_centers(model) -> list[list[float]]:
    return [list(map(float, c)) for c in model.clusterCenters()]


def save_library_kmeans(model, path: str) -> None:
    """Save the model to a new folder; an existing folder is an error."""
    model.write().save(path)


def load_library_kmeans(path: str):
    from pyspark.ml.clustering import KMeansModel

    return KMeansModel.load(path)
