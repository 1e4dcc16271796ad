"""Element-wise sums and means of vector columns, globally or per key.

Short vectors aggregate one built-in ``sum`` per element, which combines map-side and stays
in generated code; long vectors use Spark ML's ``Summarizer``, whose per-group state is one
object. Either way a hot key costs one partial row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.vectors import UNROLL_LIMIT


def vector_sum(df: DataFrame, col: str, dim: int, by: Sequence[str] = ()) -> DataFrame:
    """``(*by, n, sum)``: the number of vectors and their element-wise sum."""
    g = df.groupBy(*by)
    if dim <= UNROLL_LIMIT:
        agg = g.agg(F.count(F.lit(1)).alias("n"), *[F.sum(F.col(col).getItem(i)).alias(f"_s{i}") for i in range(dim)])
        return agg.select(*by, "n", F.array(*[F.col(f"_s{i}") for i in range(dim)]).alias("sum"))
    from pyspark.ml.functions import array_to_vector, vector_to_array
    from pyspark.ml.stat import Summarizer

    summ = Summarizer.metrics("sum", "count").summary(array_to_vector(F.col(col))).alias("_s")
    return g.agg(summ).select(*by, F.col("_s.count").alias("n"), vector_to_array("_s.sum").alias("sum"))


def vector_mean(df: DataFrame, col: str, dim: int, by: Sequence[str] = ()) -> DataFrame:
    """``(*by, n, mean)``: the number of vectors and their element-wise mean (null if none)."""
    s = vector_sum(df, col, dim, by)
    mean = F.when(F.col("n") > 0, F.transform("sum", lambda x: x / F.col("n")))
    return s.select(*by, "n", mean.alias("mean"))


def principal_components(df: DataFrame, col: str, dim: int) -> DataFrame:
    """``(component, variance, share, direction)``, from the largest variance to the smallest.

    The covariances are built-in aggregates with partial results per task; the eigenvectors of
    the small ``dim`` x ``dim`` matrix are found in the calling process. Each direction has length
    1 and a positive largest element. Fewer than two vectors give no rows.
    """
    upper = [(i, j) for i in range(dim) for j in range(i, dim)]
    row = df.agg(*[F.covar_samp(F.col(col)[i], F.col(col)[j]) for i, j in upper]).first()
    found = []
    if row[0] is not None:
        covariance = np.zeros((dim, dim))
        for (i, j), value in zip(upper, row):
            covariance[i, j] = covariance[j, i] = value
        variances, directions = np.linalg.eigh(covariance)
        total = float(variances.sum())
        for k, i in enumerate(np.argsort(-variances, kind="stable"), start=1):
            v = directions[:, i]
            v = v * np.sign(v[np.argmax(np.abs(v))])
            found.append((k, float(variances[i]), float(variances[i]) / total if total else None, v.tolist()))
    schema = "component INT, variance DOUBLE, share DOUBLE, direction ARRAY<DOUBLE>"
    return df.sparkSession.createDataFrame(found, schema)
