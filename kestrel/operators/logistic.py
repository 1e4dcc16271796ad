"""Full-batch logistic regression by gradient descent on labels of +1 and -1.

Each round is one global aggregate: every task sums its rows' gradient terms, and only the
``d`` partial sums of each task reach the final merge. The weights are literals in the
expression, so the loop needs no broadcast or join.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.vectors import UNROLL_LIMIT, dot


def gradient(points: DataFrame, w: Sequence[float], label: str = "label", col: str = "features") -> list[float]:
    """Σ (1 / (1 + exp(-y·w·x)) - 1) · y · x over all points; an overflowing exp gives 0."""
    d = len(w)
    y = F.col(label)
    margin = y * dot(F.col(col), [float(x) for x in w], d)
    coef = (F.lit(1.0) / (F.lit(1.0) + F.exp(-margin)) - F.lit(1.0)) * y
    terms = points.select(coef.alias("_c"), col)
    if d > UNROLL_LIMIT:
        from pyspark.ml.functions import array_to_vector, vector_to_array
        from pyspark.ml.stat import Summarizer

        scaled = array_to_vector(F.transform(F.col(col), lambda x: x * F.col("_c")))
        row = terms.agg(vector_to_array(Summarizer.sum(scaled)).alias("g")).first()
        return [float(x) for x in row["g"]] if row["g"] is not None else [0.0] * d
    row = terms.agg(*[F.sum(F.col("_c") * F.col(col).getItem(i)).alias(f"g{i}") for i in range(d)]).first()
    return [float(row[f"g{i}"] or 0.0) for i in range(d)]


def gradient_frame(spark, g: Sequence[float]) -> DataFrame:
    return spark.createDataFrame([(i, float(v)) for i, v in enumerate(g)], "dim INT, gradient DOUBLE")


def random_weights(dim: int, seed: int = 42) -> list[float]:
    """Starting weights uniform in [-1, 1), from a seeded generator on the driver."""
    return [float(x) for x in np.random.default_rng(seed).uniform(-1.0, 1.0, dim)]


def logistic_regression(
    points: DataFrame,
    iterations: int = 5,
    init: Sequence[float] | None = None,
    dim: int | None = None,
    step: float = 1.0,
    label: str = "label",
    col: str = "features",
) -> list[float]:
    """``iterations`` rounds of ``w <- w - step * gradient(w)`` from ``init`` (zeros by default).

    The input is persisted for the repeated passes; a lost block is rebuilt from the
    source by lineage.
    """
    if init is None:
        if dim is None:
            dim = int(points.select(F.size(col)).first()[0])
        init = [0.0] * dim
    w = [float(x) for x in init]
    pts = points.select(label, col).persist()
    try:
        for _ in range(iterations):
            g = gradient(pts, w, label, col)
            w = [a - step * b for a, b in zip(w, g)]
    finally:
        pts.unpersist()
    return w


def weights_frame(spark, w: Sequence[float]) -> DataFrame:
    return spark.createDataFrame([(i, float(v)) for i, v in enumerate(w)], "dim INT, weight DOUBLE")


def evaluation(train: DataFrame, test: DataFrame, dim: int, iterations: int = 5) -> DataFrame:
    """Fits weights to ``train`` and judges them on ``test``: one row of counts and shares.

    A score above 0 predicts the positive label. ``auc`` is exact: every distinct score is a
    threshold. A share of nothing is null.
    """
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    w = logistic_regression(train, iterations, [0.0] * dim)
    # Adding 0.0 turns a negative zero into a plain one, so that both count as equal scores.
    score = dot(F.col("features"), w, dim) + F.lit(0.0)
    scored = test.select(score.alias("score"), (F.col("label") > 0).cast("double").alias("label")).persist()
    try:
        says, is_positive = F.col("score") > 0, F.col("label") > 0
        row = scored.agg(
            F.count(F.lit(1)).alias("n_test"),
            F.count_if(is_positive).alias("positives"),
            F.avg((says == is_positive).cast("double")).alias("accuracy"),
            F.avg(F.when(says, F.col("label"))).alias("precision"),
            F.avg(F.when(is_positive, says.cast("double"))).alias("recall"),
        ).first()
        auc = None
        if 0 < row["positives"] < row["n_test"]:
            judge = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", numBins=0)
            auc = judge.evaluate(scored)
    finally:
        scored.unpersist()
    result = (train.count(), row["n_test"], row["accuracy"], row["precision"], row["recall"], auc)
    schema = "n_train BIGINT, n_test BIGINT, accuracy DOUBLE, precision DOUBLE, recall DOUBLE, auc DOUBLE"
    return train.sparkSession.createDataFrame([result], schema)
