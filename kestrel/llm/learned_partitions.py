"""Finds the nearest vectors by inner product within a few partitions that a classifier picks.

A sample of the vectors is linked to its nearest neighbours. That graph is cut into parts of equal
size with few links between them, and a linear classifier learns in which parts the neighbours of a
vector lie. It then puts every vector of the table into one partition, and sends each query to its
most probable partitions until they hold enough of the probability. How much is enough is measured
on vectors that were kept out of the fit. Within the partitions the comparison is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.vectors import matrix

#: Vectors that the partitions are learned from, at most. All vectors are indexed.
MAX_SAMPLE = 16_384
#: Vectors, and queries, that one task compares at a time.
BLOCK_VECTORS, BLOCK_QUERIES = 4096, 8192
#: Every so many vectors of the sample, one is kept out of the fit to measure the share found.
HELD_OUT = 16
_LINKS = 10
_ROUNDS = 15
_ROWS_AT_ONCE = 64


@dataclass
class Partitions:
    """A linear classifier of vectors, and the share of probability that a query visits."""

    weights: np.ndarray
    visited: float

    @property
    def width(self) -> int:
        return len(self.weights) - 1

    def probabilities(self, vectors: np.ndarray) -> np.ndarray:
        logits = vectors @ self.weights[:-1] + self.weights[-1]
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)

    def home(self, vectors: np.ndarray) -> np.ndarray:
        return self.probabilities(vectors).argmax(axis=1)

    def route(self, vectors: np.ndarray, sizes: np.ndarray, least: int) -> list[np.ndarray]:
        """The partitions to search for each vector, with ``least`` rows in them if there are so many."""
        order, before = _by_probability(self.probabilities(vectors))
        rows_before = np.cumsum(sizes[order], axis=1) - sizes[order]
        visit = ((before < self.visited) | (rows_before < least)) & (sizes[order] > 0)
        return [parts[chosen] for parts, chosen in zip(order, visit)]


def _by_probability(p: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Partitions by falling probability, and the probability of those before each."""
    order = np.argsort(-p, axis=1, kind="stable")
    ordered = np.take_along_axis(p, order, axis=1)
    return order, np.cumsum(ordered, axis=1) - ordered


def _nearest(queries: np.ndarray, vectors: np.ndarray, k: int, same: bool = False) -> np.ndarray:
    """Places of the ``k`` vectors of largest inner product; not the query's own place if ``same``."""
    out = np.empty((len(queries), k), np.int64)
    for start in range(0, len(queries), 512):
        products = queries[start : start + 512] @ vectors.T
        if same:
            products[np.arange(len(products)), start + np.arange(len(products))] = -np.inf
        out[start : start + 512] = np.argpartition(-products, k - 1, axis=1)[:, :k]
    return out


def _fill(wish: np.ndarray, room: int) -> np.ndarray:
    """Gives every row its most wanted part that has room; those who care most choose first."""
    order = np.argsort(-wish, axis=1, kind="stable")
    best = np.take_along_axis(wish, order[:, :2], axis=1)
    left, out = [room] * wish.shape[1], np.empty(len(wish), np.int64)
    for row in np.argsort(best[:, -1] - best[:, 0], kind="stable"):
        part = next(p for p in order[row] if left[p])
        left[part] -= 1
        out[row] = part
    return out


def balanced_parts(vectors: np.ndarray, links: np.ndarray, parts: int) -> np.ndarray:
    """A part for each vector: none is over 5 % larger than the mean, and few links cross them.

    Every round lets each vector move to the part that holds most of its neighbours.
    """
    n = len(vectors)
    room = math.ceil(1.05 * n / parts)
    start = vectors @ vectors[np.random.default_rng(0).permutation(n)[:parts]].T
    found = _fill(start, room)
    source, target = np.repeat(np.arange(n), links.shape[1]), links.ravel()
    source, target = np.concatenate((source, target)), np.concatenate((target, source))
    for _ in range(_ROUNDS):
        votes = np.bincount(source * parts + found[target], minlength=n * parts).reshape(n, parts)
        moved = _fill(votes + 0.5 * (np.arange(parts) == found[:, None]), room)
        if (moved == found).all():
            break
        found = moved
    return found


def _classifier(vectors: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Weights of a softmax regression of the shares ``wanted``, the last row being constants."""
    scale = 3 / max(np.sqrt((vectors**2).sum(axis=1)).mean(), np.finfo(float).tiny)
    x = np.column_stack((scale * vectors, np.ones(len(vectors))))
    weights = np.zeros((x.shape[1], wanted.shape[1]))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    random, step, passes = np.random.default_rng(0), 0, 30
    for turn in range(passes):
        for rows in np.array_split(random.permutation(len(x)), max(1, len(x) // 256)):
            step += 1
            p = Partitions(np.vstack((weights, np.zeros(wanted.shape[1]))), 1).probabilities(x[rows])
            slope = x[rows].T @ (p - wanted[rows]) / len(rows)
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope**2 - square)
            size = np.sqrt(square / (1 - 0.999**step)) + 1e-8
            weights -= 0.005 * (1 - turn / passes) * mean / (1 - 0.9**step) / size
    weights[:-1] *= scale
    return weights


def learn(sample: np.ndarray, parts: int = 32, k: int = 20, share_found: float = 0.95) -> Partitions:
    """Partitions learned from the rows of ``sample``, which should be in random order.

    ``share_found`` of the ``k`` nearest neighbours of held-out vectors lie where these are sent.
    A sample too small for that gives partitions that are all searched.
    """
    n_tests = len(sample) // HELD_OUT
    tests, fitted = sample[:n_tests], sample[n_tests:]
    parts = max(1, min(parts, len(fitted) // (_LINKS + 1)))
    if parts == 1:
        return Partitions(np.zeros((sample.shape[1] + 1, 1)), 1.0)
    links = _nearest(fitted, fitted, _LINKS, same=True)
    part = balanced_parts(fitted, links, parts)
    near = np.column_stack((part, part[links]))
    wanted = np.bincount(
        (np.arange(len(part))[:, None] * parts + near).ravel(), minlength=len(part) * parts
    ).reshape(-1, parts) / near.shape[1]
    model = Partitions(_classifier(fitted, wanted), 1.0)
    if n_tests:
        order, before = _by_probability(model.probabilities(tests))
        homes = model.home(fitted)[_nearest(tests, fitted, min(k, len(fitted)))]
        place = np.argsort(order, axis=1)
        needed = np.take_along_axis(before, np.take_along_axis(place, homes, axis=1), axis=1)
        model.visited = float(np.nextafter(np.quantile(needed, share_found), 2))
    return model


def best_in_block(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(query id, vector id, score) of the k best vectors of a block for each query, in pieces."""
    longest = np.sqrt((vectors**2).sum(axis=1)).max(initial=0)
    found = []
    for start in range(0, len(queries), _ROWS_AT_ONCE):
        some, some_ids = queries[start : start + _ROWS_AT_ONCE], query_ids[start : start + _ROWS_AT_ONCE]
        other = some_ids[:, None] != ids
        products = np.where(other, some @ vectors.T, -np.inf)
        if len(ids) > k:
            least = np.partition(products, -k, axis=1)[:, -k]
            # A matrix product may round equal vectors differently, so near ties stay until below.
            other &= products >= (least - 1e-12 * longest * np.sqrt((some**2).sum(axis=1)))[:, None]
        q, v = np.nonzero(other)
        exact = (some[q] * vectors[v]).sum(axis=1)
        order = np.lexsort((ids[v], -exact, q))
        q, v, exact = q[order], v[order], exact[order]
        top = np.arange(len(q)) - np.searchsorted(q, q) < k
        found.append((some_ids[q[top]], ids[v[top]], exact[top]))
    return found


def fit(vectors: DataFrame, parts: int = 32, k: int = 20) -> Partitions:
    """Partitions for ``vectors``, learned from MAX_SAMPLE of them, the same for the same vec_ids."""
    rows = _usable(vectors)
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(MAX_SAMPLE).select("vector").toArrow()["vector"]
    width = rows.agg(F.coalesce(F.max(F.size("vector")), F.lit(0))).first()[0]
    return learn(matrix(sample, width), parts, k)


def _usable(vectors: DataFrame) -> DataFrame:
    return vectors.filter(F.col("vec_id").isNotNull() & F.col("vector").isNotNull())


def search(vectors: DataFrame, is_query: Column, model: Partitions, k: int = 20) -> DataFrame:
    """The nearest vectors found for each query: query_id, rank, vec_id, score.

    ``vectors`` has a ``vec_id`` and an array of finite doubles ``vector``; ``is_query`` marks the
    rows to search for, among all rows but those with the query's own vec_id. ``score`` is the
    inner product, rank 1 the largest, and ties go to the smaller vec_id. A query gets ``k`` rows,
    or all others if there are fewer. Shorter vectors count as ending in zeros. Rows without an id
    or a vector take no part.
    """
    rows = _usable(vectors).select("vec_id", "vector", is_query.alias("is_query"))
    n_parts = model.weights.shape[1]

    def at_home(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            home = model.home(matrix(batch["vector"], model.width))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(home, pa.int32())], names)

    names = ["vec_id", "vector", "is_query", "part"]
    homes = rows.mapInArrow(at_home, "vec_id long, vector array<double>, is_query boolean, part int")
    sizes, n_queries = np.zeros(n_parts, np.int64), 0
    for row in homes.groupBy("part").agg(F.count("*").alias("n"), F.count_if("is_query").alias("q")).collect():
        sizes[row["part"]] = row["n"]
        n_queries += row["q"]
    n_blocks = np.maximum(1, -(-sizes // BLOCK_VECTORS))
    n_query_blocks = max(1, math.ceil(n_queries / BLOCK_QUERIES))

    def routed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = model.route(matrix(batch["vector"], model.width), sizes, k + 1)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["vector"], pa.array(parts, pa.list_(pa.int32()))], ["vec_id", "vector", "parts"]
            )

    def block(count: Column) -> Column:
        return F.pmod(F.xxhash64("vec_id"), count).cast("int")

    def every(count: Column) -> Column:
        return F.explode(F.sequence(F.lit(0), count.cast("int") - 1))

    blocks_of = F.element_at(F.lit(n_blocks.tolist()), F.col("part") + 1)
    queries = (
        rows.filter("is_query")
        .mapInArrow(routed, "vec_id long, vector array<double>, parts array<int>")
        .select("vec_id", "vector", F.explode("parts").alias("part"))
        .select("vec_id", "vector", "part", block(F.lit(n_query_blocks)).alias("q"), every(blocks_of).alias("v"))
    )
    others = homes.select(
        "vec_id", "vector", "part", every(F.lit(n_query_blocks)).alias("q"), block(blocks_of).alias("v")
    )

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if left.num_rows and right.num_rows:
            found = best_in_block(
                left["vec_id"].to_numpy(), matrix(left["vector"], model.width),
                right["vec_id"].to_numpy(), matrix(right["vector"], model.width), k,
            )
        schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])
        return pa.Table.from_batches([pa.RecordBatch.from_arrays(list(map(pa.array, f)), schema=schema) for f in found], schema)

    by_query = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        queries.groupBy("part", "q", "v")
        .cogroup(others.groupBy("part", "q", "v"))
        .applyInArrow(compare, "query_id long, vec_id long, score double")
        .withColumn("rank", F.row_number().over(by_query))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
