"""Exact nearest vectors by inner product, from an index ordered by impact.

Vectors are cut into blocks that are searched independently. Within a block, each component is
a posting whose impact is its magnitude, quantised to a power of two. Postings are added to the
scores of all queries segment by segment, the strongest impacts first. What the missing segments
could still add to a score is at most the product of two lengths, so after each segment it is
known which vectors may belong to the best. Once few are left, their scores are computed exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors, and queries, that one task compares at a time.
BLOCK_VECTORS, BLOCK_QUERIES = 2048, 4096
#: Segments end when no more than this many times k vectors a query may be among its best.
FEW = 4
_QUERIES_AT_ONCE = 256


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    lists = [np.asarray(v.values, np.int64) for v in vectors]
    out = np.zeros((len(lists), max((len(v) for v in lists), default=0)), np.int64)
    for row, v in zip(out, lists):
        row[: len(v)] = v
    return out


def _segments(vectors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Postings by falling impact, each with the length of what is left of every vector."""
    impact = np.frexp(np.abs(vectors).astype(np.float64))[1]
    rest = vectors.astype(np.float64)
    out = []
    for level in np.unique(impact[vectors != 0])[::-1]:
        postings = np.where(impact == level, rest, 0.0)
        rest = rest - postings
        out.append((postings, np.sqrt((rest**2).sum(axis=1))))
    return out


def best_in_block(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query id, vector id, score) of the k best vectors of a block for each query."""
    width = max(queries.shape[1], vectors.shape[1])
    queries = np.pad(queries, ((0, 0), (0, width - queries.shape[1])))
    vectors = np.pad(vectors, ((0, 0), (0, width - vectors.shape[1])))
    segments = _segments(vectors)
    found = []
    for start in range(0, len(queries), _QUERIES_AT_ONCE):
        some = queries[start : start + _QUERIES_AT_ONCE]
        some_ids = query_ids[start : start + _QUERIES_AT_ONCE]
        lengths = np.sqrt((some.astype(np.float64) ** 2).sum(axis=1))
        scores = np.zeros((len(some), len(vectors)))
        other = some_ids[:, None] != ids[None, :]
        possible = other
        for postings, rest in segments:
            scores += some @ postings.T
            slack = lengths[:, None] * rest[None, :] * (1 + 1e-9) + np.abs(scores) * 1e-12
            least = np.where(other, scores - slack, -np.inf)
            if least.shape[1] > k:
                reached = np.partition(least, -k, axis=1)[:, -k, None]
                possible = other & (scores + slack >= reached)
            if possible.sum() <= FEW * k * len(some):
                break
        q, v = np.nonzero(possible)
        exact = np.einsum("ij,ij->i", some[q], vectors[v])
        order = np.lexsort((ids[v], -exact, q))
        q, v, exact = q[order], v[order], exact[order]
        rank = np.arange(len(q)) - np.searchsorted(q, q)
        top = rank < k
        found.append((some_ids[q[top]], ids[v[top]], exact[top]))
    return tuple(np.concatenate(c) for c in zip(*found))


def top_k(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The k vectors with the largest inner product for each query: query_id, rank, vec_id, score.

    ``vectors`` has a ``vec_id`` and an integer array ``vector``; ``is_query`` marks the rows to
    search for, among all rows but those with the query's own vec_id. Ranks start at 1, ties go
    to the smaller vec_id, and a query gets fewer rows if there are fewer vectors. Shorter
    vectors count as ending in zeros. Rows without an id or a vector take no part.
    """
    rows = vectors.select("vec_id", "vector", is_query.alias("is_query")).filter(
        "vec_id is not null and vector is not null"
    )
    n, n_queries = rows.agg(F.count("*"), F.count_if("is_query")).first()
    n_blocks = max(1, math.ceil(n / BLOCK_VECTORS))
    n_query_blocks = max(1, math.ceil(n_queries / BLOCK_QUERIES))

    def block(count: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    queries = rows.filter("is_query").select(
        F.col("vec_id"), "vector", block(n_query_blocks).alias("q"), every(n_blocks).alias("v")
    )
    others = rows.select("vec_id", "vector", every(n_query_blocks).alias("q"), block(n_blocks).alias("v"))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not left.num_rows or not right.num_rows:
            return pa.table([pa.array([], pa.int64())] * 3, names)
        found = best_in_block(
            left["vec_id"].to_numpy(), _matrix(left["vector"]),
            right["vec_id"].to_numpy(), _matrix(right["vector"]), k,
        )
        return pa.table([pa.array(c, pa.int64()) for c in found], names)

    by_query = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        queries.groupBy("q", "v")
        .cogroup(others.groupBy("q", "v"))
        .applyInArrow(search, "query_id long, vec_id long, score long")
        .withColumn("rank", F.row_number().over(by_query))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
