"""Dense-vector arithmetic on ``ARRAY<DOUBLE>`` columns.

For short vectors the element terms are unrolled, which keeps them inside whole-stage
code generation. Past ``UNROLL_LIMIT`` terms an unrolled expression grows too large to
compile well, so distances and dot products switch to the array higher-order functions
``zip_with`` and ``aggregate``, whose size does not depend on the dimension.
"""


from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest number of element terms written out one by one.
UNROLL_LIMIT = 48


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _elem(v: Column | Sequence[float], i: int) -> Column:
    if isinstance(v, (list, tuple)):
        return F.lit(float(v[i]))
    return _col(v).getItem(i)


def _array(v) -> Column:
    if isinstance(v, (list, tuple)):
        return F.array(*[F.lit(float(x)) for x in v])
    return _col(v)


def _sum_of(a, b, op) -> Column:
    return F.aggregate(F.zip_with(_array(a), _array(b), op), F.lit(0.0), lambda acc, x: acc + x)


def _of_length(result: Column, d: int, *vectors) -> Column:
    """``result``, or an error for a row in which a vector has another length than ``d``."""
    for v in vectors:
        if isinstance(v, (list, tuple)):
            if len(v) != d:
                raise ValueError(f"a vector has {len(v)} elements instead of {d}")
            continue
        size = F.size(_col(v))
        message = F.concat(F.lit("a vector has "), size.cast("string"), F.lit(f" elements instead of {d}"))
        result = F.when(_col(v).isNull() | (size == d), result).otherwise(F.raise_error(message))
    return result


def dot(a, b, d: int) -> Column:
    """Inner product of two length-``d`` vectors (either may be a Python list of floats)."""
    if d > UNROLL_LIMIT:
        return _of_length(_sum_of(a, b, lambda x, y: x * y), d, a, b)
    terms = [_elem(a, i) * _elem(b, i) for i in range(d)]
    out = terms[0]
    for t in terms[1:]:
        out = out + t
    return _of_length(out, d, a, b)


def squared_distance(a, b, d: int) -> Column:
    """Squared Euclidean distance of two length-``d`` vectors."""
    if d > UNROLL_LIMIT:
        return _of_length(_sum_of(a, b, lambda x, y: (x - y) * (x - y)), d, a, b)
    terms = []
    for i in range(d):
        diff = _elem(a, i) - _elem(b, i)
        terms.append(diff * diff)
    out = terms[0]
    for t in terms[1:]:
        out = out + t
    return _of_length(out, d, a, b)


def add(a, b, d: int) -> Column:
    return F.array(*[_elem(a, i) + _elem(b, i) for i in range(d)])


def subtract(a, b, d: int) -> Column:
    return F.array(*[_elem(a, i) - _elem(b, i) for i in range(d)])


def scale(a, s: Column | float, d: int) -> Column:
    s = s if isinstance(s, Column) else F.lit(float(s))
    return F.array(*[_elem(a, i) * s for i in range(d)])


def outer(a, b, d: int) -> Column:
    """The outer product a·bᵀ of two length-``d`` vectors, flattened row by row."""
    return F.array(*[_elem(a, i) * _elem(b, j) for i in range(d) for j in range(d)])


def outer_upper(a, d: int) -> list[Column]:
    """The upper triangle (i <= j) of the outer product a·aᵀ, row by row, as ``d(d+1)/2`` columns."""
    return [_elem(a, i) * _elem(a, j) for i in range(d) for j in range(i, d)]


def nearest_center(point, centers: Sequence[Sequence[float]], d: int) -> Column:
    """Struct ``(dist, idx)`` of the nearest centre; ties go to the lowest index.

    The centres are literals, so the expression is evaluated per row without any join and
    ``array_min`` orders the candidate structs by distance first and index second.
    """
    cands = [
        F.struct(squared_distance(point, list(c), d).alias("dist"), F.lit(i).alias("idx"))
        for i, c in enumerate(centers)
    ]
    return F.array_min(F.array(*cands))
