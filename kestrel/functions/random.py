"""Seeded random columns that do not depend on partitioning.

Spark's ``rand(seed)`` changes with the number and order of partitions. These columns hash
the seed, a stream name and the row's own identity with ``xxhash64`` instead, so the same
row always gets the same draw, on any cluster layout.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = float(2**53)


def _ids(ids) -> list[Column]:
    return [F.col(i) if isinstance(i, str) else i for i in ids]


def uniform(seed: int, stream: str, *ids) -> Column:
    """Uniform double in [0, 1) drawn from the 53 high bits of a 64-bit hash."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(stream), *_ids(ids))
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_53)


def uniform_int(seed: int, stream: str, low: int, high: int, *ids) -> Column:
    """Uniform integer in [low, high), as BIGINT."""
    u = uniform(seed, stream, *ids)
    return (F.lit(int(low)) + F.floor(u * F.lit(float(high - low)))).cast("bigint")


def normal(seed: int, stream: str, *ids) -> Column:
    """Standard normal draw by the Box–Muller transform of two independent uniforms."""
    u1 = uniform(seed, stream + "/u1", *ids)
    u2 = uniform(seed, stream + "/u2", *ids)
    return F.sqrt(F.lit(-2.0) * F.log(F.lit(1.0) - u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def random_bytes(n: int, seed: int, stream: str, *ids) -> Column:
    """``n`` pseudo-random bytes, built from SHA-512 blocks of the seed and row identity."""
    blocks = []
    for b in range((n + 63) // 64):
        parts = [F.lit(str(seed)), F.lit(stream), *[c.cast("string") for c in _ids(ids)], F.lit(str(b))]
        blocks.append(F.sha2(F.concat_ws(":", *parts), 512))
    return F.substring(F.unhex(F.concat(*blocks)), 1, n)
