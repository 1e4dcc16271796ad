"""Keyed grouping, group counts, lookups against small tables, exact seeded sampling.

Grouping that keeps every value (``group_values``) must put a whole key in one row, which
is the requested output; everything else here aggregates with map-side partial results so
a key that holds a large share of all rows costs one partial row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

def group_values(df: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """Every value of each key in one ascending list (binary values sort unsigned, byte-wise)."""
    return df.groupBy(key).agg(
        F.sort_array(F.collect_list(value)).alias("values"), F.count(F.lit(1)).alias("n")
    )


def group_sizes(df: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """Rows per key and the total length of their values."""
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(F.length(value)), F.lit(0)).cast("bigint").alias("bytes")
    )


def count_groups(df: DataFrame, key: str = "key") -> DataFrame:
    """The exact number of distinct keys, a null key counted as one group."""
    return df.select(key).distinct().agg(F.count(F.lit(1)).alias("n_groups"))


def residue_class_sizes(df: DataFrame, key: str = "key", modulus: int = 8) -> DataFrame:
    """Rows, distinct keys and share of rows per non-negative residue of ``key`` mod ``modulus``."""
    per_key = (
        df.select(F.pmod(F.col(key), F.lit(modulus)).cast("int").alias("residue"), F.col(key))
        .groupBy("residue", key)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_class = per_key.groupBy("residue").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("keys"))
    total = F.sum("n").over(Window.partitionBy())
    return per_class.select("residue", "n", "keys", (F.col("n") / total).alias("share"))


def hit_rate(df: DataFrame, predicate: Column, scale: float = 1.0) -> DataFrame:
    """Rows, rows passing ``predicate`` and ``scale`` times their share (null for no rows)."""
    return df.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.coalesce(predicate, F.lit(False))).alias("hits")).select(
        "n", "hits", (F.lit(float(scale)) * F.try_divide(F.col("hits"), F.col("n"))).alias("estimate")
    )


# Largest measured size, in bytes, of a lookup table that is sent to every task.
BROADCAST_MAX_BYTES = 64 * 1024 * 1024


def measured_bytes(df: DataFrame) -> int:
    """Size of all rows, added up where they lie: each task sends one number."""
    row = F.octet_length(F.to_json(F.struct("*"))) + F.lit(16)
    return int(df.agg(F.sum(row)).first()[0] or 0)


def broadcast_lookup(
    df: DataFrame,
    side: DataFrame | Sequence[tuple[DataFrame, str | Sequence[str] | Column]],
    on: str | Sequence[str] | Column | None = None,
    how: str = "left",
) -> DataFrame:
    """Join small side tables onto every row of ``df`` without shuffling ``df``.

    ``side`` is one table joined ``on`` its key, or a list of ``(table, on)`` pairs joined in
    order, so a later table may key on a column an earlier one added. A side is broadcast
    when its measured size is at most ``BROADCAST_MAX_BYTES``; a larger one is joined normally.
    """
    sides = [(side, on)] if on is not None else list(side)
    out = df
    for table, key in sides:
        small = measured_bytes(table) <= BROADCAST_MAX_BYTES
        out = out.join(F.broadcast(table) if small else table, key, how)
    return out


def sample_exact(df: DataFrame, k: int, seed: int = 42, id_cols: Sequence[str] = ("line_id",)) -> DataFrame:
    """Exactly ``min(k, rows)`` distinct rows, chosen by a seeded hash of each row's id.

    The choice depends only on the rows and the seed, never on partitioning. Each task keeps
    its own ``k`` best rows and one merge keeps the ``k`` best of those.
    """
    h = F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in id_cols])
    return (
        df.withColumn("_h", h)
        .orderBy(F.col("_h"), *[F.col(c) for c in id_cols])
        .limit(int(k))
        .drop("_h")
    )


def dense_index(values: DataFrame, col: str, index_col: str = "index", buckets: int | None = None) -> DataFrame:
    """Number the distinct values of ``col`` densely from 0, without one global sort.

    Values are hashed into buckets and sorted within each; each bucket's offset is the
    number of values in earlier buckets, computed from a table with one row per bucket.
    """
    spark = values.sparkSession
    nb = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    distinct = values.select(col).distinct().withColumn("_b", F.pmod(F.xxhash64(F.col(col)), F.lit(nb)))
    ranked = distinct.withColumn("_r", F.row_number().over(Window.partitionBy("_b").orderBy(col)))
    sizes = distinct.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_b", (F.sum("_n").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1))).alias("_o")
    ).select("_b", F.coalesce("_o", F.lit(0)).alias("_o"))
    return ranked.join(F.broadcast(offsets), "_b").select(
        col, (F.col("_o") + F.col("_r") - 1).alias(index_col)
    )
