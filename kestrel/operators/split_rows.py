"""Rows stored once by key, so that repeated joins on the key never shuffle them again."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.session import remove_own_dir


def split_heavy_keys(counts: DataFrame, key: str, total: int, max_heavy: int = 4096, split_degree: int = 100_000) -> DataFrame:
    """``(key, parts)`` for keys whose row count ``deg`` exceeds a limit, with how many parts to
    split each into. The limit is at least ``total / max_heavy`` rows, so the table has at
    most ``max_heavy`` rows and is safe to broadcast."""
    limit = max(int(split_degree), -(-int(total) // int(max_heavy)))
    return counts.filter(F.col("deg") > limit).select(
        key, F.ceil(F.col("deg") / F.lit(limit)).cast("int").alias("parts")
    )


def split_join(
    left: DataFrame, right: DataFrame, key: str, sizes: tuple[int, int], split_degree: int = 100_000, tasks: int | None = None
) -> DataFrame:
    """Inner join on ``key`` that spreads keys with very many rows on either side.

    ``sizes`` are the row counts of both sides. The rows of a heavy key are dealt out by a hash of their
    other columns, and the rows it meets on the other side go to every part. A side of no more than
    ``split_degree`` rows has no heavy key, so nothing is counted there. ``tasks`` sets how many tasks
    share the join where its result is much larger than both sides.
    """
    sides, keys = [left, right], [key]
    heavy = [
        split_heavy_keys(side.groupBy(key).agg(F.count(F.lit(1)).alias("deg")), key, size, split_degree=split_degree)
        if size > split_degree
        else None
        for side, size in zip(sides, sizes)
    ]
    parts = F.coalesce("parts", F.lit(1))
    for i in (0, 1):
        if heavy[i] is not None:
            dealt = F.pmod(F.xxhash64(*(c for c in sides[i].columns if c not in keys)), parts).cast("int")
            for side, part in ((i, dealt), (1 - i, F.explode(F.sequence(F.lit(0), parts - 1)))):
                sides[side] = sides[side].join(F.broadcast(heavy[i]), key, "left").withColumn(f"_part{i}", part).drop("parts")
            keys.append(f"_part{i}")
    if tasks is not None:
        sides = [side.repartition(tasks, *keys) for side in sides]
    return sides[0].join(sides[1], keys).drop(*keys[1:])


class SplitRows:
    """Rows stored once as a table bucketed by ``(key, salt)``.

    A key with more than ``split_degree`` rows (or a large share of all rows) has them spread
    over several salts by a hash of the column ``spread_by``, so no bucket holds a hot key
    whole. Joining a table with one row per key against the rows (:meth:`join`) sends each row of
    a heavy key to every one of its salts; the stored rows themselves are never shuffled again,
    because the bucketed scan is already partitioned like the join. Where they are small, Spark
    may broadcast either side instead.

    ``gather``, if given, may combine rows of the same key and salt before they are stored.
    """

    def __init__(
        self,
        rows: DataFrame,
        key: str,
        spread_by: str,
        root: str,
        split_degree: int = 100_000,
        max_heavy: int = 4096,
        gather: Callable[[DataFrame], DataFrame] | None = None,
    ):
        spark = rows.sparkSession
        self.spark = spark
        self.key = key
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.table = None
        self.path = f"{root}/rows-{uuid.uuid4().hex}"
        was_cached = rows.is_cached
        d = rows.persist()
        out = d.groupBy(key).agg(F.count(F.lit(1)).alias("deg"))
        try:
            self.total = int(out.agg(F.sum("deg")).first()[0] or 0)
            self.heavy = split_heavy_keys(out, key, self.total, max_heavy, split_degree).persist()
            hv = F.broadcast(self.heavy)
            parts = F.coalesce(F.col("parts"), F.lit(1))
            others = [c for c in d.columns if c != key]
            salted = d.join(hv, key, "left").select(
                key, F.pmod(F.xxhash64(spread_by), parts).cast("int").alias("salt"), *others
            )
            self.table = f"kestrel_rows_{uuid.uuid4().hex}"
            dealt = salted.repartition(self.buckets, key, "salt")
            (
                (gather(dealt) if gather else dealt)
                .write.bucketBy(self.buckets, key, "salt")
                .option("path", self.path)
                .saveAsTable(self.table)
            )
            self.out = out.join(hv, key, "left").select(key, "deg", parts.alias("parts"))
        finally:
            if not was_cached:
                d.unpersist()
        self.rows = spark.table(self.table)

    def fan_out(self, df: DataFrame, key: str) -> DataFrame:
        """Rows of ``df`` with a ``salt`` column: one row per salt of the value in ``key``."""
        hv = F.broadcast(self.heavy.withColumnRenamed(self.key, "_hk"))
        j = df.join(hv, F.col(key) == F.col("_hk"), "left")
        n = F.coalesce(F.col("parts"), F.lit(1))
        return j.select(*df.columns, F.explode(F.sequence(F.lit(0), n - 1)).alias("salt"))

    def join(self, df: DataFrame, key: str) -> DataFrame:
        """Join ``df`` to the stored rows whose key equals ``df[key]``; adds their other columns."""
        fanned = self.fan_out(df, key).withColumnRenamed(key, self.key)
        return self.rows.join(fanned, [self.key, "salt"]).drop("salt").withColumnRenamed(self.key, key)

    def close(self) -> None:
        if self.table is not None:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.table}")
            remove_own_dir(self.spark, self.path)
        self.heavy.unpersist()
