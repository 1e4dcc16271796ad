"""Append-only tables updated by numbered batches, resolved when read.

Without a transactional table format, an upsert is written as a new batch folder
``batch=<id>`` and never rewrites earlier files. A batch whose folder is already committed
is skipped, so replaying a batch (a restarted stream, a rerun job) writes nothing twice.
A table combines the rows of each key with one aggregate: the newest batch's row, the row that
is largest under an order, or the sum of per-batch deltas.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.session import list_dirs, path_exists

DELETED = "_deleted"


def largest(keys: Sequence[str], order: Column) -> Callable[[DataFrame], DataFrame]:
    """Keeps each key's row that is largest under ``order``."""

    def combine(rows: DataFrame) -> DataFrame:
        values = [c for c in rows.columns if c not in keys]
        best = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), order).alias("_v"))
        return best.select(*keys, "_v.*")

    return combine


def newest(keys: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    """Keeps each key's row from its newest batch."""
    return largest(keys, F.col("batch"))


def summed(keys: Sequence[str], measures: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    """Adds up each measure of a key."""

    def combine(rows: DataFrame) -> DataFrame:
        sums = [F.sum(m).cast("bigint").alias(m) for m in measures]
        return rows.groupBy(*keys).agg(*sums, F.max("batch").alias("batch"))

    return combine


class BatchTable:
    """A table in ``path``; without ``combine`` its rows are read as they were written."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        combine: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.combine = combine

    def batch_dir(self, batch_id: int) -> str:
        return f"{self.path}/batch={int(batch_id):012d}"

    def committed(self, batch_id: int) -> bool:
        return path_exists(self.spark, f"{self.batch_dir(batch_id)}/_SUCCESS")

    def batches(self) -> list[int]:
        out = []
        for name in list_dirs(self.spark, self.path):
            if name.startswith("batch=") and path_exists(self.spark, f"{self.path}/{name}/_SUCCESS"):
                out.append(int(name.split("=", 1)[1]))
        return sorted(out)

    def next_batch_id(self) -> int:
        b = self.batches()
        return (b[-1] + 1) if b else 0

    def write(self, df: DataFrame, batch_id: int) -> bool:
        """Write one batch unless it is already committed; returns whether it wrote.

        A stream repeats its last batch after a stop. The batch then runs without being written,
        because the stream also has to commit its own state for it.
        """
        if self.committed(batch_id):
            df.write.format("noop").mode("overwrite").save()
            return False
        df.write.mode("overwrite").parquet(self.batch_dir(batch_id))
        return True

    def rows(self) -> DataFrame:
        """The rows of all committed batches, with their ``batch`` number."""
        schema = self.schema + ", batch BIGINT"
        folders = [self.batch_dir(b) for b in self.batches()]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.option("basePath", self.path).schema(schema).parquet(*folders)

    def read(self) -> DataFrame:
        """The table's current rows; a row marked deleted removes its key."""
        out = self.combine(self.rows()) if self.combine else self.rows()
        if DELETED in out.columns:
            out = out.filter(~F.col(DELETED)).drop(DELETED)
        return out.drop("batch")
