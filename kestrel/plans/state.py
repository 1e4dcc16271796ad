"""Round-by-round state of iterative jobs, written as Parquet under a shared folder.

Each finished round is written in full and then marked done, so a job that stops can
resume from the last marked round, and each round reads its input back from storage,
which cuts the plan lineage that would otherwise grow with every round.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from kestrel.session import fresh_dir, list_dirs, path_exists, remove_own_dir, write_marker

_ROUND = re.compile(r"^round=(\d+)$")
_DONE = "_ROUND_DONE"


class RoundState:
    """Rounds of one run of an iterative job, kept in ``root``."""

    def __init__(self, spark: SparkSession, job: str, root: str | None = None):
        self.spark = spark
        self.root = (root or fresh_dir(spark, job)).rstrip("/")
        self._written: list[int] = []

    def round_dir(self, k: int) -> str:
        return f"{self.root}/round={k:05d}"

    def finished_rounds(self) -> list[int]:
        out = []
        for name in list_dirs(self.spark, self.root):
            m = _ROUND.match(name)
            if m and path_exists(self.spark, f"{self.root}/{name}/{_DONE}"):
                out.append(int(m.group(1)))
        return sorted(out)

    def last_finished(self) -> int | None:
        rounds = self.finished_rounds()
        return rounds[-1] if rounds else None

    def write(self, k: int, tables: dict[str, DataFrame]) -> None:
        """Write every table of round ``k``, then mark the round finished."""
        d = self.round_dir(k)
        for name, df in tables.items():
            df.write.mode("overwrite").parquet(f"{d}/{name}")
        write_marker(self.spark, f"{d}/{_DONE}")
        self._written.append(k)

    def write_table(self, k: int, name: str, df: DataFrame) -> DataFrame:
        """Write one table of an unfinished round ``k`` and return it read back from storage."""
        path = f"{self.round_dir(k)}/{name}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def mark_done(self, k: int) -> None:
        write_marker(self.spark, f"{self.round_dir(k)}/{_DONE}")
        self._written.append(k)

    def read(self, k: int, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.round_dir(k)}/{name}")

    def read_many(self, ks: list[int], name: str) -> DataFrame:
        return self.spark.read.parquet(*[f"{self.round_dir(k)}/{name}" for k in ks])

    def release_before(self, k: int) -> None:
        """Delete rounds before ``k`` that this object itself wrote."""
        for j in [j for j in self._written if j < k]:
            remove_own_dir(self.spark, self.round_dir(j))
            self._written.remove(j)
