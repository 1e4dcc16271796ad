"""Where jobs keep state that must outlive a task, an executor or the driver.

Iterative jobs cut their lineage by writing each finished round as Parquet, and streaming
jobs keep their checkpoints, under one shared root. The root is the folder the cluster
names in ``spark.checkpoint.dir`` (or the SparkContext checkpoint directory). Only a local
session may leave both unset; it then uses its warehouse folder. Every folder made here is
removed when the application ends.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def state_root(spark: SparkSession) -> str:
    """The shared folder under which this library writes loop and stream state."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not (master == "local" or master.startswith("local[")):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that the driver and all executors share"
            )
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_kestrel_state"
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job``, removed when the application ends."""
    path = f"{state_root(spark)}/{job}/run-{uuid.uuid4().hex}"
    fs, hpath = _fs_and_path(spark, path)
    fs.mkdirs(hpath)
    fs.deleteOnExit(hpath)
    return path


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to shared storage and read back.

    Cuts the lineage, so later stages and lost executors never repeat the work behind it.
    """
    path = f"{fresh_dir(df.sparkSession, job)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isFile())


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path``; empty when it does not exist."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory())


def remove_own_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job itself created earlier in the same run."""
    fs, hpath = _fs_and_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def write_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file, used to mark a round or batch as finished."""
    fs, hpath = _fs_and_path(spark, path)
    fs.create(hpath, True).close()
