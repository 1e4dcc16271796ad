"""Declared schemas of the raw input tables and a reader that enforces them.

Reading with a declared schema skips inference, pins column types, and lets the Parquet
scan prune to the columns a job uses and push its filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMAS: dict[str, T.StructType] = {
    "weblog_lines": T.StructType(
        [
            T.StructField("line_id", T.LongType()),
            T.StructField("log_file", T.StringType()),
            T.StructField("file_hour", T.TimestampNTZType()),
            T.StructField("value", T.StringType()),
        ]
    ),
    "networks": T.StructType(
        [
            T.StructField("net_prefix", T.StringType()),
            T.StructField("owner", T.StringType()),
            T.StructField("country", T.StringType()),
            T.StructField("tier", T.StringType()),
            T.StructField("first_seen", T.TimestampNTZType()),
        ]
    ),
    "text_lines": T.StructType(
        [
            T.StructField("file_id", T.LongType()),
            T.StructField("line_no", T.IntegerType()),
            T.StructField("value", T.StringType()),
        ]
    ),
    "link_lines": T.StructType(
        [T.StructField("line_id", T.LongType()), T.StructField("value", T.StringType())]
    ),
    "module_deps": T.StructType(
        [
            T.StructField("module_id", T.LongType()),
            T.StructField("depends_on", T.LongType()),
            T.StructField("scope", T.StringType()),
        ]
    ),
    "point_lines": T.StructType(
        [T.StructField("line_id", T.LongType()), T.StructField("value", T.StringType())]
    ),
    "labeled_lines": T.StructType(
        [T.StructField("line_id", T.LongType()), T.StructField("value", T.StringType())]
    ),
    "ratings": T.StructType(
        [
            T.StructField("item_id", T.LongType()),
            T.StructField("user_id", T.LongType()),
            T.StructField("rating", T.DoubleType()),
            T.StructField("rated_at", T.TimestampNTZType()),
        ]
    ),
    "payloads": T.StructType(
        [
            T.StructField("key", T.IntegerType()),
            T.StructField("value", T.BinaryType()),
            T.StructField("mapper", T.IntegerType()),
        ]
    ),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, spread: bool = False) -> DataFrame:
    """Read one input table from ``base_dir``, with its declared schema when it has one.

    With ``spread``, a scan that yields fewer partitions than the cluster has cores (a small
    file, or one large row group) is redistributed round-robin before the CPU-heavy per-row
    work that follows; a large table already has far more splits and is left as it is.
    """
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    df = reader.parquet(table_path(base_dir, name))
    return spread_partitions(df) if spread else df


def spread_partitions(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the default parallelism when it has fewer partitions."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
