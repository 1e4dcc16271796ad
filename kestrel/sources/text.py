"""Plain-text lines in and out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.session import path_exists


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(file_id, line_id, value)`` of every line of a text file or folder, blank lines included.

    ``file_id`` is the file's path; ``line_id`` rises through each file. Lines end at a newline
    only, so a carriage return stays in its line.
    """
    return spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_id"), F.monotonically_increasing_id().alias("line_id"), "value"
    )


def write_text_lines(df: DataFrame, path: str, column: str = "value", partitions: int | None = None) -> None:
    """Write one line per row to a fresh folder; an existing folder is an error, never overwritten."""
    spark = df.sparkSession
    if path_exists(spark, path):
        raise FileExistsError(f"output folder already exists: {path}")
    out = df.select(F.col(column).alias("value"))
    if partitions is not None:
        out = out.repartition(partitions)
    out.write.mode("errorifexists").text(path)


def pairs_text(df: DataFrame, key: str, value: str) -> DataFrame:
    """``(key,value)`` lines, with neither part escaped."""
    return df.select(
        F.concat(F.lit("("), F.col(key).cast("string"), F.lit(","), F.col(value).cast("string"), F.lit(")")).alias(
            "value"
        )
    )


def write_pairs_text(df: DataFrame, path: str, key: str, value: str, partitions: int | None = None) -> None:
    """Write one ``(key,value)`` line per row to a fresh folder."""
    write_text_lines(pairs_text(df, key, value), path, partitions=partitions)
