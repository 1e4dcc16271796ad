"""Ingestion jobs: parse raw lines, quarantine the rejects, merge into deduplicated tables.

Merges are append-only. New rows are those whose ``line_id`` is not in the target yet; the
anti-join reads only the target partitions (UTC days) that the new rows fall in, because
a re-delivered copy of a line carries the same request time. Reruns and restarts therefore
add nothing twice, and no earlier file is ever rewritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.logs import daily_client_traffic, requests_table
from kestrel.session import list_dirs, path_exists, stored
from kestrel.sources.tables import SCHEMAS
from kestrel.sources.parsers import Parsed, access_log_columns, parse_edges, parse_labeled_points, parse_vectors

REQUEST_COLUMNS = ["line_id", "request_time", "ip", "user", "request", "status", "bytes", "log_file", "file_hour"]


def write_quarantine(rejected: DataFrame, path: str, id_col: str = "line_id") -> None:
    """Append rejected lines not already quarantined, keyed by ``id_col``."""
    spark = rejected.sparkSession
    new = rejected
    if path_exists(spark, path):
        known = spark.read.schema(rejected.schema).parquet(path).select(id_col)
        new = rejected.join(known, id_col, "left_anti")
    new.write.mode("append").parquet(path)


def ingest_lines(parsed: Parsed, table_path: str, quarantine_path: str, id_col: str = "line_id") -> DataFrame:
    """Append the accepted rows of a parse to ``table_path`` and its rejects to quarantine."""
    spark = parsed.valid.sparkSession
    new = parsed.valid
    if path_exists(spark, table_path):
        known = spark.read.schema(parsed.valid.schema).parquet(table_path).select(id_col)
        new = new.join(known, id_col, "left_anti")
    new.write.mode("append").parquet(table_path)
    write_quarantine(parsed.rejected, quarantine_path, id_col)
    return spark.read.schema(parsed.valid.schema).parquet(table_path)


def ingest_points(spark: SparkSession, lines: DataFrame, table_path: str, quarantine_path: str, dim: int = 3) -> DataFrame:
    return ingest_lines(parse_vectors(lines, dim), table_path, quarantine_path)


def ingest_labeled_points(spark: SparkSession, lines: DataFrame, table_path: str, quarantine_path: str, dim: int = 10) -> DataFrame:
    return ingest_lines(parse_labeled_points(lines, dim), table_path, quarantine_path)


def ingest_edges(spark: SparkSession, lines: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    return ingest_lines(parse_edges(lines), table_path, quarantine_path)


def _parsed(lines: DataFrame) -> DataFrame:
    """Every distinct line once: its request fields, or its text if it does not match."""
    fields = ["ip", "user", "time", "request", "status", "bytes"]
    unmatched = F.when(~F.col("matched"), F.col("value")).alias("value")
    columns = access_log_columns(lines, fields=fields)
    return columns.select("line_id", "log_file", "file_hour", "matched", *fields, unmatched).distinct()


def _requests(parsed: DataFrame) -> DataFrame:
    """Request rows with their UTC day."""
    return requests_table(parsed).withColumn("day", F.to_date("request_time"))


def read_requests(spark: SparkSession, table_path: str) -> DataFrame:
    """The request table. Its schema is declared, so a table without any file yet is empty."""
    rows = _requests(_parsed(spark.createDataFrame([], SCHEMAS["weblog_lines"])))
    return spark.read.schema(rows.withColumn("run", F.lit("")).schema).parquet(table_path)


def _runs(spark: SparkSession, path: str) -> list[str]:
    """The ingest runs that have a folder in a table."""
    return [name.split("=", 1)[1] for name in list_dirs(spark, path) if name.startswith("run=")]


def ingest_weblog(spark: SparkSession, lines: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Merge raw access-log lines into a request table partitioned by ``run`` and UTC ``day``.

    The lines are parsed once; the parse is stored and feeds both the table and quarantine.

    The write is rebalanced by day: rows of one day go to few tasks, and adaptive execution
    splits a large day over several, so a run writes few files per day.

    Each distinct matched line becomes one request row with a ``run`` id; unmatched and null
    lines go to quarantine with ``line_id``, ``log_file`` and ``value``.
    """
    parsed = stored(_parsed(lines), "ingest_weblog")
    req = _requests(parsed)
    rejected = parsed.filter(~F.col("matched")).select("line_id", "log_file", "value").distinct()
    run = uuid.uuid4().hex
    if path_exists(spark, table_path):
        days = [r["day"] for r in req.select("day").distinct().collect()]
        existing = read_requests(spark, table_path)
        known_days = existing.filter(F.col("day").isin(days) | (F.col("day").isNull() if None in days else F.lit(False)))
        req = req.join(known_days.select("line_id"), "line_id", "left_anti")
    out = req.withColumn("run", F.lit(run)).hint("rebalance", "day")
    out.write.mode("append").partitionBy("run", "day").parquet(table_path)
    write_quarantine(rejected, quarantine_path)
    return read_requests(spark, table_path)


def update_daily_client_traffic(spark: SparkSession, requests_path: str, traffic_path: str) -> DataFrame:
    """Add each not yet counted ingest run's (day, ip) totals to the traffic table.

    Both tables hold one folder per ingest run, so only new runs are read, a rerun finds every run
    counted and adds nothing, and reading sums the runs per (day, ip).
    """
    requests = read_requests(spark, requests_path)
    done = {r for r in _runs(spark, traffic_path) if path_exists(spark, f"{traffic_path}/run={r}/_SUCCESS")}
    for run in _runs(spark, requests_path):
        if run in done:
            continue
        part = daily_client_traffic(requests.filter(F.col("run") == run)).hint("rebalance", "day")
        part.write.mode("overwrite").partitionBy("day").parquet(f"{traffic_path}/run={run}")
    return read_daily_client_traffic(spark, traffic_path)


def read_daily_client_traffic(spark: SparkSession, traffic_path: str) -> DataFrame:
    schema = "ip STRING, n BIGINT, bytes BIGINT, run STRING, day DATE"
    if path_exists(spark, traffic_path):
        t = spark.read.option("basePath", traffic_path).schema(schema).parquet(traffic_path)
    else:
        t = spark.createDataFrame([], schema)
    return t.groupBy("day", "ip").agg(F.sum("n").cast("bigint").alias("n"), F.sum("bytes").cast("bigint").alias("bytes"))


def validation_summary(name: str, flags: DataFrame, ok_col: str = "ok") -> DataFrame:
    """One row per table: input lines, accepted lines and rejected lines.

    ``flags`` holds one row per distinct input line with a boolean ``ok_col``.
    """
    return flags.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col(ok_col)).alias("accepted")).select(
        F.lit(name).alias("table_name"), "rows", "accepted", (F.col("rows") - F.col("accepted")).alias("rejected")
    )


def parse_flags(parsed: Parsed, id_col: str = "line_id") -> DataFrame:
    """``(line_id, ok)`` for every line of a parse whose ids are unique."""
    return parsed.valid.select(id_col, F.lit(True).alias("ok")).unionByName(
        parsed.rejected.select(id_col, F.lit(False).alias("ok"))
    )
