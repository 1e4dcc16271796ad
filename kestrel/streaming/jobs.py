"""Streaming jobs over tables that grow by new Parquet files.

Each job reads its source with the declared schema, keeps progress and operator state in
its checkpoint, and writes every micro-batch to a :class:`~kestrel.plans.tables.BatchTable`
under the batch's own id. A batch that is replayed after a restart finds its folder
committed and writes nothing, so the sink sees every batch exactly once. Jobs run with the
``availableNow`` trigger by default: all data present is processed, then the query stops.

Re-delivered log lines are dropped with streaming de-duplication on ``line_id``. Its state
keeps every id seen, which is what makes the result independent of arrival order; on large
inputs run these jobs with the RocksDB state store provider.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.log_reports import minute_number, recoveries
from kestrel.operators.logs import hourly_windows, log_rollup, requests_table
from kestrel.operators.ratings import rating_order
from kestrel.operators.text import tokens
from kestrel.plans.tables import DELETED, BatchTable, newest, summed
from kestrel.session import is_file
from kestrel.sources.parsers import access_log_columns
from kestrel.sources.tables import SCHEMAS


def read_stream(spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of Parquet files under ``path`` with the table's declared schema.

    A single file is read as the matching file of its folder; new files of that name
    pattern are picked up as they appear.
    """
    r = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return r.option("pathGlobFilter", name).parquet(folder)
    return r.parquet(path)


def _run(df: DataFrame, checkpoint: str, sink, mode: str, available_now: bool = True, name: str | None = None):
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(sink)
    if name:
        w = w.queryName(name)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    q = w.start()
    if available_now:
        q.awaitTermination()
    return q


def word_count_stream(
    spark: SparkSession, source: str, table_path: str, checkpoint: str, max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> DataFrame:
    """Running token counts of streamed text lines, upserted into a table keyed by word."""
    lines = read_stream(spark, source, "text_lines", max_files_per_trigger)
    counts = tokens(lines).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    table = BatchTable(spark, table_path, "word STRING, count BIGINT", newest(["word"]))
    _run(counts, checkpoint, lambda df, bid: table.write(df, bid), "update", available_now)
    return table.read()


def _parsed_log_stream(
    spark: SparkSession,
    source: str,
    max_files_per_trigger: int | None,
    columns: list[str],
    dedupe_within_hours: int | None = None,
) -> DataFrame:
    """Parsed log lines with only ``columns``, each ``line_id`` passed on once across batches.

    By default every id seen is kept in state. With ``dedupe_within_hours``, ids are kept only
    while their file hour is within that many hours of the newest file hour seen, which
    bounds the state; it is exact as long as every copy of a line arrives within that delay.
    """
    lines = read_stream(spark, source, "weblog_lines", max_files_per_trigger)
    wanted = [c for c in columns if c not in ("matched", "file_hour", "log_file")]
    parsed = access_log_columns(lines, fields=wanted).select(
        "line_id", "file_hour", *[c for c in columns if c != "file_hour"]
    )
    if dedupe_within_hours is None:
        out = parsed.dropDuplicates(["line_id"])
    else:
        h = F.col("file_hour")
        arrived = F.make_timestamp(
            F.year(h), F.month(h), F.dayofmonth(h), F.hour(h), F.minute(h), F.second(h), F.lit("UTC")
        )
        out = (
            parsed.withColumn("_arrived", arrived)
            .withWatermark("_arrived", f"{int(dedupe_within_hours)} hours")
            .dropDuplicatesWithinWatermark(["line_id"])
        )
    return out.select("line_id", *columns)


def log_rollup_stream(
    spark: SparkSession, source: str, table_path: str, checkpoint: str, max_files_per_trigger: int | None = None,
    available_now: bool = True, dedupe_within_hours: int | None = None,
) -> DataFrame:
    """The log roll-up kept current as lines arrive, upserted by (ip, user, request)."""
    parsed = _parsed_log_stream(
        spark, source, max_files_per_trigger, ["matched", "ip", "user", "request", "bytes"], dedupe_within_hours
    )
    groups = log_rollup(parsed)
    schema = "ip STRING, user STRING, request STRING, n BIGINT, bytes BIGINT"
    table = BatchTable(spark, table_path, schema, newest(["ip", "user", "request"]))
    _run(groups, checkpoint, lambda df, bid: table.write(df, bid), "update", available_now)
    return table.read()


def hourly_traffic_stream(
    spark: SparkSession,
    source: str,
    table_path: str,
    late_path: str,
    checkpoint: str,
    late_after_hours: int = 3,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    dedupe_within_hours: int | None = None,
) -> DataFrame:
    """On-time requests and bytes per UTC request hour; late lines go to a side table.

    A line is late when it arrived (its file hour) more than ``late_after_hours`` after
    the start of its request-time window. Each batch adds its per-window totals as a delta;
    the result sums the deltas per window.
    """
    parsed = _parsed_log_stream(
        spark, source, max_files_per_trigger,
        ["log_file", "file_hour", "matched", "ip", "user", "time", "request", "status", "bytes"],
        dedupe_within_hours,
    )
    schema = "window_start TIMESTAMP_NTZ, n BIGINT, bytes BIGINT"
    totals = BatchTable(spark, table_path, schema, summed(["window_start"], ["n", "bytes"]))
    late = BatchTable(spark, late_path, "line_id BIGINT, window_start TIMESTAMP_NTZ")

    def sink(df: DataFrame, bid: int) -> None:
        w = hourly_windows(requests_table(df), late_after_hours).persist()
        try:
            on_time = w.filter(~F.col("late")).groupBy("window_start").agg(
                F.count(F.lit(1)).alias("n"), F.sum(F.coalesce("bytes", F.lit(0))).cast("bigint").alias("bytes")
            )
            totals.write(on_time, bid)
            late.write(w.filter(F.col("late")).select("line_id", "window_start"), bid)
        finally:
            w.unpersist()

    _run(parsed, checkpoint, sink, "append", available_now)
    return totals.read()


def failure_recovery_stream(
    spark: SparkSession,
    source: str,
    table_path: str,
    late_path: str,
    checkpoint: str,
    late_after_hours: int = 3,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    dedupe_within_hours: int | None = None,
) -> DataFrame:
    """Every request that ended in a server error, and whether its client got through soon after.

    Failures and successes are kept by the six hours they happened in. A batch looks again at the
    failures of the periods it brings lines for, and of the one before each, because a success may
    arrive before its failure or long after it. The newest answer for a failure counts, so neither the order
    of arrival nor the cut into batches matters. Late lines go to a side table, as in
    :func:`hourly_traffic_stream`.
    """
    parsed = _parsed_log_stream(
        spark, source, max_files_per_trigger,
        ["log_file", "file_hour", "matched", "ip", "user", "time", "request", "status", "bytes"],
        dedupe_within_hours,
    )
    schema = "line_id BIGINT, ip STRING, failed_at TIMESTAMP_NTZ, recovery_line_id BIGINT, recovered_at TIMESTAMP_NTZ"
    answers = BatchTable(spark, f"{table_path}/answers", schema, newest(["line_id"]))
    late = BatchTable(spark, late_path, "line_id BIGINT, window_start TIMESTAMP_NTZ")
    events = f"{table_path}/events"
    ok = F.col("status").between(200, 399)

    def period(time: str) -> Column:
        return F.floor(minute_number(time) / (6 * 60))

    def sink(df: DataFrame, bid: int) -> None:
        w = hourly_windows(requests_table(df), late_after_hours).persist()
        try:
            late.write(w.filter(F.col("late")).select("line_id", "window_start"), bid)
            new = w.filter(~F.col("late") & (ok | F.col("status").between(500, 599)))
            new = new.select("line_id", "ip", "request_time", ok.alias("ok"), period("request_time").alias("period"))
            new.hint("rebalance", "period").write.mode("overwrite").partitionBy("period").parquet(f"{events}/batch={bid}")
            brought = {r["period"] for r in new.select("period").distinct().collect()}
        finally:
            w.unpersist()
        asked = brought | {p - 1 for p in brought}
        known = spark.read.schema(f"{new.drop('period').schema.toDDL()}, batch BIGINT, period BIGINT").parquet(events)
        near = known.filter(F.col("period").isin(asked | {p + 1 for p in asked}))
        answers.write(recoveries(near).filter(period("failed_at").isin(asked)), bid)

    _run(parsed, checkpoint, sink, "append", available_now)
    return answers.read()


def late_lines(spark: SparkSession, late_path: str) -> DataFrame:
    return BatchTable(spark, late_path, "line_id BIGINT, window_start TIMESTAMP_NTZ").read()


def ratings_latest_stream(
    spark: SparkSession, source: str, table_path: str, checkpoint: str, max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> DataFrame:
    """Current rating of every (item, user) as rating events stream in; withdrawals delete."""
    events = read_stream(spark, source, "ratings", max_files_per_trigger)
    winners = events.groupBy("item_id", "user_id").agg(F.max(rating_order()).alias("_w")).select(
        "item_id",
        "user_id",
        F.col("_w.rating").alias("rating"),
        F.col("_w.rated_at").alias("rated_at"),
        F.col("_w.rating").isNull().alias(DELETED),
    )
    schema = f"item_id BIGINT, user_id BIGINT, rating DOUBLE, rated_at TIMESTAMP_NTZ, {DELETED} BOOLEAN"
    table = BatchTable(spark, table_path, schema, newest(["item_id", "user_id"]))
    _run(winners, checkpoint, lambda df, bid: table.write(df, bid), "update", available_now)
    return table.read()
