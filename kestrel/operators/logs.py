"""Roll-ups and reports over parsed access logs.

Inputs are the ``valid`` side of :func:`kestrel.sources.parsers.parse_access_log`: one row
per distinct line with ``matched`` and the combined-format fields. All reports aggregate
with map-side partial results, so the one client address that sends a tenth of all lines
costs one partial row per task. Lookups aggregate to one row per client before joining.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.logtime import log_time_to_utc
from kestrel.operators.keyed import broadcast_lookup, hit_rate
from kestrel.operators.text import top_n

ANONYMOUS_USER = '"-"'


def _bytes0():
    return F.coalesce(F.col("bytes"), F.lit(0)).cast("bigint")


def log_rollup(parsed: DataFrame) -> DataFrame:
    """Requests and bytes per (ip, user, request line).

    Matched lines of the quoted anonymous user ``"-"``, unmatched lines and null lines share
    the key (null, null, null); a bare ``-`` is an ordinary user. Unmatched lines and null
    byte fields add 0 bytes.
    """
    named = F.col("matched") & (F.col("user") != F.lit(ANONYMOUS_USER))
    keyed = parsed.select(
        F.when(named, F.col("ip")).alias("ip"),
        F.when(named, F.col("user")).alias("user"),
        F.when(named, F.col("request")).alias("request"),
        F.when(F.col("matched"), _bytes0()).otherwise(F.lit(0)).alias("b"),
    )
    return keyed.groupBy("ip", "user", "request").agg(
        F.count(F.lit(1)).alias("n"), F.sum("b").cast("bigint").alias("bytes")
    )


def matched_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("matched"))


def status_counts(parsed: DataFrame) -> DataFrame:
    """Requests and bytes per response status of matched lines."""
    return (
        matched_lines(parsed)
        .groupBy("status")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(_bytes0()).cast("bigint").alias("bytes"))
    )


def error_rate(parsed: DataFrame) -> DataFrame:
    """Matched lines, those with a 5xx status, and their share."""
    return hit_rate(matched_lines(parsed), F.col("status").between(500, 599))


def client_traffic(parsed: DataFrame) -> DataFrame:
    """Requests and bytes per client address of matched lines."""
    return (
        matched_lines(parsed)
        .groupBy("ip")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(_bytes0()).cast("bigint").alias("bytes"))
    )


def top_clients(parsed: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` client addresses with most requests, ties by address text."""
    per_ip = client_traffic(parsed)
    return top_n(per_ip, n, [F.col("n").desc(), F.col("ip").asc()]).select("position", "ip", "n", "bytes")


def rollup_by_owner(parsed: DataFrame, networks: DataFrame) -> DataFrame:
    """Requests, bytes and distinct clients per network owner of the client's /16 prefix.

    Lines are first reduced to one row per client address, so the lookup joins one row per
    client, not per line. Clients whose prefix is unknown form the null owner.
    """
    per_ip = client_traffic(parsed).withColumn("net_prefix", F.substring_index(F.col("ip"), ".", 2))
    owners = networks.select("net_prefix", "owner")
    joined = broadcast_lookup(per_ip, owners, "net_prefix", how="left")
    return joined.groupBy("owner").agg(
        F.sum("n").cast("bigint").alias("n"),
        F.sum("bytes").cast("bigint").alias("bytes"),
        F.count(F.lit(1)).alias("clients"),
    )


def distinct_clients_approx(parsed: DataFrame, lg_k: int = 16) -> DataFrame:
    """Estimated distinct client addresses of matched lines, from mergeable HLL sketches
    (relative standard error about 0.4% at 2^16 buckets)."""
    est = F.hll_sketch_estimate(F.hll_sketch_agg("ip", lg_k))
    return matched_lines(parsed).agg(est.cast("bigint").alias("clients"))


def response_size_quantiles(
    parsed: DataFrame, qs: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of non-null response sizes, rank error at most N / ``accuracy``."""
    vals = matched_lines(parsed).filter(F.col("bytes").isNotNull())
    agg = vals.agg(F.percentile_approx("bytes", list(qs), accuracy).alias("v"))
    qarr = F.array(*[F.lit(float(q)) for q in qs])
    return agg.select(F.posexplode(qarr).alias("i", "q"), "v").select(
        "q", F.get(F.col("v"), F.col("i")).cast("bigint").alias("value")
    )


def with_request_time(parsed: DataFrame) -> DataFrame:
    """Adds ``request_time``: the log time in UTC as TIMESTAMP_NTZ (null if unparseable)."""
    return parsed.withColumn("request_time", log_time_to_utc(F.col("time")))


def requests_table(parsed: DataFrame) -> DataFrame:
    """Matched lines as clean request rows, with UTC request time and arrival metadata."""
    return with_request_time(matched_lines(parsed)).select(
        "line_id", "request_time", "ip", "user", "request", "status", "bytes", "log_file", "file_hour"
    )


def daily_client_traffic(requests: DataFrame) -> DataFrame:
    """Requests and bytes per UTC day and client address."""
    return (
        requests.filter(F.col("request_time").isNotNull())
        .withColumn("day", F.to_date("request_time"))
        .groupBy("day", "ip")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(_bytes0()).cast("bigint").alias("bytes"))
    )


def hourly_windows(requests: DataFrame, late_after_hours: int = 3) -> DataFrame:
    """Adds ``window_start`` (UTC hour of the request) and ``late``: arrival more than
    ``late_after_hours`` after the window start."""
    t = F.col("request_time").cast("timestamp_ntz")
    # From its parts, so the session's time zone has no say.
    ws = F.make_timestamp_ntz(F.year(t), F.month(t), F.day(t), F.hour(t), F.lit(0), F.lit(0))
    return (
        requests.filter(F.col("request_time").isNotNull())
        .withColumn("window_start", ws)
        .withColumn(
            "late", F.col("file_hour") > F.col("window_start") + F.make_dt_interval(F.lit(0), F.lit(late_after_hours))
        )
    )


def hourly_traffic(requests: DataFrame, late_after_hours: int = 3) -> DataFrame:
    """On-time requests and bytes per UTC hour window of request time."""
    return (
        hourly_windows(requests, late_after_hours)
        .filter(~F.col("late"))
        .groupBy("window_start")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(_bytes0()).cast("bigint").alias("bytes"))
    )


def sessions(parsed: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Visits of each client: requests that follow each other within ``gap_minutes``.

    ``gap_minutes`` divides 60. Requests within one clock slot of that length always belong
    together, so they are first summed per client and slot, with map-side partial results. Only
    the slots are then put in order: a busy client has no more of them than the log has hours.
    """
    t = F.col("request_time")
    first = F.struct("request_time", "line_id", "request")
    slots = (
        with_request_time(matched_lines(parsed))
        .filter(t.isNotNull())
        .groupBy("ip", F.to_date(t).alias("day"), F.floor((F.hour(t) * 60 + F.minute(t)) / gap_minutes).alias("slot"))
        .agg(
            F.min(first).alias("first"),
            F.max(t).alias("last"),
            F.count(F.lit(1)).alias("n"),
            F.sum(_bytes0()).alias("bytes"),
        )
    )
    in_order = Window.partitionBy("ip").orderBy("first.request_time")
    gap = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(gap_minutes))
    starts = F.col("first.request_time") > F.lag("last").over(in_order) + gap
    return (
        slots.withColumn("starts", F.coalesce(starts, F.lit(True)).cast("int"))
        .withColumn("session", F.sum("starts").over(in_order))
        .groupBy("ip", "session")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("session_end"),
            F.sum("n").cast("bigint").alias("n"),
            F.sum("bytes").cast("bigint").alias("bytes"),
        )
        .select(
            "ip",
            F.col("first.request_time").alias("session_start"),
            "session_end",
            "n",
            "bytes",
            F.col("first.request").alias("entry_request"),
        )
    )
