import datetime as dt

from pyspark.sql import functions as F

from kestrel import streaming
from kestrel.operators import logs
from kestrel.operators.ratings import ratings_latest
from kestrel.plans import ingest
from kestrel.plans.tables import DELETED, BatchTable, newest, summed
from kestrel.session import list_dirs
from kestrel.sources.parsers import parse_access_log
from kestrel.sources.tables import SCHEMAS, read_table

# Made-up access-log line template for the tests.
LOG = '{ip} - "u" [{d}/Mar/2026:0{h}:00:00 +0000] "GET /a HTTP/1.1" 200 {b} "r" "ua"'


def _split_write(df, folder, parts):
    """Write ``df`` as ``parts`` separate files so a stream sees several batches."""
    for i in range(parts):
        df.filter(F.pmod(F.xxhash64(*df.columns), F.lit(parts)) == i).coalesce(1).write.mode("append").parquet(folder)


def test_log_rollup_stream_counts_redeliveries_once(spark, tmp_dir):
    rows = [(1, "f", dt.datetime(2026, 3, 1, 1), LOG.format(ip="1.1.1.1", d="01", h=1, b=5)),
            (2, "f", dt.datetime(2026, 3, 1, 1), "junk"),
            (3, "f", dt.datetime(2026, 3, 1, 2), LOG.format(ip="1.1.1.1", d="01", h=2, b=7))]
    df = spark.createDataFrame(rows, SCHEMAS["weblog_lines"])
    src = tmp_dir + "/src"
    df.coalesce(1).write.parquet(src)
    df.filter("line_id = 1").coalesce(1).write.mode("append").parquet(src)
    got = streaming.log_rollup_stream(spark, src, tmp_dir + "/t", tmp_dir + "/cp", max_files_per_trigger=1)
    want = logs.log_rollup(parse_access_log(df).valid)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_hourly_traffic_sets_late_lines_aside(spark, tmp_dir):
    rows = [(1, "f", dt.datetime(2026, 3, 1, 2), LOG.format(ip="1.1.1.1", d="01", h=1, b=5)),
            (2, "f", dt.datetime(2026, 3, 1, 5), LOG.format(ip="1.1.1.1", d="01", h=1, b=6)),
            (3, "f", dt.datetime(2026, 3, 1, 3), LOG.format(ip="1.1.1.1", d="01", h=1, b=7))]
    df = spark.createDataFrame(rows, SCHEMAS["weblog_lines"])
    src = tmp_dir + "/src"
    df.coalesce(1).write.parquet(src)
    got = streaming.hourly_traffic_stream(spark, src, tmp_dir + "/t", tmp_dir + "/late", tmp_dir + "/cp")
    assert [tuple(r) for r in got.collect()] == [(dt.datetime(2026, 3, 1, 1), 2, 12)]
    late = streaming.jobs.late_lines(spark, tmp_dir + "/late").collect()
    assert [(r["line_id"], r["window_start"]) for r in late] == [(2, dt.datetime(2026, 3, 1, 1))]


def test_ratings_stream_matches_batch(spark, data_root, tmp_dir):
    ev = read_table(spark, data_root + "/sf0.001", "ratings")
    src = tmp_dir + "/src"
    _split_write(ev, src, 4)
    got = streaming.ratings_latest_stream(spark, src, tmp_dir + "/t", tmp_dir + "/cp", max_files_per_trigger=1)
    want = ratings_latest(ev)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_ingest_weblog_reruns_add_nothing(spark, data_root, tmp_dir):
    lines = read_table(spark, data_root + "/sf0.001", "weblog_lines")
    t, q = tmp_dir + "/req", tmp_dir + "/quar"
    half = lines.filter(F.col("line_id") % 2 == 0)
    ingest.ingest_weblog(spark, half, t, q)
    ingest.ingest_weblog(spark, lines, t, q)
    table = ingest.ingest_weblog(spark, lines, t, q)
    n_matched = parse_access_log(lines).valid.filter("matched").count()
    assert table.count() == table.select("line_id").distinct().count() == n_matched
    quarantined = spark.read.parquet(q)
    assert quarantined.count() == parse_access_log(lines).valid.filter("NOT matched").count()
    assert set(quarantined.columns) == {"line_id", "log_file", "value"}


def test_daily_traffic_merges_runs(spark, data_root, tmp_dir):
    lines = read_table(spark, data_root + "/sf0.001", "weblog_lines")
    t, q, tr = tmp_dir + "/req", tmp_dir + "/quar", tmp_dir + "/traffic"
    ingest.ingest_weblog(spark, lines.filter(F.col("file_hour") < dt.datetime(2026, 3, 20)), t, q)
    ingest.update_daily_client_traffic(spark, t, tr)
    ingest.ingest_weblog(spark, lines, t, q)
    ingest.update_daily_client_traffic(spark, t, tr)
    got = ingest.update_daily_client_traffic(spark, t, tr)
    want = logs.daily_client_traffic(logs.requests_table(parse_access_log(lines, keep=["log_file", "file_hour"]).valid))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_hourly_traffic_stream_restarts_without_double_counting(spark, tmp_dir):
    rows = [(i, "f", dt.datetime(2026, 3, 1, 2), LOG.format(ip="1.1.1.1", d="01", h=1, b=i)) for i in range(1, 5)]
    df = spark.createDataFrame(rows, SCHEMAS["weblog_lines"])
    src = tmp_dir + "/src"
    df.filter("line_id <= 2").coalesce(1).write.parquet(src)
    args = (spark, src, tmp_dir + "/t", tmp_dir + "/late", tmp_dir + "/cp")
    streaming.hourly_traffic_stream(*args)
    df.filter("line_id >= 2").coalesce(1).write.mode("append").parquet(src)
    got = streaming.hourly_traffic_stream(*args)
    assert [tuple(r) for r in got.collect()] == [(dt.datetime(2026, 3, 1, 1), 4, 10)]


def test_log_rollup_stream_with_bounded_dedupe_state(spark, tmp_dir):
    rows = [(1, "f", dt.datetime(2026, 3, 1, 1), LOG.format(ip="1.1.1.1", d="01", h=1, b=5)),
            (2, "f", dt.datetime(2026, 3, 1, 2), LOG.format(ip="1.1.1.1", d="01", h=2, b=7))]
    df = spark.createDataFrame(rows, SCHEMAS["weblog_lines"])
    src = tmp_dir + "/src"
    df.coalesce(1).write.parquet(src)
    df.coalesce(1).write.mode("append").parquet(src)
    got = streaming.log_rollup_stream(spark, src, tmp_dir + "/t", tmp_dir + "/cp", max_files_per_trigger=1, dedupe_within_hours=6)
    assert [tuple(r)[3:] for r in got.collect()] == [(2, 12)]


def test_traffic_has_one_folder_for_each_run_that_added_requests(spark, data_root, tmp_dir):
    lines = read_table(spark, data_root + "/sf0.001", "weblog_lines")
    t, q, tr = tmp_dir + "/t", tmp_dir + "/q", tmp_dir + "/tr"
    for part in (lines.filter("line_id % 2 = 0"), lines, lines):
        ingest.ingest_weblog(spark, part, t, q)
        ingest.update_daily_client_traffic(spark, t, tr)
    runs = [name for name in list_dirs(spark, t) if name.startswith("run=")]
    assert len(runs) == 2 and runs == [name for name in list_dirs(spark, tr) if name.startswith("run=")]


def test_batches_are_read_as_one_table(spark, tmp_dir):
    schema = f"k BIGINT, n BIGINT, {DELETED} BOOLEAN"
    keyed = BatchTable(spark, tmp_dir + "/keyed", schema, newest(["k"]))
    totals = BatchTable(spark, tmp_dir + "/totals", "k BIGINT, n BIGINT", summed(["k"], ["n"]))
    for i in range(8):
        keyed.write(spark.createDataFrame([(i % 4, i, i == 5), (9, i, False)], schema), i)
        totals.write(spark.createDataFrame([(i % 2, i)], "k BIGINT, n BIGINT"), i)
    assert not keyed.write(spark.createDataFrame([(0, 99, False)], schema), 2)
    assert sorted(map(tuple, keyed.read().collect())) == [(0, 4), (2, 6), (3, 7), (9, 7)]
    assert sorted(map(tuple, totals.read().collect())) == [(0, 12), (1, 16)]
