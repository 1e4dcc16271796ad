"""Restarts after a stop at a bad moment, and inputs at the edge of a rule."""

from __future__ import annotations

import datetime
import os
import re

import pytest
from pyspark.sql import functions as F

from kestrel.functions.vectors import dot, squared_distance
from kestrel.operators.logs import hourly_windows
from kestrel.plans.ingest import ingest_weblog, update_daily_client_traffic
from kestrel.sources.parsers import parse_vectors
from kestrel.sources.tables import SCHEMAS, read_table
from kestrel.streaming.jobs import word_count_stream


def test_vectors_of_another_length_raise(spark):
    for d in (3, 60):
        rows = spark.createDataFrame([([1.0] * (d + 1),)], "v array<double>")
        for f in (dot, squared_distance):
            with pytest.raises(Exception, match=f"{d + 1} elements instead of {d}"):
                rows.select(f("v", [1.0] * d, d)).collect()


def test_stream_restarts_without_its_last_commit(spark, tmp_path):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    source = str(tmp_path / "lines")
    read_table(spark, base, "text_lines").write.parquet(source)
    args = (spark, source, str(tmp_path / "counts"), str(tmp_path / "checkpoint"))
    first = sorted(map(tuple, word_count_stream(*args).collect()))
    commits = [f for f in (tmp_path / "checkpoint" / "commits").iterdir() if re.fullmatch(r"\d+", f.name)]
    last = max(commits, key=lambda f: int(f.name))
    last.unlink()
    (last.parent / f".{last.name}.crc").unlink(missing_ok=True)
    assert sorted(map(tuple, word_count_stream(*args).collect())) == first


def test_ingest_starts_over_a_stopped_first_write(spark, tmp_path):
    for name in ("requests", "rejected"):
        (tmp_path / name / "_temporary").mkdir(parents=True)
    paths = str(tmp_path / "requests"), str(tmp_path / "rejected")
    nothing = spark.createDataFrame([], SCHEMAS["weblog_lines"])
    assert ingest_weblog(spark, nothing, *paths).isEmpty()
    assert update_daily_client_traffic(spark, paths[0], str(tmp_path / "traffic")).isEmpty()
    lines = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "weblog_lines")
    n = ingest_weblog(spark, lines, *paths).count()
    assert n > 0 and ingest_weblog(spark, lines, *paths).count() == n


def test_hour_windows_ignore_the_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        times = spark.sql("select timestamp_ntz'2026-03-08 02:30:00' request_time, timestamp_ntz'2026-03-08 03:00:00' file_hour")
        assert hourly_windows(times).first()["window_start"] == datetime.datetime(2026, 3, 8, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_a_carriage_return_is_no_part_of_a_number(spark):
    lines = spark.createDataFrame([(1, "1 2 3"), (2, "1 2 3\r")], "line_id long, value string")
    assert [r.line_id for r in parse_vectors(lines, 3).valid.select(F.col("line_id")).collect()] == [1]
