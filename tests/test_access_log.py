from pyspark.sql import functions as F

from kestrel.functions.logtime import log_time_to_utc
from kestrel.operators import logs
from kestrel.sources.parsers import parse_access_log

# Made-up access-log lines for the tests, including deliberately broken ones.
TEMPLATE = '{ip} - {user} [01/Jan/2024:00:00:00 +0000] "GET /a HTTP/1.1" 200 {b} "r" "ua"'


def _lines(spark, rows):
    data = [(i, "f.log", None, v) for i, v in enumerate(rows)]
    return spark.createDataFrame(data, "line_id BIGINT, log_file STRING, file_hour TIMESTAMP_NTZ, value STRING")


def test_rollup_groups_anonymous_and_unmatched_together(spark):
    rows = [
        TEMPLATE.format(ip="1.2.3.4", user='"ann"', b="10"),
        TEMPLATE.format(ip="1.2.3.4", user='"ann"', b="5"),
        TEMPLATE.format(ip="1.2.3.4", user='"ann"', b="-"),
        TEMPLATE.format(ip="1.2.3.4", user="-", b="7"),
        TEMPLATE.format(ip="1.2.3.4", user='"-"', b="3"),
        TEMPLATE.format(ip="::1", user='"ann"', b="100"),
        "garbage",
        None,
    ]
    parsed = parse_access_log(_lines(spark, rows)).valid
    got = sorted((tuple(r) for r in logs.log_rollup(parsed).collect()), key=repr)
    want = sorted(
        [
            ("1.2.3.4", '"ann"', "GET /a HTTP/1.1", 3, 15),
            ("1.2.3.4", "-", "GET /a HTTP/1.1", 1, 7),
            (None, None, None, 4, 3),
        ],
        key=repr,
    )
    assert got == want


def test_parse_fields_and_rejects(spark):
    rows = [
        '10.0.0.1 id "u" [01/Mar/2026:05:29:15 +0100] "GET /x?a=1 HTTP/1.1" 404 2147483650 "-" "agent x" 0.1 "tail"',
        '10.0.0.1 - - [01/Mar/2026:05:29:15 +0100] "GET / HTTP/1.1" 2000 5 "-" "a"',
        'host.example - - [01/Mar/2026:05:29:15 +0100] "GET / HTTP/1.1" 200 5 "-" "a"',
        '10.0.0.1 - - [01/Mar/2026:05:29:15] "GET / HTTP/1.1" 200 5 "-" "a"',
        ' 10.0.0.1 - - [01/Mar/2026:05:29:15 +0000] "GET / HTTP/1.1" 200 5 "-" "a"',
        '10.0.0.1 - - [01/Mar/2026:05:29:15 +0000] "GET / HTTP/1.1" 200 5 "-" ""',
        '10.0.0.1 - - [01/Mar/2026:05:29:15 +0000] "GET \u0001 HTTP/1.1" 200 5-5 "-" "a"',
    ]
    p = parse_access_log(_lines(spark, rows))
    got = {r["line_id"]: r for r in p.valid.collect()}
    assert got[0]["matched"] and got[0]["user"] == '"u"' and got[0]["ident"] == "id"
    assert got[0]["status"] == 404 and got[0]["bytes"] == 2147483650
    assert got[0]["request"] == "GET /x?a=1 HTTP/1.1" and got[0]["agent"] == "agent x"
    assert [got[i]["matched"] for i in range(1, 6)] == [False] * 5
    assert got[6]["matched"] and got[6]["request"] == "GET \u0001 HTTP/1.1" and got[6]["bytes"] is None
    assert sorted(r["line_id"] for r in p.rejected.collect()) == [1, 2, 3, 4, 5]


def test_duplicate_line_ids_count_once(spark):
    line = TEMPLATE.format(ip="1.2.3.4", user='"ann"', b="10")
    data = [(7, "f", None, line), (7, "f", None, line), (8, "f", None, "bad")]
    df = spark.createDataFrame(data, "line_id BIGINT, log_file STRING, file_hour TIMESTAMP_NTZ, value STRING")
    parsed = parse_access_log(df).valid
    assert parsed.count() == 2
    assert logs.log_rollup(parsed).agg(F.sum("n")).first()[0] == 2


def test_log_time_to_utc_subtracts_the_zone(spark):
    df = spark.createDataFrame(
        [("01/Mar/2026:05:29:15 +0100",), ("28/Feb/2026:23:07:40 -0500",), ("31/Feb/2026:00:00:00 +0000",), ("x",)], "t STRING"
    )
    got = [r[0] for r in df.select(log_time_to_utc("t")).collect()]
    import datetime as dt

    assert got == [dt.datetime(2026, 3, 1, 4, 29, 15), dt.datetime(2026, 3, 1, 4, 7, 40), None, None]


def test_error_rate_is_null_without_lines(spark):
    parsed = parse_access_log(_lines(spark, ["garbage"])).valid
    r = logs.error_rate(parsed).first()
    assert (r["n"], r["hits"], r["estimate"]) == (0, 0, None)
