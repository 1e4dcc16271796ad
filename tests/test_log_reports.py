"""Log reports on made-up lines, against plain counting: paths, returning clients, recoveries."""

import datetime as dt
import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from kestrel import streaming
from kestrel.operators import log_reports
from kestrel.sources.parsers import parse_access_log
from kestrel.sources.tables import SCHEMAS

START = dt.datetime(2026, 3, 1, 23, 0)
LINE = '{ip} - ann [{t:%d/%b/%Y:%H:%M:%S} +0000] "GET {page} HTTP/1.1" {status} 10 "-" "x"'


@pytest.fixture(scope="module")
def requests():
    """(line_id, ip, seconds, page, status) of a few clients, one of them very busy, with equal times."""
    pick = random.Random(4)
    out = []
    for k in range(900):
        ip = f"10.0.0.{pick.choice([1, 1, 1, 2, 3, 4, 5, 6])}"
        page = pick.choice(["/a", "/b?x=1", "/b", "/c", "/d/e"])
        out.append((k, ip, 60 * pick.randrange(2500), page, pick.choice([200, 200, 304, 404, 500, 503])))
    return out


@pytest.fixture(scope="module")
def lines(spark, requests):
    rows = []
    for k, ip, seconds, page, status in requests:
        t = START + dt.timedelta(seconds=seconds)
        rows.append((k, "f", t.replace(minute=0), LINE.format(ip=ip, t=t, page=page, status=status)))
    return spark.createDataFrame(rows, SCHEMAS["weblog_lines"]).persist()


@pytest.fixture(scope="module")
def parsed(lines):
    return parse_access_log(lines).valid


def _at(seconds):
    return None if seconds is None else START + dt.timedelta(seconds=seconds)


def test_last_success_is_the_latest_earlier_one(parsed, requests):
    want = set()
    for k, ip, t, _, status in requests:
        if status >= 500:
            before = [(u, i) for i, other, u, _, s in requests if other == ip and u < t and s < 400]
            last = max(before, default=(None, None))
            want.add((k, _at(t), last[1], _at(last[0])))
    rows = log_reports.last_success_before_failure(parsed).collect()
    assert {(r.line_id, r.failed_at, r.success_line_id, r.success_at) for r in rows} == want and len(rows) == len(want)


def _recoveries(requests):
    want = set()
    for k, ip, t, _, status in requests:
        if status >= 500:
            after = [(u, i) for i, other, u, _, s in requests if other == ip and t < u <= t + 600 and s < 400]
            first = min(after, default=(None, None))
            want.add((k, _at(t), first[1], _at(first[0])))
    return want


def test_recoveries_do_not_depend_on_arrival_or_restarts(spark, lines, requests, tmp_dir):
    src = tmp_dir + "/src"
    args = (spark, src, tmp_dir + "/t", tmp_dir + "/late", tmp_dir + "/cp")
    for part in (2, 0, 1):  # each part is one file, and every run starts from the checkpoint of the last
        lines.filter(F.col("line_id") % 3 == part).coalesce(1).write.mode("append").parquet(src)
        rows = streaming.failure_recovery_stream(*args).collect()
    assert {(r.line_id, r.failed_at, r.recovery_line_id, r.recovered_at) for r in rows} == _recoveries(requests)
    assert len(rows) == len({r.line_id for r in rows})


def _visits(requests):
    visits = []
    for ip in {r[1] for r in requests}:
        last = None
        for _, _, t, page, _ in sorted((r for r in requests if r[1] == ip), key=lambda r: (r[2], r[0])):
            if last is None or t - last > 1800:
                visits.append([])
            visits[-1].append(page.split("?")[0])
            last = t
    return [v for v in visits if len(v) > 1]


def test_visited_pages_keep_order_repeated_ids_and_half_hour_gaps(spark):
    # Made-up lines: (line_id, client, minutes after 23:00, page).
    asked = [
        (9, 1, 10, "/a"), (8, 1, 10, "/b"), (7, 1, 40, "/c"), (7, 1, 40, "/c"), (7, 1, 40, "/d"), (6, 1, 69, "/a?q"),
        (5, 1, 100, "/alone"), (4, 1, 131, "/x"), (3, 1, 132, "/x"), (2, 2, 10, "/alone"), (2, 3, 29, "/y"), (1, 3, 31, "/z"),
    ]
    values = [(k, LINE.format(ip=f"10.0.0.{c}", t=START + dt.timedelta(minutes=m), page=p, status=200)) for k, c, m, p in asked]
    values += [(10, None), (11, "no request"), (12, values[0][1].replace("Mar", "Foo")), (13, values[-1][1].replace("GET /z HTTP/1.1", "-"))]
    lines = spark.createDataFrame([(k, "f", START, v) for k, v in values], SCHEMAS["weblog_lines"])
    rows = log_reports.visited_pages(parse_access_log(lines).valid).collect()
    assert sorted((r.ip[-1], r.pages) for r in rows) == [("1", ["/b", "/a", "/c", "/d", "/a"]), ("1", ["/x", "/x"]), ("3", ["/y", "/z", ""])]


def test_frequent_paths_equal_counting_all_of_them(parsed, requests):
    visits = _visits([r for r in requests if r[1] != "10.0.0.1"])
    counts = Counter(p for v in visits for p in {q for n in range(2, len(v) + 1) for q in combinations(v, n)})
    want = {" ".join(p): n for p, n in counts.items() if n >= 0.05 * len(visits)}
    found = log_reports.frequent_paths(log_reports.visited_pages(parsed.filter("ip <> '10.0.0.1'")), 0.05).collect()
    assert len(want) > 5 and {r.path: r.visits for r in found} == want
    assert all(r.share == pytest.approx(r.visits / len(visits)) for r in found)


def test_open_sessions_add_up(parsed, requests):
    rows = log_reports.open_sessions(parsed).collect()
    open_at = Counter()
    for ip in {r[1] for r in requests}:
        times = sorted(r[2] // 60 for r in requests if r[1] == ip)
        first = times[0]
        for now, after in zip(times, [*times[1:], None]):
            if after is None or after - now > 30:
                open_at.update(range(first, now + 1))
                first = after
    assert {r.minute: r.open_sessions for r in rows} == {_at(60 * m): n for m, n in open_at.items()}


def test_returning_clients_are_estimated_from_daily_summaries(spark):
    days = [dt.datetime(2026, 3, d) for d in (1, 2, 5)]
    visits = spark.range(60_000).select(
        F.explode(F.lit([0, 1, 2])).alias("d"), F.col("id"), F.concat(F.lit("10."), "id").alias("ip")
    ).filter((F.col("id") + F.col("d") * 7_000) % 30_000 < 20_000)
    spoken = F.element_at(F.lit([f"{d:%d/%b/%Y:%H:%M:%S} +0000" for d in days]), F.col("d") + 1)
    parsed = visits.select(F.lit(True).alias("matched"), "ip", spoken.alias("time"))
    clients = {d: {i for i in range(60_000) if (i + d * 7_000) % 30_000 < 20_000} for d in range(3)}
    half = F.xxhash64("ip") % 2 == 0  # summaries of one day from two runs count as one
    summaries = log_reports.daily_clients(parsed.filter(half)).unionByName(log_reports.daily_clients(parsed.filter(~half)))
    rows = log_reports.client_retention(summaries).collect()
    assert len(rows) == 3
    for row in rows:
        one, two = (clients[[x.date() for x in days].index(d)] for d in (row.day, row.later_day))
        assert row.clients == pytest.approx(len(one), rel=0.03)
        assert abs(row.returned - len(one & two)) <= 0.03 * len(one | two)


def test_no_requests_give_no_rows(spark, lines):
    none = parse_access_log(lines.limit(0)).valid
    networks = spark.createDataFrame([], "net_prefix string, owner string")
    assert log_reports.log_cube(none, networks).count() == 0
    assert log_reports.open_sessions(none).count() == 0
    assert log_reports.last_success_before_failure(none).count() == 0
    assert log_reports.client_retention(log_reports.daily_clients(none)).count() == 0
    assert log_reports.frequent_paths(log_reports.visited_pages(none)).count() == 0
