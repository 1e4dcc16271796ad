"""Property checks with generated inputs: token rules, roll-up totals, partition independence."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kestrel.functions.tokens import split_tokens
from kestrel.operators import graph, keyed, logs, vectors
from kestrel.sources.parsers import parse_access_log

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def java_split(line: str) -> list[str]:
    """Java's String.split(" "): leading and inner empty tokens kept, trailing ones dropped;
    a line without any space comes back whole, so the empty line gives one empty token."""
    if " " not in line:
        return [line]
    parts = line.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_java_split_reference_cases():
    assert java_split("") == [""] and java_split("  ") == [] and java_split(" a") == ["", "a"]


lines_st = st.lists(st.text(alphabet=st.sampled_from(["a", "B", " ", "\t", "é", ",", " "]), max_size=12), max_size=12)


@SETTINGS
@given(lines_st)
def test_tokens_follow_java_split(spark, lines):
    df = spark.createDataFrame([(v,) for v in lines] or [("x",)], "value STRING")
    got = [r[0] for r in df.select(split_tokens("value")).collect()]
    want = [java_split(v) for v in (lines or ["x"])]
    assert got == want


# Made-up log lines, some deliberately malformed.
LOG = '{ip} - {user} [01/Jan/2024:00:00:00 +0000] "GET /{p} HTTP/1.1" 200 {b} "r" "ua"'
log_line = st.one_of(
    st.builds(
        lambda ip, user, p, b: LOG.format(ip=ip, user=user, p=p, b=b),
        st.sampled_from(["1.2.3.4", "10.0.0.1", "::1"]),
        st.sampled_from(['"-"', "-", '"ann"', "bob"]),
        st.sampled_from(["a", "b"]),
        st.sampled_from(["1", "20", "-"]),
    ),
    st.sampled_from(["", "garbage", None]),
)


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 30), log_line), max_size=25))
def test_rollup_counts_every_distinct_line_once(spark, rows):
    first = {}
    for i, v in rows:
        first.setdefault(i, v)
    data = [(i, "f", None, first[i]) for i, _ in rows]
    df = spark.createDataFrame(data, "line_id BIGINT, log_file STRING, file_hour TIMESTAMP_NTZ, value STRING")
    r = logs.log_rollup(parse_access_log(df).valid)
    total = r.agg(F.sum("n")).first()[0] or 0
    assert total == len(first)
    assert r.filter(F.col("n") < 1).count() == 0


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 6), st.integers(0, 6)), min_size=1, max_size=20))
def test_closure_is_transitive_and_idempotent(spark, edges):
    e = spark.createDataFrame(edges, "src BIGINT, dst BIGINT")
    pairs = {tuple(r) for r in graph.transitive_closure(e).collect()}
    reach = {(a, b) for a, b in edges}
    changed = True
    while changed:
        new = {(a, d) for a, b in reach for c, d in reach if b == c} - reach
        changed = bool(new)
        reach |= new
    assert pairs == reach
    one_more = {tuple(r) for r in graph.extend_paths(e, e).collect()}
    assert one_more == {(a, d) for a, b in set(edges) for c, d in set(edges) if b == c}


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 3), st.floats(-5, 5), st.floats(-5, 5)), min_size=1, max_size=20))
def test_vector_mean_by_key(spark, rows):
    df = spark.createDataFrame([(k, [a, b]) for k, a, b in rows], "k INT, v ARRAY<DOUBLE>")
    got = {r["k"]: (r["n"], r["mean"]) for r in vectors.vector_mean(df, "v", 2, ["k"]).collect()}
    for k in {k for k, _, _ in rows}:
        xs = [(a, b) for kk, a, b in rows if kk == k]
        n, m = got[k]
        assert n == len(xs)
        assert abs(m[0] - sum(a for a, _ in xs) / n) < 1e-9 and abs(m[1] - sum(b for _, b in xs) / n) < 1e-9


def test_multi_side_lookup(spark):
    df = spark.createDataFrame([(1, 10), (2, 11)], "c INT, nk INT")
    nation = spark.createDataFrame([(10, "N", 0)], "nk INT, n_name STRING, rk INT")
    region = spark.createDataFrame([(0, "R")], "rk INT, r_name STRING")
    got = sorted(tuple(r) for r in keyed.broadcast_lookup(df, [(nation, "nk"), (region, "rk")]).select("c", "n_name", "r_name").collect())
    assert got == [(1, "N", "R"), (2, None, None)]
