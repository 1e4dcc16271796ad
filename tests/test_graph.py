import pytest
from pyspark.sql import functions as F

from kestrel.operators import graph
from kestrel.operators.split_rows import split_join
from kestrel.sources.parsers import parse_edges

EDGES = [("a", "b"), ("a", "c"), ("b", "c"), ("c", "a"), ("c", "d"), ("e", "a")]


def _edges(spark, extra=()):
    return spark.createDataFrame(EDGES + list(extra), "src STRING, dst STRING")


@pytest.mark.parametrize(
    "rounds,want",
    [
        (0, {"a": 1.0, "b": 1.0, "c": 1.0, "e": 1.0}),
        (1, {"a": 1.425, "b": 0.575, "c": 1.425, "d": 0.575}),
        (2, {"a": 0.755625, "b": 0.755625, "c": 1.244375, "d": 0.755625}),
    ],
)
def test_pagerank_small_graph(spark, rounds, want):
    got = {r["node"]: r["rank"] for r in graph.pagerank(_edges(spark, [("a", "b")]), rounds).collect()}
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=1e-12)


def test_pagerank_resumes_from_its_state(spark, tmp_dir):
    state = tmp_dir + "/pr"
    graph.pagerank(_edges(spark), 1, state_dir=state)
    resumed = {r["node"]: r["rank"] for r in graph.pagerank(_edges(spark), 2, state_dir=state).collect()}
    fresh = {r["node"]: r["rank"] for r in graph.pagerank(_edges(spark), 2).collect()}
    assert resumed == pytest.approx(fresh)


def test_closure_of_small_graph(spark):
    got = {tuple(r) for r in graph.transitive_closure(_edges(spark, [("a", "b"), (None, "a")])).collect()}
    want = {(s, d) for s in "abce" for d in "abcd"}
    assert got == want


def test_closure_is_transitive_and_idempotent(spark):
    e = spark.range(0, 30).select((F.col("id") % 10).alias("src"), ((F.col("id") * 7 + 3) % 10).alias("dst"))
    c = graph.transitive_closure(e)
    pairs = {tuple(r) for r in c.collect()}
    assert {tuple(r) for r in e.collect()} <= pairs
    for a, b in pairs:
        for b2, d in pairs:
            if b == b2:
                assert (a, d) in pairs
    again = {tuple(r) for r in graph.transitive_closure(c).collect()}
    assert again == pairs


def test_closure_round_limit_raises(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(6)], "src BIGINT, dst BIGINT")
    with pytest.raises(RuntimeError):
        graph.transitive_closure(chain, max_rounds=2).collect()


def test_adjacency_degrees_and_two_hop(spark):
    e = _edges(spark, [("a", "b"), ("d", "d")])
    adj = {r["src"]: (r["neighbors"], r["out_degree"]) for r in graph.adjacency(e).collect()}
    assert adj["a"] == (["b", "c"], 2) and adj["d"] == (["d"], 1)
    deg = {r["node"]: (r["in_degree"], r["out_degree"]) for r in graph.vertex_degrees(e).collect()}
    assert deg["d"] == (2, 1) and deg["e"] == (0, 1) and deg["a"] == (2, 2)
    two = {(r["src"], r["dst"]): r["n_paths"] for r in graph.two_hop_paths(e).collect()}
    assert two[("a", "a")] == 1 and two[("a", "c")] == 1 and two[("c", "d")] == 1


def test_parse_edges_whitespace_rules(spark):
    lines = spark.createDataFrame(
        [(0, "a b"), (1, "a\t\tb extra"), (2, " a b"), (3, "a "), (4, ""), (5, "a b  \t")], "line_id BIGINT, value STRING"
    )
    p = parse_edges(lines)
    got = {r["line_id"]: (r["src"], r["dst"]) for r in p.valid.collect()}
    assert got == {0: ("a", "b"), 1: ("a", "b"), 2: ("", "a"), 5: ("a", "b")}
    assert sorted(r["line_id"] for r in p.rejected.collect()) == [3, 4]


def test_split_heavy_sources_give_the_same_ranks(spark):
    star = [("h", f"t{i}") for i in range(40)] + [(f"t{i}", "h") for i in range(0, 40, 3)] + EDGES
    e = spark.createDataFrame(star, "src STRING, dst STRING")
    plain = {r["node"]: r["rank"] for r in graph.pagerank(e, 3).collect()}
    split = {r["node"]: r["rank"] for r in graph.pagerank(e, 3, split_degree=2).collect()}
    assert split == pytest.approx(plain)


def test_closure_without_broadcast_and_with_split_sources(spark):
    star = [("h", f"t{i}") for i in range(30)] + [("t1", "h"), ("x", "h")] + EDGES
    e = spark.createDataFrame(star, "src STRING, dst STRING")
    want = {tuple(r) for r in graph.transitive_closure(e).collect()}
    got = {tuple(r) for r in graph.transitive_closure(e, split_degree=3).collect()}
    assert got == want and ("x", "t7") in got and ("h", "h") in got
    bucketed = {tuple(r) for r in graph.transitive_closure(e, bucket_known_after=10).collect()}
    assert bucketed == want


def test_two_hop_paths_same_with_split_links(spark):
    star = [("h", f"t{i}") for i in range(20)] + [(f"s{i}", "h") for i in range(5)] + EDGES
    e = spark.createDataFrame(star, "src STRING, dst STRING")
    a = sorted(map(tuple, graph.two_hop_paths(e).collect()))
    b = sorted(map(tuple, graph.two_hop_paths(e, split_degree=3).collect()))
    assert a == b and ("s1", "t3", 1) in a


def test_a_node_with_very_many_links_in_is_spread_over_tasks(spark):
    n = 100_000
    ends = spark.range(n).select(F.col("id").alias("src"), F.lit(-1).cast("bigint").alias("node"))
    onward = spark.createDataFrame([(-1, -2), (-1, -3), (5, 6)], "node BIGINT, dst BIGINT")
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        joined = split_join(ends, onward, "node", (n, 3), split_degree=5_000).withColumn("task", F.spark_partition_id())
        found = joined.groupBy("dst").agg(F.count_distinct("src").alias("n"), F.count_distinct("task").alias("tasks")).collect()
        most = joined.groupBy("task").count().agg(F.max("count")).first()[0]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert {r["dst"]: r["n"] for r in found} == {-2: n, -3: n}
    assert min(r["tasks"] for r in found) >= 4 and most < n
    links = ends.select("src", F.col("node").alias("dst")).unionByName(onward.select(F.col("node").alias("src"), "dst"))
    assert graph.transitive_closure(links, split_degree=5_000).count() == 3 * n + 3
