"""Physical-plan checks: no Python in the hot paths, pruned scans, map-side aggregation."""

from kestrel.operators import log_reports, logs
from kestrel.sources.parsers import parse_access_log
from kestrel.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_log_rollup_reads_only_what_it_needs(spark, data_root):
    df = logs.log_rollup(parse_access_log(read_table(spark, data_root + "/sf0.001", "weblog_lines")).valid)
    p = _plan(df)
    assert "Python" not in p
    assert "ReadSchema: struct<line_id:bigint,value:string>" in p


def test_visited_pages_gather_requests_once(spark, data_root):
    df = log_reports.visited_pages(parse_access_log(read_table(spark, data_root + "/sf0.001", "weblog_lines")).valid)
    df.collect()
    assert _plan(df).split("== Initial Plan ==")[0].count("Generate inline(array(struct(request_time") == 1


def test_owner_lookup_broadcasts_the_small_table(spark, data_root):
    d = data_root + "/sf0.001"
    df = logs.rollup_by_owner(parse_access_log(read_table(spark, d, "weblog_lines")).valid, read_table(spark, d, "networks"))
    assert "BroadcastHashJoin" in _plan(df) or "BroadcastExchange" in _plan(df)


def test_split_edges_join_shuffles_only_the_probe_side(spark, tmp_dir):
    from pyspark.sql import functions as F

    from kestrel.operators.graph import SplitEdges

    links = spark.range(0, 2000).select((F.col("id") % 50).alias("src"), (F.col("id") % 97).alias("dst"))
    split = SplitEdges(links, tmp_dir, split_degree=10)
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        probe = spark.range(0, 50).select(F.col("id").alias("node"), F.lit(1.0).alias("x"))
        joined = split.join(probe, "node")
        p = joined._jdf.queryExecution().executedPlan().toString()
        assert "Bucketed: true" in p
        import re

        assert len(re.findall(r"Exchange hashpartitioning\(\w+#\d+L?, salt#\d+", p)) == 1
        assert joined.count() == links.distinct().count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
        split.close()


def test_assignment_and_lookup_do_not_shuffle_the_large_side(spark):
    from pyspark.sql import functions as F

    from kestrel.operators import clustering, keyed

    pts = spark.range(0, 1000).select(F.col("id").alias("line_id"), F.array(F.col("id").cast("double"), F.lit(1.0)).alias("features"))
    p = _plan(clustering.assign_clusters(pts, [[0.0, 0.0], [500.0, 1.0]]))
    assert "Exchange" not in p and "Python" not in p
    side = spark.createDataFrame([(0, "a")], "k BIGINT, name STRING")
    big = spark.range(0, 1000).select((F.col("id") % 3).alias("k"))
    p = _plan(keyed.broadcast_lookup(big, side, "k"))
    assert "BroadcastHashJoin" in p and "Exchange hashpartitioning" not in p
