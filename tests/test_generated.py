import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.sources import generated as gen


def test_labeled_points_laws(spark):
    rows = spark.range(0, 4000).select(F.col("id").alias("line_id"))
    t = gen.labeled_points_table(rows)
    data = t.collect()
    again = {r["id"]: r["features"] for r in gen.labeled_points_table(rows.repartition(5)).collect()}
    assert all(again[r["id"]] == r["features"] for r in data)
    for label in (-1.0, 1.0):
        x = np.array([r["features"] for r in data if r["label"] == label])
        n = len(x)
        assert np.all(np.abs(x.mean(axis=0) - label * 0.7) < 4 / math.sqrt(n))
        assert np.all(np.abs(x.var(axis=0, ddof=1) - 1) < 6 * math.sqrt(2 / n))
    assert all((r["id"] % 2 == 0) == (r["label"] == -1.0) for r in data)


def test_uniform_points_laws(spark):
    rows = spark.range(0, 3000).select(F.col("id").alias("line_id"))
    x = np.array([r["features"] for r in gen.uniform_points_table(rows).collect()])
    assert x.shape == (3000, 10) and x.min() >= 0 and x.max() < 1000
    assert np.all(np.abs(x.mean(axis=0) - 500) < 1155 / math.sqrt(3000))


def test_same_seed_same_rows_any_layout(spark):
    rows = spark.range(0, 500).select(F.col("id").alias("line_id"))
    a = sorted(map(tuple, gen.uniform_points_table(rows).collect()))
    b = sorted(map(tuple, gen.uniform_points_table(rows.repartition(3)).collect()))
    assert a == b


@pytest.mark.parametrize("e,v", [(200, 100), (50, 8), (56, 8), (0, 3)])
def test_random_edges_exact_distinct_no_loops(spark, e, v):
    edges = [tuple(r) for r in gen.random_edges(spark, e, v).collect()]
    assert len(edges) == e and len(set(edges)) == e
    assert all(s != d and 0 <= s < v and 0 <= d < v for s, d in edges)


def test_random_edges_rejects_too_many(spark):
    with pytest.raises(ValueError):
        gen.random_edges(spark, 7, 2)


def test_key_skewed_payloads(spark):
    rows = spark.range(0, 6000).select(F.lit(0).alias("mapper"), F.col("id").alias("rid"))
    t = gen.key_skewed_payload_table(rows, ["rid"], reducers=2, ratio=5.0, value_size=10)
    keys = [r["key"] for r in t.select("key").collect()]
    assert all(0 <= k < 2000 for k in keys)
    share = sum(1 for k in keys if k % 2 == 0) / len(keys)
    assert abs(share - 5 / 6) < 1.5 / math.sqrt(len(keys))
    assert len(t.select("value").first()[0]) == 10


def test_partition_skewed_counts(spark):
    p = spark.createDataFrame([(m, 1, b"x") for m in [3, 1, 2, 2, 9, 9, 9, 1]], "mapper INT, key INT, value BINARY")
    t = gen.partition_skewed_payload_table(p, value_size=5)
    counts = {r["mapper"]: r["count"] for r in t.groupBy("mapper").count().collect()}
    # 8 rows, 4 mappers, P = 2: the p-th mapper emits floor((p + 1) * 2 / 4) rows.
    assert counts == {2: 1, 3: 1, 9: 2}


def test_keyed_payloads_distinct_keys(spark):
    rows = spark.range(0, 5000).select(F.lit(1).alias("mapper"), F.col("id").alias("rid"))
    t = gen.keyed_payload_table(rows, ["rid"], value_size=100)
    n = t.select("key").distinct().count()
    assert n >= 5000 - 5000**2 / 2**31 - 10
    assert t.agg(F.min(F.length("value")), F.max(F.length("value"))).first() == (100, 100)


def test_low_rank_ratings_have_rank_at_most_ten(spark):
    far = 2**40  # ids keep their values, also beyond 32 bits
    pairs = spark.range(0, 12 * 15).select((F.col("id") % 12 + 1000).alias("item_id"), ((F.col("id") / 12).cast("bigint") + far).alias("user_id"))
    t = gen.low_rank_ratings_table(pairs.unionByName(pairs))
    assert t.dtypes == [("item", "bigint"), ("user", "bigint"), ("rating", "double")] and t.count() == 12 * 15
    m = np.zeros((12, 15))
    for r in t.collect():
        m[r["item"] - 1000, r["user"] - far] = r["rating"]
    s = np.linalg.svd(m, compute_uv=False)
    assert s[10] / s[0] < 1e-9
    assert abs(m.mean() - 2.5) < 0.7


def test_link_graph_size_counts_the_names_of_parsed_links(spark):
    # Leading white space makes the first name empty: the names are "", a, b, c and d.
    lines = spark.createDataFrame([(0, " a b"), (1, "a"), (2, "b a"), (3, "c\t d x"), (4, "  ")], "line_id BIGINT, value STRING")
    assert gen.link_graph_size(lines) == (5, 5)
