import datetime as dt
import random
import re
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from kestrel.operators import keyed
from kestrel.operators.ratings import ratings_latest, similar_items
from kestrel.plans.jobs import upsert_ratings

T1, T2 = dt.datetime(2026, 3, 1, 0, 0, 0), dt.datetime(2026, 3, 2, 0, 0, 0)
SCHEMA = "item_id BIGINT, user_id BIGINT, rating DOUBLE, rated_at TIMESTAMP_NTZ"


def test_latest_rating_rules(spark):
    ev = spark.createDataFrame(
        [
            (1, 1, 3.0, T1), (1, 1, 4.0, T2),
            (1, 2, 2.0, T2), (1, 2, 5.0, T2), (1, 2, None, T2),
            (2, 1, 3.0, T1), (2, 1, None, T2),
            (3, 1, 1.0, T1), (3, 1, 1.0, T1),
        ],
        SCHEMA,
    )
    got = {(r["item_id"], r["user_id"]): r["rating"] for r in ratings_latest(ev).collect()}
    assert got == {(1, 1): 4.0, (1, 2): 5.0, (3, 1): 1.0}


def _similar(rows):
    """{(item, other): (similarity, users)} by plain sums over each user's ratings."""
    squares, by_user, sums = defaultdict(float), defaultdict(list), defaultdict(lambda: [0.0, 0])
    for item, user, rating in rows:
        squares[item] += rating**2
        if user is not None:
            by_user[user].append((item, rating))
    for rated in by_user.values():
        for (i, x), (j, y) in combinations(sorted(rated), 2):
            if i != j and squares[i] and squares[j]:
                sums[i, j][0] += x * y / (squares[i] * squares[j]) ** 0.5
                sums[i, j][1] += 1
    return {pair: tuple(v) for (i, j), v in sums.items() if v[0] > 0 for pair in ((i, j), (j, i))}


def test_similar_items_equal_plain_sums_in_many_blocks_and_in_few(spark):
    pick = random.Random(7)
    rows = [(pick.randrange(30), pick.randrange(40), pick.randrange(1, 11) / 2) for _ in range(500)]  # some pairs come twice
    rows += [(1, None, 2.0), (2, None, 3.0), (77, 5, 0.0), (78, 99, 4.0)]
    ratings = spark.createDataFrame(rows, "item_id BIGINT, user_id BIGINT, rating DOUBLE")
    want = _similar(rows)
    for products_a_task in (100, 1_000_000):
        found = similar_items(ratings, 100, products_a_task=products_a_task).collect()
        assert {(r.item_id, r.other_id): (r.similarity, r.shared_users) for r in found} == {k: pytest.approx(v) for k, v in want.items()}
    assert similar_items(ratings.limit(0)).count() == 0


def test_similar_items_take_more_tasks_as_products_grow(spark):
    def blocks(users):
        ratings = spark.range(users * 20).select((F.col("id") % 20).alias("item_id"), F.floor(F.col("id") / 20).alias("user_id"), F.lit(1.0).alias("rating"))
        plan = similar_items(ratings, products_a_task=1_000)._jdf.queryExecution().executedPlan().toString()
        assert not re.search(r"hashpartitioning\(item_id#\d+L, other_id", plan)
        return int(re.search(r"passthrough\(.*?\), (\d+)\)", plan)[1])

    # 190 products a user
    assert blocks(20) < 10 < 38 <= blocks(200) < 60


def test_upsert_is_idempotent_and_order_free(spark, tmp_dir):
    new = spark.createDataFrame([(1, 1, 4.0, T2), (2, 2, None, T2)], SCHEMA)
    old = spark.createDataFrame([(1, 1, 3.0, T1), (2, 2, 1.0, T1)], SCHEMA)
    t = tmp_dir + "/ratings"
    upsert_ratings(spark, new, t)
    first = sorted(tuple(r) for r in upsert_ratings(spark, old, t).collect())
    again = sorted(tuple(r) for r in upsert_ratings(spark, old, t).collect())
    assert first == again == [(1, 1, 4.0, T2)]


def test_group_values_sort_unsigned_and_keep_duplicates(spark):
    df = spark.createDataFrame(
        [(1, b"\xff"), (1, b"\x01"), (1, b"\x01\x02"), (1, b"\x01"), (2, b"")], "key INT, value BINARY"
    )
    got = {r["key"]: ([bytes(v) for v in r["values"]], r["n"]) for r in keyed.group_values(df).collect()}
    assert got == {1: ([b"\x01", b"\x01", b"\x01\x02", b"\xff"], 4), 2: ([b""], 1)}


def test_group_counts_and_residues(spark):
    df = spark.createDataFrame([(k, b"ab") for k in [-1, 7, 7, 8, 15, None]], "key INT, value BINARY")
    assert keyed.count_groups(df).first()[0] == 5
    sizes = {r["key"]: (r["n"], r["bytes"]) for r in keyed.group_sizes(df).collect()}
    assert sizes[7] == (2, 4) and sizes[None] == (1, 2)
    res = {r["residue"]: (r["n"], r["keys"]) for r in keyed.residue_class_sizes(df.filter(F.col("key").isNotNull())).collect()}
    assert res == {7: (4, 3), 0: (1, 1)}


def test_sample_exact_is_exact_and_layout_free(spark):
    df = spark.range(0, 1000).select(F.col("id").alias("line_id"), F.col("id").cast("string").alias("value"))
    a = {r["line_id"] for r in keyed.sample_exact(df, 100, 42).collect()}
    b = {r["line_id"] for r in keyed.sample_exact(df.repartition(7), 100, 42).collect()}
    assert len(a) == 100 and a == b
    assert keyed.sample_exact(df.limit(5), 100).count() == 5


def test_broadcast_lookup_keeps_every_row(spark):
    left = spark.createDataFrame([(1, 10), (2, None), (3, 99)], "c_custkey BIGINT, c_nationkey INT")
    side = spark.createDataFrame([(10, "X")], "c_nationkey INT, n_name STRING")
    got = sorted(tuple(r) for r in keyed.broadcast_lookup(left, side, "c_nationkey").select("c_custkey", "n_name").collect())
    assert got == [(1, "X"), (2, None), (3, None)]
    plan = keyed.broadcast_lookup(left, side, "c_nationkey")._jdf.queryExecution().executedPlan().toString()
    assert "Broadcast" in plan


def test_dense_index_is_dense(spark):
    df = spark.createDataFrame([(v,) for v in [5, 500000000143, 5, 7, -2]], "x BIGINT")
    idx = sorted(r["index"] for r in keyed.dense_index(df, "x").collect())
    assert idx == [0, 1, 2, 3]
