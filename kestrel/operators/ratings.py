"""Current rating of every (item, user) from a log of rating events."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.operators.split_rows import split_join
from kestrel.operators.text import without_rounding
from kestrel.session import stored

KEYS = ["item_id", "user_id"]


def rating_order(rated_at: str = "rated_at", rating: str = "rating") -> Column:
    """Total order of events of one pair: later time first, then the larger rating, a null
    rating below every number."""
    return F.struct(
        F.col(rated_at).alias("rated_at"),
        F.col(rating).isNotNull().alias("has_rating"),
        F.col(rating).alias("rating"),
    )


def latest_events(events: DataFrame, keys: list[str] = KEYS) -> DataFrame:
    """The winning event of every pair, withdrawn (null) ratings included."""
    return (
        events.groupBy(*keys)
        .agg(F.max(rating_order()).alias("_w"))
        .select(*keys, F.col("_w.rating").alias("rating"), F.col("_w.rated_at").alias("rated_at"))
    )


def ratings_latest(events: DataFrame, keys: list[str] = KEYS) -> DataFrame:
    """Current rating of every pair: the latest event wins, a winning null withdraws the pair."""
    return latest_events(events, keys).filter(F.col("rating").isNotNull())


def pair_block(one: str, other: str, groups: int) -> Column:
    """The number of the block that a pair of ids belongs to, from 0 to groups * (groups + 1) / 2 - 1.

    Ids fall into ``groups``, and each two groups make a block, so an id has pairs in ``groups`` blocks only.
    """
    a, b = (F.pmod(F.xxhash64(c), F.lit(groups)) for c in (one, other))
    high = F.greatest(a, b)
    return (high * (high + 1) / 2 + F.least(a, b)).cast("int")


def similar_items(
    ratings: DataFrame, n: int = 10, split_degree: int = 100_000, products_a_task: int = 1_000_000
) -> DataFrame:
    """The ``n`` items most like each one: ``(item_id, position, other_id, similarity, shared_users)``.

    Similarity is the cosine of two items' ratings over all users. Each pair of items is added up once
    for every user who rated both, and then counts for both items. There are far more such products
    than ratings, so tasks are as many as give each about ``products_a_task`` of them to add up.
    The ratings of a user who rated more than ``split_degree`` items, or has more products than a task
    is to add up, are spread over several tasks.
    """
    rated = stored(ratings.select("item_id", "user_id", "rating"), "similar_items")
    lengths = rated.groupBy("item_id").agg(F.sqrt(F.sum(F.col("rating") * F.col("rating"))).alias("length"))
    unit = stored(
        rated.join(lengths.filter("length > 0"), "item_id").select("user_id", "item_id", (F.col("rating") / F.col("length")).alias("part")),
        "similar_items",
    )
    rated_by_user = F.col("count")
    counts = unit.groupBy("user_id").count().agg(
        F.sum(rated_by_user).alias("rows"), F.sum(rated_by_user * (rated_by_user - 1) / 2).alias("products")
    ).first()
    size = counts["rows"] or 0
    tasks = math.ceil((counts["products"] or 1) / products_a_task)
    groups = math.ceil(math.sqrt(2 * tasks))
    split_degree = min(split_degree, math.isqrt(2 * products_a_task))
    others = unit.select("user_id", F.col("item_id").alias("other_id"), F.col("part").alias("other_part"))
    product = (F.col("part") * F.col("other_part")).alias("product")
    pairs = (
        split_join(unit, others, "user_id", (size, size), split_degree, tasks)
        .filter("item_id < other_id")
        .select(pair_block("item_id", "other_id", groups).alias("block"), "item_id", product, "other_id")
        .repartitionById(groups * (groups + 1) // 2, "block")
        .groupBy("block", "item_id", "other_id")
        .agg(F.sum("product").alias("similarity"), F.count(F.lit(1)).alias("shared_users"))
        .filter("similarity > 0")
    )
    ways = F.array(
        F.struct("item_id", "other_id"), F.struct(F.col("other_id").alias("item_id"), F.col("item_id").alias("other_id"))
    )
    best = Window.partitionBy("item_id").orderBy(without_rounding(F.col("similarity")).desc(), "other_id")
    return (
        pairs.select(F.inline(ways), "similarity", "shared_users")
        .withColumn("position", F.row_number().over(best))
        .filter(F.col("position") <= n)
        .select("item_id", "position", "other_id", "similarity", "shared_users")
    )
