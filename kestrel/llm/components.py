"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.session import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``links`` (a, b).

    In each round every node moves to the neighbour with the smallest hash, or stays where its
    own is smaller, and the links follow. The hash puts the nodes in random order, so a constant
    share of them is left behind each time and the rounds grow with the logarithm of the longest
    path. All state is distributed and each round is written once.
    """
    links = stored(links.select("a", "b").filter("a <> b"), "components")
    moved = None
    while True:
        ends = links.union(links.select("b", "a"))
        smallest = F.min(F.struct(F.xxhash64("b").alias("rank"), F.col("b").alias("node")))
        own = F.struct(F.xxhash64("a").alias("rank"), F.col("a").alias("node"))
        moves = stored(
            ends.groupBy("a")
            .agg(smallest.alias("best"))
            .select(F.col("a").alias("node"), F.least("best", own)["node"].alias("to")),
            "components",
        )
        if moved is None:
            moved = moves
        else:
            further = moves.select(F.col("node").alias("to"), F.col("to").alias("further"))
            moved = stored(
                moved.join(further, "to", "left").select(
                    "node", F.coalesce("further", "to").alias("to")
                ),
                "components",
            )
        from_a = moves.select(F.col("node").alias("a"), F.col("to").alias("new_a"))
        from_b = moves.select(F.col("node").alias("b"), F.col("to").alias("new_b"))
        links = stored(
            links.join(from_a, "a")
            .join(from_b, "b")
            .filter("new_a <> new_b")
            .select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b"))
            .distinct(),
            "components",
        )
        if links.isEmpty():
            break
    names = stored(moved.groupBy("to").agg(F.min("node").alias("component")), "components")
    return moved.join(names, "to").select("node", "component")
