"""Groups of nodes on common cycles: build order of modules, and the number of reachable pairs.

Every step keeps one row per node or edge and writes it once, so nothing grows faster than the
edge table. Steps repeat as often as the longest path they follow is long.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.operators.graph import distinct_links, transitive_closure
from kestrel.session import stored


#: Size of a stored table up to which each round may send it to all tasks.
BROADCAST_BYTES = 256 * 1024


def _written(df: DataFrame) -> DataFrame:
    """``df`` written once and read back.

    Spark sends a table of some megabytes through the driver to all tasks, which adds up over many
    rounds. Joins of a table larger than BROADCAST_BYTES therefore shuffle both sides.
    """
    table = stored(df, "build_order")
    size = int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    return table.hint("merge") if size > BROADCAST_BYTES else table


def _on_cycles(edges: DataFrame) -> DataFrame:
    """``edges`` without those that lead from a start or to an end of the graph, repeatedly."""
    n, left = -1, edges.count()
    while left not in (0, n):
        sources = edges.select(F.col("src").alias("dst")).distinct()
        targets = edges.select(F.col("dst").alias("src")).distinct()
        inner = edges.join(sources, "dst", "left_semi").join(targets, "src", "left_semi")
        edges = _written(inner.select("src", "dst"))
        n, left = left, edges.count()
    return edges


def _first_ancestors(edges: DataFrame) -> DataFrame:
    """``(node, root)``: of all nodes with a path to ``node``, itself included, that of least hash.

    The hash puts nodes in random order, so that few rounds of grouping are needed.
    """
    nodes = edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    roots = _written(nodes.select("node", F.struct(F.xxhash64("node").alias("h"), "node").alias("root")))
    changed = True
    while changed:
        sent = edges.join(roots.withColumnRenamed("node", "src"), "src").groupBy("dst").agg(F.min("root").alias("new"))
        best = F.least("root", "new")
        roots = _written(
            roots.join(sent.withColumnRenamed("dst", "node"), "node", "left").select(
                "node", best.alias("root"), (best != F.col("root")).alias("changed")
            )
        )
        changed = not roots.filter("changed").isEmpty()
        roots = roots.select("node", "root")
    return roots.select("node", F.col("root.node").alias("root"))


def cycle_groups(edges: DataFrame) -> DataFrame:
    """``(node, group_id)`` of all nodes on a cycle of ``edges`` (src, dst).

    Nodes share a group when each has a path to the other; its id is the smallest of them. Each
    round finds the groups of all first ancestors: the nodes below one that also lead back to it.
    """
    spark = edges.sparkSession
    node_type = edges.schema["src"].dataType.simpleString()
    groups = spark.createDataFrame([], f"node {node_type}, root {node_type}")
    edges = _on_cycles(_written(edges.filter("src <> dst")))
    while not edges.isEmpty():
        roots = _first_ancestors(edges)
        inner = _written(
            edges.join(roots.withColumnRenamed("node", "src"), "src")
            .join(roots.select(F.col("node").alias("dst"), F.col("root").alias("dst_root")), "dst")
            .filter("root = dst_root")
            .select("src", "dst", "root")
        )
        found = new = _written(roots.filter("node = root"))
        while not new.isEmpty():
            back = inner.join(new.select(F.col("node").alias("dst")), "dst").select(F.col("src").alias("node"), "root")
            new = _written(back.distinct().join(found, "node", "left_anti"))
            found = found.union(new)
        found = _written(found)
        groups = groups.union(found)
        rest = inner.join(found.select(F.col("node").alias("src")), "src", "left_anti")
        rest = rest.join(found.select(F.col("node").alias("dst")), "dst", "left_anti")
        edges = _on_cycles(_written(rest.select("src", "dst")))
    ids = groups.groupBy("root").agg(F.min("node").alias("group_id"))
    return _written(groups.join(ids, "root").select("node", "group_id"))


def _collapse(edges: DataFrame, nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(node, group_id)`` of all ``nodes``, one off every cycle being its own group, and the
    distinct edges ``(a, b)`` between groups."""
    grouped = nodes.join(cycle_groups(edges), "node", "left").select(
        "node", F.coalesce("group_id", "node").alias("group_id")
    )
    grouped = _written(grouped)
    between = (
        edges.join(grouped.select(F.col("node").alias("src"), F.col("group_id").alias("a")), "src")
        .join(grouped.select(F.col("node").alias("dst"), F.col("group_id").alias("b")), "dst")
        .filter("a <> b")
        .select("a", "b")
        .distinct()
    )
    return grouped, _written(between)


def count_reachable_pairs(links: DataFrame) -> DataFrame:
    """``n_pairs``: how many pairs (src, dst) a path of one or more ``links`` joins.

    Nodes on common cycles reach the same nodes, so paths are followed between groups of them only,
    and each pair of groups counts for all pairs of their nodes.
    """
    edges = stored(distinct_links(links), "reachable_pairs")
    nodes = edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    grouped, between = _collapse(edges, nodes)
    looped = edges.filter("src = dst").select(F.col("src").alias("node"), F.lit(True).alias("looped"))
    sizes = grouped.join(looped, "node", "left").groupBy("group_id").agg(
        F.count(F.lit(1)).alias("size"), F.count("looped").alias("n_looped")
    )
    sizes = stored(sizes, "reachable_pairs")
    inside = sizes.filter("size > 1 OR n_looped > 0").select((F.col("size") * F.col("size")).alias("n"))
    across = (
        transitive_closure(between, "a", "b")
        .join(sizes.select(F.col("group_id").alias("a"), F.col("size").alias("n_from")), "a")
        .join(sizes.select(F.col("group_id").alias("b"), F.col("size").alias("n_to")), "b")
        .select((F.col("n_from") * F.col("n_to")).alias("n"))
    )
    return inside.union(across).agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_pairs"))


def build_order(modules: DataFrame, src: str = "module_id", dst: str = "depends_on") -> DataFrame:
    """``(module_id, group_id, group_size, stage)`` of every module named in either column.

    A group has stage 0 when it depends on no other, else one more than the highest stage among
    those it depends on.
    """
    edges = _written(distinct_links(modules, src, dst))
    nodes = modules.select(F.explode(F.array(src, dst)).alias("node")).filter("node IS NOT NULL").distinct()
    grouped, between = _collapse(edges, nodes)
    # A group's stage is the number of rounds in which it still waits for another.
    waits = grouped.select("group_id").limit(0)
    while not between.isEmpty():
        waiting = _written(between.select(F.col("a").alias("group_id")).distinct())
        waits = waits.union(waiting)
        between = _written(
            between.join(waiting.withColumnRenamed("group_id", "b"), "b", "left_semi").select("a", "b")
        )
    stages = waits.groupBy("group_id").agg(F.count(F.lit(1)).alias("stage"))
    sizes = grouped.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return (
        grouped.join(sizes, "group_id")
        .join(stages, "group_id", "left")
        .select(
            F.col("node").alias("module_id"),
            "group_id",
            "group_size",
            F.coalesce("stage", F.lit(0)).cast("int").alias("stage"),
        )
    )
