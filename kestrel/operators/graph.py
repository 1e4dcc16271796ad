"""Link-graph jobs: adjacency, degrees, PageRank, transitive closure and two-hop paths.

Graph state (ranks, reachable pairs) stays distributed. Iterations write each finished
round under the shared state folder and read it back, which bounds plan size and lets a
stopped job resume from its last finished round.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.operators.split_rows import SplitRows, split_join
from kestrel.plans.state import RoundState
from kestrel.session import remove_own_dir, stored


def distinct_links(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Distinct ``(src, dst)`` pairs with both ends present; self-links kept."""
    return (
        edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"))
        .filter(F.col("src").isNotNull() & F.col("dst").isNotNull())
        .distinct()
    )


def adjacency(links: DataFrame) -> DataFrame:
    """Distinct out-neighbours of every source in ascending order, and their number."""
    return (
        distinct_links(links)
        .groupBy("src")
        .agg(F.sort_array(F.collect_list("dst")).alias("neighbors"))
        .select("src", "neighbors", F.size("neighbors").cast("int").alias("out_degree"))
    )


def vertex_degrees(links: DataFrame) -> DataFrame:
    """In- and out-degree over distinct links of every node that appears in one."""
    d = distinct_links(links)
    ends = d.select(
        F.explode(
            F.array(
                F.struct(F.col("src").alias("node"), F.lit(0).alias("i"), F.lit(1).alias("o")),
                F.struct(F.col("dst").alias("node"), F.lit(1).alias("i"), F.lit(0).alias("o")),
            )
        ).alias("e")
    ).select("e.*")
    return ends.groupBy("node").agg(
        F.sum("i").cast("bigint").alias("in_degree"), F.sum("o").cast("bigint").alias("out_degree")
    )


class SplitEdges(SplitRows):
    """Distinct links stored by source, a source with very many links in several parts."""

    def __init__(self, links: DataFrame, root: str, split_degree: int = 100_000, max_heavy: int = 4096):
        super().__init__(distinct_links(links), "src", "dst", root, split_degree, max_heavy)


def _next_ranks(edges: SplitEdges, nodes: DataFrame, ranks: DataFrame, damping: float) -> DataFrame:
    """One PageRank round: every ranked node shares its rank among its targets."""
    share = ranks.join(nodes, "node").select("node", (F.col("rank") * F.col("inv")).alias("share"))
    received = edges.join(share, "node").groupBy("dst").agg(F.sum("share").alias("s"))
    return received.select(
        F.col("dst").alias("node"), (F.lit(1.0 - damping) + F.lit(damping) * F.col("s")).alias("rank")
    )


def pagerank(
    links: DataFrame,
    iterations: int = 10,
    damping: float = 0.85,
    state_dir: str | None = None,
    split_degree: int = 100_000,
) -> DataFrame:
    """Unnormalized PageRank after ``iterations`` rounds, as ``(node, rank)``.

    Only sources start, with rank 1.0. Each round a ranked node sends rank/out-degree along
    each distinct link, and every node that received something gets
    ``(1 - damping) + damping * received``; a node that receives nothing drops out, and so
    do its contributions in later rounds. Passing the ``state_dir`` of a stopped run resumes
    it from its last finished round.

    The links are stored once as :class:`SplitEdges`; each round shuffles only per-node
    rows (rank shares) and the map-side-combined contributions, never the links.
    """
    spark = links.sparkSession
    state = RoundState(spark, "pagerank", state_dir)
    start = state.last_finished()
    if start is not None and start > iterations:
        raise ValueError(f"state in {state.root} already holds {start} rounds, more than {iterations}")
    edges = SplitEdges(links, state.root, split_degree=split_degree)
    nodes = edges.out.select(F.col("src").alias("node"), (F.lit(1.0) / F.col("deg")).alias("inv")).persist()
    try:
        if start is None:
            state.write(0, {"ranks": nodes.select("node", F.lit(1.0).alias("rank"))})
            start = 0
        for k in range(start + 1, iterations + 1):
            state.write(k, {"ranks": _next_ranks(edges, nodes, state.read(k - 1, "ranks"), damping)})
            state.release_before(k)
    finally:
        nodes.unpersist()
        edges.close()
    return state.read(iterations, "ranks")


def pagerank_convergence(links: DataFrame, limit: float = 0.001, damping: float = 0.85) -> DataFrame:
    """``(round, change, total_rank, n_ranked)`` of each PageRank round until the ranks settle.

    ``change`` adds up how far every node's rank moved, a missing rank counting as 0. The last
    round is the first whose change is at most ``limit`` times the total rank.
    """
    spark = links.sparkSession
    state = RoundState(spark, "pagerank_convergence")
    edges = SplitEdges(links, state.root)
    nodes = edges.out.select(F.col("src").alias("node"), (F.lit(1.0) / F.col("deg")).alias("inv")).persist()
    before, after = F.coalesce("before", F.lit(0.0)), F.coalesce("rank", F.lit(0.0))
    rounds = []
    try:
        state.write(0, {"ranks": nodes.select("node", F.lit(1.0).alias("rank"))})
        while not rounds or rounds[-1][1] > limit * rounds[-1][2]:
            k = len(rounds) + 1
            old = state.read(k - 1, "ranks")
            state.write(k, {"ranks": _next_ranks(edges, nodes, old, damping)})
            both = state.read(k, "ranks").join(old.withColumnRenamed("rank", "before"), "node", "full")
            moved = both.agg(F.sum(F.abs(after - before)), F.sum(after), F.count("rank")).first()
            rounds.append((k, moved[0] or 0.0, moved[1] or 0.0, moved[2]))
            state.release_before(k)
    finally:
        nodes.unpersist()
        edges.close()
    return spark.createDataFrame(rounds, "round INT, change DOUBLE, total_rank DOUBLE, n_ranked BIGINT")


class KnownPairs:
    """The pairs found so far, appended round by round to one table bucketed by (src, dst).

    New candidate pairs come out of a ``distinct`` that is already hash-partitioned by
    ``(src, dst)``, so the anti-join against the bucketed scan shuffles neither side again;
    only the new pairs are written each round.
    """

    def __init__(self, spark, root: str):
        self.spark = spark
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.name = f"kestrel_pairs_{uuid.uuid4().hex}"
        self.path = f"{root}/pairs-{uuid.uuid4().hex}"
        self.created = False

    def add(self, pairs: DataFrame) -> None:
        out = pairs.select("src", "dst").repartition(self.buckets, "src", "dst")
        w = out.write.bucketBy(self.buckets, "src", "dst").option("path", self.path)
        w.mode("append" if self.created else "errorifexists").saveAsTable(self.name)
        self.created = True

    def table(self) -> DataFrame:
        return self.spark.table(self.name)

    def close(self) -> None:
        if self.created:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")
            remove_own_dir(self.spark, self.path)


def transitive_closure(
    edges: DataFrame,
    src: str = "src",
    dst: str = "dst",
    state_dir: str | None = None,
    max_rounds: int | None = None,
    split_degree: int = 100_000,
    bucket_known_after: int = 5_000_000,
) -> DataFrame:
    """All pairs joined by a path of one or more edges, as distinct ``(src, dst)``.

    Semi-naive evaluation: each round extends only the pairs found in the previous round by
    one edge and keeps those not already known, so every pair is produced from new pairs
    only. A round's new pairs are written as that round's state; the closure is the union
    of all rounds. The loop ends when a round finds nothing; reaching ``max_rounds`` first
    raises rather than returning a partial closure.

    A node with more than ``split_degree`` pairs ending in it, or edges leaving it, is split over
    several tasks (see :func:`~kestrel.operators.split_rows.split_join`).
    Once more than ``bucket_known_after`` pairs are known, they are kept in
    :class:`KnownPairs`, so the anti-join stops reshuffling every known pair each round.
    """
    spark = edges.sparkSession
    state = RoundState(spark, "closure", state_dir)
    known = KnownPairs(spark, state.root)
    try:
        last = state.last_finished()
        if last is None:
            state.write(0, {"delta": distinct_links(edges, src, dst)})
            last = 0
        links = state.read(0, "delta")
        n_links = links.count()
        k = last
        rounds = list(range(0, k + 1))
        n_known = state.read_many(rounds, "delta").count()
        if n_known > bucket_known_after:
            known.add(state.read_many(rounds, "delta"))
        n_last = state.read(k, "delta").count()
        while n_last > 0:
            if max_rounds is not None and k >= max_rounds:
                raise RuntimeError(f"closure not complete after {max_rounds} rounds")
            seen = known.table() if known.created else state.read_many(list(range(0, k + 1)), "delta")
            longer = _one_hop_more(state.read(k, "delta"), links, (n_last, n_links), split_degree)
            fresh = longer.distinct().join(seen, ["src", "dst"], "left_anti")
            k += 1
            state.write(k, {"delta": fresh})
            n_last = state.read(k, "delta").count()
            n_known += n_last
            if known.created:
                known.add(state.read(k, "delta"))
            elif n_known > bucket_known_after:
                known.add(state.read_many(list(range(0, k + 1)), "delta"))
        result = state.read_many(list(range(0, k + 1)), "delta")
    finally:
        known.close()
    return result.select(F.col("src").alias(src), F.col("dst").alias(dst))


def _one_hop_more(pairs: DataFrame, links: DataFrame, sizes: tuple[int, int], split_degree: int) -> DataFrame:
    """``(src, dst)`` for every pair and every link that leaves its end, repeats kept."""
    reached = pairs.select("src", F.col("dst").alias("_via"))
    return split_join(reached, links.select(F.col("src").alias("_via"), "dst"), "_via", sizes, split_degree).select("src", "dst")


def extend_paths(paths: DataFrame, edges: DataFrame) -> DataFrame:
    """Distinct ``(x, z)`` for every path ``(x, y)`` and edge ``(y, z)``: one more hop."""
    e = distinct_links(edges).select(F.col("src").alias("_via"), F.col("dst").alias("_to"))
    p = paths.select("src", "dst")
    return p.join(e, F.col("dst") == F.col("_via")).select("src", F.col("_to").alias("dst")).distinct()


def closure_size(closure: DataFrame) -> DataFrame:
    return closure.agg(F.count(F.lit(1)).alias("n_pairs"))


def reachable_counts(closure: DataFrame, src: str = "src") -> DataFrame:
    """Number of distinct nodes reachable from each node with an out-edge."""
    return closure.groupBy(src).agg(F.count(F.lit(1)).alias("n_reachable"))


def two_hop_paths(
    edges: DataFrame, src: str = "src", dst: str = "dst", split_degree: int = 100_000
) -> DataFrame:
    """Pairs joined by a path of exactly two distinct edges, with the number of middle nodes.

    A middle node with very many edges in or out is split over several tasks.
    """
    e = stored(distinct_links(edges, src, dst), "two_hop")
    n = e.count()
    return _one_hop_more(e, e, (n, n), split_degree).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n_paths"))
