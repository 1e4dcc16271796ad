"""Seeded synthetic tables sized and keyed by a given input table.

Every generator draws from :mod:`kestrel.functions.random`, hashing the seed with each
row's identity, so the same seed and input give the same rows on any cluster layout, and
all rows are produced in parallel from ``spark.range`` or the input's own rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.random import normal, random_bytes, uniform, uniform_int
from kestrel.functions.vectors import dot
from kestrel.plans.state import RoundState
from kestrel.sources.parsers import parse_edges

KEY_SPACE = 2**31 - 1


def labeled_points_table(rows: DataFrame, id_col: str = "line_id", dim: int = 10, shift: float = 0.7, seed: int = 42) -> DataFrame:
    """Two Gaussian classes: label -1 for even ids, +1 for odd; features N(label × shift, 1)."""
    i = F.col(id_col)
    label = F.when(F.pmod(i, F.lit(2)) == 0, F.lit(-1.0)).otherwise(F.lit(1.0))
    feats = F.array(*[label * F.lit(float(shift)) + normal(seed, f"x{j}", i) for j in range(dim)])
    return rows.select(i.alias("id"), label.alias("label"), feats.alias("features"))


def uniform_points_table(rows: DataFrame, id_col: str = "line_id", dim: int = 10, scale: float = 1000.0, seed: int = 42) -> DataFrame:
    """Points with ``dim`` features uniform in [0, scale)."""
    i = F.col(id_col)
    feats = F.array(*[uniform(seed, f"x{j}", i) * F.lit(float(scale)) for j in range(dim)])
    return rows.select(i.alias("id"), feats.alias("features"))


def low_rank_ratings_table(pairs: DataFrame, item: str = "item_id", user: str = "user_id", rank: int = 10, seed: int = 42) -> DataFrame:
    """Ratings that are exactly the dot product of random rank-``rank`` factors in [0, 1).

    One row per distinct (item, user) pair of the input, with its ids as they are. A factor is drawn
    from its own id, so neither side has to be numbered or joined.
    """
    mf = F.array(*[uniform(seed, f"item/{f}", F.col("item")) for f in range(rank)])
    uf = F.array(*[uniform(seed, f"user/{f}", F.col("user")) for f in range(rank)])
    ids = pairs.select(F.col(item).cast("bigint").alias("item"), F.col(user).cast("bigint").alias("user")).distinct()
    return ids.select("item", "user", dot(mf, uf, rank).alias("rating"))


def keyed_payload_table(rows: DataFrame, ids: list, value_size: int = 1000, seed: int = 42, mapper: str = "mapper") -> DataFrame:
    """One row per input row, keeping its ``mapper``: key uniform in [0, 2^31 - 1), random bytes."""
    idc = [F.col(c) if isinstance(c, str) else c for c in ids]
    return rows.select(
        F.col(mapper).alias("mapper"),
        uniform_int(seed, "key", 0, KEY_SPACE, *idc).cast("int").alias("key"),
        random_bytes(value_size, seed, "value", *idc).alias("value"),
    )


def key_skewed_payload_table(
    rows: DataFrame, ids: list, reducers: int = 2, ratio: float = 5.0, value_size: int = 1000, seed: int = 42, mapper: str = "mapper"
) -> DataFrame:
    """Keys R × a + r, a uniform in [0, 1000); r = 0 with probability ratio / (R + ratio - 1),
    otherwise uniform in 1 … R - 1. One reducer class is overloaded, not one key."""
    idc = [F.col(c) if isinstance(c, str) else c for c in ids]
    p0 = float(ratio) / (reducers + ratio - 1)
    a = uniform_int(seed, "a", 0, 1000, *idc)
    rest = uniform_int(seed, "r", 1, max(reducers, 2), *idc) if reducers > 1 else F.lit(0)
    r = F.when(uniform(seed, "p", *idc) < F.lit(p0), F.lit(0)).otherwise(rest)
    return rows.select(
        F.col(mapper).alias("mapper"),
        (F.lit(reducers) * a + r).cast("int").alias("key"),
        random_bytes(value_size, seed, "value", *idc).alias("value"),
    )


def partition_skewed_payload_table(payloads: DataFrame, value_size: int = 1000, seed: int = 42, mapper: str = "mapper", chunk: int = 65536) -> DataFrame:
    """With M distinct mappers and P = N // M, the p-th mapper in ascending order emits
    floor((p + 1) · P / M) rows. Rows are generated in chunks of at most ``chunk`` ids, so a
    mapper that emits most rows is still spread over many tasks."""
    spark = payloads.sparkSession
    mappers = payloads.select(F.col(mapper).alias("mapper")).filter(F.col("mapper").isNotNull())
    stats = payloads.agg(F.count(F.lit(1)).alias("n"), F.countDistinct(mapper).alias("m")).first()
    n, m = int(stats["n"]), int(stats["m"])
    if m == 0:
        return spark.createDataFrame([], "mapper INT, key INT, value BINARY")
    p_rows = n // m
    from pyspark.sql import Window

    ranked = mappers.distinct().withColumn("p", F.row_number().over(Window.orderBy("mapper")) - 1)
    counts = ranked.select("mapper", F.floor((F.col("p") + 1) * F.lit(p_rows) / F.lit(m)).cast("bigint").alias("c"))
    chunks = counts.filter(F.col("c") > 0).select(
        "mapper", "c", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("c") - 1) / F.lit(chunk)).cast("bigint"))).alias("k")
    )
    spread = chunks.repartition(max(1, int(spark.conf.get("spark.sql.shuffle.partitions"))), "mapper", "k")
    rows = spread.select(
        "mapper",
        F.explode(
            F.sequence(F.col("k") * F.lit(chunk), F.least(F.col("c"), (F.col("k") + 1) * F.lit(chunk)) - 1)
        ).alias("i"),
    )
    return keyed_payload_table(rows, ["mapper", "i"], value_size, seed)


def _draw_edges(slots: DataFrame, n_vertices: int, seed: int) -> DataFrame:
    s, a = F.col("slot"), F.col("attempt")
    src = uniform_int(seed, "src", 0, n_vertices, s, a)
    d = uniform_int(seed, "dst", 0, n_vertices - 1, s, a)
    return slots.select("slot", "attempt", src.alias("src"), d.alias("_d")).select(
        "slot", "attempt", "src", F.when(F.col("_d") >= F.col("src"), F.col("_d") + 1).otherwise(F.col("_d")).alias("dst")
    )


def _sparse_edges(spark: SparkSession, n_edges: int, n_vertices: int, seed: int, max_rounds: int) -> DataFrame:
    """Exactly ``n_edges`` distinct non-loop edges, for up to half of all possible edges.

    Slot i draws an edge; where slots collide, the lowest slot keeps the edge and the others
    draw again, against the edges already kept, until every slot holds a distinct edge.
    """
    state = RoundState(spark, "random_edges")
    pending = spark.range(0, n_edges).select(F.col("id").alias("slot"), F.lit(0).cast("bigint").alias("attempt"))
    kept_rounds: list[int] = []
    k = 0
    while True:
        cand = _draw_edges(pending, n_vertices, seed)
        if kept_rounds:
            cand = cand.join(state.read_many(kept_rounds, "kept").select("src", "dst"), ["src", "dst"], "left_anti")
        winners = cand.groupBy("src", "dst").agg(F.min("slot").alias("slot"))
        state.write(k, {"kept": winners})
        kept_rounds.append(k)
        won = state.read(k, "kept").select("slot")
        losers = pending.join(won, "slot", "left_anti").select("slot", (F.col("attempt") + 1).alias("attempt"))
        state.write_table(k, "pending", losers)
        pending = state.read(k, "pending")
        if pending.limit(1).count() == 0:
            break
        k += 1
        if k >= max_rounds:
            raise RuntimeError(f"could not place {n_edges} distinct edges in {max_rounds} rounds")
    return state.read_many(kept_rounds, "kept").select("src", "dst")


def random_edges(spark: SparkSession, n_edges: int, n_vertices: int, seed: int = 42, max_rounds: int = 500) -> DataFrame:
    """A random directed graph of exactly ``n_edges`` distinct edges without self-loops.

    Asking for more than V·(V−1) edges is an error. Past half of all possible edges, the
    missing edges are drawn instead and every other pair is emitted.
    """
    possible = n_vertices * (n_vertices - 1)
    if n_edges > possible:
        raise ValueError(f"{n_edges} edges requested, but {n_vertices} vertices allow only {possible}")
    if n_edges == 0:
        return spark.createDataFrame([], "src INT, dst INT")
    if 2 * n_edges <= possible:
        out = _sparse_edges(spark, n_edges, n_vertices, seed, max_rounds)
    else:
        missing = possible - n_edges
        idx = spark.range(0, possible)
        v1 = n_vertices - 1
        allp = idx.select(
            (F.col("id") / F.lit(v1)).cast("bigint").alias("src"), F.pmod(F.col("id"), F.lit(v1)).alias("_r")
        ).select("src", F.when(F.col("_r") >= F.col("src"), F.col("_r") + 1).otherwise(F.col("_r")).alias("dst"))
        if missing:
            gone = _sparse_edges(spark, missing, n_vertices, seed, max_rounds)
            allp = allp.join(gone, ["src", "dst"], "left_anti")
        out = allp
    return out.select(F.col("src").cast("int").alias("src"), F.col("dst").cast("int").alias("dst"))


def link_graph_size(links: DataFrame) -> tuple[int, int]:
    """(V, E): distinct page names in the parsed links, and the number of link lines."""
    names = parse_edges(links).valid.select(F.explode(F.array("src", "dst")).alias("name")).distinct()
    return names.count(), links.count()


def random_edges_table(links: DataFrame, seed: int = 42) -> DataFrame:
    """Random graph with as many edges as link lines, over as many vertices as page names."""
    v, e = link_graph_size(links)
    return random_edges(links.sparkSession, e, v, seed)


def row_identity(df: DataFrame) -> list[Column]:
    """Columns that identify each row of a Parquet scan, whatever the partitioning."""
    return [F.col("_metadata.file_name"), F.col("_metadata.row_index")]
