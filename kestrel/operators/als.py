"""Alternating least squares matrix factorization, with ridge solves per item and per user.

Solving one side builds, for every id, the normal equations (Σ u·uᵀ + λ·n·I) m = Σ r·u
over its ratings. The d(d+1)/2 + d sums of an id are far larger than a rating, so they are not
shuffled: ids are dealt into a few blocks, and the factors of the other side travel once to each
block that needs them (:class:`RatedBlocks`). Only the sums of a hot item, rated by very many users,
are first combined in each task. The final d×d solves run in Python, batched with NumPy inside
``mapInPandas``, one row per id. Factor tables stay distributed; Spark broadcasts one into a join
when its stored size is below the session's limit.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.random import uniform
from kestrel.functions.vectors import dot
from kestrel.operators.split_rows import SplitRows, split_heavy_keys
from kestrel.plans.state import RoundState


def formula_factors(ids: DataFrame, id_col: str, rank: int) -> DataFrame:
    """Deterministic start: element f of id u is 1 + ((u + f) mod 7) / 10."""
    u = F.col(id_col)
    return ids.select(id_col).distinct().select(
        u.alias("id"),
        F.array(*[F.lit(1.0) + F.pmod(u + F.lit(f), F.lit(7)).cast("double") / F.lit(10.0) for f in range(rank)]).alias(
            "factors"
        ),
    )


def random_factors(ids: DataFrame, id_col: str, rank: int, seed: int = 42, stream: str = "factors") -> DataFrame:
    """Seeded start: every element uniform in [0, 1), independent of partitioning."""
    u = F.col(id_col)
    return ids.select(id_col).distinct().select(
        u.alias("id"), F.array(*[uniform(seed, f"{stream}/{f}", u) for f in range(rank)]).alias("factors")
    )


def _solve(sums: np.ndarray, n: np.ndarray, rhs: np.ndarray, squares: np.ndarray, reg: float):
    """Factors that solve each id's normal equations, and the squared error that they leave.

    ``sums`` holds upper triangles of Σ u·uᵀ, ``rhs`` Σ r·u and ``squares`` Σ r². The error follows
    from these sums alone: Σ (r - x·u)² = Σ r² - 2 x·Σ r·u + xᵀ(Σ u·uᵀ)x.
    """
    rank = rhs.shape[1]
    iu, ju = np.triu_indices(rank)
    gram = np.zeros((len(n), rank, rank))
    gram[:, iu, ju] = sums
    gram[:, ju, iu] = sums
    x = np.linalg.solve(gram + reg * n[:, None, None] * np.eye(rank), rhs[..., None])[..., 0]
    error = squares - 2 * (x * rhs).sum(axis=1) + np.einsum("ki,kij,kj->k", x, gram, x)
    return x, np.maximum(error, 0.0)


def _solver(rank: int, reg: float, id_name: str):
    a_cols = [f"a{k}" for k in range(rank * (rank + 1) // 2)]
    b_cols = [f"b{i}" for i in range(rank)]

    def solve(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            sums, rhs = pdf[a_cols].to_numpy(dtype=np.float64), pdf[b_cols].to_numpy(dtype=np.float64)
            x, error = _solve(sums, pdf["n"].to_numpy(), rhs, pdf["squares"].to_numpy(dtype=np.float64), reg)
            yield pd.DataFrame({id_name: pdf[id_name], "factors": list(x), "n": pdf["n"], "error": error})

    return solve


# Largest rank solved from built-in sums; past it the sums are accumulated in NumPy.
BUILTIN_RANK_LIMIT = 12

# Ids a task accumulates before it emits its partial sums and starts afresh.
PARTIAL_FLUSH_IDS = 50_000


def _partial_sums(rank: int, target: str, rating: str, flush: int = PARTIAL_FLUSH_IDS):
    """Per task: partial (n, Σ u·uᵀ upper triangle, Σ r·u and Σ r²) for each id it sees, bounded in size."""
    iu, ju = np.triu_indices(rank)

    def run(batches):
        acc_ids: dict = {}
        n_l: list = []
        a_l: list = []
        b_l: list = []

        def emit():
            if acc_ids:
                yield pd.DataFrame(
                    {target: list(acc_ids.keys()), "n": n_l, "a": [list(x) for x in a_l], "b": [list(x) for x in b_l]}
                )

        for pdf in batches:
            if pdf.empty:
                continue
            codes, uniq = pd.factorize(pdf[target])
            u = np.stack(pdf["_u"].to_numpy()).astype(np.float64)
            r = pdf[rating].to_numpy(dtype=np.float64)
            g = len(uniq)
            gram = np.zeros((g, len(iu)))
            rhs = np.zeros((g, rank + 1))
            ur = np.column_stack([u, r])
            for s0 in range(0, len(codes), 1024):
                uu = u[s0 : s0 + 1024]
                np.add.at(gram, codes[s0 : s0 + 1024], uu[:, iu] * uu[:, ju])
                np.add.at(rhs, codes[s0 : s0 + 1024], ur[s0 : s0 + 1024] * r[s0 : s0 + 1024, None])
            counts = np.bincount(codes, minlength=g)
            for k, key in enumerate(uniq):
                pos = acc_ids.get(key)
                if pos is None:
                    acc_ids[key] = len(n_l)
                    n_l.append(int(counts[k]))
                    a_l.append(gram[k].copy())
                    b_l.append(rhs[k].copy())
                else:
                    n_l[pos] += int(counts[k])
                    a_l[pos] += gram[k]
                    b_l[pos] += rhs[k]
            if len(acc_ids) >= flush:
                yield from emit()
                acc_ids, n_l, a_l, b_l = {}, [], [], []
        yield from emit()

    return run


def _merge_and_solve(rank: int, reg: float, target: str):
    """Per task after the shuffle by id: add up each id's partial sums, then solve."""

    def run(batches):
        acc: dict = {}
        for pdf in batches:
            for key, n, a, b in zip(pdf[target], pdf["n"], pdf["a"], pdf["b"]):
                cur = acc.get(key)
                if cur is None:
                    acc[key] = [int(n), np.asarray(a, dtype=np.float64).copy(), np.asarray(b, dtype=np.float64).copy()]
                else:
                    cur[0] += int(n)
                    cur[1] += a
                    cur[2] += b
        if not acc:
            return
        keys = list(acc.keys())
        ns = np.array([acc[k][0] for k in keys], dtype=np.float64)
        up = np.stack([acc[k][1] for k in keys])
        rhs = np.stack([acc[k][2] for k in keys])
        x, error = _solve(up, ns, rhs[:, :rank], rhs[:, rank], reg)
        yield pd.DataFrame({target: keys, "factors": list(x), "n": ns.astype(np.int64), "error": error})

    return run


def solve_joined(
    joined: DataFrame, target: str, rank: int, reg: float, rating: str = "rating", within: Sequence[str] = ()
) -> DataFrame:
    """New factors of every ``target`` id: ``(id, factors, n, error)``.

    ``joined`` holds each rating with the factors of its other side in ``_u``. ``n`` counts an id's
    ratings and ``error`` sums their squared errors under the new factors. Columns ``within`` have one
    value for each id; rows already partitioned by them are added up where they are.

    Up to ``BUILTIN_RANK_LIMIT`` the normal equations are built-in sums; above it each task
    accumulates partial sums per id in NumPy (at most one partial row per id per task, so a
    hot id never gathers its ratings in one place), and the partials are shuffled by id,
    added up and solved.
    """
    id_type = joined.schema[target].dataType.simpleString()
    solved_schema = f"{target} {id_type}, factors ARRAY<DOUBLE>, n BIGINT, error DOUBLE"
    if rank > BUILTIN_RANK_LIMIT:
        partial_schema = f"{target} {id_type}, n BIGINT, a ARRAY<DOUBLE>, b ARRAY<DOUBLE>"
        partial = _partial_sums(rank, target, rating, PARTIAL_FLUSH_IDS)
        parts = joined.select(target, rating, "_u").mapInPandas(partial, partial_schema)
        solved = parts.repartition(target).mapInPandas(_merge_and_solve(rank, reg, target), solved_schema)
    else:
        u = [F.col("_u").getItem(i) for i in range(rank)]
        r = F.col(rating)
        iu, ju = np.triu_indices(rank)
        aggs = [F.count(F.lit(1)).alias("n"), F.sum(r * r).cast("double").alias("squares")]
        aggs += [F.sum(u[i] * u[j]).alias(f"a{k}") for k, (i, j) in enumerate(zip(iu, ju))]
        aggs += [F.sum(r * u[i]).alias(f"b{i}") for i in range(rank)]
        solved = joined.groupBy(*within, target).agg(*aggs).mapInPandas(_solver(rank, reg, target), solved_schema)
    return solved.withColumnRenamed(target, "id")


# Ratings and ids that one block holds on average, at most.
BLOCK_RATINGS = 4_000_000
BLOCK_IDS = 200_000


class RatedBlocks:
    """Ratings stored by ``source``, ready to solve the factors of every ``target`` id.

    The ``target`` ids are dealt into blocks. A stored row holds all ratings of one source id in one
    block, so its factors travel once for all of them, and each block then adds up its own ids. A
    target with more than ``split_degree`` ratings belongs to no block; its ratings are stored
    singly and their sums combined in each task.
    """

    def __init__(self, ratings: DataFrame, source: str, target: str, rating: str, root: str, split_degree: int):
        self.target, self.rating = target, rating
        counts = ratings.groupBy(target).agg(F.count(F.lit(1)).alias("deg")).persist()
        n_ids, total = counts.agg(F.count(F.lit(1)), F.coalesce(F.sum("deg"), F.lit(0))).first()
        heavy = split_heavy_keys(counts, target, total, split_degree=split_degree).select(target)
        some_heavy = not heavy.isEmpty()
        cores = ratings.sparkSession.sparkContext.defaultParallelism
        self.blocks = max(cores, total // BLOCK_RATINGS + 1, n_ids // BLOCK_IDS + 1)
        block = F.pmod(F.xxhash64(target), F.lit(self.blocks)).cast("int").alias("block")

        def gather(rows: DataFrame) -> DataFrame:
            rated = F.collect_list(F.struct(target, rating)).alias("rated")
            return rows.groupBy(source, "salt", block).agg(rated).select(
                source, "salt", "block", F.col(f"rated.{target}").alias("ids"), F.col(f"rated.{rating}").alias("values")
            )

        self.stored: list[SplitRows] = []
        try:
            light = ratings.join(F.broadcast(heavy), target, "left_anti") if some_heavy else ratings
            self.stored.append(SplitRows(light, source, target, root, split_degree, gather=gather))
            if some_heavy:
                hot = ratings.join(F.broadcast(heavy), target, "left_semi")
                self.stored.append(SplitRows(hot, source, target, root, split_degree))
        except BaseException:
            self.close()
            raise
        finally:
            counts.unpersist()

    def solve(self, fixed: DataFrame, rank: int, reg: float) -> DataFrame:
        """``(id, factors, n, error)`` of every target against the ``fixed`` factors of the sources."""
        known = fixed.select("id", F.col("factors").alias("_u"))
        in_blocks = self.stored[0].join(known, "id").select("block", "ids", "values", "_u")
        each = F.explode(F.arrays_zip("ids", "values")).alias("one")
        rated = in_blocks.repartitionById(self.blocks, "block").select("block", "_u", each).select(
            "block", "_u", F.col("one.ids").alias(self.target), F.col("one.values").alias(self.rating)
        )
        solved = solve_joined(rated, self.target, rank, reg, self.rating, within=["block"])
        for hot in self.stored[1:]:
            solved = solved.unionByName(solve_joined(hot.join(known, "id"), self.target, rank, reg, self.rating))
        return solved

    def close(self) -> None:
        for rows in self.stored:
            rows.close()


def solve_side(
    ratings: DataFrame, fixed: DataFrame, target: str, other: str, rank: int, reg: float, rating: str = "rating"
) -> DataFrame:
    """New factors ``(id, factors)`` of every ``target`` id against the ``fixed`` other side."""
    f = fixed.select(F.col("id").alias(other), F.col("factors").alias("_u"))
    joined = ratings.select(target, other, rating).join(f, other)
    return solve_joined(joined, target, rank, reg, rating).select("id", "factors")


def predict(
    pairs: DataFrame,
    items: DataFrame,
    users: DataFrame,
    item: str = "item_id",
    user: str = "user_id",
    rank: int | None = None,
) -> DataFrame:
    """Adds ``prediction``, the dot product of the pair's item and user factors."""
    if rank is None:
        rank = len(items.select("factors").first()[0])
    it = items.select(F.col("id").alias(item), F.col("factors").alias("_m"))
    us = users.select(F.col("id").alias(user), F.col("factors").alias("_u"))
    j = pairs.join(it, item).join(us, user)
    return j.withColumn("prediction", dot(F.col("_m"), F.col("_u"), rank)).drop("_m", "_u")


def rmse(
    ratings: DataFrame,
    items: DataFrame,
    users: DataFrame,
    item: str = "item_id",
    user: str = "user_id",
    rating: str = "rating",
    rank: int | None = None,
) -> float:
    """Root mean squared error of the factors over the rated pairs."""
    p = predict(ratings.select(item, user, rating), items, users, item, user, rank)
    err = F.col(rating) - F.col("prediction")
    return float(p.agg(F.sqrt(F.avg(err * err))).first()[0])


@dataclass
class AlsResult:
    items: DataFrame
    users: DataFrame
    rmse: list[tuple[int, float]]


def als(
    ratings: DataFrame,
    rank: int = 10,
    iterations: int = 5,
    reg: float = 0.01,
    init_users: DataFrame | None = None,
    item: str = "item_id",
    user: str = "user_id",
    rating: str = "rating",
    state_dir: str | None = None,
    split_degree: int = 100_000,
) -> AlsResult:
    """``iterations`` ALS rounds: items against the users, then users against the new items.

    Starting user factors default to :func:`formula_factors`. Every round's factors and the
    error so far are written under the state folder; passing the ``state_dir`` of a stopped
    run resumes from its last finished round.

    The ratings are stored once by user and once by item, as :class:`RatedBlocks`. A half round
    joins the factors of one side to the copy stored by it. The error of a round comes out of its
    second half and needs no pass of its own.
    """
    spark = ratings.sparkSession
    state = RoundState(spark, "als", state_dir)
    last = state.last_finished()
    if last is not None and last > iterations:
        raise ValueError(f"state in {state.root} already holds {last} rounds, more than {iterations}")
    r = ratings.select(item, user, rating).filter(F.col(rating).isNotNull()).persist()
    sides: list[RatedBlocks] = []
    try:
        if last is None:
            start = init_users if init_users is not None else formula_factors(r, user, rank)
            state.write(0, {"users": start})
            last = 0
        if last < iterations:
            for source, target in ((user, item), (item, user)):
                sides.append(RatedBlocks(r, source, target, rating, state.root, split_degree))
        history = [] if last == 0 else [(int(x["round"]), float(x["rmse"])) for x in state.read(last, "rmse").collect()]

        for k in range(last + 1, iterations + 1):
            by_user, by_item = sides
            items = state.write_table(k, "items", by_user.solve(state.read(k - 1, "users"), rank, reg))
            users = state.write_table(k, "users", by_item.solve(items, rank, reg))
            history.append((k, users.agg(F.sqrt(F.sum("error") / F.sum("n"))).first()[0]))
            state.write_table(k, "rmse", spark.createDataFrame(history, "round INT, rmse DOUBLE"))
            state.mark_done(k)
    finally:
        for side in sides:
            side.close()
        r.unpersist()
    items = state.read(iterations, "items").select("id", "factors") if iterations > 0 else None
    return AlsResult(items, state.read(iterations, "users").select("id", "factors"), sorted(history))


def factors_table(result: AlsResult) -> DataFrame:
    """Item and user factors in one table ``(side, id, factors)``."""
    return result.items.select(F.lit("item").alias("side"), F.col("id").cast("bigint"), "factors").unionByName(
        result.users.select(F.lit("user").alias("side"), F.col("id").cast("bigint"), "factors")
    )


def rmse_frame(spark, history: list[tuple[int, float]]) -> DataFrame:
    return spark.createDataFrame(history, "round INT, rmse DOUBLE")


def library_als_rmse(
    ratings: DataFrame,
    rank: int = 10,
    iterations: int = 5,
    reg: float = 0.01,
    seed: int = 42,
    item: str = "item_id",
    user: str = "user_id",
    rating: str = "rating",
) -> DataFrame:
    """Spark ML's ALS on the ratings, and its error over all rated pairs ``(n, rmse)``.

    Spark ML needs 32-bit ids, so items and users are first numbered densely.
    """
    from pyspark.ml.recommendation import ALS

    from kestrel.operators.keyed import dense_index

    r = ratings.select(item, user, rating).filter(F.col(rating).isNotNull())
    items = dense_index(r, item, "_i")
    users = dense_index(r, user, "_u")
    data = r.join(items, item).join(users, user).select(
        F.col("_i").cast("int").alias("_i"), F.col("_u").cast("int").alias("_u"), F.col(rating).alias("_r")
    ).persist()
    try:
        model = ALS(
            rank=rank, maxIter=iterations, regParam=reg, seed=seed, userCol="_u", itemCol="_i", ratingCol="_r",
            coldStartStrategy="nan",
        ).fit(data)
        pred = model.transform(data)
        err = F.col("_r") - F.col("prediction")
        out = pred.agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(err * err)).alias("rmse"))
        row = out.first()
    finally:
        data.unpersist()
    return ratings.sparkSession.createDataFrame([(int(row["n"]), float(row["rmse"]))], "n BIGINT, rmse DOUBLE")


def choose_penalty(
    ratings: DataFrame, held_out: Column, penalties: Sequence[float], rank: int = 10, iterations: int = 5
) -> DataFrame:
    """Error on the ``held_out`` ratings after fitting to the others, for each ridge penalty.

    Pairs whose item or user has no other rating cannot be scored. ``best`` marks the least
    error, a tie going to the smaller penalty.
    """
    spark = ratings.sparkSession
    train, test = ratings.filter(~held_out), ratings.filter(held_out)
    n_test = test.count()
    tried = []
    for penalty in sorted(penalties):
        fit = als(train, rank, iterations, penalty)
        error = F.col("rating") - F.col("prediction")
        scored = predict(test, fit.items, fit.users, rank=rank)
        n, rmse_ = scored.agg(F.count(F.lit(1)), F.sqrt(F.avg(error * error))).first()
        tried.append((penalty, n_test, n, rmse_))
    best = min((t for t in tried if t[3] is not None), key=lambda t: t[3], default=None)
    schema = "lambda DOUBLE, n_test BIGINT, n_scored BIGINT, rmse DOUBLE, best BOOLEAN"
    return spark.createDataFrame([(*t, t is best) for t in tried], schema)


# Users and items in one block of the search for recommendations, at most about so many. Every user
# travels once for each block of items and comes back with its best ones, so few blocks save traffic.
BLOCK_SIZE = 65_536

# Predictions that a task holds at a time.
PREDICTIONS_AT_ONCE = 4_000_000


def recommend(ratings: DataFrame, items: DataFrame, users: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` items with the highest prediction that each user has not rated.

    Users and items are dealt into blocks. Each task multiplies one block of users by one of items, a
    few users at a time, leaves out the rated pairs among them and keeps the best ``n`` per user; the
    results of all item blocks are then ranked together.
    """
    cores = ratings.sparkSession.sparkContext.defaultParallelism
    user_blocks = max(users.count() // BLOCK_SIZE + 1, 2 * cores)
    item_blocks = items.count() // BLOCK_SIZE + 1

    def block(name: str, blocks: int) -> Column:
        return F.pmod(F.xxhash64(name), F.lit(blocks))

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<bigint>"))

    # Rows of three kinds meet in a cell; an id that a kind lacks is 0, as nulls would make it a float.
    zero, no_factors = F.lit(0).cast("bigint"), F.lit(None).cast("array<double>")
    of_users = users.select(
        block("id", user_blocks).alias("ub"), every(item_blocks).alias("ib"),
        F.lit("user").alias("kind"), F.col("id").alias("user_id"), zero.alias("item_id"), "factors",
    )
    of_items = items.select(
        every(user_blocks).alias("ub"), block("id", item_blocks).alias("ib"),
        F.lit("item").alias("kind"), zero.alias("user_id"), F.col("id").alias("item_id"), "factors",
    )
    of_ratings = ratings.select(
        block("user_id", user_blocks).alias("ub"), block("item_id", item_blocks).alias("ib"),
        F.lit("rated").alias("kind"), "user_id", "item_id", no_factors.alias("factors"),
    )
    cells = of_users.unionByName(of_items).unionByName(of_ratings)

    def best_of_cell(cell: pd.DataFrame) -> pd.DataFrame:
        user, item, rated = (cell[cell["kind"] == kind] for kind in ("user", "item", "rated"))
        if user.empty or item.empty:
            return pd.DataFrame({"user_id": [], "item_id": [], "prediction": []})
        user_ids, item_ids = user["user_id"].to_numpy(), item["item_id"].to_numpy()
        of_user, of_item = np.stack(user["factors"]), np.stack(item["factors"]).T
        rows = pd.Index(user_ids).get_indexer(rated["user_id"])
        columns = pd.Index(item_ids).get_indexer(rated["item_id"])
        known = np.flatnonzero((rows >= 0) & (columns >= 0))
        known = known[np.argsort(rows[known])]
        rows, columns = rows[known], columns[known]
        step, kept = max(PREDICTIONS_AT_ONCE // len(item_ids), 1), min(n, len(item_ids))
        best, predictions = [], []
        for at in range(0, len(user_ids), step):
            scores = of_user[at : at + step] @ of_item
            first, last = np.searchsorted(rows, [at, at + step])
            scores[rows[first:last] - at, columns[first:last]] = -np.inf
            top = np.argpartition(-scores, kept - 1, axis=1)[:, :kept]
            best.append(item_ids[top].ravel())
            predictions.append(np.take_along_axis(scores, top, axis=1).ravel())
        found = pd.DataFrame({
            "user_id": np.repeat(user_ids, kept),
            "item_id": np.concatenate(best),
            "prediction": np.concatenate(predictions),
        })
        return found[found["prediction"] > -np.inf]

    found = cells.groupBy("ub", "ib").applyInPandas(
        best_of_cell, "user_id BIGINT, item_id BIGINT, prediction DOUBLE"
    )
    order = Window.partitionBy("user_id").orderBy(F.col("prediction").desc(), "item_id")
    return (
        found.withColumn("position", F.row_number().over(order))
        .filter(F.col("position") <= n)
        .select("user_id", "position", "item_id", "prediction")
    )
