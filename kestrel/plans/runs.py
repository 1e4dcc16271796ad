"""Entry points for scheduled runs: each takes table paths and output folders.

They read the input with its declared schema, write rejected lines to a quarantine table
when a folder is given, keep resumable state where the job iterates, and save results as
tables. The ``(spark, data_dir)`` jobs in :mod:`kestrel.plans.jobs` call these.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import als as als_ops
from kestrel.operators import clustering as km
from kestrel.operators import graph, log_reports, logistic, logs, text
from kestrel.operators.cluster_count import choose_cluster_count
from kestrel.operators.elastic_net import elastic_net_path
from kestrel.operators.ratings import ratings_latest
from kestrel.plans.ingest import write_quarantine
from kestrel.session import stored
from kestrel.sources.parsers import Parsed, parse_access_log, parse_edges, parse_labeled_points, parse_vectors
from kestrel.sources.tables import SCHEMAS, spread_partitions
from kestrel.sources.text import read_lines


def read_declared(spark: SparkSession, path: str, table: str, spread: bool = True) -> DataFrame:
    """Read a Parquet table with the declared schema of ``table``."""
    df = spark.read.schema(SCHEMAS[table]).parquet(path)
    return spread_partitions(df) if spread else df


def _quarantined(parsed: Parsed, quarantine_path: str | None) -> DataFrame:
    if quarantine_path:
        write_quarantine(parsed.rejected, quarantine_path)
    return parsed.valid


def run_parse_vectors(spark: SparkSession, table: str, quarantine_path: str | None = None, dim: int = 3) -> DataFrame:
    return _quarantined(parse_vectors(read_declared(spark, table, "point_lines"), dim), quarantine_path)


def run_parse_labeled_points(spark: SparkSession, table: str, quarantine_path: str | None = None, dim: int = 10) -> DataFrame:
    return _quarantined(parse_labeled_points(read_declared(spark, table, "labeled_lines"), dim), quarantine_path)


def run_parse_edges(spark: SparkSession, table: str, quarantine_path: str | None = None) -> DataFrame:
    return _quarantined(parse_edges(read_declared(spark, table, "link_lines")), quarantine_path)


def run_parse_access_log(
    spark: SparkSession, table: str, quarantine_path: str | None = None, fields: list[str] | None = None
) -> DataFrame:
    return _quarantined(parse_access_log(read_declared(spark, table, "weblog_lines"), fields=fields), quarantine_path)


def run_log_rollup(spark: SparkSession, table: str, quarantine_path: str | None = None) -> DataFrame:
    """The (ip, user, request) roll-up of a raw access-log table."""
    parsed = run_parse_access_log(spark, table, quarantine_path, ["ip", "user", "request", "bytes"])
    return logs.log_rollup(parsed)


def run_client_retention(spark: SparkSession, table: str, summaries_dir: str) -> DataFrame:
    """Adds one small summary per day of a raw access-log table to ``summaries_dir``, then compares
    all days there. Logs of other days may have been added before; their lines are not read again."""
    parsed = run_parse_access_log(spark, table, fields=["ip", "time"])
    log_reports.daily_clients(parsed).write.mode("append").parquet(summaries_dir)
    return log_reports.client_retention(spark.read.schema("day DATE, clients BINARY").parquet(summaries_dir))


def run_frequent_paths(spark: SparkSession, table: str, least_share: float = 0.02) -> DataFrame:
    """Page sequences found in at least ``least_share`` of the visits of a raw access-log table."""
    parsed = run_parse_access_log(spark, table, fields=["ip", "time", "request"])
    return log_reports.frequent_paths(log_reports.visited_pages(parsed), least_share)


def run_kmeans(
    spark: SparkSession,
    table: str,
    k: int = 3,
    tol: float = 0.001,
    max_iter: int = 100,
    quarantine_path: str | None = None,
) -> km.KMeansResult:
    """k-means over a point-line table, starting from the valid points with the smallest ids."""
    pts = run_parse_vectors(spark, table, quarantine_path)
    return km.kmeans(pts, km.first_points(pts, k), tol, max_iter)


def run_choose_cluster_count(spark: SparkSession, table: str, output_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Tries 2 to 10 clusters on a point-line table; saves the best centres as a table in ``output_dir``."""
    tried, centers = choose_cluster_count(run_parse_vectors(spark, table, quarantine_path))
    if centers is not None:
        centers.write.mode("errorifexists").parquet(output_dir)
    return tried


def run_logistic_regression(
    spark: SparkSession, table: str, iterations: int = 5, quarantine_path: str | None = None, dim: int = 10
) -> DataFrame:
    """Logistic-regression weights from zero over a labelled-line table."""
    pts = run_parse_labeled_points(spark, table, quarantine_path, dim)
    return logistic.weights_frame(spark, logistic.logistic_regression(pts, iterations, [0.0] * dim))


def run_elastic_net_path(
    spark: SparkSession, table: str, quarantine_path: str | None = None, dim: int = 10, steps: int = 20
) -> DataFrame:
    """Elastic-net fits over a labelled-line table; every fifth line judges them."""
    pts = run_parse_labeled_points(spark, table, quarantine_path, dim)
    return elastic_net_path(pts, F.pmod("line_id", F.lit(5)) == 0, dim, steps)


def run_pagerank(
    spark: SparkSession, table: str, iterations: int = 10, state_dir: str | None = None, quarantine_path: str | None = None
) -> DataFrame:
    """PageRank over a link-line table; the same ``state_dir`` resumes a stopped run."""
    return graph.pagerank(run_parse_edges(spark, table, quarantine_path), iterations, state_dir=state_dir)


def run_transitive_closure(
    spark: SparkSession, table: str, state_dir: str | None = None, src: str = "module_id", dst: str = "depends_on"
) -> DataFrame:
    """Closure of an edge table; edges with a null end are dropped; ``state_dir`` resumes."""
    e = spark.read.parquet(table).select(F.col(src).alias("src"), F.col(dst).alias("dst"))
    return graph.transitive_closure(e, state_dir=state_dir)


def run_als(
    spark: SparkSession,
    table: str,
    rank: int = 10,
    iterations: int = 5,
    reg: float = 0.01,
    state_dir: str | None = None,
    output_dir: str | None = None,
) -> als_ops.AlsResult:
    """ALS over the current ratings of a rating-event table.

    The same ``state_dir`` resumes a stopped run; with ``output_dir`` the final item and
    user factors are saved as the tables ``items`` and ``users`` there.
    """
    ratings = ratings_latest(read_declared(spark, table, "ratings", spread=False))
    res = als_ops.als(ratings, rank=rank, iterations=iterations, reg=reg, state_dir=state_dir)
    if output_dir:
        res.items.write.mode("errorifexists").parquet(f"{output_dir}/items")
        res.users.write.mode("errorifexists").parquet(f"{output_dir}/users")
        res = als_ops.AlsResult(
            spark.read.parquet(f"{output_dir}/items"), spark.read.parquet(f"{output_dir}/users"), res.rmse
        )
    return res


def run_choose_penalty(
    spark: SparkSession, table: str, penalties: list[float], output_dir: str, rank: int = 10, iterations: int = 5
) -> DataFrame:
    """Tries each ridge penalty on a fifth of the current ratings, held out of the fit.

    Then refits to all ratings with the best one and saves the factor tables ``items`` and
    ``users`` in ``output_dir``. Returns one row per penalty.
    """
    ratings = stored(ratings_latest(read_declared(spark, table, "ratings", spread=False)), "choose_penalty")
    held_out = F.pmod("item_id", F.lit(5)) == F.pmod("user_id", F.lit(5))
    tried = als_ops.choose_penalty(ratings, held_out, penalties, rank, iterations)
    best = tried.filter("best").first()
    if best is not None:
        fit = als_ops.als(ratings, rank, iterations, best["lambda"])
        fit.items.write.mode("errorifexists").parquet(f"{output_dir}/items")
        fit.users.write.mode("errorifexists").parquet(f"{output_dir}/users")
    return tried


def run_recommend(spark: SparkSession, table: str, factors_dir: str, n: int = 10) -> DataFrame:
    """The best ``n`` unrated items of every user, from saved ``items`` and ``users`` factors."""
    ratings = ratings_latest(read_declared(spark, table, "ratings", spread=False))
    items, users = spark.read.parquet(f"{factors_dir}/items"), spark.read.parquet(f"{factors_dir}/users")
    return als_ops.recommend(ratings, items, users, n)


def word_count_of_text(spark: SparkSession, path: str) -> DataFrame:
    """Token counts of a plain text file or folder."""
    return text.word_count(read_lines(spark, path))


def keywords_of_text(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ``n`` most distinctive words of every plain text file in ``folder``."""
    return text.file_keywords(read_lines(spark, folder), n)


def sessions_of_text(spark: SparkSession, path: str) -> DataFrame:
    """Client sessions of plain access-log files, each line one request."""
    parsed = parse_access_log(read_lines(spark, path), fields=["ip", "time", "request", "bytes"])
    return logs.sessions(parsed.valid)


def pagerank_convergence_of_text(spark: SparkSession, path: str, limit: float = 0.001) -> DataFrame:
    """Rank change per PageRank round over plain text files of ``source target`` lines."""
    return graph.pagerank_convergence(parse_edges(read_lines(spark, path)).valid, limit)
