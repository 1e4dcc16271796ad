"""Runnable jobs: each takes a SparkSession and the folder holding the input tables, and
returns its result as a DataFrame.

Jobs that keep state (iterations, streams, merged tables) write it to a fresh folder
under the shared state root (see :mod:`kestrel.session`); the lower-level functions they
call take explicit folders for scheduled runs that resume or merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import als as als_ops
from kestrel.operators import clustering as km
from kestrel.operators import graph, keyed, log_reports, logistic, logs, neighbourhoods, text
from kestrel.operators.build_order import build_order, count_reachable_pairs
from kestrel.operators.ratings import rating_order, ratings_latest, similar_items
from kestrel.operators.vectors import principal_components
from kestrel.plans import ingest, runs
from kestrel.plans.tables import BatchTable, largest
from kestrel.session import fresh_dir
from kestrel.sources import generated as gen
from kestrel.sources.parsers import parse_access_log, parse_edges, parse_labeled_points, parse_vectors
from kestrel.sources.tables import read_table, table_path
from kestrel.sources.text import write_text_lines, pairs_text
from kestrel import streaming

K = 3
TOLERANCE = 0.001
SEED = 42

# Raw text tables whose per-row parsing is CPU-heavy; a scan of few splits is spread out.
LINE_TABLES = {"text_lines", "documents", "weblog_lines", "link_lines", "point_lines", "labeled_lines"}


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name, spread=name in LINE_TABLES)


# ---------------------------------------------------------------- text


def run_word_count(spark: SparkSession, input_path: str, output_dir: str) -> DataFrame:
    """Count tokens of a ``text_lines`` table and write the counts to ``output_dir`` as Parquet."""
    from kestrel.sources.tables import SCHEMAS

    lines = spark.read.schema(SCHEMAS["text_lines"]).parquet(input_path)
    text.word_count(lines).write.mode("errorifexists").parquet(output_dir)
    return spark.read.parquet(output_dir)


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_word_count(spark, table_path(data_dir, "text_lines"), fresh_dir(spark, "word_count") + "/counts")


def word_count_text(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = text.word_count(_read(spark, data_dir, "text_lines"))
    out = fresh_dir(spark, "word_count_text") + "/lines"
    write_text_lines(pairs_text(counts, "word", "count"), out)
    return spark.read.text(out, lineSep="\n")


def word_count_top(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.word_count_top(_read(spark, data_dir, "text_lines"), 10)


def word_count_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.word_count_by_file(_read(spark, data_dir, "text_lines"))


def line_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.line_lengths(_read(spark, data_dir, "text_lines"))


def file_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.file_keywords(_read(spark, data_dir, "text_lines"), 10)


def common_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.common_phrases(_read(spark, data_dir, "text_lines"), 100)


def distinct_words_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.distinct_words_approx(_read(spark, data_dir, "text_lines"))


def top_words_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.top_words_approx(_read(spark, data_dir, "text_lines"), 20)


def documents_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = _read(spark, data_dir, "documents").select("text")
    return text.word_count(text.document_lines(docs))


def word_count_streaming(spark: SparkSession, data_dir: str) -> DataFrame:
    d = fresh_dir(spark, "word_count_streaming")
    return streaming.word_count_stream(spark, table_path(data_dir, "text_lines"), d + "/table", d + "/checkpoint")


# ---------------------------------------------------------------- access logs


def _weblog(spark: SparkSession, data_dir: str, fields=None, keep=None):
    return parse_access_log(_read(spark, data_dir, "weblog_lines"), keep=keep, fields=fields)


def parse_access_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    q = fresh_dir(spark, "parse_access_log") + "/quarantine"
    return runs.run_parse_access_log(spark, table_path(data_dir, "weblog_lines"), q)


def log_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.run_log_rollup(spark, table_path(data_dir, "weblog_lines"))


def log_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.status_counts(_weblog(spark, data_dir, ["status", "bytes"]).valid)


def log_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.error_rate(_weblog(spark, data_dir, ["status"]).valid)


def top_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.top_clients(_weblog(spark, data_dir, ["ip", "bytes"]).valid, 10)


def log_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.sessions(_weblog(spark, data_dir, ["ip", "time", "request", "bytes"]).valid)


def log_rollup_by_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.rollup_by_owner(_weblog(spark, data_dir, ["ip", "bytes"]).valid, _read(spark, data_dir, "networks"))


def log_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = _weblog(spark, data_dir, ["ip", "time", "status", "bytes"]).valid
    return log_reports.log_cube(parsed, _read(spark, data_dir, "networks"))


def open_sessions_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_reports.open_sessions(_weblog(spark, data_dir, ["ip", "time", "request", "bytes"]).valid)


def failure_last_success(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_reports.last_success_before_failure(_weblog(spark, data_dir, ["ip", "time", "request", "status"]).valid)


def client_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    d = fresh_dir(spark, "client_retention") + "/days"
    return runs.run_client_retention(spark, table_path(data_dir, "weblog_lines"), d)


def frequent_page_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.run_frequent_paths(spark, table_path(data_dir, "weblog_lines"), 0.02)


def distinct_clients_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.distinct_clients_approx(_weblog(spark, data_dir, ["ip"]).valid)


def response_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.response_size_quantiles(_weblog(spark, data_dir, ["bytes"]).valid)


def ingest_weblog(spark: SparkSession, data_dir: str) -> DataFrame:
    d = fresh_dir(spark, "ingest_weblog")
    t = ingest.ingest_weblog(spark, _read(spark, data_dir, "weblog_lines"), d + "/requests", d + "/quarantine")
    return t.select(*ingest.REQUEST_COLUMNS)


def daily_client_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    d = fresh_dir(spark, "daily_client_traffic")
    ingest.ingest_weblog(spark, _read(spark, data_dir, "weblog_lines"), d + "/requests", d + "/quarantine")
    return ingest.update_daily_client_traffic(spark, d + "/requests", d + "/traffic").select("day", "ip", "n", "bytes")


def log_rollup_streaming(spark: SparkSession, data_dir: str) -> DataFrame:
    d = fresh_dir(spark, "log_rollup_streaming")
    return streaming.log_rollup_stream(spark, table_path(data_dir, "weblog_lines"), d + "/table", d + "/checkpoint")


def log_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    d = fresh_dir(spark, "log_hourly_traffic")
    return streaming.hourly_traffic_stream(
        spark, table_path(data_dir, "weblog_lines"), d + "/table", d + "/late", d + "/checkpoint"
    )


def failure_recovery_streaming(spark: SparkSession, data_dir: str) -> DataFrame:
    d = fresh_dir(spark, "failure_recovery_streaming")
    return streaming.failure_recovery_stream(
        spark, table_path(data_dir, "weblog_lines"), d + "/table", d + "/late", d + "/checkpoint"
    )


def late_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines the hourly traffic stream set aside as late: ``(line_id, window_start)``."""
    d = fresh_dir(spark, "late_log_lines")
    streaming.hourly_traffic_stream(spark, table_path(data_dir, "weblog_lines"), d + "/table", d + "/late", d + "/checkpoint")
    return streaming.jobs.late_lines(spark, d + "/late")


def ingest_validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _weblog(spark, data_dir, []).valid.select("line_id", F.col("matched").alias("ok"))
    parts = [
        ingest.validation_summary("weblog_lines", w),
        ingest.validation_summary("link_lines", ingest.parse_flags(parse_edges(_read(spark, data_dir, "link_lines")))),
        ingest.validation_summary(
            "point_lines", ingest.parse_flags(parse_vectors(_read(spark, data_dir, "point_lines")))
        ),
        ingest.validation_summary(
            "labeled_lines", ingest.parse_flags(parse_labeled_points(_read(spark, data_dir, "labeled_lines")))
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- links and modules


def _links(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_edges(_read(spark, data_dir, "link_lines")).valid


def parse_edges_job(spark: SparkSession, data_dir: str) -> DataFrame:
    q = fresh_dir(spark, "parse_edges") + "/quarantine"
    return runs.run_parse_edges(spark, table_path(data_dir, "link_lines"), q)


def adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.adjacency(_links(spark, data_dir))


def vertex_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.vertex_degrees(_links(spark, data_dir))


def pagerank(spark: SparkSession, data_dir: str, iterations: int = 10) -> DataFrame:
    return runs.run_pagerank(spark, table_path(data_dir, "link_lines"), iterations)


def pagerank_top(spark: SparkSession, data_dir: str) -> DataFrame:
    ranks = pagerank(spark, data_dir, 10)
    return text.top_n(ranks, 20, [text.without_rounding(F.col("rank")).desc(), F.col("node").asc()]).select("position", "node", "rank")


def pagerank_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.pagerank_convergence(_links(spark, data_dir), 0.001)


def page_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    return neighbourhoods.page_clustering(_links(spark, data_dir))


def page_cores(spark: SparkSession, data_dir: str) -> DataFrame:
    return neighbourhoods.page_cores(_links(spark, data_dir))


def page_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    return neighbourhoods.page_distances(_links(spark, data_dir))


def module_build_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_order(_read(spark, data_dir, "module_deps"))


def _module_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "module_deps").select(
        F.col("module_id").alias("src"), F.col("depends_on").alias("dst")
    )


def transitive_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.run_transitive_closure(spark, table_path(data_dir, "module_deps"))


def closure_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.closure_size(transitive_closure(spark, data_dir))


def reachable_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    c = graph.reachable_counts(transitive_closure(spark, data_dir))
    return c.select(F.col("src").alias("module_id"), "n_reachable")


def two_hop_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.two_hop_paths(_module_edges(spark, data_dir))


# ---------------------------------------------------------------- keyed payloads


def group_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return keyed.group_values(read_table(spark, data_dir, "payloads"))


def count_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return keyed.count_groups(read_table(spark, data_dir, "payloads"))


def group_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return keyed.group_sizes(read_table(spark, data_dir, "payloads"))


def residue_class_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return keyed.residue_class_sizes(read_table(spark, data_dir, "payloads"), modulus=8)


def sample_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    return keyed.sample_exact(_read(spark, data_dir, "point_lines"), 100, SEED)


def broadcast_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    cust = _read(spark, data_dir, "customer").select("c_custkey", "c_nationkey")
    nation = _read(spark, data_dir, "nation").select(
        F.col("n_nationkey").alias("c_nationkey"), "n_name"
    )
    return keyed.broadcast_lookup(cust, nation, "c_nationkey").select("c_custkey", "c_nationkey", "n_name")


def multi_broadcast_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    cust = _read(spark, data_dir, "customer").select("c_custkey", "c_nationkey")
    nation = _read(spark, data_dir, "nation").select(
        F.col("n_nationkey").alias("c_nationkey"), "n_name", "n_regionkey"
    )
    region = _read(spark, data_dir, "region").select(F.col("r_regionkey").alias("n_regionkey"), "r_name")
    with_nation = keyed.broadcast_lookup(cust, nation, "c_nationkey")
    return keyed.broadcast_lookup(with_nation, region, "n_regionkey").select(
        "c_custkey", "c_nationkey", "n_name", "r_name"
    )


def _payload_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list]:
    rows = read_table(spark, data_dir, "payloads")
    ids = gen.row_identity(rows)
    return rows.select("mapper", *[c.alias(f"_id{i}") for i, c in enumerate(ids)]), [f"_id{i}" for i in range(len(ids))]


def keyed_payload_table(spark: SparkSession, data_dir: str, value_size: int = 1000, seed: int = SEED) -> DataFrame:
    rows, ids = _payload_rows(spark, data_dir)
    return gen.keyed_payload_table(rows, ids, value_size, seed)


def partition_skewed_payload_table(spark: SparkSession, data_dir: str, value_size: int = 1000, seed: int = SEED) -> DataFrame:
    return gen.partition_skewed_payload_table(read_table(spark, data_dir, "payloads"), value_size, seed)


def key_skewed_payload_table(
    spark: SparkSession, data_dir: str, reducers: int = 2, ratio: float = 5.0, value_size: int = 1000, seed: int = SEED
) -> DataFrame:
    rows, ids = _payload_rows(spark, data_dir)
    return gen.key_skewed_payload_table(rows, ids, reducers, ratio, value_size, seed)


def generated_group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return keyed.count_groups(keyed_payload_table(spark, data_dir))


def partition_skewed_group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return keyed.count_groups(partition_skewed_payload_table(spark, data_dir))


def key_skewed_group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    t = key_skewed_payload_table(spark, data_dir)
    return t.groupBy("key").agg(F.count(F.lit(1)).alias("n"))


# ---------------------------------------------------------------- points and k-means


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_vectors(_read(spark, data_dir, "point_lines"), 3).valid


def parse_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    q = fresh_dir(spark, "parse_vectors") + "/quarantine"
    return runs.run_parse_vectors(spark, table_path(data_dir, "point_lines"), q)


def vector_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return km.vector_mean(_points(spark, data_dir), dim=3)


def assign_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    pts = _points(spark, data_dir)
    return km.assign_clusters(pts, km.first_points(pts, K))


def kmeans_step(spark: SparkSession, data_dir: str) -> DataFrame:
    pts = _points(spark, data_dir)
    new, counts, shifts = km.kmeans_update(pts, km.first_points(pts, K))
    return km.centers_frame(spark, new, counts, shifts)


def _kmeans(spark: SparkSession, data_dir: str):
    q = fresh_dir(spark, "kmeans") + "/quarantine"
    res = runs.run_kmeans(spark, table_path(data_dir, "point_lines"), K, TOLERANCE, 100, q)
    return _points(spark, data_dir), res


def kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    _, res = _kmeans(spark, data_dir)
    return km.centers_frame(spark, res.centers, res.counts)


def kmeans_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    pts, res = _kmeans(spark, data_dir)
    cost = km.kmeans_cost(pts, res.centers)
    return spark.createDataFrame([(res.rounds, cost)], "rounds INT, cost DOUBLE")


def kmeans_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    pts, res = _kmeans(spark, data_dir)
    return km.assign_clusters(pts, res.centers)


def kmeans_model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    d = fresh_dir(spark, "kmeans_model_selection")
    return runs.run_choose_cluster_count(spark, table_path(data_dir, "point_lines"), d + "/centers", d + "/quarantine")


def _library_counts(pts: DataFrame, centers) -> list[int]:
    c = km.assign_clusters(pts, centers, keep=()).groupBy("cluster").count().collect()
    got = {r["cluster"]: int(r["count"]) for r in c}
    return [got.get(i, 0) for i in range(len(centers))]


def kmeans_library(spark: SparkSession, data_dir: str) -> DataFrame:
    pts = _points(spark, data_dir)
    centers = km.library_centers(km.fit_library_kmeans(pts, K, SEED))
    return km.centers_frame(spark, centers, _library_counts(pts, centers))


def kmeans_library_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    pts = _points(spark, data_dir)
    path = fresh_dir(spark, "kmeans_library") + "/model"
    km.save_library_kmeans(km.fit_library_kmeans(pts, K, SEED), path)
    centers = km.library_centers(km.load_library_kmeans(path))
    return km.assign_clusters(pts, centers).select("line_id", "cluster")


# ---------------------------------------------------------------- logistic regression


def _labeled(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_labeled_points(_read(spark, data_dir, "labeled_lines"), 10).valid


def parse_labeled_points_job(spark: SparkSession, data_dir: str) -> DataFrame:
    q = fresh_dir(spark, "parse_labeled_points") + "/quarantine"
    return runs.run_parse_labeled_points(spark, table_path(data_dir, "labeled_lines"), q)


def logistic_gradient(spark: SparkSession, data_dir: str) -> DataFrame:
    return logistic.gradient_frame(spark, logistic.gradient(_labeled(spark, data_dir), [0.0] * 10))


def logistic_regression(spark: SparkSession, data_dir: str, iterations: int = 5) -> DataFrame:
    q = fresh_dir(spark, "logistic_regression") + "/quarantine"
    return runs.run_logistic_regression(spark, table_path(data_dir, "labeled_lines"), iterations, q)


def logistic_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fifth line is a test point; the others train."""
    points = _labeled(spark, data_dir)
    is_test = F.coalesce(F.pmod("line_id", F.lit(5)) == 0, F.lit(False))
    return logistic.evaluation(points.filter(~is_test), points.filter(is_test), 10)


def elastic_net_path(spark: SparkSession, data_dir: str) -> DataFrame:
    q = fresh_dir(spark, "elastic_net_path") + "/quarantine"
    return runs.run_elastic_net_path(spark, table_path(data_dir, "labeled_lines"), q)


def feature_principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return principal_components(_labeled(spark, data_dir), "features", 10)


def labeled_points_table(spark: SparkSession, data_dir: str, dim: int = 10, shift: float = 0.7, seed: int = SEED) -> DataFrame:
    return gen.labeled_points_table(_read(spark, data_dir, "labeled_lines"), "line_id", dim, shift, seed)


def generated_logistic_regression(spark: SparkSession, data_dir: str, iterations: int = 5, seed: int = SEED) -> DataFrame:
    pts = labeled_points_table(spark, data_dir, seed=seed)
    w = logistic.logistic_regression(pts, iterations, logistic.random_weights(10, seed))
    return logistic.weights_frame(spark, w)


def uniform_points_table(spark: SparkSession, data_dir: str, dim: int = 10, scale: float = 1000.0, seed: int = SEED) -> DataFrame:
    return gen.uniform_points_table(_read(spark, data_dir, "point_lines"), "line_id", dim, scale, seed)


# ---------------------------------------------------------------- ratings and ALS


def upsert_ratings(spark: SparkSession, events: DataFrame, table_dir: str) -> DataFrame:
    """Merge rating events into the current-ratings table in ``table_dir``.

    Each call appends the batch's winning event per pair; the table resolves every pair to
    its overall winner, so applying the same events again changes nothing.
    """
    schema = "item_id BIGINT, user_id BIGINT, rating DOUBLE, rated_at TIMESTAMP_NTZ"
    t = BatchTable(spark, table_dir, schema, largest(["item_id", "user_id"], rating_order()))
    from kestrel.operators.ratings import latest_events

    t.write(latest_events(events), t.next_batch_id())
    return t.read().filter(F.col("rating").isNotNull())


def ratings_latest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    d = fresh_dir(spark, "ratings_latest") + "/table"
    return upsert_ratings(spark, _read(spark, data_dir, "ratings"), d)


def ratings_latest_streaming(spark: SparkSession, data_dir: str) -> DataFrame:
    d = fresh_dir(spark, "ratings_latest_streaming")
    return streaming.ratings_latest_stream(spark, table_path(data_dir, "ratings"), d + "/table", d + "/checkpoint")


def _current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings_latest(_read(spark, data_dir, "ratings"))


def similar_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return similar_items(_current_ratings(spark, data_dir), 10)


def als_step(spark: SparkSession, data_dir: str) -> DataFrame:
    r = _current_ratings(spark, data_dir)
    users = als_ops.formula_factors(r, "user_id", 10)
    items = als_ops.solve_side(r, users, "item_id", "user_id", 10, 0.01)
    return items.select(F.col("id").alias("item_id"), "factors")


def _als(spark: SparkSession, data_dir: str):
    out = fresh_dir(spark, "als")
    return runs.run_als(spark, table_path(data_dir, "ratings"), 10, 5, 0.01, out + "/state", out + "/factors")


def als(spark: SparkSession, data_dir: str) -> DataFrame:
    return als_ops.factors_table(_als(spark, data_dir))


def als_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    return als_ops.rmse_frame(spark, _als(spark, data_dir).rmse)


def als_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    r = _current_ratings(spark, data_dir)
    res = _als(spark, data_dir)
    return als_ops.predict(r.select("item_id", "user_id"), res.items, res.users).select(
        "item_id", "user_id", "prediction"
    )


def als_model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    out = fresh_dir(spark, "als_model_selection") + "/factors"
    return runs.run_choose_penalty(spark, table_path(data_dir, "ratings"), [0.01, 0.1, 1.0], out)


def als_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    out, table = fresh_dir(spark, "als_recommend"), table_path(data_dir, "ratings")
    runs.run_als(spark, table, 10, 5, 0.01, out + "/state", out + "/factors")
    return runs.run_recommend(spark, table, out + "/factors", 10)


def als_library(spark: SparkSession, data_dir: str) -> DataFrame:
    return als_ops.library_als_rmse(_current_ratings(spark, data_dir), rank=10, iterations=5, reg=0.01, seed=SEED)


def low_rank_ratings_table(spark: SparkSession, data_dir: str, rank: int = 10, seed: int = SEED) -> DataFrame:
    return gen.low_rank_ratings_table(_read(spark, data_dir, "ratings"), rank=rank, seed=seed)


def generated_als(spark: SparkSession, data_dir: str, rank: int = 10, iterations: int = 5, seed: int = SEED) -> DataFrame:
    r = low_rank_ratings_table(spark, data_dir, rank, seed)
    start = als_ops.random_factors(r, "user", rank, seed, "start")
    res = als_ops.als(r, rank=rank, iterations=iterations, reg=0.01, init_users=start, item="item", user="user")
    return als_ops.rmse_frame(spark, res.rmse)


# ---------------------------------------------------------------- random graphs


def random_edges_table(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    return gen.random_edges_table(_read(spark, data_dir, "link_lines"), seed)


def generated_closure(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    return count_reachable_pairs(random_edges_table(spark, data_dir, seed))
