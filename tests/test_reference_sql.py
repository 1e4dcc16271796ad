"""Each job against its reference SQL on DuckDB, over the smallest tables and the odd ones."""

import os

import pytest

from kestrel.plans import jobs
from kestrel.plans import reference_sql as R
from tests.conftest import duck_rows
from tests.helpers import same_rows

CASES = [
    (jobs.word_count, R.WORD_COUNT_SQL),
    (jobs.word_count_text, R.WORD_COUNT_LINES_SQL),
    (jobs.word_count_top, R.WORD_COUNT_TOP_SQL),
    (jobs.word_count_by_file, R.WORD_COUNT_BY_FILE_SQL),
    (jobs.line_lengths, R.LINE_LENGTHS_SQL),
    (jobs.documents_word_count, R.DOCUMENT_WORD_COUNT_SQL),
    (jobs.parse_access_log_job, R.ACCESS_LOG_FIELDS_SQL),
    (jobs.log_rollup, R.LOG_ROLLUP_SQL),
    (jobs.log_status_counts, R.STATUS_COUNTS_SQL),
    (jobs.log_error_rate, R.ERROR_RATE_SQL),
    (jobs.top_clients, R.TOP_CLIENTS_SQL),
    (jobs.log_rollup_by_owner, R.ROLLUP_BY_OWNER_SQL),
    (jobs.ingest_weblog, R.REQUESTS_SQL),
    (jobs.daily_client_traffic, R.DAILY_CLIENT_TRAFFIC_SQL),
    (jobs.log_hourly_traffic, R.HOURLY_TRAFFIC_SQL),
    (jobs.log_rollup_streaming, R.LOG_ROLLUP_SQL),
    (jobs.parse_edges_job, R.EDGES_SQL),
    (jobs.adjacency, R.ADJACENCY_SQL),
    (jobs.vertex_degrees, R.VERTEX_DEGREES_SQL),
    (jobs.pagerank, R.PAGERANK_SQL),
    (jobs.pagerank_top, R.PAGERANK_TOP_SQL),
    (jobs.transitive_closure, R.TRANSITIVE_CLOSURE_SQL),
    (jobs.reachable_counts, R.REACHABLE_COUNTS_SQL),
    (jobs.two_hop_paths, R.TWO_HOP_PATHS_SQL),
    (jobs.group_values, R.GROUP_VALUES_SQL),
    (jobs.count_groups, R.COUNT_GROUPS_SQL),
    (jobs.group_sizes, R.GROUP_SIZES_SQL),
    (jobs.residue_class_sizes, R.RESIDUE_CLASS_SIZES_SQL),
    (jobs.broadcast_lookup, R.NATION_LOOKUP_SQL),
    (jobs.multi_broadcast_lookup, R.NATION_REGION_LOOKUP_SQL),
    (jobs.parse_vectors_job, R.POINTS_SQL),
    (jobs.vector_mean, R.VECTOR_MEAN_SQL),
    (jobs.assign_clusters, R.ASSIGN_CLUSTERS_SQL),
    (jobs.kmeans_step, R.KMEANS_STEP_SQL),
    (jobs.parse_labeled_points_job, R.LABELED_POINTS_SQL),
    (jobs.logistic_gradient, R.LOGISTIC_GRADIENT_SQL),
    (jobs.logistic_regression, R.LOGISTIC_REGRESSION_SQL),
    (jobs.ratings_latest_job, R.RATINGS_LATEST_SQL),
    (jobs.ratings_latest_streaming, R.RATINGS_LATEST_SQL),
    (jobs.word_count_streaming, R.WORD_COUNT_SQL),
    (jobs.ingest_validation_summary, R.INGEST_VALIDATION_SUMMARY_SQL),
    (jobs.late_log_lines, R.LATE_LINES_SQL),
    (jobs.log_sessions, R.LOG_SESSIONS_SQL),
    (jobs.file_keywords, R.FILE_KEYWORDS_SQL),
    (jobs.log_cube, R.LOG_CUBE_SQL),
    (jobs.open_sessions_per_minute, R.OPEN_SESSIONS_SQL),
    (jobs.failure_last_success, R.FAILURE_LAST_SUCCESS_SQL),
    (jobs.similar_items_job, R.SIMILAR_ITEMS_SQL),
    (jobs.common_phrases, R.COMMON_PHRASES_SQL),
    (jobs.failure_recovery_streaming, R.FAILURE_RECOVERY_SQL),
]


def _dirs(root):
    out = [os.path.join(root, "sf0.001")]
    odd = os.path.join(root, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_job_matches_reference_sql(spark, data_root, job, sql):
    for d in _dirs(data_root):
        df = job(spark, d)
        cols, want = duck_rows(d, sql)
        assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
        assert same_rows([tuple(r) for r in df.collect()], want), d
