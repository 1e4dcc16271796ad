"""Reference SQL for the jobs, in DuckDB's dialect, over the input tables as views.

Each constant states, in plain SQL and without Spark, what one job returns; the tests
run it on small tables and compare it with the job's result. Iterative jobs with a fixed
number of rounds are unrolled into one common table expression per round.
"""

from __future__ import annotations

# Tokens of a line: split at single spaces, trailing empty tokens dropped, an empty line
# giving one empty token and a line of only spaces none.
_TOKENS = (
    "CASE WHEN value = '' THEN ['']::VARCHAR[] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[] "
    "ELSE string_split(rtrim(value, ' '), ' ') END"
)

_NUMBER = r"-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"

_LOG = (
    r"""^([0-9.]+) (\S+) (\S+) \[([A-Za-z0-9_:/]+\s[+\-][0-9]{4})\] "(.+?)" ([0-9]{3}) ([0-9\-]+) "([^"]+)" "([^"]+)\""""
)


def _field(i: int) -> str:
    return f"regexp_extract(value, '{_LOG}', {i})"


PARSED_LOG_CTE = f"""
parsed AS (
  SELECT line_id, log_file, file_hour, coalesce(ok, false) AS matched,
    CASE WHEN ok THEN {_field(1)} END AS ip,
    CASE WHEN ok THEN {_field(2)} END AS ident,
    CASE WHEN ok THEN {_field(3)} END AS "user",
    CASE WHEN ok THEN {_field(4)} END AS time,
    CASE WHEN ok THEN {_field(5)} END AS request,
    CASE WHEN ok THEN CAST({_field(6)} AS INTEGER) END AS status,
    CASE WHEN ok AND regexp_full_match({_field(7)}, '[0-9]+') THEN TRY_CAST({_field(7)} AS BIGINT) END AS bytes,
    CASE WHEN ok THEN {_field(8)} END AS referer,
    CASE WHEN ok THEN {_field(9)} END AS agent
  FROM (
    SELECT line_id, log_file, file_hour, value, regexp_matches(value, '{_LOG}') AS ok
    FROM (SELECT DISTINCT ON (line_id) * FROM weblog_lines)
  )
)"""

REQUESTS_CTE = """
requests AS (
  SELECT *, timezone('UTC', try_strptime(time, '%d/%b/%Y:%H:%M:%S %z')) AS request_time
  FROM parsed WHERE matched
)"""

ACCESS_LOG_FIELDS_SQL = f"""
WITH {PARSED_LOG_CTE}
SELECT line_id, matched, ip, ident, "user", time, request, status, bytes, referer, agent FROM parsed
"""

LOG_ROLLUP_SQL = f"""
WITH {PARSED_LOG_CTE}
SELECT
  CASE WHEN matched AND "user" <> '"-"' THEN ip END AS ip,
  CASE WHEN matched AND "user" <> '"-"' THEN "user" END AS "user",
  CASE WHEN matched AND "user" <> '"-"' THEN request END AS request,
  count(*)::BIGINT AS n,
  sum(CASE WHEN matched THEN coalesce(bytes, 0) ELSE 0 END)::BIGINT AS bytes
FROM parsed GROUP BY 1, 2, 3
"""

STATUS_COUNTS_SQL = f"""
WITH {PARSED_LOG_CTE}
SELECT status, count(*)::BIGINT AS n, sum(coalesce(bytes, 0))::BIGINT AS bytes
FROM parsed WHERE matched GROUP BY status
"""

ERROR_RATE_SQL = f"""
WITH {PARSED_LOG_CTE}
SELECT count(*)::BIGINT AS n, count(*) FILTER (WHERE status BETWEEN 500 AND 599)::BIGINT AS hits,
  CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE status BETWEEN 500 AND 599))::DOUBLE / count(*) END AS estimate
FROM parsed WHERE matched
"""

TOP_CLIENTS_SQL = f"""
WITH {PARSED_LOG_CTE},
per_ip AS (SELECT ip, count(*)::BIGINT AS n, sum(coalesce(bytes, 0))::BIGINT AS bytes FROM parsed WHERE matched GROUP BY ip)
SELECT CAST(row_number() OVER (ORDER BY n DESC, ip ASC) AS INTEGER) AS position, ip, n, bytes
FROM per_ip ORDER BY n DESC, ip ASC LIMIT 10
"""

ROLLUP_BY_OWNER_SQL = f"""
WITH {PARSED_LOG_CTE},
per_ip AS (SELECT ip, count(*) AS n, sum(coalesce(bytes, 0)) AS bytes FROM parsed WHERE matched GROUP BY ip)
SELECT owner, sum(n)::BIGINT AS n, sum(bytes)::BIGINT AS bytes, count(*)::BIGINT AS clients
FROM per_ip LEFT JOIN networks ON networks.net_prefix = array_to_string(string_split(ip, '.')[1:2], '.')
GROUP BY owner
"""

REQUESTS_SQL = f"""
WITH {PARSED_LOG_CTE}, {REQUESTS_CTE}
SELECT line_id, request_time, ip, "user", request, status, bytes, log_file, file_hour FROM requests
"""

DAILY_CLIENT_TRAFFIC_SQL = f"""
WITH {PARSED_LOG_CTE}, {REQUESTS_CTE}
SELECT CAST(request_time AS DATE) AS day, ip, count(*)::BIGINT AS n, sum(coalesce(bytes, 0))::BIGINT AS bytes
FROM requests WHERE request_time IS NOT NULL GROUP BY 1, 2
"""

HOURLY_TRAFFIC_SQL = f"""
WITH {PARSED_LOG_CTE}, {REQUESTS_CTE},
w AS (SELECT date_trunc('hour', request_time) AS window_start, file_hour, bytes FROM requests WHERE request_time IS NOT NULL)
SELECT window_start, count(*)::BIGINT AS n, sum(coalesce(bytes, 0))::BIGINT AS bytes
FROM w WHERE file_hour <= window_start + INTERVAL 3 HOUR GROUP BY window_start
"""

FAILURE_RECOVERY_SQL = f"""
WITH {PARSED_LOG_CTE}, {REQUESTS_CTE},
on_time AS (FROM requests WHERE request_time IS NOT NULL AND file_hour <= date_trunc('hour', request_time) + INTERVAL 3 HOUR),
successes AS (
  SELECT ip, request_time, min(line_id) AS line_id FROM on_time WHERE status BETWEEN 200 AND 399 GROUP BY ALL
)
SELECT f.line_id, f.ip, f.request_time AS failed_at,
  CASE WHEN s.request_time <= f.request_time + INTERVAL 10 MINUTE THEN s.line_id END AS recovery_line_id,
  CASE WHEN s.request_time <= f.request_time + INTERVAL 10 MINUTE THEN s.request_time END AS recovered_at
FROM (FROM on_time WHERE status BETWEEN 500 AND 599) f
ASOF LEFT JOIN successes s ON f.ip = s.ip AND f.request_time < s.request_time
"""

LATE_LINES_SQL = f"""
WITH {PARSED_LOG_CTE}, {REQUESTS_CTE}
SELECT line_id, date_trunc('hour', request_time) AS window_start FROM requests
WHERE request_time IS NOT NULL AND file_hour > date_trunc('hour', request_time) + INTERVAL 3 HOUR
"""

# ---------------------------------------------------------------- text

WORD_COUNT_SQL = f"""
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest({_TOKENS}) AS word FROM text_lines) GROUP BY word
"""

WORD_COUNT_LINES_SQL = f"""
SELECT '(' || word || ',' || CAST(count AS VARCHAR) || ')' AS value FROM ({WORD_COUNT_SQL})
"""

WORD_COUNT_TOP_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, word ASC) AS INTEGER) AS position, word, count
FROM ({WORD_COUNT_SQL}) ORDER BY count DESC, word ASC LIMIT 10
"""

WORD_COUNT_BY_FILE_SQL = f"""
SELECT file_id, word, count(*)::BIGINT AS count
FROM (SELECT file_id, unnest({_TOKENS}) AS word FROM text_lines) GROUP BY file_id, word
"""

LINE_LENGTHS_SQL = """
SELECT file_id, line_no, CAST(length(value) AS INTEGER) AS length FROM text_lines
"""

DOCUMENT_WORD_COUNT_SQL = f"""
SELECT word, count(*)::BIGINT AS count FROM (
  SELECT unnest({_TOKENS}) AS word FROM (
    SELECT unnest(string_split(regexp_replace(text, '\\n$', ''), chr(10))) AS value
    FROM documents WHERE text IS NOT NULL))
GROUP BY word
"""

# ---------------------------------------------------------------- links and modules

LINKS_CTE = r"""
links_parsed AS (
  SELECT line_id, a[1] AS src, a[2] AS dst FROM (
    SELECT line_id, regexp_split_to_array(regexp_replace(value, '[ \t\n\v\f\r]+$', ''), '[ \t\n\v\f\r]+') AS a
    FROM link_lines)
  WHERE len(a) >= 2
),
links AS (SELECT DISTINCT src, dst FROM links_parsed)"""

EDGES_SQL = f"WITH {LINKS_CTE} SELECT line_id, src, dst FROM links_parsed"

ADJACENCY_SQL = f"""
WITH {LINKS_CTE}
SELECT src, list_sort(list(dst)) AS neighbors, CAST(count(*) AS INTEGER) AS out_degree FROM links GROUP BY src
"""

VERTEX_DEGREES_SQL = f"""
WITH {LINKS_CTE}
SELECT node, sum(i)::BIGINT AS in_degree, sum(o)::BIGINT AS out_degree FROM (
  SELECT src AS node, 0 AS i, 1 AS o FROM links UNION ALL SELECT dst, 1, 0 FROM links)
GROUP BY node
"""


def pagerank_sql(links_cte: str, rounds: int, damping: float = 0.85) -> str:
    """Unnormalized PageRank unrolled over ``rounds`` rounds; ``links_cte`` defines ``links``."""
    ctes = [
        links_cte,
        "deg AS (SELECT src, count(*) AS d FROM links GROUP BY src)",
        "r0 AS (SELECT src AS node, CAST(1.0 AS DOUBLE) AS rank FROM deg)",
    ]
    for k in range(1, rounds + 1):
        ctes.append(
            f"r{k} AS (SELECT l.dst AS node, CAST({1 - damping!r} AS DOUBLE) + CAST({damping!r} AS DOUBLE) * "
            f"sum(r.rank / deg.d) AS rank FROM links l JOIN deg ON l.src = deg.src "
            f"JOIN r{k - 1} r ON r.node = l.src GROUP BY l.dst)"
        )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT node, rank FROM r{rounds}"


PAGERANK_SQL = pagerank_sql(LINKS_CTE, 10)

PAGERANK_TOP_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY rank DESC, node ASC) AS INTEGER) AS position, node, rank
FROM ({PAGERANK_SQL}) ORDER BY rank DESC, node ASC LIMIT 20
"""

MODULE_EDGES_CTE = """
edges AS (SELECT DISTINCT module_id AS src, depends_on AS dst FROM module_deps WHERE depends_on IS NOT NULL)"""

TRANSITIVE_CLOSURE_SQL = f"""
WITH RECURSIVE {MODULE_EDGES_CTE},
closure(src, dst) AS (
  SELECT src, dst FROM edges
  UNION
  SELECT c.src, e.dst FROM closure c JOIN edges e ON c.dst = e.src)
SELECT src, dst FROM closure
"""

CLOSURE_SIZE_SQL = f"SELECT count(*)::BIGINT AS n_pairs FROM ({TRANSITIVE_CLOSURE_SQL})"

REACHABLE_COUNTS_SQL = f"""
SELECT src AS module_id, count(*)::BIGINT AS n_reachable FROM ({TRANSITIVE_CLOSURE_SQL}) GROUP BY src
"""

TWO_HOP_PATHS_SQL = f"""
WITH {MODULE_EDGES_CTE}
SELECT a.src, b.dst, count(DISTINCT a.dst)::BIGINT AS n_paths
FROM edges a JOIN edges b ON a.dst = b.src GROUP BY a.src, b.dst
"""

# ---------------------------------------------------------------- keyed payloads and lookups

GROUP_VALUES_SQL = """
SELECT key, list_sort(list(value)) AS "values", count(*)::BIGINT AS n FROM payloads GROUP BY key
"""

COUNT_GROUPS_SQL = "SELECT count(DISTINCT key)::BIGINT AS n_groups FROM payloads"

GROUP_SIZES_SQL = """
SELECT key, count(*)::BIGINT AS n, coalesce(sum(octet_length(value)), 0)::BIGINT AS bytes FROM payloads GROUP BY key
"""

RESIDUE_CLASS_SIZES_SQL = """
SELECT residue, count(*)::BIGINT AS n, count(DISTINCT key)::BIGINT AS keys,
  count(*)::DOUBLE / (SELECT count(*) FROM payloads) AS share
FROM (SELECT CAST(((key % 8) + 8) % 8 AS INTEGER) AS residue, key FROM payloads) GROUP BY residue
"""

NATION_LOOKUP_SQL = """
SELECT c_custkey, c_nationkey, n_name FROM customer LEFT JOIN nation ON n_nationkey = c_nationkey
"""

NATION_REGION_LOOKUP_SQL = """
SELECT c_custkey, c_nationkey, n_name, r_name
FROM customer LEFT JOIN nation ON n_nationkey = c_nationkey LEFT JOIN region ON r_regionkey = n_regionkey
"""

# ---------------------------------------------------------------- points and labelled points

POINTS_CTE = f"""
points AS (
  SELECT line_id, list_transform(t, lambda x: CAST(x AS DOUBLE)) AS features FROM (
    SELECT line_id, {_TOKENS.replace("value", "v")} AS t FROM (SELECT line_id, value AS v FROM point_lines))
  WHERE len(t) = 3 AND len(list_filter(t, lambda x: NOT regexp_full_match(x, '{_NUMBER}'))) = 0
)"""

POINTS_SQL = f"WITH {POINTS_CTE} SELECT line_id, features FROM points"

VECTOR_MEAN_SQL = f"""
WITH {POINTS_CTE}
SELECT count(*)::BIGINT AS n,
  CASE WHEN count(*) > 0 THEN [avg(features[1]), avg(features[2]), avg(features[3])] END AS mean
FROM points
"""

_START_CTE = """
start AS (SELECT CAST(row_number() OVER (ORDER BY line_id) - 1 AS INTEGER) AS cluster, features AS center
          FROM points ORDER BY line_id LIMIT 3),
dists AS (
  SELECT p.line_id, p.features, s.cluster,
    (p.features[1] - s.center[1]) ** 2 + (p.features[2] - s.center[2]) ** 2 + (p.features[3] - s.center[3]) ** 2 AS d
  FROM points p, start s),
assigned AS (SELECT line_id, features, arg_min(cluster, struct_pack(d := d, c := cluster)) AS cluster,
             min(d) AS sq_dist FROM dists GROUP BY line_id, features)"""

ASSIGN_CLUSTERS_SQL = f"""
WITH {POINTS_CTE}, {_START_CTE}
SELECT line_id, cluster, sq_dist FROM assigned
"""

KMEANS_STEP_SQL = f"""
WITH {POINTS_CTE}, {_START_CTE},
moved AS (SELECT cluster, [avg(features[1]), avg(features[2]), avg(features[3])] AS center, count(*) AS n
          FROM assigned GROUP BY cluster)
SELECT s.cluster, coalesce(m.center, s.center) AS center, coalesce(m.n, 0)::BIGINT AS n,
  (coalesce(m.center, s.center)[1] - s.center[1]) ** 2 + (coalesce(m.center, s.center)[2] - s.center[2]) ** 2
  + (coalesce(m.center, s.center)[3] - s.center[3]) ** 2 AS shift
FROM start s LEFT JOIN moved m ON m.cluster = s.cluster
"""

LABELED_CTE = f"""
labeled AS (
  SELECT line_id, CAST(t[1] AS DOUBLE) AS label, list_transform(t[2:11], lambda x: CAST(x AS DOUBLE)) AS features FROM (
    SELECT line_id, string_split_regex(trim(value, ' '), ' +') AS t FROM labeled_lines)
  WHERE len(t) >= 11 AND len(list_filter(t[1:11], lambda x: NOT regexp_full_match(x, '{_NUMBER}'))) = 0
    AND CAST(t[1] AS DOUBLE) IN (1.0, -1.0)
)"""

LABELED_POINTS_SQL = f"WITH {LABELED_CTE} SELECT line_id, label, features FROM labeled"


def logistic_sql(rounds: int, dim: int = 10) -> str:
    """Weights after ``rounds`` rounds of w <- w - Σ (σ(y w·x) - 1) y x from w = 0, unrolled."""
    ctes = [LABELED_CTE, f"w0 AS (SELECT d AS dim, CAST(0.0 AS DOUBLE) AS weight FROM range({dim}) t(d))"]
    for k in range(1, rounds + 1):
        ctes.append(
            f"m{k} AS (SELECT l.line_id, any_value(l.label) AS y, any_value(l.features) AS x, "
            f"sum(l.features[w.dim + 1] * w.weight) AS margin FROM labeled l, w{k - 1} w GROUP BY l.line_id)"
        )
        ctes.append(
            f"c{k} AS (SELECT x, (CASE WHEN -y * margin > 700 THEN 0.0 ELSE 1.0 / (1.0 + exp(-y * margin)) END - 1.0) * y AS c FROM m{k})"
        )
        ctes.append(
            f"w{k} AS (SELECT w.dim, any_value(w.weight) - coalesce(sum(c.c * c.x[w.dim + 1]), 0) AS weight "
            f"FROM w{k - 1} w LEFT JOIN c{k} c ON true GROUP BY w.dim)"
        )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT CAST(dim AS INTEGER) AS dim, weight FROM w{rounds}"


LOGISTIC_REGRESSION_SQL = logistic_sql(5)

LOGISTIC_GRADIENT_SQL = f"""
WITH {LABELED_CTE}
SELECT CAST(d AS INTEGER) AS dim, coalesce(sum(-0.5 * label * features[d + 1]), 0) AS gradient
FROM range(10) t(d) LEFT JOIN labeled ON true GROUP BY d
"""

INGEST_VALIDATION_SUMMARY_SQL = f"""
WITH {PARSED_LOG_CTE}, {LINKS_CTE}, {POINTS_CTE}, {LABELED_CTE}
SELECT 'weblog_lines' AS table_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE matched)::BIGINT AS accepted,
  count(*) FILTER (WHERE NOT matched)::BIGINT AS rejected FROM parsed
UNION ALL SELECT 'link_lines', (SELECT count(DISTINCT line_id) FROM link_lines), (SELECT count(*) FROM links_parsed),
  (SELECT count(DISTINCT line_id) FROM link_lines) - (SELECT count(*) FROM links_parsed)
UNION ALL SELECT 'point_lines', (SELECT count(DISTINCT line_id) FROM point_lines), (SELECT count(*) FROM points),
  (SELECT count(DISTINCT line_id) FROM point_lines) - (SELECT count(*) FROM points)
UNION ALL SELECT 'labeled_lines', (SELECT count(DISTINCT line_id) FROM labeled_lines), (SELECT count(*) FROM labeled),
  (SELECT count(DISTINCT line_id) FROM labeled_lines) - (SELECT count(*) FROM labeled)
"""

# ---------------------------------------------------------------- ratings

RATINGS_LATEST_SQL = """
SELECT item_id, user_id, rating, rated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY item_id, user_id ORDER BY rated_at DESC, rating DESC NULLS LAST) AS rn
  FROM ratings)
WHERE rn = 1 AND rating IS NOT NULL
"""

SESSIONS_CTE = """
marked AS (
  SELECT *, coalesce(request_time > lag(request_time) OVER w + INTERVAL 30 MINUTE, true)::INT AS starts
  FROM requests WHERE request_time IS NOT NULL
  WINDOW w AS (PARTITION BY ip ORDER BY request_time, line_id)
),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY ip ORDER BY request_time, line_id ROWS UNBOUNDED PRECEDING) AS session
  FROM marked
)"""

LOG_SESSIONS_SQL = f"""
WITH {PARSED_LOG_CTE}, {REQUESTS_CTE}, {SESSIONS_CTE}
SELECT ip, min(request_time) AS session_start, max(request_time) AS session_end, count(*) AS n,
  CAST(sum(coalesce(bytes, 0)) AS BIGINT) AS bytes, arg_min(request, (request_time, line_id)) AS entry_request
FROM numbered GROUP BY ip, session
"""

OPEN_SESSIONS_SQL = f"""
WITH {PARSED_LOG_CTE}, {REQUESTS_CTE}, {SESSIONS_CTE},
visits AS (SELECT min(request_time) AS first, max(request_time) AS last FROM numbered GROUP BY ip, session)
SELECT minute, count(*)::BIGINT AS open_sessions FROM (
  SELECT unnest(generate_series(date_trunc('minute', first), date_trunc('minute', last), INTERVAL 1 MINUTE)) AS minute
  FROM visits)
GROUP BY minute
"""

LOG_CUBE_SQL = f"""
WITH {PARSED_LOG_CTE}, {REQUESTS_CTE},
traits AS (
  SELECT CAST(request_time AS DATE) AS day, (status // 100)::INTEGER AS status_class, owner, ip, bytes
  FROM requests LEFT JOIN networks ON networks.net_prefix = array_to_string(string_split(ip, '.')[1:2], '.')
  WHERE request_time IS NOT NULL
)
SELECT grouping(day) = 0 AS by_day, grouping(status_class) = 0 AS by_status_class, grouping(owner) = 0 AS by_owner,
  day, status_class, owner, count(*)::BIGINT AS n, sum(coalesce(bytes, 0))::BIGINT AS bytes, count(DISTINCT ip)::BIGINT AS clients
FROM traits GROUP BY CUBE (day, status_class, owner) HAVING count(*) > 0
"""

FAILURE_LAST_SUCCESS_SQL = f"""
WITH {PARSED_LOG_CTE}, {REQUESTS_CTE},
successes AS (
  SELECT ip, request_time, max(line_id) AS line_id, arg_max(request, line_id) AS request
  FROM requests WHERE status BETWEEN 200 AND 399 AND request_time IS NOT NULL GROUP BY ALL
)
SELECT f.line_id, f.ip, f.request_time AS failed_at, f.request, s.line_id AS success_line_id,
  s.request_time AS success_at, s.request AS success_request
FROM (FROM requests WHERE status BETWEEN 500 AND 599 AND request_time IS NOT NULL) f
ASOF LEFT JOIN successes s ON f.ip = s.ip AND f.request_time > s.request_time
"""

SIMILAR_ITEMS_SQL = """
WITH latest AS (
  SELECT item_id, user_id, rating FROM (
    SELECT *, row_number() OVER (PARTITION BY item_id, user_id ORDER BY rated_at DESC, rating DESC NULLS LAST) AS rn
    FROM ratings)
  WHERE rn = 1 AND rating IS NOT NULL
),
lengths AS (SELECT item_id, sqrt(sum(rating * rating)) AS length FROM latest GROUP BY item_id),
pairs AS (
  SELECT a.item_id, b.item_id AS other_id, sum(a.rating * b.rating) AS product, count(*) AS shared_users
  FROM latest a JOIN latest b ON a.user_id = b.user_id AND a.item_id <> b.item_id GROUP BY ALL
),
ranked AS (
  SELECT p.*, product / l.length / m.length AS similarity,
    row_number() OVER (PARTITION BY p.item_id ORDER BY round(log10(product / l.length / m.length), 10) DESC, p.other_id) AS position
  FROM pairs p JOIN lengths l ON l.item_id = p.item_id JOIN lengths m ON m.item_id = p.other_id WHERE product > 0
)
SELECT item_id, position::INTEGER AS position, other_id, similarity, shared_users FROM ranked WHERE position <= 10
"""

COMMON_PHRASES_SQL = """
WITH lines AS (
  SELECT list_filter(string_split(line, ' '), lambda w: w <> '') AS words
  FROM (SELECT unnest(string_split(value, chr(10))) AS line FROM text_lines)
),
pairs AS (
  SELECT words[k] AS first_word, words[k + 1] AS second_word, count(*)::DOUBLE AS n
  FROM (SELECT words, unnest(range(1, len(words))) AS k FROM lines) GROUP BY ALL
),
counted AS (
  SELECT *, sum(n) OVER (PARTITION BY first_word) AS a, sum(n) OVER (PARTITION BY second_word) AS b, sum(n) OVER () AS t FROM pairs
),
scored AS (
  SELECT *, 2 * (n * ln(n * t / a / b)
    + CASE WHEN a > n THEN (a - n) * ln((a - n) * t / a / (t - b)) ELSE 0 END
    + CASE WHEN b > n THEN (b - n) * ln((b - n) * t / b / (t - a)) ELSE 0 END
    + CASE WHEN t - a - b + n > 0 THEN (t - a - b + n) * ln((t - a - b + n) * t / (t - a) / (t - b)) ELSE 0 END) AS score
  FROM counted WHERE n > a * b / t
)
SELECT (row_number() OVER o)::INTEGER AS position, first_word, second_word, n::BIGINT AS n, score
FROM scored WINDOW o AS (ORDER BY round(log10(score), 10) DESC, first_word, second_word) ORDER BY position LIMIT 100
"""

FILE_KEYWORDS_SQL = """
WITH words AS (
  SELECT file_id, word FROM (SELECT file_id, unnest(string_split_regex(value, '[ \\n]')) AS word FROM text_lines)
  WHERE word <> ''
),
tf AS (SELECT file_id, word, count(*) AS tf FROM words GROUP BY ALL),
df AS (SELECT word, count(*) AS df FROM tf GROUP BY word),
scored AS (
  SELECT *, tf * ln(((SELECT count(DISTINCT file_id) FROM words) + 1) / (df + 1)) AS score FROM tf JOIN df USING (word)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY round(score, 9) DESC, word) AS position FROM scored
)
SELECT file_id, CAST(position AS INTEGER) AS position, word, tf, df, score FROM ranked WHERE position <= 10
"""
