"""DuckDB SQL equivalents of the queries in :mod:`linksieve.queries.preparation`."""

from linksieve.queries.common_sql import UNDERSAMPLED, draw, with_features

MALICIOUS_ROWS = (
    "SELECT url_id, url, label, feed, added_at FROM labeled_urls WHERE label = 1"
)

COMBINED_URLS = (
    "SELECT url, label FROM labeled_urls UNION ALL SELECT url, label FROM audit_urls"
)

FIRST_ROWS = """
SELECT (row_number() OVER (ORDER BY url_id))::INT AS row_no, url_id,
    CASE WHEN length(url) > 20 THEN url[:17] || '...' ELSE url END AS url, label
FROM labeled_urls ORDER BY url_id LIMIT 5"""

CLASS_BALANCE = """
SELECT count(*) AS n_rows, count(*) FILTER (label = 1) AS n_malicious,
    count(*) FILTER (label = 0) AS n_benign,
    count(*) FILTER (label IS NULL OR label NOT IN (0, 1)) AS n_other,
    n_malicious / nullif(n_rows, 0) AS positive_ratio
FROM labeled_urls"""

CLASS_COUNTS = f"""
WITH kept AS ({UNDERSAMPLED}),
staged AS (
    SELECT 'all' AS stage, label FROM labeled_urls
    UNION ALL SELECT 'kept', label FROM kept
    UNION ALL SELECT split, label FROM kept)
SELECT stage, label, count(*) AS n_rows,
    (sum(count(*)) OVER (PARTITION BY stage))::BIGINT AS stage_rows
FROM staged GROUP BY stage, label"""

SPLIT_SIZES = f"""
SELECT count(*) FILTER (split = 'train') AS n_train, count(*) FILTER (split = 'test') AS n_test,
    count(*) AS n_total
FROM ({UNDERSAMPLED})"""

SAMPLED_REQUESTS = f"""
SELECT DISTINCT request_id, url FROM url_requests WHERE {draw("sample", "request_id")} < 0.1"""

UNDERSAMPLED_ROWS = f"SELECT id AS url_id, url, label FROM ({UNDERSAMPLED})"

BALANCED_ROWS = f"""
SELECT url_id, url, label FROM labeled_urls
WHERE label = 1 OR label = 0 AND {draw("sample", "url_id")} < (
    SELECT count(*) FILTER (label = 1) / count(*) FILTER (label = 0) FROM labeled_urls)"""

SPLITS = f"""
SELECT url_id, label,
    CASE WHEN {draw("split", "url_id")} < 0.8 THEN 'train' ELSE 'test' END AS split
FROM labeled_urls"""

FOLDS = f"""
SELECT url_id, label, floor(5 * {draw("fold", "url_id")})::INT AS fold
FROM labeled_urls WHERE label IN (0, 1)"""

PREPARED_ROWS = f"""{with_features(UNDERSAMPLED)}
SELECT id AS url_id, label, split, count(term)::INT AS n_terms,
    coalesce(sum(weight), 0) AS total_weight
FROM fitted LEFT JOIN features USING (id) GROUP BY ALL"""
