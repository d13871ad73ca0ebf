"""DuckDB SQL equivalents of the queries in :mod:`linksieve.queries.streams`.

Each query returns the expected result once all input rows have been processed.
"""

from linksieve.queries.common_sql import (
    VALID_LABEL_ROWS,
    CONFUSION_COUNTS,
    LABELED_ROWS,
    PRECISION,
    RECALL,
    REQUESTS,
    LATEST_UPDATES,
    utc,
    with_features,
    with_naive_bayes,
)

REQUEST_VERDICTS = f"""{with_naive_bayes(VALID_LABEL_ROWS, REQUESTS)}
SELECT id AS request_id, score_1 - score_0 AS margin, prediction FROM scored"""

HOURLY_FLAG_RATE = f"""{with_naive_bayes(VALID_LABEL_ROWS, REQUESTS)}
SELECT to_timestamp(epoch(date_trunc('hour', {utc("requested_at")}))) AS hour_start,
    count(*) AS n_requests, sum(prediction)::BIGINT AS n_flagged,
    n_flagged / n_requests AS flag_rate
FROM scored WHERE requested_at IS NOT NULL GROUP BY hour_start"""

BLOCKLIST = f"""{with_naive_bayes(VALID_LABEL_ROWS, REQUESTS)}
SELECT url, count(*) AS n_requests, count(DISTINCT client_id) AS n_clients,
    min(requested_at) AS first_seen, max(requested_at) AS last_seen
FROM scored WHERE prediction = 1 AND url IS NOT NULL GROUP BY url"""

VOCABULARY_WITH_IDF = f"""{with_features(LABELED_ROWS)}
SELECT term, term_index, term_count, doc_freq, idf FROM vocabulary"""

LATEST_DECISIONS = f"""
SELECT url_id, update_id, decided_at, change_type = 'remove' AS removed,
    CASE WHEN NOT removed THEN url END AS url, CASE WHEN NOT removed THEN label END AS label
FROM ({LATEST_UPDATES})"""

DAILY_CONFUSION = f"""
SELECT detector, {utc("scored_at")}::DATE AS scan_day, {CONFUSION_COUNTS},
    {PRECISION} AS "precision", {RECALL} AS recall
FROM detector_scores WHERE label IN (0, 1) AND prediction IN (0, 1) AND scored_at IS NOT NULL
GROUP BY detector, scan_day"""

DELAYED_VERDICTS = """
SELECT DISTINCT scan_id, update_id, detector, prediction, decision.label,
    prediction = decision.label AS correct
FROM detector_scores JOIN label_updates AS decision USING (url_id)
WHERE prediction IN (0, 1) AND change_type = 'set' AND decision.label IN (0, 1)
    AND decided_at BETWEEN scored_at AND scored_at + INTERVAL 168 HOURS"""
