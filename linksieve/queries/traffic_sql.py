"""DuckDB SQL equivalents of the queries in :mod:`linksieve.queries.traffic`."""

from linksieve.queries.common_sql import (
    VALID_LABEL_ROWS,
    LABELED_ROWS,
    REQUESTS,
    TERMS,
    utc,
    with_features,
    with_naive_bayes,
)
from linksieve.queries.upkeep_sql import CORRECTED_ROWS

DAILY_COVERAGE = f"""{with_features(LABELED_ROWS, REQUESTS)},
known AS (SELECT id, sum(occurrences) AS known FROM features GROUP BY id)
SELECT {utc("requested_at")}::DATE AS request_day, count(*) AS n_requests,
    sum(len({TERMS}))::BIGINT AS n_tokens, coalesce(sum(known), 0)::BIGINT AS n_known,
    count(*) FILTER (known IS NULL) AS n_blind, n_known / nullif(n_tokens, 0) AS coverage
FROM target LEFT JOIN known USING (id) GROUP BY request_day"""

FREQUENT_TERMS = f"""
SELECT term, count(*) AS occurrences, (sum(count(*)) OVER ())::BIGINT AS total
FROM (SELECT unnest({TERMS}) AS term FROM url_requests)
GROUP BY term QUALIFY occurrences * 1000 >= total"""


def _tuned_verdicts(train_sql: str) -> str:
    margin = "round(score_1 - score_0, 6)"
    threshold_sql = f"""{with_naive_bayes(train_sql)},
        cuts AS (
            SELECT margin, 2 * sum(sum(label)) OVER above
                / (sum(count(*)) OVER above + sum(sum(label)) OVER ()) AS f1
            FROM (SELECT label, {margin} AS margin FROM scored) GROUP BY margin
            WINDOW above AS (ORDER BY margin DESC))
        SELECT margin FROM cuts ORDER BY f1 DESC, margin DESC LIMIT 1"""
    scored_sql = f"{with_naive_bayes(train_sql, REQUESTS)} SELECT *, {margin} AS margin FROM scored"
    return f"""SELECT *, margin >= threshold AS flagged
        FROM (SELECT *, ({threshold_sql}) AS threshold FROM ({scored_sql}))"""


CHANGED_VERDICTS = f"""
SELECT later.url, later.flagged AS flagged_now, earlier.threshold AS old_threshold,
    later.threshold AS new_threshold, count(*) AS n_requests,
    count(DISTINCT later.client_id) AS n_clients
FROM ({_tuned_verdicts(VALID_LABEL_ROWS)}) AS earlier
JOIN ({_tuned_verdicts(CORRECTED_ROWS)}) AS later USING (id)
WHERE earlier.flagged <> later.flagged GROUP BY ALL"""
