"""DuckDB SQL equivalents of the queries in :mod:`linksieve.queries.bayes`."""

from linksieve.queries.common_sql import (
    AUDIT_ROWS,
    VALID_LABEL_ROWS,
    CONFUSION_COUNTS,
    F1,
    HARD_AUC,
    RATES,
    TERMS,
    UNDERSAMPLED,
    draw,
    utc,
    with_naive_bayes,
)

MODEL = f"{with_naive_bayes(VALID_LABEL_ROWS)} SELECT * FROM model"

AUDIT_SCORES = f"""{with_naive_bayes(VALID_LABEL_ROWS, AUDIT_ROWS)}
SELECT id AS audit_id, label, score_0, score_1,
    1 / (1 + exp(least(score_0 - score_1, 700))) AS probability, prediction
FROM scored"""

AUDIT_PREDICTIONS = f"""{with_naive_bayes(VALID_LABEL_ROWS, AUDIT_ROWS)}
SELECT id AS audit_id, url, label, prediction FROM scored"""

STRONGEST_TERMS = f"""{with_naive_bayes(VALID_LABEL_ROWS, AUDIT_ROWS)},
pushes AS (
    SELECT id, term, weight * theta_1 - weight * theta_0 AS contribution
    FROM scored JOIN features USING (id) JOIN thetas USING (term) WHERE prediction = 1)
SELECT id AS audit_id,
    (row_number() OVER (PARTITION BY id ORDER BY round(contribution, 8) DESC, term))::INT AS row_no,
    term, contribution
FROM pushes WHERE contribution > 0 QUALIFY row_no <= 3"""

_TEST_COUNTS = f"""
    SELECT (SELECT count(*) FROM training) AS n_train, count(*) AS n_test, {CONFUSION_COUNTS}
    FROM scored"""

HOLDOUT_REPORT = f"""
{with_naive_bayes(UNDERSAMPLED, "FROM fitted WHERE split = 'test'", trains="split = 'train'")}
SELECT *, {RATES}, {HARD_AUC} AS hard_auc FROM ({_TEST_COUNTS})"""

_TRAINING_SIDE = f"{VALID_LABEL_ROWS} AND {draw('split')} < 0.8"
_TEST_SIDE = f"{VALID_LABEL_ROWS} AND {draw('split')} >= 0.8"
_SAMPLED_TRAINING_SIDE = f"""{_TRAINING_SIDE} AND (
    label = 1 OR {draw("sample")} < (SELECT sum(label) / count(*) FROM ({_TRAINING_SIDE})))"""

SPLIT_FIRST_REPORT = f"""{with_naive_bayes(_SAMPLED_TRAINING_SIDE, _TEST_SIDE)}
SELECT *, {RATES} FROM ({_TEST_COUNTS})"""

WEEKLY_RESULTS = f"""
WITH dated AS (
    SELECT url_id AS id, url, label, date_trunc('week', {utc("added_at")})::DATE AS week
    FROM labeled_urls WHERE label IN (0, 1) AND added_at IS NOT NULL),
weeks AS (SELECT DISTINCT week AS week_start FROM dated),
terms AS (SELECT id, label, week, unnest({TERMS}) AS term FROM dated),
priors AS (
    SELECT week_start, count(*) AS n_train, ln((sum(label) + 1) / (sum(1 - label) + 1)) AS prior
    FROM weeks JOIN dated ON week < week_start GROUP BY week_start),
vocabularies AS (
    SELECT week_start, term, ln((n_train + 1) / (count(DISTINCT id) + 1)) AS idf,
        idf * sum(1 - label) + 1 AS s0, idf * sum(label) + 1 AS s1
    FROM priors JOIN terms ON week < week_start
    GROUP BY week_start, n_train, term HAVING count(DISTINCT id) >= 5
    QUALIFY row_number() OVER (PARTITION BY week_start ORDER BY count(*) DESC, term) <= 10000),
weights AS (
    SELECT week_start AS week, term,
        idf * (ln(s1 / sum(s1) OVER model) - ln(s0 / sum(s0) OVER model)) AS weight
    FROM vocabularies WINDOW model AS (PARTITION BY week_start)),
evidence AS (
    SELECT id, sum(weight) AS evidence FROM terms JOIN weights USING (week, term) GROUP BY id),
scored AS (
    SELECT week_start, n_train, label, (prior + coalesce(evidence, 0) > 0)::INT AS prediction
    FROM dated JOIN priors ON week = week_start LEFT JOIN evidence USING (id))
SELECT week_start, n_train, {CONFUSION_COUNTS}, {F1} AS f1
FROM scored GROUP BY week_start, n_train"""
