"""DuckDB SQL fragments shared by several queries."""

TERMS = "coalesce(regexp_extract_all(lower(url), '[a-z0-9_]+'), [])"

CONFUSION_COUNTS = """
    count(*) FILTER (label = 1 AND prediction = 1) AS tp,
    count(*) FILTER (label = 0 AND prediction = 0) AS tn,
    count(*) FILTER (label = 0 AND prediction = 1) AS fp,
    count(*) FILTER (label = 1 AND prediction = 0) AS fn"""

ACCURACY = "(tp + tn) / nullif(tp + tn + fp + fn, 0)"
PRECISION = "tp / nullif(tp + fp, 0)"
RECALL = "tp / nullif(tp + fn, 0)"
F1 = "2 * tp / nullif(2 * tp + fp + fn, 0)"
HARD_AUC = f"({RECALL} + tn / nullif(tn + fp, 0)) / 2"
RATES = f'{ACCURACY} AS accuracy, {PRECISION} AS "precision", {RECALL} AS recall, {F1} AS f1'

LABELED_ROWS = "SELECT url_id AS id, url, label FROM labeled_urls"
VALID_LABEL_ROWS = f"{LABELED_ROWS} WHERE label IN (0, 1)"
AUDIT_ROWS = "SELECT audit_id AS id, url, label FROM audit_urls"
REQUESTS = (
    "SELECT DISTINCT request_id AS id, url, client_id, requested_at FROM url_requests"
)

LATEST_UPDATES = """
    SELECT * FROM label_updates
    WHERE change_type = 'remove' OR (change_type = 'set' AND label IN (0, 1))
    QUALIFY row_number() OVER (PARTITION BY url_id ORDER BY decided_at DESC, update_id DESC) = 1"""


def draw(salt: str, key: str = "id") -> str:
    return f"('0x' || substr(md5('{salt}:100:' || {key}), 1, 8))::BIGINT / 4294967296"


def utc(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


UNDERSAMPLED = f"""
    SELECT *, CASE WHEN {draw("split")} < 0.8 THEN 'train' ELSE 'test' END AS split
    FROM ({LABELED_ROWS})
    WHERE label = 1 OR label = 0 AND {draw("sample")} < (
        SELECT count(*) FILTER (label = 1) / count(*) FROM labeled_urls)"""


def with_features(
    fit_sql: str,
    target_sql: str = "FROM fitted",
    terms: str = TERMS,
    size: int = 10000,
    min_df: int = 5,
) -> str:
    """Build CTEs for the ``vocabulary`` of ``fit_sql`` and the ``features`` of ``target_sql``."""
    return f"""
WITH fitted AS ({fit_sql}),
target AS ({target_sql}),
fitted_terms AS (SELECT id, unnest({terms}) AS term FROM fitted),
vocabulary AS (
    SELECT term, (row_number() OVER (ORDER BY count(*) DESC, term) - 1)::INT AS term_index,
        count(*) AS term_count, count(DISTINCT id) AS doc_freq,
        (SELECT count(*) FROM fitted) AS n_rows,
        ln(((SELECT count(*) FROM fitted) + 1) / (count(DISTINCT id) + 1)) AS idf
    FROM fitted_terms WHERE term IS NOT NULL
    GROUP BY term HAVING count(DISTINCT id) >= {min_df}
    ORDER BY term_index LIMIT {size}),
features AS (
    SELECT id, term, term_index, count(*)::INT AS occurrences, count(*) * idf AS weight
    FROM (SELECT id, unnest({terms}) AS term FROM target) JOIN vocabulary USING (term)
    GROUP BY id, term, term_index, idf)"""


def with_naive_bayes(
    fit_sql: str, target_sql: str = "FROM fitted", trains: str = "true"
) -> str:
    """Extend :func:`with_features` with the naive Bayes ``model`` and ``scored`` target rows."""
    return f"""{with_features(fit_sql, target_sql)},
training AS (FROM fitted WHERE {trains}),
priors AS (
    SELECT ln((count(*) FILTER (label = 0) + 1) / (count(*) + 2)) AS prior_0,
        ln((count(*) FILTER (label = 1) + 1) / (count(*) + 2)) AS prior_1
    FROM training),
smoothed AS (
    SELECT term, idf * count(*) FILTER (label = 0) + 1 AS s0,
        idf * count(*) FILTER (label = 1) + 1 AS s1
    FROM vocabulary JOIN fitted_terms USING (term) LEFT JOIN training USING (id)
    GROUP BY term, idf),
thetas AS (
    SELECT term, ln(s0 / sum(s0) OVER ()) AS theta_0, ln(s1 / sum(s1) OVER ()) AS theta_1
    FROM smoothed),
model AS (
    SELECT 0 AS label, term, (SELECT prior_0 FROM priors) AS log_prior, theta_0 AS log_theta
    FROM thetas
    UNION ALL SELECT 1, term, (SELECT prior_1 FROM priors), theta_1 FROM thetas),
evidence AS (
    SELECT id, sum(weight * theta_0) AS evidence_0, sum(weight * theta_1) AS evidence_1
    FROM features JOIN thetas USING (term) GROUP BY id),
class_scores AS (
    SELECT target.*, (SELECT prior_0 FROM priors) + coalesce(evidence_0, 0) AS score_0,
        (SELECT prior_1 FROM priors) + coalesce(evidence_1, 0) AS score_1
    FROM target LEFT JOIN evidence USING (id)),
scored AS (SELECT *, (score_1 > score_0)::INT AS prediction FROM class_scores)"""


_QUOTED = r'"(?:[^"\\]|\\+[^\\])*"'
_CLOSED_FIELD = f'(?:{_QUOTED}|[^",][^,]*|)'
_FIELD = f'({_QUOTED}|".*|[^,]*)'


def _unquote(field: str) -> str:
    unquoted = f"""CASE WHEN regexp_full_match({field}, '{_QUOTED}') THEN {field}[2:-2]
        ELSE {field}[2:] END"""
    return rf"""nullif(CASE WHEN {field} LIKE '"%' THEN replace({unquoted}, '\"', '"')
        ELSE {field} END, '')"""


CSV_FIELDS = rf"""
    SELECT file_name, line_no, line, {_unquote("first")} AS _c0, {_unquote("second")} AS _c1,
        regexp_matches(line, '[^\x00-\x20]') AS has_content,
        regexp_full_match(line, '{_CLOSED_FIELD},{_CLOSED_FIELD}') AS well_formed
    FROM (
        SELECT *, unnest(regexp_extract(line, '^{_FIELD}(?:,{_FIELD})?', ['first', 'second']))
        FROM url_csv_lines)"""

CHECKED_LINES = f"""
    SELECT *, CASE
        WHEN trim(line, ' ') = '' THEN 'blank'
        WHEN NOT well_formed THEN 'malformed'
        WHEN coalesce(trim(_c0, ' '), '') = '' THEN 'no_url'
        WHEN trim(_c1, ' ') IN ('0', '1') THEN 'ok'
        ELSE 'bad_label' END AS status
    FROM ({CSV_FIELDS}) WHERE line_no > 1"""
