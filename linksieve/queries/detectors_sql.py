"""DuckDB SQL equivalents of the queries in :mod:`linksieve.queries.detectors`."""

from linksieve.queries.common_sql import (
    ACCURACY,
    CONFUSION_COUNTS,
    F1,
    HARD_AUC,
    PRECISION,
    RATES,
    RECALL,
)

_VALID_SCANS = "(FROM detector_scores WHERE label IN (0, 1) AND prediction IN (0, 1))"
_COUNTS = f"(SELECT detector, {CONFUSION_COUNTS} FROM {_VALID_SCANS} GROUP BY detector)"
_AUC = "sum(neg * (tp - pos / 2)) / nullif(sum(pos) * sum(neg), 0)"


def _with_curve(scans: str = "detector_scores") -> str:
    return f"""
WITH tied AS (
    SELECT detector, score AS threshold, sum(label) AS pos, sum(1 - label) AS neg
    FROM {scans} WHERE label IN (0, 1) AND isfinite(score) GROUP BY ALL),
running AS (
    SELECT *, row_number() OVER down AS point, sum(pos) OVER down AS tp, sum(neg) OVER down AS fp,
        sum(pos) OVER whole AS positives, sum(neg) OVER whole AS negatives
    FROM tied
    WINDOW whole AS (PARTITION BY detector),
        down AS (PARTITION BY detector ORDER BY threshold DESC)),
curve AS (
    SELECT *, tp / nullif(positives, 0) AS recall, fp / nullif(negatives, 0) AS fpr,
        tp / (tp + fp) AS "precision", 2 * tp / (tp + fp + positives) AS f_measure
    FROM running)"""


SCAN_OUTCOMES = f"""
SELECT scan_id, url_id, detector, ['TN', 'FP', 'FN', 'TP'][2 * label + prediction + 1] AS outcome
FROM {_VALID_SCANS}"""

PASSED_SCANS = """
SELECT scan_id, detector, url, scan.label, prediction
FROM detector_scores AS scan LEFT JOIN labeled_urls USING (url_id) WHERE prediction = 0"""

MOST_CONFIDENT_BENIGN = """
SELECT detector, (row_number() OVER (PARTITION BY detector ORDER BY score, scan_id))::INT AS row_no,
    scan_id, CASE WHEN length(url) > 80 THEN url[:77] || '...' ELSE url END AS url,
    scan.label, score
FROM detector_scores AS scan LEFT JOIN labeled_urls USING (url_id)
WHERE prediction = 0 AND isfinite(score) QUALIFY row_no <= 10"""

METRICS = f"SELECT *, tp + tn + fp + fn AS total, {RATES} FROM {_COUNTS}"

CONFUSION_CELLS = f"""
SELECT detector, unnest([0, 0, 1, 1]) AS label, unnest([0, 1, 0, 1]) AS prediction,
    unnest(['TN', 'FP', 'FN', 'TP']) AS cell, unnest([tn, fp, fn, tp]) AS n_rows
FROM {_COUNTS}"""

CLASS_METRICS = f"""
SELECT detector, class AS label, count(*) FILTER (truth = class) AS support,
    count(*) FILTER (prediction = class) AS n_predicted,
    count(*) FILTER (truth = class AND prediction = class) AS n_correct,
    n_correct / nullif(n_predicted, 0) AS "precision", n_correct / nullif(support, 0) AS recall,
    2 * n_correct / nullif(support + n_predicted, 0) AS f1
FROM (SELECT detector, label AS truth, prediction, unnest([0, 1]) AS class FROM {_VALID_SCANS})
GROUP BY detector, class"""

REPORT = f"""{_with_curve(_VALID_SCANS)},
areas AS (SELECT detector, {_AUC} AS auc FROM curve GROUP BY detector)
SELECT counts.*, tp + tn + fp + fn AS total, 100 * {ACCURACY} AS accuracy,
    100 * {PRECISION} AS "precision", 100 * {RECALL} AS recall, 100 * {F1} AS f1,
    sqrt((fp + fn) / total) AS rmse, {HARD_AUC} AS hard_auc, auc
FROM {_COUNTS} AS counts LEFT JOIN areas ON counts.detector IS NOT DISTINCT FROM areas.detector"""

FEED_METRICS = f"""
SELECT detector, feed, {CONFUSION_COUNTS},
    {PRECISION} AS "precision", {RECALL} AS recall, fp / nullif(fp + tn, 0) AS fpr
FROM {_VALID_SCANS} LEFT JOIN (SELECT url_id, feed FROM labeled_urls) USING (url_id)
GROUP BY detector, feed"""

PAIRWISE_AGREEMENT = f"""
WITH latest AS (
    SELECT url_id, detector, label = prediction AS correct FROM {_VALID_SCANS}
    QUALIFY row_number() OVER (PARTITION BY url_id, detector ORDER BY scan_id DESC) = 1)
SELECT a.detector AS detector_a, b.detector AS detector_b, count(*) AS n_urls,
    count(*) FILTER (a.correct AND b.correct) AS both_right,
    count(*) FILTER (a.correct AND NOT b.correct) AS only_a_right,
    count(*) FILTER (b.correct AND NOT a.correct) AS only_b_right,
    count(*) FILTER (NOT a.correct AND NOT b.correct) AS both_wrong
FROM latest AS a JOIN latest AS b ON a.url_id = b.url_id AND a.detector < b.detector GROUP BY ALL"""

ROC_AUC = f"""{_with_curve()}
SELECT detector, sum(pos)::BIGINT AS n_positive, sum(neg)::BIGINT AS n_negative, {_AUC} AS auc
FROM curve GROUP BY detector"""

ROC_CURVE = f"""{_with_curve()}
SELECT detector, point, threshold, fpr, recall AS tpr FROM curve
UNION ALL SELECT detector, 0, NULL, 0, 0 FROM curve GROUP BY detector
UNION ALL SELECT detector, count(*) + 1, NULL, 1, 1 FROM curve GROUP BY detector"""

PR_CURVE = f"""{_with_curve()}
SELECT detector, point, threshold, recall, "precision" FROM curve
UNION ALL SELECT detector, 0, NULL, 0, "precision" FROM curve WHERE point = 1"""

F_MEASURE_CURVE = (
    f"{_with_curve()} SELECT detector, point, threshold, f_measure FROM curve"
)

BEST_THRESHOLDS = f"""{_with_curve()}
SELECT detector, threshold, f_measure, "precision", recall FROM curve
QUALIFY row_number() OVER (PARTITION BY detector ORDER BY f_measure DESC, threshold DESC) = 1"""

FALSE_ALARM_THRESHOLDS = f"""{_with_curve()},
limited AS (
    SELECT *, unnest([0.001, 0.01, 0.05]::DOUBLE[]) AS max_fpr FROM curve
    WHERE positives > 0 AND negatives > 0)
SELECT detector, max_fpr, min(threshold) FILTER (fpr <= max_fpr) AS threshold,
    coalesce(arg_min(fpr, threshold) FILTER (fpr <= max_fpr), 0) AS fpr,
    coalesce(arg_min(recall, threshold) FILTER (fpr <= max_fpr), 0) AS recall
FROM limited GROUP BY detector, max_fpr"""

DOWNSAMPLED_CURVES = f"""{_with_curve()},
stepped AS (SELECT *, 1000 * (tp + fp) // (positives + negatives) AS step FROM curve)
SELECT detector, threshold, recall, fpr, "precision" FROM stepped WHERE step > 0
QUALIFY row_number() OVER (PARTITION BY detector, step ORDER BY point) = 1"""
