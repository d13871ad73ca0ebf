"""Evaluate predictions against labels, grouped by the ``by`` columns.

Only rows whose ``label`` and ``prediction`` are each 0 or 1 are evaluated. Null group keys form
their own group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linksieve.functions import metrics
from linksieve.functions.labels import (
    BENIGN,
    MALICIOUS,
    OUTCOMES,
    has_outcome,
    is_valid_label,
    outcome_name,
)
from linksieve.functions.numeric import is_finite
from linksieve.operators.curves import roc_auc
from linksieve.operators.skew import top_k_per_group

RATES = ("accuracy", "precision", "recall", "f1")
LISTED_URL_WIDTH = 80


def filter_valid_predictions(scored: DataFrame) -> DataFrame:
    return scored.where(is_valid_label("label") & is_valid_label("prediction"))


def with_outcome(scored: DataFrame) -> DataFrame:
    """Filter to valid predictions and add ``outcome``: ``TP``, ``TN``, ``FP`` or ``FN``."""
    return filter_valid_predictions(scored).withColumn("outcome", outcome_name())


def confusion_counts(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count ``tp, tn, fp, fn`` in a single pass for each group with valid predictions.

    Also supports streaming DataFrames.
    """
    # Filtering rows instead of groups would make Spark compute a model's predictions twice.
    counts = scored.groupBy(*by).agg(
        *[F.count_if(has_outcome(o)).alias(o) for o in OUTCOMES]
    )
    return counts.where(metrics.total() > 0) if by else counts


def with_metrics(counts: DataFrame) -> DataFrame:
    """Add all metrics derived from the confusion counts, with rates as fractions."""
    return counts.withColumns(
        {
            "total": metrics.total(),
            "accuracy": metrics.accuracy(),
            "precision": metrics.precision(),
            "recall": metrics.recall(),
            "f1": metrics.f1(),
            "fpr": metrics.false_positive_rate(),
            "rmse": metrics.rmse(),
            "hard_auc": metrics.hard_auc(),
        }
    )


def rates_to_percent(report: DataFrame) -> DataFrame:
    """Convert accuracy, precision, recall and F1 to percentages."""
    return report.withColumns({name: 100 * F.col(name) for name in RATES})


def quality_report(
    scored: DataFrame, by: Sequence[str] = (), score: str = "score"
) -> DataFrame:
    """Compute confusion counts, derived metrics and the exact ``auc`` over valid predictions."""
    auc = roc_auc(filter_valid_predictions(scored), by, score).select(*by, "auc")
    unioned = confusion_counts(scored, by).unionByName(auc, allowMissingColumns=True)
    merged = unioned.groupBy(*by).agg(
        *[F.max(name).alias(name) for name in (*OUTCOMES, "auc")]
    )
    return with_metrics(merged)


def confusion_matrix(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unpivot confusion counts to four ``label, prediction, cell, n_rows`` rows, zeros included."""
    cells = [
        F.struct(
            F.lit(label).alias("label"),
            F.lit(prediction).alias("prediction"),
            F.lit(name.upper()).alias("cell"),
            F.col(name).alias("n_rows"),
        )
        for name, (label, prediction) in OUTCOMES.items()
    ]
    return counts.select(*by, F.inline(F.array(*cells)))


def per_class_metrics(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute one-vs-rest support, precision, recall and F1 per class from confusion counts."""

    def class_counts(label: int, tp_col: str, fp_col: str, fn_col: str) -> Column:
        return F.struct(
            F.lit(label).alias("label"),
            F.col(tp_col).alias("tp"),
            F.col(fp_col).alias("fp"),
            F.col(fn_col).alias("fn"),
        )

    per_class = F.array(
        class_counts(BENIGN, "tn", "fn", "fp"),
        class_counts(MALICIOUS, "tp", "fp", "fn"),
    )
    return counts.select(*by, F.inline(per_class)).select(
        *by,
        "label",
        (F.col("tp") + F.col("fn")).alias("support"),
        (F.col("tp") + F.col("fp")).alias("n_predicted"),
        F.col("tp").alias("n_correct"),
        metrics.precision().alias("precision"),
        metrics.recall().alias("recall"),
        metrics.f1().alias("f1"),
    )


def top_k_by_confidence(
    scored: DataFrame,
    tie_break: Sequence[str],
    by: Sequence[str] = (),
    score: str = "score",
    prediction: int = BENIGN,
    k: int = 10,
) -> DataFrame:
    """Return the ``k`` most confident predictions of a class per group, ranked in ``row_no``."""
    candidates = scored.where((F.col("prediction") == prediction) & is_finite(score))
    confidence_order = F.asc(score) if prediction == BENIGN else F.desc(score)
    return top_k_per_group(
        candidates, [confidence_order, *map(F.asc, tie_break)], k, by
    )


def pairwise_agreement(scans: DataFrame) -> DataFrame:
    """For each detector pair, count the shared URLs that both, one or neither got correct.

    Only each detector's latest valid scan of a URL is used. URLs are first aggregated by their
    correctness pattern, so pairs are exploded once per distinct pattern rather than once per URL.
    """
    is_correct = F.col("label") == F.col("prediction")
    pattern_counts = (
        filter_valid_predictions(scans)
        .dropna(subset=["url_id", "detector"])
        .groupBy("url_id", "detector")
        .agg(F.max_by(is_correct, "scan_id").alias("right"))
        .groupBy("url_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("detector", "right"))).alias("pattern")
        )
        .groupBy("pattern")
        .agg(F.count("*").alias("n_urls"))
    )
    remaining_detectors = F.slice("pattern", F.col("place") + 2, F.size("pattern"))
    exploded = pattern_counts.select("*", F.posexplode("pattern").alias("place", "a"))
    pairs = exploded.select("n_urls", "a", F.explode(remaining_detectors).alias("b"))

    def count_urls_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n_urls")).otherwise(0))

    a_correct = F.col("a.right")
    b_correct = F.col("b.right")
    pair_keys = [
        F.col("a.detector").alias("detector_a"),
        F.col("b.detector").alias("detector_b"),
    ]
    return pairs.groupBy(*pair_keys).agg(
        F.sum("n_urls").alias("n_urls"),
        count_urls_if(a_correct & b_correct).alias("both_right"),
        count_urls_if(a_correct & ~b_correct).alias("only_a_right"),
        count_urls_if(~a_correct & b_correct).alias("only_b_right"),
        count_urls_if(~a_correct & ~b_correct).alias("both_wrong"),
    )
