"""Evaluate external detectors from their scan logs. A null detector is treated as its own group."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linksieve.functions.labels import OUTCOMES, is_benign
from linksieve.functions.text import truncate_text
from linksieve.operators import curves, evaluation, sketches
from linksieve.operators.evaluation import RATES
from linksieve.operators.skew import salted_lookup, sparse_lookup
from linksieve.sources.tables import read_table

BY_DETECTOR = ("detector",)


def _read_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "detector_scores")


def _read_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labeled_urls").select("url_id", "url")


def _counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.confusion_counts(_read_scans(spark, data_dir), BY_DETECTOR)


def _confusion_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    return curves.confusion_by_threshold(_read_scans(spark, data_dir), BY_DETECTOR)


def filter_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each scan that has a valid label and prediction as TP, TN, FP or FN."""
    tagged = evaluation.with_outcome(_read_scans(spark, data_dir))
    return tagged.select("scan_id", "url_id", "detector", "outcome")


def filter_by_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scans with a benign prediction, joined to their URLs."""
    predicted_benign = _read_scans(spark, data_dir).where(is_benign("prediction"))
    joined = salted_lookup(
        predicted_benign, _read_urls(spark, data_dir), ["url_id"], spread_by="scan_id"
    )
    return joined.select("scan_id", "detector", "url", "label", "prediction")


def top_confident(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each detector's ten most confident benign predictions, with their URLs."""
    top_scans = evaluation.top_k_by_confidence(
        _read_scans(spark, data_dir), ["scan_id"], BY_DETECTOR
    )
    joined = sparse_lookup(
        top_scans.drop("scored_at"), _read_urls(spark, data_dir), "url_id"
    )
    url = truncate_text(F.col("url"), evaluation.LISTED_URL_WIDTH).alias("url")
    return joined.select("detector", "row_no", "scan_id", url, "label", "score")


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each detector's confusion counts, accuracy, precision, recall and F1."""
    report = evaluation.with_metrics(_counts(spark, data_dir))
    return report.select("detector", *OUTCOMES, "total", *RATES)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each detector's confusion matrix, one row per cell."""
    return evaluation.confusion_matrix(_counts(spark, data_dir), BY_DETECTOR)


def per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and support per detector and class."""
    return evaluation.per_class_metrics(_counts(spark, data_dir), BY_DETECTOR)


def model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare detectors on counts, percentage metrics, RMSE, and hard-label and score-based AUC."""
    report = evaluation.rates_to_percent(
        evaluation.quality_report(_read_scans(spark, data_dir), BY_DETECTOR)
    )
    return report.select(
        "detector", *OUTCOMES, "total", *RATES, "rmse", "hard_auc", "auc"
    )


def metrics_by_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics per detector and feed to show where each detector underperforms."""
    feeds = read_table(spark, data_dir, "labeled_urls").select("url_id", "feed")
    scans = evaluation.filter_valid_predictions(_read_scans(spark, data_dir))
    scans = salted_lookup(scans, feeds, ["url_id"], spread_by="scan_id")
    report = evaluation.with_metrics(
        evaluation.confusion_counts(scans, ["detector", "feed"])
    )
    return report.select("detector", "feed", *OUTCOMES, "precision", "recall", "fpr")


def detector_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each detector pair, count the URLs that both, only one or neither classify correctly."""
    return evaluation.pairwise_agreement(_read_scans(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each detector's exact area under the ROC curve."""
    return curves.roc_auc(_read_scans(spark, data_dir), BY_DETECTOR)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each detector's exact ROC curve."""
    return curves.roc_curve(_confusion_by_threshold(spark, data_dir), BY_DETECTOR)


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each detector's exact precision-recall curve."""
    return curves.pr_curve(_confusion_by_threshold(spark, data_dir), BY_DETECTOR)


def f_measure_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each detector's F1 at every distinct score threshold."""
    return curves.f_measure_curve(_confusion_by_threshold(spark, data_dir), BY_DETECTOR)


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the threshold that maximizes each detector's F1."""
    return curves.best_threshold(_confusion_by_threshold(spark, data_dir), BY_DETECTOR)


def threshold_at_false_alarm_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each detector's threshold and recall at a maximum FPR of 0.1%, 1% and 5%."""
    return curves.thresholds_at_fpr(
        _confusion_by_threshold(spark, data_dir), BY_DETECTOR
    )


def thinned_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each detector's curves to at most 1,000 exact points for plotting."""
    return curves.downsample_curves(
        _confusion_by_threshold(spark, data_dir), BY_DETECTOR
    )


def binned_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each detector's AUC in one pass using 1,000 score bins."""
    return sketches.binned_roc_auc(_read_scans(spark, data_dir), BY_DETECTOR)


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate score percentiles per detector and class to show how much the classes overlap."""
    return sketches.score_percentiles(_read_scans(spark, data_dir), BY_DETECTOR)
