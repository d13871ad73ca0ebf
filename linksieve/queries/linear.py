"""Fit, tune, apply and inspect logistic regression and linear SVM models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linksieve.functions.labels import OUTCOMES
from linksieve.operators import curves, tuning
from linksieve.operators.evaluation import RATES
from linksieve.operators.learners import (
    Examples,
    Learner,
    LinearSvm,
    LogisticRegression,
)
from linksieve.operators.model import LinearModel
from linksieve.plans import holdout
from linksieve.plans.diagnostics import training_and_audit_auc
from linksieve.plans.training_set import TrainingSet
from linksieve.sources.files import scratch_folder
from linksieve.sources.tables import read_table


def _examples(spark: SparkSession, data_dir: str) -> Examples:
    return Examples.from_urls(read_table(spark, data_dir, "labeled_urls"))


def _model_table(spark: SparkSession, model: LinearModel) -> DataFrame:
    return model.table(spark).select(
        "term",
        "idf",
        "coefficient",
        F.lit(model.intercept).alias("intercept"),
        F.lit(model.objective_history[-1]).alias("objective"),
    )


def _run_holdout(
    spark: SparkSession, data_dir: str, learner: Learner, table: str
) -> DataFrame:
    folder = scratch_folder(spark, "holdout")
    labeled_df = read_table(spark, data_dir, "labeled_urls")
    training_set = TrainingSet.prepare(labeled_df, f"{folder}/training_set")
    holdout.run_holdout(training_set, learner, f"{folder}/results")
    return spark.read.parquet(f"{folder}/results/{table}")


def _search_penalties(
    spark: SparkSession, data_dir: str, folder: str
) -> tuning.SearchResult:
    labeled_df = read_table(spark, data_dir, "labeled_urls")
    return tuning.search_penalties(
        labeled_df, "url_id", folder or scratch_folder(spark, "search")
    )


def logreg_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit L2-regularized logistic regression on the labeled set and return its coefficients."""
    return _model_table(spark, LogisticRegression().fit(_examples(spark, data_dir)))


def logreg_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the margin, probability and predicted class for each audit URL."""
    model = LogisticRegression().fit(_examples(spark, data_dir))
    scored_df = model.score(read_table(spark, data_dir, "audit_urls"))
    return scored_df.select("audit_id", "label", "margin", "probability", "prediction")


def logreg_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predictions for the 20% test split of the undersampled labeled set."""
    scored_df = _run_holdout(spark, data_dir, LogisticRegression(), "predictions")
    return scored_df.select("url_id", "url", "label", "probability", "prediction")


def logreg_holdout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate logistic regression on the 20% test split of the undersampled labeled set."""
    report_df = _run_holdout(spark, data_dir, LogisticRegression(), "report")
    return report_df.select(
        "n_train", "n_test", "test_positives", *OUTCOMES, *RATES, "auc"
    )


def logreg_surest_benign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten test URLs that logistic regression scores as most likely benign.

    Any malicious URL among them is a high-confidence false negative.
    """
    return _run_holdout(spark, data_dir, LogisticRegression(), "surest_benign")


def repeated_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logistic regression metrics for five different splits, along with their mean."""
    labeled_df = read_table(spark, data_dir, "labeled_urls")
    return holdout.repeated_holdout(labeled_df, LogisticRegression())


def linear_svm_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear SVM on the labeled set for ten iterations and return its coefficients."""
    return _model_table(spark, LinearSvm().fit(_examples(spark, data_dir)))


def linear_svm_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SVM margin and predicted class for each audit URL."""
    model = LinearSvm().fit(_examples(spark, data_dir))
    scored_df = model.score(read_table(spark, data_dir, "audit_urls"))
    return scored_df.select("audit_id", "label", "margin", "prediction")


def linear_svm_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the SVM on the 20% test split of the undersampled labeled set."""
    report_df = _run_holdout(spark, data_dir, LinearSvm(), "report")
    return report_df.select(
        "n_train", "n_test", "test_positives", *OUTCOMES, *RATES, "rmse", "auc"
    )


def param_grid_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return model size and audit metrics for each of the nine regularization settings."""
    audit_df = read_table(spark, data_dir, "audit_urls")
    return tuning.compare_penalties(
        _examples(spark, data_dir), tuning.penalty_grid(), audit_df
    )


def cross_validate(spark: SparkSession, data_dir: str, folder: str = "") -> DataFrame:
    """Return the mean five-fold AUC for each regularization setting, flagging the best one."""
    return tuning.search_table(spark, _search_penalties(spark, data_dir, folder))


def best_model_score(spark: SparkSession, data_dir: str, folder: str = "") -> DataFrame:
    """Score the audit URLs with the best cross-validated model, refitted on all labeled rows."""
    search_result = _search_penalties(spark, data_dir, folder)
    return search_result.model.score(read_table(spark, data_dir, "audit_urls")).select(
        "audit_id",
        "label",
        F.lit(search_result.best.reg_param).alias("reg_param"),
        F.lit(search_result.best.elastic_net).alias("elastic_net"),
        "probability",
        "prediction",
    )


def sorted_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logistic regression terms sorted by coefficient, most benign to most malicious."""
    return (
        LogisticRegression().fit(_examples(spark, data_dir)).sorted_coefficients(spark)
    )


def objective_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regularized logistic loss at initialization and after each iteration."""
    return LogisticRegression().fit(_examples(spark, data_dir)).history(spark)


def training_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training and audit AUC of logistic regression. A gap indicates overfitting."""
    examples = _examples(spark, data_dir)
    model = LogisticRegression().fit(examples)
    return training_and_audit_auc(
        model, examples, read_table(spark, data_dir, "audit_urls")
    )


def logreg_training_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the training ROC, precision-recall and F-measure curves at 1,001 thresholds."""
    examples = _examples(spark, data_dir)
    scored_df = LogisticRegression().fit(examples).score_features(examples.rows)
    return curves.probability_grid_curves(scored_df)


def tuned_threshold_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the audit URLs using the threshold that maximizes training F1."""
    examples = _examples(spark, data_dir)
    model = tuning.tune_threshold(LogisticRegression().fit(examples), examples)
    return model.score(read_table(spark, data_dir, "audit_urls")).select(
        "audit_id",
        "label",
        "probability",
        F.lit(model.threshold).alias("threshold"),
        "prediction",
    )
