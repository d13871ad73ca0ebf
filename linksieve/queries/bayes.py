"""Fit, apply and evaluate multinomial naive Bayes."""

from pyspark.sql import DataFrame, SparkSession

from linksieve.functions import metrics
from linksieve.functions.labels import OUTCOMES
from linksieve.operators import backtest, naive_bayes
from linksieve.operators.evaluation import RATES
from linksieve.operators.naive_bayes import NaiveBayesModel
from linksieve.plans import holdout
from linksieve.sources.tables import read_table


def naive_bayes_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log prior and the log likelihood of every vocabulary term for each class."""
    statistics = naive_bayes.class_statistics(
        read_table(spark, data_dir, "labeled_urls")
    )
    return naive_bayes.unpivot_by_label(naive_bayes.estimate_parameters(statistics))


def naive_bayes_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class scores, probability and predicted class of each audit URL."""
    model = NaiveBayesModel.fit(read_table(spark, data_dir, "labeled_urls"))
    scored = model.score(read_table(spark, data_dir, "audit_urls"))
    return scored.select(
        "audit_id", "label", "score_0", "score_1", "probability", "prediction"
    )


def project_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each audit URL with its label and predicted class for manual review."""
    model = NaiveBayesModel.fit(read_table(spark, data_dir, "labeled_urls")).as_linear()
    scored = model.score(read_table(spark, data_dir, "audit_urls"))
    return scored.select("audit_id", "url", "label", "prediction")


def explain_flagged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three contributing terms for each audit URL flagged as malicious."""
    model = NaiveBayesModel.fit(read_table(spark, data_dir, "labeled_urls")).as_linear()
    return model.explain(read_table(spark, data_dir, "audit_urls"), "audit_id")


def naive_bayes_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate on the 20% test split of the undersampled labeled set."""
    report = holdout.naive_bayes_holdout(read_table(spark, data_dir, "labeled_urls"))
    return report.select("n_train", "n_test", *OUTCOMES, *RATES, "hard_auc")


def split_first_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate at the original class balance, on a 20% test split held out before sampling."""
    report = holdout.split_first_holdout(read_table(spark, data_dir, "labeled_urls"))
    return report.select("n_train", "n_test", *OUTCOMES, *RATES)


def weekly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a model that is retrained every Monday and evaluated on the following week."""
    weekly_results = backtest.weekly_backtest(
        read_table(spark, data_dir, "labeled_urls")
    )
    return weekly_results.select(
        "week_start", "n_train", *OUTCOMES, metrics.f1().alias("f1")
    )
