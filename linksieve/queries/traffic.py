"""Profile and score the URL request log."""

from pyspark.sql import DataFrame, SparkSession

from linksieve.functions.times import utc_day
from linksieve.operators import sketches
from linksieve.operators.features import Featurizer
from linksieve.operators.learners import LogisticRegression, NaiveBayes
from linksieve.plans import request_scoring
from linksieve.plans.label_store import LabelStore
from linksieve.plans.registry import ModelRegistry
from linksieve.plans.rescoring import Rescoring
from linksieve.sources.files import exists, scratch_folder, scratch_scope, stage
from linksieve.sources.tables import read_table


def _read_requests_with_day(spark: SparkSession, data_dir: str) -> DataFrame:
    requests_df = read_table(spark, data_dir, "url_requests")
    return requests_df.withColumn("request_day", utc_day("requested_at"))


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily vocabulary coverage of the requests. A decline means a refit is needed."""
    featurizer = Featurizer.fit(read_table(spark, data_dir, "labeled_urls"))
    coverage_df = featurizer.coverage(
        _read_requests_with_day(spark, data_dir), "request_id", ["request_day"]
    )
    return coverage_df.withColumnRenamed("n_rows", "n_requests")


def approx_distinct_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct URLs and terms in each day's requests."""
    return sketches.distinct_urls_and_terms(
        _read_requests_with_day(spark, data_dir), ["request_day"]
    )


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return terms that each account for at least 0.1% of term occurrences in the request log."""
    return sketches.frequent_terms(read_table(spark, data_dir, "url_requests"))


def score_request_log(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Train and save logistic regression, then score each request with the saved model."""
    folder = folder or scratch_folder(spark, "request-log")
    model_dir = f"{folder}/model"
    out_dir = f"{folder}/scores"
    if not exists(spark, model_dir):
        labeled_df = read_table(spark, data_dir, "labeled_urls")
        request_scoring.train_model(labeled_df, LogisticRegression(), model_dir)
    request_scoring.score_requests(
        read_table(spark, data_dir, "url_requests"), model_dir, out_dir
    )
    scored_df = request_scoring.read_scores(spark, out_dir)
    return scored_df.select("request_id", "request_day", "probability", "prediction")


def rescore_after_retraining(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Return requested URLs whose prediction changes after retraining on analyst corrections.

    Each of the two naive Bayes models is saved with the threshold that maximizes its training F1.
    """
    folder = folder or scratch_folder(spark, "rescoring")
    labeled_df = read_table(spark, data_dir, "labeled_urls")
    label_store = LabelStore(spark, f"{folder}/labels")
    label_store.import_rows(labeled_df)
    label_store.merge(read_table(spark, data_dir, "label_updates"))
    registry = ModelRegistry(spark, f"{folder}/models")
    for version, df in enumerate([labeled_df, label_store.read()], start=1):
        if version not in registry.versions():
            model_dir = registry.folder_of(version)
            with scratch_scope():
                # Training reads its input twice, so stage the corrected rows to run the join once.
                train_df = (
                    df
                    if df is labeled_df
                    else stage(df.select("url", "label"), "labels")
                )
                request_scoring.train_model(
                    train_df, NaiveBayes(), model_dir, tuned_threshold=True
                )
    job = Rescoring(spark, f"{folder}/rescored", registry)
    job.catch_up(read_table(spark, data_dir, "url_requests"))
    return job.changed_urls()
