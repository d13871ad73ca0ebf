"""Run each streaming job until all available input is processed, and return its stored output.

Given the ``folder`` of an earlier run, a job resumes from its checkpoint and reads only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from linksieve.operators.model import LinearModel
from linksieve.operators.naive_bayes import NaiveBayesModel
from linksieve.sources.files import scratch_folder
from linksieve.sources.tables import read_table, stream_table
from linksieve.streaming.decisions import LatestDecisions
from linksieve.streaming.online import OnlineTraining
from linksieve.streaming.requests import Blocklist, HourlyFlagRate, RequestVerdicts
from linksieve.streaming.scans import DailyConfusion, DelayedVerdicts
from linksieve.streaming.vocabulary import LiveVocabulary


def _load_or_fit_model(spark: SparkSession, data_dir: str, folder: str) -> LinearModel:
    """Fit naive Bayes on the first run, then reload it so scores are stable across restarts."""

    def fit() -> LinearModel:
        return NaiveBayesModel.fit(
            read_table(spark, data_dir, "labeled_urls")
        ).as_linear()

    return LinearModel.pinned(spark, f"{folder}/model", fit)


def stream_score_requests(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Score each incoming request with naive Bayes."""
    folder = folder or scratch_folder(spark, "verdicts")
    job = RequestVerdicts(spark, folder, _load_or_fit_model(spark, data_dir, folder))
    return job.catch_up(stream_table(spark, data_dir, "url_requests"))


def stream_flag_rate_by_hour(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Return the hourly fraction of requests flagged by naive Bayes."""
    folder = folder or scratch_folder(spark, "flag-rate")
    job = HourlyFlagRate(spark, folder, _load_or_fit_model(spark, data_dir, folder))
    return job.catch_up(stream_table(spark, data_dir, "url_requests"))


def stream_blocklist(spark: SparkSession, data_dir: str, folder: str = "") -> DataFrame:
    """Return the requested URLs flagged by naive Bayes.

    Each row includes request and client counts, and first-seen and last-seen timestamps.
    """
    folder = folder or scratch_folder(spark, "blocklist")
    job = Blocklist(spark, folder, _load_or_fit_model(spark, data_dir, folder))
    return job.catch_up(stream_table(spark, data_dir, "url_requests"))


def stream_vocabulary(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Return the vocabulary and IDF of all labeled URLs received so far."""
    job = LiveVocabulary(spark, folder or scratch_folder(spark, "vocabulary"))
    return job.catch_up(stream_table(spark, data_dir, "labeled_urls"))


def stream_label_upsert(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Upsert label updates and return the latest decision for each URL."""
    job = LatestDecisions(spark, folder or scratch_folder(spark, "decisions"))
    return job.catch_up(stream_table(spark, data_dir, "label_updates"))


def stream_confusion_by_day(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Each detector's daily confusion counts, precision and recall."""
    job = DailyConfusion(spark, folder or scratch_folder(spark, "daily-confusion"))
    return job.catch_up(stream_table(spark, data_dir, "detector_scores"))


def stream_delayed_verdicts(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Compare each scan's prediction with the labels set for its URL in the next seven days."""
    job = DelayedVerdicts(spark, folder or scratch_folder(spark, "delayed-verdicts"))
    return job.catch_up(
        stream_table(spark, data_dir, "detector_scores"),
        stream_table(spark, data_dir, "label_updates"),
    )


def stream_online_logreg(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Return the prequential (test-then-train) learning curve of online logistic regression."""
    job = OnlineTraining(spark, folder or scratch_folder(spark, "online"))
    return job.catch_up(stream_table(spark, data_dir, "labeled_urls"))
