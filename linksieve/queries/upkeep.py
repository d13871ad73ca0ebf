"""Ingest CSV deliveries and label corrections, and keep the serving model up to date."""

from pyspark.sql import DataFrame, SparkSession

from linksieve.operators import validation
from linksieve.operators.naive_bayes import NaiveBayesModel, unpivot_by_label
from linksieve.plans.ingest import DeliveryStore
from linksieve.plans.label_store import LabelStore
from linksieve.plans.refresh import NaiveBayesState
from linksieve.plans.retraining import Retraining
from linksieve.sources.files import scratch_folder
from linksieve.sources.tables import read_table


def csv_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types for each CSV file to detect files with non-integer labels."""
    return validation.infer_types(read_table(spark, data_dir, "url_csv_lines"))


def ingest_labeled_csv(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Ingest CSV lines and return each line's status: accepted, or the rejection reason."""
    store = DeliveryStore(spark, folder or scratch_folder(spark, "deliveries"))
    store.load(read_table(spark, data_dir, "url_csv_lines"))
    return store.lines().select("file_name", "line_no", "status", "url", "label")


def merge_label_updates(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Merge all updates, inserts and deletes into the label store and return its contents."""
    store = LabelStore(spark, folder or scratch_folder(spark, "labels"))
    store.import_rows(read_table(spark, data_dir, "labeled_urls"))
    store.merge(read_table(spark, data_dir, "label_updates"))
    return store.read()


def refresh_naive_bayes(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Save naive Bayes counts for the labeled set, then apply label updates incrementally."""
    folder = folder or scratch_folder(spark, "refresh")
    label_store = LabelStore(spark, f"{folder}/labels")
    state = NaiveBayesState(spark, f"{folder}/naive_bayes")
    label_store.import_rows(read_table(spark, data_dir, "labeled_urls"))
    state.catch_up(label_store)
    label_store.merge(read_table(spark, data_dir, "label_updates"))
    state.catch_up(label_store)
    return unpivot_by_label(state.estimates())


def retrain_and_promote(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Run one retraining cycle. The initial baseline is naive Bayes on the uncorrected labels."""
    job = Retraining(spark, folder or scratch_folder(spark, "retraining"))
    labeled_df = read_table(spark, data_dir, "labeled_urls")
    if not job.registry.versions():
        job.registry.promote(NaiveBayesModel.fit(labeled_df).as_linear())
    job.take_in(
        labeled_df,
        read_table(spark, data_dir, "label_updates"),
        read_table(spark, data_dir, "url_csv_lines"),
    )
    return job.retrain(read_table(spark, data_dir, "audit_urls"), tuned_thresholds=True)
