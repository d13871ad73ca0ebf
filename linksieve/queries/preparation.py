"""Inspect, sample and split the labeled URLs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linksieve.functions.labels import MALICIOUS, is_valid_label
from linksieve.functions.numeric import sparse_vector_values, vector_sum
from linksieve.operators import profiling, sampling
from linksieve.plans.training_set import DEFAULT_PREPARATION, TrainingSet
from linksieve.sources.files import scratch_folder
from linksieve.sources.tables import read_table

LABELING_SHARE = 0.1


def filter_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows labeled malicious."""
    return profiling.of_class(read_table(spark, data_dir, "labeled_urls"), MALICIOUS)


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the labeled and audit URLs without deduplicating."""
    return profiling.union_datasets(
        read_table(spark, data_dir, "labeled_urls"),
        read_table(spark, data_dir, "audit_urls"),
    )


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five labeled rows, truncating long URLs."""
    labeled_df = read_table(spark, data_dir, "labeled_urls")
    return profiling.preview(labeled_df.select("url_id", "url", "label"), "url_id")


def positive_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return class counts and the malicious fraction, which sets the undersampling rate."""
    return profiling.class_balance(read_table(spark, data_dir, "labeled_urls"))


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per label in the full, undersampled, training and test sets."""
    return DEFAULT_PREPARATION.class_counts(read_table(spark, data_dir, "labeled_urls"))


def dataset_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count training and test rows after undersampling and splitting."""
    labeled_df = read_table(spark, data_dir, "labeled_urls")
    return profiling.split_sizes(DEFAULT_PREPARATION.sample_and_split(labeled_df))


def bernoulli_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 10% sample of requests for manual labeling."""
    requests_df = read_table(spark, data_dir, "url_requests").select(
        "request_id", "url"
    )
    return sampling.bernoulli_sample(
        requests_df, "request_id", LABELING_SHARE
    ).distinct()


def undersample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep all malicious rows and sample benign rows at a rate equal to the malicious fraction."""
    labeled_df = read_table(spark, data_dir, "labeled_urls").select(
        "url_id", "url", "label"
    )
    return sampling.undersample(labeled_df, "url_id")


def undersample_balanced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep all malicious rows and sample approximately the same number of benign rows."""
    labeled_df = read_table(spark, data_dir, "labeled_urls").select(
        "url_id", "url", "label"
    )
    return sampling.undersample(
        labeled_df, "url_id", sampling.balancing_rate(labeled_df)
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labeled row to train or test using a deterministic 80/20 split."""
    labeled_df = read_table(spark, data_dir, "labeled_urls")
    return sampling.with_split(labeled_df.select("url_id", "label"), "url_id")


def fold_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a cross-validation fold to each row labeled 0 or 1."""
    df = read_table(spark, data_dir, "labeled_urls")
    return sampling.with_fold(
        df.where(is_valid_label()).select("url_id", "label"), "url_id"
    )


def prepare_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training and test sets and return each row's term count and total weight."""
    folder = f"{scratch_folder(spark, 'prepare')}/training_set"
    training_set = TrainingSet.prepare(
        read_table(spark, data_dir, "labeled_urls"), folder
    )
    return training_set.examples.rows.select(
        "url_id",
        "label",
        "split",
        F.size(sparse_vector_values("features")).alias("n_terms"),
        vector_sum("features").alias("total_weight"),
    )
