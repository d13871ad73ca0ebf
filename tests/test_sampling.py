import math

import pytest
from pyspark.sql import functions as F

from linksieve.operators import profiling, sampling

N_ROWS = 20_000


@pytest.fixture
def labeled(spark):
    """Return a DataFrame whose labels are 20% malicious, 70% benign and 10% null or invalid."""
    label = "CASE WHEN id % 10 < 2 THEN 1 WHEN id % 10 < 9 THEN 0 WHEN id % 20 = 9 THEN 2 END"
    return spark.range(N_ROWS).withColumn("label", F.expr(label))


def sizes(df, column):
    return dict(df.groupBy(column).count().collect())


def approx_binomial_count(n, p):
    return pytest.approx(n * p, abs=5 * math.sqrt(n * p * (1 - p)))


def test_default_undersampling_rate_is_malicious_fraction_of_all_rows(labeled):
    sampled_df = sampling.undersample(labeled, "id")
    assert sizes(sampled_df, "label") == {
        1: 4000,
        0: approx_binomial_count(14_000, 0.2),
    }


def test_balanced_undersampling_equalizes_class_counts(labeled):
    sampled_df = sampling.undersample(labeled, "id", sampling.balancing_rate(labeled))
    assert sizes(sampled_df, "label") == {
        1: 4000,
        0: approx_binomial_count(14_000, 4 / 14),
    }


def test_balancing_rate_is_one_when_benign_is_minority_class(labeled):
    assert sampling.balancing_rate(labeled.where("label = 1")) == 1
    assert sampling.balancing_rate(labeled.where("label = 1 OR id < 100")) == 1


def test_sample_split_and_fold_are_independent(labeled):
    sampled_df = sampling.with_split(
        sampling.bernoulli_sample(labeled, "id", 0.5), "id"
    )
    split_counts = sizes(sampled_df, "split")
    assert split_counts == {
        "train": approx_binomial_count(N_ROWS, 0.4),
        "test": approx_binomial_count(N_ROWS, 0.1),
    }
    fold_counts = sizes(
        sampling.with_fold(sampled_df.where("split = 'test'"), "id"), "fold"
    )
    assert fold_counts == dict.fromkeys(range(5), approx_binomial_count(N_ROWS, 0.02))


def test_sampling_depends_on_seed_but_not_partitioning(labeled):
    def sample_and_split(df, seed):
        sampled_df = sampling.undersample(df, "id", seed=seed)
        return set(sampling.with_split(sampled_df, "id", seed=seed).collect())

    assert sample_and_split(labeled.coalesce(1), 1) == sample_and_split(
        labeled.repartition(13), 1
    )
    assert sample_and_split(labeled, 1) != sample_and_split(labeled, 2)


def test_profiled_stage_counts_match_actual_row_counts(labeled):
    counts = profiling.class_counts(labeled, sampling.sampling_stages("id", 0.2))
    split_counts = sizes(
        sampling.with_split(sampling.undersample(labeled, "id"), "id"), "split"
    )
    totals = dict(counts.select("stage", "stage_rows").collect())
    assert totals == split_counts | {"all": N_ROWS, "kept": sum(split_counts.values())}
