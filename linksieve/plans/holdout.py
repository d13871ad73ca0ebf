"""Evaluate a classifier on held-out URLs."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linksieve.concurrency import map_concurrently
from linksieve.functions.labels import OUTCOMES, is_valid_label
from linksieve.functions.text import truncate_text
from linksieve.operators import evaluation, sampling
from linksieve.operators.learners import Examples, Learner
from linksieve.operators.naive_bayes import NaiveBayesModel
from linksieve.plans.training_set import DEFAULT_PREPARATION, Preparation, TrainingSet
from linksieve.sources import files
from linksieve.sources.tables import literal_table


def holdout_report(
    scored_df: DataFrame, group_col: str, group_names: list[str]
) -> DataFrame:
    """Compute metrics for each named group of scored rows. An empty group has zero counts."""
    metrics_df = evaluation.quality_report(scored_df, [group_col], "margin")
    groups_df = literal_table(
        scored_df.sparkSession, f"{group_col} string", group_names
    )
    return groups_df.join(metrics_df, group_col, "left").fillna(0, [*OUTCOMES, "total"])


def with_set_sizes(report_df: DataFrame, train: Examples) -> DataFrame:
    """Add ``n_train``, ``n_test`` and ``test_positives`` to a test set report."""
    return report_df.withColumnRenamed("total", "n_test").withColumns(
        {
            "n_train": F.lit(train.balance.n_rows).cast("bigint"),
            "test_positives": F.col("tp") + F.col("fn"),
        }
    )


def surest_benign(scored_df: DataFrame) -> DataFrame:
    """Return the ten lowest-margin URLs among those predicted benign, for manual review."""
    top_df = evaluation.top_k_by_confidence(
        scored_df, tie_break=["url", "label"], score="margin"
    )
    url = truncate_text(F.col("url"), evaluation.LISTED_URL_WIDTH).alias("url")
    return top_df.select("row_no", url, "label", "prediction", "margin")


@files.scratch_scope()
def run_holdout(data: TrainingSet, learner: Learner, folder: str) -> None:
    """Train on a prepared set and write ``predictions``, ``report`` and ``surest_benign``."""
    spark = data.examples.rows.sparkSession
    files.require_absent(spark, folder)
    model = learner.fit(data.train)
    scored_df = files.stage(
        model.score_features(data.test.rows).drop("features"), "test-scores"
    )
    report_df = with_set_sizes(
        evaluation.quality_report(scored_df, score="margin"), data.train
    )
    files.write_tables(
        spark,
        folder,
        predictions=scored_df.drop("split").write,
        report=report_df.write,
        surest_benign=surest_benign(scored_df).write,
    )


def repeated_holdout(
    labeled_df: DataFrame,
    learner: Learner,
    n_runs: int = 5,
    config: Preparation = DEFAULT_PREPARATION,
) -> DataFrame:
    """Return test metrics for each ``run`` from 1 to ``n_runs`` on one sample, plus their ``mean``.

    Each run splits with the next seed. The variance across runs shows how much of a difference
    between two models is due to the random split alone.
    """
    spark = labeled_df.sparkSession
    key = config.key
    seed = config.seed
    sampled_df = sampling.undersample(labeled_df, key, config.benign_rate, seed)
    run_names = [str(run + 1) for run in range(n_runs)]

    def score_test_rows(examples: Examples, run: int) -> DataFrame:
        is_train = sampling.is_training(key, config.train_share, seed + run)
        scored_df = learner.fit(examples.where(is_train)).score_features(
            examples.rows.where(~is_train)
        )
        return scored_df.select(
            F.lit(run_names[run]).alias("run"), "label", "margin", "prediction"
        )

    with Examples.from_urls(sampled_df, [key], config.vocabulary).cached() as examples:
        run_dfs = map_concurrently(
            spark, partial(score_test_rows, examples), range(n_runs)
        )
        scored_df = files.stage(reduce(DataFrame.union, run_dfs), "test-scores")
    return (
        holdout_report(scored_df, "run", run_names)
        .rollup("run")
        .agg(*[F.avg(metric).alias(metric) for metric in (*evaluation.RATES, "auc")])
        .fillna("mean", "run")
    )


def _evaluate_naive_bayes(model: NaiveBayesModel, test_df: DataFrame) -> DataFrame:
    report_df = evaluation.with_metrics(
        evaluation.confusion_counts(model.as_linear().score(test_df))
    )
    n_train = F.lit(model.n_train).cast("bigint")
    return report_df.withColumnRenamed("total", "n_test").withColumn("n_train", n_train)


def naive_bayes_holdout(
    labeled_df: DataFrame, config: Preparation = DEFAULT_PREPARATION
) -> DataFrame:
    """Return one row of test counts and metrics for naive Bayes, without materializing features.

    Uses the same rows and features as ``TrainingSet.prepare``.
    """
    sampled_df = config.sample_and_split(labeled_df)
    is_train = F.col("split") == "train"
    model = NaiveBayesModel.fit(sampled_df, is_train, config.vocabulary)
    return _evaluate_naive_bayes(model, sampled_df.where(~is_train))


def split_first_holdout(
    labeled_df: DataFrame, config: Preparation = DEFAULT_PREPARATION
) -> DataFrame:
    """Like :func:`naive_bayes_holdout`, but hold out the test set before sampling or fitting.

    The test set keeps the real class balance and does not leak into the vocabulary, so its
    precision is what to expect in production.
    """
    valid_df = labeled_df.where(is_valid_label())
    key, seed = config.key, config.seed
    is_train = sampling.is_training(key, config.train_share, seed)
    train_df = sampling.undersample(
        valid_df.where(is_train), key, config.benign_rate, seed
    )
    model = NaiveBayesModel.fit(train_df, rule=config.vocabulary)
    return _evaluate_naive_bayes(model, valid_df.where(~is_train))
