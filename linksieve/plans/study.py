"""End-to-end study that trains and compares classifiers on a folder of labeled CSV files.

The study writes these tables to ``<output>/results``:

- ``report``: one row of test counts and metrics per model
- ``confusion_matrices`` and ``class_metrics``: each model's confusion matrix and per-class metrics
- ``class_counts``: record counts per label in the full, sampled, training and test sets
- ``coefficients`` and ``loss_history`` of plain logistic regression
- ``training_auc``, ``roc_curve``, ``pr_curve`` and ``f_measure_curve``: its training metrics
- ``surest_benign``: the ten test URLs that it predicts as benign with the highest confidence
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linksieve.concurrency import map_concurrently
from linksieve.errors import UnusableDataError
from linksieve.functions.labels import OUTCOMES
from linksieve.operators import evaluation, profiling, sampling, tuning
from linksieve.operators.learners import (
    Examples,
    Learner,
    LinearSvm,
    LogisticRegression,
    NaiveBayes,
    require_both_classes,
)
from linksieve.operators.model import LinearModel, score_with_each
from linksieve.plans.diagnostics import diagnostics
from linksieve.plans.holdout import holdout_report, with_set_sizes
from linksieve.plans.training_set import Preparation, TrainingSet
from linksieve.sources import deliveries, files
from linksieve.sources.tables import literal_table

PLAIN_LOGREG = "logreg"

# Candidate learners by model name. If there are several, cross-validation selects the best.
LOGREG_MODELS = {
    PLAIN_LOGREG: [LogisticRegression()],
    "logreg_cv": tuning.penalty_grid(),
}
ALL_MODELS = LOGREG_MODELS | {
    "naive_bayes": [NaiveBayes()],
    "linear_svm": [LinearSvm()],
}

# CSV records have no id. Hashing the URL instead keeps duplicates on the same side of every split.
BY_URL = Preparation(key="url")

_TEST_RESULTS = ("n_train", "n_test", "test_positives", *OUTCOMES, *evaluation.RATES)


class _FitResult(NamedTuple):
    name: str
    learner: Learner
    model: LinearModel
    tables: dict[str, DataFrame]


def _prepare(records: DataFrame, preparation: Preparation) -> TrainingSet:
    folder = f"{files.scratch_folder(records.sparkSession, 'study')}/training_set"
    data = TrainingSet.prepare(records, folder, preparation)
    if not data.examples.featurizer.terms:
        raise UnusableDataError(
            "the vocabulary is empty: no term occurs in "
            f"{preparation.vocabulary.min_doc_freq} of the kept records"
        )
    return data


def _fit_all(
    data: TrainingSet,
    models: Mapping[str, Sequence[Learner]],
    preparation: Preparation,
    search_folder: str,
) -> list[_FitResult]:
    def fit_model(name: str, train: Examples) -> _FitResult:
        if len(models[name]) > 1:
            search = tuning.cross_validate(train, models[name], search_folder)
            return _FitResult(name, search.best, search.model, {})
        (learner,) = models[name]
        model = learner.fit(train)
        return _FitResult(
            name,
            learner,
            model,
            diagnostics(model, data) if name == PLAIN_LOGREG else {},
        )

    fold = sampling.assign_fold(preparation.key, preparation.n_folds, preparation.seed)
    train_df = data.train.rows.select("label", "features", fold.alias("fold"))
    with replace(data.train, rows=train_df).cached() as train:
        return map_concurrently(
            train_df.sparkSession, lambda name: fit_model(name, train), models
        )


def _evaluate_all(data: TrainingSet, fits: Sequence[_FitResult]) -> DataFrame:
    """Return each model's test metrics, with its regularization strength and L1 ratio, if any."""
    names = [fit.name for fit in fits]
    test_df = data.test.rows.select("label", "features")
    models = {fit.name: fit.model for fit in fits}
    scored = files.stage(score_with_each(models, test_df), "test-scores")
    penalties = literal_table(
        test_df.sparkSession,
        "model string, reg_param double, elastic_net double",
        names,
        [getattr(fit.learner, "reg_param", None) for fit in fits],
        [getattr(fit.learner, "elastic_net", None) for fit in fits],
    )
    report = with_set_sizes(holdout_report(scored, "model", names), data.train)
    return files.stage(report.join(penalties, "model").coalesce(1), "report")


@files.scratch_scope()
def run_study(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    models: Mapping[str, Sequence[Learner]] = ALL_MODELS,
    preparation: Preparation = BY_URL,
) -> DataFrame:
    """Run the study and return its report, with accuracy, precision, recall and F1 in percent.

    Results are published atomically. Rerunning an interrupted study reuses the completed
    cross-validation fits in ``<output>/search``. Raises ``UnusableDataError`` if a class or the
    vocabulary is empty.
    """
    results_path = f"{output_folder}/results"
    files.require_absent(spark, results_path)
    parsed = deliveries.read_labeled(spark, input_folder).select("url", "label")
    records = files.stage(parsed, "records")
    balance = profiling.class_balance(records).first()
    require_both_classes(balance, f"the records in {input_folder}")
    if preparation.benign_rate is None:
        preparation = replace(preparation, benign_rate=balance.positive_ratio)

    data = _prepare(records, preparation)
    fits = _fit_all(data, models, preparation, f"{output_folder}/search")
    report = _evaluate_all(data, fits).withColumn(
        "sample_ratio", F.lit(preparation.benign_rate)
    )
    tables = {
        "report": evaluation.rates_to_percent(report),
        "confusion_matrices": evaluation.confusion_matrix(report, ["model"]),
        "class_metrics": evaluation.per_class_metrics(report, ["model"]),
        "class_counts": preparation.class_counts(records),
    }
    for fit in fits:
        tables |= fit.tables
    files.write_tables(
        spark, results_path, **{name: table.write for name, table in tables.items()}
    )
    return spark.read.parquet(f"{results_path}/report")


def four_model_study(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    preparation: Preparation = BY_URL,
    models: Mapping[str, Sequence[Learner]] = ALL_MODELS,
) -> DataFrame:
    """Compare plain and tuned logistic regression, naive Bayes and the linear SVM."""
    report = run_study(spark, input_folder, output_folder, models, preparation)
    return report.select("model", *_TEST_RESULTS, "rmse", "hard_auc", "auc")


def logreg_tuning_study(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    preparation: Preparation = BY_URL,
    models: Mapping[str, Sequence[Learner]] = LOGREG_MODELS,
) -> DataFrame:
    """Compare plain and cross-validated logistic regression, with regularization parameters."""
    report = run_study(spark, input_folder, output_folder, models, preparation)
    return report.select(
        "model", "sample_ratio", "reg_param", "elastic_net", *_TEST_RESULTS, "auc"
    )
