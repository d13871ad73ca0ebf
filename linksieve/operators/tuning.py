"""Tune a model's regularization and decision threshold with resumable searches."""

import hashlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import chain, product
from statistics import fmean
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from linksieve.concurrency import map_concurrently
from linksieve.functions.labels import is_benign, is_malicious
from linksieve.operators import curves, joint_fits, sampling
from linksieve.operators.blocks import TrainingBlocks
from linksieve.operators.learners import Examples, Learner, LogisticRegression
from linksieve.operators.model import MARGIN_DECIMALS, LinearModel, score_with_each
from linksieve.sources import files
from linksieve.sources.tables import literal_table

# Default regularization strengths and L1 ratios for the logistic regression grid search.
REG_PARAMS = (0.1, 0.3, 0.5)
ELASTIC_NETS = (0.0, 0.1, 0.2)

_CHANCE_AUC = 0.5
# A range of this width holds at most 100,000 distinct rounded margins.
_MARGIN_RANGE_WIDTH = 100_000 / 10**MARGIN_DECIMALS


def penalty_grid(
    reg_params: Sequence[float] = REG_PARAMS,
    elastic_nets: Sequence[float] = ELASTIC_NETS,
    max_iterations: int = LogisticRegression.max_iterations,
) -> tuple[LogisticRegression, ...]:
    """Build a logistic regression for each pair of regularization strength and L1 ratio."""
    penalties = product(reg_params, elastic_nets)
    return tuple(LogisticRegression(*penalty, max_iterations) for penalty in penalties)


def _grid_table(
    spark: SparkSession,
    grid: Sequence[LogisticRegression],
    schema: str,
    *columns: Sequence,
) -> DataFrame:
    """Return ``grid_index, reg_param, elastic_net`` and the given columns for each candidate."""
    return literal_table(
        spark,
        f"grid_index int, reg_param double, elastic_net double, {schema}",
        range(len(grid)),
        [candidate.reg_param for candidate in grid],
        [candidate.elastic_net for candidate in grid],
        *columns,
    )


def compare_penalties(
    examples: Examples, grid: Sequence[LogisticRegression], audit_df: DataFrame
) -> DataFrame:
    """Fit each candidate and return its ``objective``, ``n_nonzero`` terms and ``audit_auc``."""
    spark = examples.rows.sparkSession
    with examples.cached() as cached_examples:
        models = map_concurrently(
            spark, lambda candidate: candidate.fit(cached_examples), grid
        )
    fit_stats_df = _grid_table(
        spark,
        grid,
        "objective double, n_nonzero int",
        [model.objective_history[-1] for model in models],
        [np.count_nonzero(model.coefficients) for model in models],
    )
    features_df = examples.featurizer.with_features(audit_df).select(
        "label", "features"
    )
    scored_df = score_with_each(
        {str(i): model for i, model in enumerate(models)}, features_df
    )
    auc_df = curves.roc_auc(
        files.stage(scored_df, "audit-scores"), ["model"], "margin"
    ).select(
        F.col("model").cast("int").alias("grid_index"), F.col("auc").alias("audit_auc")
    )
    return fit_stats_df.join(auc_df, "grid_index", "left")


@files.scratch_scope()
def _find_best_threshold(
    model: LinearModel,
    examples: Examples,
    score: Column,
    range_width: float | None = None,
) -> float:
    scored_df = model.score_features(examples.rows).select(
        "label", score.alias("score")
    )
    if range_width is None:
        scored_df = files.stage(scored_df, "scores")
    thresholds_df = curves.confusion_by_threshold(scored_df, range_width=range_width)
    return curves.best_threshold(thresholds_df).first().threshold


def tune_threshold(model: LinearModel, examples: Examples) -> LinearModel:
    """Return the model with the probability threshold that maximizes F1 on the examples."""
    if not model.gives_log_odds:
        raise ValueError("a model without probabilities has no threshold to tune")
    threshold = _find_best_threshold(model, examples, F.col("probability"))
    return replace(model, threshold=threshold, margin_threshold=None)


def tune_margin_threshold(model: LinearModel, examples: Examples) -> LinearModel:
    """Return the model with the margin threshold that maximizes F1 on the examples.

    This works for every model: an SVM has no probabilities, and those of naive Bayes saturate.
    """
    threshold = _find_best_threshold(
        model, examples, F.round("margin", MARGIN_DECIMALS), _MARGIN_RANGE_WIDTH
    )
    return replace(model, threshold=None, margin_threshold=threshold)


@dataclass(frozen=True)
class SearchResult:
    """Each candidate's mean AUC, and the best candidate refitted on all examples."""

    candidates: Sequence[Learner]
    mean_aucs: Sequence[float | None]
    best_index: int
    model: LinearModel

    @property
    def best(self) -> Learner:
        return self.candidates[self.best_index]


class _Trial(NamedTuple):
    """A candidate and the fold held out to validate it."""

    candidate: Learner
    fold: int


def _describe_folds(examples: Examples) -> list[Row]:
    """Return each fold's class counts and an order-independent checksum of its examples."""
    checksum = F.sum(F.xxhash64("label", "features").cast("decimal(38, 0)"))
    fold_stats_df = examples.rows.groupBy("fold").agg(
        F.count_if(is_malicious()).alias("n_malicious"),
        F.count_if(is_benign()).alias("n_benign"),
        checksum.alias("checksum"),
    )
    return sorted(fold_stats_df.collect())


def _has_both_classes(folds: Sequence[Row]) -> bool:
    return any(fold.n_malicious for fold in folds) and any(
        fold.n_benign for fold in folds
    )


def _fit_trials(
    examples: Examples, blocks: TrainingBlocks, checkpoint_paths: Mapping[_Trial, str]
) -> dict[_Trial, LinearModel]:
    """Load each trial's model from its checkpoint, or fit and checkpoint it if there is none."""
    spark = examples.rows.sparkSession
    train_by_fold = {
        fold: examples.where(F.col("fold") != fold) for fold in blocks.fold_sizes
    }
    models = {}

    def save_model(trial: _Trial, model: LinearModel) -> None:
        params = {
            "coefficients": model.coefficients.tolist(),
            "intercept": model.intercept,
        }
        files.write_json(
            spark, {"trial": repr(trial), **params}, checkpoint_paths[trial]
        )
        models[trial] = model

    def fit_single_trial(trial: _Trial) -> None:
        save_model(trial, trial.candidate.fit(train_by_fold[trial.fold]))

    joint, individual = [], []
    for trial, path in checkpoint_paths.items():
        if files.exists(spark, path):
            saved = files.read_json(spark, path)
            models[trial] = examples.model(
                np.array(saved["coefficients"]), saved["intercept"]
            )
        else:
            (
                joint if joint_fits.supports_joint_fit(trial.candidate) else individual
            ).append(trial)
    for index, weights in joint_fits.fit_jointly(blocks, joint):
        save_model(joint[index], examples.model(weights[:-1], weights[-1]))
    map_concurrently(spark, fit_single_trial, individual)
    return models


def _held_out_aucs(
    blocks: TrainingBlocks, models: Mapping[_Trial, LinearModel]
) -> dict[_Trial, float]:
    """Compute each trial's exact AUC, scoring each fold with all its models at once."""
    trials = list(models)
    ranges_df = blocks.margin_ranges([(models[trial], trial.fold) for trial in trials])
    auc_df = curves.auc_from_ranges(ranges_df, ["model"])
    return {trials[row.model]: row.auc for row in auc_df.collect()}


def mean_fold_aucs(
    examples: Examples, candidates: Sequence[Learner], folder: str
) -> dict[Learner, float | None]:
    """Compute each candidate's mean held-out AUC over the examples' ``fold`` column.

    A fold that lacks a class has no AUC and is excluded from the mean. Each fit checkpoints its
    coefficients in ``folder`` under a hash of the examples and hyperparameters, so a rerun skips
    completed fits and never reuses a result computed from different data.
    """
    folds = _describe_folds(examples)
    test_folds = [row.fold for row in folds if _has_both_classes([row])]
    trainable_folds = [
        fold
        for fold in test_folds
        if _has_both_classes([row for row in folds if row.fold != fold])
    ]
    checkpoint_paths = {
        trial: f"{folder}/{hashlib.sha256(repr((folds, trial)).encode()).hexdigest()}.json"
        for trial in map(_Trial._make, product(candidates, trainable_folds))
    }
    aucs = {}
    if checkpoint_paths:
        fold_sizes = {row.fold: row.n_malicious + row.n_benign for row in folds}
        with TrainingBlocks.cached(examples, fold_sizes) as blocks:
            aucs = _held_out_aucs(
                blocks, _fit_trials(examples, blocks, checkpoint_paths)
            )

    def compute_mean_auc(candidate: Learner) -> float:
        return fmean(
            aucs.get(_Trial(candidate, fold), _CHANCE_AUC) for fold in test_folds
        )

    return {
        candidate: compute_mean_auc(candidate) if test_folds else None
        for candidate in candidates
    }


def _refit_best(
    examples: Examples,
    candidates: Sequence[Learner],
    aucs: Mapping[Learner, float | None],
) -> SearchResult:
    mean_aucs = [aucs[candidate] for candidate in candidates]
    best_index = 0 if None in mean_aucs else mean_aucs.index(max(mean_aucs))
    return SearchResult(
        candidates, mean_aucs, best_index, candidates[best_index].fit(examples)
    )


def cross_validate(
    examples: Examples, candidates: Sequence[Learner], folder: str
) -> SearchResult:
    """Refit the best candidate according to :func:`mean_fold_aucs`, choosing the first on a tie."""
    return _refit_best(
        examples, candidates, mean_fold_aucs(examples, candidates, folder)
    )


def cross_validate_each(
    examples: Examples, families: Mapping[str, Sequence[Learner]], folder: str
) -> dict[str, SearchResult]:
    """Run :func:`cross_validate` for each model family, with all fits sharing one queue."""
    aucs = mean_fold_aucs(
        examples, list(dict.fromkeys(chain(*families.values()))), folder
    )

    def refit_family(name: str) -> tuple[str, SearchResult]:
        return name, _refit_best(examples, families[name], aucs)

    return dict(map_concurrently(examples.rows.sparkSession, refit_family, families))


@files.scratch_scope()
def search_penalties(
    labeled: DataFrame,
    key: str,
    folder: str,
    grid: Sequence[LogisticRegression] = penalty_grid(),
    n_folds: int = sampling.N_FOLDS,
    tuned_threshold: bool = False,
) -> SearchResult:
    """Cross-validate a regularization grid on labeled URLs, assigning folds by ``key``."""
    folds_df = sampling.with_fold(labeled, key, n_folds)
    with Examples.from_urls(folds_df, ["fold"]).cached() as examples:
        result = cross_validate(examples, grid, folder)
        if tuned_threshold:
            return replace(result, model=tune_margin_threshold(result.model, examples))
        return result


def search_table(spark: SparkSession, result: SearchResult) -> DataFrame:
    """Return grid search results as a table with each candidate's ``mean_auc`` and ``is_best``."""
    grid_df = _grid_table(spark, result.candidates, "mean_auc double", result.mean_aucs)
    return grid_df.withColumn("is_best", F.col("grid_index") == result.best_index)
