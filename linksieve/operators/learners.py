"""Fit classifiers on materialized features with MLlib."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Protocol

import numpy as np
from pyspark.ml import classification
from pyspark.sql import Column, DataFrame, Row

from linksieve.errors import UnusableDataError
from linksieve.functions.labels import BENIGN, MALICIOUS, is_valid_label
from linksieve.operators.features import Featurizer
from linksieve.operators.model import LinearModel
from linksieve.operators.naive_bayes import SMOOTHING
from linksieve.operators.profiling import class_balance
from linksieve.operators.vocabulary import DEFAULT_RULE, VocabularyRule
from linksieve.sources import files

# A fit runs one task per partition per iteration. Below this row count, scheduling overhead
# exceeds a task's run time.
_MIN_ROWS_PER_TASK = 100_000


def require_both_classes(balance: Row, dataset_name: str) -> None:
    """Raise ``UnusableDataError`` unless a :func:`class_balance` row reports both classes."""
    if not (balance.n_malicious and balance.n_benign):
        raise UnusableDataError(
            f"{dataset_name} must hold both classes, but {balance.n_malicious} of {balance.n_rows} rows "
            f"are malicious and {balance.n_benign} are benign"
        )


@dataclass(frozen=True, eq=False)
class Examples:
    """Rows with ``features`` and a ``label`` of 0 or 1, and the featurizer that produced them."""

    rows: DataFrame
    featurizer: Featurizer

    @classmethod
    def from_urls(
        cls,
        labeled_df: DataFrame,
        passthrough_cols: Sequence[str] = (),
        rule: VocabularyRule = DEFAULT_RULE,
    ) -> Examples:
        """Fit a featurizer on rows labeled 0 or 1 and stage its output with ``passthrough_cols``.

        Later fits read compact vectors and do not have to re-tokenize after losing an executor.
        """
        valid_df = labeled_df.where(is_valid_label())
        featurizer = Featurizer.fit(valid_df, rule)
        features_df = featurizer.with_features(valid_df).select(
            *passthrough_cols, "label", "features"
        )
        return cls(files.stage(features_df, "examples"), featurizer)

    def where(self, condition: Column) -> Examples:
        return Examples(self.rows.where(condition), self.featurizer)

    @cached_property
    def balance(self) -> Row:
        return class_balance(self.rows).first()

    @contextmanager
    def cached(self) -> Iterator[Examples]:
        """Cache the examples on the executors for a ``with`` block that fits multiple models."""
        with files.cached(self._in_full_tasks()) as cached_df:
            yield Examples(cached_df, self.featurizer)

    def for_fitting(self) -> DataFrame:
        """Select ``label`` and ``features`` after validating that both classes are present."""
        require_both_classes(self.balance, "the training set")
        return self._in_full_tasks().select("label", "features")

    def _in_full_tasks(self) -> DataFrame:
        return self.rows.coalesce(1 + self.balance.n_rows // _MIN_ROWS_PER_TASK)

    def model(
        self, coefficients: np.ndarray, intercept: float, history: Sequence[float] = ()
    ) -> LinearModel:
        """Build a model on these features, dropping the placeholder for an empty vocabulary."""
        n_terms = len(self.featurizer.terms)
        return LinearModel(
            self.featurizer, coefficients[:n_terms], float(intercept), history
        )


class Learner(Protocol):
    """A training algorithm. It must be hashable, and its ``repr`` must list all hyperparameters."""

    def fit(self, examples: Examples) -> LinearModel: ...


@dataclass(frozen=True)
class LogisticRegression:
    """Minimizes mean log loss plus a penalty on the standardized coefficients.

    ``reg_param`` is the regularization strength and ``elastic_net`` the L1 ratio (0 is ridge).
    """

    reg_param: float = 0.3
    elastic_net: float = 0.0
    max_iterations: int = 10_000

    def fit(self, examples: Examples) -> LinearModel:
        mllib_model = classification.LogisticRegression(
            family="binomial",
            regParam=self.reg_param,
            elasticNetParam=self.elastic_net,
            maxIter=self.max_iterations,
        ).fit(examples.for_fitting())
        return examples.model(
            mllib_model.coefficients.toArray(),
            mllib_model.intercept,
            mllib_model.summary.objectiveHistory,
        )


@dataclass(frozen=True)
class LinearSvm:
    """Optimizes mean hinge loss plus a ridge penalty on the standardized coefficients."""

    reg_param: float = 0.3
    max_iterations: int = 10

    def fit(self, examples: Examples) -> LinearModel:
        estimator = classification.LinearSVC(
            regParam=self.reg_param, maxIter=self.max_iterations
        )
        mllib_model = estimator.fit(examples.for_fitting())
        model = examples.model(
            mllib_model.coefficients.toArray(),
            mllib_model.intercept,
            mllib_model.summary().objectiveHistory,
        )
        return replace(model, gives_log_odds=False)


@dataclass(frozen=True)
class NaiveBayes:
    """Multinomial naive Bayes, for comparison with other learners on the same features.

    ``NaiveBayesModel.fit`` fits the same model from raw URLs in a single pass.
    """

    smoothing: float = SMOOTHING

    def fit(self, examples: Examples) -> LinearModel:
        estimator = classification.NaiveBayes(
            modelType="multinomial", smoothing=self.smoothing
        )
        mllib_model = estimator.fit(examples.for_fitting())
        log_thetas = mllib_model.theta.toArray()
        log_priors = mllib_model.pi.toArray()
        return examples.model(
            log_thetas[MALICIOUS] - log_thetas[BENIGN],
            log_priors[MALICIOUS] - log_priors[BENIGN],
        )
