"""Multinomial naive Bayes on TF-IDF weights, computed directly from term statistics.

A term's total weight in a class is its IDF times its count in that class, so one aggregation both
builds the vocabulary and fits the model. Because counts are additive, a model can be updated
incrementally or fitted for many periods without rescanning the input.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linksieve.functions.labels import BENIGN, CLASSES, MALICIOUS, is_valid_label
from linksieve.functions.numeric import sigmoid
from linksieve.functions.text import tokenize_url
from linksieve.operators.features import Featurizer, collect_by_index, with_linear_score
from linksieve.operators.model import LinearModel, with_prediction
from linksieve.operators.vocabulary import (
    DEFAULT_RULE,
    VocabularyRule,
    select_vocabulary,
    totals_row_value,
    is_totals_row,
    term_statistics,
    without_totals,
)

SMOOTHING = 1.0
COUNT_COLUMNS = ("term_count", "doc_freq", "count_0", "count_1")


def class_statistics(
    df: DataFrame,
    train_filter: Column | bool = True,
    by: Sequence[str] = (),
    sign: Column | int = 1,
) -> DataFrame:
    """Compute term statistics, including per-class counts, for the rows labeled 0 or 1.

    All of these rows contribute to the vocabulary and IDF, but only those matching
    ``train_filter`` are counted in ``count_0`` and ``count_1``.
    """
    class_filters = {
        f"count_{label}": (F.col("label") == label) & train_filter for label in CLASSES
    }
    return term_statistics(
        df.where(is_valid_label()), tokenize_url(), by, class_filters, sign
    )


def estimate_parameters(
    stats_df: DataFrame,
    rule: VocabularyRule = DEFAULT_RULE,
    smoothing: float = SMOOTHING,
    by: Sequence[str] = (),
) -> DataFrame:
    """Select the vocabulary and add ``log_prior_<label>`` and ``log_theta_<label>`` per class.

    The totals row is retained so the priors are available even if the vocabulary is empty.
    """
    vocab_window = Window.partitionBy(*by)
    n_terms = F.count("term").over(vocab_window)
    class_sizes = [totals_row_value(f"count_{label}", by) for label in CLASSES]
    estimates = {}
    for label in CLASSES:
        weight = F.when(~is_totals_row(), F.col("idf") * F.col(f"count_{label}"))
        estimates[f"log_prior_{label}"] = F.log(
            (class_sizes[label] + smoothing)
            / (sum(class_sizes) + smoothing * len(CLASSES))
        )
        estimates[f"log_theta_{label}"] = F.log(
            (weight + smoothing)
            / (F.sum(weight).over(vocab_window) + smoothing * n_terms)
        )
    return select_vocabulary(stats_df, rule, by).withColumns(estimates)


def unpivot_by_label(estimates_df: DataFrame) -> DataFrame:
    """Unpivot the estimates to long format: ``label, term, log_prior, log_theta``."""
    class_structs = [
        F.struct(
            F.lit(label).alias("label"),
            "term",
            F.col(f"log_prior_{label}").alias("log_prior"),
            F.col(f"log_theta_{label}").alias("log_theta"),
        )
        for label in CLASSES
    ]
    return without_totals(estimates_df).select(F.inline(F.array(*class_structs)))


@dataclass(frozen=True, eq=False)
class NaiveBayesModel:
    """A fitted naive Bayes model with log priors and per-term log likelihoods, indexed by label."""

    featurizer: Featurizer
    log_priors: Sequence[float]
    log_thetas: Sequence[np.ndarray]
    n_train: int

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        train_filter: Column | bool = True,
        rule: VocabularyRule = DEFAULT_RULE,
    ) -> NaiveBayesModel:
        """Fit the vocabulary, IDF and model in one pass; see :func:`class_statistics`."""
        return cls.from_estimates(
            estimate_parameters(class_statistics(df, train_filter), rule)
        )

    @classmethod
    def from_estimates(cls, estimates_df: DataFrame) -> NaiveBayesModel:
        """Collect :func:`estimate_parameters` output as a model. Empty input gives uniform priors."""
        table = collect_by_index(estimates_df)
        totals = next(iter(table[:1].to_pylist()), {})
        terms = table[1:]
        return cls(
            Featurizer.from_arrow(terms),
            [
                totals.get(f"log_prior_{label}", -math.log(len(CLASSES)))
                for label in CLASSES
            ],
            [terms[f"log_theta_{label}"].to_numpy() for label in CLASSES],
            sum(totals.get(f"count_{label}", 0) for label in CLASSES),
        )

    def as_linear(self) -> LinearModel:
        """Convert to an equivalent linear model whose margin is the malicious minus benign score."""
        return LinearModel(
            self.featurizer,
            self.log_thetas[MALICIOUS] - self.log_thetas[BENIGN],
            self.log_priors[MALICIOUS] - self.log_priors[BENIGN],
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``score_0``, ``score_1``, ``margin``, ``probability`` and ``prediction``."""
        scored_df = self.featurizer.with_features(df)
        for label in CLASSES:
            scored_df = with_linear_score(
                scored_df,
                self.log_thetas[label],
                self.log_priors[label],
                f"score_{label}",
            )
        scored_df = scored_df.withColumn(
            "margin", F.col("score_1") - F.col("score_0")
        ).drop("features")
        return with_prediction(scored_df).withColumn("probability", sigmoid("margin"))
