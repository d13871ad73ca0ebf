"""Online logistic regression, trained incrementally without rereading earlier batches.

The vocabulary is not known in advance, so terms are hashed into a fixed number of features. Each
batch is one AdaGrad update (Duchi, Hazan and Singer, 2011): executors sum the gradient, and a
feature's learning rate decays as its squared gradients accumulate. New terms are therefore learned
quickly, while the weights of established terms stay stable.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linksieve.functions.labels import OUTCOMES, has_outcome
from linksieve.functions.numeric import log_loss, sigmoid
from linksieve.functions.text import tokenize_url
from linksieve.operators.features import with_linear_score
from linksieve.operators.model import with_prediction

N_FEATURES = 2**18
LEARNING_RATE = 1.5

# Tokenization never produces an empty term. Adding one to every row gives the model an intercept.
_CONSTANT_TERM = ""
# Dampens the first update for a term that was seen only once or twice.
_INITIAL_SQUARED_GRADIENT = 0.1


@dataclass(frozen=True, eq=False)
class OnlineModel:
    """Each hashed feature's weight and sum of squared gradients, after ``n_trained`` rows."""

    weights: np.ndarray
    squared_gradients: np.ndarray
    n_trained: int

    @classmethod
    def untrained(cls, n_features: int = N_FEATURES) -> OnlineModel:
        return cls(
            np.zeros(n_features), np.full(n_features, _INITIAL_SQUARED_GRADIENT), 0
        )

    def with_features(self, df: DataFrame) -> DataFrame:
        """Add ``features``: binary term indicators, L2-normalized so long URLs cannot dominate."""
        hashing_tf = HashingTF(
            inputCol="_terms",
            outputCol="_present",
            numFeatures=len(self.weights),
            binary=True,
        )
        terms = F.array_prepend(tokenize_url(), _CONSTANT_TERM)
        hashed_df = hashing_tf.transform(df.withColumn("_terms", terms))
        normalized_df = Normalizer(inputCol="_present", outputCol="features").transform(
            hashed_df
        )
        return normalized_df.drop("_terms", "_present")

    def score_features(self, features_df: DataFrame) -> DataFrame:
        return with_prediction(
            with_linear_score(features_df, self.weights, 0.0, "margin")
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``margin`` and ``prediction`` to rows with a ``url``."""
        return self.score_features(self.with_features(df)).drop("features")

    def test_then_learn(
        self, features_df: DataFrame, learning_rate: float = LEARNING_RATE
    ) -> tuple[dict[str, float], OnlineModel]:
        """Return the batch's pre-update confusion counts and total ``loss``, and the updated model.

        Both come from one aggregation by feature. Row-level metrics are attributed to each row's
        first feature to avoid double counting.
        """
        scored_df = self.score_features(features_df).select(
            "label",
            "prediction",
            (sigmoid("margin") - F.col("label")).alias("error"),
            log_loss("margin", "label").alias("loss"),
            F.unwrap_udt("features").alias("parts"),
        )
        pairs = F.arrays_zip("parts.indices", "parts.values")
        entries_df = scored_df.select("*", F.posexplode(pairs).alias("place", "entry"))
        is_first_feature = F.col("place") == 0
        sums = (
            entries_df.groupBy(F.col("entry.indices").alias("feature"))
            .agg(
                F.sum(F.col("error") * F.col("entry.values")).alias("gradient"),
                F.sum(F.when(is_first_feature, F.col("loss")).otherwise(0.0)).alias(
                    "loss"
                ),
                *[
                    F.count_if(is_first_feature & has_outcome(name)).alias(name)
                    for name in OUTCOMES
                ],
            )
            .toArrow()
        )
        metrics = {
            name: sums[name].to_numpy().sum().item() for name in (*OUTCOMES, "loss")
        }

        gradient = np.zeros_like(self.weights)
        gradient[sums["feature"].to_numpy()] = sums["gradient"].to_numpy()
        squared_gradients = self.squared_gradients + gradient**2
        weights = self.weights - learning_rate * gradient / np.sqrt(squared_gradients)
        n_trained = self.n_trained + sum(metrics[name] for name in OUTCOMES)
        return metrics, OnlineModel(weights, squared_gradients, n_trained)
