"""The fitted classifier returned by every learner: a linear model over TF-IDF features."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linksieve.functions.labels import is_malicious
from linksieve.functions.numeric import sigmoid
from linksieve.operators.features import (
    VOCABULARY_SCHEMA,
    Featurizer,
    collect_by_index,
    vector_entries,
    with_linear_score,
)
from linksieve.operators.skew import top_k_per_group
from linksieve.sources import files
from linksieve.sources.tables import literal_table

# Contributions that agree to this many decimals differ only by floating-point noise.
_CONTRIBUTION_DECIMALS = 8
# Round margins to this precision before thresholding so floating-point noise cannot break ties.
MARGIN_DECIMALS = 6


def with_prediction(scored_df: DataFrame) -> DataFrame:
    """Add ``prediction``: malicious for a positive ``margin``, benign for zero or below."""
    return scored_df.withColumn("prediction", (F.col("margin") > 0).cast("int"))


@dataclass(frozen=True, eq=False)
class LinearModel:
    """A linear classifier with one coefficient per vocabulary term and an intercept.

    ``objective_history`` holds the training objective at the start and after each iteration. It
    is empty for a model that was fitted in closed form. ``gives_log_odds`` is false for an SVM,
    whose margins rank URLs but do not map to probabilities. By default, a URL is flagged if its
    margin is positive. When set, ``margin_threshold`` (minimum margin) or otherwise ``threshold``
    (minimum probability) applies instead.
    """

    featurizer: Featurizer
    coefficients: np.ndarray
    intercept: float
    objective_history: Sequence[float] = ()
    gives_log_odds: bool = True
    threshold: float | None = None
    margin_threshold: float | None = None

    @classmethod
    def pinned(
        cls, spark: SparkSession, path: str, model_factory: Callable[[], LinearModel]
    ) -> LinearModel:
        """Load the model a job first started with, so scoring is consistent across restarts.

        The first call gets the model from ``model_factory`` and saves a copy to ``path``.
        """
        if not files.exists(spark, path):
            model_factory().save(spark, path)
        return cls.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinearModel:
        summary = files.read_json(spark, f"{path}/summary.json")
        reader = spark.read.schema(f"{VOCABULARY_SCHEMA}, coefficient double")
        terms = collect_by_index(reader.parquet(f"{path}/terms"))
        return cls(
            Featurizer.from_arrow(terms), terms["coefficient"].to_numpy(), **summary
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the vocabulary, IDF and coefficients together so they stay in sync."""
        summary = {
            "intercept": self.intercept,
            "objective_history": list(self.objective_history),
            "gives_log_odds": self.gives_log_odds,
            "threshold": self.threshold,
            "margin_threshold": self.margin_threshold,
        }
        with files.publishing(spark, path) as staging_path:
            self.table(spark).coalesce(1).write.parquet(f"{staging_path}/terms")
            files.write_json(spark, summary, f"{staging_path}/summary.json")

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``margin``, ``prediction`` and ``probability`` to a batch or stream of URLs."""
        return self.score_features(self.featurizer.with_features(df)).drop("features")

    def score_features(self, features_df: DataFrame) -> DataFrame:
        """Like :meth:`score`, for rows that already have this model's ``features``."""
        scored_df = with_linear_score(
            features_df, self.coefficients, self.intercept, "margin"
        )
        return scored_df.withColumns(self.verdict("margin"))

    def verdict(self, margin_col: str) -> dict[str, Column]:
        """Build the ``prediction`` and ``probability`` expressions from a margin column."""
        probability = (
            sigmoid(margin_col) if self.gives_log_odds else F.lit(None).cast("double")
        )
        if self.margin_threshold is not None:
            is_flagged = F.round(margin_col, MARGIN_DECIMALS) >= self.margin_threshold
        elif self.threshold is not None:
            is_flagged = probability >= self.threshold
        else:
            is_flagged = F.col(margin_col) > 0
        return {"prediction": is_flagged.cast("int"), "probability": probability}

    def table(self, spark: SparkSession) -> DataFrame:
        """Return ``term, term_index, doc_freq, idf, coefficient`` for each vocabulary term."""
        return self.featurizer.table(spark, coefficient=self.coefficients)

    def sorted_coefficients(self, spark: SparkSession) -> DataFrame:
        """Rank terms by coefficient in ``row_no``, from most benign to most malicious."""
        row_no = F.row_number().over(Window.orderBy("coefficient", "term"))
        return self.table(spark).select(
            "term", "doc_freq", "coefficient", row_no.alias("row_no")
        )

    def history(self, spark: SparkSession) -> DataFrame:
        """Return the training objective by iteration, where iteration 0 is the initial value."""
        iterations = range(len(self.objective_history))
        schema = "iteration int, objective double"
        return literal_table(spark, schema, iterations, self.objective_history)

    def explain(self, df: DataFrame, key: str, n_terms: int = 3) -> DataFrame:
        """Return each flagged row's top terms, ranked by positive contribution to its margin."""
        scored_df = self.score_features(self.featurizer.with_features(df))
        # Nulling the features of unflagged rows drops them too; a filter would score rows twice.
        flagged_features = F.when(is_malicious("prediction"), F.col("features"))
        flagged_df = scored_df.select(key, flagged_features.alias("features"))
        contributions_df = (
            vector_entries(flagged_df, [key], "features", "weight")
            .join(F.broadcast(self.table(df.sparkSession)), "term_index")
            .select(
                key,
                "term",
                (F.col("weight") * F.col("coefficient")).alias("contribution"),
            )
            .where(F.col("contribution") > 0)
        )
        order_by = [
            F.round("contribution", _CONTRIBUTION_DECIMALS).desc(),
            F.asc("term"),
        ]
        return top_k_per_group(contributions_df, order_by, n_terms, [key]).select(
            key, "row_no", "term", "contribution"
        )


def score_with_each(
    models: Mapping[str, LinearModel], features_df: DataFrame
) -> DataFrame:
    """Score rows with several models over the same features, in one scan.

    Each row appears once per model, with the columns ``model``, ``margin`` and ``prediction``.
    """
    passthrough_cols = [name for name in features_df.columns if name != "features"]
    results = []
    for index, (name, model) in enumerate(models.items()):
        margin_col = f"_margin_{index}"
        features_df = with_linear_score(
            features_df, model.coefficients, model.intercept, margin_col
        )
        result = F.struct(
            F.lit(name).alias("model"),
            F.col(margin_col).alias("margin"),
            model.verdict(margin_col)["prediction"].alias("prediction"),
        )
        results.append(result)
    return features_df.select(*passthrough_cols, F.inline(F.array(*results)))
