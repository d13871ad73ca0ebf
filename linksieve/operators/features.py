"""Convert URLs to sparse TF-IDF features using a fixed vocabulary, without a shuffle."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linksieve.functions.numeric import vector_sum
from linksieve.functions.text import tokenize_url
from linksieve.operators.vocabulary import (
    DEFAULT_RULE,
    MAX_VOCABULARY_SIZE,
    VocabularyRule,
    fit_vocabulary,
)
from linksieve.sources.files import write_table
from linksieve.sources.tables import literal_table

VOCABULARY_SCHEMA = "term string, term_index int, doc_freq bigint, idf double"

# MLlib requires at least one feature, so an empty vocabulary uses a term no URL can contain.
_PLACEHOLDER_TERM = " "


def collect_by_index(df: DataFrame) -> pa.Table:
    """Collect a fitted vocabulary or model table to the driver, sorted by ``term_index``."""
    return df.toArrow().sort_by("term_index")


def _count_vectorizer(
    spark: SparkSession, terms: Sequence[str]
) -> CountVectorizerModel:
    """Build a ``CountVectorizerModel``, avoiding the per-term JVM calls of ``from_vocabulary``."""
    separator = uuid.uuid4().hex
    jvm_terms = spark._jvm.java.util.regex.Pattern.compile(separator).split(
        separator.join(terms), -1
    )
    return CountVectorizerModel(
        spark._jvm.org.apache.spark.ml.feature.CountVectorizerModel(jvm_terms)
    )


def _scale_vectors(
    df: DataFrame, vector_col: str, factors: np.ndarray, output_col: str
) -> DataFrame:
    scaling = Vectors.dense(factors if len(factors) else [0.0])
    return ElementwiseProduct(
        scalingVec=scaling, inputCol=vector_col, outputCol=output_col
    ).transform(df)


def with_linear_score(
    featurized: DataFrame, coefficients: np.ndarray, intercept: float, output_col: str
) -> DataFrame:
    """Add ``output_col``: the dot product of coefficients and ``features``, plus the intercept."""
    products = _scale_vectors(featurized, "features", coefficients, "_products")
    return products.withColumn(output_col, vector_sum("_products") + intercept).drop(
        "_products"
    )


def vector_entries(
    df: DataFrame, key_cols: Sequence[str], vector_col: str, value_col: str
) -> DataFrame:
    """Explode sparse vectors to long format: ``key_cols``, ``term_index`` and ``value_col``."""
    unwrapped = df.select(*key_cols, F.unwrap_udt(vector_col).alias("parts"))
    entries = F.arrays_zip("parts.indices", "parts.values")
    return unwrapped.select(*key_cols, F.inline(entries).alias("term_index", value_col))


@dataclass(frozen=True, eq=False)
class Featurizer:
    """A fitted vocabulary with its IDF weights, in ``term_index`` order.

    Methods that take a DataFrame tokenize its ``url`` column unless ``terms`` is given.
    """

    terms: Sequence[str]
    doc_freqs: np.ndarray
    idf: np.ndarray

    def __post_init__(self) -> None:
        if len(self.terms) > MAX_VOCABULARY_SIZE:
            raise ValueError(f"{len(self.terms)} terms are too many to broadcast")

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        rule: VocabularyRule = DEFAULT_RULE,
        terms: Column | None = None,
    ) -> Featurizer:
        vocabulary = fit_vocabulary(
            df, tokenize_url() if terms is None else terms, rule
        )
        return cls.from_arrow(collect_by_index(vocabulary))

    @classmethod
    def from_arrow(cls, vocabulary: pa.Table) -> Featurizer:
        return cls(
            vocabulary["term"].to_pylist(),
            vocabulary["doc_freq"].to_numpy(),
            vocabulary["idf"].to_numpy(),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Featurizer:
        return cls.from_arrow(
            collect_by_index(spark.read.schema(VOCABULARY_SCHEMA).parquet(path))
        )

    def save(self, spark: SparkSession, path: str) -> None:
        write_table(self.table(spark).coalesce(1), path)

    def table(self, spark: SparkSession, **extra_cols: np.ndarray) -> DataFrame:
        """Return one row per term, with an additional column for each array in ``extra_cols``."""
        schema = ", ".join(
            [VOCABULARY_SCHEMA, *(f"{name} double" for name in extra_cols)]
        )
        term_indices = np.arange(len(self.terms))
        return literal_table(
            spark,
            schema,
            self.terms,
            term_indices,
            self.doc_freqs,
            self.idf,
            *extra_cols.values(),
        )

    def with_counts(
        self, df: DataFrame, terms: Column | None = None, output_col: str = "counts"
    ) -> DataFrame:
        """Add a sparse vector of term counts. Out-of-vocabulary terms are ignored."""
        vectorizer = _count_vectorizer(
            df.sparkSession, self.terms or [_PLACEHOLDER_TERM]
        )
        vectorizer.setInputCol("_terms").setOutputCol(output_col)
        tokenized = df.withColumn("_terms", tokenize_url() if terms is None else terms)
        return vectorizer.transform(tokenized).drop("_terms")

    def with_features(self, df: DataFrame, terms: Column | None = None) -> DataFrame:
        """Add ``features``, a sparse vector of unnormalized TF-IDF weights."""
        vectorized = self.with_counts(df, terms, "_counts")
        return _scale_vectors(vectorized, "_counts", self.idf, "features").drop(
            "_counts"
        )

    def term_weights(
        self, df: DataFrame, key_col: str, terms: Column | None = None
    ) -> DataFrame:
        """Return features in long format: ``key_col, term, term_index, occurrences, weight``."""
        entries = vector_entries(
            self.with_counts(df, terms), [key_col], "counts", "occurrences"
        )
        return entries.join(
            F.broadcast(self.table(df.sparkSession)), "term_index"
        ).select(
            key_col,
            "term",
            "term_index",
            F.col("occurrences").cast("int"),
            (F.col("occurrences") * F.col("idf")).alias("weight"),
        )

    def coverage(self, df: DataFrame, key_col: str, by: Sequence[str]) -> DataFrame:
        """Compute vocabulary coverage per group. Duplicate rows share a key and are counted once.

        ``n_known`` of the ``n_tokens`` tokens are in the vocabulary. ``n_blind`` of the ``n_rows``
        rows have no in-vocabulary terms, so a model has no signal for them.
        """
        vectorized = self.with_counts(
            df.withColumn("terms", tokenize_url()), F.col("terms")
        )
        per_row = vectorized.select(
            key_col,
            *by,
            F.size("terms").alias("n_tokens"),
            vector_sum("counts").cast("bigint").alias("n_known"),
        ).distinct()
        return per_row.groupBy(*by).agg(
            F.count("*").alias("n_rows"),
            F.sum("n_tokens").alias("n_tokens"),
            F.sum("n_known").alias("n_known"),
            F.count_if(F.col("n_known") == 0).alias("n_blind"),
            F.try_divide(F.sum("n_known"), F.sum("n_tokens")).alias("coverage"),
        )
