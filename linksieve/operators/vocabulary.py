"""Compute term statistics and select a vocabulary.

In this module's tables, the row with a null ``term`` holds the totals, as in a SQL rollup. It is
counted like a term that occurs once in every input row, so its values are row counts. A single
pass therefore yields everything IDF and naive Bayes need, and the statistics are additive: those
of two datasets sum to those of their union.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linksieve.operators.skew import top_k_per_group

# Vocabularies are broadcast and set every model's feature count, so their size has a hard limit.
MAX_VOCABULARY_SIZE = 2**20


@dataclass(frozen=True)
class VocabularyRule:
    """Keep the ``size`` most frequent terms that occur in at least ``min_doc_freq`` rows."""

    size: int = 10_000
    min_doc_freq: int = 5

    def __post_init__(self) -> None:
        if not 1 <= self.size <= MAX_VOCABULARY_SIZE:
            raise ValueError(
                f"size must be from 1 to {MAX_VOCABULARY_SIZE}, got {self.size}"
            )
        if self.min_doc_freq < 1:
            raise ValueError(
                f"min_doc_freq must be at least 1 row, got {self.min_doc_freq}"
            )

    def admits(self) -> Column:
        """Return a predicate matching the totals row and terms that meet ``min_doc_freq``."""
        return is_totals_row() | (F.col("doc_freq") >= self.min_doc_freq)

    def requiring_share(self, fraction: float, df: DataFrame) -> Self:
        """Return a copy with ``min_doc_freq`` set to a fraction of the row count of ``df``."""
        return replace(self, min_doc_freq=max(1, math.ceil(fraction * df.count())))


DEFAULT_RULE = VocabularyRule()


def is_totals_row() -> Column:
    return F.expr("term IS NULL")


def totals_row_value(column: str, group_cols: Sequence[str] = ()) -> Column:
    """Propagate the totals row's value of a column to every row of a selected vocabulary."""
    return F.max(F.when(is_totals_row(), F.col(column))).over(
        Window.partitionBy(*group_cols)
    )


def without_totals(df: DataFrame) -> DataFrame:
    return df.where(~is_totals_row())


def term_statistics(
    df: DataFrame,
    terms: Column,
    group_cols: Sequence[str] = (),
    subsets: Mapping[str, Column] | None = None,
    sign: Column | int = 1,
) -> DataFrame:
    """Count each term's occurrences (``term_count``) and rows (``doc_freq``) by ``group_cols``.

    Each entry of ``subsets`` adds a column counting occurrences in rows that meet its condition.
    Rows with a ``sign`` of -1 are subtracted. This is a single aggregation with a map-side
    combine, so terms found in most rows cause no skew. It also supports streaming DataFrames.
    """
    subsets = subsets or {}
    tokenized_df = df.select(
        *group_cols,
        F.array_prepend(terms, F.lit(None).cast("string")).alias("terms"),
        F.lit(sign).alias("sign"),
        *[condition.alias(name) for name, condition in subsets.items()],
    ).withColumn("unique_terms", F.array_distinct("terms"))
    # Explode each row into all its occurrences followed by its distinct terms. Most rows have no
    # duplicate terms, in which case the first array serves as both.
    has_duplicates = F.expr("size(terms) > size(unique_terms)")
    all_terms = F.when(has_duplicates, F.concat("terms", "unique_terms")).otherwise(
        F.col("terms")
    )
    offsets_df = tokenized_df.select(
        "*",
        F.size("terms").alias("n_occurrences"),
        F.when(has_duplicates, F.size("terms")).otherwise(0).alias("first_unique"),
    )
    exploded_df = offsets_df.select("*", F.posexplode(all_terms).alias("place", "term"))
    is_occurrence = F.expr("place < n_occurrences")

    def sum_signs(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("sign")).otherwise(0))

    return exploded_df.groupBy(*group_cols, "term").agg(
        sum_signs(is_occurrence).alias("term_count"),
        sum_signs(F.expr("place >= first_unique")).alias("doc_freq"),
        *[sum_signs(is_occurrence & F.col(name)).alias(name) for name in subsets],
    )


def select_vocabulary(
    stats_df: DataFrame,
    rule: VocabularyRule = DEFAULT_RULE,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Keep the totals row and the vocabulary, and add ``term_index``, ``n_rows`` and ``idf``.

    Terms are indexed from 0 by descending ``term_count``, with ties broken by byte order, so the
    result does not depend on partitioning. The totals row gets index -1.
    """
    sort_order = [is_totals_row().desc(), F.desc("term_count"), F.asc("term")]
    return (
        top_k_per_group(
            stats_df.where(rule.admits()), sort_order, rule.size + 1, group_cols
        )
        .withColumn("term_index", F.col("row_no") - 2)
        .withColumn("n_rows", totals_row_value("doc_freq", group_cols))
        .withColumn("idf", F.log((F.col("n_rows") + 1) / (F.col("doc_freq") + 1)))
        .drop("row_no")
    )


def fit_vocabulary(
    df: DataFrame, terms: Column, rule: VocabularyRule = DEFAULT_RULE
) -> DataFrame:
    """Return ``term, term_count, doc_freq, term_index, n_rows, idf`` for each vocabulary term."""
    return without_totals(select_vocabulary(term_statistics(df, terms), rule))
