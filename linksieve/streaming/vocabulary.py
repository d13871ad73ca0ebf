"""Incrementally update the vocabulary and its IDF weights as labeled URLs arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linksieve.functions.text import tokenize_url
from linksieve.operators.vocabulary import (
    DEFAULT_RULE,
    VocabularyRule,
    select_vocabulary,
    term_statistics,
    without_totals,
)
from linksieve.sources.stores import AppendTable
from linksieve.streaming.job import StreamJob

_SCHEMA = "term string, term_index int, term_count bigint, doc_freq bigint, idf double"


class LiveVocabulary(StreamJob):
    """Tracks all term counts in state and publishes the exact vocabulary after each micro-batch.

    Counts never decrease, so a term can enter the vocabulary only in a batch where it occurs. It is
    therefore enough to rank the previous vocabulary against the batch's terms, regardless of state
    size. For the same reason, ``rule`` must not change between runs that use the same ``folder``.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rule: VocabularyRule = DEFAULT_RULE
    ):
        super().__init__(
            spark, folder, AppendTable(spark, f"{folder}/vocabulary", _SCHEMA)
        )
        self._rule = rule

    def transform(self, labeled_df: DataFrame) -> DataFrame:
        return term_statistics(labeled_df, tokenize_url())

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        candidate_terms = (
            batch_df.where(self._rule.admits())
            .unionByName(self._as_of(batch_id - 1).select(*batch_df.columns))
            .groupBy("term")
            .agg(
                F.max("term_count").alias("term_count"),
                F.max("doc_freq").alias("doc_freq"),
            )
        )
        self._table.append(select_vocabulary(candidate_terms, self._rule), batch_id)

    def read(self) -> DataFrame:
        return without_totals(self._as_of(self._table.last_batch()))

    def _as_of(self, batch_id: int) -> DataFrame:
        return self._table.read([batch_id] if batch_id >= 0 else [])
