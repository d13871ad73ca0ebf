"""Incrementally update a saved naive Bayes model to match a full refit as its labels change."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linksieve.operators import naive_bayes
from linksieve.operators.vocabulary import DEFAULT_RULE, VocabularyRule
from linksieve.plans.label_store import LabelStore
from linksieve.sources.stores import KeyedTable

_SCHEMA = ", ".join(
    ["term string", *(f"{name} bigint" for name in naive_bayes.COUNT_COLUMNS)]
)


class NaiveBayesState:
    """Counts for every term, stored under the version of the labeled dataset they describe.

    Out-of-vocabulary terms are kept too, since a change can move terms in or out of the vocabulary.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._statistics = KeyedTable(spark, folder, _SCHEMA, ["term"])

    def version(self) -> int:
        return self._statistics.last_batch()

    def catch_up(self, label_store: LabelStore) -> None:
        """Count terms in the full dataset on the first run, and only in changed rows afterwards."""
        state_version = self.version()
        label_version = label_store.version()
        if state_version >= label_version:
            return
        if state_version < 0:
            delta_df = naive_bayes.class_statistics(label_store.read(label_version))
        else:
            changes_df = label_store.difference(state_version, label_version)
            delta_df = naive_bayes.class_statistics(changes_df, sign=F.col("sign"))
        self._statistics.accumulate(delta_df, label_version)

    def estimates(self, rule: VocabularyRule = DEFAULT_RULE) -> DataFrame:
        """Return the current model parameters from ``naive_bayes.estimate_parameters``."""
        return naive_bayes.estimate_parameters(self._statistics.read(), rule)
