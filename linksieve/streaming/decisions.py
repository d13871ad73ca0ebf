"""Maintain each URL's latest decision from a stream of label updates that may be out of order."""

from pyspark.sql import DataFrame, SparkSession

from linksieve.operators.decisions import DECISION_SCHEMA, get_latest_decisions, winners
from linksieve.sources.stores import TieredTable
from linksieve.streaming.job import StreamJob


class LatestDecisions(StreamJob):
    """Upserts the latest decision per ``url_id``.

    Deletes are kept as tombstones, so an older, late-arriving decision cannot restore the URL.
    """

    def __init__(self, spark: SparkSession, folder: str):
        table = TieredTable(spark, f"{folder}/decisions", DECISION_SCHEMA, winners)
        super().__init__(spark, folder, table)

    def transform(self, updates: DataFrame) -> DataFrame:
        return get_latest_decisions(updates)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.append(batch_df, batch_id)
