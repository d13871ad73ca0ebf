"""Ingest labeled CSV files as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linksieve.functions.csv_fields import has_content
from linksieve.operators.validation import counts_per_file
from linksieve.plans.ingest import DeliveryStore
from linksieve.sources.deliveries import number_lines
from linksieve.sources.stores import TieredTable
from linksieve.streaming.job import StreamJob

_SCHEMA = "file_name string, n_malicious bigint, n_benign bigint, n_rejected bigint"


def _aggregate_file_counts(increments: DataFrame) -> DataFrame:
    count_cols = increments.drop("file_name").columns
    return increments.groupBy("file_name").agg(
        *[F.sum(name).alias(name) for name in count_cols]
    )


class DeliveryIntake(StreamJob):
    """Consumes ``deliveries.stream_lines`` and maintains class and reject counts per file.

    Accepted records and quarantined lines are written to ``self.records``. Blank lines are skipped.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        table = TieredTable(
            spark, f"{folder}/file_counts", _SCHEMA, _aggregate_file_counts
        )
        super().__init__(spark, folder, table)
        self.records = DeliveryStore(spark, f"{folder}/records")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.records.append(
            number_lines(batch_df).where(has_content(F.col("line"))), batch_id
        )
        self._table.append(counts_per_file(self.records.lines([batch_id])), batch_id)
