"""Score live requests with a frozen model to produce verdicts, hourly flag rates and a blocklist.

Requests may be duplicated or arrive arbitrarily late. Each is counted exactly once, which requires
one small state entry per request. The verdict and flag rate jobs can expire that state with a
watermark if the source guarantees a maximum delay: with ``copies_within="3 days"``, a row whose
``received_at`` is that far behind the latest is treated as a duplicate and dropped.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linksieve.functions.labels import is_malicious
from linksieve.functions.times import utc_hour
from linksieve.operators.model import LinearModel
from linksieve.sources.stores import AppendTable, TieredTable
from linksieve.streaming.job import StreamJob

_VERDICT_SCHEMA = "request_id bigint, margin double, prediction int"
_HOUR_SCHEMA = "hour_start timestamp, n_requests bigint, n_flagged bigint"
_BLOCKLIST_SCHEMA = "url string, n_requests bigint, n_clients bigint, first_seen timestamp, last_seen timestamp"


def deduplicate_stream(
    stream: DataFrame, keys: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Emit each key once, in its first micro-batch. Requires the ``update`` output mode.

    A streaming ``dropDuplicates`` shuffles all duplicates of a key to one task, whereas an
    aggregation combines them map-side. This aggregation tracks each key's minimum and maximum batch
    timestamps, which are equal only in its first batch. Spark records batch timestamps in the
    checkpoint, so replays are deterministic.
    """
    return (
        stream.withColumn("batch_time", F.current_timestamp())
        .groupBy(*keys)
        .agg(
            (F.min("batch_time") == F.max("batch_time")).alias("is_first"),
            *[F.min(name).alias(name) for name in values],
        )
        .where("is_first")
        .drop("is_first")
    )


def _deduplicate_requests(
    requests: DataFrame, values: Sequence[str], copies_within: str | None
) -> DataFrame:
    if copies_within is None:
        return deduplicate_stream(requests, ["request_id"], values)
    watermarked_df = requests.withWatermark("received_at", copies_within)
    return deduplicate_stream(
        watermarked_df, ["request_id", "received_at"], values
    ).drop("received_at")


def _aggregate_hourly_counts(increments: DataFrame) -> DataFrame:
    return increments.groupBy("hour_start").agg(
        F.sum("n_requests").alias("n_requests"), F.sum("n_flagged").alias("n_flagged")
    )


def _aggregate_blocklist(increments: DataFrame) -> DataFrame:
    return increments.groupBy("url").agg(
        F.sum("n_requests").alias("n_requests"),
        F.sum("n_clients").alias("n_clients"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


class RequestVerdicts(StreamJob):
    """Appends ``request_id, margin, prediction`` for every request."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: LinearModel,
        copies_within: str | None = None,
    ):
        super().__init__(
            spark, folder, AppendTable(spark, f"{folder}/verdicts", _VERDICT_SCHEMA)
        )
        self._model = model
        self._copies_within = copies_within

    def transform(self, requests: DataFrame) -> DataFrame:
        scored_df = self._model.score(requests)
        return _deduplicate_requests(
            scored_df, ["margin", "prediction"], self._copies_within
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.append(batch_df, batch_id)


class HourlyFlagRate(StreamJob):
    """Maintains the fraction of flagged requests per UTC hour of ``requested_at``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: LinearModel,
        copies_within: str | None = None,
    ):
        table = TieredTable(
            spark, f"{folder}/hours", _HOUR_SCHEMA, _aggregate_hourly_counts
        )
        super().__init__(spark, folder, table)
        self._model = model
        self._copies_within = copies_within

    def transform(self, requests: DataFrame) -> DataFrame:
        scored_df = self._model.score(requests.where(F.col("requested_at").isNotNull()))
        return _deduplicate_requests(
            scored_df, ["requested_at", "prediction"], self._copies_within
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        hourly_counts = batch_df.groupBy(
            utc_hour("requested_at").alias("hour_start")
        ).agg(
            F.count("*").alias("n_requests"),
            F.count_if(is_malicious("prediction")).alias("n_flagged"),
        )
        self._table.append(hourly_counts, batch_id)

    def read(self) -> DataFrame:
        return self._table.read().withColumn(
            "flag_rate", F.col("n_flagged") / F.col("n_requests")
        )


class Blocklist(StreamJob):
    """Maintains request counts, distinct client counts and first/last seen times per flagged URL.

    Each flagged request is exploded into two rows, keyed by URL and request ID or client ID. Each
    has its own state key, so distinct client counts are exact without collecting a hot URL's
    clients in one place. Unflagged requests create no state. Each micro-batch upserts by appending
    per-URL increments, without reading the stored blocklist.
    """

    def __init__(self, spark: SparkSession, folder: str, model: LinearModel):
        table = TieredTable(
            spark, f"{folder}/blocklist", _BLOCKLIST_SCHEMA, _aggregate_blocklist
        )
        super().__init__(spark, folder, table)
        self._model = model

    def transform(self, requests: DataFrame) -> DataFrame:
        ids_by_kind = F.create_map(
            F.lit("request"), "request_id", F.lit("client"), "client_id"
        )
        flagged_ids = F.explode(F.when(is_malicious("prediction"), ids_by_kind)).alias(
            "kind", "id"
        )
        scored_df = self._model.score(requests.where(F.col("url").isNotNull()))
        events = scored_df.select("url", "requested_at", flagged_ids).where(
            F.col("id").isNotNull()
        )
        return deduplicate_stream(events, ["url", "kind", "id"], ["requested_at"])

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        increments = batch_df.groupBy("url").agg(
            F.count_if(F.col("kind") == "request").alias("n_requests"),
            F.count_if(F.col("kind") == "client").alias("n_clients"),
            F.min("requested_at").alias("first_seen"),
            F.max("requested_at").alias("last_seen"),
        )
        self._table.append(increments, batch_id)
