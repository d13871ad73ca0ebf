"""Base class for streaming jobs, with checkpointing, on-disk state and exactly-once output."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from linksieve.concurrency import is_local_mode
from linksieve.sources import files
from linksieve.sources.stores import AppendTable, TieredTable

# Use RocksDB because state can outgrow the heap. Each batch uploads only its changelog.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# A query copies the session config on startup, so only one job may modify it at a time.
_START_LOCK = threading.Lock()


@contextmanager
def _state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply state store defaults for settings the user has not configured."""
    settings = dict(STATE_SETTINGS)
    if is_local_mode(spark):
        # Each shuffle partition opens a RocksDB instance; the default of 200 overloads one machine.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and result table under one directory.

    Restarting with the same directory resumes from the checkpoint. Spark replays the last
    micro-batch if it was not committed, and the write is skipped if its batch ID is already stored.
    """

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, folder: str, table: AppendTable | TieredTable
    ):
        self._spark = spark
        self._checkpoint = f"{folder}/checkpoint"
        self._table = table

    def transform(self, *streams: DataFrame) -> DataFrame:
        """Apply the streaming transformations. By default, return the single input unchanged."""
        (stream,) = streams
        return stream

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of :meth:`transform` output, updating the result table last."""

    def read(self) -> DataFrame:
        """Read the job's current result."""
        return self._table.read()

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval like ``"1 minute"``, or else ``availableNow``."""
        if self._table.last_batch() >= 0 and not files.exists(
            self._spark, self._checkpoint
        ):
            raise FileNotFoundError(
                f"{self._checkpoint} is missing, so new batches would be mistaken for stored ones"
            )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self._checkpoint)
            .trigger(**trigger)
            .foreachBatch(self._handle)
        )
        with _START_LOCK, _state_defaults(self._spark):
            return writer.start()

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(*streams).awaitTermination()
        return self.read()

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._table.has(batch_id):
            # Spark commits a batch's state only when its rows are consumed, so force evaluation.
            batch_df.write.format("noop").mode("append").save()
            return
        with files.scratch_scope():
            self.store(batch_df, batch_id)
