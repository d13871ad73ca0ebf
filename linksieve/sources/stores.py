"""Parquet tables written in numbered batches, for restartable jobs.

Each batch is an immutable directory. Writes are idempotent: writing an existing batch ID is a
no-op, which gives exactly-once output when a stream replays its last micro-batch.
"""

from collections.abc import Callable, Collection, Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linksieve.sources import files
from linksieve.sources.tables import empty_table


class AppendTable:
    """An append-only table with one directory per batch."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ):
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._partition_by = partition_by

    def path(self, batch_id: int) -> str:
        return f"{self._folder}/batch={batch_id}"

    def batches(self) -> list[int]:
        return files.list_partition_numbers(self._spark, self._folder, "batch")

    def last_batch(self) -> int:
        """Return the latest batch ID, or -1 if no batch has been written."""
        return max(self.batches(), default=-1)

    def next_batch(self) -> int:
        return self.last_batch() + 1

    def has(self, batch_id: int) -> bool:
        return files.exists(self._spark, self.path(batch_id))

    def append(self, df: DataFrame, batch_id: int) -> None:
        if not self.has(batch_id):
            files.write_table(df, self.path(batch_id), self._partition_by)

    def read_numbered(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, including the ``batch`` partition column."""
        schema = f"{self._schema}, batch bigint"
        if not batch_ids:
            return empty_table(self._spark, schema)
        reader = self._spark.read.schema(schema).option("basePath", self._folder)
        return reader.parquet(*map(self.path, batch_ids))

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all existing batches by default."""
        return self.read_numbered(
            self.batches() if batch_ids is None else batch_ids
        ).drop("batch")


class TieredTable:
    """A table of consecutive stream batches (0, 1, 2, ...) with tiered compaction.

    Every ``fanout`` runs are compacted into one run in the next tier, so write amplification is
    logarithmic. The runs to read are derived from the batch ID, avoiding directory listings that
    grow with the stream. Superseded runs are no longer read, but stay on disk until deleted.

    ``combine`` aggregates rows, for example by summing per key, and must also accept its own
    output. It is applied during compaction and on read. With ``partition_by``, each run is
    partitioned by that column, whose values must be valid in directory names.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        combine: Callable[[DataFrame], DataFrame] = lambda df: df,
        partition_by: str | None = None,
        fanout: int = 8,
    ):
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._combine = combine
        self._partition_by = partition_by
        self._fanout = fanout

    def has(self, batch_id: int) -> bool:
        return batch_id <= self.last_batch()

    def last_batch(self) -> int:
        """Return the latest batch ID, or -1 if no batch has been written."""
        return sum(self._fanout**tier for tier, _ in self._live_runs()) - 1

    def merged_runs(self) -> list[str]:
        """Return the paths of runs superseded by compaction, for a retention job to delete."""
        last_batch_id = self.last_batch()
        return [
            self._run(tier, index)
            for tier in files.list_partition_numbers(self._spark, self._folder, "tier")
            for index in files.list_partition_numbers(
                self._spark, self._tier(tier), "run"
            )
            if index // self._fanout < last_batch_id // self._fanout ** (tier + 1)
        ]

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append the next batch. Compaction runs first, so a stored batch implies it completed."""
        last_batch_id = self.last_batch()
        if batch_id <= last_batch_id:
            return
        if batch_id > last_batch_id + 1:
            raise FileNotFoundError(
                f"batch {last_batch_id + 1} is missing from {self._folder}"
            )
        tier, end = 0, batch_id
        while end > 0 and end % self._fanout == 0:
            run_paths = [
                self._run(tier, index) for index in range(end - self._fanout, end)
            ]
            tier, end = tier + 1, end // self._fanout
            if not files.exists(self._spark, self._run(tier, end - 1)):
                self._write(
                    self._combine(self._read(run_paths)), self._run(tier, end - 1)
                )
        self._write(df, self._run(0, batch_id))

    def read(self) -> DataFrame:
        """Read all batches and apply ``combine``."""
        return self._combine(self._read([self._run(*run) for run in self._live_runs()]))

    def read_batch(self, batch_id: int) -> DataFrame:
        return self._read([self._run(0, batch_id)])

    def partitions_of(self, batch_id: int) -> list[str]:
        return self._partitions(self._run(0, batch_id))

    def read_before(self, batch_id: int, partitions: Collection[str]) -> DataFrame:
        """Read the rows written before a stored batch, scanning only the given partitions."""
        return self._read(
            [
                f"{run_path}/partition={name}"
                for run_path in self._runs_before(batch_id)
                for name in self._partitions(run_path)
                if name in partitions
            ]
        )

    def _tier(self, tier: int) -> str:
        return f"{self._folder}/tier={tier}"

    def _run(self, tier: int, index: int) -> str:
        return f"{self._tier(tier)}/run={index}"

    def _live_runs(self) -> Iterator[tuple[int, int]]:
        """Yield ``(tier, index)`` for the runs that cover each batch exactly once, oldest first."""
        n_tiers = index = 0
        while files.exists(self._spark, self._tier(n_tiers)):
            n_tiers += 1
        for tier in reversed(range(n_tiers)):
            index *= self._fanout
            while files.exists(self._spark, self._run(tier, index)):
                yield tier, index
                index += 1

    def _runs_before(self, batch_id: int) -> Iterator[str]:
        tier, end = 0, batch_id
        while end > 0:
            yield from (
                self._run(tier, index) for index in range(end - end % self._fanout, end)
            )
            tier, end = tier + 1, end // self._fanout

    def _partitions(self, run_path: str) -> list[str]:
        return [
            name.removeprefix("partition=")
            for name in files.children(self._spark, run_path)
        ]

    def _read(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return empty_table(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _write(self, df: DataFrame, run_path: str) -> None:
        if self._partition_by is None:
            files.write_table(df, run_path)
            return
        output_df = df.withColumn("partition", F.col(self._partition_by))
        files.write_table(
            output_df.hint("rebalance", "partition"), run_path, ["partition"]
        )


class KeyedTable:
    """A merge-on-read table with one current row per key, using null-safe key matching.

    An upsert writes only the changed rows. A read merges these changes with the latest full
    snapshot, and a new snapshot is taken every ``snapshot_every`` upserts to keep reads cheap.
    Nothing is deleted, so the table supports time travel to any batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: Sequence[str],
        snapshot_every: int = 16,
    ):
        self._snapshots = AppendTable(spark, f"{folder}/snapshots", schema)
        self._changes = AppendTable(spark, f"{folder}/changes", schema)
        self._key = list(key)
        self._snapshot_every = snapshot_every

    def last_batch(self) -> int:
        """Return the batch ID of the latest upsert, or -1 if there is none."""
        return max(self._snapshots.last_batch(), self._changes.last_batch())

    def has(self, batch_id: int) -> bool:
        return batch_id <= self.last_batch()

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the current table, or its state after batch ``as_of``."""
        snapshot_ids, change_ids = self._layers(
            self.last_batch() if as_of is None else as_of
        )
        base_df = self._snapshots.read(snapshot_ids)
        if not change_ids:
            return base_df
        changes_df = self._changes.read_numbered(change_ids)
        return self._match(base_df, changes_df, "left_anti").unionByName(
            self._latest(changes_df)
        )

    def changes(self, after: int, through: int) -> DataFrame:
        """Return the rows changed since the existing batch ``after``, as of batch ``through``."""
        batch_ids = [b for b in self._changes.batches() if after < b <= through]
        return self._latest(self._changes.read_numbered(batch_ids))

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Insert or replace rows. Keys must be unique within ``df``."""
        last_batch_id = self.last_batch()
        if batch_id <= last_batch_id:
            return
        if last_batch_id < 0:
            self._snapshots.append(df, batch_id)
            return
        self._changes.append(df, batch_id)
        _, change_ids = self._layers(batch_id)
        if len(change_ids) >= self._snapshot_every:
            self._snapshots.append(self.read(batch_id), batch_id)

    def accumulate(
        self,
        increments: DataFrame,
        batch_id: int,
        **aggregates: Callable[[str], Column],
    ) -> None:
        """Merge increments, one per key, into the stored rows.

        Each non-key column is summed unless ``aggregates`` specifies another function for it.
        """
        if self.last_batch() < 0:
            self.upsert(increments, batch_id)
            return
        value_cols = [name for name in increments.columns if name not in self._key]
        aggs = [aggregates.get(name, F.sum)(name).alias(name) for name in value_cols]
        with files.cached(increments):
            stored_df = self._match(self.read(), increments, "left_semi")
            self.upsert(
                stored_df.unionByName(increments).groupBy(*self._key).agg(*aggs),
                batch_id,
            )

    def _layers(self, as_of: int) -> tuple[list[int], list[int]]:
        """Return batch IDs up to ``as_of`` for the latest snapshot, if any, and later changes."""
        snapshot_ids = [b for b in self._snapshots.batches() if b <= as_of][-1:]
        start = max(snapshot_ids, default=-1)
        return snapshot_ids, [b for b in self._changes.batches() if start < b <= as_of]

    def _latest(self, changes_df: DataFrame) -> DataFrame:
        values = F.struct(*changes_df.drop("batch", *self._key).columns)
        latest_df = changes_df.groupBy(*self._key).agg(
            F.max_by(values, "batch").alias("row")
        )
        return latest_df.select(*self._key, "row.*")

    def _match(self, df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
        join_cond = [
            F.col(f"rows.{name}").eqNullSafe(F.col(f"keys.{name}"))
            for name in self._key
        ]
        return df.alias("rows").join(
            keys_df.select(*self._key).alias("keys"), join_cond, how
        )
