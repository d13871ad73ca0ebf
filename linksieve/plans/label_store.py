"""Store the labeled dataset and apply analysts' inserts, updates and deletes to it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linksieve.operators import decisions
from linksieve.operators.skew import sparse_lookup
from linksieve.sources.files import cached, scratch_scope
from linksieve.sources.stores import AppendTable, KeyedTable
from linksieve.sources.tables import SCHEMAS


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return df.where(~F.col("removed")).select(
        "url_id", "url", "label", "feed", "update_id"
    )


class LabelStore:
    """Labeled URLs keyed by ``url_id``. The first import is version 0; each change increments it.

    Each row records the decision that wrote it, and deleted rows are kept as tombstones. Merges
    are therefore idempotent, and updates can be applied in any order over any number of runs.
    """

    def __init__(self, spark: SparkSession, folder: str):
        schema = f"{decisions.DECISION_SCHEMA}, feed string"
        self._rows = KeyedTable(spark, f"{folder}/rows", schema, ["url_id"])
        self._quarantine = AppendTable(
            spark, f"{folder}/quarantine", SCHEMAS["label_updates"]
        )

    def version(self) -> int:
        """Return the latest version, or -1 before the first import."""
        return self._rows.last_batch()

    @scratch_scope()
    def import_rows(self, labeled_df: DataFrame) -> None:
        """Incrementally import the labeled rows that are not yet stored.

        If a URL's decision arrived before its row, keep the decision and backfill only ``feed``.
        """
        source_df = labeled_df.select(
            "url_id",
            F.lit(None).cast("bigint").alias("update_id"),
            F.lit(None).cast("timestamp").alias("decided_at"),
            F.lit(False).alias("removed"),
            "url",
            "label",
            "feed",
        )
        if self.version() < 0:
            self._rows.upsert(source_df, 0)
            return
        stored_df = self._rows.read()
        no_feed_df = stored_df.where(
            F.col("update_id").isNotNull() & F.col("feed").isNull()
        )
        backfill_df = no_feed_df.drop("feed").join(
            labeled_df.select("url_id", "feed").dropna(), "url_id"
        )
        self._add_version(
            source_df.join(stored_df, "url_id", "left_anti").unionByName(backfill_df)
        )

    @scratch_scope()
    def merge(self, updates_df: DataFrame) -> None:
        """Upsert valid updates that supersede the stored decision, and quarantine invalid ones."""
        if self.version() < 0:
            raise FileNotFoundError(
                "the labeled set must be imported before updates are merged"
            )
        with cached(self._new_invalid(updates_df)) as invalid_df:
            if not invalid_df.isEmpty():
                self._quarantine.append(invalid_df, self._quarantine.next_batch())
        self._add_version(self._new_decisions(updates_df))

    def read(self, version: int | None = None) -> DataFrame:
        """Return ``url_id, url, label, feed, update_id``, the last being null if never updated."""
        return _drop_tombstones(self._rows.read(version))

    def quarantine(self) -> DataFrame:
        """Return the deduplicated invalid updates."""
        return self._quarantine.read()

    def difference(self, old_version: int, new_version: int) -> DataFrame:
        """Return rows changed between two versions, with ``sign`` -1 for before and 1 for after."""
        changes_df = self._rows.changes(old_version, new_version)
        before_df = (
            self.read(old_version)
            .join(changes_df, "url_id", "left_semi")
            .withColumn("sign", F.lit(-1))
        )
        return before_df.union(
            _drop_tombstones(changes_df).withColumn("sign", F.lit(1))
        )

    def _add_version(self, changes_df: DataFrame) -> None:
        with cached(changes_df):
            if not changes_df.isEmpty():
                self._rows.upsert(changes_df, self.version() + 1)

    def _new_invalid(self, updates_df: DataFrame) -> DataFrame:
        invalid_df = updates_df.where(~decisions.is_valid()).distinct()
        return invalid_df.join(self.quarantine(), "update_id", "left_anti")

    def _new_decisions(self, updates_df: DataFrame) -> DataFrame:
        stored_order_key = F.when(
            F.col("update_id").isNotNull(), decisions.update_order_key()
        )
        stored_df = self._rows.read().select(
            "url_id", "feed", stored_order_key.alias("standing")
        )
        return (
            sparse_lookup(
                decisions.get_latest_decisions(updates_df), stored_df, "url_id"
            )
            .where(
                F.col("standing").isNull()
                | (decisions.update_order_key() > F.col("standing"))
            )
            .drop("standing")
        )
