"""Track daily metrics for external detectors and join their scans to later analyst labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linksieve.functions import metrics
from linksieve.functions.labels import OUTCOMES, is_valid_label
from linksieve.functions.times import SECONDS_PER_HOUR, period_index, utc_day
from linksieve.operators.decisions import is_label_update
from linksieve.operators.evaluation import confusion_counts
from linksieve.operators.skew import salted_join
from linksieve.sources.files import stage
from linksieve.sources.stores import AppendTable, TieredTable
from linksieve.streaming.job import StreamJob

_DAY_KEY = ("detector", "scan_day")
_DAY_SCHEMA = (
    "detector string, scan_day date, tp bigint, tn bigint, fp bigint, fn bigint"
)
_VERDICT_SCHEMA = "scan_id bigint, update_id bigint, detector string, prediction int, label int, correct boolean"
_HISTORY_SCHEMA = (
    "url_id bigint, at timestamp, scan_id bigint, detector string, prediction int, "
    "update_id bigint, label int, side string, period bigint, shelf string"
)

# History partitions to read for a new row on each join side, as (side, period offset). They contain
# the row's join candidates and, for a label, any earlier duplicates.
_PERIOD_OFFSETS = {
    "scan": [("label", 0), ("label", 1)],
    "label": [("scan", -1), ("scan", 0), ("label", 0)],
}


def _latest_totals(days: DataFrame) -> DataFrame:
    """Return the latest counts per detector and day, using the max since counts never decrease."""
    return days.groupBy(*_DAY_KEY).agg(*[F.max(name).alias(name) for name in OUTCOMES])


def _select_join_side(events: DataFrame, side: str) -> DataFrame:
    side_cols = (
        ("scan_id", "detector", "prediction")
        if side == "scan"
        else ("update_id", "label")
    )
    return events.where(F.col("side") == side).select(
        "url_id", "period", "at", *side_cols
    )


class DailyConfusion(StreamJob):
    """Maintains confusion counts, precision and recall per detector and UTC day of ``scored_at``.

    The state is one row per detector and day, small enough to allow arbitrarily late scans.
    """

    def __init__(self, spark: SparkSession, folder: str):
        table = TieredTable(spark, f"{folder}/days", _DAY_SCHEMA, _latest_totals)
        super().__init__(spark, folder, table)

    def transform(self, scans: DataFrame) -> DataFrame:
        valid_scans = scans.where(F.col("scored_at").isNotNull())
        return confusion_counts(
            valid_scans.withColumn("scan_day", utc_day("scored_at")), _DAY_KEY
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.append(batch_df, batch_id)

    def read(self) -> DataFrame:
        rates = {"precision": metrics.precision(), "recall": metrics.recall()}
        return self._table.read().withColumns(rates)


class DelayedVerdicts(StreamJob):
    """Joins each scan to the labels set for its URL within the next ``hours``, bounds inclusive.

    Either side may arrive arbitrarily late, so a stream-stream join could never evict state.
    Instead, both sides are written to a history table partitioned by side and period of ``hours``.
    Each micro-batch reads only the same or adjacent periods, filters them to its own URLs, and
    emits the matches in which at least one side is new.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str, hours: int = 168):
        super().__init__(
            spark, folder, AppendTable(spark, f"{folder}/verdicts", _VERDICT_SCHEMA)
        )
        self._history = TieredTable(
            spark, f"{folder}/history", _HISTORY_SCHEMA, partition_by="shelf"
        )
        self._seconds = hours * SECONDS_PER_HOUR

    def transform(self, scans: DataFrame, updates: DataFrame) -> DataFrame:
        predictions = scans.where(is_valid_label("prediction")).selectExpr(
            "'scan' AS side",
            "url_id",
            "scored_at AS at",
            "scan_id",
            "detector",
            "prediction",
        )
        labels = updates.where(is_label_update()).selectExpr(
            "'label' AS side", "url_id", "decided_at AS at", "update_id", "label"
        )
        return (
            predictions.unionByName(labels, allowMissingColumns=True)
            .dropna(subset=["url_id", "at"])
            .withColumn("period", period_index("at", self._seconds))
            .withColumn("shelf", F.concat_ws("_", "side", "period"))
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._history.append(batch_df, batch_id)
        new_df = self._history.read_batch(batch_id)
        new_scans = _select_join_side(new_df, "scan")
        new_labels = _select_join_side(new_df, "label").distinct()
        if batch_id == 0:
            self._table.append(self._pairs(new_scans, new_labels), batch_id)
            return

        history_df = stage(self._earlier_events(new_df, batch_id), "earlier-events")
        old_labels = _select_join_side(history_df, "label").distinct()
        new_labels = new_labels.subtract(old_labels)
        new_scan_matches = self._pairs(new_scans, new_labels.union(old_labels))
        self._table.append(
            new_scan_matches.union(
                self._pairs(_select_join_side(history_df, "scan"), new_labels)
            ),
            batch_id,
        )

    def _earlier_events(self, new_df: DataFrame, batch_id: int) -> DataFrame:
        batch_partitions = [
            name.split("_") for name in self._history.partitions_of(batch_id)
        ]
        partitions = {
            f"{target_side}_{int(period) + offset}"
            for side, period in batch_partitions
            for target_side, offset in _PERIOD_OFFSETS[side]
        }
        url_ids = new_df.select("url_id").distinct()
        return self._history.read_before(batch_id, partitions).join(
            url_ids, "url_id", "left_semi"
        )

    def _pairs(self, scans: DataFrame, labels: DataFrame) -> DataFrame:
        """Range join scans to labels. A label can match scans in its own or the previous period."""
        scan_period = F.explode(F.array(F.col("period") - 1, "period"))
        exploded_df = labels.withColumn("period", scan_period).withColumnRenamed(
            "at", "decided_at"
        )
        delay_micros = F.unix_micros("decided_at") - F.unix_micros("at")
        return (
            salted_join(
                scans, exploded_df, ["url_id", "period"], "scan_id", "update_id"
            )
            .where(delay_micros.between(0, self._seconds * 1_000_000))
            .select("scan_id", "update_id", "detector", "prediction", "label")
            .withColumn("correct", F.col("prediction") == F.col("label"))
        )
