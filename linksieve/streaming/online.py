"""Train a logistic model online on incoming labeled URLs, with test-then-train evaluation."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linksieve.functions.draws import hash_uniform
from linksieve.functions.labels import OUTCOMES, is_valid_label
from linksieve.functions.times import SECONDS_PER_DAY, period_index
from linksieve.operators.evaluation import RATES, with_metrics
from linksieve.operators.online import OnlineModel
from linksieve.sources import files
from linksieve.sources.stores import AppendTable
from linksieve.sources.tables import literal_table
from linksieve.streaming.job import StreamJob

_MODEL_SCHEMA = (
    "weights array<double>, squared_gradients array<double>, n_trained bigint"
)
_STEP_SCHEMA = (
    "micro_batch bigint, step int, start double, n_trained bigint, "
    "tp bigint, tn bigint, fp bigint, fn bigint, loss double"
)

# Sentinel day number for rows with a null ``added_at``. It sorts after any valid timestamp's day.
_UNDATED_DAY = 2**27


def _time_sort_key() -> Column:
    """Return the UTC day number plus a hash-based fraction that shuffles rows within each day."""
    day = F.coalesce(period_index("added_at", SECONDS_PER_DAY), F.lit(_UNDATED_DAY))
    return day + hash_uniform("order", "url_id")


@dataclass(frozen=True)
class StepSize:
    """Mini-batch size schedule: ``growth`` times the rows trained on so far, clamped to bounds.

    Early training benefits most from many small steps, later training from steps large enough to
    use the whole cluster.
    """

    min_rows: int = 250
    max_rows: int = 20_000_000
    growth: float = 0.25

    def first_rows(self, n_trained: int, n_rows: int) -> Iterator[int]:
        """Yield the start offset of each training step within the next ``n_rows`` rows."""
        start = 0
        while start < n_rows:
            yield start
            start += min(
                max(int(self.growth * (n_trained + start)), self.min_rows),
                self.max_rows,
            )


def _step_starts(df: DataFrame, step_size: StepSize, n_trained: int) -> list[float]:
    """Estimate each training step's lower bound on ``moment`` from daily row counts."""
    counts = df.groupBy(F.floor("moment").alias("day")).count().toArrow().sort_by("day")
    days = counts["day"].to_numpy()
    sizes = counts["count"].to_numpy()
    day_offsets = sizes.cumsum() - sizes
    step_offsets = np.fromiter(step_size.first_rows(n_trained, sizes.sum()), np.int64)
    day_idx = np.searchsorted(day_offsets, step_offsets, side="right") - 1
    return (
        days[day_idx] + (step_offsets - day_offsets[day_idx]) / sizes[day_idx]
    ).tolist()


def _partition_by_step(
    df: DataFrame, starts: list[float]
) -> Iterator[tuple[float, DataFrame]]:
    """Write ``df`` once, partitioned by step, and yield each step's lower bound and rows."""
    spark = df.sparkSession
    bucketizer = Bucketizer(
        splits=[-math.inf, *starts, math.inf], inputCol="moment", outputCol="step"
    )
    binned_df = bucketizer.transform(df).withColumn(
        "step", F.col("step").cast("int") - 1
    )
    folder = f"{files.scratch_folder(spark, 'steps')}/rows"
    binned_df.hint("rebalance", "step").write.partitionBy("step").parquet(folder)
    for step in files.list_partition_numbers(spark, folder, "step"):
        yield starts[step], spark.read.schema(df.schema).parquet(
            f"{folder}/step={step}"
        )


class OnlineTraining(StreamJob):
    """Trains and saves the model on each micro-batch, logging its metrics on unseen rows.

    Each micro-batch is split into training steps of about ``step_size`` rows, ordered by day.
    """

    output_mode = "append"

    def __init__(
        self, spark: SparkSession, folder: str, step_size: StepSize = StepSize()
    ):
        super().__init__(
            spark, folder, AppendTable(spark, f"{folder}/steps", _STEP_SCHEMA)
        )
        self._step_size = step_size
        self._models = AppendTable(spark, f"{folder}/models", _MODEL_SCHEMA)

    def model(self, before: int | None = None) -> OnlineModel:
        """Load the latest saved model, or the latest one preceding micro-batch ``before``."""
        batch_ids = reversed(
            range(self._models.next_batch() if before is None else before)
        )
        last_saved_id = next(filter(self._models.has, batch_ids), None)
        if last_saved_id is None:
            return OnlineModel.untrained()
        weights, squared_gradients, n_trained = (
            self._models.read([last_saved_id]).toArrow().columns
        )
        return OnlineModel(
            weights[0].values.to_numpy(),
            squared_gradients[0].values.to_numpy(),
            n_trained[0].as_py(),
        )

    def transform(self, labeled_df: DataFrame) -> DataFrame:
        return labeled_df.where(is_valid_label()).select(
            "url", "label", _time_sort_key().alias("moment")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        model, steps = self.model(before=batch_id), []
        batch_df = files.stage(batch_df, "micro-batch")
        starts = _step_starts(batch_df, self._step_size, model.n_trained)
        if not starts:
            return
        for start, step_df in _partition_by_step(batch_df, starts):
            metrics, updated_model = model.test_then_learn(model.with_features(step_df))
            steps.append(
                (batch_id, len(steps), start, model.n_trained, *metrics.values())
            )
            model = updated_model
        state = [model.weights], [model.squared_gradients], [model.n_trained]
        self._models.append(literal_table(self._spark, _MODEL_SCHEMA, *state), batch_id)
        metrics_df = literal_table(self._spark, _STEP_SCHEMA, *zip(*steps, strict=True))
        self._table.append(metrics_df.coalesce(1), batch_id)

    def read(self) -> DataFrame:
        """Return the learning curve: per-step metrics after training on ``n_trained`` rows."""
        day = F.when(F.col("start") < _UNDATED_DAY, F.floor("start").cast("int"))
        return with_metrics(self._table.read()).select(
            "micro_batch",
            "step",
            F.date_from_unix_date(day).alias("first_day"),
            "n_trained",
            F.col("total").alias("n_tested"),
            *OUTCOMES,
            (F.col("loss") / F.col("total")).alias("log_loss"),
            *RATES,
        )
