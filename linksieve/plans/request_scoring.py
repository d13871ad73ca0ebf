"""Train and save a model, and use it to score the request log into daily partitions."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from linksieve.operators.learners import Examples, Learner
from linksieve.operators.model import LinearModel
from linksieve.operators.tuning import tune_margin_threshold
from linksieve.plans.daily_output import MAX_ROWS_PER_PASS, DailyOutput
from linksieve.sources import files

_SCHEMA = "request_id bigint, margin double, probability double, prediction int"


@files.scratch_scope()
def train_model(
    labeled: DataFrame,
    learner: Learner,
    model_folder: str,
    tuned_threshold: bool = False,
) -> None:
    """Fit a featurizer and a model on all rows labeled 0 or 1, and save both.

    With ``tuned_threshold``, use the margin threshold that maximizes F1 on those rows.
    """
    files.require_absent(labeled.sparkSession, model_folder)
    examples = Examples.from_urls(labeled)
    model = learner.fit(examples)
    if tuned_threshold:
        model = tune_margin_threshold(model, examples)
    model.save(labeled.sparkSession, model_folder)


def read_scores(spark: SparkSession, output_folder: str) -> DataFrame:
    """Read ``request_id, margin, probability, prediction, request_day`` for all scored requests."""
    return DailyOutput(spark, output_folder, _SCHEMA).read()


def score_requests(
    requests_df: DataFrame,
    model_folder: str,
    output_folder: str,
    max_rows_per_pass: int = MAX_ROWS_PER_PASS,
) -> None:
    """Score each request in an append-only log once, into ``request_day=<UTC date>`` partitions.

    A rerun skips completed work and appends scores for new requests. It uses the first run's
    model, a copy of which is pinned in ``_model`` under the output folder. To score with a newer
    model, use a new output folder.
    """
    spark = requests_df.sparkSession
    load_model = partial(LinearModel.load, spark, model_folder)
    model = LinearModel.pinned(spark, f"{output_folder}/_model", load_model)
    DailyOutput(spark, output_folder, _SCHEMA).catch_up(
        requests_df, model.score, max_rows_per_pass
    )
