from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from linksieve.operators.learners import LogisticRegression
from linksieve.operators.model import LinearModel
from linksieve.plans.daily_output import DailyOutput
from linksieve.plans.registry import ModelRegistry
from linksieve.plans.request_scoring import read_scores, score_requests, train_model
from linksieve.plans.rescoring import Rescoring
from linksieve.sources import files
from linksieve.sources.tables import read_table
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def model(spark, odd_data, tmp_path_factory):
    model_dir = f"{tmp_path_factory.mktemp('scoring')}/model"
    train_model(
        read_table(spark, odd_data, "labeled_urls"), LogisticRegression(), model_dir
    )
    return model_dir


@pytest.fixture(scope="module")
def requests(spark, odd_data):
    return read_table(spark, odd_data, "url_requests")


@pytest.fixture(scope="module")
def expected(spark, model, requests, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("scores"))
    score_requests(requests, model, output_dir)
    return read_scores(spark, output_dir).toArrow()


def test_resumed_run_preserves_written_partitions_and_scores_remaining_requests(
    spark, model, requests, expected, tmp_path, crash
):
    with crash(DailyOutput, "_publish", after=2):
        score_requests(requests, model, str(tmp_path), max_rows_per_pass=50)
    files_before_resume = set(tmp_path.rglob("*.parquet"))
    assert 0 < read_scores(spark, str(tmp_path)).count() <= 100

    score_requests(requests, model, str(tmp_path))
    files_after_resume = set(tmp_path.rglob("*.parquet"))
    assert files_before_resume < files_after_resume
    assert len(files.children(spark, str(tmp_path))) == len(
        expected["request_day"].unique()
    )
    assert (tmp_path / "request_day=2025-01-07").is_dir()
    assert_same_rows(read_scores(spark, str(tmp_path)), expected)

    score_requests(requests, model, str(tmp_path))
    assert set(tmp_path.rglob("*.parquet")) == files_after_resume


def test_late_requests_are_added_to_existing_partitions_without_duplicates(
    spark, model, requests, expected, tmp_path
):
    for input_df in (
        requests.where("request_id % 2 = 0"),
        requests,
        requests.union(requests),
    ):
        score_requests(input_df, model, str(tmp_path))
    assert_same_rows(read_scores(spark, str(tmp_path)), expected)


def test_empty_input_produces_no_scores(spark, model, requests, tmp_path):
    score_requests(requests.where("false"), model, f"{tmp_path}/scores")
    assert read_scores(spark, f"{tmp_path}/scores").isEmpty()


def test_hour_exceeding_row_limit_is_scored_in_multiple_passes(
    spark, model, requests, expected, tmp_path
):
    same_hour_df = requests.withColumn("requested_at", F.timestamp_seconds(F.lit(0)))
    score_requests(
        same_hour_df, model, str(tmp_path), max_rows_per_pass=requests.count() // 3 + 1
    )
    assert len(files.children(spark, f"{tmp_path}/request_day=1970-01-01")) == 3
    scores = read_scores(spark, str(tmp_path))
    assert_same_rows(scores.drop("request_day"), expected.drop("request_day"))


def test_rescoring_resumes_with_pinned_model_versions(
    spark, model, requests, expected, tmp_path, crash
):
    registry = ModelRegistry(spark, f"{tmp_path}/models")
    fitted = LinearModel.load(spark, model)
    registry.promote(replace(fitted, margin_threshold=1e9))
    with pytest.raises(FileNotFoundError, match="two model versions"):
        Rescoring(spark, f"{tmp_path}/job", registry)
    registry.promote(fitted)
    with crash(DailyOutput, "_publish", after=1):
        Rescoring(spark, f"{tmp_path}/job", registry).catch_up(
            requests, max_rows_per_pass=100
        )
    registry.promote(replace(fitted, margin_threshold=-1e9))
    job = Rescoring(spark, f"{tmp_path}/job", registry)
    job.catch_up(requests)

    verdicts = job.verdicts().where(
        "old_version = 1 AND old_prediction = 0 AND new_version = 2"
    )
    predictions = verdicts.selectExpr("request_id", "new_prediction AS prediction")
    assert_same_rows(predictions, expected.select(["request_id", "prediction"]))
    n_changed = sum(
        row.n_requests for row in job.changed_urls().where("flagged_now").collect()
    )
    assert n_changed == sum(expected["prediction"].to_pylist())
