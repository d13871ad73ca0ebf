from dataclasses import replace

import pytest

from linksieve import cli
from linksieve.operators.model import LinearModel
from linksieve.plans.label_store import LabelStore
from linksieve.plans.registry import ModelRegistry
from linksieve.plans.request_scoring import read_scores
from linksieve.plans.training_set import TrainingSet
from linksieve.queries import detectors_sql, streams_sql, upkeep_sql
from linksieve.sources.tables import read_table
from linksieve.streaming.requests import Blocklist
from tests.bruteforce import (
    TfIdf,
    label_array,
    logistic_regression,
    filter_valid_labels,
)
from tests.compare import assert_same_rows, load_rows, run_sql


@pytest.fixture
def run(spark, capsys):
    """Provide a helper that runs a CLI command, asserts success and returns its stdout."""

    def run_command(command):
        assert cli.main(command.split()) == 0
        return capsys.readouterr().out

    return run_command


def test_train_then_score_in_batch_and_streaming_modes(spark, run, tiny_data, tmp_path):
    run(f"train --data {tiny_data} --learner naive_bayes --output {tmp_path}/model")
    input_args = f"--data {tiny_data} --model {tmp_path}/model"
    run(f"score {input_args} --output {tmp_path}/scores")
    expected = run_sql(streams_sql.REQUEST_VERDICTS, tiny_data).drop("margin")
    scores_df = read_scores(spark, f"{tmp_path}/scores")
    assert_same_rows(scores_df.select(expected.column_names), expected)

    assert "n_clients" in run(
        f"follow-requests blocklist {input_args} --store {tmp_path}/live"
    )
    blocklist = Blocklist(
        spark, f"{tmp_path}/live", LinearModel.load(spark, f"{tmp_path}/model")
    )
    assert_same_rows(blocklist.read(), run_sql(streams_sql.BLOCKLIST, tiny_data))


def test_prepare_then_evaluate_on_holdout(spark, run, tiny_data, tmp_path):
    options = "--benign-rate 1 --vocabulary-size 20"
    assert "n_total" in run(
        f"prepare --data {tiny_data} --output {tmp_path}/set {options}"
    )
    examples = TrainingSet.load(spark, f"{tmp_path}/set").examples
    assert examples.rows.count() == len(
        filter_valid_labels(load_rows(tiny_data, "labeled_urls"))
    )
    assert len(examples.featurizer.terms) == 20
    holdout_command = f"holdout --training-set {tmp_path}/set --learner linear_svm --output {tmp_path}/svm"
    assert "accuracy" in run(holdout_command)


def test_merge_labels_then_refresh_model(spark, run, tiny_data, tmp_path):
    run(f"merge-labels --data {tiny_data} --store {tmp_path}")
    merged_df = LabelStore(spark, f"{tmp_path}/labels").read()
    assert_same_rows(merged_df, run_sql(upkeep_sql.MERGED_LABELS, tiny_data))
    run(f"refresh --data {tiny_data} --store {tmp_path} --output {tmp_path}/model")
    expected_terms = run_sql(upkeep_sql.REFRESHED_MODEL, tiny_data)["term"].to_pylist()
    assert set(LinearModel.load(spark, f"{tmp_path}/model").featurizer.terms) == set(
        expected_terms
    )


def test_ingest_files_in_batch_and_streaming_modes(run, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "urls.csv").write_text("url,label\na.example,1\nb.example,2\n")
    assert "bad_label" in run(f"ingest --input {tmp_path}/in --store {tmp_path}/batch")
    assert "urls.csv" in run(
        f"follow-files --input {tmp_path}/in --store {tmp_path}/live"
    )


def test_streaming_job_with_two_input_tables(run, tiny_data, tmp_path):
    assert "correct" in run(
        f"follow delayed-verdicts --data {tiny_data} --store {tmp_path}"
    )


def test_query_saves_result_and_fails_if_output_exists(
    spark, run, tiny_data, tmp_path, capsys
):
    command = f"query roc_auc --data {tiny_data} --save-to {tmp_path}/auc"
    assert "n_positive" in run(command)
    saved_df = spark.read.parquet(f"{tmp_path}/auc")
    assert_same_rows(saved_df, run_sql(detectors_sql.ROC_AUC, tiny_data))
    assert cli.main(command.split()) == 1
    assert "already exists" in capsys.readouterr().err


def test_existing_jobs_keep_pinned_model_after_promotion(
    spark, run, tiny_data, tmp_path
):
    registry = ModelRegistry(spark, f"{tmp_path}/models")
    run(
        f"train --data {tiny_data} --learner naive_bayes --output {registry.folder_of(1)}"
    )
    requests_df = read_table(spark, tiny_data, "url_requests")
    input_args = f"--data {tmp_path} --model {tmp_path}/models"
    for batch_index in (0, 1):
        batch_df = requests_df.where(f"request_id % 2 = {batch_index}")
        batch_df.write.mode("append").parquet(f"{tmp_path}/url_requests.parquet")
        run(f"score {input_args} --output {tmp_path}/scores")
        run(f"follow-requests verdicts {input_args} --store {tmp_path}/live")
        registry.promote(replace(registry.served(), intercept=1e9))

    expected = run_sql(streams_sql.REQUEST_VERDICTS, tiny_data)
    for output_dir in ("scores", "live/verdicts"):
        scores_df = spark.read.parquet(f"{tmp_path}/{output_dir}")
        assert_same_rows(scores_df.select(expected.column_names), expected)
    rescore_command = f"rescore --data {tmp_path} --models {tmp_path}/models --output {tmp_path}/rescored"
    assert "flagged_now" in run(rescore_command)


def test_train_with_regularization_and_threshold_tuning(
    spark, run, tiny_data, tmp_path
):
    options = "--reg-param 0.05 --elastic-net 0.5 --tune-threshold"
    run(f"train --data {tiny_data} --output {tmp_path}/model {options}")
    model = LinearModel.load(spark, f"{tmp_path}/model")
    rows = filter_valid_labels(load_rows(tiny_data, "labeled_urls"))
    reference_model = logistic_regression(TfIdf(rows), rows, 0.05, 0.5)
    labels = label_array(rows)
    assert model.coefficients == pytest.approx(reference_model.coefficients, abs=1e-3)

    fitted_model = replace(
        reference_model, coefficients=model.coefficients, intercept=model.intercept
    )
    margins = fitted_model.margins(rows).round(6)

    def compute_f1(threshold):
        return (
            2
            * labels[margins >= threshold].sum()
            / ((margins >= threshold).sum() + labels.sum())
        )

    assert model.margin_threshold == pytest.approx(
        max(margins, key=lambda threshold: (compute_f1(threshold), threshold))
    )


def test_tune_with_custom_parameter_grid(spark, run, tiny_data, tmp_path):
    options = "--reg-params 0.07 0.9 --elastic-nets 0 --folds 2 --max-iterations 3 --tune-threshold"
    assert "0.07" in run(f"tune --data {tiny_data} --output {tmp_path} {options}")
    model = LinearModel.load(spark, f"{tmp_path}/model")
    assert len(list(tmp_path.glob("search/*.json"))) == 4
    assert len(model.objective_history) == 4 and model.margin_threshold is not None


def test_study_and_import_csv_accept_extra_column(spark, run, tiny_data, tmp_path):
    labeled_df = read_table(spark, tiny_data, "labeled_urls").where(
        "url NOT RLIKE '[^!-~]'"
    )
    labeled_df.select("url_id", "label", "url").write.csv(f"{tmp_path}/in", header=True)
    options = "--logreg-only --reg-param 0.02 --reg-params 0.77 --elastic-nets 0 0.1 --folds 2"
    stdout = run(f"study --input {tmp_path}/in --output {tmp_path}/study {options}")
    assert " 0.02|" in stdout and " 0.77|" in stdout

    run(f"import-csv --input {tmp_path}/in --output {tmp_path}/table")
    imported_df = spark.read.parquet(f"{tmp_path}/table")
    assert_same_rows(
        imported_df.select("url_id", "label"), labeled_df.select("url_id", "label")
    )
