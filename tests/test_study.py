import os
import random

import numpy as np
import pytest

from linksieve.errors import UnusableDataError
from linksieve.operators.learners import LogisticRegression
from linksieve.plans import study
from tests import bruteforce, odd_rows


def write_csv(folder, examples, filename="urls.csv"):
    folder.mkdir(exist_ok=True)
    lines = [
        f"{url or ''},{'' if label is None else label}\n" for url, label in examples
    ]
    (folder / filename).write_text("url,label\n" + "".join(lines))
    return str(folder)


@pytest.fixture(scope="module")
def examples():
    edge_cases = [
        (None, 1),
        (None, 0),
        ("a.example", None),
        ("b.example", 2),
        ("://", 1),
    ]
    return (
        odd_rows.generate_examples(random.Random(5), 900)
        + edge_cases
        + [(odd_rows.HOT_URL, 1)] * 30
    )


@pytest.fixture(scope="module")
def folder(tmp_path_factory, examples):
    folder = tmp_path_factory.mktemp("study")
    write_csv(folder / "in", examples[:500], "first.csv")
    write_csv(folder / "in", examples[500:], "second.csv")
    return folder


@pytest.fixture(scope="module")
def report(spark, folder):
    rows = study.four_model_study(spark, f"{folder}/in", f"{folder}/out").collect()
    return {row.model: row for row in rows}


@pytest.fixture(scope="module")
def exact(examples):
    """Return the training rows, test rows, best penalty and fully converged reference models."""
    sampled = bruteforce.undersample(
        [{"url": url, "label": label} for url, label in examples], "url"
    )
    features = bruteforce.TfIdf(sampled)
    train, test = bruteforce.split(sampled, "url")
    penalty = bruteforce.PENALTIES[
        bruteforce.mean_fold_aucs(features, train, "url").argmax()
    ]
    models = {
        "logreg": bruteforce.logistic_regression(features, train),
        "logreg_cv": bruteforce.logistic_regression(features, train, *penalty),
        "naive_bayes": bruteforce.naive_bayes(features, train),
        "linear_svm": bruteforce.linear_svm(features, train),
    }
    return train, test, penalty, models


def test_report_matches_reference_models(report, exact):
    train, test, _, models = exact
    assert report.keys() == models.keys()
    for name, model in models.items():
        row = report[name]
        expected = bruteforce.report(model, test)
        stops_early = name == "linear_svm"
        assert (row.n_train, row.n_test) == (len(train), len(test))
        assert row.test_positives == expected["tp"] + expected["fn"]
        for cell in ("tp", "tn", "fp", "fn"):
            assert row[cell] == pytest.approx(
                expected[cell], abs=3 if stops_early else 0
            )
        assert row.auc == pytest.approx(
            expected["auc"], abs=0.02 if stops_early else 1e-6
        )
        assert row.accuracy == pytest.approx(100 * (row.tp + row.tn) / len(test))


@pytest.mark.usefixtures("report")
def test_diagnostics_match_baseline_logistic_regression(spark, folder, exact, examples):
    train, test, _, models = exact
    baseline = models["logreg"]

    def read_result(name, *sort_cols):
        return (
            spark.read.parquet(f"{folder}/out/results/{name}")
            .orderBy(*sort_cols)
            .toPandas()
        )

    counts = (
        read_result("class_counts", "stage").groupby("stage").n_rows.sum().to_dict()
    )
    n_sampled = len(train) + len(test)
    assert counts == {
        "all": len(examples),
        "kept": n_sampled,
        "train": len(train),
        "test": len(test),
    }
    cells = read_result("confusion_matrices", "cell").groupby("model").n_rows
    assert list(cells.size()) == [4] * 4
    assert list(cells.sum()) == [len(test)] * 4

    coefficients = read_result("coefficients", "row_no").coefficient
    assert np.allclose(coefficients, np.sort(baseline.coefficients), atol=1e-4)
    final_loss = read_result("loss_history", "iteration").objective.iloc[-1]
    assert final_loss == pytest.approx(
        bruteforce.objective(baseline, train, bruteforce.log_loss)
    )
    lowest_margins = read_result("surest_benign", "row_no").margin
    assert np.allclose(lowest_margins, np.sort(baseline.margins(test))[:10], atol=1e-4)

    auc = pytest.approx(bruteforce.report(baseline, train)["auc"], abs=1e-4)
    roc = read_result("roc_curve", "point")
    assert list(read_result("training_auc", "auc").auc) == [auc]
    assert (roc.fpr.diff() * roc.tpr.rolling(2).mean()).sum() == auc
    assert len(read_result("pr_curve", "point")) == len(roc) - 1
    assert len(read_result("f_measure_curve", "point")) == len(roc) - 2


@pytest.mark.usefixtures("report")
def test_existing_results_are_not_overwritten(spark, folder):
    with pytest.raises(FileExistsError):
        study.four_model_study(spark, f"{folder}/in", f"{folder}/out")


def test_interrupted_study_resumes_grid_search(
    spark, folder, exact, examples, crash, monkeypatch
):
    with crash(study, "diagnostics"):
        study.logreg_tuning_study(spark, f"{folder}/in", f"{folder}/tuned")
    assert os.listdir(f"{folder}/tuned") == ["search"]

    fit_calls = []
    original_fit = LogisticRegression.fit
    monkeypatch.setattr(
        LogisticRegression,
        "fit",
        lambda *args: fit_calls.append(args) or original_fit(*args),
    )
    rows = study.logreg_tuning_study(spark, f"{folder}/in", f"{folder}/tuned").collect()
    assert len(fit_calls) == 2

    _, _, penalty, _ = exact
    penalties = {row.model: (row.reg_param, row.elastic_net) for row in rows}
    assert penalties == {"logreg": (0.3, 0.0), "logreg_cv": penalty}
    malicious_fraction = sum(label == 1 for _, label in examples) / len(examples)
    assert {row.sample_ratio for row in rows} == {malicious_fraction}


@pytest.mark.parametrize(
    ("records", "message"),
    [
        ([], "both classes"),
        ([("same.example", 0)] * 20, "both classes"),
        ([(f"unique{n}", n % 2) for n in range(40)], "vocabulary is empty"),
    ],
)
def test_unusable_input_raises_descriptive_error(spark, tmp_path, records, message):
    with pytest.raises(UnusableDataError, match=message):
        study.four_model_study(
            spark, write_csv(tmp_path / "in", records), f"{tmp_path}/out"
        )
    assert not (tmp_path / "out").exists()
