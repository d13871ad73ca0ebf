"""Test iteratively fitted linear models against NumPy reference solvers run to convergence."""

import math
from types import SimpleNamespace

import numpy as np
import pytest

from linksieve.errors import UnusableDataError
from linksieve.operators.learners import (
    Examples,
    LinearSvm,
    LogisticRegression,
    NaiveBayes,
)
from linksieve.operators.model import LinearModel
from linksieve.operators.naive_bayes import NaiveBayesModel
from linksieve.queries import linear, traffic
from linksieve.sources.tables import read_table
from tests import bruteforce
from tests.compare import load_rows

QUERIES = [
    linear.logreg_fit,
    linear.logreg_score,
    traffic.score_request_log,
    linear.sorted_coefficients,
    linear.objective_history,
    linear.training_auc,
    linear.logreg_training_curves,
    linear.tuned_threshold_score,
    linear.param_grid_fits,
    linear.linear_svm_fit,
    linear.linear_svm_score,
    linear.linear_svm_holdout,
    linear.logreg_holdout,
    linear.logreg_holdout_report,
    linear.logreg_surest_benign,
    linear.repeated_holdout,
]


@pytest.fixture(scope="module", params=["small_data", "odd_data"])
def data(request):
    """Return a dataset's rows sorted by ID, with reference TF-IDF features and logistic model."""
    data_dir = request.getfixturevalue(request.param)
    labeled = sorted(load_rows(data_dir, "labeled_urls"), key=lambda row: row["url_id"])
    train_rows = bruteforce.filter_valid_labels(labeled)
    features = bruteforce.TfIdf(train_rows)
    return SimpleNamespace(
        folder=data_dir,
        fitted=train_rows,
        kept=bruteforce.undersample(labeled, "url_id"),
        audit=sorted(
            load_rows(data_dir, "audit_urls"), key=lambda row: row["audit_id"]
        ),
        features=features,
        logreg=bruteforce.logistic_regression(features, train_rows),
    )


@pytest.fixture(scope="module")
def result_of(spark, run_queries, data):
    results = run_queries(QUERIES, data.folder)
    return lambda query: spark.createDataFrame(results[query].result())


def parse_model_table(model_df, features):
    rows = model_df.toPandas().set_index("term")
    assert sorted(rows.index) == sorted(features.terms)
    rows = rows.loc[features.terms]
    assert rows.idf.to_numpy() == pytest.approx(features.idf)
    (intercept,), (objective,) = rows.intercept.unique(), rows.objective.unique()
    return bruteforce.Model(features, rows.coefficient.to_numpy(), intercept), objective


def assert_probabilities(scored, model, rows):
    assert scored.probability.to_numpy() == pytest.approx(
        model.probabilities(rows), rel=1e-3
    )


def test_logreg_fit_converges_to_minimum(result_of, data):
    model, objective = parse_model_table(result_of(linear.logreg_fit), data.features)
    recomputed_objective = bruteforce.objective(model, data.fitted, bruteforce.log_loss)
    minimum = bruteforce.objective(data.logreg, data.fitted, bruteforce.log_loss)
    assert objective == pytest.approx(recomputed_objective, rel=1e-10)
    assert objective == pytest.approx(minimum, rel=1e-8)


def test_logreg_score(result_of, data):
    scored = result_of(linear.logreg_score).orderBy("audit_id").toPandas()
    assert_probabilities(scored, data.logreg, data.audit)
    assert scored.probability.to_numpy() == pytest.approx(
        bruteforce.sigmoid(scored.margin)
    )
    assert all(scored.prediction == (scored.margin > 0))


def test_score_request_log(result_of, data):
    requests_by_id = {
        row["request_id"]: row for row in load_rows(data.folder, "url_requests")
    }
    requests = [requests_by_id[request_id] for request_id in sorted(requests_by_id)]
    scored = result_of(traffic.score_request_log).orderBy("request_id").toPandas()
    assert list(scored.request_id) == sorted(requests_by_id)
    days = [row["requested_at"] and row["requested_at"].date() for row in requests]
    assert list(scored.request_day) == days
    assert_probabilities(scored, data.logreg, requests)


def test_sorted_coefficients(result_of, data):
    rows = (
        result_of(linear.sorted_coefficients).orderBy("coefficient", "term").collect()
    )
    assert [row.row_no for row in rows] == list(range(1, len(data.features.terms) + 1))
    expected = dict(zip(data.features.terms, data.logreg.coefficients, strict=True))
    assert {row.term: row.coefficient for row in rows} == pytest.approx(
        expected, abs=1e-4
    )
    assert all(row.doc_freq == data.features.doc_freq[row.term] for row in rows)


def test_objective_history_decreases_from_label_entropy_to_minimum(result_of, data):
    history = result_of(linear.objective_history).orderBy("iteration").toPandas()
    base_rate = bruteforce.label_array(data.fitted).mean()
    entropy = -base_rate * math.log(base_rate) - (1 - base_rate) * math.log(
        1 - base_rate
    )
    minimum = bruteforce.objective(data.logreg, data.fitted, bruteforce.log_loss)
    assert list(history.iteration) == list(range(len(history)))
    assert history.objective.is_monotonic_decreasing
    assert list(history.objective.iloc[[0, -1]]) == pytest.approx(
        [entropy, minimum], rel=1e-8
    )


def test_training_auc(result_of, data):
    audit = bruteforce.filter_valid_labels(data.audit)
    assert result_of(linear.training_auc).first().asDict() == {
        "n_train": len(data.fitted),
        "training_auc": pytest.approx(
            bruteforce.report(data.logreg, data.fitted)["auc"], abs=1e-5
        ),
        "n_audit": len(audit),
        "audit_auc": pytest.approx(
            bruteforce.report(data.logreg, audit)["auc"], abs=1e-5
        ),
    }


def test_training_curves(result_of, data):
    curve = result_of(linear.logreg_training_curves).orderBy("point").toPandas()
    thresholds = np.arange(1001) / 1000
    assert np.array_equal(curve.threshold, thresholds)
    probabilities = data.logreg.probabilities(data.fitted)
    labels = bruteforce.label_array(data.fitted)
    for label, counts, rates in [(1, curve.tp, curve.recall), (0, curve.fp, curve.fpr)]:
        diffs = probabilities[labels == label, None] - thresholds
        assert all(
            counts.between((diffs >= 1e-4).sum(axis=0), (diffs >= -1e-4).sum(axis=0))
        )
        assert np.allclose(rates, counts / sum(labels == label))
    assert np.allclose(
        curve.precision, curve.tp / (curve.tp + curve.fp), equal_nan=True
    )
    assert np.allclose(
        curve.f_measure, 2 * curve.tp / (curve.tp + curve.fp + labels.sum())
    )


def test_tuned_threshold_maximizes_training_f1(result_of, data):
    scored = result_of(linear.tuned_threshold_score).orderBy("audit_id").toPandas()
    (threshold,) = scored.threshold.unique()
    probabilities = data.logreg.probabilities(data.fitted)
    labels = bruteforce.label_array(data.fitted)

    def compute_f1(cutoff):
        flagged = probabilities >= cutoff
        return 2 * labels[flagged].sum() / (flagged.sum() + labels.sum())

    nearest = probabilities[np.abs(probabilities - threshold).argmin()]
    assert compute_f1(nearest) == pytest.approx(
        max(map(compute_f1, set(probabilities))), abs=1e-3
    )
    assert_probabilities(scored, data.logreg, data.audit)
    assert all(scored.prediction == (scored.probability >= threshold))


def test_param_grid_fits(result_of, data):
    rows = result_of(linear.param_grid_fits).orderBy("grid_index").collect()
    for row, penalty in zip(rows, bruteforce.PENALTIES, strict=True):
        ref_model = bruteforce.logistic_regression(data.features, data.fitted, *penalty)
        minimum = bruteforce.objective(
            ref_model, data.fitted, bruteforce.log_loss, *penalty
        )
        auc = bruteforce.report(ref_model, bruteforce.filter_valid_labels(data.audit))[
            "auc"
        ]
        assert (row.reg_param, row.elastic_net) == penalty
        assert row.objective == pytest.approx(minimum, rel=1e-7)
        assert row.n_nonzero == pytest.approx(
            np.count_nonzero(ref_model.coefficients), abs=1
        )
        assert row.audit_auc == pytest.approx(auc, abs=1e-3)


def test_svm_is_near_optimal_after_ten_iterations(result_of, data):
    ref_model = bruteforce.linear_svm(data.features, data.fitted)
    model, objective = parse_model_table(
        result_of(linear.linear_svm_fit), data.features
    )
    recomputed_objective = bruteforce.objective(
        model, data.fitted, bruteforce.hinge_loss
    )
    assert objective == pytest.approx(recomputed_objective, rel=1e-10)
    assert objective <= 1.1 * bruteforce.objective(
        ref_model, data.fitted, bruteforce.hinge_loss
    )

    scored = result_of(linear.linear_svm_score).orderBy("audit_id").toPandas()
    assert scored.margin.to_numpy() == pytest.approx(model.margins(data.audit))
    assert all(scored.prediction == (scored.margin > 0))

    labeled_audit = bruteforce.filter_valid_labels(data.audit)
    for metric in ("auc", "accuracy"):
        ref_value = bruteforce.report(ref_model, labeled_audit)[metric]
        assert bruteforce.report(model, labeled_audit)[metric] >= ref_value - 0.03


def test_svm_holdout(result_of, data):
    train, test = bruteforce.split(data.kept, "url_id")
    expected = bruteforce.report(
        bruteforce.linear_svm(bruteforce.TfIdf(data.kept), train), test
    )
    (report,) = result_of(linear.linear_svm_holdout).collect()
    assert (report.n_train, report.n_test) == (len(train), len(test))
    assert report.test_positives == expected["tp"] + expected["fn"]
    for cell in ("tp", "tn", "fp", "fn"):
        assert report[cell] == pytest.approx(expected[cell], abs=3 + 0.02 * len(test))
    assert report.auc == pytest.approx(expected["auc"], abs=0.02 + 2 / len(test))
    assert report.rmse**2 == pytest.approx(1 - report.accuracy)


def test_logreg_holdout(result_of, data):
    train, test = bruteforce.split(data.kept, "url_id")
    ref_model = bruteforce.logistic_regression(bruteforce.TfIdf(data.kept), train)
    scored = result_of(linear.logreg_holdout).orderBy("url_id").toPandas()
    assert list(scored.url) == [row["url"] for row in test]
    assert_probabilities(scored, ref_model, test)

    expected = bruteforce.report(ref_model, test)
    (report,) = result_of(linear.logreg_holdout_report).select(*expected).collect()
    assert report.asDict() == pytest.approx(expected, abs=1e-4)
    top_benign = result_of(linear.logreg_surest_benign).orderBy("row_no").collect()
    benign_margins = sorted(margin for margin in ref_model.margins(test) if margin <= 0)
    assert [row.margin for row in top_benign] == pytest.approx(
        benign_margins[:10], abs=1e-4
    )


def test_repeated_holdout(result_of, data):
    features = bruteforce.TfIdf(data.kept)
    runs = result_of(linear.repeated_holdout).toPandas().set_index("run")
    for run in range(1, 6):
        train, test = bruteforce.split(data.kept, "url_id", seed=99 + run)
        ref_report = bruteforce.report(
            bruteforce.logistic_regression(features, train), test
        )
        expected = {name: ref_report[name] for name in runs.columns}
        assert runs.loc[str(run)].to_dict() == pytest.approx(expected, abs=1e-4)
    assert len(runs) == 6
    assert np.allclose(runs.loc["mean"], runs.drop("mean").mean())


def test_empty_vocabulary_yields_intercept_only_model(spark, termless_data):
    assert linear.logreg_fit(spark, termless_data).isEmpty()
    scored = linear.logreg_score(spark, termless_data).toPandas()
    assert scored.probability.to_numpy() == pytest.approx(2 / 3)


@pytest.mark.parametrize(
    "learner", [LogisticRegression(), LinearSvm(), NaiveBayes()], ids=repr
)
def test_fit_requires_both_classes(spark, odd_data, learner):
    malicious = read_table(spark, odd_data, "labeled_urls").where("label = 1")
    with pytest.raises(UnusableDataError, match="both classes"):
        learner.fit(Examples.from_urls(malicious))


def test_naive_bayes_from_counts_matches_mllib(spark, data):
    labeled = read_table(spark, data.folder, "labeled_urls")
    from_counts = NaiveBayesModel.fit(labeled).as_linear()
    from_vectors = NaiveBayes().fit(Examples.from_urls(labeled))
    assert from_counts.featurizer.terms == from_vectors.featurizer.terms
    assert from_counts.coefficients == pytest.approx(from_vectors.coefficients)
    assert from_counts.intercept == pytest.approx(from_vectors.intercept)


def test_model_save_load_round_trip_preserves_scores(spark, odd_data, tmp_path):
    fitted = LinearSvm().fit(
        Examples.from_urls(read_table(spark, odd_data, "labeled_urls"))
    )
    fitted.save(spark, f"{tmp_path}/model")
    loaded = LinearModel.load(spark, f"{tmp_path}/model")
    audit = read_table(spark, odd_data, "audit_urls")
    assert loaded.score(audit).collect() == fitted.score(audit).collect()
    assert loaded.objective_history == fitted.objective_history
    assert loaded.score(audit).where("probability IS NOT NULL").isEmpty()
