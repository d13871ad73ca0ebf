from dataclasses import dataclass, field

import numpy as np
import pytest
from pyspark.sql import functions as F

from linksieve.concurrency import CONCURRENT_JOBS_SETTING
from linksieve.operators import curves, sampling, tuning
from linksieve.operators.learners import Examples, LogisticRegression, NaiveBayes
from linksieve.operators.model import LinearModel
from linksieve.queries import linear
from linksieve.sources import files
from linksieve.sources.tables import read_table
from tests import bruteforce
from tests.compare import load_rows


@dataclass(frozen=True)
class TermMatchLearner:
    """A stub learner that flags URLs containing ``term`` and records each training set's size."""

    term: str
    fits: list = field(default_factory=list, compare=False, repr=False)

    def fit(self, examples):
        self.fits.append(examples.balance.n_rows)
        return examples.model(
            (np.array(examples.featurizer.terms) == self.term) * 1.0, 0.0
        )


@pytest.fixture(scope="module")
def examples(spark, odd_data):
    labeled = sampling.with_fold(
        read_table(spark, odd_data, "labeled_urls"), "url_id", 3
    )
    return Examples.from_urls(labeled, ["fold"])


def test_cross_validation_selects_and_refits_best_model(spark, odd_data):
    train = bruteforce.filter_valid_labels(load_rows(odd_data, "labeled_urls"))
    features = bruteforce.TfIdf(train)
    expected_aucs = bruteforce.mean_fold_aucs(features, train, "url_id")

    cv_results = linear.cross_validate(spark, odd_data).orderBy("grid_index").toPandas()
    assert (
        list(zip(cv_results.reg_param, cv_results.elastic_net, strict=True))
        == bruteforce.PENALTIES
    )
    assert cv_results.mean_auc.to_numpy() == pytest.approx(expected_aucs, abs=1e-6)
    assert list(np.flatnonzero(cv_results.is_best)) == [expected_aucs.argmax()]

    penalty = bruteforce.PENALTIES[expected_aucs.argmax()]
    best_model = bruteforce.logistic_regression(features, train, *penalty)
    expected = best_model.probabilities(load_rows(odd_data, "audit_urls"))
    scored = linear.best_model_score(spark, odd_data).orderBy("audit_id").toPandas()
    assert set(zip(scored.reg_param, scored.elastic_net, strict=True)) == {penalty}
    assert scored.probability.to_numpy() == pytest.approx(expected, rel=1e-3)


def test_tuned_threshold_is_saved_with_model(spark, examples, tmp_path):
    tuned = tuning.tune_threshold(LogisticRegression().fit(examples), examples)
    tuned.save(spark, f"{tmp_path}/model")
    scored = LinearModel.load(spark, f"{tmp_path}/model").score_features(examples.rows)
    assert (
        scored.where("prediction = 1").agg(F.min("probability")).first()[0]
        == tuned.threshold
    )
    assert (
        scored.where("prediction = 0").agg(F.max("probability")).first()[0]
        < tuned.threshold
    )


def test_resumed_search_skips_completed_fits(examples, tmp_path, settings, crash):
    train_sizes = []
    candidates = [
        TermMatchLearner("wiki", train_sizes),
        TermMatchLearner("prize", train_sizes),
    ]
    settings(CONCURRENT_JOBS_SETTING, "1")
    with crash(TermMatchLearner, "fit", after=4):
        tuning.cross_validate(examples, candidates, f"{tmp_path}/stopped")

    repartitioned = Examples(examples.rows.repartition(3), examples.featurizer)
    resumed = tuning.cross_validate(repartitioned, candidates, f"{tmp_path}/stopped")
    assert len(train_sizes) == 2 * 3 + 1
    assert train_sizes[-1] == examples.balance.n_rows
    assert resumed.best.term == "prize"
    baseline = tuning.cross_validate(examples, candidates, f"{tmp_path}/fresh")
    assert resumed.mean_aucs == pytest.approx(baseline.mean_aucs)


def test_cached_results_are_not_reused_for_different_data(examples, tmp_path):
    flipped = Examples(
        examples.rows.withColumn("label", 1 - F.col("label")), examples.featurizer
    )
    (auc,) = tuning.cross_validate(
        examples, [TermMatchLearner("prize")], str(tmp_path)
    ).mean_aucs
    (flipped_auc,) = tuning.cross_validate(
        flipped, [TermMatchLearner("prize")], str(tmp_path)
    ).mean_aucs
    assert auc > 0.6
    assert flipped_auc == pytest.approx(1 - auc)


def test_search_skips_single_class_folds_and_selects_first_candidate_on_tie(
    examples, tmp_path
):
    candidates = [TermMatchLearner("unheard"), TermMatchLearner("unseen")]
    with_single_class_fold = examples.where(F.expr("fold > 0 OR label = 1"))
    search = tuning.cross_validate(with_single_class_fold, candidates, str(tmp_path))
    assert (search.mean_aucs, search.best_index) == ([0.5, 0.5], 0)
    assert len(candidates[1].fits) == 2


def test_auc_is_none_when_all_folds_are_single_class(examples, tmp_path):
    single_class_folds = Examples(
        examples.rows.withColumn("fold", F.col("label")), examples.featurizer
    )
    search = tuning.cross_validate(
        single_class_folds,
        [TermMatchLearner("wiki"), TermMatchLearner("prize")],
        str(tmp_path),
    )
    assert (search.mean_aucs, search.best_index) == ([None, None], 0)


def test_margin_threshold_is_tuned_in_single_pass(examples, monkeypatch):
    model = NaiveBayes().fit(examples)
    scored = model.score_features(examples.rows).withColumn(
        "score", F.round("margin", 6)
    )
    expected = (
        curves.best_threshold(curves.confusion_by_threshold(scored)).first().threshold
    )

    def fail_on_extra_pass(*_):
        pytest.fail("the scores take another pass")

    monkeypatch.setattr(files, "stage", fail_on_extra_pass)
    monkeypatch.setattr(type(scored), "approxQuantile", fail_on_extra_pass)
    assert tuning.tune_margin_threshold(model, examples).margin_threshold == expected
