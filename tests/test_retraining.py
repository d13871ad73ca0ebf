from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import Row

from linksieve.errors import UnusableDataError
from linksieve.operators.learners import NaiveBayes
from linksieve.operators.naive_bayes import NaiveBayesModel
from linksieve.plans.registry import INCUMBENT, ModelRegistry, PromotionRule
from linksieve.plans.retraining import Retraining
from linksieve.queries import upkeep, upkeep_sql
from linksieve.sources.tables import read_table
from tests import bruteforce
from tests.compare import load_rows, run_sql

SINGLE_MODEL_FAMILY = {"naive_bayes": [NaiveBayes()]}


@pytest.fixture
def job(spark, odd_data, tmp_path):
    job = Retraining(spark, str(tmp_path))
    tables = ("labeled_urls", "label_updates", "url_csv_lines")
    job.take_in(*[read_table(spark, odd_data, table) for table in tables])
    return job


@pytest.fixture
def audit(spark, odd_data):
    return read_table(spark, odd_data, "audit_urls")


def get_outcomes_by_model(report):
    return {row.model: (row.served, row.promoted) for row in report.collect()}


def test_initial_model_trains_on_corrected_labels_and_accepted_lines(
    job, audit, odd_data, tmp_path
):
    (row,) = job.retrain(audit, SINGLE_MODEL_FAMILY).collect()
    assert len(list(tmp_path.glob("search/*.json"))) == 5
    queries = (upkeep_sql.MERGED_LABELS, upkeep_sql.LINE_STATUSES)
    train = bruteforce.filter_valid_labels(
        r for sql in queries for r in run_sql(sql, odd_data).to_pylist()
    )
    reference_model = bruteforce.naive_bayes(bruteforce.TfIdf(train), train)
    expected = bruteforce.report(
        reference_model,
        bruteforce.filter_valid_labels(load_rows(odd_data, "audit_urls")),
    )
    assert (row.served, row.promoted, row.n_train) == (True, True, len(train))
    assert (row.audit_auc, row.audit_f1) == pytest.approx(
        (expected["auc"], expected["f1"])
    )
    assert np.allclose(job.registry.served().coefficients, reference_model.coefficients)


def test_challenger_is_promoted_only_if_it_outperforms_incumbent(
    spark, job, audit, odd_data
):
    baseline = NaiveBayesModel.fit(
        read_table(spark, odd_data, "labeled_urls")
    ).as_linear()
    job.registry.promote(replace(baseline, coefficients=-baseline.coefficients))

    first_outcomes = get_outcomes_by_model(job.retrain(audit, SINGLE_MODEL_FAMILY))
    assert first_outcomes == {INCUMBENT: (False, False), "naive_bayes": (True, True)}
    second_outcomes = get_outcomes_by_model(job.retrain(audit, SINGLE_MODEL_FAMILY))
    assert second_outcomes == {INCUMBENT: (True, False), "naive_bayes": (False, False)}
    assert job.registry.versions() == [1, 2]
    assert sorted(row.run for row in job.audits.read().collect()) == [0, 0, 1, 1]


@pytest.mark.parametrize(
    "n_saved", [0, 1], ids=["before the record", "after the record"]
)
def test_interrupted_run_never_serves_model_without_audit_record(
    job, audit, crash, n_saved
):
    with crash(ModelRegistry, "promote", after=n_saved):
        job.retrain(audit, SINGLE_MODEL_FAMILY)
    assert job.registry.served() is None
    job.retrain(audit, SINGLE_MODEL_FAMILY)
    assert job.registry.versions() == [1]
    assert [row.run for row in job.audits.read().where("promoted").collect()] == [0]


def test_single_class_audit_set_raises_without_promoting(job, audit):
    with pytest.raises(UnusableDataError, match="audit set"):
        job.retrain(audit.where("label = 0"), SINGLE_MODEL_FAMILY)
    assert job.registry.served() is None


def test_full_run_evaluates_every_model_family(spark, tiny_data):
    rows = upkeep.retrain_and_promote(spark, tiny_data).collect()
    assert {row.model for row in rows} == {
        INCUMBENT,
        "logreg",
        "naive_bayes",
        "linear_svm",
    }
    assert all(row.audit_auc > 0.7 for row in rows)
    (served,) = [row for row in rows if row.served]
    assert served.model == PromotionRule().choose(rows)


@pytest.mark.parametrize(
    ("challengers", "winner"),
    [
        ({"barely": (0.9005, 0.8)}, INCUMBENT),
        ({"timid": (0.95, 0.5)}, INCUMBENT),
        ({"timid": (0.95, 0.5), "good": (0.91, 0.7), "best": (0.92, 0.695)}, "best"),
    ],
)
def test_promotion_requires_auc_gain_and_comparable_f1(challengers, winner):
    metrics = challengers | {INCUMBENT: (0.9, 0.7)}
    rows = [
        Row(model=name, audit_auc=auc, audit_f1=f1)
        for name, (auc, f1) in metrics.items()
    ]
    assert PromotionRule().choose(rows) == winner
