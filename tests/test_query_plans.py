"""Test physical plan properties that query results on small datasets would not reveal."""

import re

import pytest

from linksieve.plans import request_scoring
from linksieve.queries import bayes, detectors, features, preparation, traffic, upkeep


@pytest.fixture(params=["small_data", "large_data"])
def plan_of(spark, request, capsys):
    def explain(query):
        query(spark, request.getfixturevalue(request.param)).explain()
        return capsys.readouterr().out

    return explain


def find_shuffles(plan):
    return re.findall(r"\bExchange (\w+(?:\(\w+)?)", plan)


@pytest.mark.parametrize(
    "query",
    [
        preparation.undersample,
        preparation.train_test_split,
        preparation.fold_assignment,
        features.tokenize,
        features.tfidf,
        features.tfidf_from_tokens,
        bayes.naive_bayes_score,
        detectors.filter_by_outcome,
    ],
)
def test_row_wise_transformations_do_not_shuffle(plan_of, query):
    assert find_shuffles(plan_of(query)) == []


@pytest.mark.parametrize(
    "query", [features.vocabulary, features.idf_weights, bayes.naive_bayes_fit]
)
def test_vocabulary_and_naive_bayes_use_one_scan_and_one_shuffle(plan_of, query):
    plan = plan_of(query)
    assert plan.count("FileScan") == 1
    assert find_shuffles(plan) == ["hashpartitioning(term"]
    assert "TakeOrderedAndProject(limit=10001" in plan


@pytest.mark.parametrize(
    "query",
    [
        features.tokenize,
        features.vocabulary,
        features.tfidf,
        bayes.naive_bayes_score,
        bayes.naive_bayes_holdout,
        bayes.explain_flagged_urls,
        traffic.vocabulary_coverage,
        traffic.approx_distinct_terms,
    ],
)
def test_urls_are_tokenized_once_per_scan(plan_of, query):
    assert plan_of(query).count("regexp_extract_all") == 1


@pytest.mark.parametrize(
    ("query", "scan"),
    [
        (
            preparation.filter_by_label,
            "PushedFilters: [IsNotNull(label), EqualTo(label,1)]",
        ),
        (preparation.positive_ratio, "ReadSchema: struct<label:int>"),
        (
            detectors.roc_auc,
            "ReadSchema: struct<detector:string,label:int,score:double>",
        ),
    ],
)
def test_scans_use_predicate_pushdown_and_column_pruning(plan_of, query, scan):
    assert scan in plan_of(query)


@pytest.mark.parametrize(
    "query", [detectors.roc_auc, detectors.roc_curve, detectors.best_threshold]
)
def test_cumulative_sum_windows_are_partitioned_by_score_range(plan_of, query):
    windows = re.findall(
        r"windowspecdefinition\(([^(]*), threshold#\d+ DESC", plan_of(query)
    )
    assert windows
    assert all("score_range" in keys or "piece" in keys for keys in windows)


@pytest.mark.parametrize(
    "query",
    [
        preparation.class_counts,
        bayes.weekly_backtest,
        detectors.detector_disagreement,
        detectors.model_report,
        detectors.threshold_at_false_alarm_rate,
        upkeep.csv_infer_types,
    ],
)
def test_plans_have_no_cross_joins_or_python_udfs(plan_of, query):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|Python|InPandas|InArrow", plan_of(query)
    )


def test_rescoring_materializes_corrections_join_before_training(
    spark, odd_data, monkeypatch, capsys
):
    train_model = request_scoring.train_model
    plans = []

    def capture_plan_and_train(df, *args, **kwargs):
        df.explain()
        plans.append(capsys.readouterr().out)
        train_model(df, *args, **kwargs)

    monkeypatch.setattr(request_scoring, "train_model", capture_plan_and_train)
    traffic.rescore_after_retraining(spark, odd_data)
    assert [(plan.count("FileScan"), find_shuffles(plan)) for plan in plans] == [
        (1, []),
        (1, []),
    ]
