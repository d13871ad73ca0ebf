"""Test that approximate results stay within their stated error bounds."""

import math
from collections import defaultdict

import numpy as np
import pytest

from linksieve.operators import sketches
from linksieve.queries import detectors, detectors_sql, traffic
from linksieve.sources.tables import literal_table
from tests import bruteforce
from tests.compare import load_rows, run_sql

parametrize_all_datasets = pytest.mark.parametrize(
    "data_dir", ["large_data", "odd_data", "empty_data"], indirect=True
)


@parametrize_all_datasets
def test_binned_auc_is_within_error_bound(spark, data_dir):
    exact = {
        row["detector"]: row
        for row in run_sql(detectors_sql.ROC_AUC, data_dir).to_pylist()
    }
    estimates = detectors.binned_roc_auc(spark, data_dir).collect()
    assert len(estimates) == len(exact)
    for row in estimates:
        assert row.asDict() == pytest.approx(exact[row.detector], abs=0.0025)


def test_binned_auc_handles_rare_class_in_narrow_score_range(spark):
    rng = np.random.default_rng(0)
    scores = np.concatenate([rng.normal(0, 1e-9, 20), rng.standard_cauchy(50_000) ** 9])
    labels = (np.arange(len(scores)) < 20).astype(int)
    df = literal_table(spark, "label int, score double", labels, scores).repartition(7)
    exact = bruteforce.auc(scores, labels)
    assert sketches.binned_roc_auc(df).first().auc == pytest.approx(exact, abs=0.0025)


@parametrize_all_datasets
def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    groups = defaultdict(list)
    for scan in bruteforce.filter_valid_labels(load_rows(data_dir, "detector_scores")):
        if scan["score"] is not None and math.isfinite(scan["score"]):
            groups[scan["detector"], scan["label"]].append(scan["score"])
    rows = detectors.approx_score_quantiles(spark, data_dir).collect()
    assert len({row[:3] for row in rows}) == len(rows) == 5 * len(groups)
    for row in rows:
        scores = np.sort(groups[row.detector, row.label])
        ranks = np.flatnonzero(scores == row.score) + 1
        assert row.n_rows == len(scores)
        assert (
            np.abs(ranks - len(scores) * row.pct / 100).min() <= 0.001 * len(scores) + 1
        )


@parametrize_all_datasets
def test_approx_distinct_counts_are_within_error_bound(spark, data_dir):
    urls_by_day = defaultdict(set)
    for request in load_rows(data_dir, "url_requests"):
        urls_by_day[request["requested_at"] and request["requested_at"].date()].add(
            request["url"]
        )
    rows = traffic.approx_distinct_terms(spark, data_dir).collect()
    assert len(rows) == len(urls_by_day)
    for row in rows:
        terms = {
            term
            for url in urls_by_day[row.request_day]
            for term in bruteforce.terms_of(url)
        }
        assert row.n_urls == pytest.approx(
            len(urls_by_day[row.request_day] - {None}), rel=0.02
        )
        assert row.n_terms == pytest.approx(len(terms), rel=0.02)


def test_distinct_url_count_includes_empty_string_and_excludes_null(spark):
    df = literal_table(
        spark, "day int, url string", [1, 2, 2, 3, 3], [None, "", "", "A", "a"]
    )
    counts = sketches.distinct_urls_and_terms(df, ["day"])
    assert sorted(counts.collect()) == [(1, 0, 0), (2, 1, 0), (3, 2, 1)]


def test_frequent_terms_min_share_is_inclusive(spark):
    urls = [f"rare{n}" for n in range(93)] + ["edge"] * 7
    frequent = sketches.frequent_terms(
        literal_table(spark, "url string", urls), min_share=0.07
    )
    assert frequent.collect() == [("edge", 7, 100)]


def test_frequent_terms_counts_repeats_within_single_url(spark):
    urls = [f"rare{n}" for n in range(5000)] + ["stuffed/" * 100]
    frequent = sketches.frequent_terms(
        literal_table(spark, "url string", urls), min_share=0.01
    )
    assert frequent.collect() == [("stuffed", 100, 5100)]
