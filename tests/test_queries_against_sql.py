"""Test every query that has a SQL equivalent against DuckDB, on typical and edge-case data."""

import pytest

from linksieve.queries import (
    bayes,
    bayes_sql,
    detectors,
    detectors_sql,
    features,
    features_sql,
    preparation,
    preparation_sql,
    streams,
    streams_sql,
    traffic,
    traffic_sql,
    upkeep,
    upkeep_sql,
)
from tests import odd_rows
from tests.compare import assert_same_rows, run_sql

SQL_BY_QUERY = {
    upkeep.csv_infer_types: upkeep_sql.FILE_TYPES,
    preparation.filter_by_label: preparation_sql.MALICIOUS_ROWS,
    preparation.union_all: preparation_sql.COMBINED_URLS,
    preparation.preview: preparation_sql.FIRST_ROWS,
    preparation.positive_ratio: preparation_sql.CLASS_BALANCE,
    preparation.class_counts: preparation_sql.CLASS_COUNTS,
    preparation.dataset_counts: preparation_sql.SPLIT_SIZES,
    preparation.bernoulli_sample: preparation_sql.SAMPLED_REQUESTS,
    preparation.undersample: preparation_sql.UNDERSAMPLED_ROWS,
    preparation.undersample_balanced: preparation_sql.BALANCED_ROWS,
    preparation.train_test_split: preparation_sql.SPLITS,
    preparation.fold_assignment: preparation_sql.FOLDS,
    preparation.prepare_training_set: preparation_sql.PREPARED_ROWS,
    features.tokenize: features_sql.URL_TERMS,
    features.word_arrays_from_text: features_sql.DOCUMENT_WORDS,
    features.vocabulary: features_sql.VOCABULARY,
    features.idf_weights: features_sql.IDF_WEIGHTS,
    features.term_counts: features_sql.TERM_COUNTS,
    features.tfidf: features_sql.LABELED_TFIDF,
    features.frozen_features: features_sql.AUDIT_TFIDF,
    features.tfidf_from_tokens: features_sql.WORD_BAG_TFIDF,
    bayes.naive_bayes_fit: bayes_sql.MODEL,
    bayes.naive_bayes_score: bayes_sql.AUDIT_SCORES,
    bayes.project_predictions: bayes_sql.AUDIT_PREDICTIONS,
    bayes.explain_flagged_urls: bayes_sql.STRONGEST_TERMS,
    bayes.naive_bayes_holdout: bayes_sql.HOLDOUT_REPORT,
    bayes.split_first_holdout: bayes_sql.SPLIT_FIRST_REPORT,
    bayes.weekly_backtest: bayes_sql.WEEKLY_RESULTS,
    detectors.filter_by_outcome: detectors_sql.SCAN_OUTCOMES,
    detectors.filter_by_prediction: detectors_sql.PASSED_SCANS,
    detectors.top_confident: detectors_sql.MOST_CONFIDENT_BENIGN,
    detectors.classification_metrics: detectors_sql.METRICS,
    detectors.confusion_matrix: detectors_sql.CONFUSION_CELLS,
    detectors.per_class_metrics: detectors_sql.CLASS_METRICS,
    detectors.model_report: detectors_sql.REPORT,
    detectors.metrics_by_feed: detectors_sql.FEED_METRICS,
    detectors.detector_disagreement: detectors_sql.PAIRWISE_AGREEMENT,
    detectors.roc_auc: detectors_sql.ROC_AUC,
    detectors.roc_curve: detectors_sql.ROC_CURVE,
    detectors.pr_curve: detectors_sql.PR_CURVE,
    detectors.f_measure_by_threshold: detectors_sql.F_MEASURE_CURVE,
    detectors.best_threshold: detectors_sql.BEST_THRESHOLDS,
    detectors.threshold_at_false_alarm_rate: detectors_sql.FALSE_ALARM_THRESHOLDS,
    detectors.thinned_curves: detectors_sql.DOWNSAMPLED_CURVES,
    traffic.vocabulary_coverage: traffic_sql.DAILY_COVERAGE,
    traffic.approx_frequent_terms: traffic_sql.FREQUENT_TERMS,
    upkeep.ingest_labeled_csv: upkeep_sql.LINE_STATUSES,
    upkeep.merge_label_updates: upkeep_sql.MERGED_LABELS,
    upkeep.refresh_naive_bayes: upkeep_sql.REFRESHED_MODEL,
    streams.stream_score_requests: streams_sql.REQUEST_VERDICTS,
    streams.stream_flag_rate_by_hour: streams_sql.HOURLY_FLAG_RATE,
    streams.stream_blocklist: streams_sql.BLOCKLIST,
    streams.stream_vocabulary: streams_sql.VOCABULARY_WITH_IDF,
    streams.stream_label_upsert: streams_sql.LATEST_DECISIONS,
    streams.stream_confusion_by_day: streams_sql.DAILY_CONFUSION,
    streams.stream_delayed_verdicts: streams_sql.DELAYED_VERDICTS,
}


def assert_matches_sql(spark, query, data_dir):
    assert_same_rows(query(spark, data_dir), run_sql(SQL_BY_QUERY[query], data_dir))


@pytest.fixture(scope="module", params=["small_data", "odd_data", "empty_data"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(run_queries, folder):
    return run_queries(SQL_BY_QUERY, folder)


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_sql(results, query, folder):
    assert_same_rows(results[query].result(), run_sql(SQL_BY_QUERY[query], folder))


@pytest.mark.parametrize(
    "query",
    [
        preparation.prepare_training_set,
        features.frozen_features,
        bayes.naive_bayes_fit,
        bayes.naive_bayes_score,
        bayes.explain_flagged_urls,
        bayes.weekly_backtest,
        traffic.vocabulary_coverage,
        streams.stream_blocklist,
    ],
)
def test_query_matches_sql_with_empty_vocabulary(spark, query, termless_data):
    assert_matches_sql(spark, query, termless_data)


@pytest.mark.parametrize(
    "years", [[None], [1, 1582, 1969, 2025, 9999]], ids=["none", "distant"]
)
def test_queries_match_sql_with_null_or_extreme_timestamps(
    run_queries, tmp_path, years
):
    timestamps = [year and odd_rows.START_TIME.replace(year=year) for year in years]
    tables = odd_rows.replace_event_times(odd_rows.build_tables(), timestamps)
    data_dir = odd_rows.write_tables(tmp_path, tables)
    event_time_queries = [
        bayes.weekly_backtest,
        traffic.vocabulary_coverage,
        streams.stream_flag_rate_by_hour,
        streams.stream_blocklist,
        streams.stream_confusion_by_day,
        streams.stream_delayed_verdicts,
    ]
    for query, future in run_queries(event_time_queries, data_dir).items():
        assert_same_rows(future.result(), run_sql(SQL_BY_QUERY[query], data_dir))


@pytest.mark.parametrize(
    "query",
    [
        upkeep.ingest_labeled_csv,
        upkeep.merge_label_updates,
        upkeep.refresh_naive_bayes,
        streams.stream_flag_rate_by_hour,
    ],
)
def test_query_rerun_in_same_directory_writes_no_new_data_files(
    spark, query, odd_data, tmp_path
):
    query(spark, odd_data, str(tmp_path))
    initial_files = set(tmp_path.rglob("*.parquet"))
    assert_same_rows(
        query(spark, odd_data, str(tmp_path)), run_sql(SQL_BY_QUERY[query], odd_data)
    )
    assert set(tmp_path.rglob("*.parquet")) == initial_files


@pytest.mark.parametrize(
    "query", [features.vocabulary, bayes.naive_bayes_score, detectors.thinned_curves]
)
def test_query_matches_sql_when_size_limit_is_reached(spark, query, large_data):
    assert_matches_sql(spark, query, large_data)


@pytest.mark.parametrize("data_dir", ["small_data", "odd_data"], indirect=True)
def test_rescoring_matches_sql(spark, data_dir):
    changed = traffic.rescore_after_retraining(spark, data_dir)
    assert_same_rows(changed, run_sql(traffic_sql.CHANGED_VERDICTS, data_dir))


def test_rescoring_trains_on_duplicate_rows_and_null_urls(spark, tmp_path_factory):
    def write_dataset(ids):
        tables = odd_rows.build_tables()
        rows = [tuple(row.values()) for row in tables["labeled_urls"].to_pylist()]
        duplicates = [(None, 1, None, None), (odd_rows.HOT_URL, 0, None, None)] * 20
        rows += [
            (url_id, *duplicate)
            for url_id, duplicate in zip(ids, duplicates, strict=True)
        ]
        tables["labeled_urls"] = odd_rows.table("labeled_urls", rows)
        return odd_rows.write_tables(tmp_path_factory.mktemp("copies"), tables)

    # The reference SQL identifies rows by ID, so each duplicate in its input needs a unique ID.
    expected = run_sql(traffic_sql.CHANGED_VERDICTS, write_dataset(range(-40, 0)))
    assert len(expected) > 0
    assert_same_rows(
        traffic.rescore_after_retraining(spark, write_dataset([-1, -2] * 20)), expected
    )
