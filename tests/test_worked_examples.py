"""Test queries against expected results computed by hand or in plain Python, without SQL."""

import math
from collections import Counter
from datetime import date, timedelta

import pytest

from linksieve.queries import bayes, detectors, streams, traffic
from tests import bruteforce, odd_rows
from tests.compare import load_rows

ONE_MICROSECOND = timedelta(microseconds=1)

# Six rows per class; every term is included in the vocabulary.
TWO_CLASS_ROWS = [
    (n, ("good", "evil.bad/worse")[n % 2], n % 2, None, None) for n in range(12)
]


def at(**offset):
    return odd_rows.START_TIME + timedelta(**offset)


def build_detector_scores(*rows):
    """Build ``detector_scores`` rows from ``(url_id, detector, label, prediction)`` tuples."""
    return [(n, *row[:3], 0.0, row[3], at()) for n, row in enumerate(rows)]


@pytest.fixture
def answer(spark, tmp_path):
    def run_query(query, **tables):
        arrow_tables = {
            name: odd_rows.table(name, rows) for name, rows in tables.items()
        }
        rows = (
            query(spark, odd_rows.write_tables(tmp_path, arrow_tables))
            .toArrow()
            .to_pylist()
        )
        return Counter(tuple(row.values()) for row in rows)

    return run_query


def test_weekly_backtest_skips_first_week_and_empty_weeks(answer):
    first_week = [
        (n, url, label, None, at(weeks=1) - ONE_MICROSECOND)
        for n, url, label, *_ in TWO_CLASS_ROWS
    ]
    later_weeks = [
        (20, "evil", 1, None, at(weeks=1)),
        (21, "good", 1, None, at(weeks=1)),
        (22, "unknown", 0, None, at(weeks=1)),
        (23, "unknown", 0, None, at(weeks=3)),
        (24, "evil", 2, None, at(weeks=2)),
        (25, "evil", 1, None, None),
    ]
    # With equal priors, the out-of-vocabulary URL is classified as benign. Two weeks later the
    # priors favor the malicious class 8:7.
    assert set(
        answer(bayes.weekly_backtest, labeled_urls=first_week + later_weeks)
    ) == {
        (date(2025, 1, 13), 12, 1, 1, 0, 1, 2 / 3),
        (date(2025, 1, 27), 15, 0, 0, 1, 0, 0.0),
    }


def test_tied_contributions_are_ordered_by_term(answer):
    audit = [
        (1, "worse.evil.bad.worse.good", None),
        (2, "good.good.evil", 1),
        (3, "evil", 0),
    ]
    rows = sorted(
        answer(
            bayes.explain_flagged_urls, labeled_urls=TWO_CLASS_ROWS, audit_urls=audit
        )
    )
    idf = math.log(13 / 7)
    term_weight = idf * math.log((6 * idf + 1) / (18 * idf + 4) * (6 * idf + 4))

    expected = [(1, 1, "worse"), (1, 2, "bad"), (1, 3, "evil"), (3, 1, "evil")]
    assert [row[:3] for row in rows] == expected
    assert [row[3] for row in rows] == pytest.approx(
        [2 * term_weight, term_weight, term_weight, term_weight]
    )


def test_split_first_holdout(spark, small_data):
    labeled = bruteforce.filter_valid_labels(load_rows(small_data, "labeled_urls"))
    full_train, test = bruteforce.split(labeled, "url_id")
    train = bruteforce.undersample(full_train, "url_id")
    expected = bruteforce.report(
        bruteforce.naive_bayes(bruteforce.TfIdf(train), train), test
    )
    del expected["auc"]

    (row,) = bayes.split_first_holdout(spark, small_data).collect()
    assert row.asDict() == pytest.approx(
        expected | {"n_train": len(train), "n_test": len(test)}
    )


def test_per_class_metrics_with_null_detector_and_missing_class(answer):
    rows = build_detector_scores(
        (1, None, 1, 1),
        (1, None, 1, 0),
        (2, None, 0, 0),
        (3, "a", 0, 0),
        (3, "b", 2, 0),
    )
    assert set(answer(detectors.per_class_metrics, detector_scores=rows)) == {
        (None, 0, 1, 2, 1, 0.5, 1.0, 2 / 3),
        (None, 1, 2, 1, 1, 1.0, 0.5, 2 / 3),
        ("a", 0, 1, 1, 1, 1.0, 1.0, 1.0),
        ("a", 1, 0, 0, 0, None, None, None),
    }


def test_scans_with_unknown_feed_are_grouped_under_null(answer):
    labeled = [(1, "a", 0, "trap", None), (2, "b", 0, None, None)]
    unknown_feed_scans = [(2, "a", 0, 1), (3, "a", 0, 0), (None, "a", 1, 0)]
    rows = build_detector_scores((1, None, 1, 1), (1, "a", 1, -1), *unknown_feed_scans)
    assert set(
        answer(detectors.metrics_by_feed, labeled_urls=labeled, detector_scores=rows)
    ) == {
        (None, "trap", 1, 0, 0, 0, 1.0, 1.0, None),
        ("a", None, 0, 1, 1, 1, 0.0, 0.0, 0.5),
    }


def test_detector_disagreement_uses_latest_valid_scan(answer):
    first_url_scans = [
        (1, "a", 1, 0),
        (1, "a", 1, 1),
        (1, "a", 1, None),
        (1, "B", 1, 0),
        (1, None, 1, 1),
    ]
    other_scans = [
        (2, "a", 0, 1),
        (2, "B", 0, 1),
        (3, "c", 0, 0),
        (None, "a", 0, 0),
        (None, "c", 0, 0),
    ]
    result = answer(
        detectors.detector_disagreement,
        detector_scores=build_detector_scores(*first_url_scans, *other_scans),
    )
    assert result == {("B", "a", 2, 0, 0, 1, 1): 1}


def test_coverage_deduplicates_requests_and_groups_null_dates(answer):
    end_of_day_request = (1, "good.new/good", 1, at(days=1) - ONE_MICROSECOND, at())
    requests = [
        end_of_day_request,
        end_of_day_request,
        (2, "new", 1, at(), at()),
        (3, None, 1, None, at()),
    ]
    result = answer(
        traffic.vocabulary_coverage, labeled_urls=TWO_CLASS_ROWS, url_requests=requests
    )
    assert set(result) == {
        (date(2025, 1, 6), 2, 4, 2, 1, 0.5),
        (None, 1, 0, 0, 1, None),
    }


def test_blocklist_counts_distinct_requests_and_clients(answer):
    events = [
        ("evil", 7, at(hours=2)),
        ("evil", 7, at()),
        ("evil", None, None),
        ("EVIL", None, None),
    ]
    events += [("good", 7, at()), (None, 7, at())]
    requests = [(n, *row, at()) for n, row in enumerate(events)]
    assert answer(
        streams.stream_blocklist, labeled_urls=TWO_CLASS_ROWS, url_requests=requests * 2
    ) == {
        ("evil", 3, 1, at(), at(hours=2)): 1,
        ("EVIL", 1, 0, None, None): 1,
    }


def test_delayed_verdicts_join_window_bounds_are_inclusive(answer):
    timestamps = [
        at() - ONE_MICROSECOND,
        at(),
        at(hours=168),
        at(hours=168) + ONE_MICROSECOND,
    ]
    updates = [(n, 1, "set", "a", n % 2, ts, at()) for n, ts in enumerate(timestamps)]
    updates += [(8, 1, "SET", "a", 1, at(), at()), (9, 2, "set", "a", 1, at(), at())]
    rows = build_detector_scores((1, None, None, 1), (1, "a", 1, -1), (None, "a", 1, 1))
    result = answer(
        streams.stream_delayed_verdicts, detector_scores=rows, label_updates=updates * 2
    )
    assert result == {(0, 1, None, 1, 1, True): 1, (0, 2, None, 1, 0, False): 1}
