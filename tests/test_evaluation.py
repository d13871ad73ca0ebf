import math

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from linksieve.operators import curves, evaluation
from linksieve.operators.learners import Examples
from linksieve.plans.holdout import holdout_report
from linksieve.sources.files import stage
from linksieve.sources.tables import literal_table, read_table
from tests import bruteforce
from tests.compare import assert_same_rows


@pytest.fixture
def scored(spark):
    """Rows 2 and 3 have equal scores but different labels; row 6 is at the decision threshold."""
    labels = [1, 1, 0, 1, 0, 0, 1, 0, 0, 0]
    scores = [0.9, 0.8, 0.8, 0.6, 0.55, 0.5, 0.4, 0.3, 0.2, 0.1]
    df = literal_table(
        spark, "id int, label int, score double", range(1, 11), labels, scores
    )
    return df.withColumn("prediction", (F.col("score") > 0.5).cast("int"))


def test_quality_report(scored):
    assert evaluation.quality_report(scored).first().asDict() == pytest.approx(
        {
            "tp": 3,
            "tn": 4,
            "fp": 2,
            "fn": 1,
            "total": 10,
            "accuracy": 0.7,
            "precision": 0.6,
            "recall": 0.75,
            "f1": 2 / 3,
            "fpr": 1 / 3,
            "rmse": math.sqrt(0.3),
            "hard_auc": 17 / 24,
            "auc": 0.8125,
        }
    )


def test_undefined_metrics_are_null(scored):
    unflagged = evaluation.quality_report(
        scored.withColumn("prediction", F.lit(0))
    ).first()
    assert (unflagged.precision, unflagged.recall, unflagged.f1) == (None, 0, 0)
    benign = evaluation.quality_report(scored.where("label = 0")).first()
    assert (benign.recall, benign.hard_auc, benign.auc) == (None, None, None)
    (empty,) = evaluation.quality_report(scored.where("id < 0")).collect()
    assert (empty.total, empty.accuracy, empty.f1, empty.auc) == (0, None, None, None)


def test_holdout_report_includes_models_without_test_rows(scored):
    test_df = scored.withColumns({"model": F.lit("tested"), "margin": F.col("score")})
    report = holdout_report(test_df, "model", ["tested", "untested"])
    assert sorted(report.select("model", "tp", "total", "auc").collect()) == [
        ("tested", 3, 10, 0.8125),
        ("untested", 0, 0, None),
    ]


def test_top_k_by_confidence_for_each_class(scored):
    def get_top_ids(prediction):
        top_df = evaluation.top_k_by_confidence(
            scored, ["id"], prediction=prediction, k=3
        )
        return [row.id for row in top_df.orderBy("row_no").collect()]

    assert get_top_ids(0) == [10, 9, 8]
    assert get_top_ids(1) == [1, 2, 3]


def test_threshold_selection_and_curve_downsampling(scored):
    thresholds = curves.confusion_by_threshold(scored)
    assert curves.best_threshold(thresholds).collect() == [(0.6, 0.75, 0.75, 0.75)]
    fpr_thresholds = curves.thresholds_at_fpr(thresholds, rates=[0, 0.5])
    assert sorted(fpr_thresholds.collect()) == [
        (0.0, 0.9, 0.0, 0.25),
        (0.5, 0.4, 0.5, 1.0),
    ]
    downsampled = curves.downsample_curves(thresholds, max_points=2)
    assert sorted(row.threshold for row in downsampled.collect()) == [0.1, 0.55]


def test_probability_grid_thresholds_are_inclusive(spark):
    probabilities = np.arange(1001) / 1000
    df = literal_table(
        spark, "probability double, label int", probabilities, [1] * 1001
    )
    curve = curves.probability_grid_curves(df).orderBy("point").collect()
    assert [row.tp for row in curve] == list(range(1001, 0, -1))


def test_curves_match_mllib(spark, odd_data):
    examples = Examples.from_urls(read_table(spark, odd_data, "labeled_urls"))
    summary = LogisticRegression(regParam=0.3).fit(examples.rows).summary
    scored = summary.predictions.withColumn("score", vector_to_array("probability")[1])
    thresholds = curves.confusion_by_threshold(scored)
    for curve, expected in [
        (curves.roc_curve(thresholds).drop("threshold"), summary.roc),
        (curves.pr_curve(thresholds).drop("threshold"), summary.pr),
        (curves.f_measure_curve(thresholds), summary.fMeasureByThreshold),
    ]:
        assert np.allclose(
            curve.orderBy("point").drop("point").collect(), expected.collect()
        )
    assert curves.roc_auc(scored).first().auc == pytest.approx(summary.areaUnderROC)


def test_auc_is_exact_for_scores_differing_in_least_significant_bits(spark):
    rng = np.random.default_rng(0)
    labels = rng.integers(0, 2, 3000)
    ulps = np.where(
        rng.random(3000) < 1 / 3, 700, rng.integers(0, 1000, 3000) + 300 * labels
    )
    scores = 0.5 + ulps * np.spacing(0.5)
    df = literal_table(spark, "label int, score double", labels, scores)
    assert curves.roc_auc(df).first().auc == pytest.approx(
        bruteforce.auc(scores, labels), 1e-12
    )


def test_curves_are_independent_of_score_range_count(spark, odd_data, settings):
    scans = read_table(spark, odd_data, "detector_scores")
    expected = curves.confusion_by_threshold(scans, ["detector"]).toArrow()
    settings("spark.sql.shuffle.partitions", "97")
    assert_same_rows(
        curves.confusion_by_threshold(scans.repartition(5), ["detector"]), expected
    )


@pytest.mark.parametrize("data_dir", ["odd_data", "empty_data"], indirect=True)
def test_fixed_width_ranges_match_default_curves(spark, data_dir):
    scans = read_table(spark, data_dir, "detector_scores")
    duplicated = scans.union(scans)
    actual = curves.confusion_by_threshold(duplicated, ["detector"], range_width=0.1)
    assert_same_rows(
        actual, curves.confusion_by_threshold(duplicated, ["detector"]).toArrow()
    )


def test_fixed_width_ranges_evaluate_each_score_once(spark):
    scores = [1e308, 1e300, 0.0, -0.0, -0.1, -1e308, math.nan, math.inf, None, 0.3, 0.4]
    labels = [1, 0, 1, 0, 1, 0, 1, 1, 1, None, 2]
    n_udf_calls = spark.sparkContext.accumulator(0)

    def get_score(index):
        n_udf_calls.add(1)
        return scores[index]

    df = stage(
        literal_table(spark, "place int, label int", range(len(labels)), labels), "rows"
    )
    df = df.withColumn("score", F.udf(get_score, "double")("place"))
    thresholds = sorted(curves.confusion_by_threshold(df, range_width=0.1).collect())

    assert [(row.threshold, row.tp, row.fp) for row in thresholds] == [
        (1e308, 1, 0),
        (1e300, 1, 1),
        (0.0, 2, 2),
        (-0.1, 3, 2),
        (-1e308, 3, 3),
    ]
    assert n_udf_calls.value == len(scores)
